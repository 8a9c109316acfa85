"""PCA whitening: centre embeddings, rotate them onto principal axes and scale to unit variance.

A few directions account for most of the variance of raw embeddings and so dominate distances. After
whitening all directions have equal weight (Su et al., 2021). The centred rows form a distributed
block matrix `X`, with scatter matrix `X.T @ X`. Only the scatter matrix is collected to the driver
for eigendecomposition, and a second block multiplication projects the rows.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.literals import local_table
from halfstar.llm.tables import deduplicate_by_id
from halfstar.llm.tasks import Columns, map_partitions
from halfstar.llm.vectors.blocks import RowBlocks, as_matrix
from halfstar.sources.store import Store

_MODEL_SCHEMA = (
    "mean array<double>, axes array<double>, variances array<double>, total double"
)


class VectorTotals(NamedTuple):
    """The vector count and per-dimension sums."""

    n: int
    sums: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        """The mean vector; zeros if there are no vectors."""
        return self.sums / max(self.n, 1)


@dataclass(frozen=True)
class Whitening:
    """A fitted model: mean, unit `axes` as columns, descending `variances` and total variance."""

    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def of(
        cls, mean: np.ndarray, covariance: np.ndarray, max_components: int | None
    ) -> "Whitening":
        """Build a model from the leading eigenvectors of a covariance matrix.

        Each axis is oriented so that its largest-magnitude entry is positive. Axes whose variance
        is within rounding error of zero cannot be scaled to unit variance and are dropped.
        """
        variances, axes = np.linalg.eigh(covariance)
        eps = np.finfo(float).eps
        tolerance = len(mean) * eps * (variances.max(initial=0) + eps * (mean @ mean))
        top_indices = np.flatnonzero(variances > tolerance)[::-1][:max_components]
        signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[top_indices]]
        return cls(
            mean,
            axes[:, top_indices] * signs,
            variances[top_indices],
            float(covariance.trace()),
        )

    @classmethod
    def load(cls, store: Store) -> "Whitening":
        """Load the most recently saved model from `store`."""
        mean, axes, variances, total_variance = store.read("whitening").first()
        axes = np.reshape(axes, (len(mean), len(variances)))
        return cls(np.array(mean), axes, np.array(variances), total_variance)

    def save(self, store: Store) -> None:
        """Save the model as a single-row table."""
        row = (self.mean, self.axes.ravel(), self.variances, self.total_variance)
        store.write("whitening", local_table(store.spark, [row], _MODEL_SCHEMA))

    @property
    def matrix(self) -> np.ndarray:
        """The whitening matrix to apply to centred rows."""
        return self.axes / np.sqrt(self.variances)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(
        self, vectors: DataFrame, labels: Sequence[str] = ("vec_id",)
    ) -> DataFrame:
        """Whiten new `filter_valid_vectors` output of the same dimension, such as query vectors."""
        return RowBlocks(vectors, self.mean, labels).times(self.matrix)


def filter_valid_vectors(
    embeddings: DataFrame, column: str = "embedding"
) -> tuple[DataFrame, int]:
    """Return `vec_id` and `vector` for the rows that can be whitened, and the vector dimension.

    Vectors that are null, empty or contain a null or non-finite entry are dropped, as are those
    whose length is not the most common (ties go to the greater length). Rows with a null id are
    dropped, and the rest are deduplicated by id, keeping the greatest vector. Other columns are
    ignored.
    """
    df = embeddings.select(
        F.col("vec_id").cast("bigint"),
        F.col(column).cast("array<double>").alias("vector"),
    )
    # NaN sorts above infinity, and `array_contains` returns null if it finds a null but no match.
    is_finite = "array_max(vector) < double('inf') AND NOT array_contains(vector, double('-inf'))"
    df = deduplicate_by_id(df, "vec_id", ("vector",)).filter(is_finite)
    length_counts = df.groupBy(F.size("vector").alias("length")).count()
    dimension = length_counts.selectExpr(
        "nvl(max(struct(count, length)).length, 0)"
    ).first()[0]
    return df.filter(F.size("vector") == dimension), dimension


def sum_vectors(vectors: DataFrame, dimension: int) -> VectorTotals:
    """Count the rows and sum `vector` element-wise. Integer sums are exact below 2^53."""
    sums = _sum_over_batches(
        vectors, dimension, lambda rows: np.append(rows.sum(axis=0), len(rows))
    )
    return VectorTotals(int(sums[-1]), sums[:-1])


def whiten(
    vectors: DataFrame,
    totals: VectorTotals,
    max_components: int | None = None,
    labels: Sequence[str] = ("vec_id",),
) -> tuple[DataFrame, Whitening]:
    """Fit a whitening model on all rows from `filter_valid_vectors` and transform them.

    Return a DataFrame of the bigint `labels` and the whitened `vector`, along with the model.
    Duplicate vectors are all counted. Axes of equal variance are ordered arbitrarily but
    consistently across rows. Zero-variance input gives empty vectors; empty input gives no rows.
    """
    blocks = RowBlocks(vectors, totals.mean, labels)
    model = Whitening.of(
        totals.mean, blocks.scatter() / max(totals.n, 1), max_components
    )
    return blocks.times(model.matrix), model


def identity_error(vectors: DataFrame, dimension: int) -> float:
    """Return the maximum absolute difference between the covariance and the identity matrix."""
    totals = sum_vectors(vectors, dimension)
    scatter = _sum_over_batches(
        vectors, dimension, lambda rows: (centred := rows - totals.mean).T @ centred
    )
    return float(np.abs(scatter / max(totals.n, 1) - np.eye(dimension)).max(initial=0))


def _sum_over_batches(
    vectors: DataFrame, dimension: int, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `batch_fn` to each batch of rows and sum the results, grouping by element index."""
    zero = batch_fn(np.zeros((0, dimension)))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = sum(
            (batch_fn(as_matrix(batch["vector"], dimension)) for batch in batches), zero
        )
        indices = np.flatnonzero(total)
        yield {"entry": indices, "value": total.ravel()[indices]}

    partial_sums = map_partitions(
        vectors.select("vector"), sum_partition, "entry bigint, value double"
    )
    indices, values = partial_sums.groupBy("entry").sum("value").toArrow().columns
    total = zero.copy()
    total.put(indices.to_numpy(), values.to_numpy())
    return total
