"""Products of tall-and-skinny matrices, stored as one DataFrame row per matrix row."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a NumPy matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = (starts + lengths - np.cumsum(lengths)).repeat(lengths)
    return offsets + np.arange(len(offsets))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return np.flatnonzero(is_first)


def iter_balanced_spans(
    weights: np.ndarray, target_weight: int
) -> Iterator[tuple[int, int]]:
    """Split a list into spans that each weigh under `target_weight`, excluding their last item."""
    return pairwise(
        [
            *find_run_starts((np.cumsum(weights) - weights) // target_weight).tolist(),
            len(weights),
        ]
    )


def top_k_indices_per_group(
    groups: np.ndarray, sort_keys: list[np.ndarray], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and 1-based ranks of each group's first `k` entries by `sort_keys`."""
    indices = np.lexsort([*reversed(sort_keys), groups])
    starts = find_run_starts(groups[indices])
    lengths = np.minimum(np.diff(starts, append=len(indices)), k)
    return indices[concat_ranges(starts, lengths)], concat_ranges(
        np.ones_like(starts), lengths
    )


def times(vectors: str, matrix: np.ndarray) -> Column:
    """Right-multiply each vector in the array column `vectors` by a small `matrix`."""

    @F.arrow_udf("array<double>")
    def multiply(batch: pa.Array) -> pa.Array:
        product = to_matrix(batch) @ matrix
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * matrix.shape[1]
        return pa.ListArray.from_arrays(offsets, product.ravel())

    return multiply(vectors)


def compute_gram_matrix(df: DataFrame, vectors: str, n_cols: int) -> np.ndarray:
    """Compute X'X, where each row of X is an array of `n_cols` numbers."""
    return _sum_gram_matrices(df.select(vectors), n_cols, to_matrix)


def compute_sparse_gram_matrix(
    df: DataFrame, entries_col: str, n_cols: int
) -> np.ndarray:
    """Compute X'X, where each row of X is an array of (`index`, `value`) with distinct indices."""

    def densify(column: pa.ListArray) -> np.ndarray:
        entries = column.flatten()
        row_indices = np.repeat(
            np.arange(len(column)), column.value_lengths().to_numpy()
        )
        block = np.zeros((len(column), n_cols))
        block[row_indices, entries.field("index").to_numpy()] = entries.field(
            "value"
        ).to_numpy()
        return block

    return _sum_gram_matrices(df.select(entries_col), n_cols, densify)


def _sum_gram_matrices(
    df: DataFrame, n_cols: int, densify: Callable[[pa.ListArray], np.ndarray]
) -> np.ndarray:
    def compute_partition_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_cols, n_cols))
        for batch in batches:
            block = densify(batch.column(0))
            gram += block.T @ block
        flat_indices = np.flatnonzero(np.triu(gram))
        yield pa.record_batch({"cell": flat_indices, "value": gram.flat[flat_indices]})

    partial_sums_df = df.mapInArrow(compute_partition_gram, "cell bigint, value double")
    upper = np.zeros((n_cols, n_cols))
    for flat_index, value in partial_sums_df.groupBy("cell").sum("value").collect():
        upper.flat[flat_index] = value
    return upper + np.triu(upper, 1).T
