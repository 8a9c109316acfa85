"""Compute the exact squared distance of integer vectors from their mean, for any number of rows.

With `n` vectors whose sums are `S`, a vector's deviation is the sum of `(n * x - S)^2`. That grows
quadratically in `n` and soon overflows 64 bits. But if `S = n * q + r` and `y = x - q`, it equals
`n^2 * sum(y^2) - 2 * n * sum(y * r) + sum(r^2)`. The two sums that depend on the vector stay small,
so NumPy computes them and only the final expression needs decimal arithmetic.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.llm.tasks import Columns, map_partitions
from halfstar.llm.vectors.blocks import as_matrix
from halfstar.llm.vectors.whitening import VectorTotals

DEVIATION_TERMS = ("squares", "overlap")

_MAX_EXACT_DOUBLE = 2**53
_MAX_TERM = 2**62
_UNKNOWN = -1
_WIDE_DECIMAL_TYPE = "decimal(38, 0)"


def with_deviation_terms(vectors: DataFrame, totals: VectorTotals) -> DataFrame:
    """Return `vec_id`, `vector` and the non-null bigint columns in `DEVIATION_TERMS`."""
    quotients, remainders = np.divmod(totals.sums, max(totals.n, 1))
    are_sums_exact = np.abs(totals.sums).max(initial=0) < _MAX_EXACT_DOUBLE

    def add_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            diffs = as_matrix(batch["vector"], len(quotients)) - quotients
            abs_diffs = np.abs(diffs)
            in_range = are_sums_exact & (
                (abs_diffs * (abs_diffs + remainders)).sum(axis=1) < _MAX_TERM
            )
            diffs = np.where(in_range[:, None], diffs, 0).astype(np.int64)
            yield {
                "vec_id": batch["vec_id"],
                "vector": batch["vector"],
                "squares": np.where(in_range, (diffs * diffs).sum(axis=1), _UNKNOWN),
                "overlap": diffs @ remainders.astype(np.int64),
            }

    schema = "vec_id bigint, vector array<double>, squares bigint, overlap bigint"
    return map_partitions(vectors.select("vec_id", "vector"), add_terms, schema)


def deviation_sql(totals: VectorTotals) -> str:
    """Build a SQL expression that combines a row's terms into its deviation, as a decimal.

    The result is null if it overflows 38 digits or the vector's distance from the mean is in the
    billions. It is null for all vectors if any sum is too large to have been computed exactly.
    """
    n = f"CAST({totals.n} AS {_WIDE_DECIMAL_TYPE})"
    remainder_term = sum((int(total) % max(totals.n, 1)) ** 2 for total in totals.sums)
    squares = f"try_multiply({n}, nullif(squares, {_UNKNOWN}))"
    scaled = f"try_multiply({n}, try_subtract({squares}, 2 * overlap))"
    return f"try_add({scaled}, CAST({remainder_term} AS {_WIDE_DECIMAL_TYPE}))"
