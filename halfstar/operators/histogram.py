"""Log-scale histograms."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.literals import sql_double
from halfstar.sources.scratch import checkpoint_with_metrics

# Values up to this many bin widths above an edge are assigned to the lower bin.
EDGE_TOLERANCE = 1e-8
# Treat log values this close as equal: the difference is rounding from a mean's summation order.
EQUAL_TOLERANCE = 1e-12


def compute_log_histogram(
    df: DataFrame, value_col: str, count_col: str, n_bins: int = 30
) -> DataFrame:
    """Count the positive values of `value_col` in equal-width bins on a log10 scale.

    The value range spans `n_bins` - 1 bin widths. Bins are right-closed and centred on multiples
    of the width. Returns a zero-based `bin`, `lower_edge`, `upper_edge` and the count, including
    empty bins. If all values are equal, returns a single bin with that value as both edges.
    """
    if n_bins < 2:
        raise ValueError(f"A histogram needs at least two bins, not {n_bins}")
    positive_values = df.selectExpr(f"double({value_col}) AS value").filter(
        "value > 0 AND NOT isnan(value)"
    )
    values, bounds = checkpoint_with_metrics(
        positive_values, low="min(log10(value))", high="max(log10(value))"
    )
    log_min, log_max = bounds["low"], bounds["high"]
    if log_min is None or log_max - log_min <= EQUAL_TOLERANCE:
        return values.groupBy(F.lit(0).alias("bin")).agg(
            F.min("value").alias("lower_edge"),
            F.min("value").alias("upper_edge"),
            F.count("*").alias(count_col),
        )

    width = (log_max - log_min) / (n_bins - 1)
    first_bin, last_bin = (
        math.ceil(x / width - 0.5 - EDGE_TOLERANCE) for x in (log_min, log_max)
    )
    bin_sql = f"ceil(log10(value) / {sql_double(width)} - 0.5D - {sql_double(EDGE_TOLERANCE)})"
    all_bins = df.sparkSession.range(
        first_bin, last_bin + 1, numPartitions=1
    ).selectExpr("id", "0")
    grouped = (
        values.selectExpr(f"{bin_sql} AS k", "1 AS n").union(all_bins).groupBy("k")
    )
    return grouped.agg(F.sum("n").alias(count_col)).selectExpr(
        f"int(k - {first_bin}) AS bin",
        f"pow(10, (k - 0.5D) * {sql_double(width)}) AS lower_edge",
        f"pow(10, (k + 0.5D) * {sql_double(width)}) AS upper_edge",
        count_col,
    )
