"""Add per-group aggregates and ranks to every row, using salting to handle skewed keys.

A window partitioned by the group key would send each group to a single task. Instead, groups are
salted into one bucket per shuffle partition, and that window sees only one summary row per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.session import get_shuffle_partitions


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    **aggregations: tuple[str, str],
) -> DataFrame:
    """Add group aggregates to every row, each given as (`min`, `max` or `sum`, SQL expression).

    `keys` must be non-null, and `salt_columns` should vary within a group. The input is read
    twice, so it should be materialized or cheap to recompute.
    """
    salted = _add_salt(rows, salt_columns)
    partial_aggs = salted.groupBy(*keys, "_slice").agg(
        *(
            F.expr(f"{function}({expr}) AS {name}")
            for name, (function, expr) in aggregations.items()
        )
    )
    group_window = Window.partitionBy(*keys)
    final_aggs = {
        name: F.expr(f"{aggregations[name][0]}({name})").over(group_window)
        for name in aggregations
    }
    return salted.join(partial_aggs.withColumns(final_aggs), [*keys, "_slice"]).drop(
        "_slice"
    )


def with_group_ranks(rows: DataFrame, key: str, id_columns: Sequence[str]) -> DataFrame:
    """Add a zero-based `rank` per group, in a deterministic order derived from `id_columns`."""
    salted = _add_salt(rows, id_columns)
    cumulative_count = F.sum("count").over(Window.partitionBy(key).orderBy("_slice"))
    buckets = salted.groupBy(key, "_slice").count()
    buckets = buckets.select(
        key, "_slice", (cumulative_count - F.col("count")).alias("_before")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(key, "_slice").orderBy(*id_columns)
    )
    ranked = salted.join(buckets, [key, "_slice"]).withColumn(
        "rank", F.col("_before") + rank_in_bucket - 1
    )
    return ranked.drop("_slice", "_before")


def _add_salt(rows: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
    n_buckets = get_shuffle_partitions(rows.sparkSession)
    return rows.withColumn(
        "_slice", F.pmod(F.xxhash64(*salt_columns), F.lit(n_buckets)).cast("int")
    )
