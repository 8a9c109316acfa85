"""Skew-tolerant running totals per key, ordered by time."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.session import get_shuffle_partitions

SPLIT_POINTS_PER_PARTITION = 8


def with_prior_running_totals(
    df: DataFrame, key_sql: str, time_sql: str, **value_exprs: str
) -> DataFrame:
    """Add the sum of each named SQL expression over strictly earlier rows with the same key.

    `key_sql` and `time_sql` must evaluate to non-null integers. A window partitioned by key alone
    would send a hot key to a single task. Instead, each key's rows are split into chunks at randomly
    sampled timestamps, and each chunk is offset by the totals of the preceding chunks. Rows exactly
    at a split point need no ordering among themselves, so they are salted across tasks. `df` is
    scanned four times and shuffled once.
    """
    keyed_df = df.selectExpr(
        "*", f"bigint({key_sql}) AS _key", f"bigint({time_sql}) AS _time"
    )
    chunked_df = keyed_df.withColumn(
        "_chunk", _chunk_number(keyed_df.select("_key", "_time"))
    )
    sums = {name: F.expr(f"sum({expr})") for name, expr in value_exprs.items()}

    # Each split point creates at most three chunks, so the sample size bounds this table.
    prior_chunks_window = (
        Window.partitionBy("_key")
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        chunked_df.filter("_chunk >= 0")
        .groupBy("_key", "_chunk")
        .agg(
            *(
                F.sum(total).over(prior_chunks_window).alias(f"_{name}")
                for name, total in sums.items()
            )
        )
    )
    salted_df = chunked_df.selectExpr(
        "*", "if(_chunk % 2 = 1, spark_partition_id(), 0) AS _salt"
    )
    chunk_window = Window.partitionBy("_key", "_chunk", "_salt").orderBy("_time")
    prior_rows_window = chunk_window.rangeBetween(Window.unboundedPreceding, -1)
    running_totals = (
        (F.zeroifnull(f"_{name}") + F.zeroifnull(total.over(prior_rows_window))).alias(
            name
        )
        for name, total in sums.items()
    )
    joined_df = salted_df.join(F.broadcast(offsets_df), ["_key", "_chunk"], "left")
    return joined_df.select(*df.columns, *running_totals)


def _chunk_number(key_times_df: DataFrame) -> Column:
    """Return a chunk number that increases with time within each key.

    The number is odd at a split point, and -1 for keys without split points.
    """
    spark = key_times_df.sparkSession
    n_splits = SPLIT_POINTS_PER_PARTITION * get_shuffle_partitions(spark)
    sample_df = key_times_df.sample(
        n_splits / max(key_times_df.count(), n_splits), seed=0
    ).limit(2 * n_splits)
    splits = spark.sparkContext.broadcast(
        np.array(sorted(set(sample_df.collect())), "i8,i8")
    )

    @F.arrow_udf("bigint")
    def assign_chunks(keys: pa.Array, times: pa.Array) -> pa.Array:
        has_splits = np.isin(keys.to_numpy(), splits.value["f0"])
        key_times = np.rec.fromarrays(
            [keys.to_numpy()[has_splits], times.to_numpy()[has_splits]]
        )
        chunk_ids = np.full(len(keys), -1)
        chunk_ids[has_splits] = splits.value.searchsorted(
            key_times
        ) + splits.value.searchsorted(key_times, "right")
        return pa.array(chunk_ids)

    return assign_chunks("_key", "_time")
