"""Global row numbering, top-k and per-group top-k selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.literals import local_table
from halfstar.sources.scratch import checkpoint


def ascending_nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def number_rows(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Prepend a 1-based global row number, `position`, using one distributed sort.

    An unpartitioned window would sort the whole table in a single task. Instead, each sorted
    partition numbers its own rows, offset by the row count of the preceding partitions.
    """
    # Break ties by source partition id so that many equal rows can be split across partitions.
    sorted_df = df.withColumn("_origin", F.spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    indexed_df = checkpoint(
        sorted_df.drop("_origin").selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _serial",
        )
    )
    partition_stats = (
        indexed_df.groupBy("_part").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets, next_position = [], 1
    for partition_id, first_row_id, n_rows in sorted(partition_stats):
        offsets.append((partition_id, next_position - first_row_id))
        next_position += n_rows
    offsets_df = local_table(df.sparkSession, offsets, "_part int, _shift bigint")
    joined_df = indexed_df.join(F.broadcast(offsets_df), "_part")
    return joined_df.select(F.expr("_serial + _shift AS position"), *df.columns)


def top_k_rows(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the first `k` rows with their `position`. Each task emits at most `k` rows."""
    position = F.row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(k).select(position, "*")


def top_k_rows_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first `k` rows of each group with their `position`.

    Spark applies the limit in each partition before the shuffle, so even a skewed group shuffles
    at most `k` rows per partition.
    """
    position = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {k}")
