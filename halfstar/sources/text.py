"""Read and parse headerless `::`-delimited text files of ratings and movies."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.parsing import movie_fields, rating_fields, rejection_reason
from halfstar.session import run_concurrently
from halfstar.sources.scratch import new_scratch_path
from halfstar.sources.tables import MAX_BYTES_PER_BATCH, read_table, stream_table

LINE_SCHEMA = "line string"
LINE_TABLES = ("rating_lines", "movie_lines")
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a UTF-8 text file or a directory of such files."""
    return spark.read.schema(LINE_SCHEMA).text(path)


def stream_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream lines from text files as they arrive in `input_dir`."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).text(input_dir)


def parse_ratings(lines_df: DataFrame) -> DataFrame:
    """Parse lines with four fields and two valid IDs into typed rating rows."""
    return lines_df.filter(F.isnull(rejection_reason())).select(*rating_fields())


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the raw lines rejected by `parse_ratings`, with a `reason` column."""
    return lines_df.select("line", rejection_reason().alias("reason")).filter(
        "reason IS NOT NULL"
    )


def parse_movies(lines_df: DataFrame) -> DataFrame:
    """Parse each line into a typed movie row; `movie_id` is null if the line has no valid ID."""
    return lines_df.select(*movie_fields())


def restore_text_files(spark: SparkSession, data_dir: str, name: str) -> str:
    """Write archived lines as text files in a new scratch directory and return its path."""
    output_dir = new_scratch_path(spark, name)
    is_first_line_sql = f"monotonically_increasing_id() % {2**33} = 0"
    _preserve_leading_bom(
        read_table(spark, data_dir, name), is_first_line_sql
    ).write.text(output_dir)
    return output_dir


def restore_both_files(spark: SparkSession, data_dir: str) -> list[str]:
    """Restore the rating and movie text files concurrently and return their directories."""
    restore_tasks = (
        partial(restore_text_files, spark, data_dir, name) for name in LINE_TABLES
    )
    return run_concurrently(spark, *restore_tasks)


def stream_archived_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table of archived lines in a form ready for a text sink."""

    def flag_first_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(batches):
            is_first = np.arange(batch.num_rows) + batch_index == 0
            yield batch.append_column("is_first", pa.array(is_first))

    lines_df = stream_table(spark, data_dir, name).select("line")
    flagged_df = lines_df.mapInArrow(flag_first_row, f"{LINE_SCHEMA}, is_first boolean")
    return _preserve_leading_bom(flagged_df, "is_first")


def _preserve_leading_bom(lines_df: DataFrame, is_first_line_sql: str) -> DataFrame:
    """Duplicate a byte order mark at the start of a file, since text readers strip the first."""
    bom_prefix_sql = f"if({is_first_line_sql} AND startswith(line, '{BYTE_ORDER_MARK}'), left(line, 1), '')"
    return lines_df.selectExpr(f"concat({bom_prefix_sql}, line) AS line")
