"""Readers for the Parquet input tables, each a file or directory named `<name>.parquet`."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.sources.store import Store

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")
RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
LINE_TABLE_SCHEMA = "line_no bigint, line string"

SCHEMAS = {
    "ratings": RATING_SCHEMA,
    "test_ratings": RATING_SCHEMA,
    "validation_ratings": RATING_SCHEMA,
    "rating_feed": f"{RATING_SCHEMA}, received_at timestamp_ntz",
    "movies": "movie_id bigint, title string, genres string",
    "rating_lines": LINE_TABLE_SCHEMA,
    "movie_lines": LINE_TABLE_SCHEMA,
}

SUBSET_TABLES = {
    "train": "ratings",
    "test": "test_ratings",
    "validation": "validation_ratings",
}

# Limits the input size of each micro-batch when a stream processes a backlog.
MAX_BYTES_PER_BATCH = 32 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_ratings(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ratings from `table`, which is either a table name in `data_dir` or a path.

    A path may point to plain Parquet or to a `Store` table such as `out/split/train`. The `title`
    and `genres` columns are included when present.
    """
    if table in SCHEMAS:
        return read_table(spark, data_dir, table).select(*RATING_COLUMNS)
    parent_dir, _, name = table.rstrip("/").rpartition("/")
    store = Store(spark, parent_dir or ".")
    df = store.read(name) if store.has(name) else spark.read.parquet(table)
    return df.select(
        *RATING_COLUMNS, *(["title", "genres"] if "genres" in df.columns else [])
    )


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> int:
    """Hash the files' paths, sizes and modification times without reading their contents."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files_df.selectExpr(
        "nvl(bit_xor(xxhash64(path, length, modificationTime)), 0)"
    ).first()[0]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, including files added to its directory later."""
    reader = spark.readStream.schema(SCHEMAS[name])
    # The streaming file source rejects a single-file path but accepts a glob that matches one.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(pattern)


def read_subsets(spark: SparkSession, data_dir: str, *subsets: str) -> DataFrame:
    """Union the given splits (default: train, test and validation), adding a `subset` column."""
    names = subsets or SUBSET_TABLES
    return union_with_label(
        {name: read_table(spark, data_dir, SUBSET_TABLES[name]) for name in names}
    )


def union_with_label(
    dfs_by_name: dict[str, DataFrame], label_col: str = "subset"
) -> DataFrame:
    """Union DataFrames with the same columns, appending each one's name as `label_col`."""
    labelled_dfs = (
        df.withColumn(label_col, F.lit(name)) for name, df in dfs_by_name.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
