"""Read and normalize corpus tables, and handle rows with null or duplicate ids."""

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# DataFrames known to have one row per id, mapped to the name and type of their id column.
_unique_ids: WeakKeyDictionary[DataFrame, list[tuple[str, str]]] = WeakKeyDictionary()


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `pages`, `labels` or `embeddings` from `<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`. Null text becomes empty, and invalid UTF-8 becomes U+FFFD."""
    text_expr = "make_valid_utf8(coalesce(string(text), '')) AS text"
    texts_df = documents.selectExpr("bigint(doc_id) AS doc_id", text_expr)
    if documents in _unique_ids:
        _unique_ids[texts_df] = _unique_ids[documents]
    return texts_df


def select_pages(pages: DataFrame) -> DataFrame:
    """Select `page_id`, `url` and `html`, replacing null `html` with an empty string."""
    return pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "coalesce(string(html), '') AS html",
    )


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", prefer: tuple[str, ...] = ("text",)
) -> DataFrame:
    """Return one row per id, dropping rows with a null id.

    Among duplicates, the row that sorts highest by the `prefer` columns is kept. Ids are nearly
    always unique, so they are counted first, and full rows are shuffled only if duplicates exist.
    """
    key_dtypes = df.select(key).dtypes
    if _unique_ids.get(df) == key_dtypes:
        return df
    valid_df = df.filter(F.col(key).isNotNull())
    if valid_df.select(key).groupBy(key).count().filter("count > 1").count():
        struct_df = valid_df.select(F.struct("*").alias("row"))
        window = Window.partitionBy(f"row.{key}").orderBy(
            *(F.desc(f"row.{x}") for x in prefer)
        )
        ranked_df = struct_df.withColumn("place", F.row_number().over(window))
        valid_df = ranked_df.filter("place = 1").select("row.*")
    _unique_ids[valid_df] = key_dtypes
    return valid_df
