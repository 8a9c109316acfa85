"""Spark jobs that process the web pages in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.llm.tables import read_corpus_table
from halfstar.llm.web.archive_reader import (
    list_packages,
    read_index,
    read_records,
    resolve_revisits,
)
from halfstar.llm.web.archive_writer import write_archives
from halfstar.llm.web.tag_paths import extract_page_text
from halfstar.sources.store import Store


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all pages, read them back, and return each page's record type and payload digest."""
    archive_dir = Store.at(spark, output).next_path("archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records_df = read_records(read_index(list_packages(spark, archive_dir))).selectExpr(
        "* EXCEPT (payload, url, date)",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
    )
    resolved_df = resolve_revisits(records_df, "payload_bytes", "payload_digest")
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of every page as plain text."""
    return extract_page_text(read_corpus_table(spark, data_dir, "pages"))
