"""Deduplication jobs over the documents in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.llm.dedup.exact import find_exact_duplicates
from halfstar.llm.dedup.jaccard import JaccardJoin
from halfstar.llm.dedup.simhash import simhash_components
from halfstar.llm.dedup.winnowing import remove_repeated_runs
from halfstar.llm.tables import read_corpus_table


def texts_without_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of three lines or fifty words that repeat earlier text from each document."""
    return remove_repeated_runs(read_corpus_table(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id of the one to keep."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard similarity of at least 80%."""
    return JaccardJoin(read_corpus_table(spark, data_dir, "documents")).components()


def fingerprint_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and connected component at Hamming distance up to four."""
    components = simhash_components(read_corpus_table(spark, data_dir, "documents"))
    hex_sql = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return components.selectExpr("doc_id", hex_sql, "component_id")
