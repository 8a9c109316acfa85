"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the output of the previous stage, and the corpus directory. Every
stage except the last is a filter: it returns the retained rows unchanged, with all their columns.

Rows with a null `doc_id` are dropped, and duplicate ids are resolved by keeping the row with the
maximum text value; only the classifier ignores ids. Null text is treated as empty, and nulls in
other columns pass through. Empty input produces empty output.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from halfstar.cli import main
from halfstar.llm.dedup.exact import find_exact_duplicates
from halfstar.llm.dedup.jaccard import JaccardJoin
from halfstar.llm.quality.classifier import CLEAN_GRADE
from halfstar.llm.quality.queries import fit_on_labels
from halfstar.llm.quality.rules import evaluate_quality_rules
from halfstar.llm.tables import deduplicate_by_id, read_corpus_table
from halfstar.llm.tokens.packing import MAX_TOKENS, build_sequences, chunk_documents
from halfstar.llm.tokens.queries import PACKING_END_ID
from halfstar.sources.scratch import write_scratch_table
from halfstar.sources.store import Store


class Settings(NamedTuple):
    """Classifier thresholds and sequence packing options.

    A document must reach `min_grade` with a probability of at least `min_probability`. Grade 0 is
    junk, 1 is well written but toxic, and 2 is clean.
    """

    min_grade: int = CLEAN_GRADE
    min_probability: float = 0.5
    max_tokens: int = MAX_TOKENS
    end_id: int = PACKING_END_ID


DEFAULTS = Settings()


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Drop documents that are empty, short, repetitive or flagged as junk by the combined rules."""
    docs = deduplicate_by_id(docs)
    rule_results, _ = evaluate_quality_rules(docs)
    return _exclude_rejected(docs, rule_results.filter("NOT kept"))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Drop documents predicted to be below the minimum grade (by default, junk and toxic ones).

    The model is trained on the unfiltered documents in `sf_dir`, which still include junk examples.
    If none are labelled, all documents are kept. Empty text is graded like any other text.
    """
    model = fit_on_labels(spark, sf_dir)
    if not model.weights.any():
        return docs
    return model.select(docs, settings.min_grade, settings.min_probability)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate documents by text, including empty text, keeping the largest id."""
    docs = deduplicate_by_id(docs)
    return _exclude_rejected(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Empty documents are always kept."""
    docs = deduplicate_by_id(docs)
    return _exclude_rejected(
        docs, JaccardJoin(docs).components().filter("doc_id != component_id")
    )


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pack documents into training sequences of token ids. Empty text adds only the end id."""
    chunks = chunk_documents(docs, settings.end_id, settings.max_tokens)
    return build_sequences(chunks, settings.max_tokens)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("exact_dedup", drop_exact_duplicates),
    ("jaccard_join", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result under its stage name."""
    store = Store.at(spark, output)
    df = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = store.write(name, stage(spark, df, sf_dir, settings))
    return df


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join on the rejected ids, materialised first so Spark can plan the join by size."""
    rejected_ids = write_scratch_table(rejected.select("doc_id"))
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


if __name__ == "__main__":
    main(commands={"run": run}, about="Filter, deduplicate and pack a corpus.")
