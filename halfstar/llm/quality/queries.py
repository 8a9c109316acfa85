"""Jobs that score the quality of the documents in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.llm.quality.classifier import (
    OrdinalModel,
    fit_ordinal_model,
    grades_from_labels,
)
from halfstar.llm.quality.rules import evaluate_quality_rules
from halfstar.llm.tables import read_corpus_table


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the rule-based quality filter."""
    results, _ = evaluate_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_probability"
    )


def predicted_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is predicted to grade above junk."""
    return fit_on_labels(spark, data_dir).grade(
        read_corpus_table(spark, data_dir, "documents")
    )


def fit_on_labels(spark: SparkSession, data_dir: str) -> OrdinalModel:
    """Fit an ordinal model to the labelled documents in `data_dir`."""
    grades = grades_from_labels(read_corpus_table(spark, data_dir, "labels"))
    return fit_ordinal_model(read_corpus_table(spark, data_dir, "documents"), grades)
