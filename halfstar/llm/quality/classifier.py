"""Grade documents with an ordinal regression on hashed text features, trained on ratings."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.hashing import row_hash
from halfstar.functions.literals import local_table
from halfstar.llm.arrays import Ragged
from halfstar.llm.quality.cumulative_link import fit_cumulative_link
from halfstar.llm.quality.features import Features, hashed_features
from halfstar.llm.tables import select_texts
from halfstar.llm.tasks import Columns, map_batches, ship_package, slice_batches
from halfstar.sources.scratch import write_scratch_table
from halfstar.sources.store import Store

N_FEATURES = 2**18
MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_BYTES = 64 * 2**20
L2_PENALTY = 0.02

# A few rare words can determine a grade, and an L2 penalty suited to other words over-shrinks them.
# Features whose G statistic against the grades exceeds this threshold are scaled by this factor.
MIN_EVIDENCE = 20
FREEDOM_OF_EVIDENT_FEATURES = 10

# Grades assigned by `grades_from_labels`.
JUNK_GRADE, TOXIC_GRADE, CLEAN_GRADE = range(3)


@dataclass(frozen=True)
class OrdinalModel:
    """Ordinal model with one weight per hashed feature and increasing thresholds between grades."""

    weights: np.ndarray
    thresholds: tuple[float, ...]

    @classmethod
    def load(cls, store: Store) -> "OrdinalModel":
        """Load the most recently saved model from `store`."""
        weights, thresholds = store.read("ordinal_model").first()
        return cls(np.frombuffer(weights, np.float32), tuple(thresholds))

    def save(self, store: Store) -> None:
        """Save the model as a single-row table."""
        row = (self.weights.tobytes(), self.thresholds)
        schema = "w binary, t array<double>"
        table = local_table(store.spark, [row], schema).toDF("weights", "thresholds")
        store.write("ordinal_model", table)

    def grade(
        self, documents: DataFrame, min_grade: int = 1, min_probability: float = 0.5
    ) -> DataFrame:
        """Return `doc_id`, `score`, `expected_grade`, `tail_probability` and `kept` for each row.

        `tail_probability` is P(grade >= `min_grade`), and `kept` is true if it is at least
        `min_probability`. Null texts are treated as empty. No shuffle is required.

        Duplicate rows and rows with a null id are each scored separately. Long texts are not
        truncated, other columns are ignored, and empty input returns no rows.
        """
        score = F.col("score")
        scored = documents.select(
            "doc_id", self._score(documents.sparkSession).alias("score")
        )
        tail_probabilities = [
            self._tail(score, grade + 1) for grade in range(len(self.thresholds))
        ]
        return scored.select(
            "*",
            sum(tail_probabilities).alias("expected_grade"),
            self._tail(score, min_grade).alias("tail_probability"),
            (self._tail(score, min_grade) >= min_probability).alias("kept"),
        )

    def select(
        self, documents: DataFrame, min_grade: int = 1, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter to the rows that `grade` would mark as `kept`, preserving all columns."""
        tail_probability = self._tail(self._score(documents.sparkSession), min_grade)
        return documents.filter(tail_probability >= min_probability)

    def _tail(self, score: Column, grade: int) -> Column:
        if not 1 <= grade <= len(self.thresholds):
            raise ValueError(
                f"Choose a grade from 1 to {len(self.thresholds)}, not {grade}"
            )
        return 1 / (1 + F.exp(self.thresholds[grade - 1] - score))

    def _score(self, spark: SparkSession) -> Column:
        ship_package(spark)
        broadcast_weights = spark.sparkContext.broadcast(self.weights)

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            batch_scores = (
                hashed_features(batch["text"], len(broadcast_weights.value)).dot(
                    broadcast_weights.value
                )
                for batch in slice_batches([pa.record_batch({"text": texts})], "text")
            )
            return pa.array(np.concatenate([np.empty(0), *batch_scores]))

        return score(F.col("text").cast("string"))


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Map the `quality` and `toxic` flags to an ordinal grade: junk, well written but toxic, clean.

    The grade is null if `quality` is null. A null `toxic` is treated as non-toxic.
    """
    grade_sql = f"""CASE WHEN int(quality) = 0 THEN {JUNK_GRADE}
        WHEN int(quality) = 1 THEN if(int(toxic) = 1, {TOXIC_GRADE}, {CLEAN_GRADE}) END"""
    return labels.selectExpr("doc_id", f"{grade_sql} AS grade")


def fit_ordinal_model(
    documents: DataFrame,
    ratings: DataFrame,
    n_grades: int = CLEAN_GRADE + 1,
    max_rows: int = MAX_TRAINING_ROWS,
    n_features: int = N_FEATURES,
    l2: float = L2_PENALTY,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> OrdinalModel:
    """Fit a model to `ratings`, which map each `doc_id` to a `grade` from 0 to `n_grades - 1`.

    Training uses the full texts of a deterministic random sample of at most `max_rows` rated
    documents. Their features are collected to the driver, with the sample capped at `max_bytes`.
    Ratings with a null or unknown id or grade are ignored. Duplicate ids are deduplicated to the
    minimum grade and maximum text. With no training data, all grades are equally likely.
    """
    grades = (
        ratings.selectExpr("bigint(doc_id) AS doc_id", "int(grade) AS grade")
        .filter(F.col("grade").between(0, n_grades - 1))
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    texts = select_texts(documents)
    matched_grades = grades.join(
        texts.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample_order = row_hash(["doc_id"], 0, "training"), "doc_id"
    sample = matched_grades.orderBy(*sample_order).limit(max_rows)
    examples = texts.join(F.broadcast(sample), "doc_id").groupBy("doc_id", "grade")

    def extract_features(batch: pa.RecordBatch) -> Columns:
        columns, values = hashed_features(batch["text"], n_features)
        return {
            "doc_id": batch["doc_id"],
            "grade": batch["grade"],
            "columns": columns.to_arrow(),
            "values": Ragged(values, columns.offsets).to_arrow(),
        }

    schema = "doc_id bigint, grade int, columns binary, values binary"
    feature_rows = map_batches(
        examples.agg(F.max("text").alias("text")), extract_features, schema
    )
    feature_rows = write_scratch_table(feature_rows)
    byte_sizes = (
        feature_rows.select("doc_id", 2 * F.length("values"))
        .orderBy(*sample_order)
        .toArrow()
    )
    ids_within_budget = byte_sizes.filter(
        np.cumsum(byte_sizes[1].to_numpy()) <= max_bytes
    ).select(["doc_id"])
    training_ids = F.broadcast(
        documents.sparkSession.createDataFrame(ids_within_budget)
    )
    training_table = (
        feature_rows.join(training_ids, "doc_id").toArrow().sort_by("doc_id")
    )
    features = Features(
        Ragged.from_arrow(
            training_table["columns"].combine_chunks(), np.dtype(np.int32)
        ),
        Ragged.from_arrow(
            training_table["values"].combine_chunks(), np.dtype(np.float32)
        ).values,
    )
    labels = training_table["grade"].to_numpy()
    is_significant = (
        _compute_g_statistics(features.columns, labels, n_features, n_grades)
        > MIN_EVIDENCE
    )
    scales = np.where(is_significant, FREEDOM_OF_EVIDENT_FEATURES, 1).astype(np.float32)
    scaled_features = features._replace(
        values=features.values * scales[features.columns.values]
    )
    weights, thresholds = fit_cumulative_link(
        scaled_features, labels, n_features, n_grades, l2
    )
    return OrdinalModel(
        (weights * scales).astype(np.float32), tuple(thresholds.tolist())
    )


def _compute_g_statistics(
    columns: Ragged, grades: np.ndarray, n_features: int, n_grades: int
) -> np.ndarray:
    """Compute the G-test statistic for association between each feature's presence and grade."""
    flat_indices = (
        np.repeat(grades.astype(np.int64), columns.lengths) * n_features
        + columns.values
    )
    observed = np.bincount(flat_indices, minlength=n_grades * n_features).reshape(
        n_grades, n_features
    )
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / max(
        len(flat_indices), 1
    )
    ratios = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    return 2 * (observed * np.log(ratios)).sum(axis=0)
