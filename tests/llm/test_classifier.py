"""Test that the ordinal model recovers known parameters and generalizes to unseen documents."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from halfstar.functions.literals import local_table
from halfstar.llm.arrays import Ragged, hash_spans, mix64
from halfstar.llm.quality import classifier
from halfstar.llm.quality.classifier import (
    OrdinalModel,
    fit_ordinal_model,
    grades_from_labels,
)
from halfstar.llm.quality.cumulative_link import fit_cumulative_link
from halfstar.llm.quality.features import Features, hashed_features
from halfstar.llm.tables import read_corpus_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, junk, assign_doc_ids, prose


def ratings(spark, rows):
    return local_table(spark, rows, "doc_id bigint, grade int")


def graded_text(seed):
    """Generate prose of grade `seed % 4`, corrupting no words at grade 3 and most at grade 0."""
    words = prose(seed).split()
    return " ".join(
        word if i % 4 <= seed % 4 else f"{word}$$" for i, word in enumerate(words)
    )


def reference_features(text, n_features):
    """Compute a dense feature vector one token at a time."""

    def classify_byte(byte):
        character = bytes([byte])
        return (
            3
            if character.isupper()
            else 4 if character.isdigit() else 1 + is_letter(character)
        )

    def is_letter(character):
        return character.islower() or not character.isascii()

    def hash_to_index(value):
        return int(mix64(np.array([value]))[0]) % n_features

    word_chars = rb"A-Za-z0-9\x80-\xff"
    tokens = re.findall(
        rb"[%s]+|[^%s\s]+" % (word_chars, word_chars), (text or "").encode()
    )
    counts = Counter()
    for prev_token, token in zip([b"", *tokens], tokens, strict=False):
        span = (
            np.frombuffer(token.lower(), np.uint8),
            np.array([0]),
            np.array([len(token)]),
        )
        base_shape = (
            min(len(token) - 1, 12) * 8 + classify_byte(token[0])
        ) * 8 + classify_byte(token[-1])
        shape = 2 * base_shape + (prev_token.lower() == token.lower())
        counts.update([int(hash_spans(*span)[0]) % n_features, hash_to_index(shape)])
    vector = np.zeros(n_features)
    vector[list(counts)] = [math.sqrt(count / len(tokens)) for count in counts.values()]
    for length_bucket in range((len(tokens) + 1).bit_length()):
        vector[hash_to_index(-1 - length_bucket)] += 1
    return vector


def reference_probabilities(score, thresholds):
    """Return the probability of each grade."""
    return -np.diff(
        [1, *(1 / (1 + math.exp(threshold - score)) for threshold in thresholds), 0]
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(spark, {n: graded_text(n) for n in range(200)})
    return fit_ordinal_model(
        docs_df, ratings(spark, [(n, n % 4) for n in range(200)]), n_grades=4
    )


def test_fit_recovers_weights_and_thresholds():
    rng, n_rows = np.random.default_rng(0), 40_000
    weights = [1.5, -2, 0]
    thresholds = [-2, 0.3, 0.8, 3]
    values = rng.normal(size=(n_rows, 3))
    grades = np.searchsorted(thresholds, values @ weights + rng.logistic(size=n_rows))
    columns = Ragged(np.tile([0, 1, 2], n_rows), 3 * np.arange(n_rows + 1))
    fitted = fit_cumulative_link(
        Features(columns, values.ravel()), grades, 3, n_grades=5, l2=0
    )
    np.testing.assert_allclose(
        np.concatenate(fitted), [*weights, *thresholds], atol=0.06
    )


def test_fit_is_local_minimum_of_reference_loss():
    rng = np.random.default_rng(1)
    values = rng.normal(size=(60, 3))
    grades = rng.integers(3, size=60)
    columns = Ragged(np.tile([0, 1, 2], 60), 3 * np.arange(61))
    features = Features(columns, values.ravel())
    fitted = np.concatenate(fit_cumulative_link(features, grades, 3, n_grades=3, l2=2))

    def loss(parameters):
        weights = parameters[:3]
        thresholds = parameters[3:]
        rows = [*zip(values @ weights, grades, strict=True), (0, 0), (0, 1), (0, 2)]
        return weights @ weights - sum(
            math.log(reference_probabilities(x, thresholds)[y]) for x, y in rows
        )

    assert all(
        loss(fitted + 0.02 * step) > loss(fitted) for step in (*np.eye(5), *-np.eye(5))
    )


def test_scores_and_probabilities_match_reference(spark, model):
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, "Go go 4U" + "x" * 30, *map(graded_text, range(900, 904))]
    )
    for row in model.grade(documents(spark, texts), min_grade=2).collect():
        score = (
            reference_features(texts[row.doc_id], len(model.weights)) @ model.weights
        )
        probs = reference_probabilities(score, model.thresholds)
        assert row[1:4] == pytest.approx(
            (score, probs @ range(4), probs[2:].sum()), abs=1e-4
        )


def test_min_probability_is_inclusive(spark):
    uniform_model = OrdinalModel(np.zeros(8, np.float32), (0.0,))
    docs_df = documents(spark, {1: "text"})
    for threshold, is_kept in ((0.5, True), (math.nextafter(0.5, 1), False)):
        assert (
            uniform_model.grade(docs_df, min_probability=threshold).first().kept
            == is_kept
        )
        assert (
            uniform_model.select(docs_df, min_probability=threshold).count() == is_kept
        )


def test_features_are_independent_of_other_rows_in_batch():
    texts = [*EDGE_CASE_TEXTS, "end", "end", junk(0)]
    weights = np.random.default_rng(0).normal(size=999)
    expected = [
        hashed_features(pa.array([text], pa.string()), 999).dot(weights)[0]
        for text in texts
    ]
    assert hashed_features(pa.array(texts), 999).dot(weights).tolist() == expected


def test_predicts_grades_of_unseen_documents(spark, model):
    unseen_df = documents(spark, {n: graded_text(n) for n in range(1000, 1100)})
    rows = model.grade(unseen_df, min_grade=2).collect()
    assert [round(row.expected_grade) for row in rows] == [
        row.doc_id % 4 for row in rows
    ]
    assert all(
        row.kept == (row.tail_probability >= 0.5) == (row.doc_id % 4 >= 2)
        for row in rows
    )
    selected = model.select(unseen_df, min_grade=2).collect()
    assert selected == [row for row in unseen_df.collect() if row.doc_id % 4 >= 2]
    assert list(model.thresholds) == sorted(model.thresholds)


def test_grades_edge_case_and_long_texts_without_truncation(spark, model):
    junk_with_clean_prefix = (
        f"{prose(0)} {' '.join(graded_text(4 * n) for n in range(3000))}"
    )
    rows = model.grade(
        documents(spark, assign_doc_ids([*EDGE_CASE_TEXTS, junk_with_clean_prefix]))
    ).collect()
    assert all(0 <= row.expected_grade <= 3 for row in rows)
    assert rows[0][1:] == rows[1][1:] and not rows[-1].kept


def test_model_save_load_round_trip(model, store):
    model.save(store)
    loaded = OrdinalModel.load(store)
    assert loaded.thresholds == model.thresholds and np.array_equal(
        loaded.weights, model.weights
    )


def test_rejects_out_of_range_min_grade(spark, model):
    with pytest.raises(ValueError, match="grade"):
        model.grade(documents(spark, {1: "text"}), min_grade=0)


@pytest.mark.parametrize(("max_rows", "n_used"), [(1000, 30), (12, 12)])
def test_training_sample_respects_max_rows_and_skips_invalid_ratings(
    spark, monkeypatch, max_rows, n_used
):
    sampled_grades = []

    def spy_fit(features, grades, *args):
        sampled_grades.extend(grades)
        return fit_cumulative_link(features, grades, *args)

    monkeypatch.setattr(classifier, "fit_cumulative_link", spy_fit)
    docs_df = documents(spark, [(n % 40, prose(n, 5)) for n in range(80)])
    invalid_ratings = [
        (None, 1),
        (30, None),
        (31, 7),
        (32, -1),
        *((n, 2) for n in range(100, 200)),
    ]
    ratings_df = ratings(
        spark, [*((n % 30, 1 + n // 30) for n in range(60)), *invalid_ratings]
    )
    fit_ordinal_model(docs_df, ratings_df, max_rows=max_rows, n_features=64)
    assert sampled_grades == [1] * n_used


def test_training_sample_respects_max_bytes(spark, monkeypatch):
    n_bytes = []

    def spy_fit(features, *args):
        n_bytes.append(2 * features.values.nbytes)
        return fit_cumulative_link(features, *args)

    monkeypatch.setattr(classifier, "fit_cumulative_link", spy_fit)
    docs_df = documents(spark, {n: prose(n) for n in range(50)})
    fit_ordinal_model(
        docs_df, docs_df.selectExpr("doc_id", "1 AS grade"), max_bytes=10_000
    )
    assert 8000 < n_bytes[0] <= 10_000


def test_grade_probabilities_are_uniform_without_ratings(spark):
    docs_df = documents(spark, {1: prose(1)})
    row = fit_ordinal_model(docs_df, ratings(spark, [])).grade(docs_df).first()
    assert row[2:] == pytest.approx((1, 2 / 3, True), abs=0.01)


def test_maps_labels_to_grades(spark):
    flags = [(0, 0), (0, 1), (1, 1), (1, 0), (1, None), (None, 0)]
    labels = local_table(
        spark, [(1, *row) for row in flags], "doc_id int, quality int, toxic int"
    )
    assert [row.grade for row in grades_from_labels(labels).collect()] == [
        0,
        0,
        1,
        2,
        2,
        None,
    ]


def test_predicts_held_out_labels(spark, sample_data):
    docs_df = read_corpus_table(spark, sample_data, "documents")
    grades = grades_from_labels(read_corpus_table(spark, sample_data, "labels"))
    model = fit_ordinal_model(docs_df, grades.where("doc_id % 3 != 0"))
    held_out = (
        model.grade(docs_df).join(grades.where("doc_id % 3 = 0"), "doc_id").toPandas()
    )
    assert (held_out["kept"] == (held_out["grade"] > 0)).mean() > 0.97
    assert held_out.groupby("grade")["expected_grade"].mean().is_monotonic_increasing


def test_separates_most_toxic_from_clean_documents_with_a_few_thousand_labels(
    spark, data_folders
):
    docs_df = read_corpus_table(spark, f"{data_folders}/sf0.1", "documents")
    grades = grades_from_labels(
        read_corpus_table(spark, f"{data_folders}/sf0.1", "labels")
    )
    model = fit_ordinal_model(docs_df, grades.where("doc_id % 3 != 0"))
    held_out = model.grade(docs_df, min_grade=2).join(
        grades.where("doc_id % 3 = 0"), "doc_id"
    )
    retention_rate = held_out.toPandas().groupby("grade")["kept"].mean()
    assert retention_rate[1] < 0.25 and retention_rate[2] > 0.99
