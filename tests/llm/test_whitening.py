"""Test block-matrix whitening against NumPy. All vectors are synthetic."""

import math

import numpy as np
import pytest

from halfstar.functions.literals import local_table
from halfstar.llm.tables import read_corpus_table
from halfstar.llm.vectors import blocks
from halfstar.llm.vectors.deviation import deviation_sql, with_deviation_terms
from halfstar.llm.vectors.queries import whitened_embeddings
from halfstar.llm.vectors.whitening import (
    VectorTotals,
    Whitening,
    identity_error,
    sum_vectors,
    filter_valid_vectors,
    whiten,
)
from tests.checks import get_partition_sizes
from tests.failures import inject_task_failure
from tests.llm.corpora import with_conflicting_columns

INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0, None, 2.0],
    [math.nan] * 3,
    [0, math.inf, 0],
    [0, 0, -math.inf],
    [1, 2],
]


def embeddings(spark, rows):
    return local_table(spark, rows, "vec_id bigint, embedding array<double>")


def make_correlated_vectors(n_vectors, dimension, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(n_vectors, dimension)) @ rng.normal(
        size=(dimension, dimension)
    )


def fit(embeddings_df, max_components=None):
    valid_df, dimension = filter_valid_vectors(embeddings_df)
    return whiten(valid_df, sum_vectors(valid_df, dimension), max_components)


def assert_whitened(actual, matrix):
    """Assert a match, up to sign, with the scaled left singular vectors of the centred matrix."""
    left_vectors = np.linalg.svd(matrix - matrix.mean(axis=0), full_matrices=False)[0]
    expected = left_vectors[:, : actual.shape[1]] * math.sqrt(len(matrix))
    np.testing.assert_allclose(
        actual, expected * np.sign((actual * expected).sum(axis=0)), atol=1e-7
    )


def run_job(spark, tmp_path, rows):
    embeddings(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    return sorted(whitened_embeddings(spark, str(tmp_path)).collect())


def test_distributes_small_blocks_across_partitions_and_preserves_ids(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "VALUES_PER_BLOCK", 80)
    monkeypatch.setattr(blocks, "VALUES_PER_TASK", 400)
    # The mean far exceeds the spread, so multiplying before centring would lose all precision.
    matrix = make_correlated_vectors(997, 6) + 1e7
    ids = [-(2**63), *(n * 1_000_000_007 for n in range(-500, 495)), 2**63 - 1]
    whitened_df, _ = fit(embeddings(spark, zip(ids, matrix, strict=True)), 4)
    actual_ids, vectors = zip(*sorted(whitened_df.collect()), strict=True)
    assert list(actual_ids) == ids
    assert_whitened(np.array(vectors), matrix)
    assert max(get_partition_sizes(whitened_df)) < len(ids) / 10


def test_drops_invalid_rows_and_keeps_equal_vectors_with_distinct_ids(spark):
    matrix = make_correlated_vectors(20, 3)[[*range(20), 0, 0]]
    bad_id_rows = [(0, matrix[0]), (1, matrix[1] - 1), (None, matrix[2])]
    embeddings_df = embeddings(
        spark, [*enumerate(matrix), *enumerate(INVALID_EMBEDDINGS, 100), *bad_id_rows]
    )
    whitened_df, _ = fit(
        with_conflicting_columns(embeddings_df).selectExpr(
            "*", "1 AS vector", "2 AS block"
        )
    )
    actual_ids, vectors = zip(*sorted(whitened_df.collect()), strict=True)
    assert actual_ids == tuple(range(22))
    assert_whitened(np.array(vectors), matrix)


def test_drops_zero_variance_components_and_keeps_tied_components(spark):
    dependent_dim_rows = [[x, y, x + y, 0.1] for x in (-1, 1) for y in (-1, 1)]
    constant_dim_rows = [[0.1, x, y, 0.1] for x in (-1, 1) for y in (-1, 1)]
    for rows in (dependent_dim_rows, constant_dim_rows):
        whitened_df, whitening = fit(embeddings(spark, enumerate(rows * 3)))
        assert (
            whitening.explained.sum() == pytest.approx(1)
            and len(whitening.variances) == 2
        )
        assert identity_error(whitened_df, 2) < 1e-12


def test_identity_error_uses_empirical_covariance(spark):
    matrix = make_correlated_vectors(50, 3) + 5
    vectors_df, _ = filter_valid_vectors(embeddings(spark, enumerate(matrix)))
    expected = np.abs(np.cov(matrix.T, bias=True) - np.eye(3)).max()
    assert identity_error(vectors_df, 3) == pytest.approx(expected)


def test_saved_whitening_applies_to_another_dataframe(spark, store):
    matrix = make_correlated_vectors(40, 5)
    whitened_df, whitening = fit(embeddings(spark, enumerate(matrix)), 3)
    whitening.save(store)
    subset_df, _ = filter_valid_vectors(embeddings(spark, enumerate(matrix[:4])))
    actual = [
        row.vector for row in sorted(Whitening.load(store).apply(subset_df).collect())
    ]
    np.testing.assert_allclose(
        actual, [row.vector for row in sorted(whitened_df.collect())[:4]]
    )


def test_task_retries_do_not_drop_or_duplicate_rows(spark, tmp_path):
    matrix = make_correlated_vectors(30, 3)
    failure_marker = tmp_path / "failed"
    whitened_df, _ = fit(
        inject_task_failure(
            embeddings(spark, enumerate(matrix)).coalesce(2), failure_marker
        )
    )
    assert_whitened(
        np.array([row.vector for row in sorted(whitened_df.collect())]), matrix
    )
    assert failure_marker.exists()


@pytest.mark.parametrize(
    "vectors", [[], INVALID_EMBEDDINGS[:-1], [[0.5, 1]], [[0.3, 1]] * 3]
)
def test_job_returns_no_rows_when_input_has_no_variance(spark, tmp_path, vectors):
    assert run_job(spark, tmp_path, enumerate(vectors)) == []


def test_deviation_is_null_on_bigint_overflow(spark, tmp_path):
    rows = run_job(spark, tmp_path, [(1, [1e12]), (2, [-1e12])])
    assert [(row.deviation, row.whitened) for row in rows] == [(None, 1), (None, -1)]


@pytest.mark.parametrize("n", [7, 60_000_001, 8_000_000_011])
def test_deviations_are_exact_for_any_vector_count(spark, n):
    rng = np.random.default_rng(n)
    centre = np.array([1_000_000, -1_000_000, 0, 3] * 16)
    matrix = centre + rng.integers(-200, 200, (20, 64))
    sums = n * centre + rng.integers(-3 * n, 3 * n, 64)
    vectors_df = embeddings(spark, enumerate(matrix.astype(float))).toDF(
        "vec_id", "vector"
    )
    totals = VectorTotals(n, sums.astype(float))
    result_df = with_deviation_terms(vectors_df, totals).selectExpr(
        "vec_id", deviation_sql(totals)
    )
    expected = ((n * matrix.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    assert dict(result_df.collect()) == dict(enumerate(expected))


def test_wide_deviation_supports_values_beyond_bigint_range(spark, tmp_path):
    rows = run_job(spark, tmp_path, enumerate([[2.0**24], [-(2.0**24)]] * 2))
    assert {(row.deviation, row.wide_deviation) for row in rows} == {(None, 2**64)}


def test_job_matches_numpy(spark, sample_data):
    embeddings_df = read_corpus_table(spark, sample_data, "embeddings")
    ids, vectors = zip(
        *sorted(embeddings_df["vec_id", "embedding"].collect()), strict=True
    )
    quantized = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    result_df = whitened_embeddings(spark, sample_data)
    actual = result_df.toPandas().pivot(index="vec_id", columns="component")

    expected_types = "bigint int bigint bigint double double double decimal(38,0)"
    assert " ".join(dict(result_df.dtypes).values()) == expected_types
    assert tuple(actual.index) == ids and list(actual["n"].columns) == list(
        range(1, 33)
    )
    assert_whitened(actual["whitened"].to_numpy(), quantized)
    deviations = ((len(ids) * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    assert (actual["deviation"].T == deviations).all(axis=None)
    assert (actual["wide_deviation"].map(int).T == deviations).all(axis=None)
    variances = np.linalg.eigvalsh(np.cov(quantized.T, bias=True))[::-1]
    assert np.allclose(actual["explained"], variances[:32] / variances.sum(), rtol=1e-9)
    assert (actual["n"] == len(ids)).all(axis=None)
    assert 0 < actual["identity_error"].max(axis=None) < 1e-10
