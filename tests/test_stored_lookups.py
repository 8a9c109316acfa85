"""Test that fitting avoids extra shuffles and writes when lookups are too large to broadcast."""

import re
from dataclasses import replace

import pytest

from halfstar.jobs import JOBS
from halfstar.models.fitting import MIN_CORES, ModelFamily, fit_model
from halfstar.models.tuning import build_grid_models
from halfstar.operators.lookup import (
    MAX_BROADCAST_BYTES_KEY,
    join_lookups,
    build_file_backed_lookup,
)
from halfstar.operators.side_table import SideTable
from tests.checks import assert_same_rows


@pytest.fixture
def copied(monkeypatch):
    """Record the join key of each user or movie lookup that is rewritten as a side table."""
    join_keys, original_of = [], SideTable.of

    def record_copy(df, key, n_bytes):
        join_keys.extend({key} & {"user_id", "movie_id"})
        return original_of(df, key, n_bytes)

    monkeypatch.setattr(SideTable, "of", record_copy)
    return join_keys


def make_many_users_tables(spark, n_partitions):
    """Return ratings and movies DataFrames for 500 users and five movies."""
    ratings_df = spark.range(2000, numPartitions=n_partitions).selectExpr(
        "id DIV 4 AS user_id",
        "id % 5 AS movie_id",
        "1 + id % 7 / 2 AS rating",
        "id AS rated_at",
    )
    feature_exprs = (
        "int(1960 + id) AS release_year",
        "array('Drama', string(id)) AS genre_list",
    )
    return ratings_df, spark.range(5).selectExpr("id AS movie_id", *feature_exprs)


def test_join_with_derived_columns_reuses_original_files(
    spark, as_if_middle_sized, copied
):
    key_expr = (
        f"CASE id WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id + {2**60} END AS user_id"
    )
    df = spark.range(30, numPartitions=2).selectExpr(key_expr)
    lookup_df = spark.range(20, numPartitions=1).selectExpr(
        key_expr, "id AS x", "'unused' AS y"
    )
    lookup = (
        build_file_backed_lookup(lookup_df, "user_id")[0]
        .derive(["x"], "x + 1 AS x")
        .drop("y")
    )
    lookup = lookup.derive(["x"], "x * 2 AS z")
    expected_df = df.join(lookup_df, "user_id", "left").selectExpr(
        "user_id", "(x + 1) * 2"
    )
    assert_same_rows(join_lookups(df, lookup).collect(), expected_df.collect())
    assert copied == []


def test_lookup_with_replaced_rows_ignores_stale_files(spark, as_if_middle_sized):
    lookup, _ = build_file_backed_lookup(
        spark.range(3).selectExpr("id", "id AS x"), "id"
    )
    new_lookup = replace(lookup, rows=spark.range(3).selectExpr("id", "id + 5 AS x"))
    assert sorted(join_lookups(spark.range(3), new_lookup).collect()) == [
        (0, 5),
        (1, 6),
        (2, 7),
    ]


def test_movie_aggregation_coalesces_to_one_partition_per_core(spark, planned):
    n_cores = max(spark.sparkContext.defaultParallelism, MIN_CORES)
    assert (
        fit_model(*make_many_users_tables(spark, 10 * n_cores), through="movie").n_rows
        == 4000
    )
    assert any(
        re.search(rf"partial_sum.*\n.*Coalesce {n_cores}\n", plan) for plan in planned
    )


def test_fit_with_many_users_and_few_movies_does_not_shuffle_ratings(
    spark, planned, request
):
    def fit_coefficients():
        family = ModelFamily(*make_many_users_tables(spark, 2), build_grid_models())
        return family.model(12.0).coefficients().collect()

    expected = fit_coefficients()
    request.getfixturevalue("as_if_middle_sized")
    spark.conf.set(MAX_BROADCAST_BYTES_KEY, 20_000)
    assert_same_rows(fit_coefficients(), expected)
    assert any("add_values" in plan for plan in planned)
    assert not any("_salt" in plan for plan in planned)


def test_model_release_copies_only_loaded_user_lookup(
    spark, as_if_middle_sized, awkward_data, copied
):
    assert JOBS["release_tuned_model"](spark, awkward_data).collect()
    # A saved model stores its keys as strings, so its files cannot be reused as a side table.
    assert copied == ["user_id"]


@pytest.mark.parametrize(
    "name",
    [
        "continuous_lambda_search",
        "refit_on_development",
        "tune_and_validate",
        "genre_combination_model",
        "unscored_rows_audit",
        "model_step_gains",
        "lambda_sweep",
        "effect_ablation",
        "error_by_support",
        "model_comparison",
        "rmse_confidence_interval",
        "approx_error_quantiles",
        "error_by_segment",
        "prediction_calibration",
        "refresh_model",
    ],
)
def test_large_lookups_are_not_written_twice(
    spark, as_if_middle_sized, awkward_data, copied, name
):
    assert JOBS[name](spark, awkward_data).collect()
    assert copied == []
