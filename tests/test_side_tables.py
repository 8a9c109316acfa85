"""Test that tables too large to broadcast are joined correctly without shuffling the ratings."""

import re

import pytest

from halfstar.jobs import JOBS
from halfstar.operators.lookup import (
    MAX_SIDE_TABLE_BYTES_KEY,
    join_lookups,
    build_lookup,
)
from tests.checks import assert_matches_sql, assert_same_rows, get_reference_sql


def assert_no_salted_shuffle(plans):
    assert any("add_values" in plan for plan in plans)
    assert not any(
        re.search(r"hashpartitioning\((user|movie)_id#\w+, _salt", plan)
        for plan in plans
    )


def test_side_table_join_matches_left_join_without_shuffle(spark, as_if_middle_sized):
    df = spark.range(900, numPartitions=3).selectExpr(
        "nullif(id % 60, 7) AS a", "id % 11 AS b"
    )
    dim_a_df = spark.range(70).selectExpr(
        "nullif(id % 50, 3) AS a", "array(string(id), NULL) AS x"
    )
    dim_b_df = spark.range(12).selectExpr("id % 9 AS b", "nullif(id / 2, 1) AS y")
    joined_df = join_lookups(
        df, build_lookup(dim_a_df, "a"), build_lookup(dim_b_df, "b")
    )
    expected_df = (
        df.join(dim_a_df, "a", "left")
        .join(dim_b_df, "b", "left")
        .select(*joined_df.columns)
    )
    assert "Exchange" not in joined_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(joined_df.collect(), expected_df.collect())


def test_lookup_over_size_limit_is_not_used_as_side_table(spark, as_if_middle_sized):
    lookup = build_lookup(
        spark.range(100).selectExpr("id AS key", "id AS value"), "key"
    )
    assert lookup.is_read_by_tasks
    spark.conf.set(MAX_SIDE_TABLE_BYTES_KEY, lookup.n_bytes - 1)
    assert not lookup.is_read_by_tasks


@pytest.mark.parametrize(
    "name",
    [
        "yearly_backtest",
        "refit_on_development",
        "tune_and_validate",
        "genre_combination_model",
        "unscored_rows_audit",
        "release_tuned_model",
        "model_step_gains",
        "lambda_sweep",
        "effect_ablation",
        "error_by_support",
        "model_comparison",
        "error_by_segment",
        "prediction_calibration",
        "refresh_model",
    ],
)
def test_fitting_and_scoring_do_not_shuffle_ratings(
    spark, as_if_middle_sized, awkward_data, planned, name
):
    assert_matches_sql(
        JOBS[name](spark, awkward_data), get_reference_sql(JOBS[name]), awkward_data
    )
    assert_no_salted_shuffle(planned)


@pytest.mark.parametrize(
    "name",
    [
        "continuous_lambda_search",
        "rmse_confidence_interval",
        "approx_error_quantiles",
    ],
)
def test_estimates_are_unchanged_with_side_tables(
    spark, awkward_data, planned, request, name
):
    expected = JOBS[name](spark, awkward_data).collect()
    request.getfixturevalue("as_if_middle_sized")
    assert_same_rows(JOBS[name](spark, awkward_data).collect(), expected)
    assert_no_salted_shuffle(planned)
