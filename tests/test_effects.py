"""Test the additive effects model: fitting, persistence and bootstrap confidence intervals."""

import numpy as np
import pandas as pd
import pytest

from halfstar.functions.literals import local_table
from halfstar.functions.metrics import score_columns
from halfstar.models.effects import EffectsModel
from halfstar.models.fitting import fit_model
from halfstar.operators.bootstrap import bootstrap_rmse
from halfstar.plans.evaluation import rmse_confidence_interval
from halfstar.plans.inputs import fit_on_history, read_catalogue
from halfstar.sources.tables import RATING_SCHEMA
from tests import brute_force
from tests.checks import assert_same_rows
from tests.datasets import seconds


def make_ratings_with_years(spark, rows):
    return local_table(
        spark, [(*row[:3], seconds(row[3])) for row in rows], RATING_SCHEMA
    )


@pytest.fixture
def worked_example(spark):
    ratings = [
        (1, 10, 5.0, 2000),
        (2, 10, 4.0, 2001),
        (1, 20, 2.0, 2001),
        (2, 20, 1.0, 2001),
    ]
    movies = [(10, 2000, ["A", "B"]), (20, 2000, ["B"])]
    schema = "movie_id bigint, release_year int, genre_list array<string>"
    return make_ratings_with_years(spark, ratings), local_table(spark, movies, schema)


def test_coefficients_and_score_match_worked_example(spark, worked_example):
    model = fit_model(*worked_example, lam=2)
    assert_same_rows(
        model.coefficients().collect(),
        [
            ("mean", None, 6, 7 / 2),
            ("movie", "10", 4, 2 / 3),
            ("movie", "20", 2, -1.0),
            ("user", "1", 3, 7 / 30),
            ("user", "2", 3, -11 / 30),
            ("age", "0", 2, 3 / 10),
            ("age", "1", 4, -11 / 45),
            ("genre", "A", 2, 67 / 360),
            ("genre", "B", 4, -19 / 180),
        ],
    )
    test_df = make_ratings_with_years(
        spark, [(1, 10, 4.5, 2001), (2, 20, 2.0, 2000), (2, 20, 3.0, 2007)]
    )
    score = model.predict(test_df).agg(*score_columns()).first()
    assert tuple(score) == pytest.approx((4, 3, 0.334169), abs=1e-6)


def test_rejects_negative_lambda(worked_example):
    with pytest.raises(ValueError, match="negative"):
        fit_model(*worked_example, lam=-1)


@pytest.mark.parametrize("through", ["movie", "genre"])
def test_model_save_and_load_round_trip(spark, awkward_data, store, through):
    model = fit_on_history(spark, awkward_data, through=through)
    model.save(store)
    loaded = EffectsModel.load(store, read_catalogue(spark, awkward_data))
    assert (loaded.mu, loaded.lam, list(loaded.tables)) == (
        model.mu,
        13.5,
        list(model.tables),
    )
    assert set(loaded.coefficients().collect()) == set(model.coefficients().collect())


def test_confidence_interval_matches_numpy_bootstrap(spark, sample_data):
    validation = brute_force.read_expanded_ratings(sample_data, "validation_ratings")
    train = brute_force.read_expanded_ratings(sample_data, "ratings")
    squared_errors = (
        validation["rating"] - brute_force.predict(train, validation, [13.5] * 4)
    ) ** 2
    sums, counts = (
        squared_errors.dropna().groupby(level=0).agg(["sum", "size"]).to_numpy().T
    )
    rng = np.random.default_rng(0)
    resamples = (rng.integers(len(sums), size=len(sums)) for _ in range(4000))
    rmse_samples = [
        np.sqrt(sums[indices].sum() / counts[indices].sum()) for indices in resamples
    ]
    low, high = np.percentile(rmse_samples, [2.5, 97.5])

    interval = rmse_confidence_interval(spark, sample_data).first()
    assert interval[:2] == pytest.approx(
        (counts.sum(), np.sqrt(squared_errors.mean())), rel=1e-9
    )
    assert interval[2:] == pytest.approx((low, high), abs=0.1 * (high - low))


def test_resampling_is_independent_of_partitioning(spark):
    columns = (
        "xxhash64(id) AS ticket",
        "1L AS n_scored",
        "double(id % 7) AS squared_error",
    )
    partitioned_dfs = (
        spark.range(9000, numPartitions=n).selectExpr(*columns) for n in (1, 5)
    )
    first, second = (bootstrap_rmse(df, seed=1) for df in partitioned_dfs)
    assert first == second and first.rmse_low < first.rmse < first.rmse_high
