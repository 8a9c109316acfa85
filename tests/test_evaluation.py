"""Test evaluation and diagnostic jobs against pandas, independently of their reference SQL."""

import math
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from halfstar.models import fitting
from halfstar.plans import diagnostics, evaluation, replay
from tests import brute_force
from tests.brute_force import KEYS, MISSING, root_mean_square
from tests.checks import assert_same_rows

FINAL_MODEL_LAMBDAS = [13.5] * 4


@pytest.fixture(scope="module")
def train(awkward_data):
    return brute_force.read_expanded_ratings(awkward_data, "ratings")


@pytest.fixture(scope="module")
def held_out(awkward_data):
    splits = ("test", "validation")
    return {
        name: brute_force.read_expanded_ratings(awkward_data, f"{name}_ratings")
        for name in splits
    }


@pytest.fixture(scope="module")
def scored(train, held_out):
    df = held_out["test"].assign(
        prediction=brute_force.predict(train, held_out["test"], FINAL_MODEL_LAMBDAS)
    )
    return df.assign(error=df["rating"] - df["prediction"]).dropna(subset="prediction")


@pytest.fixture
def rows_of(spark, awkward_data):
    return lambda job: job(spark, awkward_data).fillna(MISSING).collect()


@pytest.mark.parametrize(
    "width", [fitting.MAX_SUMS_PER_SCAN, 6], ids=["one scan", "several"]
)
def test_yearly_backtest_trains_on_prior_years(rows_of, train, monkeypatch, width):
    monkeypatch.setattr(fitting, "MAX_SUMS_PER_SCAN", width)
    dated_df = train[train["review_year"] != MISSING]
    expected = []
    years = dated_df["review_year"].astype(int)
    for year in sorted(set(years))[1:]:
        prior_df = dated_df[years < year]
        current_df = dated_df[years == year]
        expected.append(
            (
                year,
                len(current_df),
                *brute_force.score(prior_df, current_df, FINAL_MODEL_LAMBDAS),
            )
        )
    assert_same_rows(rows_of(evaluation.yearly_backtest), expected)


def test_ablation_omits_one_effect_at_a_time(rows_of, train, held_out):
    terms = ("movie", "user", "age", "genre")
    lambdas = {
        omitted: [math.inf if term == omitted else 13.5 for term in terms]
        for omitted in ("none", *terms)
    }
    expected = [
        (omitted, *brute_force.score(train, held_out["test"], lambdas[omitted]))
        for omitted in lambdas
    ]
    assert_same_rows(rows_of(evaluation.effect_ablation), expected)


def test_refit_on_development_includes_test_split(rows_of, train, held_out):
    validation = held_out["validation"]
    training_sets = {
        "train": train,
        "development": pd.concat([train, held_out["test"]]),
    }
    expected = [
        (
            name,
            len(validation),
            *brute_force.score(training_sets[name], validation, FINAL_MODEL_LAMBDAS),
        )
        for name in training_sets
    ]
    assert_same_rows(rows_of(evaluation.refit_on_development), expected)


def test_genre_combination_model_uses_full_genre_list_as_key(rows_of, train, held_out):
    def collapse_genres(exploded_df):
        ratings_df = exploded_df[~exploded_df.index.duplicated()]
        return ratings_df.assign(genre=ratings_df["genres"].fillna(MISSING))

    collapsed_train = collapse_genres(train)
    splits = {name: collapse_genres(df) for name, df in held_out.items()}
    expected = [
        (
            name,
            len(splits[name]),
            *brute_force.score(collapsed_train, splits[name], FINAL_MODEL_LAMBDAS),
        )
        for name in splits
    ]
    assert_same_rows(rows_of(evaluation.genre_combination_model), expected)


def test_step_gain_standard_errors_are_clustered_by_user(rows_of, train, scored):
    lambdas_by_step = [
        [],
        [0],
        [1.5],
        [1.5] * 2,
        [1.5] * 3,
        [1.5] * 4,
        FINAL_MODEL_LAMBDAS,
    ]
    predictions = (
        brute_force.predict(train, scored, lambdas) for lambdas in lambdas_by_step
    )
    squared_errors = [
        (scored["rating"] - prediction) ** 2 for prediction in predictions
    ]
    expected = []
    for step, (before, after) in enumerate(pairwise(squared_errors), start=2):
        gains = before - after
        user_sums = (gains - gains.mean()).groupby(scored["user_id"].to_numpy()).sum()
        standard_error = math.sqrt(len(user_sums) * user_sums.var()) / len(gains)
        expected.append((step, len(gains), float(gains.mean()), standard_error))
    assert_same_rows(
        [(row[0], *row[2:]) for row in rows_of(evaluation.model_step_gains)], expected
    )


def test_errors_by_segment(rows_of, scored):
    expected = [
        (segment, level, len(errors), float(errors.mean()), root_mean_square(errors))
        for segment, key in {
            "genre": "genre",
            "age": "movie_age",
            "year": "review_year",
        }.items()
        for level, errors in scored.groupby(key)["error"]
    ]
    assert_same_rows(rows_of(diagnostics.error_by_segment), expected)


def test_errors_by_support(rows_of, train, scored):
    errors_df = scored.assign(
        plain=scored["rating"] - brute_force.predict(train, scored, [0] * 4)
    )
    expected = []
    for entity in ("movie", "user"):
        counts = errors_df[f"{entity}_id"].map(train[f"{entity}_id"].value_counts())
        for support, group in errors_df.groupby(
            [10 ** (len(str(n)) - 1) for n in counts]
        ):
            rmse_values = map(root_mean_square, (group["plain"], group["error"]))
            expected.append((entity, support, len(group), *rmse_values))
    assert_same_rows(rows_of(diagnostics.error_by_support), expected)


def test_unscored_rows_are_counted_by_missing_key(rows_of, train, held_out):
    expected = []
    for name, df in held_out.items():
        is_unseen = np.array([~df[key].isin(train[key]) for key in KEYS])
        counts = [*is_unseen.sum(axis=1).tolist(), int(is_unseen.any(axis=0).sum())]
        expected.append((name, len(df), *counts))
    assert_same_rows(rows_of(diagnostics.unscored_rows_audit), expected)


def test_calibration_buckets(rows_of, scored):
    expected = [
        (
            bucket,
            len(group),
            *group[["prediction", "rating"]].mean(),
            root_mean_square(group["error"]),
        )
        for bucket, group in scored.groupby(
            [math.floor(2 * value) for value in scored["prediction"]]
        )
    ]
    assert_same_rows(rows_of(diagnostics.prediction_calibration), expected)


def test_point_in_time_effects_use_only_earlier_timestamps(rows_of, train):
    dated_df = train[~train.index.duplicated()].dropna(subset="rated_at")
    expected = []
    history = []
    for _, group in dated_df.groupby("rated_at")[["user_id", "movie_id", "rating"]]:
        mu, current_rows = (
            float(np.mean([row[2] for row in history])) if history else None
        ), []
        for user, movie, rating in group.itertuples(index=False):
            movie_residuals = [row[2] - mu for row in history if row[1] == movie]
            user_residuals = [row[3] for row in history if row[0] == user]
            movie_effect, user_effect = (
                sum(x) / (len(x) + 13.5) for x in (movie_residuals, user_residuals)
            )
            effects = (
                len(movie_residuals),
                movie_effect,
                len(user_residuals),
                user_effect,
            )
            expected.append(
                (user, movie, mu, *effects, mu and mu + movie_effect + user_effect)
            )
            current_rows.append(
                (user, movie, rating, rating - mu - movie_effect if history else 0)
            )
        history += current_rows
    actual = [(*row[:2], *row[4:]) for row in rows_of(replay.point_in_time_effects)]
    assert_same_rows(actual, expected)
