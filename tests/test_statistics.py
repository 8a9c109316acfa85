"""Test quantiles, histograms and LOESS curves against known values and NumPy."""

import math

import numpy as np
import pytest

from halfstar.functions.literals import local_table
from halfstar.operators.histogram import compute_log_histogram
from halfstar.operators.smoothing import loess, student_t_quantile
from halfstar.plans.exploration import age_trend_bands
from halfstar.plans.exploration_sql import AGE_RATING_STATS
from tests.checks import query_pandas


def make_double_column_df(spark, values):
    return local_table(spark, [[value] for value in values], "x double")


def smooth(spark, values):
    points_df = local_table(spark, enumerate(values), "x int, y double").selectExpr(
        "*", "'a' series"
    )
    return loess(points_df, "series", "x", "y").orderBy("point").collect()


def local_regression_weights(x, x0):
    """Return each observation's weight in the tricube-weighted quadratic fit at `x0`."""
    distance = np.abs(x - x0)
    bandwidth = np.sort(distance)[math.floor(0.75 * len(x)) - 1]
    weights = np.where(distance < bandwidth, (1 - (distance / bandwidth) ** 3) ** 3, 0)
    return np.polyfit(x - x0, np.eye(len(x)), 2, w=np.sqrt(weights))[-1]


def test_log_histogram_includes_empty_bins(spark):
    df = make_double_column_df(
        spark, [1.0, 2.0, 10.0, 100.0, 1000.0, 0.0, -1.0, None, math.nan]
    )
    bins = sorted(compute_log_histogram(df, "x", "n").collect())
    assert [row.n for row in bins] == [
        bin_index in (0, 3, 10, 19, 29) for bin_index in range(30)
    ]
    assert bins[3].lower_edge < 2 <= bins[3].upper_edge == bins[4].lower_edge


@pytest.mark.parametrize(
    ("degrees", "expected"),
    [(1, 12.706204736), (2, 4.302652730), (10, 2.228138852), (100, 1.983971519)],
)
def test_student_t_quantiles_match_reference_values(degrees, expected):
    assert student_t_quantile(0.975, degrees) == pytest.approx(expected, abs=1e-8)


def test_loess_reproduces_quadratic(spark):
    for row in smooth(spark, [2.0 - x + 0.5 * x**2 for x in range(12)]):
        assert row.fit == pytest.approx(2 - row.x + 0.5 * row.x**2)
        assert row.se == pytest.approx(0, abs=1e-9)


def test_loess_returns_nulls_for_too_few_observations(spark):
    assert {row[3:] for row in smooth(spark, [3.0, 1.0, 4.0, 1.0, 5.0])} == {
        (None, None, None)
    }
    # Six observations are interpolated, leaving no degrees of freedom for the standard error.
    curve = smooth(spark, [3.0, 1.0, 4.0, 1.0, 5.0, 9.0])
    assert curve[0].fit == pytest.approx(3)
    assert {(row.se, row.half_width) for row in curve} == {(None, None)}


def test_trend_bands_match_numpy_reference(spark, sample_data):
    bands = age_trend_bands(spark, sample_data).toPandas().sort_values("point")
    stats = query_pandas(sample_data, AGE_RATING_STATS).dropna()
    x = stats["movie_age"].to_numpy(float)
    grid = np.linspace(x.min(), x.max(), 80)
    hat, grid_weights = (
        np.array([local_regression_weights(x, x0) for x0 in points])
        for points in (x, grid)
    )
    dof = len(x) - 2 * np.trace(hat) + np.trace(hat.T @ hat)
    for series, column in (("mean", "avg_rating"), ("count", "n_rows")):
        y = stats[column].to_numpy(float)
        se = np.sqrt((grid_weights**2).sum(axis=1) * ((y - hat @ y) ** 2).sum() / dof)
        expected = [grid, grid_weights @ y, se, se * student_t_quantile(0.975, dof)]
        actual = bands.loc[
            bands["series"] == series, ["movie_age", "fit", "se", "half_width"]
        ]
        np.testing.assert_allclose(actual.T, expected, rtol=1e-8)
