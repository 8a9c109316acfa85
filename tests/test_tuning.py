"""Test lambda tuning against a brute-force search."""

import numpy as np
import pytest

from halfstar.models.tuning import LAMBDA_GRID, PER_EFFECT_GRID
from halfstar.plans import tuning
from halfstar.plans.inputs_sql import IS_VALID_RATING
from tests import brute_force
from tests.checks import assert_same_rows, query_rows


@pytest.fixture(scope="module")
def score(awkward_data):
    train = brute_force.read_expanded_ratings(awkward_data, "ratings")
    test = brute_force.read_expanded_ratings(awkward_data, "test_ratings")
    return lambda lams: brute_force.score(train, test, lams)


def test_cross_validation_matches_brute_force_on_stored_folds(
    spark, awkward_data, store
):
    curve = tuning.cross_validate_lambda(spark, awkward_data, store.folder).collect()
    valid_rows = query_rows(awkward_data, f"FROM ratings WHERE {IS_VALID_RATING}")
    assert_same_rows(store.read("folds").drop("fold").collect(), valid_rows)
    fold_sizes = dict(store.read("folds").groupBy("fold").count().collect())
    assert fold_sizes == pytest.approx(
        dict.fromkeys(range(5), len(valid_rows) / 5), rel=0.2
    )

    ratings = brute_force.read_expanded_ratings(
        awkward_data, f"'{store.current_path('folds')}/*.parquet'"
    )
    splits = [
        (ratings[ratings["fold"] != fold], ratings[ratings["fold"] == fold])
        for fold in range(5)
    ]
    expected = []
    for lam in LAMBDA_GRID:
        errors = np.concatenate(
            [
                test["rating"] - brute_force.predict(train, test, [lam] * 4)
                for train, test in splits
            ]
        )
        n_scored = np.count_nonzero(~np.isnan(errors))
        expected.append(
            (lam, len(ratings), n_scored, brute_force.root_mean_square(errors))
        )
    assert_same_rows(curve, expected)


def test_continuous_search_is_no_worse_than_grid_search(spark, awkward_data, score):
    best = tuning.continuous_lambda_search(spark, awkward_data).first()
    assert best[1:] == pytest.approx(score([best.lam] * 4), rel=1e-9)
    grid = np.clip(
        [*np.linspace(0, 100, 51), *(best.lam + np.linspace(-0.5, 0.5, 21))], 0, 100
    )
    assert best.rmse <= min(score([lam] * 4)[1] for lam in grid) * (1 + 1e-8)


def test_per_effect_lambdas_are_coordinate_wise_optimal(spark, awkward_data, score):
    *lams, n_scored, rmse = tuning.per_effect_lambda_search(spark, awkward_data).first()
    assert set(lams) <= set(PER_EFFECT_GRID)
    assert (n_scored, rmse) == pytest.approx(score(lams), rel=1e-9)
    assert rmse <= score([13.5] * 4)[1]
    for axis in range(4):
        for lam in PER_EFFECT_GRID:
            assert score([*lams[:axis], lam, *lams[axis + 1 :]])[1] >= rmse - 1e-5
