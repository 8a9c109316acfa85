"""Hyperparameter search for the regularisation lambdas that minimise RMSE on held-out ratings."""

from collections.abc import Sequence

import numpy as np
from numpy.polynomial import Chebyshev
from numpy.polynomial.chebyshev import chebpts2
from pyspark.sql import DataFrame, Row

from halfstar.functions.literals import sql_array, sql_double
from halfstar.models.effects import FINAL_LAMBDA
from halfstar.models.fitting import ModelFamily, Penalties, uniform
from halfstar.operators.ordering import ascending_nulls_last, top_k_rows

LAMBDA_GRID = tuple(10 + 0.25 * step for step in range(21))
PER_EFFECT_GRID = tuple(1.5 * step for step in range(21))


def build_grid_models(grid: Sequence[float] = LAMBDA_GRID) -> list[Penalties]:
    """Return uniform penalties for the four effects, one set per distinct lambda in `grid`."""
    if not grid:
        raise ValueError("A grid needs at least one lambda")
    return [uniform(float(lam)) for lam in sorted(set(grid))]


def score_models(
    family: ModelFamily,
    ratings: DataFrame,
    models: Sequence[Penalties],
    subset: int | str = 0,
) -> DataFrame:
    """Evaluate models that share the same terms in a single pass.

    Returns `penalties`, `n_rows`, `n_scored` and `rmse` for each model.
    """
    n_scored_sql = f"count({family.prediction(models[0], subset)})"
    scores_sql = sql_array(
        f"""struct(
            {sql_array(map(sql_double, model))} AS penalties,
            count(*) AS n_rows,
            {n_scored_sql} AS n_scored,
            sqrt(sum(pow(rating - {family.prediction(model, subset)}, 2)) / {n_scored_sql}) AS rmse)"""
        for model in models
    )
    return (
        family.attach(ratings)
        .selectExpr(f"{scores_sql} AS scores")
        .selectExpr("inline(scores)")
    )


def lambda_curve(
    family: ModelFamily,
    ratings: DataFrame,
    grid: Sequence[float],
    subset: int | str = 0,
) -> DataFrame:
    """Return `lam`, `n_rows`, `n_scored`, `rmse` and `is_best` for each lambda in `grid`.

    `family` must include the models from `build_grid_models`. Ties go to the smaller lambda.
    If there are no predictions, no lambda is marked as best.
    """
    curve = score_models(family, ratings, build_grid_models(grid), subset).selectExpr(
        "penalties[0] AS lam", "n_rows", "n_scored", "rmse"
    )
    ranked = top_k_rows(curve, ascending_nulls_last("rmse", "lam"), len(grid))
    return ranked.selectExpr(
        *curve.columns, "position = 1 AND rmse IS NOT NULL AS is_best"
    )


def select_best_lambda(curve: DataFrame) -> Row:
    """Return the lambda curve row with the lowest RMSE, falling back to the smallest lambda."""
    return curve.orderBy(*ascending_nulls_last("rmse", "lam")).first()


def search_continuous(
    train: DataFrame,
    test: DataFrame,
    catalogue: DataFrame,
    max_lambda: float = 100,
    n_nodes: int = 17,
) -> float:
    """Find the lambda in [0, `max_lambda`] with the lowest test error in a single sweep.

    The squared error is a rational function of lambda with poles at or below -1. As a function of
    log(1 + lambda) it is smooth enough to be closely approximated by a polynomial interpolated at
    a few Chebyshev nodes, so that polynomial is minimised instead.
    """
    nodes = np.log1p(max_lambda) * (chebpts2(n_nodes) + 1) / 2
    scores = _fit_and_score(
        train, test, catalogue, [uniform(lam) for lam in np.expm1(nodes)]
    )
    rmses = [score.rmse for _, score in sorted(scores.items())]
    if None in rmses:
        return min(FINAL_LAMBDA, max_lambda)
    polynomial = Chebyshev.fit(nodes, np.square(rmses), n_nodes - 1)
    candidates, squared_errors = polynomial.linspace(100_001)
    return float(
        np.clip(np.expm1(candidates[np.argmin(squared_errors)]), 0, max_lambda)
    )


def search_per_effect(
    train: DataFrame,
    test: DataFrame,
    catalogue: DataFrame,
    grid: Sequence[float] = PER_EFFECT_GRID,
    tolerance: float = 5e-6,
) -> Row:
    """Tune the four per-effect lambdas by coordinate search and return the final score row.

    Each iteration fits all single-lambda changes on `grid` in one batch, then applies the best
    change for all four lambdas at once. If that joint update is worse than the best model so far,
    the search resumes from that model, which prevents cycles. It converges when no single change
    improves the RMSE by more than `tolerance`.
    """
    initial = current = uniform(FINAL_LAMBDA)
    scores: dict[Penalties, Row] = {}

    def get_rmse(model: Penalties) -> float:
        return scores[model].rmse or 0.0

    while True:
        best_rmse = min(map(get_rmse, scores), default=np.inf)
        candidates_by_axis = [
            [current, *((*current[:axis], lam, *current[axis + 1 :]) for lam in grid)]
            for axis in range(len(current))
        ]
        unscored = sorted(
            {model for candidates in candidates_by_axis for model in candidates}
            - scores.keys()
        )
        if unscored:
            scores |= _fit_and_score(train, test, catalogue, unscored)
        best_by_axis = [
            min(candidates, key=get_rmse) for candidates in candidates_by_axis
        ]
        if get_rmse(current) <= min(
            get_rmse(initial), min(map(get_rmse, best_by_axis)) + tolerance
        ):
            return scores[current]
        if get_rmse(current) <= best_rmse:
            current = tuple(model[axis] for axis, model in enumerate(best_by_axis))
        else:
            current = min(scores, key=get_rmse)


def _fit_and_score(
    train: DataFrame, test: DataFrame, catalogue: DataFrame, models: Sequence[Penalties]
) -> dict[Penalties, Row]:
    scores = score_models(ModelFamily(train, catalogue, models), test, models)
    return {tuple(score.penalties): score for score in scores.collect()}
