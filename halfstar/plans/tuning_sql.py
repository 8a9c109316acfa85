"""DuckDB SQL reference queries for the grid search jobs."""

from halfstar.plans.inputs_sql import (
    TERM_KEY_COLUMNS,
    RMSE,
    copies,
    explode_genres_sql,
    fit,
    predict_sql,
)

_GRID = f"{[i / 4 for i in range(40, 61)]}::DOUBLE[]"
_FITS = fit(copies(explode_genres_sql("ratings"), _GRID), ("model",) * 4)


def _rmse_curve_sql(table: str) -> str:
    return f"""(
        SELECT lam, count(prediction) AS n_scored, {RMSE} AS rmse
        FROM (SELECT unnest({_GRID}) AS lam)
        LEFT JOIN {predict_sql(copies(explode_genres_sql(table), _GRID))} ON model = lam
        GROUP BY lam)"""


LAMBDA_SWEEP = f"""
    WITH {_FITS}
    SELECT *, rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse, lam) = 1 AS is_best
    FROM {_rmse_curve_sql("test_ratings")}"""

TUNE_AND_VALIDATE = f"""
    WITH {_FITS}
    SELECT lam, test.rmse AS test_rmse, validation.rmse AS validation_rmse, validation.n_scored
    FROM {_rmse_curve_sql("test_ratings")} test JOIN {_rmse_curve_sql("validation_ratings")} validation USING (lam)
    ORDER BY test_rmse, lam LIMIT 1"""

_EFFECTS = "".join(
    f"""
        UNION ALL
        SELECT '{term}', {term}_key::VARCHAR, {term}_effect, {term}_model FROM {term}_effects"""
    for term in TERM_KEY_COLUMNS
)

RELEASE_TUNED_MODEL = f"""
    WITH {_FITS},
    best AS ({TUNE_AND_VALIDATE}),
    effects AS (
        SELECT 'mean' AS term, NULL::VARCHAR AS level, mu AS effect, lam
        FROM best LEFT JOIN means ON model = lam {_EFFECTS})
    SELECT effects.*, validation_rmse FROM effects JOIN best USING (lam)"""
