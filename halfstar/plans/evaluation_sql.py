"""DuckDB reference queries for the evaluation jobs."""

from halfstar.plans.inputs_sql import (
    TERM_KEY_COLUMNS,
    RMSE,
    SCORE_AGGREGATES,
    IS_VALID_RATING,
    copies,
    explode_genres_sql,
    with_features_sql,
    final_predictions_sql,
    fit,
    union_with_labels,
    predict_sql,
)

_STEPS = (
    ("mean rating", 0, 0),
    ("movie effect", 0, 1),
    ("shrunk movie effect", 1.5, 1),
    ("shrunk movie and user effects", 1.5, 2),
    ("shrunk movie, user and age effects", 1.5, 3),
    ("shrunk movie, user, age and genre effects", 1.5, 4),
    ("final model", 13.5, 4),
)


def _predictions_sql(step: int) -> str:
    _, lam, n_terms = _STEPS[step - 1]
    prediction = " + ".join(
        ["mu", *(f"{term}_effect" for term in list(TERM_KEY_COLUMNS)[:n_terms])]
    )
    return (
        f"(SELECT * REPLACE ({prediction} AS prediction) FROM warm WHERE model = {lam})"
    )


def _rmse_sql(step: int) -> str:
    return f"""
        SELECT {step} AS step, '{_STEPS[step - 1][0]}' AS method,
               count(prediction) AS n_scored, {RMSE} AS rmse
        FROM {_predictions_sql(step)}"""


def _gain_sql(step: int) -> str:
    previous_loss, current_loss = (
        f"""(SELECT user_id, count(*) AS n, sum((rating - prediction) ** 2) AS loss
             FROM {_predictions_sql(model_step)} WHERE age_rows > 0 AND genre_rows > 0 GROUP BY user_id)"""
        for model_step in (step - 1, step)
    )
    return f"""
        SELECT {step} AS step, '{_STEPS[step - 1][0]}' AS method,
               coalesce(sum(n), 0)::BIGINT AS n_scored, any_value(overall) AS gain,
               sqrt(count(*) * var_samp(saved - n * overall)) / sum(n) AS standard_error
        FROM (SELECT n, a.loss - b.loss AS saved, sum(saved) OVER () / sum(n) OVER () AS overall
              FROM {previous_loss} a JOIN {current_loss} b USING (user_id, n))"""


def _genre_combinations_sql(table: str) -> str:
    return copies(
        f"(SELECT *, genres AS genre FROM {with_features_sql(table)} WHERE {IS_VALID_RATING})"
    )


MEAN_RATING_BASELINE = f"""
    WITH training AS {explode_genres_sql("ratings")}
    SELECT (SELECT count(*) FROM training) AS n_train, (SELECT avg(rating) FROM training) AS mu,
           count(*) AS n_scored, {RMSE} AS rmse
    FROM (SELECT *, (SELECT avg(rating) FROM training) AS prediction
          FROM {explode_genres_sql("test_ratings")})
    WHERE user_id IN (SELECT user_id FROM training)
      AND movie_id IN (SELECT movie_id FROM training)"""

_WARM_ROWS_CTE = f"""
    WITH {fit(copies(explode_genres_sql("ratings"), "[0, 1.5, 13.5]"), ("model",) * 4)},
    warm AS (
        FROM {predict_sql(copies(explode_genres_sql("test_ratings"), "[0, 1.5, 13.5]"))}
        WHERE movie_rows > 0 AND user_rows > 0)"""

MODEL_COMPARISON = _WARM_ROWS_CTE + " UNION ALL ".join(
    map(_rmse_sql, range(1, len(_STEPS) + 1))
)
MODEL_STEP_GAINS = _WARM_ROWS_CTE + " UNION ALL ".join(
    map(_gain_sql, range(2, len(_STEPS) + 1))
)

VALIDATE_FINAL_MODEL = f"""
    SELECT {SCORE_AGGREGATES}, coalesce(rmse < 0.8649, false) AS meets_target
    FROM {final_predictions_sql("validation_ratings")}"""

PER_RATING_RMSE = f"""
    WITH expanded AS
        {final_predictions_sql("(SELECT *, row_number() OVER () AS serial FROM validation_ratings)")},
    averaged AS (SELECT serial, rating, avg(prediction) AS prediction FROM expanded GROUP BY ALL)
    SELECT count(prediction) AS n_expanded, {RMSE} AS rmse_expanded,
           (SELECT count(prediction) FROM averaged) AS n_ratings,
           (SELECT {RMSE} FROM averaged) AS rmse_per_rating
    FROM expanded"""

REFIT_ON_DEVELOPMENT = union_with_labels(
    "trained_on",
    {
        label: f"""
            WITH {fit(copies(explode_genres_sql(source)))}
            SELECT {SCORE_AGGREGATES} FROM {predict_sql(copies(explode_genres_sql("validation_ratings")))}"""
        for label, source in (
            ("train", "ratings"),
            ("development", "(FROM ratings UNION ALL FROM test_ratings)"),
        )
    },
)

GENRE_COMBINATION_MODEL = union_with_labels(
    "subset",
    {
        subset: f"""
            WITH {fit(_genre_combinations_sql("ratings"))}
            SELECT {SCORE_AGGREGATES} FROM {predict_sql(_genre_combinations_sql(f"{subset}_ratings"))}"""
        for subset in ("test", "validation")
    },
)

EFFECT_ABLATION = union_with_labels(
    "left_out",
    {
        ablated_term: f"""
            WITH {fit(lams=["NULL" if term == ablated_term else 13.5 for term in TERM_KEY_COLUMNS])}
            SELECT count(prediction) AS n_scored, {RMSE} AS rmse
            FROM {predict_sql(copies(explode_genres_sql("test_ratings")))}"""
        for ablated_term in ("none", *TERM_KEY_COLUMNS)
    },
)

_EARLIER_YEARS = "(FROM dated JOIN years ON review_year < model)"

YEARLY_BACKTEST = f"""
    WITH dated AS (FROM {explode_genres_sql("ratings")} WHERE rated_at IS NOT NULL),
    years AS (SELECT DISTINCT review_year AS model FROM dated),
    {fit(_EARLIER_YEARS)}
    SELECT review_year, {SCORE_AGGREGATES} FROM {predict_sql("(SELECT *, review_year AS model FROM dated)")}
    WHERE review_year > (SELECT min(model) FROM years) GROUP BY review_year"""
