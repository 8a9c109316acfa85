"""DuckDB SQL reference queries for the modelling jobs."""

from halfstar.plans.inputs_sql import (
    TERM_KEY_COLUMNS,
    RATING_COLUMNS_SQL,
    coefficients,
    explode_genres_sql,
    final_predictions_sql,
    fit,
)


def _trial_effects_sql(term: str) -> str:
    return f"""
        WITH {fit(lams=(1.5,) * 4)}
        SELECT {term}_key AS {TERM_KEY_COLUMNS[term]}, {term}_rows AS n_rows, {term}_effect AS effect
        FROM {term}_effects"""


MOVIE_EFFECTS = f"""
    SELECT movie_id, count(*) AS n_rows, avg(centred) AS plain_effect,
           sum(centred) / (count(*) + 1.5) AS effect
    FROM (SELECT movie_id, rating - avg(rating) OVER () AS centred FROM {explode_genres_sql("ratings")})
    GROUP BY movie_id"""

USER_EFFECTS = _trial_effects_sql("user")
AGE_EFFECTS = _trial_effects_sql("age")
GENRE_EFFECTS = _trial_effects_sql("genre")
FIT_FINAL_MODEL = coefficients()

PREDICT_RATINGS = f"""
    SELECT {RATING_COLUMNS_SQL}, movie_age, genre, prediction FROM {final_predictions_sql("test_ratings")}"""

EXPLAIN_PREDICTIONS = f"""
    SELECT {RATING_COLUMNS_SQL}, movie_age, genre,
           mu, movie_effect, user_effect, age_effect, genre_effect, prediction
    FROM {final_predictions_sql("test_ratings")}"""

PREDICT_WITH_FALLBACK = f"""
    SELECT {RATING_COLUMNS_SQL},
           CASE WHEN raw < 0.5 THEN 0.5 WHEN raw > 5 THEN 5 ELSE raw END AS prediction,
           used_fallback
    FROM (
        SELECT serial, {RATING_COLUMNS_SQL},
               avg(mu + coalesce(movie_effect, 0) + coalesce(user_effect, 0)
                      + coalesce(age_effect, 0) + coalesce(genre_effect, 0)) AS raw,
               bool_or(prediction IS NULL) AS used_fallback
        FROM {final_predictions_sql("(SELECT *, row_number() OVER () AS serial FROM test_ratings)")}
        GROUP BY ALL)"""

TRAINING_RESIDUALS = f"""
    SELECT {RATING_COLUMNS_SQL}, genre, rating - mu AS centered, rating - prediction AS residual
    FROM {final_predictions_sql("ratings")}"""
