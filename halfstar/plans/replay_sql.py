"""DuckDB SQL reference query for the point-in-time replay job."""

from halfstar.plans.inputs_sql import IS_VALID_RATING

_PRIOR_RATINGS_WINDOW = (
    "ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)

POINT_IN_TIME_EFFECTS = f"""
    WITH with_mean AS (
        SELECT *, avg(rating) OVER ({_PRIOR_RATINGS_WINDOW}) AS mu
        FROM ratings WHERE {IS_VALID_RATING} AND rated_at IS NOT NULL),
    with_movie AS (
        SELECT *, count(*) OVER past AS n_movie,
               coalesce(sum(rating) OVER past - n_movie * mu, 0) / (n_movie + 13.5) AS movie_effect
        FROM with_mean WINDOW past AS (PARTITION BY movie_id {_PRIOR_RATINGS_WINDOW}))
    SELECT *, count(*) OVER past AS n_user,
           coalesce(sum(rating - mu - movie_effect) OVER past, 0) / (n_user + 13.5) AS user_effect,
           mu + movie_effect + user_effect AS prediction
    FROM with_movie WINDOW past AS (PARTITION BY user_id {_PRIOR_RATINGS_WINDOW})"""
