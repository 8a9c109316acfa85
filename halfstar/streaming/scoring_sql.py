"""DuckDB reference queries for the output tables of the streaming scoring jobs."""

from halfstar.plans.inputs_sql import (
    RATING_COLUMNS_SQL,
    REVIEW_DATE,
    SCORE_AGGREGATES,
    final_predictions_sql,
    fit,
)

_HISTORY_AND_FEED = f"""(
    SELECT *, false AS from_feed FROM ratings UNION ALL SELECT {RATING_COLUMNS_SQL}, true FROM rating_feed)"""

STREAM_MOVIE_EFFECTS = f"""
    WITH {fit()}
    SELECT movie_key AS movie_id, movie_rows AS n_rows, mu, movie_effect AS effect
    FROM movie_effects JOIN means ON model = movie_model"""

STREAM_USER_EFFECTS = f"""
    SELECT user_id, count(*) AS n_rows,
           sum(rating - mu - coalesce(movie_effect, 0)) / (count(*) + 13.5) AS effect,
           bool_and(from_feed) AS is_new
    FROM {final_predictions_sql(_HISTORY_AND_FEED)} GROUP BY user_id HAVING bool_or(from_feed)"""

STREAM_SCORE_RATINGS = f"""
    SELECT {RATING_COLUMNS_SQL}, received_at, movie_age, genre, prediction FROM {final_predictions_sql("rating_feed")}"""

STREAM_DAILY_RMSE = f"""
    SELECT {REVIEW_DATE} AS rated_on, {SCORE_AGGREGATES}
    FROM {final_predictions_sql("rating_feed")} WHERE rated_at IS NOT NULL GROUP BY rated_on"""
