"""DuckDB SQL reference queries for the ranking jobs."""

from halfstar.plans.inputs_sql import (
    IS_VALID_RATING,
    copies,
    explode_genres_sql,
    final_predictions_sql,
    fit,
    union_with_labels,
    predict_sql,
)

_RATED_MOVIES = f"""
    WITH rated AS (
        SELECT DISTINCT movie_id, title, movie_rows AS n_rows, movie_effect AS effect
        FROM {final_predictions_sql("ratings")})"""

BEST_AND_WORST_MOVIES = _RATED_MOVIES + union_with_labels(
    "side",
    {
        side: f"""
            SELECT (row_number() OVER (ORDER BY round(effect, 9) {direction}, movie_id))::INT
                       AS position, *
            FROM rated QUALIFY position <= 10"""
        for side, direction in (("best", "DESC"), ("worst", "ASC"))
    },
)

TOP_MOVIES_PER_GENRE = f"""
    SELECT genre,
           (row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, movie_id))::INT
               AS position,
           movie_id, title, n_rows, score
    FROM (SELECT DISTINCT genre, movie_id, title, movie_rows AS n_rows, mu + movie_effect AS score
          FROM {final_predictions_sql("ratings")} WHERE genre IS NOT NULL)
    QUALIFY position <= 10"""

# One row per movie in the fitted model, timestamped 2025-01-01 00:00:00 UTC.
_CANDIDATES_2025 = """(
    SELECT NULL::BIGINT AS user_id, movie_key AS movie_id, 3.0 AS rating,
           1735689600::BIGINT AS rated_at
    FROM movie_effects)"""

RECOMMEND_UNSEEN_MOVIES = f"""
    WITH {fit()},
    appeals AS (
        SELECT model, mu, movie_id,
               any_value(movie_effect + coalesce(age_effect, 0)) + avg(genre_effect) AS appeal
        FROM {predict_sql(copies(explode_genres_sql(_CANDIDATES_2025)))} GROUP BY ALL),
    candidates AS (
        SELECT user_key AS user_id, movie_id, appeal, mu + user_effect + appeal AS score
        FROM user_effects JOIN appeals ON user_model = model)
    SELECT user_id,
           (row_number() OVER (PARTITION BY user_id ORDER BY round(appeal, 9) DESC, movie_id))::INT
               AS position,
           movie_id, score
    FROM candidates ANTI JOIN training USING (user_id, movie_id)
    QUALIFY position <= 10"""

RECOMMENDATION_QUALITY = f"""
    WITH {fit()},
    history AS (FROM ratings WHERE {IS_VALID_RATING}),
    relevant AS (
        SELECT user_id, movie_id, 1 AS hit FROM test_ratings WHERE rating BETWEEN 4 AND 5
        EXCEPT SELECT user_id, movie_id, 1 FROM history),
    users AS (SELECT user_id, count(*) AS n_relevant FROM relevant GROUP BY ALL),
    merits AS (
        SELECT 'popular' AS ranker, movie_id, count(*) AS merit FROM history GROUP BY ALL
        UNION ALL SELECT 'effect', movie_key, round(movie_effect, 9) FROM movie_effects),
    lists AS (
        SELECT *, row_number() OVER (PARTITION BY ranker, user_id ORDER BY merit DESC, movie_id)
                      AS position
        FROM (FROM users, merits) ANTI JOIN history USING (user_id, movie_id)
        QUALIFY position <= 10),
    rankers AS (SELECT unnest(['popular', 'effect']) AS ranker),
    per_user AS (
        SELECT ranker, user_id, n_relevant, count(hit) AS hits,
               coalesce(sum(hit / log2(position + 1)), 0) AS gain,
               list_sum([1 / log2(n + 2) FOR n IN range(least(n_relevant, 10))]) AS ideal
        FROM (FROM rankers, users) LEFT JOIN lists USING (ranker, user_id, n_relevant)
        LEFT JOIN relevant USING (user_id, movie_id) GROUP BY ranker, user_id, n_relevant)
    SELECT ranker, count(user_id) AS n_users, avg(hits / 10) AS precision_at_10,
           avg(hits / n_relevant) AS recall_at_10, avg(gain / ideal) AS ndcg_at_10,
           (SELECT count(DISTINCT movie_id) FROM lists WHERE ranker = rankers.ranker) AS n_movies
    FROM rankers LEFT JOIN per_user USING (ranker) GROUP BY ranker"""
