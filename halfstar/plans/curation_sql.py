"""DuckDB reference queries for the curation jobs."""

from halfstar.plans.inputs_sql import (
    ALL_SUBSETS,
    RELEASE_YEAR,
    RMSE,
    IS_VALID_RATING,
    final_predictions_sql,
)

MERGE_DUPLICATE_MOVIES = f"""
    WITH spelled AS (
        SELECT *,
               regexp_replace(trim(lower(nfc_normalize(title)), ' '), ' +', ' ', 'g') AS spelling,
               CASE WHEN {RELEASE_YEAR} IS NULL THEN movie_id END AS alone
        FROM movies),
    groups AS (
        SELECT list(movie_id) AS members, min(movie_id) AS surviving_id,
               first(title ORDER BY movie_id) AS title, first(genres) AS own_genres,
               list_sort(list_distinct(flatten(list(string_split(genres, '|'))))) AS names
        FROM spelled GROUP BY spelling, alone),
    merged AS (
        SELECT unnest(members) AS movie_id, surviving_id, title,
               CASE WHEN len(members) = 1 THEN own_genres
                    ELSE nullif(array_to_string([x FOR x IN names IF x != ''], '|'), '')
               END AS genres
        FROM groups)
    SELECT user_id, coalesce(surviving_id, r.movie_id) AS movie_id, r.movie_id AS source_movie_id,
           rating, rated_at, title, genres
    FROM ratings r LEFT JOIN merged USING (movie_id)"""

DENSE_RATING_CORE = f"""
    WITH RECURSIVE pairs AS (
        SELECT DISTINCT ON (user_id, movie_id) * FROM ratings WHERE {IS_VALID_RATING}
        ORDER BY rated_at DESC NULLS LAST, rating DESC),
    passes AS (
        SELECT *, false AS is_final FROM pairs
        UNION ALL
        SELECT * EXCLUDE (is_supported), bool_and(is_supported) OVER () FROM (
            SELECT * EXCLUDE (is_final),
                   count(*) OVER (PARTITION BY user_id) >= 20
                       AND count(*) OVER (PARTITION BY movie_id) >= 20 AS is_supported
            FROM passes WHERE NOT is_final)
        QUALIFY is_supported)
    SELECT user_id, movie_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_index,
           dense_rank() OVER (ORDER BY movie_id) - 1 AS movie_index, rating, rated_at
    FROM passes WHERE is_final"""

_EARLIER_PAIR = """
    FROM known e WHERE (e.subset = 'train' OR (e.subset = 'test' AND h.subset = 'validation'))
        AND e.user_id = h.user_id AND e.movie_id = h.movie_id"""

SPLIT_LEAKAGE_AUDIT = f"""
    WITH known AS (FROM {ALL_SUBSETS} WHERE {IS_VALID_RATING}),
    held_out AS (
        SELECT *, CASE
            WHEN EXISTS ({_EARLIER_PAIR} AND e.rating = h.rating
                AND e.rated_at IS NOT DISTINCT FROM h.rated_at) THEN 'copy'
            WHEN EXISTS ({_EARLIER_PAIR}) THEN 'pair' ELSE 'none' END AS overlap
        FROM known h WHERE subset != 'train')
    FROM (SELECT subset, overlap, count(*) AS n_ratings FROM held_out GROUP BY ALL)
    JOIN (SELECT subset, overlap, count(prediction) AS n_scored, {RMSE} AS rmse
          FROM {final_predictions_sql("held_out")} GROUP BY ALL) USING (subset, overlap)"""

RATER_BEHAVIOUR_AUDIT = f"""
    WITH compared AS (
        SELECT *, rating - avg(rating) OVER (
                   PARTITION BY movie_id ORDER BY user_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
               ) AS difference,
               rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS pause,
               count(rated_at) OVER (
                   PARTITION BY user_id ORDER BY rated_at
                   RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING) AS in_hour
        FROM ratings WHERE {IS_VALID_RATING})
    SELECT user_id, count(*) AS n_ratings, count(*) - count(DISTINCT movie_id) AS n_repeats,
           count(rated_at) FILTER (pause IS NULL OR pause > 1800) AS n_sessions,
           max(in_hour) AS n_peak_hour, count(difference) AS n_compared,
           sqrt(avg(difference ** 2)) AS disagreement
    FROM compared GROUP BY user_id"""
