"""DuckDB reference queries for the feature and audit jobs."""

from halfstar.plans.inputs_sql import (
    ALL_SUBSETS,
    RATING_COLUMNS_SQL,
    RELEASE_YEAR,
    IS_VALID_RATING,
    explode_genres_sql,
    with_features_sql,
    union_with_labels,
)

_TABLES = {
    "train": "ratings",
    "test": "test_ratings",
    "validation": "validation_ratings",
}

MOVIE_CATALOGUE_FEATURES = f"""
    SELECT movie_id, title, {RELEASE_YEAR} AS release_year,
           string_split(genres, '|') AS genre_list, coalesce(len(genre_list), 0)::INT AS n_genres
    FROM movies"""

PREPARE_FEATURES = f"""
    SELECT subset, {RATING_COLUMNS_SQL}, title, genre, review_year, release_year, movie_age
    FROM {explode_genres_sql(ALL_SUBSETS, where="true")}"""

AGE_ANOMALIES = f"""
    SELECT user_id, movie_id, title, review_year, release_year, raw_age
    FROM {with_features_sql("ratings")} WHERE raw_age < 0"""

AGE_AUDIT = union_with_labels(
    "subset",
    {subset: f"""
            SELECT count(*) AS n_rows,
                   count(*) - count(raw_age) AS n_null_age,
                   count(*) FILTER (raw_age < 0) AS n_negative_before,
                   count(*) FILTER (movie_age < 0) AS n_negative_after,
                   count(*) FILTER (movie_age = 0) AS n_zero_after
            FROM {with_features_sql(table)}""" for subset, table in _TABLES.items()},
)

RATING_QUALITY_AUDIT = union_with_labels(
    "subset",
    {subset: f"""
            SELECT count(*) AS n_rows,
                   count(*) - count(rating) AS n_null_rating,
                   count(*) FILTER (NOT {IS_VALID_RATING}) AS n_out_of_range,
                   count(*) - count(rated_at) AS n_null_time,
                   count(*) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS n_unlisted,
                   count(*) - count(DISTINCT ({RATING_COLUMNS_SQL})) AS n_repeated_rows,
                   count(*) - count(DISTINCT (user_id, movie_id)) AS n_repeated_pairs
            FROM {table}""" for subset, table in _TABLES.items()},
)
