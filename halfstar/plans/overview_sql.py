"""DuckDB SQL reference queries for the overview jobs."""

from halfstar.plans.inputs_sql import (
    RATING_COLUMNS_SQL,
    with_features_sql,
    union_with_labels,
)

_RATINGS_WITH_MOVIES = "ratings LEFT JOIN movies USING (movie_id)"
_NUMERIC_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")


def _number_rows_sql(query: str, order_by: str, data_type: str = "INT") -> str:
    return f"""
        SELECT (row_number() OVER (ORDER BY {order_by}))::{data_type} AS position, *
        FROM ({query}) ORDER BY position"""


def _column_summary_sql(column: str) -> str:
    numeric_expr = (
        f"if(isnan({column}), NULL, {column})" if column in _NUMERIC_COLUMNS else "NULL"
    )
    return f"""
        SELECT count(*) AS n_rows,
               count(*) - count({"x" if column in _NUMERIC_COLUMNS else column}) AS n_missing,
               min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
               avg(x) AS mean, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
        FROM (SELECT *, ({numeric_expr})::DOUBLE AS x FROM {_RATINGS_WITH_MOVIES})"""


TABLE_PROFILE = f"""
    SELECT column_name, (row_number() OVER ())::INT AS position,
           replace(lower(column_type), 'varchar', 'string') AS data_type,
           (SELECT count(*) FROM {_RATINGS_WITH_MOVIES}) AS n_rows, (count(*) OVER ())::INT AS n_columns
    FROM (DESCRIBE FROM {_RATINGS_WITH_MOVIES})"""

COLUMN_SUMMARY = union_with_labels(
    "column_name",
    {
        column: _column_summary_sql(column)
        for column in (*_NUMERIC_COLUMNS, "title", "genres")
    },
)

PREVIEW_RATINGS = (
    _number_rows_sql(
        f"FROM {_RATINGS_WITH_MOVIES}", "user_id, movie_id, rated_at, rating"
    )
    + " LIMIT 6"
)

SORT_BY_RELEASE_YEAR = _number_rows_sql(
    f"SELECT release_year, {RATING_COLUMNS_SQL} FROM {with_features_sql('ratings')}",
    "release_year, user_id, movie_id, rated_at, rating",
    "BIGINT",
)

_DISTINCT_TITLES = f"SELECT DISTINCT title, release_year FROM {with_features_sql('ratings')} WHERE title IS NOT NULL"
OLDEST_TITLES = _number_rows_sql(_DISTINCT_TITLES, "release_year, title") + " LIMIT 6"

_MOVIE_REVIEW_YEARS = (
    f"SELECT DISTINCT movie_id, title, review_year FROM {with_features_sql('ratings')}"
)
EARLIEST_REVIEWS = (
    _number_rows_sql(_MOVIE_REVIEW_YEARS, "review_year, movie_id") + " LIMIT 6"
)
