"""DuckDB reference queries for the loading jobs."""


def _parse_number_sql(field: str, pattern: str, data_type: str) -> str:
    return f"""CASE WHEN regexp_full_match(trim({field}, ' '), '{pattern}')
               THEN try_cast(trim({field}, ' ') AS {data_type}) END"""


_ID_PATTERN = "[0-9]{1,18}"
_DECIMAL_PATTERN = "-?[0-9]+([.][0-9]+)?"
_EPOCH_SECONDS_PATTERN = "[0-9]{1,10}"

_RATING_FIELDS = f"""(
    SELECT line,
           len(fields) AS n_fields,
           {_parse_number_sql("fields[1]", _ID_PATTERN, "BIGINT")} AS user_id,
           {_parse_number_sql("fields[2]", _ID_PATTERN, "BIGINT")} AS movie_id,
           {_parse_number_sql("fields[3]", _DECIMAL_PATTERN, "DOUBLE")} AS rating,
           {_parse_number_sql("fields[4]", _EPOCH_SECONDS_PATTERN, "BIGINT")} AS rated_at
    FROM (SELECT line, string_split(line, '::') AS fields FROM rating_lines))"""

LOAD_RATINGS_FILE = f"""
    SELECT user_id, movie_id, rating, rated_at FROM {_RATING_FIELDS}
    WHERE n_fields = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL"""

LOAD_MOVIES_FILE = f"""
    SELECT {_parse_number_sql("fields[1]", _ID_PATTERN, "BIGINT")} AS movie_id,
           coalesce(fields[2], '') AS title,
           coalesce(array_to_string(fields[3:], '::'), '') AS genres
    FROM (SELECT string_split(line, '::') AS fields FROM movie_lines)"""

BUILD_RATING_TABLE = (
    f"FROM ({LOAD_RATINGS_FILE}) LEFT JOIN ({LOAD_MOVIES_FILE}) USING (movie_id)"
)

REJECTED_RATING_LINES = f"""
    SELECT line,
           CASE WHEN n_fields != 4 THEN 'field_count'
                WHEN user_id IS NULL THEN 'user_id'
                WHEN movie_id IS NULL THEN 'movie_id' END AS reason,
           count(*) AS n_lines
    FROM {_RATING_FIELDS} WHERE reason IS NOT NULL GROUP BY ALL"""

REPEATED_MOVIE_LINES = f"""
    SELECT *,
           (SELECT count(*) FROM ({LOAD_RATINGS_FILE}) WHERE movie_id = m.movie_id) AS n_ratings,
           (SELECT count(*) FROM ({BUILD_RATING_TABLE}) WHERE movie_id = m.movie_id)
           - (SELECT count(*) FROM ({LOAD_RATINGS_FILE}) WHERE movie_id = m.movie_id)
               AS n_extra_rows
    FROM (SELECT movie_id, count(*) AS n_lines, count(DISTINCT (title, genres)) AS n_variants
          FROM ({LOAD_MOVIES_FILE}) WHERE movie_id IS NOT NULL GROUP BY movie_id) m
    WHERE n_lines > 1"""
