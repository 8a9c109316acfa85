"""DuckDB SQL reference queries for the cold-start jobs."""

from halfstar.plans.inputs_sql import RATING_COLUMNS_SQL

_NEW_USER = "user_id NOT IN (SELECT user_id FROM ratings)"
_NEW_MOVIE = "movie_id NOT IN (SELECT movie_id FROM ratings)"

WARM_TEST_ROWS = f"FROM test_ratings WHERE NOT ({_NEW_USER} OR {_NEW_MOVIE})"

COLD_VALIDATION_ROWS = f"""
    FROM (SELECT *, {_NEW_USER} AS new_user, {_NEW_MOVIE} AS new_movie
          FROM validation_ratings LEFT JOIN movies USING (movie_id))
    WHERE new_user OR new_movie"""

RETURN_COLD_ROWS = f"""
    SELECT *, 'development' AS subset, false AS moved FROM ratings
    UNION ALL
    SELECT {RATING_COLUMNS_SQL}, if(moved, 'development', 'validation'), moved
    FROM (SELECT *, {_NEW_USER} OR {_NEW_MOVIE} AS moved FROM validation_ratings)"""
