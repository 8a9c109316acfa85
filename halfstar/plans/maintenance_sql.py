"""DuckDB reference queries for the maintenance jobs."""

from halfstar.plans.inputs_sql import (
    RATING_COLUMNS_SQL,
    IS_VALID_RATING,
    coefficients,
    copies,
    explode_genres_sql,
)

_HISTORY_AND_FEED = (
    f"(FROM ratings UNION ALL SELECT {RATING_COLUMNS_SQL} FROM rating_feed)"
)


def latest(source: str) -> str:
    """Build a query for the latest valid rating per user-movie pair in `source`."""
    return f"""
        SELECT {RATING_COLUMNS_SQL} FROM {source} WHERE {IS_VALID_RATING}
        QUALIFY row_number() OVER (
            PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1"""


MERGE_RATING_FEED = f"""
    SELECT merged.*,
           CASE WHEN history.rating IS NULL THEN 'inserted'
                WHEN history.rating != merged.rating
                  OR history.rated_at IS DISTINCT FROM merged.rated_at THEN 'updated'
                ELSE 'kept' END AS outcome
    FROM ({latest(_HISTORY_AND_FEED)}) merged
    LEFT JOIN ({latest("ratings")}) history USING (user_id, movie_id)"""

REFRESH_MODEL = f"""
    SELECT later.term, later.level, earlier.effect AS old_effect, later.effect AS new_effect
    FROM ({coefficients(copies(explode_genres_sql(_HISTORY_AND_FEED)))}) later
    LEFT JOIN ({coefficients()}) earlier
        ON later.term = earlier.term AND later.level IS NOT DISTINCT FROM earlier.level"""
