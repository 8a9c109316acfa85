"""DuckDB reference queries for the output tables of the feed streaming jobs."""

from halfstar.plans.inputs_sql import (
    RATING_COLUMNS_SQL,
    REVIEW_DATE,
    explode_genres_sql,
)
from halfstar.plans.loading_sql import BUILD_RATING_TABLE
from halfstar.plans.maintenance_sql import latest

STREAM_INGEST_RATINGS = BUILD_RATING_TABLE
STREAM_LATEST_RATINGS = latest("rating_feed")

STREAM_GENRE_ACTIVITY = f"""
    SELECT date_trunc('week', {REVIEW_DATE})::DATE AS week_start, genre,
           count(*) AS n_rows, avg(rating) AS avg_rating
    FROM {explode_genres_sql(f"(SELECT DISTINCT {RATING_COLUMNS_SQL} FROM rating_feed)")}
    WHERE rated_at IS NOT NULL GROUP BY ALL"""
