"""DuckDB reference queries for the exploration jobs."""

from halfstar.plans.inputs_sql import ALL_SUBSETS, IS_VALID_RATING, explode_genres_sql


def _rating_stats_sql(keys: str) -> str:
    return f"""
        SELECT {keys}, count(*) AS n_rows, avg(rating) AS avg_rating
        FROM {explode_genres_sql("ratings")} GROUP BY {keys}"""


def _stats_with_rating_count_sql(key: str) -> str:
    return f"""
        FROM (SELECT {key}, count(*) AS n_ratings FROM ratings WHERE {IS_VALID_RATING} GROUP BY {key})
        JOIN ({_rating_stats_sql(key)}) USING ({key})"""


def _histogram(key: str, value_col: str, count_col: str) -> str:
    return f"""
        WITH widths AS (
            SELECT {value_col} AS v, (log10(max(v) OVER ()) - log10(min(v) OVER ())) / 29 AS w
            FROM ({_rating_stats_sql(key)})),
        placed AS (
            SELECT *, if(w = 0, 0, ceil(log10(v) / w - 0.5 - 1e-8))::BIGINT AS k FROM widths),
        bins AS (
            SELECT w, min(v) AS lowest, min(k) AS first, unnest(range(min(k), max(k) + 1)) AS k
            FROM placed GROUP BY w)
        SELECT (k - first)::INT AS bin,
               if(bins.w = 0, lowest, 10 ** ((k - 0.5) * bins.w)) AS lower_edge,
               if(bins.w = 0, lowest, 10 ** ((k + 0.5) * bins.w)) AS upper_edge,
               count(v) AS {count_col}
        FROM bins LEFT JOIN placed USING (k) GROUP BY ALL"""


def _loess_sql(stats_sql: str, y_col: str, series: str = "0", min_ages: int = 1) -> str:
    """Build a quadratic LOESS query from weighted moments, centred for accurate extrapolation."""
    return f"""
        WITH points AS (
            SELECT {series} AS series, movie_age AS x, {y_col} AS y FROM ({stats_sql}) WHERE x IS NOT NULL),
        grid AS (
            SELECT *, low + (high - low) * point / 79 AS movie_age
            FROM (SELECT series, count(*) AS n, min(x) AS low, max(x) AS high,
                         unnest(range(80))::INT AS point
                  FROM points GROUP BY series HAVING n >= {min_ages})),
        pairs AS (
            SELECT grid.*, y, x - movie_age AS d,
                   row_number() OVER (PARTITION BY grid.series, point ORDER BY abs(d)) AS nearness
            FROM grid JOIN points ON grid.series IS NOT DISTINCT FROM points.series),
        weighted AS (
            SELECT *, if(abs(d) < h, (1 - abs(d / h) ** 3) ** 3, NULL) AS w
            FROM (SELECT *, max(abs(d)) FILTER (nearness = floor(0.75 * n))
                                OVER (PARTITION BY series, point) AS h
                  FROM pairs)),
        centred AS (
            SELECT *, d - centre AS u
            FROM (SELECT *, sum(w * d) OVER nearby / sum(w) OVER nearby AS centre
                  FROM weighted WINDOW nearby AS (PARTITION BY series, point))),
        moments AS (
            SELECT series, point, movie_age, count(w) AS n_weighted, -any_value(centre) AS u0,
                   sum(w) AS s0, sum(w * u ** 2) AS s2, sum(w * u ** 3) AS s3,
                   sum(w * u ** 4) AS s4,
                   sum(w * y) AS t0, sum(w * u * y) AS t1, sum(w * u ** 2 * y) AS t2,
                   (t2 - t1 * s3 / s2 - t0 * s2 / s0) / (s4 - s3 * s3 / s2 - s2 * s2 / s0) AS bend
            FROM centred GROUP BY series, point, movie_age)
        SELECT series, point, movie_age,
               if(n_weighted < 3, NULL,
                  t0 / s0 + u0 * t1 / s2 + bend * (u0 * u0 - u0 * s3 / s2 - s2 / s0)) AS fit
        FROM moments"""


MOVIE_RATING_STATS = _stats_with_rating_count_sql("movie_id")
USER_RATING_STATS = _stats_with_rating_count_sql("user_id")
AGE_RATING_STATS = _rating_stats_sql("movie_age")

GENRE_RATING_STATS = f"""
    SELECT genre, (row_number() OVER (ORDER BY genre))::INT AS position, n_rows, avg_rating
    FROM ({_rating_stats_sql("genre")})"""

GENRE_YEAR_STATS = f"""
    SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY review_year) AS share
    FROM ({_rating_stats_sql("genre, review_year")})"""

RATING_DISTRIBUTION = f"""
    SELECT subset, rating, count(*) AS n_ratings,
           count(*) / sum(count(*)) OVER (PARTITION BY subset) AS share
    FROM {ALL_SUBSETS} WHERE {IS_VALID_RATING} GROUP BY subset, rating"""

MOVIE_MEAN_HISTOGRAM = _histogram("movie_id", "avg_rating", "n_movies")
MOVIE_COUNT_HISTOGRAM = _histogram("movie_id", "n_rows", "n_movies")
USER_MEAN_HISTOGRAM = _histogram("user_id", "avg_rating", "n_users")
USER_COUNT_HISTOGRAM = _histogram("user_id", "n_rows", "n_users")

AGE_RATING_TREND = (
    f"SELECT point, movie_age, fit FROM ({_loess_sql(AGE_RATING_STATS, 'avg_rating')})"
)
AGE_VOLUME_TREND = (
    f"SELECT point, movie_age, fit FROM ({_loess_sql(AGE_RATING_STATS, 'n_rows')})"
)

GENRE_AGE_TRENDS = f"""
    SELECT series AS genre, point, movie_age, fit
    FROM ({_loess_sql(_rating_stats_sql("genre, movie_age"), "avg_rating", series="genre", min_ages=10)})"""
