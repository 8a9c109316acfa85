"""Counts, means and trends of ratings.

As in the models, a rating is counted once per genre of its movie: `n_rows` is this genre-weighted
count, and `n_ratings` is the unweighted count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.analysis.preparation import explode_genres
from halfstar.functions.features import GENRE_WEIGHT, release_year, review_year
from halfstar.operators.ordering import ascending_nulls_last, top_k_rows, number_rows
from halfstar.operators.smoothing import loess

PREVIEW_ROWS = 6
PREVIEW_ORDER = ("user_id", "movie_id", "rated_at", "rating")


def group_stats(
    df: DataFrame, *group_cols: str, weight: str = GENRE_WEIGHT
) -> DataFrame:
    """Compute `n_ratings` and weighted `n_rows` and `avg_rating` (default weight: genre count)."""
    return df.groupBy(*group_cols).agg(
        F.expr("count(*) AS n_ratings"),
        F.expr(f"sum({weight}) AS n_rows"),
        F.expr(f"sum({weight} * rating) / sum({weight}) AS avg_rating"),
    )


def aggregate_ratings(ratings: DataFrame, *group_cols: str) -> DataFrame:
    """Compute `n_ratings` and unweighted `avg_rating` per group."""
    return ratings.groupBy(*group_cols).agg(
        F.expr("count(*) AS n_ratings"), F.expr("avg(rating) AS avg_rating")
    )


def movie_tallies(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Apply `aggregate_ratings` per movie, then add the catalogue columns and `n_rows`.

    Ratings are aggregated to one row per movie first, so the join has no hot key.
    """
    return weight_by_genre_count(aggregate_ratings(ratings, "movie_id"), catalogue)


def weight_by_genre_count(movie_stats: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add the catalogue columns and genre-weighted `n_rows` to per-movie aggregates."""
    joined = movie_stats.join(catalogue, "movie_id", "left")
    return joined.selectExpr("*", f"n_ratings * {GENRE_WEIGHT} AS n_rows")


def genre_stats(ratings: DataFrame, *group_cols: str) -> DataFrame:
    """Compute `n_rows` and `avg_rating` by genre and `group_cols`. Requires `genre_list`."""
    return aggregate_ratings(
        explode_genres(ratings), "genre", *group_cols
    ).withColumnRenamed("n_ratings", "n_rows")


def genre_overview(movie_stats: DataFrame) -> DataFrame:
    """Roll up `n_rows` and `avg_rating` for each genre in `genre_list`, numbered in name order."""
    genre_totals = (
        explode_genres(movie_stats)
        .groupBy("genre")
        .agg(
            F.expr("sum(n_ratings) AS n_rows"),
            F.expr("sum(n_ratings * avg_rating) / sum(n_ratings) AS avg_rating"),
        )
    )
    numbered = number_rows(genre_totals, ascending_nulls_last("genre"))
    return numbered.selectExpr(
        "genre", "int(position) AS position", "n_rows", "avg_rating"
    )


def fit_age_curves(age_stats: DataFrame, *series: str) -> DataFrame:
    """Fit LOESS curves of "mean" rating, row "count" or both against movie age, with 95% bands.

    Each age is one observation, regardless of its number of ratings.
    """
    points = age_stats.selectExpr(
        "movie_age",
        "stack(2, 'mean', avg_rating, 'count', double(n_rows)) AS (series, value)",
    )
    return loess(
        points.filter(F.col("series").isin(*series)), "series", "movie_age", "value"
    )


def preview(df: DataFrame) -> DataFrame:
    """Return the first few rows by user, movie, time and rating, breaking ties on other columns."""
    sort_cols = [name for name in PREVIEW_ORDER if name in df.columns]
    tiebreak_cols = [name for name in df.columns if name not in sort_cols]
    return top_k_rows(
        df, ascending_nulls_last(*sort_cols, *tiebreak_cols), PREVIEW_ROWS
    )


def get_earliest_titles(df: DataFrame) -> DataFrame:
    """Return the first few distinct titles, ordered by release year."""
    titles = (
        df.select("title")
        .dropna()
        .distinct()
        .withColumn("release_year", release_year())
    )
    return top_k_rows(
        titles, ascending_nulls_last("release_year", "title"), PREVIEW_ROWS
    )


def get_earliest_reviews(ratings: DataFrame, *movie_cols: str) -> DataFrame:
    """Return the earliest few distinct combinations of `movie_cols` and review year."""
    reviews = ratings.select(*movie_cols, review_year().alias("review_year")).distinct()
    return top_k_rows(
        reviews, ascending_nulls_last("review_year", *movie_cols), PREVIEW_ROWS
    )
