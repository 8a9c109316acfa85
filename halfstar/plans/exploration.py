"""Rating statistics, histograms and trends by movie, user, movie age, genre and year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.analysis.preparation import filter_valid_ratings, with_movie_age
from halfstar.analysis.statistics import (
    fit_age_curves,
    genre_overview,
    genre_stats,
    group_stats,
    movie_tallies,
    aggregate_ratings,
)
from halfstar.operators.counting import with_share
from halfstar.operators.histogram import compute_log_histogram
from halfstar.operators.smoothing import loess
from halfstar.plans.inputs import (
    read_ratings_with_features,
    read_training,
    read_weighted_ratings,
)
from halfstar.sources.tables import read_subsets, read_table

MIN_AGES_PER_GENRE = 10


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating and review count per movie."""
    stats = movie_tallies(*read_training(spark, data_dir))
    return stats.select("movie_id", "n_ratings", "n_rows", "avg_rating")


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating and review count per user."""
    return group_stats(
        read_weighted_ratings(spark, data_dir), "user_id", weight="n_genres"
    )


def age_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating and review count per movie age at review time."""
    ratings = with_movie_age(read_weighted_ratings(spark, data_dir, "release_year"))
    return group_stats(ratings, "movie_age", weight="n_genres").drop("n_ratings")


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating and review count per genre, numbering the genres alphabetically."""
    return genre_overview(movie_tallies(*read_training(spark, data_dir)))


def genre_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's mean rating and share of reviews per review year."""
    stats = genre_stats(read_ratings_with_features(spark, data_dir), "review_year")
    return with_share(stats, "n_rows", within="review_year")


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of rating values in the train, test and validation sets."""
    grouped = filter_valid_ratings(read_subsets(spark, data_dir)).groupBy(
        "subset", "rating"
    )
    return with_share(
        grouped.agg(F.count("*").alias("n_ratings")), "n_ratings", within="subset"
    )


def movie_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies by mean rating in 30 logarithmic bins."""
    means = aggregate_ratings(
        filter_valid_ratings(read_table(spark, data_dir, "ratings")), "movie_id"
    )
    return compute_log_histogram(means, "avg_rating", "n_movies")


def movie_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies by number of reviews in 30 logarithmic bins."""
    return compute_log_histogram(
        movie_rating_stats(spark, data_dir), "n_rows", "n_movies"
    )


def user_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by mean rating in 30 logarithmic bins."""
    return compute_log_histogram(
        user_rating_stats(spark, data_dir), "avg_rating", "n_users"
    )


def user_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by number of reviews in 30 logarithmic bins."""
    return compute_log_histogram(
        user_rating_stats(spark, data_dir), "n_rows", "n_users"
    )


def age_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a LOESS curve of mean rating against movie age."""
    curve = fit_age_curves(age_rating_stats(spark, data_dir), "mean")
    return curve.select("point", "movie_age", "fit")


def age_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a LOESS curve of review count against movie age."""
    curve = fit_age_curves(age_rating_stats(spark, data_dir), "count")
    return curve.select("point", "movie_age", "fit")


def age_trend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard errors and 95% confidence bands for both movie-age LOESS curves."""
    return fit_age_curves(age_rating_stats(spark, data_dir), "mean", "count")


def genre_age_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a LOESS curve of mean rating by movie age for each genre with enough distinct ages."""
    points = genre_stats(read_ratings_with_features(spark, data_dir), "movie_age")
    curves = loess(points, "genre", "movie_age", "avg_rating", MIN_AGES_PER_GENRE)
    return curves.select("genre", "point", "movie_age", "fit")
