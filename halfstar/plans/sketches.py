"""Approximate aggregations with known error bounds, for when exact ones need a large shuffle."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.analysis.preparation import explode_genres
from halfstar.operators.sketching import (
    heavy_keys,
    sketch_distinct,
    sketch_percentiles,
    sketch_quartiles,
)
from halfstar.plans.inputs import read_ratings_with_features, score_test_rows
from halfstar.sources.tables import read_table

HEAVY_SHARE = 0.005
ERROR_PERCENTS = (50, 90, 99)


def approx_column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the numeric rating columns in one scan."""
    return sketch_quartiles(read_table(spark, data_dir, "ratings"))


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and movie counts per genre, with about 1% relative error."""
    exploded = explode_genres(read_ratings_with_features(spark, data_dir))
    return sketch_distinct(exploded, "genre", n_users="user_id", n_movies="movie_id")


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = HEAVY_SHARE
) -> DataFrame:
    """Find heavy hitters: users and movies that account for a large share of all ratings."""
    ratings = read_table(spark, data_dir, "ratings")
    return heavy_keys(ratings, {"user": "user_id", "movie": "movie_id"}, share)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of the final model's absolute test error per genre."""
    scored = score_test_rows(spark, data_dir)
    error_percentiles = sketch_percentiles(
        scored, "genre", "abs(rating - prediction)", ERROR_PERCENTS
    )
    return error_percentiles.toDF("genre", "percent", "n_scored", "abs_error")
