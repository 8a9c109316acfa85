"""Exploratory jobs for the ratings: schema, summary statistics, previews and sorting."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.analysis.preparation import join_movies, with_titles
from halfstar.analysis.statistics import (
    PREVIEW_ORDER,
    get_earliest_reviews,
    get_earliest_titles,
    preview,
)
from halfstar.operators.ordering import ascending_nulls_last, number_rows
from halfstar.operators.profiling import profile, summarise_columns
from halfstar.plans.inputs import read_catalogue
from halfstar.sources.tables import RATING_COLUMNS, read_table


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the size, column names and types of the ratings joined to their movies."""
    ratings = read_table(spark, data_dir, "ratings")
    movie_schema = read_table(spark, data_dir, "movies").drop("movie_id").schema
    # movie_id is unique in movies, so the join would add columns without changing the row count.
    return profile(ratings, [*ratings.schema, *movie_schema])


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing count, range, mean and exact quartiles of every joined column."""
    ratings = read_table(spark, data_dir, "ratings")
    # String columns only need null counts, so replace non-null values with '' before the join.
    movies = read_table(spark, data_dir, "movies").selectExpr(
        "movie_id", "nvl2(title, '', NULL) AS title", "nvl2(genres, '', NULL) AS genres"
    )
    return summarise_columns(join_movies(ratings, movies), numbers=ratings)


def preview_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six ratings ordered by user, movie and time, with title and genres."""
    preview_df = preview(read_table(spark, data_dir, "ratings"))
    return with_titles(preview_df, read_table(spark, data_dir, "movies"))


def sort_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a row number to every rating, ordered by movie release year."""
    release_years = read_catalogue(spark, data_dir).drop("genre_list")
    joined = join_movies(read_table(spark, data_dir, "ratings"), release_years)
    sort_order = ascending_nulls_last("release_year", *PREVIEW_ORDER)
    return number_rows(joined.select("release_year", *RATING_COLUMNS), sort_order)


def oldest_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the six oldest distinct titles that have been rated."""
    rated_movie_ids = (
        read_table(spark, data_dir, "ratings").select("movie_id").distinct()
    )
    return get_earliest_titles(
        read_table(spark, data_dir, "movies").join(rated_movie_ids, "movie_id")
    )


def earliest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the six earliest distinct combinations of movie and review year."""
    reviews = get_earliest_reviews(read_table(spark, data_dir, "ratings"), "movie_id")
    reviews_with_titles = with_titles(reviews, read_table(spark, data_dir, "movies"))
    return reviews_with_titles.select("position", "movie_id", "title", "review_year")
