"""Feature engineering and data quality audits that run before model fitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.analysis.preparation import (
    audit_ages,
    filter_prerelease_ratings,
    explode_genres,
    join_movies,
    fail_on_violation,
    with_movie_age,
    with_movie_features,
)
from halfstar.functions.features import is_valid_rating
from halfstar.operators.counting import count_by_label
from halfstar.operators.lookup import join_lookups, build_lookup
from halfstar.plans.inputs import read_catalogue
from halfstar.sources.store import Store
from halfstar.sources.tables import (
    RATING_COLUMNS,
    SUBSET_TABLES,
    read_subsets,
    read_table,
    union_with_label,
)

PREPARED_COLUMNS = (
    *RATING_COLUMNS,
    "title",
    "genre",
    "review_year",
    "release_year",
    "movie_age",
)


def movie_catalogue_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the release year and the genre list of every movie."""
    movies = with_movie_features(read_table(spark, data_dir, "movies")).drop("genres")
    return movies.selectExpr("*", "coalesce(array_size(genre_list), 0) AS n_genres")


def prepare_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write `train`, `test` and `validation` with years and ages, one row per rating and genre."""
    movies = with_movie_features(read_table(spark, data_dir, "movies")).drop("genres")
    movie_lookup = build_lookup(movies, "movie_id")

    def prepare_subset(table: str) -> DataFrame:
        ratings = with_movie_age(
            join_lookups(read_table(spark, data_dir, table), movie_lookup)
        )
        return explode_genres(fail_on_violation(ratings, "movie_age < 0")).select(
            *PREPARED_COLUMNS
        )

    subsets = {subset: prepare_subset(table) for subset, table in SUBSET_TABLES.items()}
    return union_with_label(Store.at(spark, output).write_all(subsets)).select(
        "subset", *PREPARED_COLUMNS
    )


def age_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings dated before their movie's release year."""
    movies = with_movie_features(read_table(spark, data_dir, "movies"))
    release_years = movies.select("movie_id", "title", "release_year")
    ratings = join_movies(read_table(spark, data_dir, "ratings"), release_years)
    return filter_prerelease_ratings(with_movie_age(ratings))


def age_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and negative movie ages per subset, before and after clamping to zero."""
    release_years = read_catalogue(spark, data_dir).drop("genre_list")
    ratings = with_movie_age(join_movies(read_subsets(spark, data_dir), release_years))
    return audit_ages(ratings, list(SUBSET_TABLES))


def rating_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, out-of-range, unmatched and duplicate ratings per subset."""
    ratings = read_subsets(spark, data_dir)
    known_movies = read_table(spark, data_dir, "movies").selectExpr(
        "movie_id", "true AS listed"
    )
    violation_counts = count_by_label(
        join_movies(ratings, known_movies).withColumn("on_scale", is_valid_rating()),
        "subset",
        list(SUBSET_TABLES),
        n_rows="count(*)",
        n_null_rating="count_if(rating IS NULL)",
        n_out_of_range="count_if(NOT on_scale)",
        n_null_time="count_if(rated_at IS NULL)",
        n_unlisted="count_if(listed IS NULL)",
    )
    # Deduplicate full rows first so that a skewed user-movie key is spread across many tasks.
    pair_counts = ratings.distinct().groupBy("subset", "user_id", "movie_id").count()
    distinct_counts = pair_counts.groupBy("subset").agg(
        F.sum("count").alias("n_distinct"), F.count("*").alias("n_pairs")
    )
    return violation_counts.join(distinct_counts, "subset", "left").selectExpr(
        *violation_counts.columns,
        "n_rows - coalesce(n_distinct, 0) AS n_repeated_rows",
        "n_rows - coalesce(n_pairs, 0) AS n_repeated_pairs",
    )
