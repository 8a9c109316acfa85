"""Prepare rating and movie features for the statistics and models."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.features import (
    floor_at_zero,
    genre_tokens,
    is_valid_rating,
    release_year,
    review_year,
)
from halfstar.operators.counting import count_by_label
from halfstar.operators.lookup import join_lookups, build_lookup, semi_join


class DataQualityError(ValueError):
    """Raised when the data violates a constraint that downstream steps depend on."""


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows whose rating is within the valid range."""
    return ratings.filter(is_valid_rating())


def with_movie_features(rows: DataFrame) -> DataFrame:
    """Add `release_year` and `genre_list` to rows that have a title and genres."""
    return rows.withColumns(
        {"release_year": release_year(), "genre_list": genre_tokens()}
    )


def build_catalogue(movies: DataFrame) -> DataFrame:
    """Return `movie_id`, `release_year` and `genre_list`, parsed once per movie, not per rating."""
    return with_movie_features(movies).select("movie_id", "release_year", "genre_list")


def join_movies(
    ratings: DataFrame, movies: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Left-join `movies` onto the ratings; movie columns are null where there is no match."""
    return join_lookups(
        ratings, build_lookup(movies, "movie_id"), sample_from=sample_from
    )


def join_movie_lines(
    ratings: DataFrame, movie_lines: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Join parsed movie lines like `join_movies`, allowing multiple lines per `movie_id`."""
    movie_lookup = build_lookup(movie_lines.filter("movie_id IS NOT NULL"), "movie_id")
    return join_lookups(
        ratings, replace(movie_lookup, keys_repeat=True), sample_from=sample_from
    )


def with_titles(small_df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add titles and genres to a small DataFrame, filtering `movies` to avoid shuffling it."""
    lookup = build_lookup(small_df, "movie_id")
    joined = lookup.rows.join(semi_join(movies, lookup), "movie_id", "left")
    return joined.select(*small_df.columns, "title", "genres")


def with_movie_age(rows: DataFrame) -> DataFrame:
    """Add `review_year`, `raw_age` (years since release) and `movie_age` (floored at zero)."""
    rows = rows.withColumn("review_year", review_year())
    rows = rows.selectExpr("*", "review_year - release_year AS raw_age")
    return rows.withColumn("movie_age", floor_at_zero("raw_age"))


def explode_genres(rows: DataFrame) -> DataFrame:
    """Explode `genre_list` into `genre`; a null list produces one row with a null genre."""
    return rows.withColumn("genre", F.explode_outer("genre_list"))


def filter_prerelease_ratings(rows: DataFrame) -> DataFrame:
    """Return ratings dated before the movie's release year. Requires title and age columns."""
    columns = ("user_id", "movie_id", "title", "review_year", "release_year", "raw_age")
    return rows.filter("raw_age < 0").select(*columns)


def audit_ages(rows: DataFrame, subsets: Sequence[str]) -> DataFrame:
    """Count null and negative ages per `subset`, before and after flooring at zero."""
    return count_by_label(
        rows,
        "subset",
        subsets,
        n_rows="count(*)",
        n_null_age="count_if(raw_age IS NULL)",
        n_negative_before="count_if(raw_age < 0)",
        n_negative_after="count_if(movie_age < 0)",
        n_zero_after="count_if(movie_age = 0)",
    )


def assert_no_violations(rows: DataFrame, violation: str) -> None:
    """Raise `DataQualityError` if any row matches the SQL predicate `violation`."""
    n_violations = rows.filter(violation).count()
    if n_violations:
        raise DataQualityError(f"{n_violations} rows have {violation}")


def fail_on_violation(rows: DataFrame, violation: str) -> DataFrame:
    """Add a lazy check that fails the job, before commit, on the first row matching `violation`."""
    error_expr = F.raise_error(F.lit(f"A row has {violation}")).cast("boolean")
    return rows.filter(F.when(F.expr(violation), error_expr).otherwise(True))
