"""Deduplicate movies that appear in the catalogue under multiple ids."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.features import genre_tokens, release_year
from halfstar.operators.lookup import join_lookups, build_lookup
from halfstar.sources.scratch import write_scratch_table


def with_canonical_ids(movies: DataFrame) -> DataFrame:
    """Add `surviving_id` (the smallest id with the same title) and the duplicate flag `has_twins`.

    Title matching ignores Unicode composition, case and repeated spaces. A title without a year
    is never matched, because it could belong to a remake.
    """
    title_with_year = F.when(release_year().isNotNull(), F.col("title"))
    normalized = write_scratch_table(
        movies.withColumn("spelling", _normalize_title(title_with_year))
    )
    by_title = normalized.filter("spelling IS NOT NULL").groupBy("spelling")
    duplicates = by_title.agg(
        F.min("movie_id").alias("least_id"), F.count("*").alias("n")
    ).filter("n > 1")
    return join_lookups(
        normalized, build_lookup(duplicates.drop("n"), "spelling")
    ).selectExpr(
        *movies.columns,
        "coalesce(least_id, movie_id) AS surviving_id",
        "least_id IS NOT NULL AS has_twins",
    )


def merged_catalogue(flagged_movies: DataFrame) -> DataFrame:
    """Return the canonical movies, merging duplicates' genres into a sorted set (null if empty)."""
    genre_names = flagged_movies.filter("has_twins").withColumn(
        "name", F.explode(genre_tokens())
    )
    all_genres = F.array_join(F.sort_array(F.collect_set("name")), "|").alias(
        "all_genres"
    )
    genre_lookup = build_lookup(
        genre_names.filter("name != ''").groupBy("surviving_id").agg(all_genres),
        "surviving_id",
    )
    canonical = join_lookups(
        flagged_movies.filter("movie_id = surviving_id"), genre_lookup
    )
    return canonical.selectExpr(
        "movie_id", "title", "if(has_twins, all_genres, genres) AS genres"
    )


def _normalize_title(title: Column) -> Column:
    # Spark has no built-in Unicode normalisation. This UDF runs once per movie, not per rating.
    @F.arrow_udf("string")
    def normalize(titles: pa.Array) -> pa.Array:
        normalized = [
            x and unicodedata.normalize("NFC", x).lower() for x in titles.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    return F.regexp_replace(F.trim(normalize(F.make_valid_utf8(title))), " +", " ")
