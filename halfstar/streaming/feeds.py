"""Streaming jobs that ingest incoming ratings into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.analysis.current_ratings import RATING_KEY, current_ratings
from halfstar.analysis.preparation import (
    join_movie_lines,
    join_movies,
    filter_valid_ratings,
)
from halfstar.analysis.statistics import genre_stats
from halfstar.functions.features import review_week
from halfstar.operators.deduplication import deduplicate_stream
from halfstar.plans.inputs import read_catalogue
from halfstar.session import run_concurrently
from halfstar.sources.keyed_table import KeyedTable
from halfstar.sources.store import Store
from halfstar.sources.tables import RATING_COLUMNS, read_table, stream_table
from halfstar.sources.text import (
    parse_movies,
    parse_ratings,
    read_lines,
    get_rejected_lines,
    restore_text_files,
    stream_archived_lines,
    stream_lines,
)
from halfstar.streaming.sinks import append_files, append_stream, upsert_stream


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the archived rating lines as a stream of text files, adding title and genres.

    Each line is written to `rating_files` exactly once, so later runs ingest only new lines.
    """
    store = Store.at(spark, output)
    lines_df = stream_archived_lines(spark, data_dir, "rating_lines")
    paths = run_concurrently(
        spark,
        lambda: append_files(lines_df, store, "rating_files", "text"),
        lambda: restore_text_files(spark, data_dir, "movie_lines"),
    )
    return ingest_rating_files(spark, *paths, store.folder)


def ingest_rating_files(
    spark: SparkSession, ratings_path: str, movies_path: str, output: str
) -> DataFrame:
    """Ingest new text files into `ingested_ratings`; rejected lines go to `ingest_quarantine`."""
    store = Store(spark, output)
    lines_df = stream_lines(spark, ratings_path)
    movies_df = parse_movies(read_lines(spark, movies_path))
    snapshot_df = parse_ratings(read_lines(spark, ratings_path))
    enriched_df = join_movie_lines(
        parse_ratings(lines_df), movies_df, sample_from=snapshot_df
    )
    ingested_df, _ = run_concurrently(
        spark,
        lambda: append_stream(enriched_df, store, "ingested_ratings"),
        lambda: append_stream(get_rejected_lines(lines_df), store, "ingest_quarantine"),
    )
    return ingested_df


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into `latest_ratings`, handling duplicates, updates and late data."""
    latest_df = current_ratings(stream_table(spark, data_dir, "rating_feed"))
    return upsert_stream(
        latest_df, KeyedTable(Store.at(spark, output), "latest_ratings", RATING_KEY)
    )


def stream_genre_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate ratings and upsert weekly counts and means per genre into `genre_activity`."""
    feed_df = filter_valid_ratings(stream_table(spark, data_dir, "rating_feed")).filter(
        "rated_at IS NOT NULL"
    )
    reviews_df = deduplicate_stream(feed_df.select(*RATING_COLUMNS)).withColumn(
        "week_start", review_week()
    )
    genres_df = read_catalogue(spark, data_dir).drop("release_year")
    snapshot_df = read_table(spark, data_dir, "rating_feed")
    weekly_df = genre_stats(
        join_movies(reviews_df, genres_df, sample_from=snapshot_df), "week_start"
    )
    table = KeyedTable(
        Store.at(spark, output), "genre_activity", ("week_start", "genre")
    )
    return upsert_stream(weekly_df.select(*table.keys, "n_rows", "avg_rating"), table)
