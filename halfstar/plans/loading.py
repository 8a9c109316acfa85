"""Load the ratings and movies text files into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.analysis.preparation import join_movie_lines
from halfstar.sources.store import Store
from halfstar.sources.tables import read_table
from halfstar.sources.text import (
    parse_movies,
    parse_ratings,
    read_lines,
    get_rejected_lines,
    restore_both_files,
    restore_text_files,
)


def load_ratings_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the ratings file into the `ratings` table and write malformed lines to `quarantine`."""
    store = Store.at(spark, output)
    lines = read_lines(spark, restore_text_files(spark, data_dir, "rating_lines"))
    tables = {"ratings": parse_ratings(lines), "quarantine": get_rejected_lines(lines)}
    return store.write_all(tables)["ratings"]


def load_movies_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the movies file into the `movies` table, one row per line."""
    store = Store.at(spark, output)
    lines = read_lines(spark, restore_text_files(spark, data_dir, "movie_lines"))
    return store.write("movies", parse_movies(lines))


def build_rating_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the parsed ratings to their movie titles and genres and write `rating_table`."""
    return load_rating_table(
        Store.at(spark, output), *restore_both_files(spark, data_dir)
    )


def rejected_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct malformed rating line with its rejection reason and count."""
    rejected = get_rejected_lines(read_table(spark, data_dir, "rating_lines"))
    return rejected.groupBy("line", "reason").agg(F.count("*").alias("n_lines"))


def repeated_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate movie IDs and the join fan-out they cause in the rating table."""
    duplicates = (
        parse_movies(read_table(spark, data_dir, "movie_lines"))
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("title", "genres").alias("n_variants"),
        )
        .filter("movie_id IS NOT NULL AND n_lines > 1")
    )
    ratings = parse_ratings(read_table(spark, data_dir, "rating_lines"))
    rating_counts = ratings.groupBy("movie_id").agg(F.count("*").alias("n_ratings"))
    joined = duplicates.join(rating_counts, "movie_id", "left").fillna({"n_ratings": 0})
    return joined.selectExpr("*", "n_ratings * (n_lines - 1) AS n_extra_rows")


def load_rating_table(store: Store, ratings_path: str, movies_path: str) -> DataFrame:
    """Join the two text files into `rating_table` and write malformed rating lines to `quarantine`.

    The left join yields one row per matching movie line and keeps unmatched ratings. The parsed
    movie lines are written to `movies`.
    """
    lines = read_lines(store.spark, ratings_path)
    movies = parse_movies(read_lines(store.spark, movies_path))
    tables = {
        "rating_table": join_movie_lines(parse_ratings(lines), movies),
        "quarantine": get_rejected_lines(lines),
        "movies": movies,
    }
    return store.write_all(tables)["rating_table"]
