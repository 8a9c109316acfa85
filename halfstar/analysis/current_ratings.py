"""Compute and maintain the latest rating for each user and movie."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.analysis.preparation import filter_valid_ratings
from halfstar.sources.keyed_table import KeyedTable
from halfstar.sources.scratch import checkpoint

RATING_KEY = ("user_id", "movie_id")

# Structs compare field by field with nulls lowest: prefer the latest time, then the higher rating.
_PRECEDENCE = "struct(rated_at, rating)"


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per key of a batch or stream, regardless of arrival order."""
    latest = (
        filter_valid_ratings(ratings)
        .groupBy(*RATING_KEY)
        .agg(F.expr(f"max({_PRECEDENCE}) AS latest"))
    )
    return latest.select(*RATING_KEY, "latest.rating", "latest.rated_at")


def merge_ratings(table: KeyedTable, ratings: DataFrame) -> DataFrame:
    """Upsert ratings that are new or supersede stored ones, and return them with their `outcome`.

    The outcome is "inserted" or "updated". Only changed rows are written, so the merge is
    idempotent: replaying the same ratings writes no rows.
    """
    if not table.exists():
        table.upsert(current_ratings(ratings))
        return table.read().withColumn("outcome", F.lit("inserted"))
    incoming = checkpoint(current_ratings(ratings))
    # Semi-join first so that a small batch scans the target table without shuffling it.
    existing = table.read().join(incoming, list(RATING_KEY), "left_semi")
    changes = (
        incoming.join(
            existing.selectExpr(*RATING_KEY, f"{_PRECEDENCE} AS stored"),
            list(RATING_KEY),
            "left",
        )
        .filter(f"stored IS NULL OR {_PRECEDENCE} > stored")
        .selectExpr(
            *incoming.columns, "if(stored IS NULL, 'inserted', 'updated') AS outcome"
        )
    )
    changes = table.store.write(f"{table.name}_merge_log", changes)
    table.upsert(changes.drop("outcome"))
    return changes
