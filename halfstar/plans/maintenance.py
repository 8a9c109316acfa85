"""Update stored tables with a batch of new ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.analysis.current_ratings import RATING_KEY, current_ratings, merge_ratings
from halfstar.models.effects import FINAL_LAMBDA, MODEL_TABLE
from halfstar.models.fitting import ModelFamily, uniform
from halfstar.plans.inputs import read_catalogue
from halfstar.sources.keyed_table import KeyedTable
from halfstar.sources.store import Store
from halfstar.sources.tables import RATING_COLUMNS, read_table, union_with_label


def merge_rating_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert history and feed into `current_ratings` and report the outcome per user-movie pair.

    The outcome compares the stored rating with the historical one, so the report is idempotent.
    """
    table = KeyedTable(Store.at(spark, output), "current_ratings", RATING_KEY)
    history = read_table(spark, data_dir, "ratings")
    merge_ratings(table, history)
    merge_ratings(table, read_table(spark, data_dir, "rating_feed"))
    before = current_ratings(history).selectExpr(
        *RATING_KEY, "struct(rating, rated_at) AS before"
    )
    outcome = """CASE WHEN before IS NULL THEN 'inserted'
        WHEN before = struct(rating, rated_at) THEN 'kept' ELSE 'updated' END AS outcome"""
    return (
        table.read()
        .join(before, list(RATING_KEY), "left")
        .selectExpr(*RATING_COLUMNS, outcome)
    )


def refresh_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lam: float = FINAL_LAMBDA,
) -> DataFrame:
    """Refit on history and feed, overwrite the stored `model` and return old and new effects.

    New ratings change the global mean and therefore every effect, so a full refit is required. A
    history-only baseline is fitted in the same passes and saved first if no model exists yet. The
    old effects always come from this baseline, so the report is idempotent.
    """
    store = Store.at(spark, output)
    tables = ("ratings", "rating_feed")
    ratings = union_with_label(
        {name: read_table(spark, data_dir, name)[RATING_COLUMNS] for name in tables}
    )
    filters = ["subset = 'ratings'", "true"]
    family = ModelFamily(
        ratings, read_catalogue(spark, data_dir), [uniform(lam)], filters, "subset"
    )
    baseline = family.model(lam, subset=0)
    refreshed = family.model(lam, subset=1)
    if not store.has(MODEL_TABLE):
        baseline.save(store)
    old_coefs = baseline.coefficients().alias("old")
    new_coefs = refreshed.save(store).alias("new")
    join_condition = F.expr("new.term = old.term AND new.level <=> old.level")
    return new_coefs.join(old_coefs, join_condition, "left").selectExpr(
        "new.term", "new.level", "old.effect AS old_effect", "new.effect AS new_effect"
    )
