"""Streaming jobs that update effects incrementally and score ratings with a frozen model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.analysis.preparation import filter_valid_ratings
from halfstar.analysis.statistics import aggregate_ratings, weight_by_genre_count
from halfstar.functions.features import GENRE_WEIGHT, review_date
from halfstar.functions.literals import sql_double
from halfstar.functions.metrics import score_columns
from halfstar.models.effects import FINAL_LAMBDA, EffectsModel
from halfstar.operators.lookup import join_lookups
from halfstar.plans.inputs import fit_on_history, read_catalogue
from halfstar.session import run_concurrently
from halfstar.sources.keyed_table import KeyedTable
from halfstar.sources.scratch import checkpoint_with_metrics
from halfstar.sources.store import Store
from halfstar.sources.tables import RATING_COLUMNS, read_table, stream_table
from halfstar.streaming.sinks import append_stream, upsert_stream


def stream_movie_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the global mean and regularized movie effects from the ratings stream.

    Each rating changes the global mean and therefore every effect, so the stream stores only
    per-movie counts and means in `movie_tallies`. The effects are derived from those aggregates.
    """
    ratings_df = filter_valid_ratings(stream_table(spark, data_dir, "ratings"))
    table = KeyedTable(Store.at(spark, output), "movie_tallies", ("movie_id",))
    movie_stats_df = upsert_stream(aggregate_ratings(ratings_df, "movie_id"), table)
    weighted_df, metrics = checkpoint_with_metrics(
        weight_by_genre_count(movie_stats_df, read_catalogue(spark, data_dir)),
        mu="sum(n_rows * avg_rating) / sum(n_rows)",
    )
    mu_sql = sql_double(metrics["mu"])
    effect_sql = (
        f"n_rows * (avg_rating - {mu_sql}) / (n_rows + {sql_double(FINAL_LAMBDA)})"
    )
    return weighted_df.selectExpr(
        "movie_id", "n_rows", f"{mu_sql} AS mu", f"{effect_sql} AS effect"
    )


def stream_user_effects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update user effects from the feed using frozen movie effects, without refitting."""
    store = Store.at(spark, output)
    model = _load_or_fit_model(store, data_dir, "frozen_movie_model", through="movie")

    def compute_history_totals() -> DataFrame:
        return _aggregate_user_residuals(model, read_table(spark, data_dir, "ratings"))

    def upsert_feed_totals() -> DataFrame:
        totals_df = _aggregate_user_residuals(model, *_read_feed(spark, data_dir))
        return upsert_stream(
            totals_df, KeyedTable(store, "feed_user_totals", ("user_id",))
        )

    history_df, feed_df = run_concurrently(
        spark,
        lambda: store.ensure("history_user_totals", compute_history_totals),
        upsert_feed_totals,
    )
    n_rows_sql = "feed.n_rows + coalesce(history.n_rows, 0)"
    residual_sql = "feed.residual + coalesce(history.residual, 0)"
    return (
        feed_df.alias("feed")
        .join(history_df.alias("history"), "user_id", "left")
        .selectExpr(
            "user_id",
            f"{n_rows_sql} AS n_rows",
            f"({residual_sql}) / ({n_rows_sql} + {sql_double(model.lam)}) AS effect",
            "history.n_rows IS NULL AS is_new",
        )
    )


def stream_score_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append new ratings, exploded by genre and scored by the frozen model, to `scored_ratings`."""
    store = Store.at(spark, output)
    scored_df = _load_or_fit_model(store, data_dir).predict(
        *_read_feed(spark, data_dir)
    )
    columns = (*RATING_COLUMNS, "received_at", "movie_age", "genre", "prediction")
    return append_stream(scored_df.select(*columns), store, "scored_ratings")


def stream_daily_rmse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the frozen model's coverage and RMSE per rating date into `daily_rmse`."""
    store = Store.at(spark, output)
    scored_df = _load_or_fit_model(store, data_dir).predict(
        *_read_feed(spark, data_dir)
    )
    grouped_by_day = scored_df.filter("rated_at IS NOT NULL").groupBy(
        review_date().alias("rated_on")
    )
    table = KeyedTable(store, "daily_rmse", ("rated_on",))
    return upsert_stream(grouped_by_day.agg(*score_columns()), table)


def _read_feed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the feed as a stream and as a batch DataFrame for hot key detection."""
    return stream_table(spark, data_dir, "rating_feed"), read_table(
        spark, data_dir, "rating_feed"
    )


def _aggregate_user_residuals(
    model: EffectsModel, ratings: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Return each user's row count and residual sum, both weighted by genre count.

    The residual is the rating minus the global mean and the movie effect.
    """
    residual_sql = f"rating - {sql_double(model.mu)} - coalesce(movie_effect, 0)"
    return (
        join_lookups(
            filter_valid_ratings(ratings),
            model.tables["movie"],
            sample_from=sample_from,
        )
        .groupBy("user_id")
        .agg(
            F.expr(f"sum({GENRE_WEIGHT}) AS n_rows"),
            F.expr(f"sum({GENRE_WEIGHT} * ({residual_sql})) AS residual"),
        )
    )


def _load_or_fit_model(
    store: Store, data_dir: str, name: str = "frozen_model", through: str = "genre"
) -> EffectsModel:
    """Load the saved model, or fit it on historical ratings and save it on the first run.

    Reusing the saved model keeps predictions consistent across restarts.
    """
    if store.has(name):
        return EffectsModel.load(store, read_catalogue(store.spark, data_dir), name)
    model = fit_on_history(store.spark, data_dir, through=through)
    model.save(store, name)
    return model
