"""Prepare ratings for modelling: deduplicate movies, filter by support, and audit splits and users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.analysis.current_ratings import current_ratings
from halfstar.analysis.duplicate_movies import merged_catalogue, with_canonical_ids
from halfstar.analysis.leakage import flag_overlap
from halfstar.analysis.preparation import join_movies, filter_valid_ratings
from halfstar.analysis.raters import compute_user_disagreement
from halfstar.functions.metrics import score_columns
from halfstar.models.effects import FINAL_LAMBDA
from halfstar.operators.bursts import compute_session_stats
from halfstar.operators.lookup import Lookup, join_lookups, build_lookup
from halfstar.operators.ordering import ascending_nulls_last, number_rows
from halfstar.operators.peeling import compute_bipartite_core
from halfstar.plans.inputs import fit_on_history
from halfstar.session import run_concurrently
from halfstar.sources.scratch import write_scratch_table
from halfstar.sources.store import Store
from halfstar.sources.tables import (
    RATING_COLUMNS,
    SUBSET_TABLES,
    read_subsets,
    read_table,
)

MIN_CORE_SUPPORT = 20
SESSION_GAP_SECONDS = 1800
SECONDS_PER_HOUR = 3600


def merge_duplicate_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate movies listed under several ids, so that each gets a single movie effect.

    Writes the merged `movies`, the `surviving_ids` mapping from every listed id to its canonical
    id, and the remapped `ratings`. Returns every rating with its `source_movie_id` and its merged
    title and genres.
    """
    store = Store.at(spark, output)
    movies_df = write_scratch_table(
        with_canonical_ids(read_table(spark, data_dir, "movies"))
    )
    id_mapping_df = movies_df.select("movie_id", "surviving_id")
    remap_lookup = build_lookup(
        id_mapping_df.filter("movie_id != surviving_id"), "movie_id"
    )
    ratings_df = join_lookups(
        read_table(spark, data_dir, "ratings"), remap_lookup
    ).selectExpr(
        "user_id",
        "coalesce(surviving_id, movie_id) AS movie_id",
        "movie_id AS source_movie_id",
        "rating",
        "rated_at",
    )
    tables = {
        "movies": merged_catalogue(movies_df),
        "surviving_ids": id_mapping_df,
        "ratings": ratings_df,
    }
    stored_tables = store.write_all(tables)
    return join_movies(stored_tables["ratings"], stored_tables["movies"])


def dense_rating_core(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_movies: int = MIN_CORE_SUPPORT,
    min_users: int = MIN_CORE_SUPPORT,
) -> DataFrame:
    """Filter ratings to the user-movie k-core and index it for matrix factorisation.

    In `core`, each user has at least `min_movies` current ratings and each movie at least
    `min_users`. Both are indexed from 0 in id order, and the `users` and `movies` tables map the
    indices back to ids.
    """
    store = Store.at(spark, output)
    ratings_df = current_ratings(read_table(spark, data_dir, "ratings"))
    core_df = compute_bipartite_core(
        ratings_df, {"user_id": min_movies, "movie_id": min_users}
    )

    def build_index(entity: str) -> Lookup:
        key = f"{entity}_id"
        numbered_df = number_rows(
            core_df.select(key).distinct(), ascending_nulls_last(key)
        )
        indexed_df = numbered_df.selectExpr(f"position - 1 AS {entity}_index", key)
        return build_lookup(store.write(f"{entity}s", indexed_df), key)

    lookups = run_concurrently(
        spark, lambda: build_index("user"), lambda: build_index("movie")
    )
    columns = ("user_id", "movie_id", "user_index", "movie_index", "rating", "rated_at")
    return store.write("core", join_lookups(core_df, *lookups).select(*columns))


def split_leakage_audit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lam: float = FINAL_LAMBDA,
) -> DataFrame:
    """Score the final model separately on clean held-out ratings and those seen in training or tuning.

    Test ratings are checked against the training set, and validation ratings against both.
    Overlapping ratings are written to `leaked`, and the other valid ones to `test` and `validation`.
    """
    ratings_df = filter_valid_ratings(read_subsets(spark, data_dir))
    held_out_df, model = run_concurrently(
        spark,
        lambda: write_scratch_table(flag_overlap(ratings_df, list(SUBSET_TABLES))),
        lambda: fit_on_history(spark, data_dir, lam),
    )
    clean_subsets = {
        subset: held_out_df.filter(f"overlap = 'none' AND subset = '{subset}'").select(
            *RATING_COLUMNS
        )
        for subset in ("test", "validation")
    }
    Store.at(spark, output).write_all(
        {"leaked": held_out_df.filter("overlap != 'none'"), **clean_subsets}
    )

    group_cols = ["subset", "overlap"]
    counts_df = held_out_df.groupBy(*group_cols).agg(F.count("*").alias("n_ratings"))
    scores_df = model.predict(held_out_df).groupBy(*group_cols).agg(*score_columns())
    return counts_df.join(scores_df, group_cols).drop("n_rows")


def rater_behaviour_audit(
    spark: SparkSession, data_dir: str, session_gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Report signs of shared or automated accounts, as the user effect assumes a single person.

    Returns each user's repeat rating count, session count, peak ratings per hour, and disagreement
    with all other users. A gap of more than `session_gap` seconds ends a session. Ratings without
    a timestamp are excluded from the session and hourly counts.
    """
    ratings_df = filter_valid_ratings(read_table(spark, data_dir, "ratings"))
    session_stats_df = compute_session_stats(
        ratings_df, "user_id", "rated_at", session_gap, SECONDS_PER_HOUR
    )
    user_stats_df = compute_user_disagreement(ratings_df).join(
        session_stats_df, "user_id", "left"
    )
    return user_stats_df.selectExpr(
        "user_id",
        "n_ratings",
        "n_repeats",
        "coalesce(n_sessions, 0) AS n_sessions",
        "coalesce(n_peak, 0) AS n_peak_hour",
        "n_compared",
        "disagreement",
    )
