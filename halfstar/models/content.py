"""Content-based rating prediction using only a movie's genres and release year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.analysis.preparation import filter_valid_ratings
from halfstar.analysis.statistics import aggregate_ratings
from halfstar.functions.features import MIDDLE_RATING, clip_to_scale
from halfstar.operators.lookup import join_lookups, build_lookup
from halfstar.sources.scratch import (
    write_scratch_with_metrics,
    drop_scratch_table,
    write_scratch_table,
)

# Rating count at which signal and noise contribute equally to a movie's mean rating.
HALF_WEIGHT_RATING_COUNT = 4
# Shrinkage pseudo-count: each feature is fitted as if it had this many more zero-effect movies.
PRIOR_MOVIES = 5

_GENRES = """array_distinct(
    transform(coalesce(genre_list, array(NULL)), name -> concat_ws('=', '', lower(trim(name)))))"""
_PERIODS = """array(
    concat_ws('=', 'decade', release_year DIV 10), concat_ws('=', 'half', release_year DIV 5))"""

# Genres co-occur, so a single backfitting pass leaves part of their effects in the residuals.
_BACKFIT_PASSES = (_GENRES, _PERIODS, _GENRES, _GENRES)


def predict_unrated_movies(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return `movie_id` and `expected_rating` for each catalogue movie with no valid ratings.

    Fits a regularized effect for each genre and release period from the rated movies' means.
    A movie's weight saturates with its rating count, so popular movies don't dominate the fit.
    """
    scratch_df, metrics = write_scratch_with_metrics(
        catalogue.join(
            aggregate_ratings(filter_valid_ratings(ratings), "movie_id"),
            "movie_id",
            "left",
        ).selectExpr(
            "* EXCEPT (n_ratings)",
            f"n_ratings / (n_ratings + {HALF_WEIGHT_RATING_COUNT}) AS weight",
        ),
        mean="sum(weight * avg_rating) / sum(weight)",
    )
    movies_df = scratch_df.withColumn(
        "expected", F.lit(metrics["mean"] or MIDDLE_RATING)
    )
    for features_sql in _BACKFIT_PASSES:
        movies_df = write_scratch_table(_add_feature_effects(movies_df, features_sql))
        drop_scratch_table(scratch_df)
        scratch_df = movies_df
    expected_rating = clip_to_scale("expected").alias("expected_rating")
    return movies_df.filter("weight IS NULL").select("movie_id", expected_rating)


def _add_feature_effects(movies_df: DataFrame, features_sql: str) -> DataFrame:
    """Fit feature effects to the residuals and add each movie's mean effect to `expected`."""
    exploded_df = movies_df.selectExpr("*", f"explode({features_sql}) AS trait")
    effect_sql = (
        f"sum(weight * (avg_rating - expected)) / (sum(weight) + {PRIOR_MOVIES})"
    )
    effects_df = exploded_df.groupBy("trait").agg(
        F.expr(f"coalesce({effect_sql}, 0) AS effect")
    )
    # Sum in sorted order so movies with the same features get identical floating-point results.
    total_sql = (
        "aggregate(sort_array(collect_list(effect)), 0D, (total, next) -> total + next)"
    )
    return (
        join_lookups(exploded_df, build_lookup(effects_df, "trait"))
        .groupBy(*movies_df.columns)
        .agg(F.expr(f"{total_sql} / count(*) AS step"))
        .selectExpr("* EXCEPT (expected, step)", "expected + step AS expected")
    )
