"""Compute point-in-time features by replaying the rating history."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.analysis.preparation import filter_valid_ratings
from halfstar.functions.literals import sql_double
from halfstar.models.effects import FINAL_LAMBDA
from halfstar.operators.running import with_prior_running_totals
from halfstar.sources.scratch import drop_scratch_table, write_scratch_table
from halfstar.sources.tables import RATING_COLUMNS, read_table


def point_in_time_effects(
    spark: SparkSession, data_dir: str, lam: float = FINAL_LAMBDA
) -> DataFrame:
    """Add the point-in-time mean, effects and prediction to every valid, timestamped rating.

    Only ratings with strictly earlier timestamps are used, so the columns can serve as features of
    another model without data leakage, and appending newer ratings leaves existing rows unchanged.
    """

    def regularised_mean_sql(total: str, n_rows: str) -> str:
        return f"if({n_rows} = 0, 0D, ({total}) / ({n_rows} + {sql_double(lam)}))"

    ratings = filter_valid_ratings(read_table(spark, data_dir, "ratings")).filter(
        "rated_at IS NOT NULL"
    )
    global_totals = with_prior_running_totals(
        ratings, "0", "rated_at", n="1", total="rating"
    )
    with_mean = write_scratch_table(
        global_totals.selectExpr(*RATING_COLUMNS, "try_divide(total, n) AS mu")
    )

    movie_totals = with_prior_running_totals(
        with_mean, "movie_id", "rated_at", n_movie="1", total="rating"
    )
    movie_effect_expr = (
        f"{regularised_mean_sql('total - n_movie * mu', 'n_movie')} AS movie_effect"
    )
    with_movie_effect = write_scratch_table(
        movie_totals.selectExpr("* EXCEPT (total)", movie_effect_expr)
    )
    drop_scratch_table(with_mean)

    residual_expr = "coalesce(rating - mu - movie_effect, 0)"
    user_totals = with_prior_running_totals(
        with_movie_effect, "user_id", "rated_at", n_user="1", total=residual_expr
    )
    return user_totals.selectExpr(
        "* EXCEPT (total)", f"{regularised_mean_sql('total', 'n_user')} AS user_effect"
    ).selectExpr("*", "mu + movie_effect + user_effect AS prediction")
