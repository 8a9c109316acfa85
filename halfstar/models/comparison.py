"""Compare models of increasing complexity, from the global mean to the tuned four-effect model."""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.literals import sql_array, sql_double
from halfstar.functions.metrics import rmse
from halfstar.models.effects import FINAL_LAMBDA, TRIAL_LAMBDA
from halfstar.models.fitting import ModelFamily, Penalties, uniform

MODEL_STEPS = {
    "mean rating": (),
    "movie effect": uniform(0.0, through="movie"),
    "shrunk movie effect": uniform(TRIAL_LAMBDA, through="movie"),
    "shrunk movie and user effects": uniform(TRIAL_LAMBDA, through="user"),
    "shrunk movie, user and age effects": uniform(TRIAL_LAMBDA, through="age"),
    "shrunk movie, user, age and genre effects": uniform(TRIAL_LAMBDA),
    "final model": uniform(FINAL_LAMBDA),
}


def compare_models(
    family: ModelFamily,
    ratings: DataFrame,
    model_steps: Mapping[str, Penalties] = MODEL_STEPS,
) -> DataFrame:
    """Compute `step`, `method`, `lam`, `n_scored` and `rmse` for each model in one pass.

    Ratings from cold-start users or movies are excluded, so the baselines are evaluated on the
    same rows as the more complex models.
    """
    warm_start_df = family.attach(ratings).filter(
        f"{family.support('movie')} IS NOT NULL AND {family.support('user')} IS NOT NULL"
    )
    step_metrics = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(method).alias("method"),
            F.expr(sql_double(penalties[0] if penalties else None)).alias("lam"),
            F.expr(f"count({family.prediction(penalties)})").alias("n_scored"),
            rmse(family.prediction(penalties)).alias("rmse"),
        )
        for step, (method, penalties) in enumerate(model_steps.items(), start=1)
    ]
    return warm_start_df.agg(F.array(*step_metrics).alias("steps")).selectExpr(
        "inline(steps)"
    )


def compute_step_gains(family: ModelFamily, ratings: DataFrame) -> DataFrame:
    """Compute the MSE reduction (`gain`) of each model in `MODEL_STEPS` over the previous one.

    All models are evaluated on the rows the final model can predict. Errors from the same user
    are not independent, so each gain's `standard_error` is clustered by user.
    """
    predictions = [family.prediction(penalties) for penalties in MODEL_STEPS.values()]
    error_reductions = sql_array(
        f"sum(pow(rating - {previous}, 2) - pow(rating - {current}, 2))"
        for previous, current in pairwise(predictions)
    )
    per_user_df = (
        family.attach(ratings)
        .filter(f"{predictions[-1]} IS NOT NULL")
        .groupBy("user_id")
        .agg(F.expr("count(*) AS n"), F.expr(f"{error_reductions} AS drops"))
    )

    def build_summary_sql(index: int, method: str) -> str:
        reduction = f"drops[{index}]"
        gain = f"(sum({reduction}) / sum(n))"
        sum_of_squares = f"""sum(pow({reduction}, 2)) - 2 * {gain} * sum({reduction} * n)
            + pow({gain}, 2) * sum(pow(n, 2))"""
        variance = f"try_divide(count(*), count(*) - 1) * greatest({sum_of_squares}, 0) / pow(sum(n), 2)"
        return f"""struct({index + 2} AS step, '{method}' AS method,
            coalesce(sum(n), 0) AS n_scored, {gain} AS gain, sqrt({variance}) AS standard_error)"""

    steps_sql = sql_array(
        build_summary_sql(index, method)
        for index, method in enumerate(list(MODEL_STEPS)[1:])
    )
    return per_user_df.selectExpr(f"{steps_sql} AS steps").selectExpr("inline(steps)")
