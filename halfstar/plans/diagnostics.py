"""Error analysis and prediction coverage for the final model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.metrics import rmse
from halfstar.models.effects import FINAL_LAMBDA, TERMS
from halfstar.models.fitting import ModelFamily, uniform
from halfstar.operators.counting import count_by_label
from halfstar.plans.inputs import fit_on_history, read_training, score_test_rows
from halfstar.sources.tables import read_subsets, read_table

HELD_OUT_SUBSETS = ("test", "validation")
SEGMENTS = {"genre": "genre", "age": "movie_age", "year": "review_year"}


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the test error by genre, by movie age and by review year."""
    group_cols = list(SEGMENTS.values())
    segment_cases = " ".join(
        f"WHEN grouping({key}) = 0 THEN '{name}'" for name, key in SEGMENTS.items()
    )
    level_exprs = ", ".join(f"string({key})" for key in group_cols)
    return (
        score_test_rows(spark, data_dir)
        .groupingSets([[key] for key in group_cols], *group_cols)
        .agg(
            F.expr(f"CASE {segment_cases} END AS segment"),
            F.expr(f"coalesce({level_exprs}) AS level"),
            F.expr("count(*) AS n_scored"),
            F.expr("avg(rating - prediction) AS mean_error"),
            rmse().alias("rmse"),
        )
        .drop(*group_cols)
    )


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test RMSE with and without regularisation, by training rows per movie or user."""
    unregularised = uniform(0.0)
    regularised = uniform(FINAL_LAMBDA)
    family = ModelFamily(*read_training(spark, data_dir), [unregularised, regularised])
    stack_args = ", ".join(
        f"'{entity}', {family.support(entity)}" for entity in ("movie", "user")
    )
    return (
        family.attach(read_table(spark, data_dir, "test_ratings"))
        .filter(f"{family.prediction(regularised)} IS NOT NULL")
        .selectExpr(
            "rating",
            f"{family.prediction(unregularised)} AS plain",
            f"{family.prediction(regularised)} AS shrunk",
            f"stack(2, {stack_args}) AS (side, n_rows)",
        )
        .groupBy("side", F.expr("bigint(pow(10, floor(log10(n_rows)))) AS support"))
        .agg(
            F.count("*").alias("n_scored"),
            rmse("plain").alias("rmse_plain"),
            rmse("shrunk").alias("rmse_shrunk"),
        )
    )


def unscored_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the held-out rows excluded from the RMSE because a key was not seen in training."""
    predictions_df = fit_on_history(spark, data_dir).predict(
        read_subsets(spark, data_dir, *HELD_OUT_SUBSETS)
    )
    return count_by_label(
        predictions_df,
        "subset",
        HELD_OUT_SUBSETS,
        n_rows="count(*)",
        **{f"n_unseen_{term}": f"count_if({term}_effect IS NULL)" for term in TERMS},
        n_unscored="count_if(prediction IS NULL)",
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual test ratings in half-star prediction bins."""
    return (
        score_test_rows(spark, data_dir)
        .groupBy(F.expr("int(floor(2 * prediction)) AS band"))
        .agg(
            F.count("*").alias("n_scored"),
            F.avg("prediction").alias("avg_prediction"),
            F.avg("rating").alias("avg_rating"),
            rmse().alias("rmse"),
        )
    )
