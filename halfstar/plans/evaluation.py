"""Evaluate the models on held-out ratings."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.analysis.preparation import explode_genres
from halfstar.functions.features import release_year, review_year
from halfstar.functions.literals import local_table, sql_array, sql_double
from halfstar.functions.metrics import rmse, score_columns, score_predictions
from halfstar.models.comparison import MODEL_STEPS, compare_models, compute_step_gains
from halfstar.models.effects import FINAL_LAMBDA, TARGET_RMSE, TERMS, EffectsModel
from halfstar.models.fitting import ModelFamily, fit_model, uniform
from halfstar.operators.bootstrap import bootstrap_rmse
from halfstar.operators.sampling import with_tickets
from halfstar.plans.inputs import (
    DEFAULT_SEED,
    fit_on_history,
    read_catalogue,
    read_rating_sets,
    read_training,
)
from halfstar.sources.tables import read_subsets, read_table, union_with_label


def mean_rating_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global mean baseline and its test RMSE on known users and movies."""
    model = fit_on_history(spark, data_dir, through="user")
    scored = model.predict(read_table(spark, data_dir, "test_ratings"))
    warm_start_rows = explode_genres(scored.filter("prediction IS NOT NULL"))
    return warm_start_rows.select(
        F.expr(f"{model.n_rows}L AS n_train"),
        F.expr(f"{sql_double(model.mu)} AS mu"),
        F.expr("count(*) AS n_scored"),
        rmse(sql_double(model.mu)).alias("rmse"),
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test RMSE of seven models, from the mean baseline to the final model."""
    family = ModelFamily(*read_training(spark, data_dir), list(MODEL_STEPS.values()))
    return compare_models(family, read_table(spark, data_dir, "test_ratings")).drop(
        "lam"
    )


def model_step_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test gain over the previous model, with its standard error."""
    family = ModelFamily(*read_training(spark, data_dir), list(MODEL_STEPS.values()))
    return compute_step_gains(family, read_table(spark, data_dir, "test_ratings"))


def validate_final_model(
    spark: SparkSession,
    data_dir: str,
    lam: float = FINAL_LAMBDA,
    train: str = "ratings",
    validation: str = "validation_ratings",
) -> DataFrame:
    """Evaluate the final model on the validation set and check it against the target RMSE."""
    (train_df, validation_df), catalogue = read_rating_sets(
        spark, data_dir, train, validation
    )
    scored = fit_model(train_df, catalogue, lam).predict(validation_df)
    meets_target = f"coalesce(rmse < {sql_double(TARGET_RMSE)}, false) AS meets_target"
    return scored.agg(*score_columns()).selectExpr("*", meets_target)


def per_rating_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both the per-rating and the genre-weighted validation RMSE."""
    validation_df = read_table(spark, data_dir, "validation_ratings")
    return _with_rating_errors(
        fit_on_history(spark, data_dir), validation_df
    ).selectExpr(
        "coalesce(sum(n_scored), 0) AS n_expanded",
        "sqrt(sum(squared_error) / sum(n_scored)) AS rmse_expanded",
        "count(*) AS n_ratings",
        "sqrt(avg(pow(mean_error, 2))) AS rmse_per_rating",
    )


def rmse_confidence_interval(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the validation RMSE, resampling by rating."""
    ratings = with_tickets(
        read_table(spark, data_dir, "validation_ratings"), seed, "bootstrap"
    )
    interval = bootstrap_rmse(
        _with_rating_errors(fit_on_history(spark, data_dir), ratings), seed
    )
    schema = "n_scored bigint, rmse double, rmse_low double, rmse_high double"
    return local_table(spark, [interval], schema)


def refit_on_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation coverage and RMSE when training with and without the test set."""
    training_filters = {"train": "subset = 'train'", "development": "true"}
    final_lams = uniform(FINAL_LAMBDA)
    family = ModelFamily(
        read_subsets(spark, data_dir, "train", "test"),
        read_catalogue(spark, data_dir),
        [final_lams],
        list(training_filters.values()),
        subset_key="subset",
    )
    predictions = {
        name: family.prediction(final_lams, i)
        for i, name in enumerate(training_filters)
    }
    validation_df = family.attach(read_table(spark, data_dir, "validation_ratings"))
    return score_predictions(validation_df, predictions, "trained_on")


def genre_combination_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a model that uses each genre combination as one key instead of exploding it."""
    catalogue = read_table(spark, data_dir, "movies").select(
        "movie_id",
        release_year().alias("release_year"),
        F.array("genres").alias("genre_list"),
    )
    model = fit_model(read_table(spark, data_dir, "ratings"), catalogue)
    scores = {
        subset: model.predict(read_subsets(spark, data_dir, subset)).agg(
            *score_columns()
        )
        for subset in ("test", "validation")
    }
    return union_with_label(scores).select("subset", "n_rows", "n_scored", "rmse")


def effect_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each effect's contribution by refitting the final model without it.

    An infinite lambda sets a term's effects to zero but keeps its keys, so all five models score
    the same rows.
    """
    ablation_lams = {
        ablated_term: tuple(
            math.inf if term == ablated_term else FINAL_LAMBDA for term in TERMS
        )
        for ablated_term in ("none", *TERMS)
    }
    family = ModelFamily(*read_training(spark, data_dir), list(ablation_lams.values()))
    predictions = {
        term: family.prediction(lams) for term, lams in ablation_lams.items()
    }
    test_df = family.attach(read_table(spark, data_dir, "test_ratings"))
    return score_predictions(test_df, predictions, "left_out").drop("n_rows")


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each review year with a model trained on all earlier years.

    All yearly models are fitted in the same three passes, using separate aggregates per model.
    """
    ratings, catalogue = read_training(spark, data_dir)
    dated = ratings.filter("rated_at IS NOT NULL").withColumn(
        "review_year", review_year()
    )
    years = sorted(
        year for (year,) in dated.select("review_year").distinct().collect()
    )[1:]
    if not years:
        schema = "review_year int, n_rows bigint, n_scored bigint, rmse double"
        return local_table(spark, [], schema)
    final_lams = uniform(FINAL_LAMBDA)
    training_filters = [f"review_year < {year}" for year in years]
    family = ModelFamily(
        dated, catalogue, [final_lams], training_filters, subset_key="review_year"
    )
    fit_index = (
        f"int(array_position({sql_array(map(str, years))}, review_year)) - 1 AS fit"
    )
    holdout = family.attach(
        dated.filter(f"review_year >= {years[0]}").selectExpr("*", fit_index)
    )
    return holdout.groupBy("review_year").agg(
        *score_columns(family.prediction(final_lams, "fit"))
    )


def _with_rating_errors(model: EffectsModel, ratings: DataFrame) -> DataFrame:
    """Add the prediction count, mean error and sum of squared errors for each rating.

    A rating's predictions differ only in the genre effect, so their variance can be derived from
    the movie's genre aggregates without exploding and regrouping the ratings.
    """
    base_residual = f"rating - {model.total('movie', 'user', 'age')}"
    sum_sq_deviations = (
        "greatest(genre_square_sum - pow(genre_sum, 2) / n_fitted_genres, 0)"
    )
    return (
        model.per_rating(ratings)
        .selectExpr("*", f"{base_residual} - genre_sum / n_fitted_genres AS mean_error")
        .filter("mean_error IS NOT NULL")
        .selectExpr(
            *ratings.columns,
            "n_fitted_genres AS n_scored",
            "mean_error",
            f"n_fitted_genres * pow(mean_error, 2) + {sum_sq_deviations} AS squared_error",
        )
    )
