"""Tune the regularisation strength (lambda) of the effects model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.literals import local_table, sql_double
from halfstar.functions.metrics import score_columns
from halfstar.models.effects import TERMS, EffectsModel
from halfstar.models.fitting import ModelFamily, fit_model
from halfstar.models.tuning import (
    LAMBDA_GRID,
    select_best_lambda,
    build_grid_models,
    lambda_curve,
    search_continuous,
    search_per_effect,
)
from halfstar.operators.lookup import cluster_by
from halfstar.operators.sampling import assign_folds
from halfstar.plans.inputs import DEFAULT_SEED, read_rating_sets, read_training
from halfstar.sources.store import Store
from halfstar.sources.tables import read_table


def lambda_sweep(
    spark: SparkSession,
    data_dir: str,
    grid: Sequence[float] = LAMBDA_GRID,
    train: str = "ratings",
    test: str = "test_ratings",
) -> DataFrame:
    """Refit all four effects for each lambda in `grid` and flag the lowest test error."""
    (train_df, test_df), catalogue = read_rating_sets(spark, data_dir, train, test)
    family = ModelFamily(train_df, catalogue, build_grid_models(grid))
    return lambda_curve(family, test_df, grid).drop("n_rows")


def tune_and_validate(
    spark: SparkSession,
    data_dir: str,
    grid: Sequence[float] = LAMBDA_GRID,
    train: str = "ratings",
    test: str = "test_ratings",
    validation: str = "validation_ratings",
) -> DataFrame:
    """Select lambda on the test set, then evaluate the selected model on the validation set."""
    (train_df, test_df, validation_df), catalogue = read_rating_sets(
        spark, data_dir, train, test, validation
    )
    family = ModelFamily(train_df, catalogue, build_grid_models(grid))
    best = select_best_lambda(lambda_curve(family, test_df, grid))
    scored = family.model(best.lam).predict(validation_df)
    return scored.agg(*score_columns()).selectExpr(
        f"{sql_double(best.lam)} AS lam",
        f"{sql_double(best.rmse)} AS test_rmse",
        "rmse AS validation_rmse",
        "n_scored",
    )


def release_tuned_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grid: Sequence[float] = LAMBDA_GRID,
    train: str = "ratings",
    test: str = "test_ratings",
    validation: str = "validation_ratings",
) -> DataFrame:
    """Tune lambda, save the best model, then reload it and evaluate it on the validation set.

    Every run writes a new `lambda_curve`, `model` and `validation_score`.
    """
    store = Store.at(spark, output)
    (train_df, test_df, validation_df), catalogue = read_rating_sets(
        spark, data_dir, train, test, validation
    )
    family = ModelFamily(train_df, catalogue, build_grid_models(grid))
    best = select_best_lambda(
        store.write("lambda_curve", lambda_curve(family, test_df, grid))
    )
    coefficients = family.model(best.lam).save(store)
    scored = EffectsModel.load(store, catalogue).predict(validation_df)
    metrics = store.write("validation_score", scored.agg(*score_columns())).first()
    return coefficients.drop("n_rows").selectExpr(
        "*",
        f"{sql_double(best.lam)} AS lam",
        f"{sql_double(metrics.rmse)} AS validation_rmse",
    )


def cross_validate_lambda(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    n_folds: int = 5,
    grid: Sequence[float] = LAMBDA_GRID,
) -> DataFrame:
    """Evaluate a lambda grid with k-fold cross-validation and write fold assignments to `folds`.

    Models for all folds and lambdas are fitted together. Every rating is then scored by the
    models that held out its fold.
    """
    ratings, catalogue = read_training(spark, data_dir)
    # Fold assignment scatters each user's ratings. Recluster them first, as their aggregates are much wider.
    clustered = cluster_by(
        assign_folds(ratings, n_folds, seed), "user_id", sample_from=ratings
    )
    folds = Store.at(spark, output).write("folds", clustered)
    train_filters = [f"fold != {fold}" for fold in range(n_folds)]
    family = ModelFamily(
        folds, catalogue, build_grid_models(grid), train_filters, subset_key="fold"
    )
    return lambda_curve(family, folds, grid, subset="fold").drop("is_best")


def continuous_lambda_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the interval [0, 100] for the best lambda, for data whose optimum is not in the grid."""
    train, catalogue = read_training(spark, data_dir)
    test = read_table(spark, data_dir, "test_ratings")
    lam = search_continuous(train, test, catalogue)
    metrics = fit_model(train, catalogue, lam).predict(test).agg(*score_columns())
    return metrics.selectExpr(f"{sql_double(lam)} AS lam", "n_scored", "rmse")


def per_effect_lambda_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a separate lambda for each of the four effects."""
    train, catalogue = read_training(spark, data_dir)
    best = search_per_effect(
        train, read_table(spark, data_dir, "test_ratings"), catalogue
    )
    lambda_schema = ", ".join(f"lam_{term} double" for term in TERMS)
    row = (*best.penalties, best.n_scored, best.rmse)
    return local_table(spark, [row], f"{lambda_schema}, n_scored bigint, rmse double")
