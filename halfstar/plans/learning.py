"""Jobs for latent factor models and a content-based model for cold-start movies."""

import logging

from pyspark.sql import DataFrame, SparkSession

from halfstar.analysis.preparation import filter_valid_ratings
from halfstar.functions.literals import local_table
from halfstar.functions.metrics import score_columns
from halfstar.models.content import predict_unrated_movies
from halfstar.models.factors import (
    DEFAULT_RANK,
    DEFAULT_ITERATIONS,
    fit_factors,
    compute_pair_means,
)
from halfstar.models.fitting import fit_model
from halfstar.models.neighbours import residual_cells
from halfstar.operators.lookup import join_lookups, build_lookup
from halfstar.operators.spectrum import leading_singular_values
from halfstar.plans.inputs import DEFAULT_SEED, read_training
from halfstar.plans.rankings import LIST_LENGTH
from halfstar.sources.store import Store
from halfstar.sources.tables import RATING_COLUMNS, read_table

log = logging.getLogger(__name__)


def residual_singular_values(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Compute the top singular values of the residual matrix after movie and user effects.

    The number of dominant singular values indicates how many latent factors are worth fitting.
    """
    ratings = read_table(spark, data_dir, "ratings").drop("rated_at")
    residuals = residual_cells(
        fit_model(ratings, catalogue=None, through="user"), ratings
    )
    singular_values, total_energy = leading_singular_values(
        residuals, "user_id", "movie_id", k
    )
    rows = [
        (component, value, value**2 / total_energy if total_energy else None)
        for component, value in enumerate(singular_values, start=1)
    ]
    return local_table(
        spark, rows, "component int, singular_value double, energy_share double"
    )


def factor_model_predictions(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    rank: int = DEFAULT_RANK,
    sweeps: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Fit latent user and movie factors on the training set and predict every test rating."""
    pair_means, mu = compute_pair_means(read_table(spark, data_dir, "ratings"))
    model = fit_factors(pair_means, mu, rank, sweeps, seed=seed)
    scored = model.predict(read_table(spark, data_dir, "test_ratings"))
    return scored.select(*RATING_COLUMNS, "prediction")


def factor_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    k: int = LIST_LENGTH,
    rank: int = DEFAULT_RANK,
    sweeps: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Generate top-k recommendations for every user from a latent factor model.

    Writes the model to `factor_model` and its test RMSE on known users and movies to
    `test_score`.
    """
    store = Store.at(spark, output)
    pair_means, mu = compute_pair_means(read_table(spark, data_dir, "ratings"))
    model = fit_factors(pair_means, mu, rank, sweeps, seed=seed)
    model.save(store)
    scored = model.predict(read_table(spark, data_dir, "test_ratings"))
    _report_test_score(store, scored.filter("is_fitted"), "score")
    return model.recommend(pair_means, k)


def unrated_movie_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict ratings for cold-start movies from their genres and release year.

    Writes the test RMSE on those movies to `test_score`.
    """
    predictions = build_lookup(
        predict_unrated_movies(*read_training(spark, data_dir)), "movie_id"
    )
    test_df = join_lookups(
        filter_valid_ratings(read_table(spark, data_dir, "test_ratings")), predictions
    )
    cold_start_rows = test_df.filter("expected_rating IS NOT NULL")
    _report_test_score(Store.at(spark, output), cold_start_rows, "expected_rating")
    return predictions.rows


def _report_test_score(store: Store, scored: DataFrame, prediction: str) -> None:
    metrics = store.write("test_score", scored.agg(*score_columns(prediction))).first()
    log.info("Test RMSE is %s over %d ratings", metrics.rmse, metrics.n_scored)
