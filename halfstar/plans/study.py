"""End-to-end study pipeline, from the ratings and movies text files to a validated model."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.analysis.movie_texts import MovieTexts
from halfstar.analysis.preparation import (
    audit_ages,
    assert_no_violations,
    filter_valid_ratings,
    with_movie_age,
)
from halfstar.analysis.splits import TEST_FRACTION, VALIDATION_FRACTION, hold_out_titled
from halfstar.functions.literals import local_table
from halfstar.functions.metrics import score_columns
from halfstar.models.comparison import MODEL_STEPS, compare_models
from halfstar.models.effects import FINAL_LAMBDA, MODEL_TABLE
from halfstar.models.fitting import MOVIE_FEATURES, ModelFamily, uniform
from halfstar.models.tuning import (
    LAMBDA_GRID,
    select_best_lambda,
    build_grid_models,
    lambda_curve,
)
from halfstar.plans.inputs import DEFAULT_SEED
from halfstar.plans.loading import load_rating_table
from halfstar.session import run_concurrently
from halfstar.sources.store import Store
from halfstar.sources.tables import fingerprint_files, union_with_label
from halfstar.sources.text import LINE_TABLES, restore_both_files

log = logging.getLogger(__name__)

SETS = ("train", "test", "validation")
RESULT_COLUMNS = ("step", "method", "subset", "lam", "n_scored", "rmse")


class StudyDesign(NamedTuple):
    """Study configuration: holdout fractions, the final model's lambda and the lambda grid."""

    validation_fraction: float = VALIDATION_FRACTION
    test_fraction: float = TEST_FRACTION
    lam: float = FINAL_LAMBDA
    grid: Sequence[float] = LAMBDA_GRID


DEFAULT_DESIGN = StudyDesign()


def rating_study_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Run the full study on the archived text files and return the results table."""
    store = Store.at(spark, output)
    _validate_resume_config(
        store, [f"{data_dir}/{name}.parquet" for name in LINE_TABLES], seed, design
    )
    return _execute_study(
        store, lambda: restore_both_files(spark, data_dir), seed, design
    )


def run_study(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output: str,
    seed: int = DEFAULT_SEED,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Load, split, audit, compare models, tune and validate, persisting each step in `output`.

    Returns `results`: the test error of seven models, then the final model's validation error.
    Rerunning with the same `output` skips completed steps and produces the same tables. Raises
    `ValueError` if the input files or settings have changed since the first run.
    """
    store = Store(spark, output)
    _validate_resume_config(store, [ratings_path, movies_path], seed, design)
    return _execute_study(store, lambda: [ratings_path, movies_path], seed, design)


def _validate_resume_config(
    store: Store, source_paths: list[str], seed: int, design: StudyDesign
) -> None:
    """Save the settings on the first run; on resume, raise if the files, seed or design differ."""
    fingerprint = fingerprint_files(store.spark, source_paths)
    settings = (
        source_paths,
        fingerprint,
        seed,
        *design._replace(grid=list(design.grid)),
    )
    schema = """sources array<string>, fingerprint bigint, seed bigint,
        validation_fraction double, test_fraction double, lam double, grid array<double>"""
    if not store.has("settings"):
        store.write("settings", local_table(store.spark, [settings], schema))
    elif (saved_settings := store.read("settings").first()) != settings:
        changed_fields = [
            name
            for name, value in zip(saved_settings.asDict(), settings)
            if saved_settings[name] != value
        ]
        raise ValueError(
            f"{store.folder} holds a study that differs in {', '.join(changed_fields)}"
        )


def _execute_study(
    store: Store,
    get_input_paths: Callable[[], list[str]],
    seed: int,
    design: StudyDesign,
) -> DataFrame:
    if not store.has("rating_table", "quarantine", "movies"):
        load_rating_table(store, *get_input_paths())
    movie_texts = MovieTexts(store.read("movies"), seed)
    if not store.has("development", "validation"):
        ratings = filter_valid_ratings(store.read("rating_table"))
        split = hold_out_titled(ratings, movie_texts, design.validation_fraction, seed)
        store.write_all(
            {"development": split.undrawn.union(split.cold), "validation": split.warm}
        )
    if not store.has("train", "test"):
        split = hold_out_titled(
            store.read("development"), movie_texts, design.test_fraction, seed + 1
        )
        store.write_all({"train": split.undrawn, "test": split.warm})
    if not store.has("lambda_curve", MODEL_TABLE, "results"):
        datasets = {
            name: movie_texts.attach(
                movie_texts.strip(store.read(name)), MOVIE_FEATURES
            )
            for name in SETS
        }
        _fit_and_score(store, datasets, design)
    best = select_best_lambda(store.read("lambda_curve"))
    log.info(
        "The best lambda on the test set is %s, with an RMSE of %s", best.lam, best.rmse
    )
    return store.read("results")


def _fit_and_score(
    store: Store, datasets: dict[str, DataFrame], design: StudyDesign
) -> None:
    """Fit and score the comparison and grid models together, without fitting on validation rows."""

    def validate_ages() -> None:
        audit = store.ensure(
            "age_audit",
            lambda: audit_ages(with_movie_age(union_with_label(datasets)), SETS),
        )
        assert_no_violations(audit, "n_negative_after > 0")

    comparison_models = MODEL_STEPS | {"final model": uniform(design.lam)}
    models = [*comparison_models.values(), *build_grid_models(design.grid)]
    family, _ = run_concurrently(
        store.spark, lambda: ModelFamily(datasets["train"], None, models), validate_ages
    )
    final_model = family.model(design.lam)

    def write_results() -> None:
        validation_metrics = final_model.predict(datasets["validation"]).agg(
            F.lit(len(comparison_models) + 1).alias("step"),
            F.lit("final model").alias("method"),
            F.lit(float(final_model.lam)).alias("lam"),
            *score_columns(),
        )
        test_metrics = compare_models(family, datasets["test"], comparison_models)
        results = union_with_label(
            {"test": test_metrics, "validation": validation_metrics.drop("n_rows")}
        )
        store.write("results", results.select(*RESULT_COLUMNS))

    run_concurrently(
        store.spark,
        lambda: store.write(
            "lambda_curve", lambda_curve(family, datasets["test"], design.grid)
        ),
        lambda: final_model.save(store),
        write_results,
    )
