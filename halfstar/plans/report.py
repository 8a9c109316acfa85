"""Build the datasets for every exhibit (table or chart) in the study report."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from halfstar.analysis.preparation import (
    filter_prerelease_ratings,
    explode_genres,
    with_movie_age,
    with_movie_features,
)
from halfstar.analysis.statistics import (
    fit_age_curves,
    get_earliest_reviews,
    get_earliest_titles,
    genre_overview,
    group_stats,
    preview,
    aggregate_ratings,
)
from halfstar.operators.counting import count_by_label
from halfstar.operators.histogram import compute_log_histogram
from halfstar.operators.profiling import profile, summarise_columns
from halfstar.plans.features import PREPARED_COLUMNS
from halfstar.plans.inputs import DEFAULT_SEED
from halfstar.plans.study import (
    DEFAULT_DESIGN,
    StudyDesign,
    rating_study_end_to_end,
    run_study,
)
from halfstar.session import run_concurrently
from halfstar.sources.scratch import checkpoint
from halfstar.sources.store import Store
from halfstar.sources.tables import union_with_label


def study_report_data(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Write the report exhibits for the archived text files and return their row counts."""
    store = Store.at(spark, output)
    rating_study_end_to_end(spark, data_dir, store.folder, seed, design)
    return _write_exhibits(store)


def write_report(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    output: str,
    seed: int = DEFAULT_SEED,
    design: StudyDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Run or resume the study in `output`, and write its exhibits to the `report` subdirectory.

    All exhibits use the study's persisted split. Returns each `exhibit` with its `n_rows`.
    """
    run_study(spark, ratings_path, movies_path, output, seed, design)
    return _write_exhibits(Store(spark, output))


def _write_exhibits(study: Store) -> DataFrame:
    spark = study.spark
    builders = _get_exhibit_builders(study)
    report_store = Store(spark, f"{study.folder}/report")
    tables = run_concurrently(
        spark, *(partial(report_store.ensure, *entry) for entry in builders.items())
    )
    zero_column_tables = {
        name: table.select() for name, table in zip(builders, tables, strict=True)
    }
    return count_by_label(
        union_with_label(zero_column_tables, "exhibit"),
        "exhibit",
        list(builders),
        n_rows="count(*)",
    )


def _get_exhibit_builders(study: Store) -> dict[str, Callable[[], DataFrame]]:
    """Map each exhibit name to its builder function, in report order."""
    development = study.read("development")
    train = with_movie_age(with_movie_features(study.read("train")))
    stats = (group_stats(train, key) for key in ("movie_id", "user_id", "movie_age"))
    movie_stats, user_stats, age_stats = run_concurrently(
        study.spark, *(partial(checkpoint, df) for df in stats)
    )
    return {
        "development_preview": lambda: preview(development),
        "development_profile": lambda: profile(development),
        "development_summary": lambda: summarise_columns(development),
        "age_anomaly_preview": lambda: preview(filter_prerelease_ratings(train)),
        "age_audit": lambda: study.read("age_audit"),
        "train_profile": lambda: profile(train.drop("genre_list", "raw_age")),
        "train_preview": lambda: preview(
            explode_genres(train).select(*PREPARED_COLUMNS)
        ),
        "movie_mean_histogram": lambda: compute_log_histogram(
            movie_stats, "avg_rating", "n_movies"
        ),
        "movie_count_histogram": lambda: compute_log_histogram(
            movie_stats, "n_rows", "n_movies"
        ),
        "user_mean_histogram": lambda: compute_log_histogram(
            user_stats, "avg_rating", "n_users"
        ),
        "user_count_histogram": lambda: compute_log_histogram(
            user_stats, "n_rows", "n_users"
        ),
        "oldest_titles": lambda: get_earliest_titles(train),
        "earliest_reviews": lambda: get_earliest_reviews(train, "movie_id", "title"),
        "age_stats": lambda: age_stats,
        "age_trends": lambda: fit_age_curves(age_stats, "mean", "count"),
        "genre_stats": lambda: genre_overview(aggregate_ratings(train, "genre_list")),
        "lambda_curve": lambda: study.read("lambda_curve"),
        "results": lambda: study.read("results"),
    }
