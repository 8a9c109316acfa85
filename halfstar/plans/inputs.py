"""Input helpers shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.analysis.preparation import (
    build_catalogue,
    join_movies,
    filter_valid_ratings,
    with_movie_age,
    with_movie_features,
)
from halfstar.functions.features import GENRE_WEIGHT
from halfstar.models.effects import FINAL_LAMBDA, EffectsModel
from halfstar.models.fitting import fit_model
from halfstar.sources.tables import read_ratings, read_table

DEFAULT_SEED = 1


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the release year and genre list of every movie."""
    return build_catalogue(read_table(spark, data_dir, "movies"))


def read_training(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the valid training ratings and the movie catalogue."""
    return filter_valid_ratings(read_table(spark, data_dir, "ratings")), read_catalogue(
        spark, data_dir
    )


def read_rating_sets(
    spark: SparkSession, data_dir: str, *tables: str
) -> tuple[list[DataFrame], DataFrame | None]:
    """Read rating tables via `read_ratings`, along with the catalogue needed to model them.

    A stored dataset has its own titles and genres, which may differ from the movies in `data_dir`.
    If any table is such a dataset, movie features are added to all tables and the catalogue is None.
    """
    datasets = [read_ratings(spark, data_dir, table) for table in tables]
    if not any("genres" in df.columns for df in datasets):
        return datasets, read_catalogue(spark, data_dir)

    def add_features(df: DataFrame) -> DataFrame:
        if "genres" in df.columns:
            return with_movie_features(df).drop("title", "genres")
        return join_movies(df, read_catalogue(spark, data_dir))

    return list(map(add_features, datasets)), None


def read_ratings_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid training ratings with year, movie age and genre list columns."""
    return with_movie_age(join_movies(*read_training(spark, data_dir)))


def read_weighted_ratings(
    spark: SparkSession, data_dir: str, *feature_cols: str
) -> DataFrame:
    """Read the valid training ratings with `n_genres` and only the requested movie features."""
    ratings, catalogue = read_training(spark, data_dir)
    weights = catalogue.selectExpr(
        "movie_id", f"{GENRE_WEIGHT} AS n_genres", *feature_cols
    )
    return join_movies(ratings, weights).fillna({"n_genres": 1})


def fit_on_history(
    spark: SparkSession,
    data_dir: str,
    lam: float = FINAL_LAMBDA,
    through: str = "genre",
) -> EffectsModel:
    """Fit an additive model on the training ratings, using the final model's settings by default."""
    return fit_model(*read_training(spark, data_dir), lam, through)


def score_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the genre-exploded test rows with the final model and drop null predictions."""
    scored = fit_on_history(spark, data_dir).predict(
        read_table(spark, data_dir, "test_ratings")
    )
    return scored.filter("prediction IS NOT NULL")
