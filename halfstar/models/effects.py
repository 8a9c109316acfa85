"""The additive model: rating = mean + movie effect + user effect + age effect + genre effect."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.analysis.preparation import (
    explode_genres,
    filter_valid_ratings,
    with_movie_age,
)
from halfstar.functions.features import GENRE_WEIGHT, clip_to_scale
from halfstar.functions.literals import local_table, sql_double
from halfstar.operators.lookup import (
    Lookup,
    join_lookups,
    build_lookup,
    build_file_backed_lookup,
    estimate_bytes_sql,
)
from halfstar.session import run_concurrently
from halfstar.sources.store import Store
from halfstar.sources.tables import union_with_label

# Model terms in fitting order, mapped to their join keys.
TERM_KEYS = {
    "movie": "movie_id",
    "user": "user_id",
    "age": "movie_age",
    "genre": "genre",
}
TERMS = tuple(TERM_KEYS)
KEY_TYPES = {"movie": "bigint", "user": "bigint", "age": "int", "genre": "string"}
TERMS_WITH_NULL_KEY = ("age", "genre")

TRIAL_LAMBDA = 1.5
FINAL_LAMBDA = 13.5
TARGET_RMSE = 0.8649

MODEL_TABLE = "model"


def build_term_lookup(term: str, df: DataFrame) -> Lookup:
    """Materialize a term's table as a lookup on its join key."""
    return build_lookup(df, TERM_KEYS[term], null_is_key=term in TERMS_WITH_NULL_KEY)


def join_terms(
    ratings: DataFrame,
    tables: Mapping[str, Lookup],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join valid ratings to each term's lookup, exploding by genre if there is a genre term.

    Genres are exploded last to avoid inflating the input to the movie and user joins.
    """
    id_lookups = [tables[term] for term in ("movie", "user") if term in tables]
    joined_df = join_lookups(
        filter_valid_ratings(ratings), *id_lookups, sample_from=sample_from
    )
    if "age" in tables:
        joined_df = join_lookups(with_movie_age(joined_df), tables["age"])
    if "genre" in tables:
        joined_df = join_lookups(explode_genres(joined_df), tables["genre"])
    return joined_df


@dataclass(frozen=True)
class EffectsModel:
    """A fitted global mean `mu` plus a lookup of `<term>_rows` and `<term>_effect` for each term.

    The movie table also holds the catalogue features, including those of unrated movies, so
    scoring needs only one join on `movie_id`.
    """

    mu: float | None
    lam: float
    n_rows: int
    tables: Mapping[str, Lookup]

    def fitted(self, term: str) -> DataFrame:
        """Return a term's table filtered to the keys seen in training."""
        return self.tables[term].rows.filter(f"{term}_rows IS NOT NULL")

    def effects(self, term: str) -> DataFrame:
        """Return the key, `n_rows` and `effect` for each fitted key of a term."""
        return self.fitted(term).selectExpr(
            TERM_KEYS[term], f"{term}_rows AS n_rows", f"{term}_effect AS effect"
        )

    def coefficients(self) -> DataFrame:
        """Return all coefficients as `term`, `level` (key as a string), `n_rows` and `effect`."""
        spark = self.tables["movie"].rows.sparkSession
        schema = "level string, n_rows bigint, effect double"
        dfs_by_term = {
            "mean": local_table(spark, [(None, self.n_rows, self.mu)], schema)
        }
        for term in self.tables:
            level_sql = f"string({TERM_KEYS[term]}) AS level"
            dfs_by_term[term] = self.effects(term).selectExpr(
                level_sql, "n_rows", "effect"
            )
        return union_with_label(dfs_by_term, "term").select(
            "term", "level", "n_rows", "effect"
        )

    def predict(
        self, ratings: DataFrame, sample_from: DataFrame | None = None
    ) -> DataFrame:
        """Add `prediction` to valid batch or streaming ratings, with one row per rating and genre.

        Predictions are not clipped to the rating scale and are null if any key is unseen. Without
        a genre term, there is one row per rating. See `join_lookups` for `sample_from`.
        """
        joined_df = join_terms(ratings, self.tables, sample_from)
        return joined_df.selectExpr("*", f"{self.total()} AS prediction")

    def estimate(self, ratings: DataFrame) -> DataFrame:
        """Add one `prediction` per valid rating, averaged over genres and clipped to the scale.

        Keys not seen in training contribute zero effect and set `used_fallback`.
        """
        # An unrated movie missing from the catalogue has no profile, so use the null genre.
        null_genre_row = self.fitted("genre").filter("genre IS NULL").first()
        genre_effect_sql = f"""nvl2(n_fitted_genres, genre_sum / {GENRE_WEIGHT},
            {sql_double(null_genre_row.genre_effect if null_genre_row else None)})"""
        effects = ("movie_effect", "user_effect", "age_effect", genre_effect_sql)
        prediction_sql = " + ".join(
            [sql_double(self.mu), *(f"coalesce({effect}, 0)" for effect in effects)]
        )
        has_unseen_key = (
            f"{' + '.join(effects)} IS NULL OR n_fitted_genres < {GENRE_WEIGHT}"
        )
        return self.per_rating(ratings).select(
            *ratings.columns,
            clip_to_scale(prediction_sql).alias("prediction"),
            F.expr(has_unseen_key).alias("used_fallback"),
        )

    def total(self, *terms: str) -> str:
        """Return SQL for the mean plus the effects of `terms` (all terms by default)."""
        effects = (f"{term}_effect" for term in terms or self.tables)
        return f"({' + '.join([sql_double(self.mu), *effects])})"

    def movie_profiles(self) -> DataFrame:
        """Return each movie with the count, sum and sum of squares of its fitted genre effects."""
        movies_df = self.tables["movie"].rows
        return (
            join_lookups(explode_genres(movies_df), self.tables["genre"])
            .groupBy(*movies_df.columns)
            .agg(
                F.expr("count(genre_effect) AS n_fitted_genres"),
                F.expr("sum(genre_effect) AS genre_sum"),
                F.expr("sum(genre_effect * genre_effect) AS genre_square_sum"),
            )
        )

    def per_rating(self, ratings: DataFrame) -> DataFrame:
        """Return one row per valid rating with its effects and its movie's genre aggregates."""
        movie_lookup, _ = build_file_backed_lookup(self.movie_profiles(), "movie_id")
        return join_terms(
            ratings, self.without("genre").with_tables(movie=movie_lookup).tables
        )

    def with_tables(self, **tables: Lookup) -> "EffectsModel":
        """Return a copy of the model with the given term tables replaced."""
        return replace(self, tables={**self.tables, **tables})

    def without(self, term: str) -> "EffectsModel":
        """Return a copy of the model without `term`. The remaining terms are not refitted."""
        remaining_tables = {
            name: table for name, table in self.tables.items() if name != term
        }
        return replace(self, tables=remaining_tables)

    def save(self, store: Store, name: str = MODEL_TABLE) -> DataFrame:
        """Write the model partitioned by term and return the saved coefficients.

        Uses a single write, so readers never see a mix of old and new model versions.
        """
        metadata_columns = {
            "lam": F.lit(float(self.lam)),
            "n_terms": F.lit(len(self.tables)),
        }
        coefficients_df = self.coefficients().withColumns(metadata_columns)
        return store.write(name, coefficients_df, partition_by=["term"]).drop(
            *metadata_columns
        )

    @classmethod
    def load(
        cls, store: Store, catalogue: DataFrame | None, name: str = MODEL_TABLE
    ) -> "EffectsModel":
        """Load the latest saved model for scoring the movies in `catalogue`.

        If `catalogue` is None, the ratings to score must include `release_year` and `genre_list`.
        """
        model_df = store.read(name)

        def select_effects(term: str) -> DataFrame:
            return model_df.filter(f"term = '{term}'").selectExpr(
                f"try_cast(level AS {KEY_TYPES[term]}) AS {TERM_KEYS[term]}",
                f"n_rows AS {term}_rows",
                f"effect AS {term}_effect",
            )

        movie_effects_df = select_effects("movie")
        movies_df = (
            movie_effects_df
            if catalogue is None
            else movie_effects_df.join(catalogue, "movie_id", "full")
        )
        mean_row, term_sizes, movie_lookup = run_concurrently(
            store.spark,
            model_df.filter("term = 'mean'").first,
            model_df.groupBy("term")
            .agg(F.expr(estimate_bytes_sql(model_df.schema)))
            .collect,
            lambda: build_file_backed_lookup(movies_df, "movie_id")[0],
        )
        tables = {"movie": movie_lookup}
        for term in TERMS[1 : mean_row.n_terms]:
            size_bytes = dict(term_sizes).get(term, 0)
            null_is_key = term in TERMS_WITH_NULL_KEY
            tables[term] = Lookup(
                select_effects(term), TERM_KEYS[term], size_bytes, null_is_key
            )
        return cls(mean_row.effect, mean_row.lam, mean_row.n_rows, tables)
