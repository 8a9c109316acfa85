"""Matrix factorization: rating = mean + user bias + movie bias + dot(user factors, movie factors).

The model is fitted with alternating least squares (ALS). MLlib's ALS collects all of a user's
ratings in one task and has no bias terms. Here each half-iteration is an aggregation, so hot keys
such as shared accounts or popular movies cannot cause skew. Large inputs are stored twice, by user
and by movie, so an iteration shuffles one row of sums per key rather than the ratings.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.analysis.preparation import filter_valid_ratings
from halfstar.functions.features import MIDDLE_RATING, clip_to_scale
from halfstar.functions.hashing import random_vector
from halfstar.functions.literals import local_table, sql_double
from halfstar.operators.catalogue_scan import scan_top_k_movies
from halfstar.operators.inner_product import find_top_k_unseen
from halfstar.operators.least_squares import fit_ridge_per_key, solve_per_key
from halfstar.operators.lookup import (
    FactTable,
    Lookup,
    join_lookups,
    build_lookup,
    build_lookup_with_metrics,
)
from halfstar.operators.runs import Runs, pair_table
from halfstar.sources.scratch import write_scratch_table
from halfstar.sources.store import Store
from halfstar.sources.tables import union_with_label

log = logging.getLogger(__name__)

FACTOR_TABLE = "factor_model"
DEFAULT_RANK = 4
DEFAULT_ITERATIONS = 5

_PRODUCT_COLUMN = "product_{}_{}"


@dataclass(frozen=True)
class FactorModel:
    """A global mean plus user and movie vectors, each holding a bias followed by `rank` factors."""

    mu: float
    rank: int
    users: Lookup
    movies: Lookup

    def predict(self, ratings: DataFrame) -> DataFrame:
        """Add a raw `score` and a `prediction` clipped to the rating scale to each valid rating.

        Cold-start users and movies contribute no bias or factors, and their `is_fitted` is false.
        """
        dot_product = " + ".join(
            f"user_vector[{i}] * movie_vector[{i}]" for i in range(1, self.rank + 1)
        )
        score_terms = (
            f"coalesce({term}, 0)"
            for term in ("user_vector[0]", "movie_vector[0]", dot_product)
        )
        scored_df = join_lookups(
            filter_valid_ratings(ratings), self.movies, self.users
        ).selectExpr(
            *ratings.columns,
            f"{sql_double(self.mu)} + {' + '.join(score_terms)} AS score",
            "user_vector IS NOT NULL AND movie_vector IS NOT NULL AS is_fitted",
        )
        return scored_df.withColumn("prediction", clip_to_scale("score"))

    def recommend(self, seen_df: DataFrame, k: int) -> DataFrame:
        """Return each user's top `k` movies, excluding the distinct pairs in `seen_df`."""
        runs = Runs(seen_df)
        if not runs.suit(self.users, self.movies):
            return self._visit_blocks(self.users.rows, seen_df, k)
        hot_user_ids = runs.oversized("user_id")
        is_hot_user = F.col("user_id").isin(hot_user_ids)
        top_k_df = scan_top_k_movies(
            self.users, self.movies, runs, k, without=hot_user_ids
        ).selectExpr(
            "user_id",
            "position",
            "movie_id",
            f"{sql_double(self.mu)} + bias + score AS score",
        )
        scanned_users_df = seen_df.filter(~is_hot_user).select("user_id").distinct()
        remaining_users_df = write_scratch_table(
            self.users.rows.join(scanned_users_df, "user_id", "left_anti")
        )
        if remaining_users_df.isEmpty():
            return top_k_df
        hot_pairs_df = (
            seen_df.filter(is_hot_user)
            .select("user_id", "movie_id")
            .repartition("movie_id")
        )
        return top_k_df.union(
            self._visit_blocks(remaining_users_df, write_scratch_table(hot_pairs_df), k)
        )

    def _visit_blocks(
        self, vectors_df: DataFrame, seen_df: DataFrame, k: int
    ) -> DataFrame:
        """Run a blocked top-k search for the users in `vectors_df`, parallel even within a user."""
        users_df = vectors_df.selectExpr(
            "user_id", f"slice(user_vector, 2, {self.rank}) factors"
        )
        movies_df = self.movies.rows.selectExpr(
            "movie_id",
            "movie_vector[0] bias",
            f"slice(movie_vector, 2, {self.rank}) factors",
        )
        top_k_df = find_top_k_unseen(
            users_df, movies_df, seen_df.select("user_id", "movie_id"), k
        )
        score_sql = f"{sql_double(self.mu)} + bias + score AS score"
        with_bias_df = top_k_df.join(
            vectors_df.selectExpr("user_id", "user_vector[0] AS bias"), "user_id"
        )
        return with_bias_df.selectExpr("user_id", "position", "movie_id", score_sql)

    def save(self, store: Store) -> None:
        """Save the model in a single write, partitioned by `side` (mean, user or movie)."""
        schema = "id bigint, vector array<double>"
        mean_df = local_table(
            store.spark, [(None, [self.mu, *[0.0] * self.rank])], schema
        )
        dfs_by_side = {
            "mean": mean_df,
            "user": self.users.rows,
            "movie": self.movies.rows,
        }
        vectors_df = union_with_label(
            {side: df.toDF("id", "vector") for side, df in dfs_by_side.items()}, "side"
        )
        store.write(FACTOR_TABLE, vectors_df, partition_by=["side"])

    @classmethod
    def load(cls, store: Store) -> "FactorModel":
        """Load the latest saved model."""
        model_df = store.read(FACTOR_TABLE)

        def select_vectors(side: str) -> DataFrame:
            side_df = model_df.filter(f"side = '{side}'")
            return side_df.selectExpr(f"id AS {side}_id", f"vector AS {side}_vector")

        mu, *zero_padding = select_vectors("mean").first().mean_vector
        user_lookup = build_lookup(select_vectors("user"), "user_id")
        movie_lookup = build_lookup(select_vectors("movie"), "movie_id")
        return cls(mu, len(zero_padding), user_lookup, movie_lookup)


def compute_pair_means(ratings: DataFrame) -> tuple[DataFrame, float]:
    """Return materialized `n_ratings` and `avg_rating` per user-movie pair, and the pairs' mean."""
    aggregations = F.expr("count(*) AS n_ratings"), F.expr("avg(rating) AS avg_rating")
    pairs_df = pair_table(
        filter_valid_ratings(ratings), "user_id", "movie_id", *aggregations
    )
    return pairs_df, pairs_df.selectExpr("avg(avg_rating)").first()[0] or MIDDLE_RATING


def fit_factors(
    pairs_df: DataFrame,
    mu: float,
    rank: int = DEFAULT_RANK,
    sweeps: int = DEFAULT_ITERATIONS,
    penalty: float = 3.0,
    penalty_per_rating: float = 0.03,
    seed: int = 1,
    tolerance: float = 0.002,
) -> FactorModel:
    """Fit the model with ALS on the output of `compute_pair_means`.

    The fixed `penalty` regularizes keys with few ratings. Factors also incur `penalty_per_rating`,
    which prevents one very active account from dominating a factor. Training runs for at most
    `sweeps` iterations and stops early once the relative change in the sum of the movie vectors'
    squared norms is within `tolerance`.
    """
    if rank < 1 or sweeps < 1:
        raise ValueError("The rank and the number of sweeps must be at least 1")
    factor_penalty = (
        f"{sql_double(penalty)} + {sql_double(penalty_per_rating)} * sum(n_ratings)"
    )
    penalties = [sql_double(penalty), *[factor_penalty] * rank]
    facts, runs = FactTable(pairs_df), Runs(pairs_df)

    def fit_ridge(df: DataFrame, side: str, fixed_side: str) -> DataFrame:
        coefficients_df = fit_ridge_per_key(
            df,
            f"{side}_id",
            features=["1D", *(f"{fixed_side}_vector[{i}]" for i in range(1, rank + 1))],
            target=f"avg_rating - {sql_double(mu)} - {fixed_side}_vector[0]",
            penalties=penalties,
            weight="n_ratings",
        )
        return coefficients_df.withColumnRenamed("coefficients", f"{side}_vector")

    def update_vectors(side: str, fixed_side: str, fixed_lookup: Lookup) -> DataFrame:
        if not runs.suit(fixed_lookup):
            return fit_ridge(
                facts.join(fixed_lookup, then_by=f"{side}_id"), side, fixed_side
            )
        equations_df = _build_normal_equations(
            runs, f"{side}_id", fixed_lookup, mu, rank
        )
        coefficients_df = solve_per_key(
            equations_df, f"{side}_id", _PRODUCT_COLUMN.format, penalties
        )
        return coefficients_df.withColumnRenamed("coefficients", f"{side}_vector")

    initial_vector_sql = (
        f"concat(array(0D), {random_vector('movie_id', rank, seed)}) AS movie_vector"
    )
    squared_norm_sql = (
        "coalesce(sum(aggregate(movie_vector, 0D, (total, x) -> total + x * x)), 0)"
    )
    squared_norm = math.inf
    with facts, runs:
        movie_lookup = None
        if runs.suit():
            movie_ids_df = runs.by("movie_id").select("movie_id").distinct()
            movie_lookup = build_lookup(
                movie_ids_df.selectExpr("*", initial_vector_sql), "movie_id"
            )
        for iteration in range(1, sweeps + 1):
            if movie_lookup is None:
                user_lookup = build_lookup(
                    fit_ridge(
                        pairs_df.selectExpr("*", initial_vector_sql), "user", "movie"
                    ),
                    "user_id",
                )
            else:
                user_lookup = build_lookup(
                    update_vectors("user", "movie", movie_lookup), "user_id"
                )
            movie_vectors_df = update_vectors("movie", "user", user_lookup)
            movie_lookup, metrics = build_lookup_with_metrics(
                movie_vectors_df, "movie_id", energy=squared_norm_sql
            )
            prev_squared_norm, squared_norm = squared_norm, metrics["energy"]
            log.info(
                "Sweep %d took the squared lengths from %.5g to %.5g",
                iteration,
                prev_squared_norm,
                squared_norm,
            )
            if math.isclose(prev_squared_norm, squared_norm, rel_tol=tolerance):
                break
    return FactorModel(mu, rank, user_lookup, movie_lookup)


def _build_normal_equations(
    runs: Runs, key: str, fixed_lookup: Lookup, mu: float, rank: int
) -> DataFrame:
    """Return per-key partial sums of `n_ratings` and the feature and target cross-products."""
    product_indices = [(i, j) for i in range(rank + 1) for j in range(i, rank + 2)]

    def compute_terms(
        vectors: Iterator, counts: np.ndarray, means: np.ndarray
    ) -> Iterator[np.ndarray]:
        bias, *factors = vectors
        operands = [1.0, *factors, means - mu - bias]
        yield counts
        for i in range(rank + 1):
            weighted = counts * operands[i]
            yield from (weighted * operand for operand in operands[i:])

    output_columns = [
        "n_ratings",
        *(_PRODUCT_COLUMN.format(*index_pair) for index_pair in product_indices),
    ]
    return runs.sums(
        key, ["n_ratings", "avg_rating"], fixed_lookup, compute_terms, output_columns
    )
