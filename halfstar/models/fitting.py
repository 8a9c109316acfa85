"""Fit multiple additive models in three shared passes over the ratings.

Each term is fitted once, in order. The effect for a key is

    sum(rating - mean - earlier effects) / (rows + lambda)

over its ratings, each counted once per genre of its movie. The passes aggregate by movie, by user
and by (age, genre). The last result is small and is used to fit both remaining terms. All three
use map-side partial aggregation, so hot keys do not cause skew.

Term tables store sums and row counts rather than effects. Models with the same lambdas for the
earlier terms therefore share a column, and an extra lambda adds one column instead of three
passes. Likewise, each training subset has its own conditional sums. A pass is split into multiple
scans only when there are too many sums for one.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import batched, starmap
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.analysis.preparation import (
    explode_genres,
    filter_valid_ratings,
    with_movie_age,
)
from halfstar.functions.features import GENRE_WEIGHT
from halfstar.functions.literals import sql_array, sql_double
from halfstar.models.effects import (
    FINAL_LAMBDA,
    TERM_KEYS,
    TERMS,
    EffectsModel,
    join_terms,
    build_term_lookup,
)
from halfstar.operators.lookup import (
    FactTable,
    Lookup,
    join_lookups,
    build_lookup,
    build_file_backed_lookup,
)
from halfstar.sources.scratch import checkpoint

# One regularization lambda per term, in fitting order. A shorter tuple omits the later terms, and
# an infinite lambda disables its term.
Penalties = tuple[float, ...]

MOVIE_FEATURES = ("release_year", "genre_list")

# Spark's generated code for wider aggregations runs several times slower than two scans.
MAX_SUMS_PER_SCAN = 42

# Lower bound on parallelism, since a cluster under-reports its cores during startup.
MIN_CORES = 8

_GENRE_CODE = "xxhash64(array_size(genre_list), genre_list) AS _genre_code"


class _SubsetAggregates(NamedTuple):
    """SQL expressions for a subset's filter condition, row weight and values to sum."""

    condition: str
    weight: str
    values: Sequence[str]


def uniform(lam: float, through: str = "genre") -> Penalties:
    """Return penalties that use `lam` for every term up to and including `through`."""
    return (lam,) * (TERMS.index(through) + 1)


def fit_model(
    ratings: DataFrame,
    catalogue: DataFrame | None,
    lam: float = FINAL_LAMBDA,
    through: str = "genre",
) -> EffectsModel:
    """Fit one model with the terms up to `through`. See `ModelFamily` for the inputs."""
    return ModelFamily(ratings, catalogue, [uniform(lam, through)]).model(lam)


class ModelFamily:
    """A set of fitted models, one per combination of `penalties` and training `subsets`.

    Args:
        ratings: Training data. Ratings outside the rating scale are ignored.
        catalogue: `release_year` and `genre_list` per movie. Pass None if `ratings` already has
            these columns, or to give each rating a weight of 1 if it does not.
        penalties: Regularization lambdas for each model.
        subsets: SQL predicates on `ratings`, each selecting one training set.
        subset_key: The single column referenced by the predicates, if any.
    """

    def __init__(
        self,
        ratings: DataFrame,
        catalogue: DataFrame | None,
        penalties: Sequence[Penalties],
        subsets: Sequence[str] = ("true",),
        subset_key: str | None = None,
    ):
        if not all(
            lam >= 0 for model_penalties in penalties for lam in model_penalties
        ):
            raise ValueError("A lambda must not be negative")
        self.penalties = list(penalties)
        self._subsets = list(subsets)
        self._subset_keys = [subset_key] if subset_key else []
        has_genres = catalogue is not None or "genre_list" in ratings.columns
        self._weight = GENRE_WEIGHT if has_genres else "1"
        self._terms = TERMS[: max(map(len, penalties))]

        movies, self._means, self._row_counts = self._fit_movies(
            filter_valid_ratings(ratings), catalogue
        )
        self._tables = {"movie": movies.drop("_weight", "_genre_code")}
        if "user" in self._terms:
            self._fit_later_terms(filter_valid_ratings(ratings), movies)

    def attach(self, ratings: DataFrame) -> DataFrame:
        """Explode valid ratings by genre and join the columns `prediction` and `support` need."""
        return join_terms(ratings, self._tables)

    def prediction(self, penalties: Penalties, subset: int | str = 0) -> str:
        """Return SQL for one model's prediction. `subset` is an index or an index column name."""
        mean_literals = list(map(sql_double, self._means))
        mean_sql = (
            mean_literals[subset]
            if isinstance(subset, int)
            else f"{sql_array(mean_literals)}[{subset}]"
        )
        effects = (
            self._effect(term, penalties, subset) for term in TERMS[: len(penalties)]
        )
        return f"({' + '.join([mean_sql, *effects])})"

    def support(self, term: str, subset: int | str = 0) -> str:
        """Return SQL for the training row count of each row's key, null for unseen keys."""
        return f"get({term}_rows, {subset})"

    def model(self, lam: float, subset: int = 0) -> EffectsModel:
        """Return the model fitted on `subset` with `lam` for every term."""
        tables = {
            term: table.derive(
                [f"{term}_rows", f"{term}_sums"],
                f"{self._effect(term, uniform(lam), subset)} AS {term}_effect",
                f"{self.support(term, subset)} AS {term}_rows",
            )
            for term, table in self._tables.items()
        }
        return EffectsModel(
            self._means[subset], lam, self._row_counts[subset] or 0, tables
        )

    def _fit_movies(
        self, ratings: DataFrame, catalogue: DataFrame | None
    ) -> tuple[Lookup, list[float | None], list[int | None]]:
        """Return the fitted movie lookup and each subset's mean rating and row count."""
        weight = self._weight if catalogue is None else "1"
        # Each task emits a partial sum per movie, so the task count must not grow with the input.
        n_cores = max(ratings.sparkSession.sparkContext.defaultParallelism, MIN_CORES)
        coalesced_df = ratings.coalesce(n_cores)
        # This pass depends on no earlier effect, so pre-aggregate once for all subsets.
        partials_df = coalesced_df.groupBy("movie_id", *self._subset_keys).agg(
            F.expr(f"sum({weight}) AS n"), F.expr(f"sum({weight} * rating) AS total")
        )
        aggregates = [
            _SubsetAggregates(condition, "n", ["total"]) for condition in self._subsets
        ]
        totals_df = _aggregate_subset_totals(
            partials_df, "movie", ["movie_id"], aggregates
        )
        if catalogue is not None:
            # A movie's ratings all have the same weight, so join the catalogue after aggregating.
            totals_df = totals_df.join(catalogue, "movie_id", "full").selectExpr(
                "movie_id",
                *MOVIE_FEATURES,
                f"transform(movie_rows, n -> n * {GENRE_WEIGHT}) AS movie_rows",
                f"transform(movie_sums, total -> total * {GENRE_WEIGHT}) AS movie_sums",
                f"{GENRE_WEIGHT} AS _weight",
                _GENRE_CODE,
            )
        subset_indices = range(len(self._subsets))
        movie_lookup, metrics = build_file_backed_lookup(
            totals_df,
            "movie_id",
            means=sql_array(
                f"sum(movie_sums[{i}]) / sum(movie_rows[{i}])" for i in subset_indices
            ),
            row_counts=sql_array(f"sum(movie_rows[{i}])" for i in subset_indices),
        )
        centred_sums_sql = sql_array(
            f"movie_sums[{i}] - movie_rows[{i}] * {sql_double(mean)}"
            for i, mean in enumerate(metrics["means"])
        )
        movie_lookup = movie_lookup.derive(
            ["movie_sums"], f"{centred_sums_sql} AS movie_sums"
        )
        return movie_lookup, metrics["means"], metrics["row_counts"]

    def _fit_later_terms(self, ratings: DataFrame, movies: Lookup) -> None:
        has_age_term = "age" in self._terms
        # Unless the movie lookup is broadcast, replace genre lists with hashes until the last pass.
        use_genre_hash = not movies.is_small and "genre_list" in movies.rows.columns
        movie_lookup = (
            movies.drop("genre_list") if use_genre_hash else self._tables["movie"]
        )
        joined_df = join_lookups(ratings, movie_lookup)
        if not use_genre_hash:
            joined_df = joined_df.selectExpr("*", f"{self._weight} AS _weight")
        with FactTable(joined_df, sample_from=ratings) as facts:
            # If the movie join shuffles, repartition by user once for both remaining passes.
            cluster_by_user = has_age_term and not (
                movies.is_small or movies.is_read_by_tasks
            )
            user_lookup = self._fit_users(
                facts.clustered_by("user_id") if cluster_by_user else facts.rows
            )
            self._tables["user"] = user_lookup
            if not has_age_term:
                return
            # Joining both lookups together transfers their wide arrays from Python to Spark once.
            join_together = (
                use_genre_hash or user_lookup.is_read_by_tasks
            ) and not cluster_by_user
            lookups = (
                (movie_lookup, user_lookup)
                if movie_lookup.is_read_by_tasks
                else (user_lookup, movie_lookup)
            )
            joined_df = (
                join_lookups(ratings, *lookups)
                if join_together
                else facts.join(user_lookup)
            )
            if use_genre_hash:
                genre_lists_df = movies.rows.select(
                    "_genre_code", "genre_list"
                ).distinct()
                joined_df = join_lookups(
                    joined_df, build_lookup(genre_lists_df, "_genre_code")
                )
            cells_df = self._age_genre_cells(joined_df)
        self._tables["age"] = self._fit_ages(cells_df)
        if "genre" in self._terms:
            self._tables["genre"] = self._fit_genres(cells_df)

    def _fit_users(self, with_movies_df: DataFrame) -> Lookup:
        totals_df = self._residual_totals(
            with_movies_df, "user", ["user_id"], "user", weight="_weight"
        )
        return build_file_backed_lookup(totals_df, "user_id")[0]

    def _age_genre_cells(self, with_users_df: DataFrame) -> DataFrame:
        """Return row counts and residual sums per (age, genre), after movie and user effects."""
        exploded_df = explode_genres(with_movie_age(with_users_df))
        keys = ["movie_age", "genre"]
        return checkpoint(
            self._residual_totals(exploded_df, "cell", keys, "age", weight="1")
        )

    def _fit_ages(self, cells_df: DataFrame) -> Lookup:
        return self._fit_on_cells(cells_df, "age", residual="cell_sums[age_slot]")

    def _fit_genres(self, cells_df: DataFrame) -> Lookup:
        age_effect = "age_sums[age_slot] / (age_rows[subset] + last_lam)"
        residual = f"cell_sums[age_slot] - cell_rows[subset] * ({age_effect})"
        return self._fit_on_cells(
            join_lookups(cells_df, self._tables["age"]), "genre", residual
        )

    def _fit_on_cells(self, cells_df: DataFrame, term: str, residual: str) -> Lookup:
        """Sum `residual` per key and array slot, exploding slots to keep the query plan small."""
        penalty_prefixes = self._earlier_penalties(term)
        key = TERM_KEYS[term]
        slots_sql = sql_array(
            f"""named_struct(
                'part', {self._slot(term, prefix, subset)},
                'subset', {subset},
                'opens_subset', {prefix == penalty_prefixes[0]},
                'age_slot', {self._slot("age", prefix, subset)},
                'last_lam', {sql_double(prefix[-1])})"""
            for subset in range(len(self._subsets))
            for prefix in penalty_prefixes
        )
        partials_df = (
            cells_df.selectExpr("*", f"inline({slots_sql})")
            .groupBy(key, "part", "opens_subset")
            .agg(
                F.expr(
                    f"if(opens_subset, array(sum(cell_rows[subset])), array()) AS {term}_rows"
                ),
                F.expr(f"array(sum({residual})) AS {term}_sums"),
            )
        )
        if len(penalty_prefixes) == len(self._subsets) == 1:
            return build_term_lookup(term, partials_df.drop("part", "opens_subset"))
        return build_term_lookup(term, _concat_partial_totals(partials_df, term, [key]))

    def _residual_totals(
        self, rows: DataFrame, name: str, keys: list[str], term: str, weight: str
    ) -> DataFrame:
        """Aggregate the residuals of the terms before `term`. See `_aggregate_subset_totals`."""
        penalty_prefixes = self._earlier_penalties(term)

        def build_aggregates(subset: int | str, condition: str) -> _SubsetAggregates:
            residuals = (
                f"(rating - {self.prediction(prefix, subset)})"
                for prefix in penalty_prefixes
            )
            return _SubsetAggregates(
                condition, weight, [f"{weight} * {residual}" for residual in residuals]
            )

        if len(penalty_prefixes) == 1 or len(self._subsets) == 1:
            return _aggregate_subset_totals(
                rows,
                name,
                keys,
                list(starmap(build_aggregates, enumerate(self._subsets))),
            )
        # With a few subsets and many sums each, it is faster to add the subset as a grouping key.
        exploded_df = rows.selectExpr(
            "*", f"posexplode({sql_array(self._subsets)}) AS (part, is_in)"
        )
        partials_df = _aggregate_subset_totals(
            exploded_df.filter("is_in"),
            name,
            [*keys, "part"],
            [build_aggregates("part", "true")],
        )
        # Pad with nulls when a key is missing from a subset, so array positions stay aligned.
        array_lengths = {f"{name}_rows": 1, f"{name}_sums": len(penalty_prefixes)}
        array_exprs = (
            f"""flatten(transform(sequence(0, {len(self._subsets) - 1}),
                part -> coalesce(by_part[part].{column}, array_repeat(NULL, {length})))) AS {column}"""
            for column, length in array_lengths.items()
        )
        totals_by_subset = F.map_from_entries(
            F.collect_list(F.struct("part", F.struct(*array_lengths)))
        )
        return (
            partials_df.groupBy(*keys)
            .agg(totals_by_subset.alias("by_part"))
            .selectExpr(*keys, *array_exprs)
        )

    def _effect(self, term: str, penalties: Penalties, subset: int | str) -> str:
        residual_sum = f"get({term}_sums, {self._slot(term, penalties, subset)})"
        lam = sql_double(penalties[TERMS.index(term)])
        return f"({residual_sum} / ({self.support(term, subset)} + {lam}))"

    def _earlier_penalties(self, term: str) -> list[Penalties]:
        """Return the distinct penalty prefixes before `term`. Each has a slot in `<term>_sums`."""
        term_index = TERMS.index(term)
        return list(
            dict.fromkeys(
                penalties[:term_index]
                for penalties in self.penalties
                if len(penalties) > term_index
            )
        )

    def _slot(self, term: str, penalties: Penalties, subset: int | str) -> str:
        """Return SQL for the index of a model and subset in the `<term>_sums` array."""
        penalty_prefixes = self._earlier_penalties(term)
        prefix_index = penalty_prefixes.index(penalties[: TERMS.index(term)])
        if isinstance(subset, int):
            return str(subset * len(penalty_prefixes) + prefix_index)
        return f"{subset} * {len(penalty_prefixes)} + {prefix_index}"


def _aggregate_subset_totals(
    rows: DataFrame, name: str, keys: list[str], subsets: Sequence[_SubsetAggregates]
) -> DataFrame:
    """Aggregate by key into arrays `<name>_rows` (per subset) and `<name>_sums` (per subset, value).

    A subset's entries in both arrays are null if it has no rows for the key.
    """
    batches = list(
        batched(subsets, max(1, MAX_SUMS_PER_SCAN // (1 + len(subsets[0].values))))
    )
    if len(batches) > 1:
        batch_dfs = (
            _aggregate_subset_totals(rows, name, keys, batch).withColumn(
                "part", F.lit(batch_index)
            )
            for batch_index, batch in enumerate(batches)
        )
        return _concat_partial_totals(reduce(DataFrame.union, batch_dfs), name, keys)
    weight_sums = (
        f"sum(if({condition}, {weight}, NULL))" for condition, weight, _ in subsets
    )
    value_sums = (
        f"sum(if({condition}, {x}, NULL))"
        for condition, _, values in subsets
        for x in values
    )
    return rows.groupBy(*keys).agg(
        F.expr(f"{sql_array(weight_sums)} AS {name}_rows"),
        F.expr(f"{sql_array(value_sums)} AS {name}_sums"),
    )


def _concat_partial_totals(
    partials_df: DataFrame, name: str, keys: list[str]
) -> DataFrame:
    """Concatenate each key's partial `<name>_rows` and `<name>_sums` arrays, ordered by `part`."""
    array_columns = f"{name}_rows", f"{name}_sums"
    sorted_partials = F.sort_array(F.collect_list(F.struct("part", *array_columns)))
    return partials_df.groupBy(*keys).agg(
        *(F.flatten(sorted_partials[column]).alias(column) for column in array_columns)
    )
