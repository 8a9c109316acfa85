"""Exact maximum inner product search for each user's top-k unseen movies, using branch and bound.

A score is the movie's bias plus the inner product of the movie and user factors, so it is bounded
by the bias plus the product of the two norms. Movies are sorted by this upper bound into tiers of
increasing size. Scoring the small first tier gives every user a score threshold, which later tiers
raise. Each later tier is split into blocks of movies with similar factors and indexed by a bounding
box tree. Boxes that cannot exceed a user's threshold are pruned, so the work per user barely grows
with the catalogue size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.literals import sql_array, sql_double
from halfstar.operators.lookup import Lookup, join_lookups, build_lookup
from halfstar.operators.matrices import to_matrix
from halfstar.operators.ordering import (
    ascending_nulls_last,
    top_k_rows_per_group,
    number_rows,
)
from halfstar.session import run_concurrently, get_shuffle_partitions
from halfstar.sources.scratch import (
    checkpoint,
    write_scratch_with_metrics,
    drop_scratch_table,
    write_scratch_table,
)

MOVIES_PER_BLOCK = 32
BLOCKS_IN_FIRST_TIER = 64
TIER_GROWTH = 8
BOXES_PER_NODE = 128
USERS_PER_GROUP = 512
# Movies are sorted assuming a user factor norm of this multiple of the mean.
STRONG_TASTE = 1.5
CURVE_BITS = 60

_LENGTH = "sqrt(aggregate(factors, 0D, (total, x) -> total + x * x)) AS length"


def find_top_k_unseen(
    users: DataFrame, movies: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """Return `user_id`, `movie_id`, `score` and `position` for each user's top `k` unseen movies.

    `users` has `user_id` and `factors`; `movies` has `movie_id`, `bias` and `factors`; `seen`
    has distinct (`user_id`, `movie_id`) pairs.
    """
    users = users.selectExpr("*", _LENGTH)
    movies = movies.selectExpr("*", _LENGTH)
    user_stats = users.selectExpr("count(*)", "avg(length)", "max(size(factors))")
    n_users, mean_norm, rank = user_stats.first()
    n_groups = math.ceil(n_users / USERS_PER_GROUP) or 1
    users = users.selectExpr("*", f"pmod(xxhash64(user_id), {n_groups}) AS group")
    first_tier, *later_tiers = _build_tiers(
        movies, STRONG_TASTE * (mean_norm or 1), rank or 0
    )

    def write_top_k(candidates: DataFrame) -> DataFrame:
        order = [F.desc("score"), F.asc("movie_id")]
        return write_scratch_table(
            top_k_rows_per_group(candidates, "user_id", order, k)
        )

    # A plain literal would be constant-folded, turning the join on `block` into a nested loop join.
    root_visits = users.selectExpr("*", "explode(array(0L)) AS block")
    top_k = write_top_k(
        _search(
            root_visits.withColumn("to_beat", F.lit(-math.inf)), first_tier, seen, k
        )
    )
    for tier_index, tier in enumerate(later_tiers, start=1):
        thresholds = top_k.filter(f"position = {k}").selectExpr(
            "user_id", "score AS to_beat"
        )
        queries = root_visits.join(thresholds, "user_id", "left").fillna(
            {"to_beat": -math.inf}
        )
        tree = _build_bounding_box_tree(
            tier, rank or 0, n_blocks=BLOCKS_IN_FIRST_TIER * TIER_GROWTH**tier_index
        )
        visits, metrics = write_scratch_with_metrics(
            _descend(queries, tree, rank or 0), n="count(*)"
        )
        if metrics["n"]:
            users_to_score = build_lookup(
                visits.selectExpr("user_id", "true AS visits").distinct(), "user_id"
            )
            candidates = _search(
                visits, tier, join_lookups(seen, users_to_score).filter("visits"), k
            )
            previous_top_k = top_k
            top_k = write_top_k(top_k.drop("position").union(candidates))
            drop_scratch_table(previous_top_k)
        drop_scratch_table(visits)
    return top_k


def _build_tiers(movies: DataFrame, user_norm: float, rank: int) -> list[DataFrame]:
    """Split movies into tiers and assign each a `block` and `slot`. The first tier is one block."""
    weight = sql_double(user_norm)
    n_movies, radius = movies.selectExpr(
        "count(*)", f"max(abs(bias) + {weight} * length)"
    ).first()
    ranked = number_rows(
        movies, [F.expr(f"bias + {weight} * length").desc(), F.asc("movie_id")]
    )
    tier_ends = [BLOCKS_IN_FIRST_TIER * MOVIES_PER_BLOCK]
    first_tier = ranked.filter(f"position <= {tier_ends[0]}")
    tiers = [_assign_blocks(first_tier, tier_ends[0])]
    if n_movies <= tier_ends[0]:
        return tiers

    while tier_ends[-1] < n_movies:
        tier_ends.append(tier_ends[-1] * TIER_GROWTH)
    coordinates = ["bias", *(f"{weight} * factors[{i}]" for i in range(rank))]
    tier = F.expr(" + ".join(f"int(position > {end})" for end in tier_ends)).alias(
        "tier"
    )
    indexed = _with_z_order(ranked, coordinates, radius or 1).select(
        *movies.columns, "z_order", tier
    )
    z_ordered = number_rows(
        indexed, ascending_nulls_last("tier", "z_order", "movie_id")
    )
    with_blocks = _assign_blocks(z_ordered, MOVIES_PER_BLOCK)
    return tiers + [
        with_blocks.filter(f"tier = {tier}") for tier in range(1, len(tier_ends))
    ]


def _assign_blocks(numbered: DataFrame, size: int) -> DataFrame:
    block_sql = f"(position - 1) DIV {size} AS block"
    slot_sql = f"int((position - 1) % {size}) AS slot"
    return numbered.selectExpr("*", block_sql, slot_sql)


def _with_z_order(rows: DataFrame, coordinates: list[str], radius: float) -> DataFrame:
    """Add `z_order`, a Morton code that interleaves the coordinate bits to preserve locality."""
    coordinates = coordinates[:CURVE_BITS]
    n_bits = CURVE_BITS // len(coordinates)
    scale = sql_double((2**n_bits - 1) / (2 * radius))
    cells_sql = sql_array(
        f"bigint(({value} + {sql_double(radius)}) * {scale})" for value in coordinates
    )
    bit_exprs = (
        f"shiftleft(bigint(getbit(_cells[{axis}], {bit})), {bit * len(coordinates) + axis})"
        for bit, axis in np.ndindex(n_bits, len(coordinates))
    )
    return rows.selectExpr("*", f"{cells_sql} AS _cells").selectExpr(
        "*", f"{' | '.join(bit_exprs)} z_order"
    )


def _build_bounding_box_tree(tier: DataFrame, rank: int, n_blocks: int) -> list[Lookup]:
    """Build one lookup per tree level, root first, mapping each node to its children's `boxes`.

    The leaves are blocks, so every level stores its node ids in a `block` column.
    """
    bounds = {
        "bias": "max(bias)",
        "length": "max(length)",
        "low": f"CAST({sql_array(f'min(low[{i}])' for i in range(rank))} AS array<double>)",
        "high": f"CAST({sql_array(f'max(high[{i}])' for i in range(rank))} AS array<double>)",
    }
    box_aggregates = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in bounds.items()
    ]
    points = tier.selectExpr("*", "factors AS low", "factors AS high")
    boxes = checkpoint(points.groupBy("block").agg(*box_aggregates))
    levels = []
    while BOXES_PER_NODE ** len(levels) < n_blocks:
        siblings = boxes.selectExpr(
            *bounds, "struct(*) AS box", f"block DIV {BOXES_PER_NODE} AS block"
        ).groupBy("block")
        levels.insert(
            0, build_lookup(siblings.agg(F.collect_list("box").alias("boxes")), "block")
        )
        boxes = siblings.agg(*box_aggregates)
    return levels


def _descend(visits: DataFrame, tree: list[Lookup], rank: int) -> DataFrame:
    """Traverse the tree and return a row per user and `block` whose bound exceeds `to_beat`."""
    corner_terms = (
        f"factors[{i}] * if(factors[{i}] > 0, box.high, box.low)[{i}]"
        for i in range(rank)
    )
    upper_bound_sql = (
        f"box.bias + least({' + '.join(['0', *corner_terms])}, length * box.length)"
    )
    other_cols = [name for name in visits.columns if name != "block"]
    candidate_blocks_sql = (
        f"explode(filter(boxes, box -> {upper_bound_sql} > to_beat).block) AS block"
    )
    for depth, level in enumerate(tree):
        # Repartition so that a user with many candidate boxes is spread across tasks.
        partitioned = visits.repartition("block", "group") if depth else visits
        visits = join_lookups(partitioned, level).selectExpr(
            *other_cols, candidate_blocks_sql
        )
    return visits


def _search(visits: DataFrame, ranked: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """Return the top `k` unseen movies scoring above `to_beat` per user and block in `visits`."""
    slot_lookup, block_lookup = run_concurrently(
        visits.sparkSession,
        lambda: build_lookup(ranked.select("movie_id", "block", "slot"), "movie_id"),
        lambda: _pack_blocks(ranked),
    )
    seen_slots = (
        join_lookups(seen, slot_lookup)
        .filter("block IS NOT NULL")
        .groupBy("user_id", "block")
        .agg(F.collect_list("slot").alias("seen"))
    )
    user_struct_sql = (
        "struct(user_id, factors, to_beat, coalesce(seen, array()) AS seen)"
    )
    user_groups = (
        visits.join(seen_slots, ["user_id", "block"], "left")
        # Pin the partition count: the search costs far more per byte than AQE coalescing assumes.
        .repartition(get_shuffle_partitions(visits.sparkSession), "block", "group")
        .groupBy("block", "group")
        .agg(F.expr(f"collect_list({user_struct_sql}) AS users"))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                yield _find_block_top_k(*(cell.values for cell in row), k)

    return (
        join_lookups(user_groups, block_lookup, sample_from=visits)
        .filter("movie_ids IS NOT NULL")
        .select("users", "movie_ids", "biases", "movie_factors")
        .mapInArrow(search_partition, "user_id bigint, movie_id bigint, score double")
    )


def _pack_blocks(ranked: DataFrame) -> Lookup:
    """Build a lookup with one row per block: its movie ids, biases and factors in slot order."""
    movies = F.expr(
        "sort_array(collect_list(struct(slot, movie_id, bias, factors))) AS movies"
    )
    blocks = ranked.groupBy("block").agg(movies)
    return build_lookup(
        blocks.selectExpr(
            "block",
            "movies.movie_id AS movie_ids",
            "movies.bias AS biases",
            "flatten(movies.factors) AS movie_factors",
        ),
        "block",
    )


def _find_block_top_k(
    users: pa.StructArray,
    movie_ids: pa.Array,
    biases: pa.Array,
    factors: pa.Array,
    k: int,
) -> pa.RecordBatch:
    movie_factors = factors.to_numpy().reshape(len(movie_ids), -1)
    scores = to_matrix(users.field("factors")) @ movie_factors.T + biases.to_numpy()
    seen = users.field("seen")
    user_indices = np.arange(len(users))
    scores[
        user_indices.repeat(seen.value_lengths().to_numpy()), seen.flatten().to_numpy()
    ] = -np.inf
    k = min(k, len(movie_ids))
    rows = user_indices.repeat(k)
    slots = np.argpartition(scores, -k, axis=1)[:, -k:].ravel()
    top_k = {
        "user_id": users.field("user_id").take(rows),
        "movie_id": movie_ids.take(slots),
        "score": scores[rows, slots],
    }
    return pa.record_batch(top_k).filter(
        top_k["score"] > users.field("to_beat").to_numpy()[rows]
    )
