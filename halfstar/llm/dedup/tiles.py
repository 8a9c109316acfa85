"""Partition the set similarity join into bounded-size tiles, pruning pairs that cannot match.

If two documents first co-occur in a leader's posting lists, their overlap is bounded by the `rest`
of either: the weight of its posting lists from that point on. This gives each document a `reach`,
the largest set size it can match. The smaller document of a matching pair has a reach of at least
its own size, and is called a host.

A candidate group contains the hosts for one leader and size class, plus guests: other documents
that could match a set of that size. Guests need not be compared with each other, so a passage
shared by many long documents adds no comparisons, and a short fragment of it is compared only with
documents of similar size.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.groups import with_group_totals
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import write_scratch_table

# Approximate total number of posting list entries per block.
BLOCK_LOAD = 2**18
PIVOTS_PER_TASK = 1024
CLASSES_PER_DOUBLING = 2

IN_LARGE_GROUP = f"group_load > {BLOCK_LOAD}"

# Each block holds one kind of member, encoded in the block id as `block % 4`.
_OPEN_HOSTS, _CLOSED_HOSTS, _OPEN_GUESTS, _CLOSED_GUESTS = range(4)


def assign_candidate_groups(
    profiles: DataFrame, threshold: Fraction, min_load: int
) -> DataFrame:
    """Return one row per document and `group_id` in which it could match, with its `lists`.

    Each row includes its own `load` and the `group_load`. `is_pivot` flags the host whose reach
    exceeds its size by the most.
    """
    numerator, denominator = threshold.as_integer_ratio()
    with_size_bounds = profiles.selectExpr(
        "doc_id",
        "n_shingles",
        f"greatest(size(lists), {min_load}) AS load",
        "inline(groups)",
    ).selectExpr(
        "* EXCEPT (rest)",
        f"rest * {numerator + denominator} div {numerator} - n_shingles AS reach",
        f"(n_shingles * {numerator} + {denominator - 1}) div {denominator} AS least_size",
    )
    size_classes_sql = f"sequence({_size_class_sql('least_size')}, {_size_class_sql('least(n_shingles, reach)')})"
    members = (
        with_size_bounds.filter("least_size <= reach")
        .selectExpr("*", f"explode({size_classes_sql}) AS size_class")
        .selectExpr(
            "xxhash64(leader, size_class) AS group_id",
            *("doc_id", "n_shingles", "reach", "load"),
            f"reach >= n_shingles AND size_class = {_size_class_sql('n_shingles')} AS is_host",
        )
    )
    size_filtered = with_group_totals(
        members,
        ["group_id"],
        ["doc_id"],
        smallest=("min", "if(is_host, n_shingles, NULL)"),
        farthest=("max", "if(is_host, reach, NULL)"),
    ).filter("smallest <= reach AND n_shingles <= farthest")
    with_group_load = with_group_totals(
        write_scratch_table(size_filtered.select(*members.columns)),
        ["group_id"],
        ["doc_id"],
        group_load=("sum", "load"),
        best=("max", "struct(is_host, reach - n_shingles, doc_id)"),
    ).filter("group_load > load")
    with_pivot_flag = with_group_load.selectExpr(
        "* EXCEPT (best)", "doc_id = best.doc_id AS is_pivot"
    )
    return with_pivot_flag.join(
        profiles.select("doc_id", "lists").hint("merge"), "doc_id"
    )


def build_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Assign one `tile` per small group, and split large groups into overlapping tiles.

    In a large group, each guest goes to one tile, each host to up to two, and the pivot to all.
    This takes linear work and connects most near duplicates.
    """
    n_tiles = _n_blocks_sql("group_load")
    first_tile, second_tile = (
        f"pmod(xxhash64({seed}, group_id, doc_id), {n_tiles})" for seed in (1, 2)
    )
    member_tiles_sql = (
        f"array_distinct(array({first_tile}, if(is_host, {second_tile}, {first_tile})))"
    )
    is_large_group_pivot = F.expr(f"is_pivot AND {IN_LARGE_GROUP}")
    tile_range_sql = f"sequence(run, least(run + {PIVOTS_PER_TASK}, {n_tiles}) - 1)"
    pivots = (
        members.filter(is_large_group_pivot)
        .selectExpr(
            "*", f"explode(sequence(0, {n_tiles} - 1, {PIVOTS_PER_TASK}L)) AS run"
        )
        .repartition(get_shuffle_partitions(members.sparkSession), "group_id", "run")
        .selectExpr(*members.columns, f"explode({tile_range_sql}) AS tile")
    )
    return (
        members.filter(~is_large_group_pivot)
        .selectExpr("*", f"explode({member_tiles_sql}) AS tile")
        .union(pivots)
    )


def build_covering_tiles(members: DataFrame) -> DataFrame:
    """Replicate members into tiles that cover every candidate pair with an `is_open` member.

    A `tile` pairs a host block with a block whose size and reach bounds allow a match. Each output
    row includes its own `block` and its `partner` block in that tile.
    """
    with_blocks = write_scratch_table(_assign_blocks(members))
    bounds = F.min("n_shingles").alias("smallest"), F.max("reach").alias("farthest")
    blocks = with_blocks.groupBy("group_id", "block", "n_open", "n_closed").agg(*bounds)

    # Pair every block with the open host blocks, and open guest blocks with closed host blocks too.
    n_open_partners = f"if(block % 4 = {_OPEN_HOSTS}, block div 4 + 1, n_open)"
    n_closed_partners = f"if(block % 4 = {_OPEN_GUESTS}, n_closed, 0)"
    partner_counts_sql = f"stack(2, {_OPEN_HOSTS}, {n_open_partners}, {_CLOSED_HOSTS}, {n_closed_partners}) AS (kind, n)"
    block_pairs = (
        blocks.selectExpr("*", partner_counts_sql)
        .filter("n > 0")
        .selectExpr("*", "explode(sequence(bigint(kind), 4 * n - 1, 4L)) AS hosts")
    )
    host_bounds = blocks.selectExpr(
        "group_id", "block AS hosts", "smallest AS low", "farthest AS high"
    )
    tile_assignments = (
        block_pairs.join(host_bounds, ["group_id", "hosts"])
        .filter("low <= farthest AND smallest <= high")
        .selectExpr(
            "group_id",
            "shiftleft(block, 32) + hosts AS tile",
            """inline(array_distinct(array(
                struct(block, hosts AS partner, low, high),
                struct(hosts AS block, block AS partner, smallest AS low, farthest AS high))))""",
        )
    )
    replicated = with_blocks.join(tile_assignments, ["group_id", "block"]).filter(
        "low <= reach AND n_shingles <= high"
    )
    return replicated.select(*members.columns, "tile", "block", "partner")


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each kind of member to blocks by ascending size, and count host blocks per group.

    The windows process only one aggregated row per kind, size and salt bucket of a group.
    """
    salted = members.selectExpr(
        "*",
        f"if(is_host, {_OPEN_HOSTS}, {_OPEN_GUESTS}) + int(NOT is_open) AS kind",
        f"pmod(xxhash64(doc_id), {get_shuffle_partitions(members.sparkSession)}) AS slice",
    )
    keys = ["group_id", "kind", "n_shingles", "slice"]
    group_window = Window.partitionBy("group_id")
    cumulative_window = Window.partitionBy("group_id", "kind").orderBy(
        "n_shingles", "slice"
    )
    bucket_offsets = (
        salted.groupBy(*keys)
        .agg(F.sum("load").alias("width"))
        .withColumn(
            "open",
            F.expr(f"sum(if(kind = {_OPEN_HOSTS}, width, 0))").over(group_window),
        )
        .withColumn(
            "closed",
            F.expr(f"sum(if(kind = {_CLOSED_HOSTS}, width, 0))").over(group_window),
        )
        .withColumn("start", F.sum("width").over(cumulative_window) - F.col("width"))
    )
    return salted.join(bucket_offsets, keys).selectExpr(
        *members.columns,
        f"(start + pmod(xxhash64(group_id, doc_id), width)) div {BLOCK_LOAD} * 4 + kind AS block",
        f"{_n_blocks_sql('open')} AS n_open",
        f"{_n_blocks_sql('closed')} AS n_closed",
    )


def _size_class_sql(size: str) -> str:
    return f"floor({CLASSES_PER_DOUBLING} * log2({size}))"


def _n_blocks_sql(load: str) -> str:
    return f"(({load} + {BLOCK_LOAD - 1}) div {BLOCK_LOAD})"
