"""Find all 64-bit fingerprints within a small Hamming distance using an inverted byte index.

Fingerprints within Hamming distance `d` have equal bytes in at least `8 - d` positions. The index
has one posting list per position and byte value. The lists shared by each pair are counted, and
the exact distance is computed only for candidate pairs that share at least `8 - d`.

In a global index, each posting list would hold 1/256 of the corpus. The index is therefore sharded
by the bytes at a few positions, using every combination that could be a pair's first matching
positions. Within a shard, only matches at later positions need to be counted.

Thousands of near-duplicates skew the same shards and posting lists whichever positions are used.
Oversized shards and lists are skipped, and their members fall back to `midpoints`, which connects
them exactly without enumerating pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.literals import sql_array
from halfstar.llm.arrays import sequence_indices, positions_in_sequence, run_offsets
from halfstar.llm.dedup.components import spanning_edges
from halfstar.llm.dedup.midpoints import find_edges_by_midpoints
from halfstar.llm.tasks import Columns, map_buckets
from halfstar.operators.lookup import join_lookups, build_lookup
from halfstar.sources.scratch import write_scratch_with_metrics

N_BYTES = 8

MAX_SHARD_SIZE = 8192
MAX_LIST_LENGTH = 128
ENTRIES_PER_BUCKET = 2**19
ENTRIES_PER_STEP = 4096

_SEARCH_SCHEMA = "node bigint, parent bigint, fingerprint bigint, open_bits bigint"


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges from `node` to a smaller `parent` connecting fingerprints within the distance.

    `fingerprints` must be a materialised table in which `node` and `fingerprint` are each unique.
    """
    if not 0 <= max_distance <= N_BYTES - 2:
        raise ValueError(
            f"Choose a distance from 0 to {N_BYTES - 2} bits, not {max_distance}"
        )
    n_fingerprints = fingerprints.count()
    keys = shard_positions(n_fingerprints, max_distance)
    masks = sql_array(
        f"{sum(255 << 8 * position for position in key)}L" for key in keys
    )
    keyed = fingerprints.selectExpr("*", f"posexplode({masks}) AS (key, mask)")
    # No shard key uses the most significant byte, so it is free to hold the key index.
    shard_expr = "shiftleft(bigint(key), 56) | (fingerprint & mask) AS shard"
    entries = keyed.selectExpr("node", "fingerprint", shard_expr)
    varying_bits = F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS open_bits")
    shard_stats = entries.groupBy("shard").agg(varying_bits, F.count("*").alias("n"))
    oversized_shards = build_lookup(
        shard_stats.filter(f"n > {MAX_SHARD_SIZE}").drop("n"), "shard"
    )
    entries = join_lookups(entries, oversized_shards)
    bucket_results = map_buckets(
        entries.filter("open_bits IS NULL").drop("open_bits"),
        "shard",
        n_fingerprints * len(keys) / ENTRIES_PER_BUCKET,
        partial(_search_bucket, keys, max_distance),
        _SEARCH_SCHEMA,
    )
    skewed_entries = entries.filter("open_bits IS NOT NULL").drop("shard")
    results, metrics = write_scratch_with_metrics(
        bucket_results.unionByName(skewed_entries, allowMissingColumns=True),
        crowded="count(open_bits)",
    )
    edges = results.filter("parent IS NOT NULL").select("node", "parent")
    if not metrics["crowded"]:
        return edges
    fallback_nodes = results.filter("open_bits IS NOT NULL").groupBy(
        "node", "fingerprint"
    )
    fallback_nodes = fallback_nodes.agg(F.bit_or("open_bits").alias("open_bits"))
    return edges.union(find_edges_by_midpoints(fallback_nodes, max_distance))


def shard_positions(n_fingerprints: int, max_distance: int) -> list[tuple[int, ...]]:
    """Return each shard key's byte positions: two, or more if typical shards would be too large.

    A pair's first `k` matching bytes fall within the first `max_distance + k` positions.
    """
    k = 2
    while 4 * n_fingerprints > MAX_SHARD_SIZE * 256**k:
        k += 1
    k = min(k, N_BYTES - max_distance - 1)
    return list(combinations(range(max_distance + k), k))


def count_shared_bytes(
    shards: np.ndarray, fingerprints: np.ndarray, first_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the left and right indices of candidate pairs and their shared posting list counts.

    Shards are numbered from zero, and each entry is indexed from its first position onwards. The
    fourth array holds, per entry, a mask of the bits that vary within its oversized posting lists.
    """
    pairs = []
    varying_bits = np.zeros_like(fingerprints)
    for position in range(N_BYTES):
        indexed = np.flatnonzero(first_positions <= position)
        list_ids = shards[indexed] * 256 + (fingerprints[indexed] >> 8 * position & 255)
        order = np.argsort(list_ids, kind="stable")
        postings = indexed[order]
        offsets = run_offsets(list_ids[order])
        lengths = np.diff(offsets)
        values = fingerprints[postings]

        is_oversized = lengths > MAX_LIST_LENGTH
        list_varying_bits = np.bitwise_or.reduceat(
            values ^ values[offsets[:-1]].repeat(lengths), offsets[:-1]
        )
        varying_bits[postings] |= np.repeat(list_varying_bits * is_oversized, lengths)

        n_preceding = positions_in_sequence(lengths) * np.repeat(~is_oversized, lengths)
        right = sequence_indices(n_preceding)
        pairs.append(
            postings[right - 1 - positions_in_sequence(n_preceding)] * len(shards)
            + postings[right]
        )
    unique_pairs, match_counts = np.unique(np.concatenate(pairs), return_counts=True)
    return *np.divmod(unique_pairs, len(shards)), match_counts, varying_bits


def _search_bucket(
    keys: list[tuple[int, ...]], max_distance: int, bucket: pa.Table
) -> Columns:
    """Return edges (with `parent` set) and entries of oversized lists (with `open_bits` set)."""
    bucket = bucket.sort_by("shard")
    nodes, fingerprints, shards = (
        bucket[name].to_numpy() for name in ("node", "fingerprint", "shard")
    )
    first_positions = np.array([key[-1] + 1 for key in keys])[shards >> 56]
    min_matches = N_BYTES - max_distance - len(keys[0])

    edge_tables = []
    varying_bits = np.zeros_like(fingerprints)
    for batch, shard_indices in _batch_by_shard(shards):
        values = fingerprints[batch]
        left, right, match_counts, varying_bits[batch] = count_shared_bytes(
            shard_indices, values, first_positions[batch]
        )
        left = left[match_counts >= min_matches]
        right = right[match_counts >= min_matches]
        is_near = (
            np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
            <= max_distance
        )
        edge_tables.append(
            pa.table(spanning_edges(nodes[batch], left[is_near], right[is_near]))
        )
    entries = pa.table(
        {"node": nodes, "fingerprint": fingerprints, "open_bits": varying_bits}
    )
    result = pa.concat_tables(
        [*edge_tables, entries.filter(varying_bits != 0)], promote_options="default"
    )
    return dict(zip(result.column_names, result.columns, strict=True))


def _batch_by_shard(shards: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Split sorted entries at shard boundaries, yielding batch slices and local shard indices."""
    offsets = run_offsets(shards)
    for start, stop in pairwise(run_offsets(offsets[:-1] // ENTRIES_PER_STEP)):
        yield slice(offsets[start], offsets[stop]), sequence_indices(
            np.diff(offsets[start : stop + 1])
        )
