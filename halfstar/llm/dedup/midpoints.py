"""Connect a dense cluster of fingerprints exactly, at a constant cost per fingerprint.

Two fingerprints are within Hamming distance four if and only if some midpoint is within distance
two of both, and likewise for other distances. Each fingerprint therefore emits its nearby points,
and fingerprints that emit the same point are connected to the one nearest to that point.
"""

import math
from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.functions.literals import sql_array
from halfstar.llm.arrays import run_offsets
from halfstar.llm.dedup.components import EDGE_SCHEMA, spanning_edges
from halfstar.llm.tasks import Columns, map_buckets, map_partitions
from halfstar.sources.scratch import write_scratch_with_metrics

POINTS_PER_BUCKET = 2**20


def find_edges_by_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges from `node` to a smaller `parent` connecting fingerprints within `max_distance`.

    The `fingerprint` values must be distinct. A pair is guaranteed to be connected if it differs
    only in bits that are set in the `open_bits` of both.
    """
    radius = -(-max_distance // 2)
    point_counts = (
        sum(math.comb(n_bits, n) for n in range(radius + 1)) for n_bits in range(65)
    )
    n_points_sql = (
        f"coalesce(sum({sql_array(map(str, point_counts))}[bit_count(open_bits)]), 0)"
    )
    fingerprints, metrics = write_scratch_with_metrics(
        fingerprints, n_points=n_points_sql
    )
    n_buckets = metrics["n_points"] // POINTS_PER_BUCKET + 1
    points = map_partitions(
        fingerprints.repartition(n_buckets, "node"),
        partial(_generate_midpoints, radius),
        "node bigint, fingerprint bigint, point bigint",
    )
    return map_buckets(
        points,
        "point",
        n_buckets,
        partial(_find_bucket_edges, max_distance),
        EDGE_SCHEMA,
    )


@cache
def _bit_flip_masks(radius: int) -> np.ndarray:
    """Return every 64-bit mask with at most `radius` bits set."""
    bit_combinations = (
        bits for n in range(radius + 1) for bits in combinations(range(64), n)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    ).view(np.int64)


def _generate_midpoints(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    masks = _bit_flip_masks(radius)
    chunk_size = POINTS_PER_BUCKET // len(masks) + 1
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            chunk = batch.slice(start, chunk_size)
            row_indices, mask_indices = np.nonzero(
                masks & ~chunk["open_bits"].to_numpy()[:, None] == 0
            )
            nodes, fingerprints = (
                chunk[name].to_numpy()[row_indices] for name in ("node", "fingerprint")
            )
            yield {
                "node": nodes,
                "fingerprint": fingerprints,
                "point": fingerprints ^ masks[mask_indices],
            }


def _find_bucket_edges(max_distance: int, bucket: pa.Table) -> Columns:
    fingerprints, points = (
        bucket[name].to_numpy().view(np.uint64) for name in ("fingerprint", "point")
    )
    order = np.lexsort([np.bitwise_count(fingerprints ^ points), points])
    offsets = run_offsets(points[order])
    nearest = order[offsets[:-1]].repeat(np.diff(offsets))
    is_match = (
        np.bitwise_count(fingerprints[order] ^ fingerprints[nearest]) <= max_distance
    )
    return spanning_edges(bucket["node"].to_numpy(), order[is_match], nearest[is_match])
