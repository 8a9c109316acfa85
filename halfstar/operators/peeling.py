"""Bipartite k-core: the largest subgraph in which every node meets its side's minimum degree.

Nodes below the minimum degree are removed iteratively (peeling). Removals can trigger long
cascades, and a full edge scan per step would be too expensive. Cascades propagate through
low-degree nodes, so in each pass tasks peel the edges between such nodes to local convergence.
"""

import logging
from collections import defaultdict
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.operators.lookup import Lookup, join_lookups, build_lookup_with_metrics
from halfstar.session import run_concurrently
from halfstar.sources.scratch import drop_scratch_table, write_scratch_table

log = logging.getLogger(__name__)

EDGES_PER_TASK = 500_000

# A node is considered fragile if its degree is below this multiple of the minimum degree.
FRAGILE_FACTOR = 3


def compute_bipartite_core(
    edges: DataFrame, min_degrees: Mapping[str, int]
) -> DataFrame:
    """Return the core's edges. `min_degrees` is keyed by the two node columns; pairs must be unique."""
    if min(min_degrees.values()) < 1:
        raise ValueError("A node of a core needs at least one edge")
    edges, keys = write_scratch_table(edges), list(min_degrees)
    is_fragile = " AND ".join(_is_fragile_sql(*side) for side in min_degrees.items())
    meets_min_degree = " AND ".join(f"_spare_{key} >= 0" for key in keys)

    def peel(partition: pa.Table) -> pa.Table:
        return partition.filter(_peel_partition(partition, keys))

    while True:
        jobs = (
            partial(_compute_degree_surplus, edges, *side)
            for side in min_degrees.items()
        )
        lookups, metrics = zip(
            *run_concurrently(edges.sparkSession, *jobs), strict=True
        )
        n_below_min = sum(side["n_short"] for side in metrics)
        log.info("%d nodes have too few edges", n_below_min)
        if not n_below_min:
            return edges
        n_tasks = min(side["n_fragile_edges"] for side in metrics) // EDGES_PER_TASK + 1
        bucketed_df = join_lookups(edges, *lookups).selectExpr(
            "*", f"pmod(xxhash64({keys[0]}), {n_tasks}) AS _task"
        )
        peeled_df = (
            bucketed_df.filter(is_fragile)
            .groupBy("_task")
            .applyInArrow(peel, bucketed_df.schema)
        )
        remaining_df = bucketed_df.filter(
            f"{meets_min_degree} AND NOT ({is_fragile})"
        ).union(peeled_df)
        previous_df, edges = edges, write_scratch_table(
            remaining_df.select(*edges.columns)
        )
        drop_scratch_table(previous_df)


def _is_fragile_sql(key: str, min_degree: int) -> str:
    return f"_spare_{key} < {(FRAGILE_FACTOR - 1) * min_degree}"


def _compute_degree_surplus(
    edges: DataFrame, key: str, min_degree: int
) -> tuple[Lookup, dict[str, int]]:
    surplus_col = f"_spare_{key}"
    fragile_degree_sql = (
        f"if({_is_fragile_sql(key, min_degree)}, {surplus_col} + {min_degree}, 0)"
    )
    return build_lookup_with_metrics(
        edges.groupBy(key)
        .count()
        .selectExpr(key, f"count - {min_degree} AS {surplus_col}"),
        key,
        n_short=f"count_if({surplus_col} < 0)",
        n_fragile_edges=f"coalesce(sum({fragile_degree_sql}), 0)",
    )


def _peel_partition(partition: pa.Table, keys: list[str]) -> np.ndarray:
    """Return a mask of the edges that remain after peeling one partition.

    Assumes all edges outside the partition remain, so a removed edge cannot be in the core.
    """
    endpoints = [[(key, node) for node in partition[key].to_pylist()] for key in keys]
    surplus, incident_edges = {}, defaultdict(list)
    for key, nodes in zip(keys, endpoints, strict=True):
        surplus.update(zip(nodes, partition[f"_spare_{key}"].to_pylist(), strict=True))
        for edge, node in enumerate(nodes):
            incident_edges[node].append(edge)

    keep_mask = np.ones(partition.num_rows, bool)
    nodes_to_remove = [node for node in surplus if surplus[node] < 0]
    while nodes_to_remove:
        for edge in filter(
            keep_mask.__getitem__, incident_edges[nodes_to_remove.pop()]
        ):
            keep_mask[edge] = False
            for nodes in endpoints:
                surplus[nodes[edge]] -= 1
                if surplus[nodes[edge]] == -1:
                    nodes_to_remove.append(nodes[edge])
    return keep_mask
