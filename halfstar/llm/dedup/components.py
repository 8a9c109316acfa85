"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.groups import with_group_totals
from halfstar.sources.scratch import drop_scratch_table, write_scratch_table

EDGE_SCHEMA = "node bigint, parent bigint"


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` to its component's minimum node, given edges to a smaller `parent`.

    The minimum node itself has no row. No step increases the edge count, and each step is
    materialized to truncate the query plan.
    """
    links = write_scratch_table(links.select("node", "parent").distinct())
    while not _is_star_forest(links):
        for step in (_large_star, _small_star):
            previous_links = links
            links = write_scratch_table(step(links))
            drop_scratch_table(previous_links)
    return links


def spanning_edges(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute `connected_components` in memory, for edges `left`-`right` that index `nodes`."""
    unique_nodes, inverse = np.unique(nodes, return_inverse=True)
    parents = np.arange(len(unique_nodes))
    left = inverse[left]
    right = inverse[right]
    while len(unmerged := np.flatnonzero(left != right)):
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        left, right = parents[left], parents[right]
    non_roots = np.flatnonzero(parents != np.arange(len(parents)))
    return {"node": unique_nodes[non_roots], "parent": unique_nodes[parents[non_roots]]}


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr("stack(2, node, parent, parent, node) AS (node, neighbour)")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    aggregations = F.count("*").alias("n"), F.min("neighbour").alias("least")
    node_stats = _symmetrize_edges(links).groupBy("node").agg(*aggregations)
    return node_stats.filter("n > 1 AND least < node").count() == 0


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = with_group_totals(
        _symmetrize_edges(links), ["node"], ["neighbour"], low=("min", "neighbour")
    )
    larger_neighbours = with_min.filter("neighbour > node")
    return larger_neighbours.select("neighbour", F.least("node", "low")).toDF(
        "node", "parent"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    with_min = with_group_totals(links, ["node"], ["parent"], low=("min", "parent"))
    reparented = with_min.selectExpr("if(parent = low, node, parent)", "low").toDF(
        "node", "parent"
    )
    return reparented.distinct()
