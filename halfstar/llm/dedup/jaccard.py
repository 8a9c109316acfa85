"""Self-join documents on the Jaccard similarity of their word shingles, with no false negatives.

Two documents match if their sets (see `shingles`) meet the similarity threshold. Shingles are
compared by 64-bit hashes. A text that is null or has no words has an empty set and never matches.

Candidates come from prefix filtering. A document's prefix takes its posting lists from shortest to
longest, for as long as the remaining lists could still reach the required overlap. Two matching
documents share a prefix list, so both are in the candidate group of that list's leader. Most
documents have no such list and are pruned. The groups are partitioned by set size and split into
`tiles`, each of which is searched with DivideSkip.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.arrays import Ragged, lengths_to_offsets
from halfstar.llm.dedup.components import EDGE_SCHEMA, connected_components
from halfstar.llm.dedup.divide_skip import SimilarityIndex
from halfstar.llm.dedup.inverted_lists import build_inverted_lists
from halfstar.llm.dedup.tiles import (
    BLOCK_LOAD,
    IN_LARGE_GROUP,
    build_covering_tiles,
    assign_candidate_groups,
    build_overlapping_tiles,
)
from halfstar.llm.groups import with_group_totals
from halfstar.llm.tables import deduplicate_by_id, select_texts
from halfstar.llm.tasks import Columns, map_groups
from halfstar.llm.text import let_sql
from halfstar.sources.scratch import write_scratch_with_metrics, write_scratch_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

# Approximate number of documents per block; fewer if they appear in very many posting lists.
BLOCK_DOCUMENTS = 512

_HOSTS_FIRST = [("is_host", "descending")]


class JaccardJoin:
    """A similarity self-join that returns matches as connected components, pairs or counts.

    `min_similarity` is inclusive. Null and empty texts never match.
    Rows with a null id are dropped, and duplicate ids are reduced to their maximum text.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """

    def __init__(
        self,
        documents: DataFrame,
        min_similarity: float = MIN_SIMILARITY,
        shingle_size: int = SHINGLE_WORDS,
        block_documents: int = BLOCK_DOCUMENTS,
    ):
        if not 0 < min_similarity <= 1:
            raise ValueError(
                f"A similarity lies above 0 and up to 1, not at {min_similarity}"
            )
        self._threshold = Fraction(min_similarity).limit_denominator(10**6)
        texts = deduplicate_by_id(select_texts(documents))
        self._sizes, postings = build_inverted_lists(texts, shingle_size)
        self._profiles = _mark_duplicate_sets(
            _profiles(self._sizes, postings, self._threshold)
        )
        originals = self._profiles.filter("doc_id = original_id")
        self._members, metrics = write_scratch_with_metrics(
            assign_candidate_groups(
                originals, self._threshold, BLOCK_LOAD // block_documents
            ),
            in_large_groups=f"count_if({IN_LARGE_GROUP})",
        )
        self._has_large_groups = metrics["in_large_groups"] > 0

    def components(self) -> DataFrame:
        """Return each `doc_id` with `n_shingles` and `component_id`, its component's minimum id.

        Pairs already known to be connected are not compared, so a huge group of near-duplicates
        takes linear time as long as nearly all of it is one component.
        """
        duplicate_edges = self._profiles.filter("doc_id > original_id").select(
            "doc_id", "original_id"
        )
        tiles = build_overlapping_tiles(
            self._members.selectExpr("*", "doc_id AS label")
        )
        component_edges = connected_components(
            self._connect(tiles).union(duplicate_edges)
        )
        if self._has_large_groups:
            component_edges = self._settle(component_edges)
        return self._sizes.join(
            component_edges, F.expr("doc_id = node"), "left"
        ).selectExpr("doc_id", "n_shingles", "coalesce(parent, doc_id) AS component_id")

    def originals(self) -> DataFrame:
        """Map each `doc_id` to `original_id`, the minimum id with the same non-empty set."""
        joined = self._sizes.join(
            self._profiles.select("doc_id", "original_id"), "doc_id", "left"
        )
        return joined.selectExpr(
            "doc_id", "coalesce(original_id, doc_id) AS original_id"
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of `originals` (`left_id` < `right_id`) with `similarity`."""
        tiles = build_covering_tiles(self._members.selectExpr("*", "true AS is_open"))
        schema = "left_id bigint, right_id bigint, similarity double"
        return self._search(tiles, _find_all_edges, schema).distinct()

    def link_counts(self) -> DataFrame:
        """Return each `doc_id` with `n_links`, the number of other documents it matches."""
        originals = self.originals()
        copy_counts = originals.groupBy(F.col("original_id").alias("other_id")).count()
        symmetric_edges = self.pairs().selectExpr(
            "stack(2, left_id, right_id, right_id, left_id) AS (original_id, other_id)"
        )
        neighbour_counts = symmetric_edges.join(
            write_scratch_table(copy_counts), "other_id"
        ).select("original_id", "count")
        combined = write_scratch_table(
            originals.unionByName(neighbour_counts, allowMissingColumns=True)
        )
        totals = with_group_totals(
            combined, ["original_id"], ["doc_id"], n=("sum", "nvl(count, 1)")
        )
        return totals.filter("doc_id IS NOT NULL").selectExpr(
            "doc_id", "n - 1 AS n_links"
        )

    def _settle(self, component_edges: DataFrame) -> DataFrame:
        """Search all pairs in each large group, except those within its largest component."""
        members = self._members.filter(IN_LARGE_GROUP).drop("group_load", "is_pivot")
        joined = members.join(component_edges, F.expr("doc_id = node"), "left")
        label_sql = "coalesce(parent, doc_id) AS label"
        labelled = write_scratch_table(joined.selectExpr(*members.columns, label_sql))
        label_loads = labelled.groupBy("group_id", "label").agg(
            F.sum("load").alias("label_load")
        )
        multi_component_groups = with_group_totals(
            labelled.unionByName(label_loads, allowMissingColumns=True),
            ["group_id"],
            ["doc_id", "label"],
            n_labels=("sum", "int(label_load IS NOT NULL)"),
            largest=("max", "struct(label_load, label)"),
        ).filter("doc_id IS NOT NULL AND n_labels > 1")
        unresolved, metrics = write_scratch_with_metrics(
            multi_component_groups.selectExpr(
                *labelled.columns, "label != largest.label AS is_open"
            ),
            n="count(*)",
        )
        if not metrics["n"]:
            return component_edges
        return connected_components(
            component_edges.union(self._connect(build_covering_tiles(unresolved)))
        )

    def _connect(self, tiles: DataFrame) -> DataFrame:
        return self._search(tiles, _find_spanning_edges, EDGE_SCHEMA)

    def _search(self, tiles: DataFrame, search_fn: Callable, schema: str) -> DataFrame:
        return map_groups(
            tiles, ["group_id", "tile"], partial(search_fn, self._threshold), schema
        )


def _profiles(sizes: DataFrame, postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the documents that share enough shingles to match, with their `lists` and `groups`.

    Each group has a `leader` and `rest`, the suffix weight starting at that leader's first list.
    """
    longest_first = Window.partitionBy("doc_id").orderBy(
        F.desc("length"), F.desc("list_id")
    )
    with_suffix_weight = postings.join(sizes, "doc_id").withColumn(
        "rest", F.sum("weight").over(longest_first)
    )
    in_prefix_sql = (
        f"rest * {threshold.denominator} >= n_shingles * {threshold.numerator}"
    )
    profiles = with_suffix_weight.groupBy("doc_id", "n_shingles").agg(
        F.expr(
            f"collect_list(if({in_prefix_sql}, struct(leader, rest), NULL)) AS groups"
        ),
        F.expr("sort_array(collect_list(struct(list_id, weight))) AS lists"),
        F.expr("sum(weight) AS n_shared"),
    )
    last_per_leader_sql = (
        "filter(sorted, (item, n) -> NOT item.leader <=> get(sorted, n + 1).leader)"
    )
    distinct_groups = F.expr(
        let_sql("sorted", "sort_array(groups)", last_per_leader_sql)
    )
    return profiles.filter("size(groups) > 0").withColumn("groups", distinct_groups)


def _mark_duplicate_sets(profiles: DataFrame) -> DataFrame:
    """Add `original_id`. Sets are identical if the same posting lists cover all their shingles."""
    set_key_sql = "struct(lists[0].list_id, xxhash64(lists, if(n_shared = n_shingles, NULL, doc_id)))"
    keyed = write_scratch_table(profiles.selectExpr("*", f"{set_key_sql} AS identity"))
    with_original_id = with_group_totals(
        keyed, ["identity"], ["doc_id"], original_id=("min", "doc_id")
    )
    return write_scratch_table(with_original_id.drop("identity", "n_shared"))


def _index(tile: pa.Table, threshold: Fraction) -> SimilarityIndex:
    lists = tile["lists"].combine_chunks()
    list_ids, weights = (column.to_numpy() for column in lists.flatten().flatten())
    offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
    sizes = tile["n_shingles"].to_numpy()
    n_hosts = int(tile["is_host"].to_numpy().sum())
    return SimilarityIndex(
        sizes, Ragged(list_ids, offsets), weights, threshold, n_hosts
    )


def _find_spanning_edges(threshold: Fraction, tile: pa.Table) -> Columns:
    """Connect the labels in each of a tile's components to the component's minimum label.

    Uses breadth-first search, removing visited documents from the index.
    """
    tile = tile.sort_by(_HOSTS_FIRST)
    index = _index(tile, threshold)
    labels = tile["label"].to_pylist()
    unvisited = set(range(tile.num_rows))
    edges = {"node": [], "parent": []}
    while unvisited:
        component = [unvisited.pop()]
        index.remove(component[0])
        for doc_idx in component:
            for neighbour in index.search(doc_idx) if unvisited else ():
                index.remove(neighbour)
                unvisited.remove(neighbour)
                component.append(neighbour)
        min_label, *other_labels = sorted({labels[doc_idx] for doc_idx in component})
        edges["node"] += other_labels
        edges["parent"] += [min_label] * len(other_labels)
    return edges


def _find_all_edges(threshold: Fraction, tile: pa.Table) -> Columns:
    """Return the edges from each host document in a tile to its matches in its partner block."""
    tile = tile.sort_by(_HOSTS_FIRST)
    index = _index(tile, threshold)
    edges = {"left_id": [], "right_id": [], "similarity": []}
    doc_ids, sizes, blocks, partners = (
        tile[name].to_pylist() for name in ("doc_id", "n_shingles", "block", "partner")
    )
    for left in range(index.n_hosts):
        index.remove(left)
        for right, overlap in index.search(left).items():
            if blocks[right] == partners[left]:
                edges["left_id"].append(min(doc_ids[left], doc_ids[right]))
                edges["right_id"].append(max(doc_ids[left], doc_ids[right]))
                edges["similarity"].append(
                    overlap / (sizes[left] + sizes[right] - overlap)
                )
    return edges
