"""Build an inverted index of a corpus's shingles, pruned to those shared between documents.

Most shingles occur in only one document and are dropped. Shingles that occur in exactly the same
documents, such as those of a copied passage, are merged into one weighted posting list. Shingles
are therefore shuffled once, as hashes, and the texts are never shuffled.
"""

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.arrays import (
    Ragged,
    mix64,
    lengths_to_offsets,
    positions_in_sequence,
    run_offsets,
)
from halfstar.llm.dedup.shingles import shingle_sets
from halfstar.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    map_partitions,
    slice_batches,
)
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import write_scratch_with_metrics

# One task sorts a bucket in memory. Several buckets per partition balance the load across tasks.
POSTINGS_PER_BUCKET = 2**20
MIN_BUCKETS_PER_PARTITION = 4
BATCHES_PER_MESSAGE = 4

# Documents are sampled to detect hot shingles that would skew a bucket. The sample affects only
# how postings are partitioned and the order lists are tried in; any sample gives the same result.
DOCUMENTS_PER_SAMPLE = 128
MAX_HOT_SHINGLES = 2**20

_HASH = np.dtype(np.uint64)
_LIST_SCHEMA = (
    "doc_id bigint, list_id bigint, length bigint, leader bigint, weight bigint"
)


class _HotShingles(NamedTuple):
    """Sorted shingles whose postings span all buckets, with estimated list lengths and leaders."""

    shingles: np.ndarray
    lengths: np.ndarray
    leaders: np.ndarray

    def find(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hot values in `shingles` and their rows in this table."""
        rows = np.searchsorted(self.shingles, shingles)
        matches = np.flatnonzero(rows < len(self.shingles))
        matches = matches[self.shingles[rows[matches]] == shingles[matches]]
        return matches, rows[matches]


def build_inverted_lists(
    texts: DataFrame, shingle_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's `doc_id` and `n_shingles`, and the postings of the shared lists.

    A posting assigns `doc_id` to the list `list_id`, which represents `weight` shingles. All
    postings in a list have the same `length` and `leader`, a representative document of the list.
    """
    measured, metrics = write_scratch_with_metrics(
        _compute_set_sizes(texts, shingle_size), n="coalesce(sum(n_shingles), 0)"
    )
    n_buckets = max(
        MIN_BUCKETS_PER_PARTITION * get_shuffle_partitions(texts.sparkSession),
        -(-metrics["n"] // POSTINGS_PER_BUCKET),
    )
    hot_shingles = _find_hot_shingles(measured, min_length=metrics["n"] / n_buckets / 4)
    hot_broadcast = texts.sparkSession.sparkContext.broadcast(hot_shingles)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in batched(slice_batches(batches, "text"), BATCHES_PER_MESSAGE):
            yield _partition_postings(
                chunk, shingle_size, hot_broadcast.value, n_buckets
            )

    packed_postings = map_partitions(
        texts, emit_postings, "bucket int, shingles binary, id_gaps binary"
    )
    partial_postings = map_groups(
        packed_postings,
        ["bucket"],
        lambda rows: _invert_postings(rows, hot_broadcast.value),
        _LIST_SCHEMA,
    )
    postings = partial_postings.groupBy("doc_id", "list_id", "length", "leader").agg(
        F.sum("weight").alias("weight")
    )
    return measured.select("doc_id", "n_shingles"), postings


def _compute_set_sizes(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Return each document's shingle count, plus the shingles themselves for sampled documents."""

    def count_and_sample(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(batch["text"], shingle_size)
        is_sampled = mix64(batch["doc_id"].to_numpy()) % DOCUMENTS_PER_SAMPLE == 0
        shingles = sets.values[np.repeat(is_sampled, sets.lengths)].view(np.int64)
        sample = pa.ListArray.from_arrays(
            lengths_to_offsets(sets.lengths * is_sampled), shingles
        )
        return {"doc_id": batch["doc_id"], "n_shingles": sets.lengths, "sample": sample}

    return map_batches(
        texts,
        count_and_sample,
        "doc_id bigint, n_shingles bigint, sample array<bigint>",
    )


def _find_hot_shingles(measured: DataFrame, min_length: float) -> _HotShingles:
    frequent_shingles = (
        measured.selectExpr("doc_id", "explode(sample) AS shingle")
        .groupBy("shingle")
        .agg((F.count("*") * DOCUMENTS_PER_SAMPLE).alias("length"), F.min("doc_id"))
        .filter(F.col("length") >= max(min_length, 4 * DOCUMENTS_PER_SAMPLE))
    )
    # Each hot shingle has a minimum share of the sample, so there are few; the limit enforces that.
    table = (
        frequent_shingles.orderBy(F.desc("length")).limit(MAX_HOT_SHINGLES).toArrow()
    )
    shingles, lengths, leaders = (column.to_numpy() for column in table.columns)
    order = np.argsort(shingles.view(_HASH))
    return _HotShingles(shingles.view(_HASH)[order], lengths[order], leaders[order])


def _partition_postings(
    batches: tuple[pa.RecordBatch, ...],
    shingle_size: int,
    hot_shingles: _HotShingles,
    n_buckets: int,
) -> Columns:
    """Pack postings into one row per bucket. Document ids are delta-encoded to compress well."""
    sets = [shingle_sets(batch["text"], shingle_size) for batch in batches]
    shingles = np.concatenate([batch_sets.values for batch_sets in sets])
    doc_ids = np.concatenate([batch["doc_id"].to_numpy() for batch in batches])
    doc_ids = np.repeat(
        doc_ids, np.concatenate([batch_sets.lengths for batch_sets in sets])
    )

    buckets = (shingles % n_buckets).astype(np.min_scalar_type(n_buckets))
    hot_indices, _ = hot_shingles.find(shingles)
    buckets[hot_indices] = mix64(doc_ids[hot_indices]) % n_buckets
    order = np.argsort(buckets, kind="stable")
    buckets, doc_ids = buckets[order], doc_ids[order]
    offsets = run_offsets(buckets)
    deltas = np.diff(doc_ids, prepend=0)
    deltas[offsets[:-1]] = doc_ids[offsets[:-1]]
    return {
        "bucket": buckets[offsets[:-1]],
        "shingles": Ragged(shingles[order], offsets).to_arrow(),
        "id_gaps": Ragged(deltas, offsets).to_arrow(),
    }


def _invert_postings(packed_postings: pa.Table, hot_shingles: _HotShingles) -> Columns:
    """Build the weighted posting lists for the shared shingles in one bucket."""
    shingles = Ragged.from_arrow(
        packed_postings["shingles"].combine_chunks(), _HASH
    ).values
    deltas = Ragged.from_arrow(
        packed_postings["id_gaps"].combine_chunks(), np.dtype(np.int64)
    )
    prefix_sums = lengths_to_offsets(deltas.values)
    order = np.argsort(shingles)
    shingles = shingles[order]
    doc_ids = (
        prefix_sums[1:] - np.repeat(prefix_sums[deltas.offsets[:-1]], deltas.lengths)
    )[order]

    offsets = run_offsets(shingles)
    is_shared = np.diff(offsets) > 1
    is_shared[hot_shingles.find(shingles[offsets[:-1]])[0]] = True
    posting_lists = Ragged(doc_ids, offsets).take(np.flatnonzero(is_shared))
    starts = posting_lists.offsets[:-1]
    lengths = posting_lists.lengths

    # A list's id is a hash of its members, so identical lists can be merged across buckets.
    list_ids = np.add.reduceat(mix64(posting_lists.values), starts)
    leaders = np.minimum.reduceat(posting_lists.values, starts)
    hot_indices, hot_rows = hot_shingles.find(shingles[offsets[:-1][is_shared]])
    list_ids[hot_indices], lengths[hot_indices], leaders[hot_indices] = (
        column[hot_rows] for column in hot_shingles
    )

    _, unique_indices, weights = np.unique(
        list_ids, return_index=True, return_counts=True
    )
    n_postings = posting_lists.lengths[unique_indices]
    list_indices = np.repeat(unique_indices, n_postings)
    return {
        "doc_id": posting_lists.values[
            starts[list_indices] + positions_in_sequence(n_postings)
        ],
        "list_id": list_ids.view(np.int64)[list_indices],
        "length": lengths[list_indices],
        "leader": leaders[list_indices],
        "weight": np.repeat(weights, n_postings),
    }
