"""Count linked token id pairs across a corpus, and score how typical each document's links are.

There are far more links than distinct id pairs, so pairs are pre-aggregated in each task before the
shuffle, and the counts of the most common pairs are broadcast. Only links of the remaining pairs
are exploded into rows, and since those pairs are rare, the join that scores them has no hot keys.
"""

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.arrays import Ragged, lengths_to_offsets
from halfstar.llm.tasks import Columns, map_partitions, slice_batches
from halfstar.llm.tokens.alignment import Alignments

MAX_BROADCAST_PAIRS = 2**20
BATCHES_PER_COUNT = 16

_SUMMARY_COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
_PAIR_SQL = "shiftleft(a_id, 32) + b_id AS pair"


class _CommonPairs(NamedTuple):
    pairs: np.ndarray
    n_documents: np.ndarray
    is_best: np.ndarray


def count_linked_ids(alignments: DataFrame) -> DataFrame:
    """Compute the document frequency (`n_documents`) of each linked (`a_id`, `b_id`) pair.

    `is_best` flags the pairs with the highest document frequency for their `a_id`, including ties.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        distinct_pairs_per_doc = (
            _pack_id_pairs(batch).distinct().values
            for batch in slice_batches(batches, "a_ids")
        )
        for chunks in batched(distinct_pairs_per_doc, BATCHES_PER_COUNT):
            pairs, counts = np.unique(np.concatenate(chunks), return_counts=True)
            yield {"a_id": pairs >> 32, "b_id": pairs & 0xFFFFFFFF, "n": counts}

    input_df = alignments.select(*Alignments._fields)
    partial_counts = map_partitions(
        input_df, count_pairs, "a_id bigint, b_id bigint, n bigint"
    )
    total_counts = partial_counts.groupBy("a_id", "b_id").agg(
        F.sum("n").alias("n_documents")
    )
    # Window partitions are bounded: each A id has at most one row per B id.
    max_count = F.max("n_documents").over(Window.partitionBy("a_id"))
    return total_counts.withColumn("is_best", F.col("n_documents") == max_count)


def score_alignments(
    alignments: DataFrame,
    counts: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Return each document's counts and digest, plus `n_best` and `count_sum` over its links.

    `n_best` counts the links whose pair is flagged `is_best` in the materialized `counts` table,
    and `count_sum` sums `n_documents` over all links. Pairs missing from `counts` add to neither.
    """
    min_count = _min_broadcast_count(counts, max_broadcast_pairs)
    counts = counts.selectExpr(_PAIR_SQL, "n_documents", "int(is_best) AS is_best")
    common_table = counts.where(f"n_documents >= {min_count}").toArrow()
    common_pairs = _CommonPairs(*(column.to_numpy() for column in common_table.columns))
    broadcast_pairs = alignments.sparkSession.sparkContext.broadcast(common_pairs)

    numeric_fields = ", ".join(
        f"{name} bigint" for name in (*_SUMMARY_COLUMNS[:-1], "n_best", "count_sum")
    )
    scored_df = map_partitions(
        alignments.select(*_SUMMARY_COLUMNS, *Alignments._fields),
        lambda batches: _score_common_pairs(broadcast_pairs.value, batches),
        f"{numeric_fields}, groups_sha256 string, rare array<bigint>",
    )
    if min_count == 1:
        return scored_df.drop("rare")
    rare_scores_df = (
        scored_df.selectExpr("doc_id", "explode(rare) AS pair")
        .groupBy("doc_id", "pair")
        .count()
        .join(counts.where(f"n_documents < {min_count}"), "pair")
        .groupBy("doc_id")
        .agg(
            F.expr("sum(count * is_best) AS best"),
            F.expr("sum(count * n_documents) AS total"),
        )
    )
    return (
        scored_df.drop("rare")
        .join(rare_scores_df, "doc_id", "left")
        .withColumn("n_best", F.expr("n_best + nvl(best, 0)"))
        .withColumn("count_sum", F.expr("count_sum + nvl(total, 0)"))
        .drop("best", "total")
    )


def _min_broadcast_count(counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest power-of-two count threshold that at most `max_pairs` pairs meet."""
    bit_length_counts = (
        counts.groupBy(F.expr("length(bin(n_documents))")).count().collect()
    )
    n_pairs = 0
    for n_bits, count in sorted(bit_length_counts, reverse=True):
        n_pairs += count
        if n_pairs > max_pairs:
            return 2**n_bits
    return 1


def _pack_id_pairs(batch: pa.RecordBatch) -> Ragged:
    """Return each document's links, with both token ids packed into one 64-bit integer."""
    alignments = Alignments.from_batch(batch)
    a_ids, b_ids = alignments.linked_ids()
    return Ragged(a_ids.astype(np.int64) << 32 | b_ids, alignments.steps.offsets)


def _score_common_pairs(
    common_pairs: _CommonPairs, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    index = pd.Index(common_pairs.pairs)
    # `get_indexer` returns -1 for a missing pair, which selects the appended zero.
    values = {
        "n_best": np.append(common_pairs.is_best, 0),
        "count_sum": np.append(common_pairs.n_documents, 0),
    }
    for batch in slice_batches(batches, "a_ids"):
        pairs, offsets = _pack_id_pairs(batch)
        positions = index.get_indexer(pairs)
        rare_indices = np.flatnonzero(positions < 0)
        yield {
            **{name: batch[name] for name in _SUMMARY_COLUMNS},
            **{
                name: np.diff(lengths_to_offsets(values[name].take(positions))[offsets])
                for name in values
            },
            "rare": pa.ListArray.from_arrays(
                np.searchsorted(rare_indices, offsets), pairs[rare_indices]
            ),
        }
