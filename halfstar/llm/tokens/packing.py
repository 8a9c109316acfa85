"""Pack documents into as few training sequences as possible, splitting only oversized documents.

Only the histogram of chunk lengths is collected to the driver. `patterns` builds a packing plan
from it, and each chunk is then assigned to a sequence by its rank among chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.literals import local_table
from halfstar.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    sequence_indices,
    positions_in_sequence,
)
from halfstar.llm.groups import with_group_ranks
from halfstar.llm.tables import deduplicate_by_id, select_texts
from halfstar.llm.tasks import Columns, map_batches
from halfstar.llm.tokens.encoder import library_encoder
from halfstar.llm.tokens.patterns import Pattern, plan_patterns
from halfstar.llm.tokens.vocabulary import (
    ID_COMPRESSION,
    TOKEN_ID_DTYPE,
    broadcast_tokenizer,
)
from halfstar.sources.scratch import write_scratch_table

MAX_TOKENS = 1024

_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_CHUNK_COLUMNS = ("doc_id", "piece", "length", "ids")
_SLOT_SCHEMA = "slot_size bigint, first_rank bigint, end_rank bigint, first_sequence bigint, copies int"


def chunk_documents(
    documents: DataFrame,
    end_id: int,
    max_tokens: int = MAX_TOKENS,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize documents, append `end_id`, and split them into chunks of at most `max_tokens`.

    Returns `doc_id`, `piece` (the chunk index), `start`, `length` and binary `ids`. Only the first
    chunk of a document can be partial. Null or empty text yields one chunk containing `end_id`.

    Rows with a null ID are dropped, and duplicate IDs keep the lexicographically greatest text.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    tokenizer_json = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        ids = library_encoder(tokenizer_json.value).encode(batch["text"], end_id)
        n_chunks = -(-ids.lengths // max_tokens)
        doc_index = sequence_indices(n_chunks)
        chunk_index = positions_in_sequence(n_chunks)
        stop = (
            ids.lengths[doc_index]
            - (n_chunks[doc_index] - 1 - chunk_index) * max_tokens
        )
        length = np.minimum(stop, max_tokens)
        return {
            "doc_id": batch["doc_id"].take(doc_index),
            "piece": chunk_index,
            "start": stop - length,
            "length": length,
            "ids": Ragged(ids.values, lengths_to_offsets(length)).to_arrow(),
        }

    return map_batches(
        deduplicate_by_id(select_texts(documents)), chunk_batch, _CHUNK_SCHEMA
    )


def assign_chunk_positions(
    chunks: DataFrame, max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within it, zero-based and without gaps.

    Requires `doc_id`, `piece` and `length`; other columns are preserved. Ties on length are broken
    by `doc_id` and `piece`. Raises ValueError unless every length is between 1 and `max_tokens`.
    """
    staged = write_scratch_table(
        chunks.selectExpr("struct(*) AS row", "bigint(length) AS size")
    )
    assigned, _ = _assign_sequence_ids(staged, ["row.doc_id", "row.piece"], max_tokens)
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    offset = F.sum("size").over(sequence_window) - F.col("size")
    row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", offset)
    )
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(positioned_chunks: DataFrame) -> DataFrame:
    """Concatenate positioned chunks into sequences with `sequence_id`, `n_tokens` and binary `ids`.

    The `doc_ids`, `pieces` and `lengths` arrays describe each sequence's chunks in offset order.
    """
    return _concat_chunks(_group_by_sequence(positioned_chunks, "offset"))


def build_sequences(chunks: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Pack `chunk_documents` output directly into sequences with the `assemble_sequences` schema.

    Planning uses only chunk lengths. A full chunk is already a complete sequence, so only the
    token IDs of partial chunks are shuffled. Sequence IDs are unique but not consecutive.
    """
    indexed = chunks.selectExpr(
        *_CHUNK_COLUMNS, "length AS size", "monotonically_increasing_id() serial"
    )
    staged = write_scratch_table(indexed, compression=ID_COMPRESSION)
    is_full = F.col("size").eqNullSafe(max_tokens)
    assigned, n_planned = _assign_sequence_ids(
        staged.filter(~is_full), ["doc_id", "piece"], max_tokens
    )
    full_chunks = staged.filter(is_full).select(
        (F.col("serial") + n_planned).alias("sequence_id"),
        F.array(F.struct(*_CHUNK_COLUMNS)).alias("parts"),
    )
    return _concat_chunks(_group_by_sequence(assigned, "-size")).union(
        _concat_chunks(full_chunks)
    )


def split_sequences(sequences: DataFrame) -> DataFrame:
    """Explode sequences into chunks with `doc_id`, `piece`, `ids`, `sequence_id` and `offset`."""
    ends = "aggregate(lengths, array(0L), (at, n) -> array_append(at, element_at(at, -1) + n))"
    exploded = sequences.selectExpr(
        "*", f"slice({ends}, 1, size(lengths)) AS offsets"
    ).selectExpr(
        "sequence_id", "ids", "inline(arrays_zip(doc_ids, pieces, lengths, offsets))"
    )
    ids_expr = f"substring(ids, {TOKEN_ID_DTYPE.itemsize} * offsets + 1, {TOKEN_ID_DTYPE.itemsize} * lengths) AS ids"
    chunks = exploded.withColumnsRenamed({"doc_ids": "doc_id", "pieces": "piece"})
    return chunks.selectExpr(
        "doc_id", "piece", ids_expr, "sequence_id", "offsets AS offset"
    )


def _assign_sequence_ids(
    chunks: DataFrame, key_columns: list[str], max_tokens: int
) -> tuple[DataFrame, int]:
    """Add `sequence_id` to materialized chunks by `size`; return them and the sequence count."""
    size_or_zero = F.expr(f"if(size BETWEEN 1 AND {max_tokens}, size, 0)")
    histogram = np.zeros(max_tokens + 1, np.int64)
    for size, n_chunks in chunks.groupBy(size_or_zero).count().collect():
        histogram[size] = n_chunks
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {max_tokens}")
    plan = plan_patterns(histogram)
    slots = local_table(chunks.sparkSession, _slots(plan), _SLOT_SCHEMA)

    ranked = with_group_ranks(chunks, "size", key_columns)
    join_cond = F.expr("size = slot_size AND rank >= first_rank AND rank < end_rank")
    sequence_id = F.expr("first_sequence + (rank - first_rank) div copies")
    assigned = ranked.join(F.broadcast(slots), join_cond).withColumn(
        "sequence_id", sequence_id
    )
    return assigned, sum(pattern.repeats for pattern in plan)


def _group_by_sequence(chunks: DataFrame, sort_expr: str) -> DataFrame:
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct(F.expr(sort_expr), *_CHUNK_COLUMNS))
    )
    return chunks.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))


def _concat_chunks(grouped: DataFrame) -> DataFrame:
    return grouped.selectExpr(
        "sequence_id",
        "aggregate(parts.length, 0L, (total, n) -> total + n) AS n_tokens",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.piece AS pieces",
        "parts.length AS lengths",
    )


def _slots(patterns: list[Pattern]) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield one row per pattern and chunk size, mapping a range of chunk ranks to sequences."""
    next_rank, first_sequence = Counter(), 0
    for copies, repeats in patterns:
        for size, n in copies.items():
            yield size, next_rank[size], next_rank[
                size
            ] + n * repeats, first_sequence, n
            next_rank[size] += n * repeats
        first_sequence += repeats
