"""Align two tokenizations of each document, to transfer labels or logits between tokenizers.

A is a byte-level BPE tokenizer and B is a SentencePiece model. Both encode the text with a prefix
space and treat special token strings as plain text. Tokens with overlapping byte spans are linked,
and the token boundaries shared by both tokenizers split a document into groups.
"""

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from halfstar.llm.arrays import Ragged, lengths_to_offsets
from halfstar.llm.tables import select_texts
from halfstar.llm.tasks import Columns, map_batches, map_partitions, slice_batches
from halfstar.llm.tokens.diagonals import (
    B_ENDS,
    align_end_offsets,
    group_offsets,
    linked_tokens,
)
from halfstar.llm.tokens.encoder import Encoder, library_encoder
from halfstar.llm.tokens.pieces import broadcast_piece_model, piece_bytes, piece_encoder
from halfstar.llm.tokens.vocabulary import (
    TOKEN_ID_DTYPE,
    Vocabulary,
    broadcast_tokenizer,
)

ALIGNMENT_SCHEMA = """doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint,
    groups_sha256 string, a_ids binary, b_ids binary, steps binary"""

# Delimiters that follow an id in serialized groups: within a side, after side A, and after side B.
_SEPARATORS = ",|;"


class Alignments(NamedTuple):
    """Both tokenizers' ids and the alignment steps (see `diagonals`) for a batch of documents."""

    a_ids: Ragged
    b_ids: Ragged
    steps: Ragged

    @classmethod
    def from_batch(cls, batch: pa.RecordBatch) -> "Alignments":
        """Create a view over a batch of `align_documents` output."""
        a_ids, b_ids = (
            Ragged.from_arrow(batch[name], TOKEN_ID_DTYPE)
            for name in ("a_ids", "b_ids")
        )
        return cls(a_ids, b_ids, Ragged.from_arrow(batch["steps"]))

    def linked_ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the A id and B id of every link, in step order."""
        a_indices, b_indices = linked_tokens(self.steps.values)
        return self.a_ids.values.take(a_indices), self.b_ids.values.take(b_indices)


class _AlignmentTokenizer(NamedTuple):
    encoder: Encoder
    token_bytes: Ragged


def align_documents(
    documents: DataFrame, a_path: str | None = None, b_path: str | None = None
) -> DataFrame:
    """Align each document's tokens without a shuffle, returning rows of `ALIGNMENT_SCHEMA`.

    `steps` has one byte per link. `groups_sha256` is the digest of the groups' ids, serialized as
    `a1,a2|b1;a3|b2,b3`. Text that is null or empty, or that does not round-trip byte for byte
    through both tokenizers, gets no tokens, zero counts and an empty digest.

    Duplicate rows and rows with a null id each get their own result. Long texts are not truncated,
    extra columns are ignored, and empty input returns no rows.
    """
    definition = broadcast_tokenizer(documents.sparkSession, a_path)
    model = broadcast_piece_model(documents.sparkSession, b_path)
    prefixed_df = select_texts(documents).selectExpr(
        "doc_id", "concat(' ', text) AS text"
    )
    return map_partitions(
        prefixed_df,
        lambda batches: _align_batches(definition.value, model.value, batches),
        ALIGNMENT_SCHEMA,
    )


def explode_aligned_groups(alignments: DataFrame) -> DataFrame:
    """Return one row per group: `doc_id`, a zero-based `group`, and arrays `a_ids` and `b_ids`."""

    def unpack_groups(batch: pa.RecordBatch) -> Columns:
        a_ids, b_ids, steps = Alignments.from_batch(batch)
        sides = zip(group_offsets(steps.values), (a_ids, b_ids), strict=True)
        id_lists = [
            pa.ListArray.from_arrays(offsets, ids.values.astype(np.int64))
            for offsets, ids in sides
        ]
        groups = pa.StructArray.from_arrays(id_lists, ["a_ids", "b_ids"])
        groups_by_doc = pa.ListArray.from_arrays(
            lengths_to_offsets(batch["n_groups"].to_numpy()), groups
        )
        return {"doc_id": batch["doc_id"], "groups": groups_by_doc}

    schema = "doc_id bigint, groups array<struct<a_ids: array<bigint>, b_ids: array<bigint>>>"
    nested_df = map_batches(alignments, unpack_groups, schema, sized_by="a_ids")
    exploded_df = nested_df.selectExpr("doc_id", "posexplode(groups) AS (group, ids)")
    return exploded_df.select("doc_id", "group", "ids.*")


@lru_cache(maxsize=1)
def _load_tokenizers(
    definition: str, model: bytes
) -> tuple[_AlignmentTokenizer, _AlignmentTokenizer]:
    a_bytes = Ragged.from_arrow(pa.array(Vocabulary.parse(definition).tokens))
    b_bytes = Ragged.from_arrow(pa.array(piece_bytes(model)))
    a_encoder = library_encoder(definition, with_specials=False)
    return _AlignmentTokenizer(a_encoder, a_bytes), _AlignmentTokenizer(
        piece_encoder(model), b_bytes
    )


def _align_batches(
    definition: str, model: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    tokenizers = _load_tokenizers(definition, model)
    n_ids = max(len(tokenizer.token_bytes.offsets) for tokenizer in tokenizers)
    for batch in slice_batches(batches, "text"):
        alignments = _align_texts(batch["text"], *tokenizers)
        n_a, n_b, n_links = (field.lengths for field in alignments)
        yield {
            "doc_id": batch["doc_id"],
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": n_a + n_b - n_links,
            "n_links": n_links,
            "groups_sha256": _compute_group_digests(alignments, n_ids),
            **{name: field.to_arrow() for name, field in alignments._asdict().items()},
        }
    # Spark reuses this Python worker, so clear the word caches to free memory for later stages.
    for tokenizer in tokenizers:
        tokenizer.encoder.forget()
    pa.default_memory_pool().release_unused()


def _align_texts(
    texts: pa.Array, a_tokenizer: _AlignmentTokenizer, b_tokenizer: _AlignmentTokenizer
) -> Alignments:
    texts = texts.cast(pa.large_binary())
    is_valid, encoded = pc.not_equal(texts, b" "), []
    for tokenizer in (a_tokenizer, b_tokenizer):
        encoded.append(ids := tokenizer.encoder.encode(texts))
        decoded = tokenizer.token_bytes.take(ids.values).joined(ids.offsets).to_arrow()
        is_valid = pc.and_(is_valid, pc.equal(decoded, texts))
    # `take` returns an empty sequence for a null index.
    valid_indices = pc.if_else(is_valid, np.arange(len(texts)), None)
    a_ids, b_ids = (ids.take(valid_indices) for ids in encoded)

    # Both tokenizations cover the same bytes, so the whole batch can be aligned as one text.
    steps = align_end_offsets(
        np.cumsum(a_tokenizer.token_bytes.lengths.take(a_ids.values)),
        np.cumsum(b_tokenizer.token_bytes.lengths.take(b_ids.values)),
    )
    a_step_offsets = np.append(0, np.flatnonzero(steps != B_ENDS) + 1)
    return Alignments(a_ids, b_ids, Ragged(steps, a_step_offsets[a_ids.offsets]))


def _compute_group_digests(alignments: Alignments, n_ids: int) -> list[str]:
    a_ids, b_ids, steps = alignments
    a_offsets, b_offsets = group_offsets(steps.values)
    sizes = np.column_stack([np.diff(a_offsets), np.diff(b_offsets)]).ravel()
    is_b = np.repeat(np.arange(len(sizes), dtype=np.uint8) & 1, sizes).view(bool)
    entries = np.empty(len(is_b), np.int32)
    entries[np.flatnonzero(~is_b)], entries[np.flatnonzero(is_b)] = (
        a_ids.values,
        b_ids.values,
    )
    entries[a_offsets[1:] + b_offsets[:-1] - 1] += n_ids
    entries[a_offsets[1:] + b_offsets[1:] - 1] += 2 * n_ids
    serialized, offsets = (
        _build_id_strings(n_ids).take(entries).joined(a_ids.offsets + b_ids.offsets)
    )
    return [
        hashlib.sha256(serialized[start : stop - 1]).hexdigest() if start < stop else ""
        for start, stop in pairwise(offsets.tolist())
    ]


@lru_cache(maxsize=1)
def _build_id_strings(n_ids: int) -> Ragged:
    """Build a lookup table of every id as a decimal string, once per trailing separator."""
    return Ragged.from_arrow(
        pa.array([f"{n}{sep}" for sep in _SEPARATORS for n in range(n_ids)])
    )
