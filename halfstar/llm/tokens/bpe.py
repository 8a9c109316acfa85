"""Encode documents to byte-level BPE token ids and decode them back, without a shuffle.

Ids are stored in a binary column as little-endian unsigned 32-bit integers. They match the output
of the `tokenizers` library, including encoding special token strings in the text as special tokens.
"""

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.llm.arrays import Ragged
from halfstar.llm.tables import select_texts
from halfstar.llm.tasks import Columns, map_batches
from halfstar.llm.tokens.encoder import Encoder
from halfstar.llm.tokens.trie import TrieBpe
from halfstar.llm.tokens.vocabulary import (
    TOKEN_ID_DTYPE,
    Vocabulary,
    broadcast_tokenizer,
)


def encode_documents(
    documents: DataFrame, tokenizer_path: str | None = None, with_decoded: bool = False
) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `ids` for each document. Null or empty text has no ids.

    `with_decoded` adds a `decoded` text column, for a round-trip check in the same pass.
    Duplicate rows and rows with a null id each get their own result. Long texts are not truncated,
    extra columns are ignored, and empty input returns no rows.
    """
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = _trie_encoder(definition.value).encode(batch["text"])
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": ids.lengths,
            "ids": ids.to_arrow(),
        }
        return (
            columns | {"decoded": _decode(ids, definition.value)}
            if with_decoded
            else columns
        )

    schema = (
        f"doc_id bigint, n_tokens bigint, ids binary{', decoded string' * with_decoded}"
    )
    return map_batches(select_texts(documents), encode_batch, schema)


def decode_documents(
    encoded_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Decode rows of `doc_id` and `ids` into `doc_id` and `text`.

    Null `ids` decode to empty text, unknown ids are skipped and invalid UTF-8 becomes U+FFFD.
    """
    definition = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        ids = Ragged.from_arrow(batch["ids"], TOKEN_ID_DTYPE)
        return {"doc_id": batch["doc_id"], "text": _decode(ids, definition.value)}

    ids_df = encoded_df.selectExpr("bigint(doc_id) AS doc_id", "ids")
    return map_batches(
        ids_df, decode_batch, "doc_id bigint, text string", sized_by="ids"
    )


def _decode(ids: Ragged, definition: str) -> list[str]:
    tokens = _token_bytes(definition)
    unknown_id = len(tokens.offsets) - 2
    texts = tokens.take(ids.values.clip(max=unknown_id)).joined(ids.offsets).to_arrow()
    return [text.decode(errors="replace") for text in texts.to_pylist()]


@lru_cache(maxsize=1)
def _trie_encoder(definition: str) -> Encoder:
    vocabulary = Vocabulary.parse(definition)
    return Encoder(TrieBpe(vocabulary).encode_words, vocabulary.special_ids)


@lru_cache(maxsize=1)
def _token_bytes(definition: str) -> Ragged:
    """Return the bytes of each token, with a trailing empty entry for unknown ids."""
    return Ragged.from_arrow(pa.array([*Vocabulary.parse(definition).tokens, b""]))
