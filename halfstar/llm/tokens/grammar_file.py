"""A random-access file format for grammar-compressed token ids.

The token ids of all documents are concatenated and split into fixed-size shards, each with its own
grammar. Numbers outside the grammars are little-endian signed 64-bit integers. File layout:

    one grammar per shard
    byte offset of each grammar, plus the final end offset
    doc_id of each document, in ascending order
    token offset of each document, plus the final end offset
    number of shards, number of documents, tokens per shard, MAGIC
"""

import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import Ragged, lengths_to_offsets
from halfstar.llm.tokens.grammar import Grammar, compress
from halfstar.llm.tokens.vocabulary import TOKEN_ID_DTYPE

MAGIC = b"REPAIR01"
_TRAILER = struct.Struct("<qqq8s")
_INT64_DTYPE = np.dtype("<i8")


def write_grammar_file(
    sink: pa.NativeFile, batches: Iterable[tuple[np.ndarray, Ragged]], shard_tokens: int
) -> tuple[np.ndarray, int]:
    """Write batches of (document ids, token ids). Return all document ids and the token count."""
    doc_ids, lengths, shard_bytes = [], [], []
    buffer = np.empty(0, TOKEN_ID_DTYPE)
    for batch_doc_ids, tokens in batches:
        doc_ids.append(batch_doc_ids.copy())
        lengths.append(tokens.lengths)
        buffer = np.concatenate([buffer, tokens.values])
        while len(buffer) > shard_tokens:
            shard, buffer = np.split(buffer, [shard_tokens])
            shard_bytes.append(sink.write(compress(shard).to_bytes()))
    shard_bytes.append(sink.write(compress(buffer).to_bytes()))

    all_doc_ids = np.concatenate(doc_ids)
    token_offsets = lengths_to_offsets(np.concatenate(lengths))
    index = np.concatenate(
        [lengths_to_offsets(np.array(shard_bytes)), all_doc_ids, token_offsets]
    )
    sink.write(index.astype(_INT64_DTYPE).tobytes())
    sink.write(_TRAILER.pack(len(shard_bytes), len(all_doc_ids), shard_tokens, MAGIC))
    return all_doc_ids, int(token_offsets[-1])


class GrammarFile:
    """Grammar file reader. Document `doc_ids[i]` spans `token_offsets[i]` to the next offset."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        trailer_offset = source.size() - _TRAILER.size
        if trailer_offset < 0 or not (
            trailer := source.read_at(_TRAILER.size, trailer_offset)
        ).endswith(MAGIC):
            raise ValueError("Not a complete file of grammar-compressed tokens")
        n_shards, n_documents, self.shard_tokens, _ = _TRAILER.unpack(trailer)
        n_bytes = (n_shards + 2 * n_documents + 2) * _INT64_DTYPE.itemsize
        index = np.frombuffer(
            source.read_at(n_bytes, trailer_offset - n_bytes), _INT64_DTYPE
        )
        parts = np.split(index, [n_shards + 1, n_shards + 1 + n_documents])
        self._byte_offsets, self.doc_ids, self.token_offsets = parts

    def documents(self, start: int, stop: int) -> Ragged:
        """Read the token ids of the documents at indices `[start, stop)`."""
        offsets = self.token_offsets[start : stop + 1]
        return Ragged(
            self.tokens(int(offsets[0]), int(offsets[-1])), offsets - offsets[0]
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in `[start, stop)`, loading only the shards that contain them."""
        chunks = [np.empty(0, TOKEN_ID_DTYPE)]
        while start < stop:
            shard, offset = divmod(start, self.shard_tokens)
            byte_start, byte_stop = self._byte_offsets[shard : shard + 2].tolist()
            grammar = Grammar.from_bytes(
                self._source.read_at(byte_stop - byte_start, byte_start)
            )
            chunks.append(
                grammar.expand(offset, min(self.shard_tokens, offset + stop - start))
            )
            start += len(chunks[-1])
        return np.concatenate(chunks)
