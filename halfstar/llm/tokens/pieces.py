"""Tokenize text batches with a SentencePiece BPE model, encoding each distinct word only once.

SentencePiece applies merges across the whole text, which is slow. Two bytes that are never adjacent
in any piece cannot be merged, so splitting the text between them leaves the token IDs unchanged.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from halfstar.llm.arrays import Ragged
from halfstar.llm.tokens.encoder import Encoder
from halfstar.llm.tokens.vocabulary import resolve_tokenizer_path

DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


def broadcast_piece_model(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast a SentencePiece model. Its normalizer must prepend a space and do nothing else."""
    model = resolve_tokenizer_path(path, DEFAULT_PIECE_MODEL).read_bytes()
    probe = "\N{FULLWIDTH LATIN CAPITAL LETTER A}  B\n "
    normalized = SentencePieceProcessor(model_proto=model).normalize(probe)
    if normalized.replace(SPACE_MARK, " ") != f" {probe}":
        raise ValueError(
            f"{path} does not keep texts as they are, behind one added space"
        )
    return spark.sparkContext.broadcast(model)


def piece_bytes(model: bytes) -> list[bytes]:
    """Return the bytes for each token ID. Control and unknown IDs map to empty bytes."""
    processor = SentencePieceProcessor(model_proto=model)

    def decode_piece(piece_id: int) -> bytes:
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            return bytes([int(piece.strip("<>"), 16)])
        is_text = not (processor.is_control(piece_id) or processor.is_unknown(piece_id))
        return piece.replace(SPACE_MARK, " ").encode() if is_text else b""

    return list(map(decode_piece, range(processor.get_piece_size())))


@lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> Encoder:
    """Return an encoder, cached per process. Texts must already have the model's prefix space."""
    processor = SentencePieceProcessor(model_proto=model)
    can_merge = np.zeros((256, 256), bool)
    for piece in piece_bytes(model):
        for variant in (piece, piece.replace(b" ", SPACE_MARK.encode())):
            for left, right in pairwise(variant):
                can_merge[left, right] = True
    # Text may contain a literal space marker next to a space. Never split inside a UTF-8 character.
    can_merge[ord(" "), SPACE_MARK.encode()[0]] = can_merge[
        SPACE_MARK.encode()[-1], ord(" ")
    ] = True
    can_merge[:, 0x80:0xC0] = True

    # A non-merging sentinel character stops the model's prefix space from merging with the word.
    sentinel = bytes([can_merge[:0x80, :0x80].any(axis=1).argmin()])
    n_sentinel_ids = len(processor.encode(sentinel))

    def encode_words(words: list[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        encoded = processor.encode([sentinel + word for word in words], num_threads=1)
        return zip(words, (ids[n_sentinel_ids:] for ids in encoded), strict=True)

    return Encoder(encode_words, {}, partial(_split, ~can_merge.ravel()))


def _split(is_gap: np.ndarray, texts: Ragged) -> tuple[Ragged, np.ndarray]:
    data = texts.values
    is_split = np.ones(len(data) + 1, bool)
    is_split[1:-1] = is_gap.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    is_split[texts.offsets] = True
    word_offsets = np.flatnonzero(is_split)
    return Ragged(data, word_offsets), np.searchsorted(word_offsets, texts.offsets)
