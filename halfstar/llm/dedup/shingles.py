"""Compute word shingle sets for a batch of texts, as 64-bit hashes."""

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import (
    Ragged,
    hash_spans,
    mix64,
    lengths_to_offsets,
    sequence_indices,
    positions_in_sequence,
    translate,
)
from halfstar.llm.text import LOWER_CASE_TABLE, WHITE_SPACE

_IS_WORD_BYTE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))


def shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return the hashes of each text's distinct word n-grams, after ASCII lowercasing.

    A text with fewer than `shingle_size` words has one shingle containing all of them. A text with
    no words has none.
    """
    word_hashes = _word_hashes(Ragged.from_arrow(texts))
    n_words = word_hashes.lengths

    # Zero-pad each text so that shingles do not cross text boundaries.
    padded_offsets = lengths_to_offsets(n_words + shingle_size)
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[
        np.arange(len(word_hashes.values)) + shingle_size * sequence_indices(n_words)
    ] = word_hashes.values
    window_sums = np.zeros(padded_offsets[-1], np.uint64)
    for shift, multiplier in enumerate(mix64(np.arange(shingle_size)) | np.uint64(1)):
        window_sums += padded[shift : shift + len(window_sums)] * multiplier

    n_shingles = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    starts = np.repeat(padded_offsets[:-1], n_shingles) + positions_in_sequence(
        n_shingles
    )
    return Ragged(mix64(window_sums[starts]), lengths_to_offsets(n_shingles)).distinct()


def _word_hashes(texts: Ragged) -> Ragged:
    data = translate(texts.values, LOWER_CASE_TABLE)
    is_in_word = translate(data, _IS_WORD_BYTE).view(bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_in_word[1:] & is_in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_in_word & ~continues_word[:-1])
    stops = np.flatnonzero(is_in_word & ~continues_word[1:]) + 1
    return Ragged(
        hash_spans(data, starts, stops - starts), np.searchsorted(starts, texts.offsets)
    )
