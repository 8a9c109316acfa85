"""Extract hashed features from full texts for linear models."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import (
    Ragged,
    hash_spans,
    mix64,
    lengths_to_offsets,
    sequence_indices,
    positions_in_sequence,
    run_offsets,
    translate,
)
from halfstar.llm.text import LOWER_CASE_TABLE, WHITE_SPACE

_WHITE, _PUNCTUATION, _LOWER, _UPPER, _DIGIT = range(5)
_MAX_SHAPE_LENGTH = 12


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    if byte >= 0x80 or character.islower():
        return _LOWER
    if character in WHITE_SPACE:
        return _WHITE
    return (
        _UPPER
        if character.isupper()
        else _DIGIT if character.isdigit() else _PUNCTUATION
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


class Features(NamedTuple):
    """A CSR sparse matrix with one row per text, stored as indices (`columns`) and `values`."""

    columns: Ragged
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`. Assumes no row is empty."""
        terms = weights.take(self.columns.values) * self.values
        return np.add.reduceat(terms, self.columns.offsets[:-1], dtype=np.float64)

    def transposed_dot(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        """Multiply the transposed matrix by `row_weights`."""
        terms = np.repeat(row_weights, self.columns.lengths) * self.values
        return np.bincount(self.columns.values, terms, n_features)


def hashed_features(texts: pa.Array, n_features: int) -> Features:
    """Hash each text's tokens, token shapes and length buckets into `n_features` columns.

    Tokens are lowercased alphanumeric runs and punctuation runs. A shape encodes a token's length,
    the classes of its first and last characters, and whether it repeats the previous token. Both
    use the square root of their relative frequency, which normalizes for text length. Length
    buckets are cumulative, so a text longer than any seen in training is treated like the longest.
    """
    data, offsets = Ragged.from_arrow(texts)
    byte_classes = translate(data, _BYTE_CLASSES)
    coarse_classes = np.minimum(byte_classes, _LOWER)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = coarse_classes[1:] != coarse_classes[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & (byte_classes != _WHITE))
    ends = np.flatnonzero(is_boundary[1:] & (byte_classes != _WHITE))

    token_hashes = hash_spans(
        translate(data, LOWER_CASE_TABLE), starts, ends + 1 - starts
    )
    shapes = (
        np.minimum(ends - starts, _MAX_SHAPE_LENGTH) * 8 + byte_classes[starts]
    ) * 8 + byte_classes[ends]
    shapes *= 2
    n_tokens = np.diff(np.searchsorted(starts, offsets))
    rows = sequence_indices(n_tokens)
    shapes[1:] += (token_hashes[1:] == token_hashes[:-1]) & (rows[1:] == rows[:-1])

    hashes = np.stack([token_hashes, mix64(shapes)]) % np.uint64(n_features)
    flat_indices = np.sort(rows * n_features + hashes.view(np.int64), axis=None)
    runs = run_offsets(flat_indices)
    rows, columns = np.divmod(flat_indices[runs[:-1]], n_features)
    values = np.sqrt(np.diff(runs) / n_tokens[rows])

    n_length_buckets = np.log2(n_tokens + 1).astype(np.int64) + 1
    length_columns = mix64(-1 - positions_in_sequence(n_length_buckets)) % np.uint64(
        n_features
    )
    row_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    columns = np.insert(
        columns.astype(np.int32),
        row_offsets[:-1].repeat(n_length_buckets),
        length_columns,
    )
    values = np.insert(
        values.astype(np.float32), row_offsets[:-1].repeat(n_length_buckets), 1
    )
    return Features(
        Ragged(columns, row_offsets + lengths_to_offsets(n_length_buckets)), values
    )
