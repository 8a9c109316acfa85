"""NumPy helpers for ragged arrays: variable-length sequences stored in one flat array."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class Ragged(NamedTuple):
    """Ragged array where sequence `i` is `values[offsets[i]:offsets[i + 1]]`; offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(
        cls, column: pa.Array, dtype: np.dtype = np.dtype(np.uint8)
    ) -> "Ragged":
        """View a string or binary column as sequences of `dtype`, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values.view(dtype), (offsets - offsets[0]) // dtype.itemsize)

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per sequence."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int64, copy=False)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray | pa.Array) -> "Ragged":
        """Return the sequences at `indices`, in that order."""
        return Ragged.from_arrow(self.to_arrow().take(indices), self.values.dtype)

    def joined(self, bounds: np.ndarray) -> "Ragged":
        """Concatenate the sequences between each pair of consecutive `bounds`."""
        return Ragged(self.values, self.offsets[bounds])

    def distinct(self) -> "Ragged":
        """Return the distinct values of each sequence in ascending order."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return Ragged(
            values[unique_indices], np.searchsorted(unique_indices, self.offsets)
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def sequence_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_sequence(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its sequence."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span of `data`. Spans must be non-empty."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    first_chunks = uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_chunks) + lengths.astype(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    n_chunks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_chunks)
    chunk_offsets = 8 * (positions_in_sequence(n_chunks) + 1)
    n_bytes = np.minimum(lengths[span_indices] - chunk_offsets, 8)
    chunks = (
        uint64_windows[starts[span_indices] + chunk_offsets] & _LOW_BYTE_MASKS[n_bytes]
    )
    np.add.at(hashes, span_indices, mix64(chunks ^ mix64(chunk_offsets)))
    return mix64(hashes)
