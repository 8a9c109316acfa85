"""Build a sequence packing plan from a histogram of chunk lengths (Krell et al., 2021).

Plan size and planning cost depend on the sequence capacity, not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

# Gradients and pivots this small relative to their initial values are treated as zero.
TOLERANCE = 1e-7

# The solver scores all patterns periodically and only the top candidates in between.
SHORTLIST_FRACTION = 0.05
STEPS_PER_SHORTLIST = 16
TERMS_PER_BLOCK = 64

ROUNDING_SHARES = 5

# Pattern count and matrix size both grow quadratically with the number of lengths in a fit.
LENGTHS_PER_FIT = 1024


class Pattern(NamedTuple):
    """A layout shared by `repeats` sequences, each with `copies[length]` chunks of each length."""

    copies: Counter
    repeats: int


def plan_patterns(histogram: np.ndarray) -> list[Pattern]:
    """Return packing patterns with exactly one position for each chunk.

    `histogram[n]` counts the chunks of length `n`, from zero up to the sequence capacity. Repeat
    counts for patterns that exactly fill a sequence are fitted to the histogram and rounded. The
    remaining chunks are packed with best-fit decreasing.
    """
    capacity = len(histogram) - 1
    fits = [
        _fit_length_group(lengths, histogram)
        for lengths in _partition_lengths(histogram)
    ]
    candidates, fitted_repeats = map(np.concatenate, zip(*fits, strict=True))
    # Each chunk over half the capacity needs a separate sequence. Patterns without such a chunk may
    # consume the chunks that would nearly fill those sequences, so also try them with fewer repeats.
    has_long_chunk = 2 * candidates[:, 0] > capacity
    rounded_repeats = (
        round_fn(np.where(has_long_chunk, fitted_repeats, scale * fitted_repeats))
        for scale in np.linspace(1, 0, ROUNDING_SHARES)
        for round_fn in (np.rint, np.floor)
    )
    plans = (
        _complete_packing_plan(candidates, repeats, histogram)
        for repeats in rounded_repeats
    )
    return min(plans, key=lambda plan: sum(pattern.repeats for pattern in plan))


def _partition_lengths(histogram: np.ndarray) -> list[np.ndarray]:
    """Partition the observed lengths into groups small enough for a single fit.

    Pairs of lengths that sum to the capacity share a group. Assignment is otherwise random, so each
    group approximates the overall distribution and has many triples that fill a sequence.
    """
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram[:-1])
    n_groups = max(1, -(-len(lengths) // LENGTHS_PER_FIT))
    pairs, pair_indices = np.unique(
        np.minimum(lengths, capacity - lengths), return_inverse=True
    )
    group_ids = (
        np.random.default_rng(0).permutation(len(pairs))[pair_indices] % n_groups
    )
    return [lengths[group_ids == group_id] for group_id in range(n_groups)]


def _fit_length_group(
    lengths: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one group of lengths and return the selected patterns with their repeat counts."""
    patterns = full_patterns(len(histogram) - 1, lengths)
    repeats = fit_repeats(patterns, histogram)
    return patterns[repeats > 0], repeats[repeats > 0]


def _complete_packing_plan(
    candidates: np.ndarray, targets: np.ndarray, histogram: np.ndarray
) -> list[Pattern]:
    """Repeat each candidate up to its target count while chunks remain, then pack the remainder."""
    remaining, patterns = histogram.copy(), []
    for index in sorted(np.flatnonzero(targets), key=lambda i: -targets[i]):
        copies = Counter(length for length in candidates[index].tolist() if length)
        if repeats := int(
            min(targets[index], *(remaining[size] // n for size, n in copies.items()))
        ):
            patterns.append(Pattern(copies, repeats))
            for length, n in copies.items():
                remaining[length] -= n * repeats
    return patterns + best_fit_decreasing(remaining)


def full_patterns(capacity: int, lengths: np.ndarray | None = None) -> np.ndarray:
    """Enumerate all combinations of two or three chunk lengths that sum to `capacity`.

    Zero marks an absent chunk. If given, `lengths` lists the allowed lengths in ascending order.
    """
    lengths = np.arange(capacity) if lengths is None else np.append(0, lengths)
    shortest, middle = (lengths[indices] for indices in np.triu_indices(len(lengths)))
    longest = capacity - shortest - middle
    is_valid = (longest >= middle) & (middle > 0) & np.isin(longest, lengths)
    return np.column_stack([longest, middle, shortest])[is_valid]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit repeat counts for `patterns` to the histogram by non-negative least squares (NNLS).

    Each squared error is weighted by its chunk length, since long chunks are harder to pack
    afterwards. The Lawson-Hanson active-set method selects at most one pattern per length, which
    keeps the rounding loss small.
    """
    lengths = np.unique(np.append(patterns, 0))
    length_indices = np.searchsorted(lengths, patterns)
    solver = _ActiveSet(
        length_indices, histogram[lengths], weights=lengths / len(histogram)
    )
    columns = np.ascontiguousarray(length_indices.T)
    threshold = TOLERANCE * solver.gains(columns).max(initial=0)
    for _ in lengths:
        gains = solver.gains(columns)
        if gains.max(initial=0) <= threshold:
            break
        shortlist = np.flatnonzero(gains >= np.quantile(gains, 1 - SHORTLIST_FRACTION))
        shortlist_columns = columns[:, shortlist]
        for _ in range(STEPS_PER_SHORTLIST):
            gains = solver.gains(shortlist_columns)
            if gains.max() <= threshold or not solver.add(
                shortlist[gains.argmax()], gains.max()
            ):
                break
    repeats = np.zeros(len(patterns))
    repeats[solver.members[solver.is_used]] = solver.repeats[solver.is_used]
    return repeats


class _ActiveSet:
    """Least-squares repeat counts for the active patterns, stored in one slot per pattern.

    Adding or removing a pattern is a rank-one update to the inverse Gram matrix. Updates are
    buffered and applied in blocks, which is much faster than applying them individually.
    """

    def __init__(
        self, patterns: np.ndarray, histogram: np.ndarray, weights: np.ndarray
    ):
        n_slots = len(histogram)
        self.members = np.zeros(n_slots, int)
        self.repeats = np.zeros(n_slots)
        self.is_used = np.zeros(n_slots, bool)
        self._patterns = patterns
        self._histogram = histogram
        self._weights = weights
        self._lengths = np.zeros((n_slots, patterns.shape[1]), int)
        self._inverse = np.zeros((n_slots, n_slots))
        self._terms = np.zeros((TERMS_PER_BLOCK, n_slots))
        self._scales = []

    def gains(self, columns: np.ndarray) -> np.ndarray:
        """Return the negative error gradient for each pattern's repeats, one pattern per column."""
        repeats = self.repeats.repeat(self._lengths.shape[1])
        fitted_counts = np.bincount(
            self._lengths.ravel(), repeats, len(self._histogram)
        )
        return (
            (self._weights * (self._histogram - fitted_counts))
            .take(columns)
            .sum(axis=0)
        )

    def add(self, pattern_id: int, gain: float) -> bool:
        """Add a pattern and refit, or return False if it is linearly dependent on active ones."""
        pattern = self._patterns[pattern_id]
        column = self._weights * np.bincount(pattern, minlength=len(self._weights))
        inner_products = column[self._lengths].sum(axis=1) * self.is_used
        nonzero_slots = np.flatnonzero(inner_products)
        direction = -inner_products[nonzero_slots] @ self._inverse_rows(nonzero_slots)
        pivot = column[pattern].sum() + inner_products @ direction
        if pivot <= TOLERANCE:
            return False
        slot = self.is_used.argmin()
        self.members[slot], self._lengths[slot], self.is_used[slot] = (
            pattern_id,
            pattern,
            True,
        )
        direction[slot] = 1
        self._update_inverse(direction, 1 / pivot)
        self._move_to(self.repeats + direction * gain / pivot)
        return True

    def _move_to(self, optimum: np.ndarray) -> None:
        """Step towards the optimum, removing each pattern whose repeat count reaches zero."""
        while len(infeasible := np.flatnonzero(self.is_used & (optimum < 0))):
            step_sizes = self.repeats[infeasible] / (
                self.repeats[infeasible] - optimum[infeasible]
            )
            slot = infeasible[step_sizes.argmin()]
            self.repeats = np.maximum(
                self.repeats + step_sizes.min() * (optimum - self.repeats), 0
            )
            (row,) = self._inverse_rows([slot])
            optimum = optimum - row * optimum[slot] / row[slot]
            self._update_inverse(row, -1 / row[slot])
            self.is_used[slot] = False
        self.repeats = optimum * self.is_used

    def _inverse_rows(self, slots: np.ndarray | list[int]) -> np.ndarray:
        terms = self._terms[: len(self._scales)]
        return (
            self._inverse[slots] + (terms[:, slots].T * self._scales) @ terms
        ) * self.is_used

    def _update_inverse(self, vector: np.ndarray, scale: float) -> None:
        self._terms[len(self._scales)] = vector
        self._scales.append(scale)
        if len(self._scales) == TERMS_PER_BLOCK:
            self._inverse += (self._terms.T * self._scales) @ self._terms
            self._scales.clear()


def best_fit_decreasing(histogram: np.ndarray) -> list[Pattern]:
    """Pack chunks longest first into the tightest-fitting bin, batching identical sequences."""
    capacity = len(histogram) - 1
    bins = [(capacity, Pattern(Counter(), int(histogram.sum())))]
    for length in range(capacity, 0, -1):
        n_remaining = int(histogram[length])
        while n_remaining:
            space, (copies, repeats) = bins.pop(
                bisect_left(bins, length, key=_remaining_capacity)
            )
            n_per_bin = min(space // length, n_remaining)
            n_filled = min(repeats, n_remaining // n_per_bin)
            extended = Pattern(copies + Counter({length: n_per_bin}), n_filled)
            insort(
                bins, (space - n_per_bin * length, extended), key=_remaining_capacity
            )
            if n_filled < repeats:
                insort(
                    bins,
                    (space, Pattern(copies, repeats - n_filled)),
                    key=_remaining_capacity,
                )
            n_remaining -= n_per_bin * n_filled
    return [pattern for _, pattern in bins if pattern.copies]


def _remaining_capacity(entry: tuple[int, Pattern]) -> int:
    return entry[0]
