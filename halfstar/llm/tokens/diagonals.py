"""Align two tokenizations of the same bytes by skipping along diagonals.

An alignment is a path with one step per overlapping pair of A and B tokens. Each step records
which token ends first, or that both end at the same offset, which closes a group.

Where the tokenizers agree, the path follows a diagonal: `a_ends[i] == b_ends[i + shift]`. These
runs are skipped by comparing windows of doubling width, and nothing is recorded for them. The
mismatched group that ends a run is resolved token by token, which determines the next shift.

The bytes are split into lanes at shared token boundaries, and all lanes advance in lockstep.
"""

from typing import NamedTuple

import numpy as np

A_ENDS, B_ENDS, BOTH_END = 1, 2, 3

TOKENS_PER_LANE = 64


class _Lanes(NamedTuple):
    """Per-lane state: the next A token index, the exclusive stop index and the current shift."""

    place: np.ndarray
    stop: np.ndarray
    shift: np.ndarray

    def unfinished(self) -> "_Lanes":
        """Return the lanes that still have tokens to process."""
        active = np.flatnonzero(self.place < self.stop)
        return _Lanes(*(field[active] for field in self))


def align_end_offsets(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Compute alignment steps from ascending token end offsets. The final offsets must be equal."""
    # Mismatched steps are indexed by the sum of their token indices, which grows along the path.
    mismatch_steps = np.zeros(len(a_ends) + len(b_ends), np.uint8)
    lanes = _split_into_lanes(a_ends, b_ends).unfinished()
    while len(lanes.place):
        _skip_matching_runs(a_ends, b_ends, lanes)
        lanes = lanes.unfinished()
        _resolve_groups(a_ends, b_ends, lanes, mismatch_steps)
        lanes = lanes.unfinished()
    mismatch_indices = np.flatnonzero(mismatch_steps)
    steps = np.full(
        (len(mismatch_steps) + len(mismatch_indices)) // 2, BOTH_END, np.uint8
    )
    steps[(mismatch_indices + np.arange(len(mismatch_indices))) // 2] = mismatch_steps[
        mismatch_indices
    ]
    return steps


def linked_tokens(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the A token index and B token index of each step."""
    a_advances = steps != B_ENDS
    b_advances = steps != A_ENDS
    return np.cumsum(a_advances) - a_advances, np.cumsum(b_advances) - b_advances


def group_offsets(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's start offset and the final end offset, for the A and the B tokens."""
    last_indices = (
        np.flatnonzero(steps[steps != other] == BOTH_END) for other in (B_ENDS, A_ENDS)
    )
    return tuple(np.append(0, indices + 1) for indices in last_indices)


def _split_into_lanes(a_ends: np.ndarray, b_ends: np.ndarray) -> _Lanes:
    a_indices = np.arange(TOKENS_PER_LANE - 1, len(a_ends), TOKENS_PER_LANE)
    b_indices = np.searchsorted(b_ends, a_ends[a_indices])
    is_shared = b_ends[b_indices] == a_ends[a_indices]
    starts = a_indices[is_shared] + 1
    shifts = (b_indices - a_indices)[is_shared]
    return _Lanes(
        np.append(0, starts), np.append(starts, len(a_ends)), np.append(0, shifts)
    )


def _skip_matching_runs(a_ends: np.ndarray, b_ends: np.ndarray, lanes: _Lanes) -> None:
    """Advance each lane past the tokens that match one-to-one.

    Whole windows are compared, since two consecutive mismatched groups can restore the shift.
    """
    active, width = np.arange(len(lanes.place)), 1
    while len(active):
        position = lanes.place[active]
        stop = lanes.stop[active]
        a_window = position + np.arange(width)[:, None]
        b_window = a_window + lanes.shift[active]
        is_match = a_ends.take(a_window, mode="clip") == b_ends.take(
            b_window, mode="clip"
        )
        run_length = np.logical_and.accumulate(is_match).sum(axis=0)
        lanes.place[active] = np.minimum(position + run_length, stop)
        active = active[(run_length == width) & (position + run_length < stop)]
        width = 2 * width


def _resolve_groups(
    a_ends: np.ndarray, b_ends: np.ndarray, lanes: _Lanes, mismatch_steps: np.ndarray
) -> None:
    """Advance each lane through one group, always consuming the token that ends first."""
    active = np.arange(len(lanes.place))
    a_indices = lanes.place.copy()
    b_indices = lanes.place + lanes.shift
    while len(active):
        lanes.place[active], lanes.shift[active] = a_indices + 1, b_indices - a_indices
        end_diff = a_ends[a_indices] - b_ends[b_indices]
        unresolved = np.flatnonzero(end_diff)
        active = active[unresolved]
        a_indices = a_indices[unresolved]
        b_indices = b_indices[unresolved]
        is_b_first = end_diff[unresolved] > 0
        mismatch_steps[a_indices + b_indices] = np.where(is_b_first, B_ENDS, A_ENDS)
        a_indices = a_indices + ~is_b_first
        b_indices = b_indices + is_b_first
