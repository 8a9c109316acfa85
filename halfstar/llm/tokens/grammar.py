"""Re-Pair compression of a shard of token ids (Larsson and Moffat, 1999).

Re-Pair replaces a frequent pair of adjacent symbols with a new symbol until no pair is frequent.
Here each pass replaces all frequent pairs, preferring the more frequent pair where two overlap.
"""

from dataclasses import dataclass

import numpy as np

from halfstar.llm.arrays import lengths_to_offsets, positions_in_sequence, run_offsets
from halfstar.llm.tokens.vocabulary import TOKEN_ID_DTYPE

# Two symbols and a position pack into one 64-bit sort key. A shard has fewer rules than tokens.
POSITION_BITS = 20
SYMBOL_BITS = POSITION_BITS + 1
MAX_SHARD_TOKENS = 2**POSITION_BITS

# Storing a rule costs about four symbols, and each use of it saves one.
MIN_PAIR_COUNT = 5

# Late passes cost as much as early ones and save almost nothing.
MIN_GAIN_PER_PASS = 0.01

_COUNT_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class Grammar:
    """A sequence of symbols and the production rules that expand it.

    The lowest symbols map to the token ids in `terminals`. Each nonterminal maps to a row of
    `rules` (a pair of earlier symbols), and that row of `expansion_lengths` is its length in ids.
    """

    terminals: np.ndarray
    rules: np.ndarray
    expansion_lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`, expanding only symbols that overlap the range."""
        n_terminals = len(self.terminals)
        lengths = np.concatenate(
            [np.ones(n_terminals, np.int64), self.expansion_lengths]
        )
        left_symbols, right_symbols = self.rules.T.astype(np.int64, order="C")
        offsets = lengths_to_offsets(lengths[self.sequence]) - start
        ids = np.empty(stop - start, TOKEN_ID_DTYPE)
        first = np.searchsorted(offsets, 0, "right") - 1
        last = np.searchsorted(offsets, len(ids))
        symbols = self.sequence[first:last].astype(np.int64)
        offsets = offsets[first:last]
        while len(symbols):
            in_range = (offsets < len(ids)) & (offsets + lengths[symbols] > 0)
            terminal_indices = np.flatnonzero(in_range & (symbols < n_terminals))
            ids[offsets[terminal_indices]] = self.terminals[symbols[terminal_indices]]
            nonterminal_indices = np.flatnonzero(in_range & (symbols >= n_terminals))
            rule_indices = symbols[nonterminal_indices] - n_terminals
            offsets = offsets[nonterminal_indices]
            symbols = np.concatenate(
                [left_symbols[rule_indices], right_symbols[rule_indices]]
            )
            offsets = np.concatenate(
                [offsets, offsets + lengths[symbols[: len(rule_indices)]]]
            )
        return ids

    def to_bytes(self) -> bytes:
        """Serialize three counts and the four arrays, using the smallest dtype that fits symbols."""
        counts = np.array([len(self.terminals), len(self.rules), len(self.sequence)])
        symbol_dtype = _symbol_dtype(len(self.terminals) + len(self.rules))
        uint32_parts = (
            part.astype(_COUNT_DTYPE)
            for part in (counts, self.terminals, self.expansion_lengths)
        )
        symbol_parts = (
            part.astype(symbol_dtype) for part in (self.rules, self.sequence)
        )
        return b"".join(part.tobytes() for part in (*uint32_parts, *symbol_parts))

    @classmethod
    def from_bytes(cls, data: bytes) -> "Grammar":
        """Deserialize a grammar produced by `to_bytes`."""
        n_terminals, n_rules, n_symbols = np.frombuffer(data, _COUNT_DTYPE, 3).tolist()
        uint32_values = np.frombuffer(data, _COUNT_DTYPE, 3 + n_terminals + n_rules)
        symbol_dtype = _symbol_dtype(n_terminals + n_rules)
        symbols = np.frombuffer(
            data, symbol_dtype, 2 * n_rules + n_symbols, uint32_values.nbytes
        )
        terminals, expansion_lengths = np.split(uint32_values[3:], [n_terminals])
        rules, sequence = np.split(symbols, [2 * n_rules])
        return cls(terminals, rules.reshape(-1, 2), expansion_lengths, sequence)


def compress(
    ids: np.ndarray,
    min_count: int = MIN_PAIR_COUNT,
    min_gain: float = MIN_GAIN_PER_PASS,
) -> Grammar:
    """Compress at most `MAX_SHARD_TOKENS` token ids into a grammar.

    Stops when no pair occurs `min_count` times, or when a pass shortens the sequence by less than
    the fraction `min_gain`. Compression is lossless in either case.
    """
    if len(ids) > MAX_SHARD_TOKENS:
        raise ValueError(
            f"A shard holds at most {MAX_SHARD_TOKENS} ids, not {len(ids)}"
        )
    is_used = np.bincount(ids) > 0
    terminals = np.flatnonzero(is_used)
    sequence = (np.cumsum(is_used, dtype=np.int32) - 1).take(ids)
    rules = np.empty((0, 2), np.int64)
    lengths = np.ones(len(terminals), np.int64)

    # A rare pair never becomes frequent, so only frequent and newly created pairs are recounted.
    candidates = np.arange(len(sequence) - 1)
    while len(candidates):
        pairs, positions, ranks = _frequent_pairs(sequence, candidates, min_count)
        if not len(pairs):
            break
        selected = np.flatnonzero(_select_non_overlapping(positions, ranks))
        is_rule = np.bincount(ranks[selected], minlength=len(pairs)) >= min_count
        is_rule[-1] = True
        selected = selected[is_rule[ranks[selected]]]

        replaced_positions = positions[selected]
        sequence[replaced_positions] = (len(lengths) - 1 + np.cumsum(is_rule))[
            ranks[selected]
        ]
        rules = np.concatenate([rules, pairs[is_rule]])
        lengths = np.concatenate([lengths, lengths[pairs[is_rule]].sum(axis=1)])
        sequence, candidates = _compact_sequence(
            sequence, replaced_positions, positions
        )
        if len(replaced_positions) < min_gain * len(sequence):
            break
    return Grammar(
        terminals.astype(TOKEN_ID_DTYPE), rules, lengths[len(terminals) :], sequence
    )


def _frequent_pairs(
    sequence: np.ndarray, candidates: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the pairs that occur at least `min_count` times at the candidate positions.

    Returns the pairs in ascending order of frequency, the sorted start positions of their
    occurrences, and the index of the pair at each position.
    """
    keys = sequence[candidates].astype(np.int64) << SYMBOL_BITS
    keys |= sequence[1:][candidates]
    keys <<= POSITION_BITS
    keys |= candidates
    keys.sort()
    runs = run_offsets(keys >> POSITION_BITS)
    counts = np.diff(runs)
    frequent = np.flatnonzero(counts >= min_count)
    frequent = frequent[np.argsort(counts[frequent], kind="stable")]
    pairs = np.column_stack(
        np.divmod(keys[runs[frequent]] >> POSITION_BITS, 2**SYMBOL_BITS)
    )

    rank_by_run = np.full(len(counts), -1, np.int32)
    rank_by_run[frequent] = np.arange(len(frequent))
    rank_by_position = np.full(len(sequence), -1, np.int32)
    keys &= MAX_SHARD_TOKENS - 1
    rank_by_position[keys] = np.repeat(rank_by_run, counts)
    positions = np.flatnonzero(rank_by_position >= 0)
    return pairs, positions, rank_by_position[positions]


def _select_non_overlapping(positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the occurrences that do not overlap a more frequent pair.

    In a run such as `aaaa`, every other occurrence is selected.
    """
    overlaps_next = np.diff(positions) == 1
    is_selected = np.ones(len(positions), bool)
    is_selected[:-1] = ~(overlaps_next & (ranks[:-1] < ranks[1:]))
    is_selected[1:] &= ~(overlaps_next & (ranks[:-1] > ranks[1:]))
    repeats = np.flatnonzero(overlaps_next & (ranks[:-1] == ranks[1:])) + 1
    run_lengths = np.diff(run_offsets(repeats - np.arange(len(repeats))))
    is_selected[repeats[positions_in_sequence(run_lengths) % 2 == 0]] = False
    return is_selected


def _compact_sequence(
    sequence: np.ndarray, replaced_positions: np.ndarray, frequent_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop each replaced pair's second symbol; return the sequence and next candidate positions."""
    keep_mask = np.ones(len(sequence), bool)
    is_candidate = np.zeros(len(sequence), bool)
    keep_mask[replaced_positions + 1] = False
    is_candidate[frequent_positions] = True
    is_candidate[replaced_positions - 1] = True
    keep_indices = np.flatnonzero(keep_mask)
    return sequence[keep_indices], np.flatnonzero(is_candidate[keep_indices[:-1]])


def _symbol_dtype(n_symbols: int) -> np.dtype:
    return np.min_scalar_type(n_symbols).newbyteorder("<")
