"""A cuckoo filter (Fan et al., 2014): approximate membership with deletion, no false negatives."""

import random
from array import array
from collections.abc import Collection

SLOTS_PER_ROW = 4
MAX_EVICTIONS = 500
EMPTY = 0


class CuckooFilter:
    """Stores a 16-bit fingerprint of each uniformly random 64-bit key in one of two rows of slots.

    The false positive rate is about 1 in 8,000 when the filter is full.
    """

    def __init__(self, slots: bytes = bytes(2 * SLOTS_PER_ROW)):
        self._slots = array("H", slots)
        self._row_mask = len(self._slots) // SLOTS_PER_ROW - 1
        self._choose = random.Random(0).randrange

    def __contains__(self, key: int) -> bool:
        fingerprint, row = self._locate(key)
        return (
            self._find(fingerprint, row, self._other_row(row, fingerprint)) is not None
        )

    def add(self, key: int) -> bool:
        """Insert a key, returning False on overflow.

        An overflow loses a fingerprint, so the filter must then be rebuilt with `resized`.
        """
        fingerprint, row = self._locate(key)
        for _ in range(MAX_EVICTIONS):
            alt_row = self._other_row(row, fingerprint)
            if (free_slot := self._find(EMPTY, row, alt_row)) is not None:
                self._slots[free_slot] = fingerprint
                return True
            row = alt_row
            victim_slot = alt_row * SLOTS_PER_ROW + self._choose(SLOTS_PER_ROW)
            fingerprint, self._slots[victim_slot] = (
                self._slots[victim_slot],
                fingerprint,
            )
        return False

    def remove(self, key: int) -> None:
        """Delete an inserted key. Deleting any other key could remove a colliding fingerprint."""
        fingerprint, row = self._locate(key)
        self._slots[self._find(fingerprint, row, self._other_row(row, fingerprint))] = (
            EMPTY
        )

    def resized(self, keys: Collection[int]) -> "CuckooFilter":
        """Build a filter at least twice as large from `keys`; fingerprints cannot be rehashed."""
        new_filter = CuckooFilter(bytes(2 * len(self.to_bytes())))
        return (
            new_filter if all(map(new_filter.add, keys)) else new_filter.resized(keys)
        )

    def to_bytes(self) -> bytes:
        """Serialize the slots in the format the constructor accepts."""
        return self._slots.tobytes()

    def _locate(self, key: int) -> tuple[int, int]:
        return key & 0xFFFF or 1, (key >> 16) & self._row_mask

    def _other_row(self, row: int, fingerprint: int) -> int:
        return (row ^ fingerprint * 0x5BD1E995) & self._row_mask

    def _find(self, value: int, *rows: int) -> int | None:
        for row in rows:
            slots = self._slots[row * SLOTS_PER_ROW : (row + 1) * SLOTS_PER_ROW]
            if value in slots:
                return row * SLOTS_PER_ROW + slots.index(value)
        return None
