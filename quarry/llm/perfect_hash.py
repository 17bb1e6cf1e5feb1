"""Minimal perfect hashing of a fixed set of keys, in NumPy.

Each level is a bit array.  Keys that alone hash to a bit are placed there; the
others go on to the next level.  A key's index is the rank of its bit over all
levels, so n keys get the indices 0 to n - 1.  The keys are stored in index order,
which tells keys of the set from others."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Bits of a level for every key that reaches it.
SPREAD = 2


class Level(NamedTuple):
    """A bit array in words of 64 bits, and the keys placed before each word."""

    size: int
    words: np.ndarray
    before: np.ndarray


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    x = (keys.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return ((x >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)


class PerfectHash:
    """Indices 0 to n - 1 for n distinct non-negative keys (fewer than 2^31)."""

    def __init__(self, keys: np.ndarray) -> None:
        keys = np.asarray(keys, dtype=np.int64)
        self.levels: list[Level] = []
        left, placed = keys, 0
        while len(left):
            size = 64 * (SPREAD * len(left) // 64 + 1)
            slots = _slots(left, len(self.levels), size)
            alone = np.bincount(slots, minlength=size) == 1
            held = np.cumsum(alone.reshape(-1, 64).sum(axis=1)) + placed
            before = np.concatenate(([placed], held[:-1]))
            self.levels.append(Level(size, np.packbits(alone, bitorder="little").view("<u8"), before))
            placed, left = int(held[-1]), left[~alone[slots]]
        self.keys = np.full(len(keys), -1, dtype=np.int64)
        self.keys[self._slot_ranks(keys)] = keys

    def _slot_ranks(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each key's bit, or -1 where no level has it."""
        ranks, rows = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for i, level in enumerate(self.levels):
            slots = _slots(keys[rows], i, level.size)
            word, bit = level.words[slots >> 6], (slots & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            lower = word[hit] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            ranks[rows[hit]] = level.before[slots[hit] >> 6] + np.bitwise_count(lower)
            rows = rows[~hit]
        return ranks

    def index(self, keys: np.ndarray) -> np.ndarray:
        """Each key's index, or -1 for a key outside the set."""
        ranks = self._slot_ranks(np.asarray(keys, dtype=np.int64))
        if not len(self.keys):
            return ranks
        return np.where(self.keys[ranks] == keys, ranks, -1)
