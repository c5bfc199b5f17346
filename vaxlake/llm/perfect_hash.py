"""Minimal perfect hashing of integer keys.

Each level has a row of bits.  A key that is alone at its place sets the bit there, the others go on
to the next level.  The number of bits set before a key's own bit is its slot, so n keys fill slots
0 to n - 1 and a look-up reads a few bits.  A key that was never stored may get a slot too; callers
compare a stored fingerprint.
"""

from __future__ import annotations

import numpy as np

from vaxlake.llm.windows import mixed

SPARE = 2


def _place(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    return (mixed(keys.view(np.uint64) ^ mixed(np.uint64(level + 1) * np.uint64(0x9E3779B97F4A7C15))) % np.uint64(bits)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed(mixed(keys.view(np.uint64)) + np.uint64(7)) >> np.uint64(32)).astype(np.uint32)


class PerfectHash:
    """Slots of keys, from the bit rows of all levels."""

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels
        self.before = np.cumsum([0, *(int(x.sum()) for x in levels)])
        self.ranks = [np.cumsum(x) - x for x in levels]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` are distinct 64-bit integers."""
        levels = []
        while len(keys):
            bits = -(-SPARE * len(keys) // 8) * 8
            at = _place(keys, len(levels), bits)
            alone = np.bincount(at, minlength=bits) == 1
            levels.append(alone.astype(np.int64))
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1 for some of the keys that were never stored."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, ranks, before) in enumerate(zip(self.levels, self.ranks, self.before)):
            at = _place(keys[left], level, len(bits))
            hit = bits[at] == 1
            out[left[hit]] = before + ranks[at[hit]]
            left = left[~hit]
        return out

    def to_bytes(self) -> list[bytes]:
        return [np.packbits(x.astype(np.uint8)).tobytes() for x in self.levels]

    @classmethod
    def from_bytes(cls, levels: list[bytes]) -> PerfectHash:
        return cls([np.unpackbits(np.frombuffer(x, np.uint8)).astype(np.int64) for x in levels])
