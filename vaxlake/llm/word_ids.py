"""A memory from words to token ids that looks up many words at once with array operations."""

from __future__ import annotations

import numpy as np

from vaxlake.llm.windows import mixed

#: Bytes of the longest word held; two 8-byte numbers and the length tell such words apart exactly.
WIDEST = 16
_BARRED = np.uint64(255)
_MASKS = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


class WordIds:
    """A hash table with open addressing, of which at most two thirds are filled.

    A slot holds the word's first and last 8 bytes, and one number: its length, the number of its
    ids and their place in ``ids``.  Words may be barred: they are known, but have no ids by themselves.
    """

    def __init__(self, slots: int) -> None:
        self.mask = np.int64(slots - 1)
        self.clear()

    def clear(self) -> None:
        self.rows = np.zeros((int(self.mask) + 1, 3), np.uint64)
        self.ids = np.zeros(1 << 16, "<u4")
        self.room, self.used = len(self.rows) * 2 // 3, 0

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids (0 if unknown, -1 if barred) and their place, for each row of ``keys``."""
        value = np.zeros(len(keys), np.uint64)
        at, slot = np.arange(len(keys)), self._slots(keys)
        while len(at):
            rows = self.rows.take(slot, 0)
            same = (rows[:, 0] == keys[:, 0]) & (rows[:, 1] == keys[:, 1]) & (rows[:, 2] >> np.uint64(56) == keys[:, 2])
            value[at[same]] = rows[same, 2]
            onward = np.flatnonzero(~same & (rows[:, 2] > 0))
            at, keys, slot = at[onward], keys[onward], slot[onward] + 1 & self.mask
        counts = value >> np.uint64(48) & np.uint64(255)
        return np.where(counts == _BARRED, -1, counts.astype(np.int64)), (value & np.uint64((1 << 48) - 1)).astype(np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        """Remember distinct words not yet held, with the numbers of their ids and all ids in a row."""
        if len(keys) > self.room:
            raise ValueError("more words than the table has room for")
        while self.used + len(ids) >= len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : self.used + len(ids)] = ids
        held = np.maximum(counts, 0)
        place = self.used + np.cumsum(held) - held
        rows = keys.copy()
        rows[:, 2] = keys[:, 2] << np.uint64(56) | np.where(counts < 0, _BARRED, counts.astype(np.uint64)) << np.uint64(48) | place.astype(np.uint64)
        self.room, self.used = self.room - len(keys), self.used + len(ids)
        slot = self._slots(keys)
        while len(rows):
            free = np.flatnonzero(self.rows[slot, 2] == 0)
            self.rows[slot[free]] = rows[free]
            # of words that took the same slot, the last one has it
            onward = np.flatnonzero((self.rows.take(slot, 0) != rows).any(axis=1))
            rows, slot = rows[onward], slot[onward] + 1 & self.mask

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return mixed(mixed(keys[:, 0]) * np.uint64(0x9E3779B97F4A7C15) + mixed(keys[:, 1] + keys[:, 2])).astype(np.int64) & self.mask


def word_keys(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """First 8 bytes, last 8 bytes and length of words of up to WIDEST bytes.

    ``data`` must go on for 8 bytes after the last word's start.
    """
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    keys = np.empty((len(start), 3), np.uint64)
    keys[:, 0] = eight[start] & _MASKS[np.minimum(size, 8)]
    keys[:, 1] = np.where(size > 8, eight[np.maximum(start + size - 8, 0)], 0)
    keys[:, 2] = size
    return keys
