"""Content-defined anchors of fixed-length byte windows.

Every window of ``width`` bytes is represented by one anchor inside it: the leftmost of its
``GRAM``-byte strings with the least hash.  Equal windows have equal anchors at the same place, so
comparing only windows that share an anchor misses no repeat.  Neighbouring windows mostly share
their anchor and form one run, which keeps about one row for every ``width / 2`` bytes.
"""

from __future__ import annotations

import numpy as np

GRAM = 16
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_TABLE = np.random.default_rng(20).integers(0, 1 << 64, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 16)
            for name, base in (("up", _ODD), ("down", _INVERSE)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))
        return self.up[:n], self.down[:n]


POWERS = Powers()


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` takes the hash of any substring; one longer than the data."""
    up, _ = POWERS.upto(len(data))
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_TABLE[data] * up, out=out[1:])
    return out


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of data[start:end] for each pair; equal strings have equal hashes wherever they stand."""
    _, down = POWERS.upto(len(sums))
    return mixed((sums[end] - sums[start]) * down[start])


def sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """Position of the leftmost least value in each window of ``width`` values."""
    n = len(x)
    whole = -(-n // width) * width
    # the position in the low bits breaks ties to the left; the order of hashes loses no exactness by it
    bits = np.uint64(max(1, int(n).bit_length()))
    mask = (np.uint64(1) << bits) - np.uint64(1)
    keyed = np.full(whole, np.iinfo(np.uint64).max, np.uint64)
    keyed[:n] = (x & ~mask) | np.arange(n, dtype=np.uint64)
    rows = keyed.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[: n - width + 1], ahead[width - 1 : n])
    return (least & mask).astype(np.int64)


def window_runs(data: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: anchor hash, anchor position, first and last window start."""
    none = np.zeros(0, np.int64)
    if len(data) < width:
        return none.astype(np.uint64), none, none, none, none.astype(np.uint64)
    sums = prefix_hashes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = span_hashes(sums, at, at + GRAM)
    anchors = sliding_least(grams, width - GRAM + 1)
    first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    last = np.r_[first[1:] - 1, len(anchors) - 1]
    anchor = anchors[first]
    return grams[anchor], anchor, first, last, span_hashes(sums, first, last + width)
