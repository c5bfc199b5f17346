"""Hashed words of many texts at once, with array operations on their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from vaxlake.llm.windows import mixed, prefix_hashes, span_hashes

#: Bytes of text whose words are hashed together, unless one text has more, and texts at most.
BATCH, TEXTS = 1 << 20, 1 << 12
#: Bytes with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: 0 white space, 1 letters (and all bytes of characters beyond ASCII), 2 digits, 3 other signs.
_KIND = np.full(256, 3, np.uint8)
_KIND[[*range(9, 14), 32]] = 0
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[48:58] = 2
_SOLID = np.minimum(_KIND, 1)


class Words(NamedTuple):
    """Words in text order: the text each is in, its hash without regard to A-Z case, its place."""

    text: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray


def batches(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about BATCH bytes together, with the number of the first."""
    begin, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text)
        if size >= BATCH or k + 1 - begin == TEXTS:
            yield begin, texts[begin : k + 1]
            begin, size = k + 1, 0
    if begin < len(texts):
        yield begin, texts[begin:]


def words(texts: list[bytes], by_kind: bool = False) -> Words:
    """Runs of bytes other than white space; with ``by_kind`` also parted where letters, digits and signs meet."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    kind = (_KIND if by_kind else _SOLID)[data]
    edge = np.flatnonzero(np.diff(kind, prepend=0))
    start, end = edge, np.append(edge[1:], len(data))
    solid = kind[start] > 0
    start, end = start[solid], end[solid]
    base = np.cumsum([0, *(len(t) + 1 for t in texts)])
    text = np.searchsorted(base, start, "right") - 1
    return Words(text, span_hashes(prefix_hashes(LOWER[data]), start, end), start, end, data)


def shingles(found: Words, texts: int, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word sequences of up to TEXTS texts, as text and 52-bit hash, in order.

    A text of fewer words is one sequence.
    """
    if texts > TEXTS:
        raise ValueError(f"at most {TEXTS} texts at once")
    counts = np.bincount(found.text, minlength=texts)
    first = np.cumsum(counts) - counts
    padded = np.concatenate([found.hash, np.zeros(size, np.uint64)])
    at = np.arange(len(found.hash))
    length = np.minimum(counts, size)[found.text]
    whole = at - first[found.text] + length <= counts[found.text]
    at, length = at[whole], length[whole]
    value = np.zeros(len(at), np.uint64)
    for k in range(size):
        value = np.where(k < length, mixed(value * np.uint64(0x9E3779B97F4A7C15) + padded[at + k]), value)
    # text and hash in one number, which sorts much faster than the two
    key = np.sort(found.text[at].astype(np.uint64) << np.uint64(52) | value >> np.uint64(12))
    key = key[np.r_[True, key[1:] != key[:-1]][: len(key)]]
    return (key >> np.uint64(52)).astype(np.int64), key & np.uint64((1 << 52) - 1)
