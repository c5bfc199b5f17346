"""Linear-time suffix sorting by grouping suffixes on their longest Lyndon prefix.

The first phase takes the suffix groups in descending order.  Each member points to the previous
suffix of a smaller group, and the suffixes pointed to move behind the rest of their own group, the
more pointers the further.  In the end a group holds the suffixes that share their longest Lyndon
prefix.  The second phase reads the order from its start and puts each suffix that ends its prefix
where a sorted suffix begins at the next free place of its group.  Nothing is renamed or repeated
on a shorter string.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of an integer string in ascending order."""
    n = len(symbols) + 1
    if n == 1:
        return np.zeros(0, np.int64)
    text = np.empty(n, np.int64)
    text[:-1] = np.unique(symbols, return_inverse=True)[1] + 1
    text[-1] = 0
    order = np.argsort(text, kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(text[order]) > 0])
    head = np.empty(n, np.int64)
    head[order] = np.repeat(starts, np.diff(np.r_[starts, n]))
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    previous, head = _group(order.tolist(), head.tolist(), place.tolist(), dict(zip(starts.tolist(), np.r_[starts[1:], n].tolist())))
    return np.array(_emit(previous, head)[1:], np.int64)


def _group(order: list[int], head: list[int], place: list[int], end: dict[int, int]) -> tuple[list[int], list[int]]:
    """Split the groups of equal first symbols into groups of equal Lyndon prefixes."""
    previous = [-1] * len(order)
    stop = len(order)
    while stop > 0:
        start = head[order[stop - 1]]
        counts: dict[int, int] = {}
        for s in sorted(order[start:stop]) if stop - start > 1 else order[start:stop]:
            p = s - 1
            while p >= 0 and head[p] > start:
                p = previous[p]
            if p >= 0 and head[p] == start:
                p = previous[p]
            previous[s] = p
            if p >= 0:
                counts[p] = counts.get(p, 0) + 1
        stop = start
        if len(counts) == 1:
            levels = [list(counts)]
        else:
            by_count: dict[int, list[int]] = {}
            for p, c in counts.items():
                by_count.setdefault(c, []).append(p)
            levels = [by_count[c] for c in sorted(by_count, reverse=True)]
        for level in levels:
            touched: dict[int, int] = {}
            for p in level:
                h = head[p]
                last = touched.get(h, end[h]) - 1
                at, other = place[p], order[last]
                order[at], order[last] = other, p
                place[other], place[p] = at, last
                touched[h] = last
            for h, first in touched.items():
                if first == h:
                    continue
                until = end[h]
                end[first], end[h] = until, first
                for k in range(first, until):
                    head[order[k]] = first
    return previous, head


def _emit(previous: list[int], head: list[int]) -> list[int]:
    """Sort within the groups, from the smallest suffix on."""
    n = len(head)
    out, free = [n - 1] * n, list(range(n))
    done = bytearray(n + 1)
    done[n - 1] = done[n] = 1  # position -1 reads the last byte
    for i in range(n):
        p = out[i] - 1
        while not done[p]:
            h = head[p]
            at = free[h]
            out[at] = p
            free[h] = at + 1
            done[p] = 1
            p = previous[p]
    return out
