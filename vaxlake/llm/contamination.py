"""Finds texts that contain test items of a benchmark.

The items form an inverted index with BM25 weights, divided by what an item scores against itself, so
that a passage holding the whole item scores 1.  Postings come in blocks of items with their largest
weight.  Every passage of every text is a query: the sums of these largest weights tell which blocks
can reach the threshold, and only there a WAND search scores items.  A hit counts if the text around
the passage holds most of the item's question and of its answer, by sequences of five words.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from vaxlake.llm.words import Words, batches as text_batches, shingles, words

HIT = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
#: Items whose index is sent to all tasks at once; more are searched in turn.
ITEMS = 5_000
BLOCK = 4
#: Words of a passage; the next one starts half a passage later.
PASSAGE = 128
K1, B = 1.2, 0.75
_LAST = re.compile(r"(?s)^(.*?[.?!:\n])\s*([^.?!:\n]*[^\W_][^.?!:\n]*[.?!:\s]*)$")


def question_and_answer(item: str) -> tuple[str, str]:
    """The last sentence or line is the answer; an item of one sentence, or with a mere blank at the end, is both."""
    parts = _LAST.match(item)
    return (parts[1], parts[2]) if parts and re.search(r"[^\W_]", parts[1]) else (item, item)


def _terms(texts: list[bytes]) -> Words:
    """Words of letters or digits."""
    found = words(texts, by_kind=True)
    first = found.data[found.start]
    plain = (first >= 128) | ((first | 32) >= 97) & ((first | 32) <= 122) | (first >= 48) & (first <= 57)
    return found._replace(**{k: getattr(found, k)[plain] for k in ("text", "hash", "start", "end")})


def _sequences(texts: Iterable[str]) -> list[np.ndarray]:
    """Five-word sequences of each text."""
    out = []
    for _, some in text_batches([t.encode() for t in texts]):
        text, value = shingles(_terms(some), len(some))
        out += np.split(value, np.cumsum(np.bincount(text, minlength=len(some)))[:-1])
    return out


class ItemIndex:
    """Inverted index of items with the largest weight of each block of postings."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.ids = [i for i, _ in items]
        found = _terms([t.encode() for _, t in items])
        length = np.bincount(found.text, minlength=len(items))
        pairs, times = np.unique(np.stack([found.hash, found.text.astype(np.uint64)]), axis=1, return_counts=True)
        self.terms, term = np.unique(pairs[0], return_inverse=True)
        self.item = pairs[1].astype(np.int64)
        holders = np.bincount(term)
        idf = np.log(1 + (len(items) - holders + 0.5) / (holders + 0.5))
        weight = idf[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * length[self.item] / length.mean()))
        self.weight = weight / np.bincount(self.item, weights=weight, minlength=len(items))[self.item]
        self.first = np.searchsorted(term, np.arange(len(self.terms) + 1))
        # blocks of postings: where those of a term begin, which items they cover, their largest weight
        new = np.flatnonzero(np.r_[True, (np.diff(term) > 0) | (np.diff(self.item // BLOCK) > 0)])
        self.block, self.most = self.item[new] // BLOCK, np.maximum.reduceat(self.weight, new)
        self.first_block = np.searchsorted(new, self.first)
        self.blocks = -(-len(items) // BLOCK)
        ends = np.append(new[1:], len(term)).tolist()
        item, weight = self.item.tolist(), self.weight.tolist()
        self.postings = {k: (item[a:b], weight[a:b], most) for k, a, b, most in zip((term[new] * self.blocks + self.block).tolist(), new.tolist(), ends, self.most.tolist())}
        self.sides = [_sequences(side) for side in zip(*(question_and_answer(t) for _, t in items))]
        self.longest = int(length.max())

    def look_up(self, passages: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages and terms of the words that the index has, each pair once and in order."""
        term = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[term] == hashes
        pairs = np.unique(passages[known] * len(self.terms) + term[known])
        return pairs // len(self.terms), pairs % len(self.terms)

    def search(self, passages: np.ndarray, term: np.ndarray, threshold: float) -> Iterator[tuple[int, int, float]]:
        """Passage, item and score of all pairs that reach the threshold.

        ``term`` are the distinct terms of the passages, sorted by ``passages``.
        """
        if not len(term):
            return
        count = self.first_block[term + 1] - self.first_block[term]
        at = np.arange(count.sum()) + np.repeat(self.first_block[term] - np.cumsum(count) + count, count)
        bound = np.bincount(np.repeat(passages, count) * self.blocks + self.block[at], weights=self.most[at])
        for pair in np.flatnonzero(bound >= threshold).tolist():
            passage, block = divmod(pair, self.blocks)
            own = term[slice(*np.searchsorted(passages, [passage, passage + 1]))]
            yield from ((passage, item, score) for item, score in self._wand(own.tolist(), block, threshold))

    def _wand(self, terms: list[int], block: int, threshold: float) -> Iterator[tuple[int, float]]:
        """Items of one block, skipping those whose terms cannot add up to the threshold."""
        # item, largest weight, place in the block's postings, and these
        cursors = [[p[0][0], p[2], 0, *p[:2]] for t in terms if (p := self.postings.get(t * self.blocks + block))]
        while cursors:
            cursors.sort(key=itemgetter(0))
            total, pivot = 0.0, None
            for item, most, *_ in cursors:
                total += most
                if total >= threshold:
                    pivot = item
                    break
            if pivot is None:
                return
            if cursors[0][0] == pivot:
                here = [c for c in cursors if c[0] == pivot]
                score = sum(c[4][c[2]] for c in here)
                if score >= threshold:
                    yield pivot, score
                for c in here:
                    c[2] += 1
            else:
                for c in cursors:
                    if c[0] < pivot:
                        c[2] = bisect_left(c[3], pivot, c[2])
            cursors = [[c[3][c[2]], *c[1:]] for c in cursors if c[2] < len(c[3])]


def find_items(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.75) -> DataFrame:
    """``doc_id, item_id, score, question_overlap, answer_overlap`` of each text and item it contains.

    ``score`` is that of the text's best passage for the item.  ``items`` has ``item_id`` and
    ``text``; items and texts without words match nothing.  Rows of ``docs`` that share a ``doc_id``
    are reported as one, and those without one together.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where(r"text rlike '[\\p{L}\\p{N}]'").distinct()
    turns = -(-items.count() // ITEMS)
    found = None
    for turn in range(turns):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn).orderBy("item_id", "text").collect()  # about ITEMS
        if some:
            hits = texts.mapInArrow(_hits(ItemIndex([tuple(r) for r in some]), threshold, overlap), HIT)
            found = hits if found is None else found.unionByName(hits)
    if found is None:
        return docs.sparkSession.createDataFrame([], HIT)
    best = F.max(F.struct("score", "question_overlap", "answer_overlap")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def _hits(index: ItemIndex, threshold: float, overlap: float):
    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = batch.column(0).to_pylist(), []
            for first, texts in text_batches(batch.column(1).to_pylist()):
                out += [(ids[first + text], *hit) for text, *hit in _passages(index, texts, threshold, overlap)]
            columns = list(zip(*out)) or [()] * 5
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns, types)], [x.split()[0] for x in HIT.split(", ")])

    return hits


def _passages(index: ItemIndex, texts: list[bytes], threshold: float, overlap: float) -> Iterator[tuple]:
    found = _terms(texts)
    if not len(found.hash):
        return
    length = max(PASSAGE, 2 * index.longest)  # so that each item lies whole in some passage
    step = length // 2
    counts = np.bincount(found.text, minlength=len(texts))
    begin = np.cumsum(counts) - counts
    half = (np.arange(len(found.hash)) - begin[found.text]) // step
    halves = -(-counts // step)
    number = (np.cumsum(halves) - halves)[found.text] + half  # halves of passages, numbered through
    # each half belongs to the passage that starts with it and to the one before in the same text
    again = half > 0
    pairs = index.look_up(np.r_[number, number[again] - 1], np.r_[found.hash, found.hash[again]])
    for passage, item, score in index.search(*pairs, threshold):
        text = int(np.searchsorted(np.cumsum(halves), passage, "right"))
        start = begin[text] + (passage - (np.cumsum(halves) - halves)[text]) * step
        around = slice(max(begin[text], start - step), min(begin[text] + counts[text], start + length + step))
        near = found._replace(text=np.zeros(len(found.hash[around]), np.int64), hash=found.hash[around])
        shares = [_held(side[item], near) for side in index.sides]
        if min(shares) >= overlap:
            yield text, index.ids[item], score, *shares


def _held(side: np.ndarray, near: Words) -> float:
    """Share of a side's word sequences that occur nearby; a side of fewer than five words is one sequence."""
    best = 0.0
    for size in range(5, 0, -1):
        _, present = shingles(near, 1, size)
        best = max(best, float(np.isin(side, present).mean()))
        if best or len(side) > 1:
            break
    return best


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain none of the items, with all their columns."""
    hit = find_items(docs, items).where("doc_id is not null").select(F.col("doc_id").alias("hit_id")).distinct()
    return docs.join(hit, docs["doc_id"] == hit["hit_id"], "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of ``documents`` that contain items of ``benchmark``."""
    return find_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
