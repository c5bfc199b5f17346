"""Toxicity of texts by averaged vectors of character sequences.

A word's vector is the mean of the vectors of its character sequences, a text's vector the mean of its
words', and a softmax over that gives the chance that the text is toxic.  Vectors and softmax are
learnt together.  A misspelt or new word still shares most of its sequences with the one it stems from.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from vaxlake.llm.windows import mixed, prefix_hashes, span_hashes
from vaxlake.llm.words import batches as text_batches, words
from vaxlake.sources.lake import ensure_checkpoint_dir

#: Hashed character sequences, and their lengths in bytes; a word has a mark at both ends.
BUCKETS, LENGTHS = 1 << 20, (4, 5, 6, 7)


class Subwords(NamedTuple):
    """``text`` and ``word`` of each word in some texts; ``owner`` and ``bucket`` of each sequence of
    the distinct words, and their number for each."""

    text: np.ndarray
    word: np.ndarray
    owner: np.ndarray
    bucket: np.ndarray
    size: np.ndarray


def subwords(texts: list[bytes]) -> Subwords:
    """Character sequences of all LENGTHS, and each whole word, in texts of lower case."""
    found = words(texts, by_kind=True)
    if not len(found.hash):
        return Subwords(*[np.zeros(0, np.int64)] * 5)
    _, first, word = np.unique(found.hash, return_index=True, return_inverse=True)
    start, size = found.start[first], found.end[first] - found.start[first]
    end = np.cumsum(size + 2)
    marked = np.full(end[-1], ord(" "), np.uint8)
    inside = np.ones(len(marked), bool)
    inside[end - 1] = inside[end - size - 2] = False
    marked[inside] = found.data[np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)]
    sums, at, stop = prefix_hashes(marked), np.arange(len(marked)), np.repeat(end, size + 2)
    owner, bucket = [np.arange(len(first))], [span_hashes(sums, end - size - 2, end)]
    for length in LENGTHS:
        whole = np.flatnonzero(at + length <= stop)
        owner.append(np.searchsorted(end, whole, "right"))
        bucket.append(span_hashes(sums, whole, whole + length))
    owner = np.concatenate(owner)
    return Subwords(found.text, word, owner, (mixed(np.concatenate(bucket)) % np.uint64(BUCKETS)).astype(np.int64), np.bincount(owner))


def text_shares(texts: list[bytes], kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, bucket and the bucket's share of the text's mean, in order; of buckets ``kept`` alone, if given."""
    found = subwords(texts)
    owner, bucket = found.owner, found.bucket
    if kept is not None:
        known = np.zeros(BUCKETS, bool)
        known[kept] = True
        owner, bucket = owner[known[bucket]], bucket[known[bucket]]
    order = np.argsort(owner, kind="stable")
    parts = np.bincount(owner, minlength=len(found.size))
    first = np.cumsum(parts) - parts
    pair, times = np.unique(found.text * max(1, len(parts)) + found.word, return_counts=True)
    text, word = pair // max(1, len(parts)), pair % max(1, len(parts))
    many = parts[word]
    at = np.arange(many.sum()) + np.repeat(first[word] - np.cumsum(many) + many, many)
    share = times / found.size[word] / np.bincount(found.text, minlength=len(texts))[text]
    key, number = np.unique(np.repeat(text, many) * BUCKETS + bucket[order[at]], return_inverse=True)
    return key // BUCKETS, key % BUCKETS, np.bincount(number, weights=np.repeat(share, many), minlength=len(key))


class SubwordModel:
    """Vectors of some buckets (the others are zero) and a softmax of two classes over their mean."""

    def __init__(self, buckets: np.ndarray, vectors: np.ndarray, softmax: np.ndarray, bias: np.ndarray) -> None:
        self.buckets, self.vectors, self.softmax, self.bias = buckets, vectors, softmax, bias

    @classmethod
    def fit(
        cls, rows: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, buckets: np.ndarray,
        size: int = 8, rounds: int = 30, scale: float = 100.0, step: float = 0.02, decay: float = 1e-5,
    ) -> SubwordModel:
        """``rows`` holds positions in ``buckets`` and their shares for each text.

        Shares are multiplied by ``scale``, since few words of a toxic text are toxic.
        """
        if not len(rows):
            return cls(buckets, np.zeros((len(buckets), size)), np.zeros((size, 2)), np.array([40.0, 0.0]))
        rng = np.random.default_rng(0)
        state = [rng.normal(0, 0.1 / size, (len(buckets), size)), rng.normal(0, 1, (size, 2)), np.zeros(2)]
        state = [x.astype(np.float32) for x in state]
        mean, spread = [np.zeros_like(x) for x in state], [np.zeros_like(x) for x in state]
        wanted, order, done = np.eye(2, dtype=np.float32)[toxic], np.arange(len(rows)), 0
        for k in range(rounds):  # Adam on small batches
            rng.shuffle(order)
            for some in np.split(order, range(128, len(order), 128)):
                shares = np.zeros((len(some), len(buckets)), np.float32)
                for i, row in enumerate(some):
                    shares[i, rows[row][0]] = rows[row][1] * scale
                vectors, softmax, bias = state
                text = shares @ vectors
                miss = (_softmax(text @ softmax + bias) - wanted[some]) / max(1, len(some))
                slopes = shares.T @ (miss @ softmax.T) + decay * vectors, text.T @ miss + decay * softmax, miss.sum(axis=0)
                done += 1
                for x, slope, m, s in zip(state, slopes, mean, spread):
                    m += 0.1 * (slope - m)
                    s += 0.01 * (slope**2 - s)
                    x -= step * (1 - k / rounds) * (m / (1 - 0.9**done)) / (np.sqrt(s / (1 - 0.99**done)) + 1e-7)
        vectors, softmax, bias = state
        return cls(buckets, vectors * scale, softmax, bias)

    @cached_property
    def _pull(self) -> np.ndarray:
        """What each bucket's vector adds to the toxic class over the other."""
        pull = np.zeros(BUCKETS)
        pull[self.buckets] = self.vectors @ (self.softmax[:, 1] - self.softmax[:, 0])
        return pull

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Chance that each text (in lower case) is toxic."""
        found = subwords(texts)
        word = np.bincount(found.owner, weights=self._pull[found.bucket]) / found.size
        total = np.bincount(found.text, weights=word[found.word], minlength=len(texts))
        lead = total / np.maximum(1, np.bincount(found.text, minlength=len(texts))) + self.bias[1] - self.bias[0]
        return 1 / (1 + np.exp(-np.clip(lead, -40, 40)))


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def _data(docs: DataFrame):
    return F.lower(F.coalesce(docs["text"], F.lit(""))).cast("binary")


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 12_000, keep: int = 4096, least: int = 3, telling: float = 3.0) -> SubwordModel:
    """Fit on ``labels`` (``doc_id``, ``toxic`` 0 or 1), on ``sample`` of its rows at most, chosen by a hash of the ids.

    The ``keep`` buckets get a vector whose share of toxic texts is furthest off the mean, by
    ``telling`` standard errors at least, among those that ``least`` texts have.  Rows without an id or
    a label, or without a document, are left out; a text labelled twice counts as toxic if one label
    says so.  Without any labels left, every text scores about 0.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rated = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).dropna()
    some = rated.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), _data(docs).alias("data"))
    texts = texts.join(F.broadcast(some), "doc_id").select("doc_id", "toxic", "data").checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for begin, part in text_batches(batch.column(2).to_pylist()):
                text, bucket, _ = text_shares(part)
                total[0] += np.bincount(bucket, minlength=BUCKETS)
                total[1] += np.bincount(bucket[toxic[begin + text]], minlength=BUCKETS)
        held = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[0, held]), pa.array(total[1, held])], ["bucket", "n", "toxic"])

    n, share = texts.agg(F.count(F.lit(1)), F.avg(F.col("toxic").cast("int"))).first()
    off = F.abs(F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * (share * (1 - share))) if n and 0 < share < 1 else F.lit(0.0)
    counts = texts.mapInArrow(count, "bucket long, n long, toxic long").groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    told = counts.where(F.col("n") >= least).withColumn("off", off).where(F.col("off") >= telling).orderBy(F.desc("off"), "bucket").limit(keep)
    buckets = np.sort(np.array([r.bucket for r in told.select("bucket").collect()], np.int64))  # ``keep`` numbers

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, part in text_batches(batch.column(2).to_pylist()):
                text, bucket, share = text_shares(part, buckets)
                cut = np.cumsum(np.bincount(text, minlength=len(part)))[:-1]
                places = np.searchsorted(buckets, bucket).astype("<u2")
                found += [(a.tobytes(), b.tobytes()) for a, b in zip(np.split(places, cut), np.split(share.astype("<f4"), cut))]
            columns = [pa.array([f[k] for f in found], pa.binary()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["doc_id", "toxic", "places", "shares"])

    rows = sorted(texts.mapInArrow(shares, "doc_id long, toxic boolean, places binary, shares binary").collect())  # ``sample`` rows
    pairs = [(np.frombuffer(r.places, "<u2"), np.frombuffer(r.shares, "<f4")) for r in rows]
    return SubwordModel.fit(pairs, np.array([r.toxic for r in rows], np.int64), buckets)


def score_texts(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, higher for texts more likely toxic; a column of that name is replaced.

    A null text scores like an empty one.  Each row is scored by its own text alone.
    """

    @F.pandas_udf("double")
    def score(data: pd.Series) -> pd.Series:
        parts = [model.scores(part) for _, part in text_batches([bytes(x) for x in data])]
        return pd.Series(np.concatenate([*parts, np.zeros(0)]))

    names = [c for c in docs.columns if c.lower() != "score"]
    return docs.select(*[docs[c] for c in names], score(_data(docs)).alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str, least: float = 0.3) -> DataFrame:
    """Scores of all ``documents``; a quarter of the ids is held out of the fit on ``labels``."""
    docs, labels = spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_toxicity(docs.select("doc_id", "text"), labels.where(~held_out))
    scored = score_texts(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
