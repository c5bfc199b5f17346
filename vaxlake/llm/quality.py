"""Quality grades of texts by ordinal regression.

Raters' grades have an order but no distances.  The model gives each text one value, a sum of weights
of its hashed words and signs, and cuts the line of values at ordered thresholds: the chance of at
least grade k is the logistic function of the value less threshold k.  All grades share the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vaxlake.llm.windows import mixed, prefix_hashes, span_hashes
from vaxlake.llm.words import LOWER, batches as text_batches, words

#: Hashed features.
FEATURES = 1 << 18
#: Bytes of a word that count as its stem.
STEM = 5
#: Share of a text's words from which a word counts as frequent in it.
FREQUENT = 0.05


def _features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features present in each text, by text and feature.

    Words and runs of signs, each once more if frequent; the stems of words, which may have many
    endings; words in capitals; repeated words.
    """
    found = words(texts, by_kind=True)
    if not len(found.hash):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    capital = np.cumsum(np.r_[0, (found.data >= 65) & (found.data <= 90)])
    length = found.end - found.start
    loud = (length > 1) & (capital[found.end] - capital[found.start] == length)
    again = np.r_[False, (found.hash[1:] == found.hash[:-1]) & (found.text[1:] == found.text[:-1])]
    stem = length > STEM
    stems = span_hashes(prefix_hashes(LOWER[found.data]), found.start[stem], found.start[stem] + STEM) + np.uint64(3)
    text = np.concatenate([found.text, found.text[stem], found.text[loud], found.text[again]])
    value = np.concatenate([found.hash, stems, np.full(loud.sum(), 1, np.uint64), np.full(again.sum(), 2, np.uint64)])
    feature = (mixed(value) % np.uint64(FEATURES)).astype(np.int64)
    key, times = np.unique(text * FEATURES + feature, return_counts=True)
    text, feature = key // FEATURES, key % FEATURES
    often = times >= FREQUENT * np.bincount(found.text, minlength=len(texts))[text]
    more = (mixed(feature[often].astype(np.uint64) + np.uint64(FEATURES)) % np.uint64(FEATURES)).astype(np.int64)
    key = np.unique(np.concatenate([key, text[often] * FEATURES + more]))
    return key // FEATURES, key % FEATURES


class OrdinalModel:
    """Cumulative-link logistic regression with one weight for each feature."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray) -> None:
        self.weights, self.thresholds = weights, thresholds

    @classmethod
    def fit(cls, rows: list[np.ndarray], grades: np.ndarray, steps: int = 300, decay: float = 1.0, least: int = 3, telling: float = 3.0) -> OrdinalModel:
        """``rows`` holds each text's features; a feature gets a weight if ``least`` texts have it and
        their mean grade is ``telling`` standard errors off the mean of all.

        A grade counts by the square root of its number of texts, so that rare ones are learnt too.
        """
        if not len(rows):
            return cls(np.zeros(FEATURES, np.float32), np.zeros(0))
        top = int(grades.max())
        row, feature = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
        holders = np.bincount(feature, minlength=FEATURES)
        shift = np.bincount(feature, weights=(grades - grades.mean())[row], minlength=FEATURES) if len(row) else holders
        used = (holders >= least) & (np.abs(shift) >= telling * grades.std() * np.sqrt(holders))
        row, feature = row[used[feature]], feature[used[feature]]
        per_grade = np.bincount(grades, minlength=top + 1)
        share = 1 / np.sqrt(per_grade[grades])
        share /= share.sum()
        reached = grades[:, None] > np.arange(top)
        state = np.zeros(FEATURES + top)
        state[FEATURES:] = np.arange(top) - (top - 1) / 2
        mean, spread = np.zeros_like(state), np.zeros_like(state)
        for step in range(1, steps + 1):  # Adam on all rows
            value = np.bincount(row, weights=state[feature], minlength=len(rows))
            miss = (_logistic(value[:, None] - state[FEATURES:]) - reached) * share[:, None]
            slope = np.concatenate([np.bincount(feature, weights=miss.sum(axis=1)[row], minlength=FEATURES), -miss.sum(axis=0)])
            slope[:FEATURES] += decay / len(rows) * state[:FEATURES]
            mean += 0.1 * (slope - mean)
            spread += 0.01 * (slope**2 - spread)
            state -= 0.03 * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
            state[FEATURES:] = np.maximum.accumulate(state[FEATURES:])
        return cls(state[:FEATURES].astype(np.float32), state[FEATURES:])

    def tails(self, texts: list[bytes]) -> np.ndarray:
        """Chance of at least grade 1, 2, ... for each text."""
        text, feature = _features(texts)
        value = np.bincount(text, weights=self.weights[feature], minlength=len(texts))
        return _logistic(value[:, None] - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_quality(docs: DataFrame, rated: DataFrame, sample: int = 12_000) -> OrdinalModel:
    """Fit on ``rated`` (``doc_id``, ``grade`` from 0 up), on ``sample`` of its rows at most.

    The sample is chosen by a hash of the ids.  Rows without an id, a grade or a text in ``docs`` are
    left out.
    """
    rated = rated.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("grade").cast("int").alias("grade")).dropna().groupBy("doc_id").agg(F.min("grade").alias("grade"))
    some = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, part in text_batches(batch.column(2).to_pylist()):
                text, feature = _features(part)
                found += [x.astype("<i4").tobytes() for x in np.split(feature, np.cumsum(np.bincount(text, minlength=len(part)))[:-1])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())], ["doc_id", "grade", "features"])

    rows = texts.join(F.broadcast(some), "doc_id").select("doc_id", "grade", "data").mapInArrow(features, "doc_id long, grade int, features binary")
    rows = sorted(rows.collect())  # ``sample`` rows
    return OrdinalModel.fit([np.frombuffer(r.features, "<i4") for r in rows], np.array([r.grade for r in rows], np.int64))


def grade_texts(docs: DataFrame, model: OrdinalModel, good: int) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``good_chance``, the chance of grade ``good`` or more.

    If no rated text reached that grade, none can be told from the good ones and the chance is 1.
    Columns of these names are replaced.  A null text is graded like an empty one; every row gets a
    grade of its own, whatever its other columns hold.
    """

    @F.pandas_udf("expected_grade double, good_chance double")
    def grade(texts):
        import pandas as pd

        data = [t.encode() for t in texts]
        tails = [model.tails(part) for _, part in text_batches(data)]
        tails = np.concatenate(tails) if tails else np.zeros((0, len(model.thresholds)))
        chance = tails[:, good - 1] if 0 < good <= tails.shape[1] else np.ones(len(data))
        return pd.DataFrame({"expected_grade": tails.sum(axis=1), "good_chance": chance})

    names = [c for c in docs.columns if c.lower() not in ("expected_grade", "good_chance")]
    return docs.select(*names, grade(F.coalesce("text", F.lit(""))).alias("_grade")).select(*names, "_grade.expected_grade", "_grade.good_chance")


def grade_of(quality: Column, toxic: Column) -> Column:
    """0 for toxic texts, 1 for poor ones, 2 for good ones."""
    return F.when(toxic == 1, 0).when(quality == 0, 1).when(quality == 1, 2)


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that are good with a chance of ``least`` or more, with their grades."""
    model = fit_quality(docs, labels.select("doc_id", grade_of(F.col("quality"), F.col("toxic")).alias("grade")))
    return grade_texts(docs, model, good=2).where(F.col("good_chance") >= least)


def selected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of ``documents`` worth training on, by a model fitted on ``labels``."""
    chosen = good_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return chosen.select("doc_id", "expected_grade", "good_chance")
