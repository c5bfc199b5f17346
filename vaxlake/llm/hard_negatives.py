"""Hard negatives for contrastive training: rows of another label that an anchor finds almost as close as its positives.

The search is exact.  Similar anchors share a list of the candidates, in order of the greatest inner
product that the angles to their centre allow.  It is sorted once, and each anchor walks along it until
no later candidate can enter its result.  Candidates stay where they are; anchors go to them in turns
of bounded size, and each task returns its best rows alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from vaxlake.sources.lake import ensure_checkpoint_dir, new_run_dir

#: Anchors in one turn, anchors of a shared list, candidates of a task sorted together, steps of a walk.
TURN, SHARED, BLOCK, STEP = 16_384, 64, 8192, 512


def matrix(vectors: pa.ListArray, size: int) -> np.ndarray:
    """Rows of ``size`` numbers; shorter vectors end with zeros."""
    length = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), size))
    out[np.arange(size) < length[:, None]] = vectors.flatten().to_numpy()
    return out


def shared_lists(anchors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Groups of similar anchors: their numbers, the unit vector of their centre, and the widest angle to it."""
    if not len(anchors):
        return []
    unit = anchors / np.maximum(np.linalg.norm(anchors, axis=1, keepdims=True), 1e-300)
    centres = unit[::SHARED]
    for _ in range(3):
        nearest = np.concatenate([np.argmax(part @ centres.T, axis=1) for part in np.split(unit, range(4096, len(unit), 4096))])
        sums = np.stack([np.bincount(nearest, weights=column, minlength=len(centres)) for column in unit.T], axis=1)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-300), centres)
    order = np.argsort(nearest, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(nearest[order])) + 1)
    return [(g, centres[nearest[g[0]]], float(np.arccos(np.clip((unit[g] @ centres[nearest[g[0]]]).min(), -1, 1)))) for g in groups if len(g)]


class Search:
    """The best rows for many wishes: of an anchor, among rows of its label or of others, within bounds.

    A row fits if ``low <= 100 * score <= high``.  Each wish keeps its ``count`` first rows by falling
    score and rising id; further candidates may come at any time.
    """

    def __init__(self, anchors: np.ndarray, ids: np.ndarray, labels: np.ndarray, of: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, count: int) -> None:
        self.anchors, self.ids, self.labels, self.of, self.low, self.high, self.same, self.count = anchors, ids, labels, of, low, high, same, count
        self.lists, self.norms = shared_lists(anchors), np.linalg.norm(anchors, axis=1)
        self.score = np.full((len(of), count), -np.inf)
        self.row = np.full((len(of), count), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        norms = np.linalg.norm(vectors, axis=1)
        wishes = np.argsort(self.of, kind="stable")
        first = np.searchsorted(self.of[wishes], np.arange(len(self.anchors) + 1))
        for members, centre, widest in self.lists:
            angle = np.arccos(np.clip(vectors @ centre / np.maximum(norms, 1e-300), -1, 1))
            # a little above the exact bound, so that rounding never ends a walk too early
            bound = norms * np.minimum(1, np.cos(np.maximum(0, angle - widest)) + 1e-7)
            order = np.argsort(-bound, kind="stable")
            active = np.concatenate([wishes[first[m] : first[m + 1]] for m in members])
            for begin in range(0, len(order), STEP):
                ahead = 100 * self.norms[self.of[active]] * bound[order[begin]]
                active = active[(ahead >= self.low[active]) & (ahead >= 100 * self.score[active, -1])]
                if not len(active):
                    break
                self._walk(active, order[begin : begin + STEP], ids, labels, vectors)

    def _walk(self, active: np.ndarray, some: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        used, place = np.unique(self.of[active], return_inverse=True)
        score = (self.anchors[used] @ vectors[some].T)[place]
        mine, last, last_row = self.of[active], self.score[active, -1:], self.row[active, -1:]
        fits = (labels[some] == self.labels[mine][:, None]) == self.same
        fits &= (100 * score >= self.low[active][:, None]) & (100 * score <= self.high[active][:, None])
        fits &= (score > last) | (score == last) & (ids[some] < last_row)
        if self.same:
            fits &= ids[some] != self.ids[mine][:, None]
        wish, candidate = np.nonzero(fits)
        hit = np.unique(wish)
        wish = np.concatenate([wish, np.repeat(hit, self.count)])
        value = np.concatenate([score[fits], self.score[active[hit]].ravel()])
        row = np.concatenate([ids[some][candidate], self.row[active[hit]].ravel()])
        order = np.lexsort((row, -value, wish))
        start = np.searchsorted(wish[order], hit)
        best = order[start[:, None] + np.arange(self.count)]
        self.score[active[hit]], self.row[active[hit]] = value[best], row[best]


def _best(rows: DataFrame, size: int, wishes: dict, count: int, same: bool) -> DataFrame:
    """``wish, id, score, rank``: the first ``count`` rows of each wish."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = Search(**wishes, same=same, count=count), []
        for batch in _then(batches, None):
            held += [batch] if batch is not None else []
            if held and (batch is None or sum(b.num_rows for b in held) >= BLOCK):
                block = pa.Table.from_batches(held).combine_chunks()
                ids, labels, vectors = (block.column(k).combine_chunks() for k in range(3))
                found.add(ids.to_numpy(), labels.to_numpy(), matrix(vectors, size))
                held = []
        wish, place = np.nonzero(found.score > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(wish), pa.array(found.row[wish, place]), pa.array(found.score[wish, place])], ["wish", "id", "score"])

    first = Window.partitionBy("wish").orderBy(F.desc("score"), "id")
    return rows.mapInArrow(search, "wish long, id long, score double").withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= count)


def _then(batches: Iterator, last: object) -> Iterator:
    yield from batches
    yield last


def hard_negatives(rows: DataFrame, anchor: str, positives: int = 5, negatives: int = 10, least: float = 30, most: float = 90) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id``, ``label`` and ``vector``; a score is an inner product.  Anchors are the rows
    for which the SQL expression ``anchor`` over these columns holds.  An anchor's positives are its
    best other rows of the same label.  The negatives of a positive are the best rows of other labels
    whose score is ``least`` to ``most`` percent of the positive's.  Ties go to the lesser id.

    Rows take no part without an id, a label or a vector, or with a component that is null or not
    finite.  Of rows with one id the least counts, by label and vector.  Shorter vectors end with zeros.
    Scores of whole numbers are exact up to 2^53.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector"))
    rows = rows.dropna().where(sound).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.label", "row.vector").checkpoint()
    anchors = rows.where(anchor)
    size, count = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count_if(F.expr(anchor))).first()
    turns = max(1, -(-count // TURN))
    # few tasks for each core: each returns a best list for every wish
    candidates = rows.coalesce(4 * spark.sparkContext.defaultParallelism)
    folder = new_run_dir(spark, "negatives")
    for turn in range(turns):
        some = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(turns)) == turn).orderBy("vec_id").toArrow()  # about TURN rows
        ids, labels, vectors = (some.column(k).combine_chunks() for k in range(3))
        ids, labels, vectors = ids.to_numpy(), labels.to_numpy(), matrix(vectors, size)
        every = np.arange(len(ids))
        wishes = {"anchors": vectors, "ids": ids, "labels": labels, "of": every, "low": np.full(len(ids), -np.inf), "high": np.full(len(ids), np.inf)}
        near = sorted((r.wish, r.rank, r.id, r.score) for r in _best(candidates, size, wishes, positives, True).collect())  # ``positives`` for each anchor
        of, score = np.array([r[0] for r in near], np.int64), np.array([r[3] for r in near])
        wishes |= {"of": of, "low": least * score, "high": most * score}
        pairs = spark.createDataFrame(pa.table({"wish": pa.array(np.arange(len(near))), "anchor_id": pa.array(ids[of]), "positive_id": pa.array([r[2] for r in near], pa.int64()), "positive_score": pa.array(score)}))
        found = _best(candidates, size, wishes, negatives, False).join(F.broadcast(pairs), "wish")
        found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).write.parquet(f"{folder}/turn={turn}")
    return spark.read.parquet(folder).drop("turn")
