"""Groups of words that differ by a single edit: a character added, left out or replaced.

Two words are one edit apart if their common prefix and common suffix together reach the longer one's
length less one.  This is tested for many pairs at once: words stand as rows of a matrix of code
points, and a block of rows is compared with the block some rows further on.  Only words that are
equal outside of one short stretch meet, so no group of them grows with the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from vaxlake.llm.windows import prefix_hashes, span_hashes
from vaxlake.llm.words import LOWER, batches as text_batches
from vaxlake.sources.lake import ensure_checkpoint_dir

#: Code points of the stretch in which two compared words may differ; words of over 16 have 8 stretches.
STRETCH, STRETCHES = 2, 8


def letter_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of A-Z, a-z and U+00C0 to U+00FF in UTF-8 bytes."""
    letter = np.zeros(len(data) + 2, bool)
    low = data | 32
    letter[1:-1] = (low >= 97) & (low <= 122) & (data < 128) | (data == 0xC3)
    letter[2:-1] |= data[:-1] == 0xC3
    edge = np.flatnonzero(letter[1:] != letter[:-1])
    return edge[::2], edge[1::2]


def word_counts(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word, n`` for the letter runs of all texts, with A-Z as a-z: those of ``least_length`` code points that occur ``least_count`` times.

    Null texts have no words.  Within a task words are told apart by 64-bit hashes.
    """

    def count(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for _, part in text_batches(batch.column(0).to_pylist()):
                data = LOWER[np.frombuffer(b" ".join(part), np.uint8)]
                start, end = letter_runs(data)
                wide = np.cumsum(np.r_[0, data == 0xC3])
                long = end - start - wide[end] + wide[start] >= least_length
                start, end = start[long], end[long]
                _, first, n = np.unique(span_hashes(prefix_hashes(data), start, end), return_index=True, return_counts=True)
                start, size = start[first], end[first] - start[first]
                stop = np.cumsum(size)
                letters = data[np.arange(size.sum()) + np.repeat(start - stop + size, size)]
                word = pa.Array.from_buffers(pa.string(), len(size), [None, pa.py_buffer(np.r_[0, stop].astype("<i4")), pa.py_buffer(letters)])
                yield pa.RecordBatch.from_arrays([word, pa.array(n)], ["word", "n"])

    texts = docs.where(F.col("text").isNotNull()).select(F.col("text").cast("binary").alias("data"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _points(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points in rows of ``width``, from the left and from the right, and the lengths."""
    size = np.array([len(w) for w in words])
    inside = np.arange(width) < size[:, None]
    left, right = np.zeros((len(words), width), np.uint32), np.zeros((len(words), width), np.uint32)
    left[inside] = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
    right[inside[:, ::-1]] = left[inside]
    return left, right, size


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal columns at the start of each pair of rows."""
    other = a != b
    return np.where(other.any(axis=1), other.argmax(axis=1), a.shape[1])


def _single_edits(group: np.ndarray, width: int, begin: np.ndarray, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one group that are one edit apart, first differing in the group's own stretch."""
    left, right, size = _points(words, width)
    stretch = max(STRETCH, -(-width // STRETCHES))
    found, apart = [(np.zeros(0, np.int64),) * 2], 1
    rows = np.arange(len(words))
    while len(rows := rows[rows + apart < len(words)]) and len(rows := rows[group[rows] == group[rows + apart]]):
        a, b = rows, rows + apart
        some = np.maximum(size[a], size[b]) == width  # shorter pairs meet under a width of their own
        a, b = a[some], b[some]
        prefix = _common(left[a], left[b])
        edit = (prefix + _common(right[:, ::-1][a], right[:, ::-1][b]) >= width - 1) & (prefix >= begin[a]) & (prefix < begin[a] + stretch) & (prefix < width)
        found.append((a[edit], b[edit]))
        apart += 1
    return tuple(np.concatenate(x) for x in zip(*found))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, cut where the first two columns change."""
    held = None
    for batch in batches:
        rows = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        width, group = rows.column(0).to_numpy(), rows.column(1).to_numpy()
        edge = np.flatnonzero((width[1:] != width[:-1]) | (group[1:] != group[:-1])) + 1
        last = int(edge[-1]) if len(edge) else 0
        if last:
            yield rows.slice(0, last)
        held = rows.slice(last)
    if held is not None and held.num_rows:
        yield held


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word its number of near words in a group, and the most frequent of them.

    Rows come in order of width, group and word.
    """
    for rows in _whole_groups(b for b in batches if b.num_rows):
        width, group, begin, n = (rows.column(k).to_numpy() for k in (0, 1, 2, 4))
        words = rows.column(3).to_pylist()
        cut = np.flatnonzero(np.r_[True, width[1:] != width[:-1], True])
        for a, b in zip(cut[:-1], cut[1:]):
            one, two = _single_edits(group[a:b], int(width[a]), begin[a:b], words[a:b])
            one, two = np.r_[one, two] + a, np.r_[two, one] + a
            order = np.lexsort((two, -n[two], one))
            one, two = one[order], two[order]
            first = np.flatnonzero(np.diff(one, prepend=-1))
            word, form = (pa.array([words[k] for k in x[first]], pa.string()) for x in (one, two))
            columns = [word, pa.array(np.diff(np.r_[first, len(one)])), pa.array(n[two[first]]), form]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n_near", "form_n", "form"])


def spelling_forms(counts: DataFrame, ratio: float = 5.0) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of ``counts`` (``word``, ``n``).

    ``n_near`` counts the words one edit away.  ``form`` is the most frequent of them, the least in
    code-point order if several are, provided that it occurs ``ratio`` times as often as the word; else
    it is null, like its count ``form_n``.  ``root`` follows the forms to the last.  Rows without a word
    are left out, those of one word added up, a null ``n`` counts as 0.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    words = counts.where(F.col("word").isNotNull()).groupBy("word").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n")).checkpoint()
    length = F.length("word")
    stretch = F.greatest(F.lit(STRETCH), F.ceil(F.col("width") / STRETCHES)).cast("int")
    placed = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("width")).where("width > 0")
    placed = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("width") - 1, stretch)).alias("begin"))
    after = F.greatest(F.col("width") - F.col("begin") - stretch, F.lit(0))
    around = F.xxhash64("width", "begin", F.substring("word", F.lit(1), F.col("begin")), F.substring("word", length - after + 1, after))
    groups = placed.select("width", around.alias("group"), "begin", "word", "n").repartition("group").sortWithinPartitions("width", "group", "word")
    near = groups.mapInArrow(_near_words, "word string, n_near long, form_n long, form string").groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    )
    found = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best.form", (-F.col("best.less")).alias("form_n"))
    often = (F.col("form_n") >= ratio * F.col("n")) & (F.col("form_n") > F.col("n"))
    found = found.withColumns({"form": F.when(often, F.col("form")), "form_n": F.when(often, F.col("form_n"))}).checkpoint()
    roots = _followed(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "form", "word").alias("root"), "n", "n_near", "form_n")


def _followed(links: DataFrame) -> DataFrame:
    """``word, root`` with each root replaced by its own until none has one; each turn doubles the way."""
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if links.where("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")
