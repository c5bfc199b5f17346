"""Removal of byte strings that repeat within or between documents.

A byte goes when a string of ``width`` bytes that covers it starts at another place too.  Strings
are compared through their anchors (see ``windows``), so a document sends about one short row for
every ``width / 2`` bytes instead of its text.  Runs of windows that stand whole elsewhere are
settled by these rows alone.  The others, mostly the ends of copied passages, send their bytes once
for each different content; a suffix array over their blocks brings equal stretches together, and
the windows in them are compared to the byte.  Anchors with too many contexts for that, such as those at
the border of a header that many documents share, send their windows one by one as hashes instead,
which spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from vaxlake.llm.lyndon import suffix_array
from vaxlake.llm.windows import mixed, prefix_hashes, span_hashes, window_runs

#: ``place`` holds the first window's start (32 bits), how far the last one and the anchor lie from it (16 each).
RUN = "doc_id long, place long, gram long, content long, state int"
VERDICT = "doc_id long, place long, gram long, whole boolean, compare boolean, crowded boolean"
#: Without ``bytes``, a row is one window of a crowded anchor, with its hash as ``gram`` and the anchor's as ``anchor``,
#: or, where ``whole`` is null too, a span that is already known to go, from ``first`` to ``anchor``.
CONTEXT = "doc_id long, first long, anchor long, gram long, whole boolean, bytes binary"
#: States of a run: it must meet others, it does though it is known to repeat, it repeats and is settled.
OPEN, KNOWN, SETTLED = 0, 1, 2
SPAN = "doc_id long, start long, end long"
#: Bytes of the blocks that the suffix array is built over.
BLOCK = 32
#: Bytes of contexts that are sorted together, unless one anchor has more.
BATCH = 1 << 20
#: Bytes that the contexts of one anchor may have to be sorted together.
CROWDED = 1 << 22


def remove_repeats(docs: DataFrame, width: int = 200) -> DataFrame:
    """``doc_id, n_bytes, removed, kept``: the spans removed from each text and the bytes left.

    ``removed`` lists maximal spans as start and end; ``kept`` is binary, since a cut may fall
    inside a character.  A null text counts as empty and texts shorter than ``width`` stay whole.
    Rows that share a ``doc_id`` lose the spans found in any of them; a row without one loses
    nothing.  Other columns are ignored.  ``width`` is from 63 to 65,000.
    """
    if not 63 <= width <= 65_000:
        raise ValueError("width must be from 63 to 65,000")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    runs = texts.where("doc_id is not null").mapInArrow(_runs(width), RUN)
    # settled runs need no partner and are spread evenly
    meeting = F.when(F.col("state") == SETTLED, F.xxhash64("doc_id", "place")).otherwise(F.col("gram"))
    verdicts = runs.repartition(meeting).sortWithinPartitions("gram", "content").mapInArrow(_settle(CROWDED // (2 * width)), VERDICT)
    asked = verdicts.where("compare").groupBy("doc_id").agg(F.collect_list(F.struct("place", "gram", "whole", "crowded")).alias("runs"))
    contexts = texts.join(asked, "doc_id").mapInArrow(_contexts(width), CONTEXT)
    partial = contexts.repartition("gram").sortWithinPartitions("gram", "anchor").mapInArrow(_compare(width), SPAN)
    start = F.shiftright("place", 32)
    whole = verdicts.where("whole").select("doc_id", start.alias("start"), (start + F.shiftright("place", 16).bitwiseAND(0xFFFF) + width).alias("end"))
    spans = whole.unionByName(partial).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return texts.join(spans, "doc_id", "left").mapInArrow(_cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def _runs(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc_id, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                grams, anchor, first, last, content = window_runs(np.frombuffer(data.as_buffer(), np.uint8), width)
                if len(grams):
                    # equal content counts as a repeat only with the anchor at the same place
                    found.append((first << 32 | last - first << 16 | anchor - first, grams.view(np.int64), (content ^ mixed((anchor - first).astype(np.uint64))).view(np.int64)))
                    ids.append(np.full(len(grams), doc_id, np.int64))
            if found:
                columns = [np.concatenate(ids), *map(np.concatenate, zip(*found))]
                # a run that repeats in this batch is settled; one of its kind goes on to meet others
                _, one, kind, times = np.unique(columns[-1], return_index=True, return_inverse=True, return_counts=True)
                state = np.where(times[kind] > 1, SETTLED, OPEN).astype(np.int32)
                state[one[times > 1]] = KNOWN
                yield _batch(RUN, [*columns, state])

    return run


def _batch(schema: str, columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [x.split()[0] for x in schema.split(", ")][: len(columns)])


def _settle(most: int):
    return lambda batches: _crowded(_verdicts(batches), most)


def _crowded(verdicts: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Mark the runs to compare whose anchor has more than ``most`` of them.

    Runs to compare come sorted by anchor.  Those of the last anchor wait until it ends or has too many.
    """
    held: list[pa.RecordBatch] = []
    crowd = None  # the last anchor that has too many
    for batch in _with_end(verdicts):
        if batch is not None:
            others = batch.filter(pc.invert(batch["compare"]))
            yield others.append_column("crowded", pa.array(np.zeros(others.num_rows, bool)))
            held.append(batch.filter(batch["compare"]))
        held = [b for b in held if b.num_rows]
        if not held:
            continue
        rows = pa.Table.from_batches(held).combine_chunks()
        gram = rows["gram"].to_numpy()
        first = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]])
        size = np.diff(first, append=len(gram))
        many = size > most
        many[0] |= crowd is not None and gram[0] == crowd
        if many[-1]:
            crowd = gram[-1]
        n = len(gram) if batch is None or many[-1] else int(first[-1])
        yield from rows.append_column("crowded", pa.array(np.repeat(many, size))).slice(0, n).to_batches()
        held = rows.slice(n).to_batches()


def _verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which runs repeat whole, and which one of each content must be compared with others.

    Rows come sorted by anchor and content.  Only the last row waits for its successor, so an
    anchor may have any number of rows.
    """
    held: np.ndarray | None = None  # the last row
    before = opened = None  # the row before it; the first content of its anchor
    end = np.zeros((5, 0), np.int64)
    for batch in _with_end(batches):
        new = end if batch is None else np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])
        if batch is not None:
            settled = new[4] == SETTLED
            if settled.any():
                done = new[:3, settled]
                yield _batch(VERDICT, [*done, np.ones(done.shape[1], bool), np.zeros(done.shape[1], bool)])
            new = new[:, ~settled]
        rows = new if held is None else np.concatenate([held[:, None], new], axis=1)
        if rows.shape[1] == 0:
            continue
        gram, content = rows[2], rows[3]
        n = len(gram) - (batch is not None)
        same_gram = np.r_[before is not None and before[0] == gram[0], gram[1:] == gram[:-1]]
        same = same_gram & np.r_[before is not None and before[1] == content[0], content[1:] == content[:-1]]
        at = np.maximum.accumulate(np.where(same_gram, -1, np.arange(len(gram))))
        first = np.where(at >= 0, content[at], opened if opened is not None else 0)
        next_gram, next_same = np.r_[same_gram[1:], False], np.r_[same[1:], False]
        whole = same | next_same | (rows[4] == KNOWN)
        compare = ~next_same & (next_gram | (first != content))
        keep = np.flatnonzero((whole | compare)[:n])
        if len(keep):
            yield _batch(VERDICT, [*rows[:3, keep], whole[keep], compare[keep]])
        if batch is not None:
            held, opened = rows[:, -1], first[-1]
            if n:
                before = (gram[-2], content[-2])


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if b.num_rows)
    yield None


def _contexts(width: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, crowded, size = [], [], 0
            for i, data, runs in zip(*(c.to_pylist() for c in batch.columns)):
                for r in runs:
                    first, last, anchor = r["place"] >> 32, r["place"] >> 16 & 0xFFFF, r["place"] & 0xFFFF
                    context = (i, first, first + anchor, r["gram"], r["whole"], data[first : first + last + width])
                    if not r["crowded"]:
                        out.append(context)
                        continue
                    crowded.append(context)
                    size += len(context[-1])
                    if size >= BATCH:
                        yield _windows(crowded, width)
                        crowded, size = [], 0
            if crowded:
                yield _windows(crowded, width)
            if out:
                yield _batch(CONTEXT, [*zip(*out)])

    return cut


def _windows(contexts: list[tuple], width: int) -> pa.RecordBatch:
    """One row for each different window of the contexts, and the spans of those that repeat here."""
    doc_id, first, _, gram, whole, texts = zip(*contexts)
    doc_id, first, gram, whole = map(np.array, (doc_id, first, gram, whole))
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    count = np.maximum(size - width + 1, 0)
    c = np.repeat(np.arange(len(texts)), count)
    at = np.arange(len(c)) - (np.cumsum(count) - count)[c]
    begin = (np.cumsum(size) - size)[c] + at
    window = span_hashes(prefix_hashes(np.frombuffer(b"".join(texts), np.uint8)), begin, begin + width)
    _, one, which, times = np.unique(window ^ mixed(gram.view(np.uint64))[c], return_index=True, return_inverse=True, return_counts=True)
    hit = np.flatnonzero((times[which] > 1) & ~whole[c])
    new = np.r_[True, (np.diff(hit) > 1) | (np.diff(c[hit]) > 0)][: len(hit)]
    start, last = hit[new], hit[np.r_[new[1:], True][: len(hit)]]
    known = (times > 1) | whole[c[one]]
    place = first[c] + at
    spread = mixed((doc_id[c[start]] << 32 ^ place[start]).view(np.uint64)).view(np.int64)
    columns = [
        np.r_[doc_id[c[start]], doc_id[c[one]]],
        np.r_[place[start], place[one]],
        np.r_[place[last] + width, gram[c[one]]],
        np.r_[spread, window[one].view(np.int64)],
        pa.array(np.r_[np.zeros(len(start), bool), known], mask=np.arange(len(start) + len(one)) < len(start)),
        pa.nulls(len(start) + len(one), pa.binary()),
    ]
    return _batch(CONTEXT, columns)


class _Meeting:
    """Finds windows of crowded anchors that stand elsewhere too; they come sorted by their hash."""

    def __init__(self, width: int) -> None:
        self.width = width
        self.held = np.zeros((5, 0), np.int64)  # the last window, which waits for its successor
        self.before: np.ndarray | None = None  # anchor and hash of the one before it

    def spans(self, batch: pa.RecordBatch | None) -> Iterator[pa.RecordBatch]:
        rows = self.held
        if batch is not None:
            done = batch.filter(pc.is_null(batch["whole"]))
            if done.num_rows:
                yield _batch(SPAN, [done[c] for c in ("doc_id", "first", "anchor")])
            batch = batch.filter(pc.is_valid(batch["whole"]))
            new = [batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("doc_id", "first", "anchor", "gram", "whole")]
            rows = np.concatenate([rows, np.stack(new)], axis=1)
        if not rows.shape[1]:
            return
        same = np.r_[self.before is not None and (rows[2:4, 0] == self.before).all(), (rows[2:4, 1:] == rows[2:4, :-1]).all(axis=0)]
        n = rows.shape[1] - (batch is not None)
        hit = np.flatnonzero(((same | np.r_[same[1:], False]) & (rows[4] == 0))[:n])
        if len(hit):
            yield _batch(SPAN, [rows[0, hit], rows[1, hit], rows[1, hit] + self.width])
        if n:
            self.before = rows[2:4, n - 1]
        self.held = rows[:, n:]


def _compare(width: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Contexts come sorted by anchor; an anchor's contexts are never parted."""
        held: list[pa.RecordBatch] = []
        meeting = _Meeting(width)
        for batch in _with_end(batches):
            single = None if batch is None else pc.is_null(batch["bytes"])
            if batch is None:
                yield from meeting.spans(None)
            elif pc.any(single).as_py():
                yield from meeting.spans(batch.filter(single))
                batch = batch.filter(pc.invert(single))
            if batch is not None:
                if batch.num_rows:
                    held.append(batch)
                if sum(b.nbytes for b in held) < BATCH:
                    continue
            if not held:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            gram = table["gram"].to_numpy()
            n = len(gram) if batch is None else int(np.searchsorted(gram == gram[-1], True))
            held = table.slice(n).to_batches()
            starts = np.flatnonzero(np.r_[True, gram[1 : max(n, 1)] != gram[: max(n, 1) - 1]]) if n else []
            sizes = pc.binary_length(table["bytes"]).to_numpy() if n else []
            total, begin = 0, 0
            for a, b in zip(starts, [*starts[1:], n]):
                total += int(np.sum(sizes[a:b]))
                if total >= BATCH or b == n:
                    yield _repeated(table.slice(begin, b - begin), width)
                    total, begin = 0, b

    return compare


def _repeated(contexts: pa.Table, width: int) -> pa.RecordBatch:
    """Spans of the windows that stand in two of the contexts with one anchor."""
    doc_id, first, anchor, gram, whole = (contexts[c].to_numpy() for c in ("doc_id", "first", "anchor", "gram", "whole"))
    texts = contexts["bytes"].to_pylist()
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts), np.uint8)
    base = np.cumsum(size) - size
    sums = prefix_hashes(data)
    # blocks are counted from the anchor, so that equal windows have equal blocks
    low = -((anchor - first) // BLOCK)
    count = np.maximum((size - (anchor - first)) // BLOCK - low, 0)
    owner = np.repeat(np.arange(len(texts)), count + 1)
    index = np.arange(len(owner)) - np.repeat(np.cumsum(count + 1) - count - 1, count + 1)
    number = low[owner] + index
    begin = (base + anchor - first)[owner] + number * BLOCK
    is_block = index < count[owner]
    symbol = np.zeros(len(owner), np.uint64)  # zero parts the contexts
    of = mixed(gram.view(np.uint64))[owner] + number.astype(np.uint64)
    symbol[is_block] = span_hashes(sums, begin[is_block], begin[is_block] + BLOCK) ^ mixed(of[is_block])
    order = suffix_array(symbol.view(np.int64))
    # stretches that fill a window's whole blocks stand side by side in the order
    held = (width - BLOCK + 1) // BLOCK  # whole blocks in any window
    order = order[(index + held <= count[owner])[order]]
    key = span_hashes(sums, begin[order], begin[order] + held * BLOCK) ^ mixed(of[order])
    new = np.r_[True, key[1:] != key[:-1]][: len(key)]
    stretch = np.cumsum(new)
    many = np.bincount(stretch)[stretch] > 1 if len(stretch) else np.zeros(0, bool)
    order, stretch = order[many], stretch[many]
    # each window belongs to the first block that starts in it
    shift = np.arange(BLOCK)
    start = begin[order][:, None] - shift
    c = owner[order][:, None]
    fits = (start >= base[c]) & (start + width <= (base + size)[c])
    start, c = start[fits], np.broadcast_to(c, fits.shape)[fits]
    tag = np.broadcast_to(stretch[:, None] * BLOCK + shift, fits.shape)[fits]
    window = span_hashes(sums, start, start + width) ^ mixed(tag.astype(np.uint64))
    _, which, times = np.unique(window, return_inverse=True, return_counts=True)
    hit = (times[which] > 1) & ~whole[c]
    start = np.sort(start[hit])
    c = np.searchsorted(base, start, "right") - 1
    edge = np.flatnonzero(np.r_[True, (np.diff(start) > 1) | (np.diff(c) > 0)][: len(start)])
    last = np.r_[edge[1:] - 1, len(start) - 1][: len(edge)]
    at = c[edge]
    return _batch(SPAN, [doc_id[at], start[edge] - base[at] + first[at], start[last] - base[at] + first[at] + width])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        removed, kept, sizes = [], [], []
        for data, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            merged: list[list[int]] = []
            for start, end in sorted((s["start"], min(s["end"], len(data))) for s in spans or ()):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                elif start < end:
                    merged.append([start, end])
            edges = [0, *(x for span in merged for x in span), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"start": a, "end": b} for a, b in merged])
            sizes.append(len(data))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, spans_type), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])


def removed_repeats(spark, data_dir: str) -> DataFrame:
    """What removing 200-byte repeats leaves of each document of ``documents``."""
    found = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", lost.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
