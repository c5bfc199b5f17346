"""Packing of token ids into training sequences with little padding.

Each partition keeps a fixed number of open sequences.  Full sequences' worth of a document goes out
at once; what is left of it goes where it fits most tightly.  If it fits nowhere, the fullest open
sequence is emitted to make room.  Sequences still open at the end of a partition are merged with
those of other partitions in the same way.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from vaxlake.llm.encoding import encoder, tokenizer_file

PIECE = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
#: Partitions whose open sequences are merged in one task.
TOGETHER = 8


class OpenSequences:
    """A bounded set of sequences that still take items; an item is never cut."""

    def __init__(self, size: int, most: int) -> None:
        self.size, self.most = size, most
        self.room: list[tuple[int, int]] = []  # free places and number, ascending
        self.items: dict[int, list] = {}
        self.made = 0

    def place(self, length: int, item: object) -> list[list]:
        """Put the item where it fits most tightly; returns the items of sequences that are complete."""
        complete = []
        k = bisect_left(self.room, (length, -1))
        if k < len(self.room):
            free, number = self.room.pop(k)
        else:
            if len(self.room) == self.most:
                complete.append(self.items.pop(self.room.pop(0)[1]))
            free, number = self.size, self.made
            self.made += 1
            self.items[number] = []
        self.items[number].append(item)
        if free > length:
            insort(self.room, (free - length, number))
        else:
            complete.append(self.items.pop(number))
        return complete


def pack(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048, open_sequences: int = 256) -> DataFrame:
    """Pieces of documents and their places: ``doc_id, start, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds a piece's token ids as little-endian unsigned 32-bit integers, ``start`` counts
    its document's ids before it and ``offset`` those before it in its sequence.  ``end_id`` closes
    each document, so an empty or null text is one id long.  Repeated rows and rows without a
    ``doc_id`` are packed like any other; further columns are ignored.
    """

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        bins = OpenSequences(size, open_sequences)
        closing = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            out = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer).encode(batch.column(1).to_pylist())):
                ids += closing
                total = len(ids) // 4
                sequences = [[(doc_id, k, ids[4 * k : 4 * (k + size)], total)] for k in range(0, total - size + 1, size)]
                if rest := total % size:
                    sequences += bins.place(rest, (doc_id, total - rest, ids[4 * (total - rest) :], total))
                for pieces in sequences:
                    out += _placed(pieces, part << 33 | number)
                    number += 1
            yield _batch(out, -1)
        out = []
        for pieces in bins.items.values():
            out += _placed(pieces, part << 33 | number)
            number += 1
        yield _batch(out, part // TOGETHER)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sequences of one lane come together; those of no lane are final."""
        lane, waiting = None, []
        for batch in batches:
            lanes = batch.column("lane").to_numpy()
            done = batch.drop_columns(["lane"])
            yield done.filter(pa.array(lanes < 0))
            for k in np.flatnonzero(lanes >= 0).tolist():
                if lanes[k] != lane:
                    yield from merged(waiting)
                    lane, waiting = lanes[k], []
                waiting.append([c[k].as_py() for c in done.columns])
        yield from merged(waiting)

    def merged(rows: list[list]) -> Iterator[pa.RecordBatch]:
        sequences: dict[int, list] = {}
        for doc_id, start, ids, total, sequence, _ in rows:
            sequences.setdefault(sequence, []).append((doc_id, start, ids, total))
        used = {s: sum(len(p[2]) for p in pieces) // 4 for s, pieces in sequences.items()}
        bins, out = OpenSequences(size, len(used) + 1), []
        for s in sorted(used, key=lambda s: (-used[s], s)):
            out += bins.place(used[s], s)
        for group in [*out, *bins.items.values()]:
            yield _batch(_placed([p for s in group for p in sequences[s]], group[0]), -1).drop_columns(["lane"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    placed = rows.mapInArrow(first, f"{PIECE}, lane long")
    # final sequences are spread by their own number, open ones meet in their lane
    spread = F.when(F.col("lane") < 0, -F.col("sequence_id") - 1).otherwise(F.col("lane"))
    return placed.repartition(spread).sortWithinPartitions("lane", "sequence_id", "offset").mapInArrow(merge, PIECE)


def _placed(pieces: list[tuple], sequence: int) -> list[tuple]:
    out, offset = [], 0
    for doc_id, start, ids, total in pieces:
        out.append((doc_id, start, ids, total, sequence, offset))
        offset += len(ids) // 4
    return out


def _batch(rows: list[tuple], lane: int) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    columns = list(zip(*rows)) or [()] * len(types)
    names = [x.split()[0] for x in PIECE.split(", ")]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns, types), pa.array([lane] * len(rows), pa.int64())], [*names, "lane"])


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document of ``documents`` lies in sequences of 2048 ids."""
    return digests(pack(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file(), end_id=1))


def digests(pieces: DataFrame) -> DataFrame:
    """Pieces with the length and CRC-32 of their ids instead of the ids."""
    length = (F.octet_length("ids") / 4).cast("long")
    return pieces.select("doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
