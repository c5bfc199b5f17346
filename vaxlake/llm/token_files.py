"""Token ids on disk, readable as one long run or by document key.

A data set is a folder with two Parquet tables, so that any store Spark writes to can hold it:

* ``ids``: blocks of raw ids (``width`` bytes each, little-endian) in document order, with the keys and
  lengths of their documents.  ``part`` and ``block`` order them.
* ``index``: for each bucket of keys a minimal perfect hash and, by its slots, each document's
  fingerprint, block and position.  A look-up costs the same however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from vaxlake.llm.encoding import encoder, tokenizer_file
from vaxlake.llm.perfect_hash import PerfectHash, fingerprints
from vaxlake.sources.lake import new_run_dir

IDS = "part int, block int, n_ids long, width int, payload binary, keys binary, lengths binary"
INDEX = "bucket int, levels array<binary>, prints binary, part binary, block binary, position binary, length binary"
#: Bytes of a block, unless one document has more, and keys of an index bucket.
BLOCK, BUCKET = 4 << 20, 20_000


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every text, close it with ``end_id`` and write all ids in ascending ``doc_id`` order.

    A null text counts as empty.  Rows without a ``doc_id`` come first and have no key.  Of rows
    that share one, all are written and the first is found by it.  Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, held, size = TaskContext.get().partitionId(), 0, [], 0
        codec = encoder(tokenizer)
        kind = "<u2" if max(len(codec.starts_word), end_id + 1) <= 1 << 16 else "<u4"
        for batch in batches:
            for key, ids in zip(batch.column(0).to_pylist(), codec.encode(batch.column(1).to_pylist())):
                data = np.append(np.frombuffer(ids, "<u4"), end_id).astype(kind)
                if held and size + data.nbytes > BLOCK:
                    yield _block(part, block, held)
                    block, held, size = block + 1, [], 0
                held.append((key, data))
                size += data.nbytes
        if held:
            yield _block(part, block, held)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, IDS).write.parquet(f"{folder}/ids")
    spark = docs.sparkSession
    blocks = spark.read.parquet(f"{folder}/ids").select("part", "block", "keys", "lengths")
    entries = blocks.mapInArrow(_entries, "doc_id long, part int, block int, position long, length long")
    buckets = max(1, entries.count() // BUCKET)
    index = entries.withColumn("bucket", _bucket(buckets)).repartition("bucket").sortWithinPartitions("bucket", "doc_id", "part", "block", "position")
    index.mapInArrow(_index, INDEX).withColumn("buckets", F.lit(buckets)).write.parquet(f"{folder}/index")


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int")


def _block(part: int, block: int, held: list[tuple]) -> pa.RecordBatch:
    ids = np.concatenate([data for _, data in held])
    keys = np.array([-1 if key is None else key for key, _ in held], "<i8")
    lengths = np.array([len(data) if key is not None else -len(data) for key, data in held], "<i8")  # below 0: no key
    row = {"part": part, "block": block, "n_ids": len(ids), "width": ids.itemsize, "payload": ids.tobytes(), "keys": keys.tobytes(), "lengths": lengths.tobytes()}
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key and position of each document that has a key."""
    for batch in batches:
        for part, block, keys, lengths in zip(*(c.to_pylist() for c in batch.columns)):
            keys, lengths = np.frombuffer(keys, "<i8"), np.frombuffer(lengths, "<i8")
            position, has = np.cumsum(np.abs(lengths)) - np.abs(lengths), lengths > 0
            n = int(has.sum())
            columns = [keys[has], np.full(n, part, np.int32), np.full(n, block, np.int32), position[has], lengths[has]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "part", "block", "position", "length"])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def made(rows: pa.Table) -> pa.RecordBatch:
        keys, first = np.unique(rows["doc_id"].to_numpy(), return_index=True)
        found = PerfectHash.build(keys)
        by_slot = np.argsort(found.slots(keys))
        stored = [fingerprints(keys)[by_slot].astype("<u4"), *(rows[c].to_numpy()[first][by_slot] for c in ("part", "block", "position", "length"))]
        columns = [pa.array([rows["bucket"][0].as_py()], pa.int32()), pa.array([found.to_bytes()], pa.list_(pa.binary())), *(pa.array([x.tobytes()]) for x in stored)]
        return pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in INDEX.split(", ")])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        bucket = batch.column("bucket").to_numpy()
        cuts = np.r_[0, np.flatnonzero(np.diff(bucket)) + 1, len(bucket)].tolist()
        for a, b in zip(cuts, cuts[1:]):
            if held and a < b and held[0].column("bucket")[0].as_py() != bucket[a]:
                yield made(pa.Table.from_batches(held))
                held = []
            if a < b:
                held.append(batch.slice(a, b - a))
    if held:
        yield made(pa.Table.from_batches(held))


def read_tokens(keys: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, ids`` for each row of ``keys`` whose ``doc_id`` is stored in ``folder``.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned 32-bit
    integers.  Keys meet their index bucket and then their block in the same task, behind it, so
    that ids are never moved on their own.
    """
    spark = keys.sparkSession
    index, ids = spark.read.parquet(f"{folder}/index"), spark.read.parquet(f"{folder}/ids")
    top = index.select("buckets").first()
    asked = keys.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").withColumn("bucket", _bucket(top[0] if top else 1))
    located = _behind(index.drop("buckets"), asked, ["bucket"]).mapInArrow(_locate, "doc_id long, part int, block int, position long, length long")
    # one row for each part and block; their sums give where a block begins
    blocks = ids.groupBy("part").agg(F.sum("n_ids").alias("n")).withColumn("before", F.sum("n").over(Window.orderBy("part")) - F.col("n"))
    within = ids.select("part", "block", (F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")).alias("within"))
    starts = within.join(blocks, "part").select("part", "block", (F.col("before") + F.col("within")).alias("begin"))
    located = located.join(starts, ["part", "block"]).withColumn("start", F.col("begin") + F.col("position")).drop("begin")
    return _behind(ids.select("part", "block", "width", "payload"), located, ["part", "block"]).mapInArrow(_slices, "doc_id long, start long, ids binary")


def _behind(stored: DataFrame, rows: DataFrame, on: list[str]) -> DataFrame:
    """All rows by ``on``, the stored one with each value first."""
    return stored.withColumn("asks", F.lit(False)).unionByName(rows.withColumn("asks", F.lit(True)), allowMissingColumns=True).repartition(*on).sortWithinPartitions(*on, "asks")


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bucket = None
    for batch in batches:
        asks = batch.column("asks").to_numpy(zero_copy_only=False)
        cuts = [*np.flatnonzero(~asks).tolist(), len(asks)]
        for a, b in zip([-1, *cuts], cuts):
            if a >= 0:
                row = batch.slice(a, 1).to_pylist()[0]
                bucket = (PerfectHash.from_bytes(row["levels"]), np.frombuffer(row["prints"], "<u4"), *(np.frombuffer(row[c], t) for c, t in (("part", "<i4"), ("block", "<i4"), ("position", "<i8"), ("length", "<i8"))))
            if b > a + 1 and bucket:
                keys = batch.column("doc_id").slice(a + 1, b - a - 1).to_numpy()
                slots = bucket[0].slots(keys)
                keys, slots = keys[slots >= 0], slots[slots >= 0]
                known = bucket[1][slots] == fingerprints(keys)
                yield pa.RecordBatch.from_arrays([pa.array(keys[known]), *(pa.array(c[slots[known]]) for c in bucket[2:])], ["doc_id", "part", "block", "position", "length"])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    payload = np.zeros(0, "<u2")
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if not row["asks"]:
                payload = np.frombuffer(row["payload"], f"<u{row['width']}")
            else:
                out.append((row["doc_id"], row["start"], payload[row["position"] : row["position"] + row["length"]].astype("<u4").tobytes()))
        types = [pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([*map(pa.array, list(zip(*out)) or [()] * 3, types)], ["doc_id", "start", "ids"])


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of ``documents`` to a new folder and describe what reading it back gives."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_run_dir(spark, "token-files")
    write_token_files(docs, folder, tokenizer_file(), end_id=2)
    return read_tokens(docs, folder).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
