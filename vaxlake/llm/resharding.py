"""Moving a sharded corpus to shards of other sizes with the fewest bytes moved.

The sizes of the old shards and the capacities of the new ones form a small transport problem.  A
minimum-cost flow says how many bytes go from each old shard to each new one; what stays costs
nothing.  Documents are then dealt to these transfers in descending order of size, so that the ends
of the transfers fall between small documents, and the shards that change are written anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from vaxlake.sources.lake import ensure_checkpoint_dir, new_run_dir

#: Rows that are numbered in one task.
NUMBERED = 200_000
#: Stands for a missing id, so that rows without one are placed too.
NO_ID = -(1 << 63)


def cheapest_transfers(sizes: list[int], capacities: list[int], cost=lambda old, new: old != new) -> dict[tuple[int, int], int]:
    """Bytes to send from each old shard to each new one: a minimum-cost flow by shortest paths.

    The capacities add up to the sizes or more.  ``cost`` is the price of a byte between two shards.
    """
    old, new = range(len(sizes)), range(len(capacities))
    left, room = list(sizes), list(capacities)
    flow: dict[tuple[int, int], int] = {}
    while any(left):
        # Bellman-Ford over the transfers still possible: forward, or back along an existing one
        price = {("old", i): 0 for i in old if left[i]}
        came: dict = {}
        changed = True
        while changed:
            changed = False
            for i in old:
                for j in new:
                    steps = [(("old", i), ("new", j), cost(i, j))]
                    if flow.get((i, j)):
                        steps.append((("new", j), ("old", i), -cost(i, j)))
                    for a, b, c in steps:
                        if a in price and price[a] + c < price.get(b, float("inf")):
                            price[b], came[b] = price[a] + c, a
                            changed = True
        end = min((("new", j) for j in new if room[j] and ("new", j) in price), key=price.__getitem__)
        path = [end]
        while path[-1] in came:
            path.append(came[path[-1]])
        path.reverse()
        back = [flow[b[1], a[1]] for a, b in zip(path, path[1:]) if a[0] == "new"]
        amount = min(left[path[0][1]], room[end[1]], *back)
        for a, b in zip(path, path[1:]):
            key = (a[1], b[1]) if a[0] == "old" else (b[1], a[1])
            flow[key] = flow.get(key, 0) + (amount if a[0] == "old" else -amount)
        left[path[0][1]] -= amount
        room[end[1]] -= amount
    return {k: v for k, v in flow.items() if v}


def reshard(docs: DataFrame, old: Column, shards: int, folder: str) -> DataFrame:
    """Write ``docs`` to ``folder`` in ``shards`` shards of nearly equal bytes; returns what it wrote.

    ``old`` is the number of the shard that holds a row now, from 0 on, and there may be a few
    thousand.  A row's size is that of its text in UTF-8 plus 1; a null text has none.  The result
    has the columns ``doc_id``, ``text``, ``size``, ``slot`` (from 0 in each shard) and ``shard``.
    Rows that share a ``doc_id``, or have none, go to one shard together.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("key"), "text", size.alias("size"), old.cast("int").alias("old"))
    items = rows.groupBy("key").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"), F.min("old").alias("old")).checkpoint()
    sizes = {r["old"]: r["size"] for r in items.groupBy("old").agg(F.sum("size").alias("size")).collect()}  # a row for each shard
    total = sum(sizes.values())
    capacities = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    flow = cheapest_transfers([sizes.get(i, 0) for i in range(max(sizes, default=-1) + 1)], capacities)
    spans, ends = [], dict.fromkeys(sizes, 0)
    for (i, j), amount in sorted(flow.items(), key=lambda x: (x[0][0] != x[0][1], -x[1])):  # what stays comes first: the largest documents
        spans.append((i, ends[i], ends[i] + amount, j))
        ends[i] += amount
    parts = items.count() // NUMBERED + 1
    placed = _running(items, ["old"], F.desc("size"), "size", parts)
    middle = F.col("before") + F.floor(F.col("size") / 2)
    spans = spark.createDataFrame(spans, "from_old int, low long, high long, shard int")  # at most old shards x new shards
    placed = placed.join(F.broadcast(spans), (F.col("old") == F.col("from_old")) & (middle >= F.col("low")) & (middle < F.col("high")))
    placed = _running(placed.select("key", "n", "shard"), ["shard"], None, "n", parts).select("key", "shard", F.col("before").alias("first_slot"))
    within = F.row_number().over(Window.partitionBy("key").orderBy("size")) - 1
    whole = rows.drop("old").join(placed, "key").withColumn("slot", F.col("first_slot") + within)
    doc_id = F.when(F.col("key") != NO_ID, F.col("key")).alias("doc_id")
    whole.select(doc_id, "text", "size", F.col("slot").cast("long").alias("slot"), "shard").write.partitionBy("shard").parquet(folder)
    return spark.read.schema("doc_id long, text string, size long, slot long, shard int").parquet(folder)


def _running(rows: DataFrame, within: list[str], order: Column | None, add: str, parts: int) -> DataFrame:
    """``before``: the sum of ``add`` over all rows ahead within a group.

    Sums within small pieces are put behind the sums of whole pieces, so no group meets in one task.
    Rows that are equal in ``order`` are dealt to ``parts`` pieces by their key.
    """
    piece = [*within, *(["size"] if order is not None else []), "piece"]
    rows = rows.withColumn("piece", F.pmod(F.xxhash64("key"), F.lit(parts)))
    pieces = rows.groupBy(*piece).agg(F.sum(add).alias("whole"))
    ahead = Window.partitionBy(*within).orderBy(*([order] if order is not None else []), "piece")
    pieces = pieces.withColumn("ahead", F.sum("whole").over(ahead.rowsBetween(Window.unboundedPreceding, 0)) - F.col("whole")).drop("whole")
    own = F.sum(add).over(Window.partitionBy(*piece).orderBy("key").rowsBetween(Window.unboundedPreceding, 0)) - F.col(add)
    return rows.withColumn("own", own).join(pieces, piece).withColumn("before", F.col("ahead") + F.col("own")).drop("piece", "ahead", "own")


def resharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread ``documents``, which lie sharded by source, evenly over 16 shards.

    ``law`` says what the shards keep equal: their bytes.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    written = reshard(docs, F.pmod(F.xxhash64("source"), F.lit(16)), 16, new_run_dir(spark, "shards"))
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return written.select("doc_id", "size", crc.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
