"""Groups of texts whose word sequences overlap, found with an R-tree over counts.

Texts are sets of word sequences.  Sets that are equal are compared once.  Two sets that reach the
similarity share several of their rarest members, so texts first meet by these.  A text that shares
fewer, such as a single line that many texts repeat, has no partner, and each text leaves as many of
its largest groups as it can without losing one; groups of texts that lie whole within another are
left out.  The members of a set are hashed into classes, and the class counts are its point in an
R-tree.  The sum of the smaller counts of two points, or of a point and a box, bounds the overlap from
above.  Each group first searches the tree of its points, and only texts that the bound connects go on
to be compared by their sets.  A group emits the links that connect it, not all its pairs, and a group
of many texts is parted into blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from vaxlake.llm.stars import components
from vaxlake.llm.windows import mixed
from vaxlake.llm.words import batches as text_batches, shingles, words
from vaxlake.sources.lake import ensure_checkpoint_dir

#: Least similarity: 75 of 100.
LEAST, OF = 75, 100
#: One more of the rarest members is looked at, and has to be shared, for so many members of a set.
MORE = 20
#: Counters of how often sequences occur, in so many rows.
COUNTERS, ROWS = 1 << 20, 1 << 10
#: Texts compared in one block, and ids of a group held before it is passed on as it comes.
BLOCK, HELD = 2000, 10_000
#: Points of a group that are searched in one task.
CELL = 20_000
#: Rows sent to all tasks rather than shuffled with the texts, about 50 MB.
SMALL = 1_000_000
#: Classes of a point, and entries of a box.
CLASSES, FAN = 1024, 16


def near_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    A text's set holds its distinct sequences of five words, lower-cased from A to Z; a text of
    fewer words is one sequence, a null text or one without words has none and is linked with
    nothing.  Texts link at a Jaccard similarity of 0.75 or more, and ``component_id`` is the
    smallest ``doc_id`` that links reach.  Rows that share a ``doc_id`` are linked; a row without
    one takes the component of rows with the same set, if any.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    profile = texts.mapInArrow(_profile, "doc_id long, n_shingles long, same long, part int, counts binary, point binary").checkpoint()
    sets = profile.where("part is null").drop("part", "counts", "point")
    nodes = sets.where("n_shingles > 0").groupBy("same").agg(F.min("doc_id").alias("node"), F.max("n_shingles").alias("members")).where("node is not null")
    common = np.zeros(COUNTERS, np.int64)
    for row in profile.where("part is not null").select("part", "counts").repartition("part").mapInArrow(_added, "part int, counts binary").collect():
        common[row.part :: ROWS] += np.frombuffer(row.counts, "<i8")  # ROWS rows of a fixed size
    points = profile.where("part is null and doc_id is not null").select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"), "point")
    links = _links(texts, nodes, points, common)
    found = components(links).withColumnRenamed("node", "linked")
    whole = nodes.join(found, nodes["node"] == found["linked"], "left").select("same", F.coalesce("component", "node").alias("component"))
    named = sets.join(whole, "same", "left")
    return named.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))


def _sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    for _, some in text_batches(texts):
        text, value = shingles(words(some), len(some))
        yield from np.split(value, np.cumsum(np.bincount(text, minlength=len(some)))[:-1])


def _same(members: np.ndarray) -> int:
    """Names a set by its content."""
    return int.from_bytes(hashlib.blake2b(members.tobytes(), digest_size=8).digest(), "little", signed=True)


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and name of each set; at the end how many texts of the task hold the members of each counter."""
    counts = np.zeros(COUNTERS, np.int64)
    names = ["doc_id", "n_shingles", "same", "part", "counts", "point"]
    for batch in batches:
        size, same, points = [], [], []
        for members in _sets(batch.column(1).to_pylist()):
            size.append(len(members))
            same.append(_same(members))
            counts[(members % np.uint64(COUNTERS)).astype(np.int64)] += 1  # two members of a text count once
            point = np.bincount(_class(members, CLASSES), minlength=CLASSES)
            points.append(point.astype(np.uint8 if point.max() < 256 else "<u4").tobytes())
        n = len(size)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size, pa.int64()), pa.array(same, pa.int64()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary()), pa.array(points, pa.binary())], names)
    if counts.any():
        none = pa.nulls(ROWS, pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, pa.array(np.arange(ROWS, dtype=np.int32)), pa.array([counts[k::ROWS].astype("<i8").tobytes() for k in range(ROWS)]), pa.nulls(ROWS, pa.binary())], names)


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(*(c.to_pylist() for c in batch.columns)):
            total[part] = total.get(part, 0) + np.frombuffer(counts, "<i8")
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["part", "counts"])


def _links(texts: DataFrame, nodes: DataFrame, points: DataFrame, common: np.ndarray) -> DataFrame:
    """Links ``src, dst`` that connect all texts of the same component."""
    # a counter adds up many members; what stands out from their usual sum, in standard deviations, is frequent
    usual = common.mean()
    rarity = np.clip((common - usual) / max(1.0, usual**0.5), 0, 65535).astype(np.uint16)
    rare = texts.select("data").mapInArrow(_rare_members(rarity), "member long, same long")
    groups = rare.repartition("member").sortWithinPartitions("member", "same").mapInArrow(_groups, "gid long, same long, texts long")
    shared = groups.groupBy("gid", "same").agg(F.count(F.lit(1)).alias("shared"), F.max("texts").alias("texts"))
    members = _needed(shared.join(nodes, "same")).select("gid", "node").checkpoint()
    # texts that the bound connects are sent to a single place, and only they
    merged = components(_promising(_without_parts(members), points).checkpoint())
    members = merged.select(F.col("component").alias("gid"), "node").checkpoint()
    # the first text of a large group visits all its blocks
    size = members.groupBy("gid").agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("first"))
    large = size.withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
    placed = members.join(large, "gid").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    visits = large.where("blocks > 1").select("gid", F.col("first").alias("node"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    links = _compared(texts, placed.select("gid", "node", "block").unionByName(visits).distinct().withColumn("label", F.col("node")))
    parted = placed.where("blocks > 1").select("gid", "node", "block", "blocks")
    if parted.isEmpty():
        return links
    # texts outside the largest component of a large group visit all its blocks, BLOCK of them at a time
    label = components(links).withColumnRenamed("component", "label")
    parted = parted.join(label, "node", "left").withColumn("label", F.coalesce("label", "node"))
    main = parted.groupBy("gid", "label").count().groupBy("gid").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    strays = parted.join(main, "gid").where("label != main")
    turns = strays.groupBy("gid").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("turns"))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    hosts = parted.join(turns, "gid").withColumn("turn", each("turns"))
    calls = strays.join(turns, "gid").withColumn("turn", F.pmod(F.xxhash64("node"), F.col("turns"))).withColumn("block", each("blocks"))
    cell = (F.col("block") * F.col("turns") + F.col("turn")).cast("int").alias("block")
    return links.unionByName(_compared(texts, hosts.select("gid", "node", cell, "label").unionByName(calls.select("gid", "node", cell, "label")).distinct())).checkpoint()


def _needed(shared: DataFrame) -> DataFrame:
    """The groups in which each text still meets all its partners.

    A text shares at least ``least`` of its rarest members with any partner, as the smallest partner has
    LEAST of OF of its members.  So it can leave the largest groups, up to one member less than that.
    """
    least = F.floor(F.ceil(F.col("members") * LEAST / OF) / MORE) + 1
    largest_first = Window.partitionBy("same").orderBy(F.desc("texts"), F.desc("gid")).rowsBetween(Window.unboundedPreceding, 0)
    return shared.withColumn("so_far", F.sum("shared").over(largest_first)).where(F.col("so_far") >= least)


def _promising(members: DataFrame, points: DataFrame) -> DataFrame:
    """Pairs ``src, dst`` that connect all texts of a group that the bound allows; any two points of a group meet."""
    cells = members.groupBy("gid").agg(F.ceil(F.count(F.lit(1)) / CELL).cast("int").alias("cells"))
    own = F.pmod(F.xxhash64("node"), F.col("cells")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("other")
    dealt = members.join(cells, "gid").select("gid", "node", own.alias("own"), other).select("gid", "node", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    rows = dealt.join(points, "node").select("gid", "low", "high", "node", "size", "point")
    return rows.repartition("gid", "low", "high").sortWithinPartitions("gid", "low", "high").mapInArrow(_searched, "src long, dst long").distinct()


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    at, nodes, sizes, points = None, [], [], []

    def found() -> list[tuple[int, int]]:
        if len(nodes) < 2:
            return []
        order = np.argsort(sizes, kind="stable")
        tree = CountTree(np.array(sizes, np.int64)[order], np.stack([np.frombuffer(points[i], np.uint8 if len(points[i]) == CLASSES else "<u4") for i in order]))
        label, pairs = np.arange(len(nodes)), []
        for k in range(1, len(nodes)):
            near = tree.within_bound(k)
            labels, one = np.unique(label[near], return_index=True)  # a pair for each part that the text connects
            pairs += [(nodes[order[j]], nodes[order[k]]) for j in near[one]]
            if len(labels) > 1:
                label[:k][np.isin(label[:k], labels)] = labels[0]
            if len(labels):
                label[k] = labels[0]
        return pairs

    for batch in batches:
        out = []
        for gid, low, high, node, size, point in zip(*(c.to_pylist() for c in batch.columns)):
            if (gid, low, high) != at:
                out += found()
                at, nodes, sizes, points = (gid, low, high), [], [], []
            nodes.append(node)
            sizes.append(size)
            points.append(point)
        yield _pairs(out, "src", "dst")
    yield _pairs(found(), "src", "dst")


def _rare_members(rarity: np.ndarray):
    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # a set that the task has met already adds nothing
        for batch in batches:
            out, names = [], []
            for members in _sets(batch.column(0).to_pylist()):
                name = _same(members)
                if len(members) and name not in seen:
                    seen.add(name)
                    n = len(members)
                    first = n + 1 - -(-LEAST * n // OF) + n // MORE  # two sets of the similarity share 1 + n // MORE of so many
                    order = np.lexsort((members, rarity[(members % np.uint64(COUNTERS)).astype(np.int64)]))
                    out.append(members[order[:first]])
                    names.append(np.full(first, name))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out).view(np.int64)), pa.array(np.concatenate(names))], ["member", "same"])

    return rare


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that share a member, named by all of them, so that equal groups become one, and their number.

    Rows come sorted by member.  A group of more than HELD texts is named by its member and counts as the largest.
    """
    member, held, streams = None, np.zeros(0, np.int64), False
    gids: list[np.ndarray] = []
    sames: list[np.ndarray] = []
    texts: list[np.ndarray] = []

    def made() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (gids, sames, texts)], ["gid", "same", "texts"])

    def close() -> None:
        if streams or len(held) > 1:
            put(mixed_name(member) if streams else _same(held.view(np.uint64)), held)

    def put(gid: int, ids: np.ndarray) -> None:
        gids.append(np.full(len(ids), gid, np.int64))
        sames.append(ids)
        texts.append(np.full(len(ids), np.iinfo(np.int64).max if streams else len(ids)))

    for batch in batches:
        key, same = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        new = np.r_[True, (key[1:] != key[:-1]) | (same[1:] != same[:-1])][: len(key)]
        key, same = key[new], same[new]
        cuts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)])
        ends = np.append(cuts[1:], len(key))
        inner = (ends - cuts == 1) & (ends < len(key)) & (cuts > 0)  # most members are in one text only
        for a, b in zip(cuts[~inner].tolist(), ends[~inner].tolist()):
            if member is None or key[a] != member:
                close()
                member, held, streams = key[a], same[a:b], False
            else:
                held = np.unique(np.concatenate([held, same[a:b]]))
            if len(held) > HELD:
                streams = True
                put(mixed_name(member), held)
                held = held[:0]
        if gids:
            yield made()
            gids, sames, texts = [], [], []
    close()
    if gids:
        yield made()


def mixed_name(member: int) -> int:
    return int(mixed(np.array([member], np.int64).view(np.uint64)).view(np.int64)[0])


def _without_parts(members: DataFrame) -> DataFrame:
    """Leave out groups whose texts are all in one larger group."""
    size = members.groupBy("gid").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    sized = members.join(size, "gid")
    largest = sized.groupBy("node").agg(F.max(F.struct("size", "gid"))["gid"].alias("largest"))
    within = sized.join(largest, "node").groupBy("gid").agg(F.min("largest").alias("a"), F.max("largest").alias("b"))
    return members.join(within.where("a != b or a = gid").select("gid"), "gid")


def _compared(texts: DataFrame, placed: DataFrame) -> DataFrame:
    """Links found in each block of ``placed`` (``gid, block, node, label``); equal labels are linked already."""
    placed = placed.checkpoint()
    placed = F.broadcast(placed) if placed.count() <= SMALL else placed
    one = texts.withColumnRenamed("doc_id", "node").join(placed, "node")
    rows = one.select("gid", "block", "node", "label", "data").repartition("gid", "block").sortWithinPartitions("gid", "block", "node")
    return rows.mapInArrow(_joined, "src long, dst long").distinct().checkpoint()


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    at, nodes, labels, sets = None, [], [], []
    for batch in (b.slice(k, 200) for b in batches for k in range(0, b.num_rows, 200)):  # long texts, few at a time
        links: list[tuple[int, int]] = []
        gid, block, node, label, data = (c.to_pylist() for c in batch.columns)
        for g, b, n, component, members in zip(gid, block, node, label, _sets(data)):
            if (g, b) != at:
                links += linked_sets(nodes, labels, sets)
                at, nodes, labels, sets = (g, b), [], [], []
            nodes.append(n)
            labels.append(component)
            sets.append(members)
        yield _pairs(links, "src", "dst")
    yield _pairs(linked_sets(nodes, labels, sets), "src", "dst")


def _pairs(rows: list[tuple[int, int]], *names: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in (0, 1)], list(names))


def _class(members: np.ndarray, classes: int) -> np.ndarray:
    return (members >> np.uint64(20)).astype(np.int64) % classes


class CountTree:
    """An R-tree of sets by how many members fall into each hash class."""

    def __init__(self, size: np.ndarray, points: np.ndarray) -> None:
        """Sizes in ascending order and the class counts of each set."""
        self.size, self.points = size, points
        # neighbours in size share a box: its largest counts and its smallest size
        self.levels = [(self.points, self.size)]
        while len(self.levels[-1][1]) > FAN:
            high, low = self.levels[-1]
            cuts = np.arange(0, len(low), FAN)
            self.levels.append((np.maximum.reduceat(high, cuts), np.minimum.reduceat(low, cuts)))

    def within_bound(self, k: int) -> np.ndarray:
        """Earlier sets that may reach the similarity with set ``k``, the most promising first."""
        near = np.arange(len(self.levels[-1][1]))
        for depth, (high, low) in enumerate(reversed(self.levels)):
            if depth:
                near = (near[:, None] * FAN + np.arange(FAN)).ravel()
                near = near[near < len(low)]
            near = near[near <= k // FAN ** (len(self.levels) - 1 - depth)]
            bound = np.minimum(high[near], self.points[k]).sum(axis=1, dtype=np.int64)
            # overlap / (a + b - overlap) >= LEAST / OF
            fits = bound * (LEAST + OF) >= LEAST * (low[near] + self.size[k])
            near, bound = near[fits], bound[fits]
        order = np.argsort(-bound, kind="stable")
        return near[order][near[order] < k]


def linked_sets(nodes: list[int], labels: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all sets of the similarity, without pairs that others connect already."""
    if len(sets) < 2:
        return []
    order = np.argsort([len(s) for s in sets], kind="stable").tolist()
    nodes, labels, sets = [nodes[i] for i in order], [labels[i] for i in order], [sets[i] for i in order]
    size = np.fromiter(map(len, sets), np.int64, len(sets))
    classes = 1 << int(np.clip(np.log2(np.median(size) / 4 + 1), 4, 9))
    place = np.repeat(np.arange(len(sets)) * classes, size) + _class(np.concatenate(sets), classes)
    tree, links = CountTree(size, np.bincount(place, minlength=len(sets) * classes).reshape(-1, classes).astype(np.int32)), []
    first: dict[int, int] = {}
    parent = [first.setdefault(label, k) for k, label in enumerate(labels)]

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = k = parent[parent[k]]
        return k

    for k in range(1, len(sets)):
        near = tree.within_bound(k).tolist()
        step = 1  # the best candidate mostly connects the set with all others
        while near := [j for j in near if root(j) != root(k)]:
            some, near = near[:step], near[step:]
            step *= 8
            other = np.concatenate([sets[j] for j in some])
            at = np.minimum(np.searchsorted(sets[k], other), len(sets[k]) - 1)
            sizes = tree.size[some]
            common = np.add.reduceat((sets[k][at] == other).astype(np.int64), np.cumsum(sizes) - sizes)
            for j, both, n in zip(some, common.tolist(), sizes.tolist()):
                if OF * both >= LEAST * (n + len(sets[k]) - both) and root(j) != root(k):
                    parent[root(j)] = root(k)
                    links.append((nodes[j], nodes[k]))
    return links


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are the first of their component, with all their columns."""
    dropped = near_copies(docs).where("component_id != doc_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document of ``documents`` belongs to."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
