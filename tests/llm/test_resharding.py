"""Transfers against linear programming by hand, shards against their promises; rows are made up."""

import itertools
import random
import zlib

from pyspark.sql import functions as F

from vaxlake.llm import resharding
from vaxlake.llm.resharding import cheapest_transfers, reshard, resharded_documents


def test_transfers_move_the_fewest_bytes():
    rng = random.Random(4)
    for n in range(1, 7):
        sizes = [rng.randrange(100) for _ in range(n)]
        total, m = sum(sizes), rng.randrange(1, 7)
        capacities = [total * (j + 1) // m - total * j // m for j in range(m)]
        flow = cheapest_transfers(sizes, capacities)
        assert [sum(v for (i, _), v in flow.items() if i == k) for k in range(n)] == sizes
        assert [sum(v for (_, j), v in flow.items() if j == k) for k in range(m)] == capacities
        stays = sum(min(a, b) for a, b in zip(sizes, capacities))
        assert sum(v for (i, j), v in flow.items() if i != j) == total - stays


def test_transfers_with_other_costs():
    cost = [[4, 1, 3], [2, 0, 5], [3, 2, 2]]
    flow = cheapest_transfers([1, 1, 1], [1, 1, 1], lambda i, j: cost[i][j])
    best = min(sum(cost[i][p[i]] for i in range(3)) for p in itertools.permutations(range(3)))
    assert sum(cost[i][j] for i, j in flow) == best


def test_documents_fill_equal_shards(spark, sf01):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows = resharded_documents(spark, sf01).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    sizes = []
    for _, shard in itertools.groupby(sorted(rows, key=lambda r: (r.shard, r.slot)), lambda r: r.shard):
        shard = list(shard)
        assert [r.slot for r in shard] == list(range(len(shard)))
        assert all(r.text_crc32 == zlib.crc32(docs[r.doc_id].encode()) and r["size"] == len(docs[r.doc_id].encode()) + 1 for r in shard)
        sizes.append(sum(r["size"] for r in shard))
    assert len(sizes) == 16 and max(sizes) < 1.05 * min(sizes), sizes


def test_odd_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(resharding, "NUMBERED", 3)
    rows = [(None, "a", 9), (None, None, 9), (4, None, 9), (4, "b", 9), *((i, "same", 9) for i in range(10, 30))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    got = reshard(docs, F.lit(0), 3, str(tmp_path / "a")).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in got) == sorted((-1 if i is None else i, t or "") for i, t, _ in rows)
    assert sorted((r.shard, r.slot) for r in got) == [(s, k) for s in range(3) for k in range(sum(r.shard == s for r in got))]
    assert reshard(docs.limit(0), F.lit(0), 3, str(tmp_path / "b")).count() == 0
