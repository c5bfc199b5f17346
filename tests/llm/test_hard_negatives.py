"""Hard negatives against a search of all pairs."""

import numpy as np
import pytest

from vaxlake.llm import hard_negatives as module
from vaxlake.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, vector array<double>, turn string"


def plain(rows, anchor, least=30, most=90):
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for i, label, vector, _ in rows:
        if not anchor(i):
            continue
        ranked = sorted((-score(vector, v), j, l) for j, l, v, _ in rows)
        for p, j, _ in [r for r in ranked if r[2] == label and r[1] != i][:5]:
            fitting = [r for r in ranked if r[2] != label and least * -p <= 100 * -r[0] <= most * -p]
            out |= {(i, j, k + 1, r[1], -p, -r[0]) for k, r in enumerate(fitting[:10])}
    return out


@pytest.mark.parametrize("turn", [16_384, 20])
def test_equals_all_pairs(spark, monkeypatch, turn):
    for name, value in {"TURN": turn, "SHARED": 8, "BLOCK": 64, "STEP": 16}.items():
        monkeypatch.setattr(module, name, value)
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 30, (6, 5))  # made-up clusters, many ties, one common vector
    rows = [(i, int(rng.integers(3)), [float(x) for x in np.round(centres[i % 6] + rng.normal(0, 4, 5))] if i % 3 else [9.0, 0.0, -9.0, 1.0, 2.0], "x") for i in range(400)]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 10 = 0").collect()
    assert {tuple(r) for r in got} == plain(rows, lambda i: i % 10 == 0) and len(got) > 500


def test_walks_end_early(monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 1, (40, 8))
    vectors = centres[np.arange(4000) % 40] + rng.normal(0, 0.02, (4000, 8))
    ids, labels = np.arange(4000), np.zeros(4000, np.int64)
    seen = []
    walk = module.Search._walk
    monkeypatch.setattr(module.Search, "_walk", lambda self, active, *rest: (seen.append(len(active)), walk(self, active, *rest))[1])
    free = np.full(40, np.inf)
    module.Search(vectors[:40], ids[:40], labels[:40], np.arange(40), -free, free, True, 5).add(ids, labels, vectors)
    assert sum(seen) * module.STEP < 0.5 * 40 * 4000


def test_odd_rows(spark):
    rows = [(0, 1, [1.0, 2.0], "a"), (0, 1, [1.0, 2.0], "a"), (1, 1, [2.0, 4.0], "a"), (2, 2, [1.0, 1.0], "a"), (3, 2, [4.0], "a"), (4, None, [9.0, 9.0], "a"),
            (5, 2, None, "a"), (6, 2, [1.0, None], "a"), (7, 2, [1.0, float("nan")], "a"), (8, 1, [float("inf"), 1.0], "a"), (None, 2, [1.0, 1.0], "a"), (9, 2, [], "a")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in hard_negatives(df, "vec_id = 0").collect()] == [(0, 1, 1, 3, 10.0, 4.0), (0, 1, 2, 2, 10.0, 3.0)]
    assert hard_negatives(df.limit(0), "vec_id = 0").count() == 0 and hard_negatives(df, "vec_id = 77").count() == 0
    assert hard_negatives(df, "vec_id = 3").count() == 0
