"""Repeat removal against a search of every window in plain Python; all texts are made up."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from vaxlake.llm import repeats
from vaxlake.llm.repeats import remove_repeats


def brute(texts, width):
    data = {i: (t or "").encode() for i, t in texts}
    seen = Counter(d[s : s + width] for d in data.values() for s in range(len(d) - width + 1))
    out = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for s in range(len(d) - width + 1):
            if seen[d[s : s + width]] > 1:
                gone[s : s + width] = b"\1" * width
        out[i] = bytes(b for b, g in zip(d, gone) if not g)
    return out


def made_up(seed):
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    passage = text(900)
    texts = [None, "", "short", "x" * 1000, "ab" * 300, passage, passage]
    for _ in range(40):
        a = rng.randrange(700)
        texts.append(text(rng.randrange(300)) + passage[a : a + rng.randrange(150, 450)] + text(rng.randrange(300)))
    for _ in range(10):  # near copies with single letters changed
        copy = list(passage)
        for _ in range(3):
            copy[rng.randrange(900)] = "#"
        texts.append("".join(copy))
    twice = text(260)
    texts.append(twice + text(50) + twice)
    return list(enumerate(texts))


def test_matches_search_of_every_window(spark):
    for seed, width in ((1, 200), (2, 200), (3, 64)):
        rows = made_up(seed)
        docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, gram int").repartition(5)
        got = {r.doc_id: r for r in remove_repeats(docs, width).collect()}
        want = brute(rows, width)
        assert len(got) == len(rows)
        for i, kept in want.items():
            assert bytes(got[i].kept) == kept, (seed, i)
            assert got[i].n_bytes - len(kept) == sum(s.end - s.start for s in got[i].removed)


def test_anchors_with_many_contexts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CROWDED", 2000)  # five contexts of 400 bytes
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abcdeé ") for _ in range(n))
    header = text(500)
    shared = [header + text(4) + text(200) for _ in range(60)]  # every document goes on in its own way
    rows = made_up(4) + [(1000 + k, t) for k, t in enumerate([*shared, *(t[:560] + text(90) for t in shared[:20])])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(docs).collect()}
    assert got == brute(rows, 200)


def test_only_crowded_anchors_are_marked():
    gram = np.repeat([3, 5, 8, 9], [4, 11, 10, 30])
    compare = np.arange(len(gram)) % 55 != 20  # leaves anchor 8 with nine
    columns = [np.arange(len(gram)), gram, gram, compare, compare]
    rows = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "place", "gram", "whole", "compare"])
    for step in (1, 7, 100):
        found = pa.Table.from_batches(list(repeats._crowded((rows.slice(k, step) for k in range(0, len(gram), step)), 10)))
        assert sorted(found["doc_id"].to_pylist()) == list(range(len(gram)))
        assert {g for g, many in zip(found["gram"].to_pylist(), found["crowded"].to_pylist()) if many} == {5, 9}
        assert sum(found["crowded"].to_pylist()) == 41


def test_empty_table_and_missing_id(spark):
    schema = "doc_id long, text string"
    assert remove_repeats(spark.createDataFrame([], schema)).count() == 0
    rows = remove_repeats(spark.createDataFrame([(None, "y" * 300), (1, "z" * 100)], schema)).collect()
    assert sorted(len(r.kept) for r in rows) == [100, 300]
