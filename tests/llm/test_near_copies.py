"""Components against a comparison of all pairs in plain Python; the texts are made up."""

import random
import re

from vaxlake.llm import near_copies as module
from vaxlake.llm.near_copies import near_copies, without_near_copies


def brute(rows):
    sets, names = {}, {}
    for i, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[i] = {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
        names[i] = i
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if names[a] != names[b] and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    names[a] = names[b] = min(names[a], names[b])
                    changed = True
    return {(i, len(sets[i]), names[i]) for i in sets}


def made_up(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdÄ", k=3))
    texts = [None, "", " \n", "one", "One", "one two three", "one two  three", "\x1cone"]
    shared = [word() for _ in range(60)]
    for _ in range(25):
        text = [word() for _ in range(rng.randrange(4, 200))]
        for _ in range(rng.randrange(5)):
            copy = list(text)
            for _ in range(rng.randrange(1 + len(text) // 25)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
        texts.append(" ".join(text[:10] + shared + text[10:]))
    chain = [word() for _ in range(200)]  # each links with the next, the ends do not
    texts += [" ".join(chain[k : k + 100]) for k in range(0, 90, 9)]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


def test_matches_all_pairs(spark, monkeypatch):
    for seed, block, held in ((1, 1000, 10_000), (2, 3, 4)):
        monkeypatch.setattr(module, "BLOCK", block)
        monkeypatch.setattr(module, "HELD", held)
        rows = made_up(seed)
        docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, same int").repartition(4)
        assert {tuple(r) for r in near_copies(docs).collect()} == brute(rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (None, "x")], "doc_id long, text string")
    assert sorted(map(str, (tuple(r) for r in near_copies(docs).collect()))) == sorted(map(str, [(None, 2, 3), (3, 2, 3), (3, 2, 3), (None, 1, None)]))
    assert near_copies(docs.limit(0)).count() == 0
    assert without_near_copies(docs).count() == 4


def test_a_line_in_many_texts_does_not_bring_them_together(spark, monkeypatch):
    """Made-up pairs of near copies; each text also has two lines of texts that have no part in the pair."""
    rng = random.Random(3)
    some = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    lines, rows = [some(9) for _ in range(8)], []
    for k in range(60):
        text = some(150) + lines[k % 8] + lines[(k + 1) % 8]
        rows += [(2 * k, " ".join(text)), (2 * k + 1, " ".join(text[:-1] + ["other"]))]
    sent, links, compared = [], module._links, module._compared
    # in a very large table the counters don't tell such lines from others
    monkeypatch.setattr(module, "_links", lambda texts, nodes, points, common: links(texts, nodes, points, common * 0))
    monkeypatch.setattr(module, "_compared", lambda texts, placed: sent.append(placed.groupBy("gid", "block").count().collect()) or compared(texts, placed))
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(i, i // 2 * 2) for i, _ in rows}
    assert [r["count"] for groups in sent for r in groups] == [2] * 60
