"""Word counts and spelling forms against plain loops over all pairs."""

import random
import re
from collections import Counter

import numpy as np

from vaxlake.llm.spelling import letter_runs, spelling_forms, word_counts


def single_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def plain_forms(counts: dict[str, int], ratio: float) -> set[tuple]:
    form, near = {}, {}
    for word, n in counts.items():
        near[word] = sorted((-m, w) for w, m in counts.items() if single_edit(word, w))
        form[word] = near[word][0][1] if near[word] and -near[word][0][0] >= ratio * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return rows


def test_letter_runs():
    text = "Ça va? naïve×x 1a2 ŁódŹ über ÿ-z"
    start, end = letter_runs(np.frombuffer(text.encode(), np.uint8))
    assert [text.encode()[a:b].decode() for a, b in zip(start, end)] == re.findall("[A-Za-zÀ-ÿ]+", text)


def test_counts_match_plain_counting(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    want = Counter(w for r in docs.collect() for w in re.findall("[A-Za-zÀ-ÿ]+", (r.text or "").translate(lower)))
    want = {w: n for w, n in want.items() if len(w) >= 6 and n >= 5}
    assert {r.word: r.n for r in word_counts(docs).collect()} == want and want


def test_forms_match_all_pairs(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abé😀", k=rng.randint(0, 7))) for _ in range(700)}
    words |= {"prefix" * 5 + "".join(rng.choices("xyz", k=3)) for _ in range(20)}
    counts = {w: int(5 ** rng.uniform(0, 5)) for w in words}
    got = spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long"))
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(counts) and set(rows) == plain_forms(counts, 5)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "Letter letter " * 40_000, 1), (3, "lettre " * 5 + "lettter", 1)], "doc_id long, text string, n int")
    assert {tuple(r) for r in word_counts(docs).collect()} == {("letter", 80_000), ("lettre", 5)}
    assert word_counts(docs.limit(0)).count() == 0 and spelling_forms(word_counts(docs.limit(0))).count() == 0
    # repeated words add up; ties go to the least word
    rows = [("cat", 1), ("cat", 1), ("bat", 10), ("hat", 10), (None, 3), ("dog", None), ("x" * 30_000, 1), ("x" * 30_001, 9)]
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_forms(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert got["cat"] == ("bat", "bat", 2, 2, 10) and got["dog"] == (None, "dog", 0, 0, None) and got["x" * 30_000][0] == "x" * 30_001
