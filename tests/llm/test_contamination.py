"""Planted items are found and nothing else; scores equal a plain BM25.  All texts are made up."""

import math
import random
import re
from collections import Counter

from vaxlake.llm.contamination import B, K1, ItemIndex, find_items, question_and_answer, without_items
from vaxlake.llm.words import words


def made_up():
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.choice([1, 2, 3, 4])))
    text = lambda n: " ".join(word() for _ in range(n))
    items = [(i, f"{text(rng.randrange(8, 40))}? {text(rng.choice([1, 3, 9]))}.") for i in range(60)]
    return rng, text, items


def test_search_equals_plain_bm25():
    rng, text, items = made_up()
    index = ItemIndex(items)
    split = [re.findall(r"\w+", t) for _, t in items]
    holders = Counter(w for s in split for w in set(s))
    mean = sum(map(len, split)) / len(split)

    def weights(s):
        return {w: math.log(1 + (len(items) - holders[w] + 0.5) / (holders[w] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * len(s) / mean)) for w, n in Counter(s).items()}

    queries = [text(60) + " " + " ".join(rng.choice(items)[1].split()[: rng.randrange(30)]) for _ in range(50)]
    found = words([re.sub(r"[?.]", " ", q).encode() for q in queries])
    got = {(q, i): round(s, 9) for q, i, s in index.search(*index.look_up(found.text, found.hash), 0.5)}
    want = {}
    for q, query in enumerate(queries):
        present = set(re.findall(r"\w+", query))
        for i, s in enumerate(split):
            own = weights(s)
            score = sum(v for w, v in own.items() if w in present) / sum(own.values())
            if score >= 0.5:
                want[q, i] = round(score, 9)
    assert got == want and want


def test_finds_planted_items_only(spark):
    rng, text, items = made_up()
    docs, want = [(0, None), (1, ""), (2, "...")], set()
    for d in range(3, 120):
        body = text(rng.randrange(1, 700)).split()
        if d % 4 == 0:
            item = rng.choice(items)
            body.insert(rng.randrange(len(body) + 1), item[1].upper() if d % 8 else item[1])
            want.add((d, item[0]))
        elif d % 4 == 1:  # a question without its answer is no leak
            body.insert(0, rng.choice(items)[1].split("?")[0][:40])
        docs.append((d, " ".join(body)))
    schema = "doc_id long, text string"
    table, tests = spark.createDataFrame(docs, schema), spark.createDataFrame([*items, (99, None), (98, "?!")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_items(table, tests).collect()} == want
    assert without_items(table, tests).count() == len(docs) - len(want)
    assert find_items(table.limit(0), tests).count() == find_items(table, tests.limit(0)).count() == 0


def test_finds_every_one_of_thousands_of_items(spark):
    _, text, _ = made_up()
    items = [(i, f"{text(12)}? {text(6)}.") for i in range(4200)]
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = find_items(tests.withColumnRenamed("item_id", "doc_id"), tests).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i, _ in items]


def test_answer_is_the_last_sentence():
    assert question_and_answer("What is it? A tree.") == ("What is it?", "A tree.")
    assert question_and_answer("One two.\nThree.\n") == ("One two.", "Three.\n")
    assert question_and_answer("only this") == ("only this", "only this")


def test_item_that_ends_with_a_blank_is_found(spark):
    items = [(1, "On a clear day the colour of the sky is:\n____"), (2, "____\nThe sea is as deep as it is wide.")]
    assert [question_and_answer(t) for _, t in items] == [(t, t) for _, t in items]
    tests = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_items(tests.withColumnRenamed("item_id", "doc_id"), tests).collect()} == {(1, 1), (2, 2)}
