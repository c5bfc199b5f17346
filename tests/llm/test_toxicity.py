"""Toxicity on held-out documents, misspellings, and odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from vaxlake.llm.toxicity import BUCKETS, LENGTHS, document_toxicity, fit_toxicity, score_texts, subwords, text_shares


def test_sequences_against_plain_slicing():
    found = subwords([b"abcde, abc", b"abcde"])
    assert list(found.text) == [0, 0, 0, 1] and found.word[0] == found.word[3]
    sizes = {w: len({f" {w} "[i : i + n] for n in LENGTHS for i in range(len(w) + 3 - n)}) + 1 for w in ("abcde", ",", "abc")}
    assert [found.size[w] for w in found.word[:3]] == [sizes["abcde"], sizes[","], sizes["abc"]]
    text, bucket, share = text_shares([b"abcde, abc", b"", b"abcde"])
    assert np.allclose(np.bincount(text, weights=share), [1, 0, 1]) and bucket.max() < BUCKETS


def test_separates_held_out_documents(spark, sf01):
    rows = document_toxicity(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").where("held_out").collect()
    caught = [r.predicted for r in rows if r.toxic == 1]
    assert np.mean(caught) > 0.7
    assert np.mean([r.predicted for r in rows if r.toxic == 0]) < 0.05


def test_misspellings_score_high(spark):
    # made-up texts: an insult spelt right in the labelled ones
    rng = random.Random(4)
    plain = ["table", "window", "garden", "river", "morning", "paper", "walking", "letter"]
    rows = [(i, " ".join([*rng.choices(plain, k=12), *["blockhead"] * (i % 3 == 0)]), int(i % 3 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs)
    new = spark.createDataFrame([(1, "Table BLOCKHEADS garden river"), (2, "table blokhead river paper"), (3, "river tables gardens windows"), (4, "paper " * 50_000)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_texts(new, model).collect()}
    assert min(score[1], score[2]) > 0.5 > 0.3 > max(score[3], score[4])


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 9.0), (1, None, 9.0), (None, "", 9.0), (2, "x", 9.0)], "doc_id long, text string, Score double")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1)], "doc_id long, toxic int")
    for rated in (labels, labels.limit(0)):
        got = score_texts(docs, fit_toxicity(docs, rated))
        assert got.columns == ["doc_id", "text", "score"] and got.where(F.col("score").between(0, 1)).count() == 4
    assert score_texts(docs.limit(0), fit_toxicity(docs.limit(0), labels)).count() == 0
