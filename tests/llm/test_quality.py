"""Grades on held-out documents, and the fit's promises on made-up ratings."""

import random

import numpy as np
from pyspark.sql import functions as F

from vaxlake.llm.quality import fit_quality, good_documents, grade_of, grade_texts


def test_separates_held_out_documents(spark, sf01):
    docs, labels = spark.read.parquet(f"{sf01}/documents.parquet"), spark.read.parquet(f"{sf01}/labels.parquet")
    rated = labels.select("doc_id", grade_of(F.col("quality"), F.col("toxic")).alias("grade"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    model = fit_quality(docs, rated.where(~held_out))
    rows = grade_texts(docs.join(rated.where(held_out), "doc_id"), model, good=2).collect()
    share = lambda g: np.mean([r.good_chance >= 0.5 for r in rows if r.grade == g])
    assert share(2) > 0.9 and share(0) < 0.2 and share(1) < 0.6


def test_thresholds_are_ordered_and_chances_follow(spark):
    rng = random.Random(2)
    words = ["bad", "plain", "fine", "great"]  # made-up ratings: one telling word for each grade
    rows = [(i, " ".join([words[i % 4], *rng.choices("abcdefgh", k=9)]), i % 4, 5.0) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int, good_chance double")
    model = fit_quality(docs, docs.select("doc_id", "grade"))
    assert (np.diff(model.thresholds) >= 0).all()
    got = grade_texts(docs, model, good=3)
    assert got.columns == ["doc_id", "text", "grade", "expected_grade", "good_chance"]
    means = [np.mean([r.expected_grade for r in got.collect() if r.grade == g]) for g in range(4)]
    assert means == sorted(means) and means[3] - means[0] > 2


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, ""), (2, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0), (2, None, None), (None, 1, 0)], "doc_id long, quality int, toxic int")
    assert good_documents(docs, labels).count() == 4
    assert good_documents(docs, labels.limit(0)).count() == 4
    assert good_documents(docs.limit(0), labels).count() == 0
