"""Copies against DuckDB and with a digest that different texts share."""

import duckdb
from pyspark.sql import functions as F

from vaxlake.llm.copies import DOCUMENT_COPIES_SQL, document_copies, find_copies, without_copies


def test_matches_sql(spark, sf01):
    con = duckdb.connect()
    con.execute(f"create view documents as select * from '{sf01}/documents.parquet'")
    got = document_copies(spark, sf01).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(con.execute(DOCUMENT_COPIES_SQL).fetchall())


def test_content_decides_when_digests_collide(spark):
    texts = ["one", "ONE", "two", "Ä", "ä", "", None, "three", "Two"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "two", "x")], "doc_id long, text string, digest string").repartition(3)
    want = [(None, 8, 3, False), (0, 1, 2, False), (1, 1, 2, True), (2, 8, 3, False), (3, 3, 1, True), (4, 4, 1, True), (5, 6, 2, False), (6, 6, 2, True), (7, 7, 1, True), (8, 8, 3, True)]
    for digest in (lambda t: F.sha2(t, 256), lambda t: F.length(t), lambda t: F.lit(1)):
        got = [tuple(r)[:4] for r in find_copies(docs, digest).collect()]
        assert sorted(got, key=lambda r: -1 if r[0] is None else r[0]) == want
    assert {r.doc_id for r in without_copies(docs).collect()} == {1, 3, 4, 6, 7, 8, None}
    assert find_copies(docs.limit(0)).count() == 0


def test_other_text_under_the_id_of_a_copy_stays(spark):
    docs = spark.createDataFrame([(1, "copied"), (1, "only here"), (2, "Copied")], "doc_id long, text string")
    assert sorted(map(tuple, without_copies(docs).collect())) == [(1, "only here"), (2, "Copied")]
