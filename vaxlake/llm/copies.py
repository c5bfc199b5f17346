"""Exact copies of texts, found with SQL functions alone.

Equal texts are first combined within each task, then within salted groups, then once more across the
salts, so a text that fills a third of the table reaches the last step as one row for each salt.
Every step groups by the text itself beside its digest: texts count as equal only if they are.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vaxlake.sources.lake import ensure_checkpoint_dir

SALTS = 16


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def compared(text: Column) -> Column:
    """What texts are compared by: null counts as empty, A to Z as a to z."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def find_copies(docs: DataFrame, digest=sha256) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, digest`` for each row of ``docs``.

    Texts are copies if they are equal but for the case of A to Z; null counts as empty.  Of each
    group the row with the largest ``doc_id`` stays.  Rows that share that id all stay; rows without
    an id stay only if no row of their group has one.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), compared(F.col("text")).alias("text")).withColumn("digest", digest(F.col("text")))
    salted = rows.groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"), "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    texts = salted.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    one_text = F.count(F.lit(1)) == 1
    groups = texts.groupBy("digest").agg(one_text.alias("sure"), F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")).checkpoint()
    found = rows.select("doc_id", "digest").join(groups.where("sure").drop("sure"), "digest")
    shared = groups.where("not sure").select("digest")
    if not shared.isEmpty():  # different texts with one digest: their rows meet by the text
        found = found.unionByName(rows.join(shared, "digest").join(texts, ["digest", "text"]).drop("text"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; different texts may share a ``doc_id``."""
    copies = find_copies(docs).where("not kept and doc_id is not null")
    dropped = copies.select(F.col("doc_id").alias("dropped_id"), F.col("digest").alias("dropped_digest")).distinct()
    same = (docs["doc_id"] == dropped["dropped_id"]) & (sha256(compared(docs["text"])) == dropped["dropped_digest"])
    return docs.join(dropped, same, "left_anti")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document of ``documents``, the copy that stays and the size of its group."""
    return find_copies(spark.read.parquet(f"{data_dir}/documents.parquet")).withColumnRenamed("digest", "text_sha256")


DOCUMENT_COPIES_SQL = """
with d as (select doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as t from documents)
select doc_id, max(doc_id) over (partition by t) as keep_id, count(*) over (partition by t) as group_size,
       doc_id = max(doc_id) over (partition by t) as kept, sha256(t) as text_sha256
from d
"""
