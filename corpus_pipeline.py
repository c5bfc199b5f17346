"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those it keeps, with all their
columns; the last returns pieces of token sequences.  ``run`` writes every stage's result as Parquet
in the session's shared folder, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaxlake.llm.contamination import without_items
from vaxlake.llm.copies import without_copies
from vaxlake.llm.encoding import tokenizer_file
from vaxlake.llm.near_copies import without_near_copies
from vaxlake.llm.packing import pack
from vaxlake.llm.quality import good_documents
from vaxlake.sources.lake import new_run_dir


def good_only(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic and poor documents, by a model fitted on the ratings in ``labels``."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of equal texts."""
    return without_copies(docs)


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs)


def untested(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain items of ``benchmark``."""
    return without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of 2048, each document closed with id 1."""
    return pack(docs, tokenizer_file(), end_id=1)


STAGES = [
    ("quality", good_only),
    ("exact copies", one_of_each),
    ("near copies", one_of_similar),
    ("benchmark items", untested),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed sequences."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
