"""Projections, filters, joins and aggregates used across the pipeline.

Each function is a small DataFrame-to-DataFrame step written with the
DataFrame API so that Catalyst can push filters into scans, prune columns and
choose join strategies on its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxlake.functions.rules import as_col, has_flagged_chars


# ---------------------------------------------------------------- projections


def project_rename(df: DataFrame, mapping: Sequence[tuple[str, str | Column]]) -> DataFrame:
    """Select, order and rename: ``[(output_name, input column or expression), ...]``.

    One input column may feed several outputs.
    """
    return df.select(*[as_col(src).alias(out) for out, src in mapping])


def add_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Set literal columns on every row."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


# -------------------------------------------------------------------- filters


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    return df.filter(F.col(col) == F.lit(value))


def filter_cutoff(df: DataFrame, col: str, hi) -> DataFrame:
    """Rows with ``col <= hi``; NULL is dropped."""
    return df.filter(F.col(col) <= F.lit(hi))


def filter_change_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Rows with ``lo < col <= hi``; NULL is dropped."""
    return df.filter((F.col(col) > F.lit(lo)) & (F.col(col) <= F.lit(hi)))


def filter_negative(df: DataFrame, col: str) -> DataFrame:
    """Implausible values, strictly below zero."""
    return df.filter(F.col(col) < 0)


def filter_special_chars(df: DataFrame, col: str) -> DataFrame:
    """Rows whose text contains a flagged special character."""
    return df.filter(has_flagged_chars(col))


def sql_over_tables(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Name DataFrames as temporary views and query them in Spark SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


# ---------------------------------------------------------------------- joins


def join_couple_pregnancy(couples: DataFrame, pregnancies: DataFrame) -> DataFrame:
    """Inner equi-join of couples and pregnancies on ``rch_id_women``.

    The pregnancy side contributes only ``dob`` (as ``pregnancy_dob``), so the
    shuffle carries two pregnancy columns.  NULL ids never match; duplicate
    ids multiply.
    """
    preg = pregnancies.select("rch_id_women", F.col("dob").alias("pregnancy_dob"))
    return couples.join(preg, "rch_id_women", "inner")


def join_mother_child(mothers: DataFrame, children: DataFrame, fan_out: bool = True) -> DataFrame:
    """Keep mother rows that have a delivery; mother columns only.

    With ``fan_out`` a mother repeats once per matching delivery row (an
    inner join; adaptive execution splits a mother with very many children
    across tasks); without it each mother row is kept once (a semi-join
    against the distinct mother ids, so a hot id is one row per task).
    """
    kids = children.select(F.col("rch_id_women").alias("rch_mother_id"))
    if fan_out:
        return mothers.join(kids, "rch_mother_id", "inner").select(*mothers.columns)
    return mothers.join(kids.distinct(), "rch_mother_id", "left_semi")


# ----------------------------------------------------------------- aggregates


def row_count(df: DataFrame) -> int:
    return int(df.agg(F.count(F.lit(1)).alias("n")).first()["n"])


def count_where(df: DataFrame, predicate: Column) -> int:
    """Rows for which ``predicate`` is true (NULL does not count)."""
    return int(df.agg(F.count_if(predicate).alias("n")).first()["n"])


def count_across_columns(df: DataFrame, cols: Iterable[str], predicate) -> Column:
    """Aggregate expression adding per-column counts: it counts cells, not rows."""
    total = None
    for c in cols:
        part = F.count_if(predicate(F.col(c)))
        total = part if total is None else total + part
    return total


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


# ------------------------------------------------------------ ordered groups


def number_within(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    next_of: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``_no`` (1, 2, ... in ``order`` within each ``key``) and ``_next`` (the next row's ``next_of``).

    The same result as ``row_number`` and ``lead`` over a window partitioned
    by ``key``, without putting a whole key into one task: rows are range
    partitioned on (key, order), so a key with very many rows spans several
    partitions; rows are numbered within each (partition, key) piece, and the
    pieces are stitched with per-piece row counts and first values, a table
    of at most one row per piece.  The partition ids are pinned with a
    checkpoint in the shared checkpoint folder, so a retried task sees the
    same pieces.  ``order`` must make rows of a key distinct.
    """
    from vaxlake.sources.lake import ensure_checkpoint_dir

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pinned = (
        df.repartitionByRange(n, F.col(key), *order)
        .withColumn("_piece", F.spark_partition_id())
        .checkpoint()
    )
    local = Window.partitionBy("_piece", key).orderBy(*order)
    numbered = pinned.select(
        "*",
        F.row_number().over(local).alias("_local_no"),
        F.lead(next_of).over(local).alias("_local_next"),
        F.lead(F.lit(1)).over(local).isNull().alias("_last_in_piece"),
    )
    first_of_piece = numbered.filter(F.col("_local_no") == 1).select("_piece", key, F.col(next_of).alias("_first"))
    sizes = numbered.groupBy("_piece", key).agg(F.count(F.lit(1)).alias("_n")).join(first_of_piece, ["_piece", key])
    pieces = Window.partitionBy(key).orderBy("_piece")
    stitched = sizes.select(
        "_piece",
        key,
        F.coalesce(
            F.sum("_n").over(pieces.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.lead("_first").over(pieces).alias("_next_piece_first"),
        F.lead(F.lit(1)).over(pieces).isNull().alias("_last_piece"),
    )
    joined = numbered.join(stitched, ["_piece", key], "inner")
    return joined.select(
        *df.columns,
        (F.col("_offset") + F.col("_local_no")).cast("int").alias("_no"),
        F.when(~F.col("_last_in_piece"), F.col("_local_next"))
        .when(~F.col("_last_piece"), F.col("_next_piece_first"))
        .alias("_next"),
    )
