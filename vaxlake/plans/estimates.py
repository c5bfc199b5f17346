"""Approximate summaries for whole-table scans, and a reproducible audit sample.

The sketches are Spark's own aggregates, merged across tasks by partial
aggregation: HyperLogLog++ for distinct children per facility and the
Greenwald–Khanna style summary of ``percentile_approx`` for weight quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaxlake.functions.rules import weight_kg
from vaxlake.plans.masters import child_master


def approx_children_per_facility(vaccinations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct children and exact dose rows per facility id as stored."""
    return vaccinations.groupBy("facility_id").agg(
        F.approx_count_distinct("rch_id_child", rsd).cast("long").alias("children_est"),
        F.count(F.lit(1)).alias("doses"),
    )


def approx_birth_weight_quantiles(deliveries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated 10th, 50th and 90th percentile of birth weight in kg, per birth year.

    Each returned value is an observed weight whose rank is within
    ``1 / accuracy`` of the group's size from the exact quantile's rank.
    """
    kids = (
        deliveries.select("rch_id_child", F.year("dob").alias("birth_year"), weight_kg("birth_weight").alias("kg"))
        .distinct()
        .filter(F.col("birth_year").isNotNull() & F.col("kg").isNotNull())
    )
    q = F.percentile_approx("kg", [0.1, 0.5, 0.9], accuracy)
    return kids.groupBy("birth_year").agg(F.count(F.lit(1)).alias("weighed"), q.alias("_q")).select(
        "birth_year",
        "weighed",
        F.col("_q")[0].alias("p10_kg"),
        F.col("_q")[1].alias("p50_kg"),
        F.col("_q")[2].alias("p90_kg"),
    )


def approx_top_facilities(vaccinations: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` facilities with the most dose rows, ranked 1 to ``k``.

    Counting is one pass of partial aggregation (one row per facility per
    task) and the top ``k`` is taken per task before the final merge, so
    memory stays bounded; the counts returned are exact.  Ties are broken by
    facility id.
    """
    counts = (
        vaccinations.filter(F.col("facility_id").isNotNull())
        .groupBy("facility_id")
        .agg(F.count(F.lit(1)).alias("rows_est"))
    )
    top = counts.orderBy(F.col("rows_est").desc(), F.col("facility_id")).limit(k)
    w = Window.orderBy(F.col("rows_est").desc(), F.col("facility_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "facility_id", "rows_est")


def audit_sample(deliveries: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Child master rows kept independently with probability ``fraction``.

    The same seed and rows give the same sample, however the rows are split into files and tasks:
    a hash of the row, the number of its copy and the seed decides.
    """
    rows = child_master(deliveries)
    copies = rows.groupBy(rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    each = copies.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "copy", *rows.columns), F.lit(1 << 53))
    return each.where(drawn < int(fraction * (1 << 53))).select(rows.columns)


APPROX_TOP_FACILITIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, facility_id) AS INTEGER) AS rank, facility_id, n AS rows_est
FROM (SELECT facility_id, count(*) AS n FROM child_vaccination WHERE facility_id IS NOT NULL GROUP BY 1)
QUALIFY rank <= 20
"""
