"""Which facility a worker was posted to on the day of a dose."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _in_force(doses: DataFrame, workers: DataFrame, role: str) -> DataFrame:
    """``doses`` with ``<role>_posting``: the posting with the latest join date up to the dose's.

    A worker's few postings come as one array, so each dose meets one row, and a worker with a large
    share of all doses is a skewed key of the larger side, which adaptive execution splits.
    """
    known = workers.where(F.col("join_date").isNotNull() & F.col(f"{role}_id").isNotNull())
    days = known.groupBy(f"{role}_id", "join_date").agg(F.min("facility_id").alias("facility_id"))
    postings = days.groupBy(f"{role}_id").agg(F.collect_list(F.struct("join_date", "facility_id")).alias("_postings"))
    begun = F.filter("_postings", lambda p: p["join_date"] <= F.col("date_of_vaccination"))
    return doses.join(postings, f"{role}_id", "left").withColumn(f"{role}_posting", F.array_max(begun)["facility_id"]).drop("_postings")


def dose_posting_in_force(vaccinations: DataFrame, anm: DataFrame, asha: DataFrame) -> DataFrame:
    """Every dose once, with the facilities where its ANM and ASHA were posted on that day.

    Of postings with one join date the least facility id counts.  The posting is null without a
    worker, a date, or a posting begun by then.
    """
    doses = vaccinations.select("immunization_id", "facility_id", "date_of_vaccination", "anm_id", "asha_id").distinct()
    credited = _in_force(_in_force(doses, anm, "anm"), asha, "asha")
    return credited.select("immunization_id", "facility_id", "date_of_vaccination", "anm_posting", "asha_posting")


# ------------------------------------------------------------ reference SQL


def _posting_sql(role: str) -> str:
    return f"""(SELECT w.facility_id FROM {role}_details w WHERE w.{role}_id = d.{role}_id AND w.join_date <= d.date_of_vaccination
        ORDER BY w.join_date DESC, w.facility_id LIMIT 1) AS {role}_posting"""


DOSE_POSTING_IN_FORCE_SQL = f"""
SELECT d.immunization_id, d.facility_id, d.date_of_vaccination, {_posting_sql("anm")}, {_posting_sql("asha")}
FROM (SELECT DISTINCT immunization_id, facility_id, date_of_vaccination, anm_id, asha_id FROM child_vaccination) d
"""
