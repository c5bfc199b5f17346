"""Audit rows: how many values each published master's repairs change.

An audit row is ``Table_Name, Category, Transformed_Records, Data_Pull_ID``.
All checks of one table are computed in one aggregate over that table, and
the run id is the latest run of the run log, passed in as a value.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxlake.functions.rules import has_flagged_chars
from vaxlake.plans.masters import mother_joined
from vaxlake.plans.sqltext import zero_count_if

AUDIT_SCHEMA = "Table_Name string, Category string, Transformed_Records long, Data_Pull_ID string"

PLAUSIBILITY = "Data Plausibility Check"
MOBILE = "Data Accuracy Mobile"
NAMES = "Incorrect Value Check"


def name_checks(sources: Mapping[str, DataFrame]) -> list[tuple[str, str, DataFrame, Column]]:
    """Flagged-character checks on the name of each person master (before cleaning)."""
    joined = mother_joined(sources["eligible_couple"], sources["pregnant_women"], sources["delivery_outcome"])
    return [
        ("IMMHP.child_master", NAMES, sources["delivery_outcome"], F.count_if(has_flagged_chars("child_name"))),
        ("IMMHP.anm_master", NAMES, sources["anm_details"], F.count_if(has_flagged_chars("anm_name"))),
        ("IMMHP.asha_master", NAMES, sources["asha_details"], F.count_if(has_flagged_chars("asha_name"))),
        ("IMMHP.pregnant_women", NAMES, joined, F.count_if(has_flagged_chars("mother_name"))),
    ]


def audit_rows(checks, run_id: str | None) -> DataFrame:
    """One row per check, even when its count is 0."""
    frames = [
        df.agg(expr.cast("long").alias("Transformed_Records")).select(
            F.lit(label).alias("Table_Name"),
            F.lit(category).alias("Category"),
            "Transformed_Records",
            F.lit(run_id).cast("string").alias("Data_Pull_ID"),
        )
        for label, category, df, expr in checks
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ------------------------------------------------------------ reference SQL

_HIT = (
    "(length({c}) > 10 AND left({c}, length({c}) - 10) IN "
    "('+91', '91', '0', '(91)', '091', '91-', '91 '))"
)
_RUN = "(SELECT run_time FROM dag_log ORDER BY run_time DESC, id DESC LIMIT 1)"
_JOINED = """(SELECT c.women_mobile AS mother_mobile, c.husband_mobile, c.women_name AS mother_name
   FROM eligible_couple c JOIN pregnant_women p ON c.rch_id_women = p.rch_id_women
   JOIN delivery_outcome d ON d.rch_id_women = c.rch_id_women)"""

REPAIR_AUDIT_SQL = f"""
SELECT 'IMMHP.child_master' AS Table_Name, 'Data Plausibility Check' AS Category,
       CAST(count_if(birth_weight < 0) AS BIGINT) AS Transformed_Records, {_RUN} AS Data_Pull_ID
FROM delivery_outcome
UNION ALL SELECT 'IMMHP.anm_master', 'Data Accuracy Mobile',
       CAST(count_if({_HIT.format(c='anm_mobile')}) AS BIGINT), {_RUN} FROM anm_details
UNION ALL SELECT 'IMMHP.asha_master', 'Data Accuracy Mobile',
       CAST(count_if({_HIT.format(c='asha_mobile')}) AS BIGINT), {_RUN} FROM asha_details
UNION ALL SELECT 'IMMHP.pregnant_women', 'Data Accuracy Mobile',
       CAST(count_if({_HIT.format(c='mother_mobile')}) + count_if({_HIT.format(c='husband_mobile')}) AS BIGINT),
       {_RUN} FROM {_JOINED}
"""

_FLAG = "regexp_matches({c}, '[@!#$%^&*]')"

NAME_AUDIT_SQL = f"""
SELECT 'IMMHP.child_master' AS Table_Name, 'Incorrect Value Check' AS Category,
       CAST(count_if({_FLAG.format(c='child_name')}) AS BIGINT) AS Transformed_Records, {_RUN} AS Data_Pull_ID
FROM delivery_outcome
UNION ALL SELECT 'IMMHP.anm_master', 'Incorrect Value Check',
       CAST(count_if({_FLAG.format(c='anm_name')}) AS BIGINT), {_RUN} FROM anm_details
UNION ALL SELECT 'IMMHP.asha_master', 'Incorrect Value Check',
       CAST(count_if({_FLAG.format(c='asha_name')}) AS BIGINT), {_RUN} FROM asha_details
UNION ALL SELECT 'IMMHP.pregnant_women', 'Incorrect Value Check',
       CAST(count_if({_FLAG.format(c='mother_name')}) AS BIGINT), {_RUN} FROM {_JOINED}
"""


# A count is 0, not NULL, for a group whose condition is never known.
NAME_AUDIT_SQL = zero_count_if(NAME_AUDIT_SQL)
REPAIR_AUDIT_SQL = zero_count_if(REPAIR_AUDIT_SQL)
