"""Control-side reports and logs: marks, checkpoints, run log, validation, data quality.

Every report here is a union of one aggregate per table, so a report over
the eight sources runs as one Spark job with one scan of each table.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.functions.rules import (
    FEMALE_SPELLINGS,
    MALE_SPELLINGS,
    has_flagged_chars,
    phone_prefix_hit,
)
from vaxlake.operators.marks import checkpoints_from_text, latest_checkpoint, latest_run
from vaxlake.sources.lake import lake_append, literal_rows
from vaxlake.sources.registry import SOURCE_ORDER, SOURCES, missing_columns
from vaxlake.plans.sqltext import zero_count_if


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def high_water_marks(sources: Mapping[str, DataFrame], ts_col: str = "update_ts") -> DataFrame:
    """Per source: current mark, row count and rows that can never be pulled (NULL stamp)."""
    return _union_all(
        [
            df.agg(
                F.max(ts_col).alias("mark"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col(ts_col).isNull()).alias("null_update_ts"),
            ).select(F.lit(name).alias("tablename"), "mark", "rows", "null_update_ts")
            for name, df in sources.items()
        ]
    )


def checkpoint_report(dag_inf: DataFrame) -> DataFrame:
    """Latest checkpoint per table from the text checkpoint log."""
    return latest_checkpoint(checkpoints_from_text(dag_inf))


def run_time_text(as_of: _dt.datetime) -> str:
    """A run's time as the log writes it: ``yyyy-MM-dd_HH-mm`` in UTC."""
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(_dt.timezone.utc)
    return as_of.strftime("%Y-%m-%d_%H-%M")


def run_log_entry(run_log: DataFrame, job: str, as_of: _dt.datetime) -> DataFrame:
    """The one row that records a run: next id, job name and run time text."""
    return run_log.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).cast("long").alias("id")).select(
        "id", F.lit(job).alias("dag_id"), F.lit(run_time_text(as_of)).alias("run_time")
    )


def run_log_append(spark: SparkSession, log_path: str, job: str, as_of: _dt.datetime) -> None:
    """Append a run to the run log stored at ``log_path``."""
    entry = run_log_entry(spark.read.parquet(log_path), job, as_of)
    # Materialise the new row before appending, so the append does not
    # re-read the log it is adding to.
    row = entry.first()
    lake_append(literal_rows(spark, [tuple(row)], "id long, dag_id string, run_time string"), log_path)


def source_validation(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Per source: required columns missing, rows, NULL keys and exact repeated rows.

    Rows, NULL keys and repeats all come from one grouping of the table by all
    of its columns (NULLs group together), so each table is scanned once.
    """
    frames = []
    for name, df in sources.items():
        missing = len(missing_columns(df, name))
        key = SOURCES[name].key
        if key in df.columns:
            grouped = df.groupBy(*df.columns).agg(
                F.count(F.lit(1)).alias("_n"), F.first(F.col(key).isNull()).alias("_null_key")
            )
            null_keys = F.sum(F.when(F.col("_null_key"), F.col("_n")).otherwise(0))
        else:
            grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
            null_keys = F.sum(F.col("_n"))
        frames.append(
            grouped.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                F.coalesce(null_keys, F.lit(0)).cast("long").alias("null_keys"),
                F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("repeated_rows"),
            ).select(
                F.lit(name).alias("tablename"),
                F.lit(missing).cast("int").alias("missing_columns"),
                "rows",
                "null_keys",
                "repeated_rows",
            )
        )
    return _union_all(frames)


# (table, column, check) triples of the data-quality scorecard.
SCORECARD_CHECKS = (
    ("eligible_couple", "women_mobile", "phone_prefix"),
    ("eligible_couple", "husband_mobile", "phone_prefix"),
    ("asha_details", "asha_mobile", "phone_prefix"),
    ("anm_details", "anm_mobile", "phone_prefix"),
    ("eligible_couple", "women_name", "name_special_chars"),
    ("delivery_outcome", "child_name", "name_special_chars"),
    ("asha_details", "asha_name", "name_special_chars"),
    ("anm_details", "anm_name", "name_special_chars"),
    ("delivery_outcome", "birth_weight", "negative_value"),
    ("delivery_outcome", "sex_of_infant", "unknown_code"),
)

_KNOWN_SEX_CODES = MALE_SPELLINGS + FEMALE_SPELLINGS + ("M", "F")


def _check(name: str, c):
    if name == "phone_prefix":
        return phone_prefix_hit(c)
    if name == "name_special_chars":
        return has_flagged_chars(c)
    if name == "negative_value":
        return c < 0
    if name == "unknown_code":
        return ~c.isin(*_KNOWN_SEX_CODES)
    raise ValueError(name)


def data_quality_scorecard(sources: Mapping[str, DataFrame], checks=SCORECARD_CHECKS) -> DataFrame:
    """Values each cleansing check flags, per (table, column, check); one pass per table."""
    frames = []
    for table in dict.fromkeys(t for t, _, _ in checks):
        df = sources[table]
        mine = [(c, k) for t, c, k in checks if t == table]
        aggs = []
        for i, (col, check) in enumerate(mine):
            c = F.col(col)
            aggs += [
                F.count(c).alias(f"_c{i}"),
                F.count_if(c.isNotNull() & _check(check, c)).alias(f"_f{i}"),
            ]
        one = df.agg(*aggs)
        rows = F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(table).alias("tablename"),
                        F.lit(col).alias("column_name"),
                        F.lit(check).alias("check_name"),
                        F.col(f"_c{i}").alias("checked"),
                        F.col(f"_f{i}").alias("flagged"),
                    )
                    for i, (col, check) in enumerate(mine)
                ]
            )
        )
        frames.append(one.select(rows))
    out = _union_all(frames)
    return out.withColumn(
        "share", F.when(F.col("checked") > 0, F.col("flagged") / F.col("checked"))
    )


def sources_in_order(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {n: sources[n] for n in SOURCE_ORDER if n in sources}


__all__ = [
    "high_water_marks",
    "checkpoint_report",
    "latest_run",
    "run_log_entry",
    "run_log_append",
    "source_validation",
    "data_quality_scorecard",
    "run_time_text",
]


# ------------------------------------------------------------ reference SQL


def _per_source(template: str) -> str:
    return "\nUNION ALL\n".join(template.format(t=t) for t in SOURCE_ORDER)


HIGH_WATER_MARK_SQL = _per_source(
    "SELECT '{t}' AS tablename, max(update_ts) AS mark, count(*) AS rows, "
    "CAST(count_if(update_ts IS NULL) AS BIGINT) AS null_update_ts FROM {t}"
)

LATEST_CHECKPOINT_SQL = """
SELECT tablename, max(CAST(ts AS TIMESTAMP) AT TIME ZONE 'UTC') AS checkpoint,
       max(dagrundate) AS last_run_date, count(*) AS checkpoints
FROM dag_inf GROUP BY 1
"""

LATEST_RUN_SQL = "SELECT id, dag_id, run_time FROM dag_log ORDER BY run_time DESC, id DESC LIMIT 1"

RECENT_CHANGES_SQL = """
SELECT * FROM child_vaccination WHERE update_ts > TIMESTAMPTZ '2020-06-29 00:00:00+00'
"""


def _validation_sql(t: str) -> str:
    cols = SOURCES[t].required
    listed = ", ".join(f"'{c}'" for c in cols)
    key = SOURCES[t].key
    return (
        f"SELECT '{t}' AS tablename, "
        f"CAST({len(cols)} - (SELECT count(*) FROM information_schema.columns "
        f"WHERE table_name = '{t}' AND column_name IN ({listed})) AS INTEGER) AS missing_columns, "
        f"(SELECT count(*) FROM {t}) AS rows, "
        f"(SELECT count(*) FROM {t} WHERE {key} IS NULL) AS null_keys, "
        f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    )


SOURCE_VALIDATION_SQL = "\nUNION ALL\n".join(_validation_sql(t) for t in SOURCE_ORDER)

_SQL_CHECKS = {
    "phone_prefix": "(length({c}) > 10 AND left({c}, length({c}) - 10) IN "
    "('+91', '91', '0', '(91)', '091', '91-', '91 '))",
    "name_special_chars": "regexp_matches({c}, '[@!#$%^&*]')",
    "negative_value": "({c} < 0)",
    "unknown_code": "({c} NOT IN ('Male','male','m','mal','Mal','MALE','mALE','MaLe','MAL',"
    "'Female','female','f','FEMALE','Femal','femal','FEMAl','FEMAL','M','F'))",
}

DATA_QUALITY_SCORECARD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tablename, '{c}' AS column_name, '{k}' AS check_name, count({c}) AS checked, "
    f"CAST(count_if({c} IS NOT NULL AND {_SQL_CHECKS[k].format(c=c)}) AS BIGINT) AS flagged, "
    f"CASE WHEN count({c}) > 0 THEN CAST(count_if({c} IS NOT NULL AND {_SQL_CHECKS[k].format(c=c)}) AS DOUBLE) "
    f"/ count({c}) END AS share FROM {t}"
    for t, c, k in SCORECARD_CHECKS
)

RUN_LOG_APPEND_SQL = """
SELECT id, dag_id, run_time FROM dag_log
UNION ALL
SELECT coalesce(max(id), 0) + 1, 'child_master', '2020-06-30_23-30' FROM dag_log
"""


# A count is 0, not NULL, for a group whose condition is never known.
DATA_QUALITY_SCORECARD_SQL = zero_count_if(DATA_QUALITY_SCORECARD_SQL)
HIGH_WATER_MARK_SQL = zero_count_if(HIGH_WATER_MARK_SQL)
LATEST_CHECKPOINT_SQL = zero_count_if(LATEST_CHECKPOINT_SQL)
LATEST_RUN_SQL = zero_count_if(LATEST_RUN_SQL)
RECENT_CHANGES_SQL = zero_count_if(RECENT_CHANGES_SQL)
RUN_LOG_APPEND_SQL = zero_count_if(RUN_LOG_APPEND_SQL)
SOURCE_VALIDATION_SQL = zero_count_if(SOURCE_VALIDATION_SQL)
