"""Comparing the lake with its sources, and landing what the pulls' time rules passed over.

Pulls go by change times, so rows without one, or with one that lies in the past when they arrive, are
never landed.  Reconciling compares whole rows instead and lands the missing ones as a pull of their
own.  Checkpoints stay as they are: the next pull goes on where the last one stopped.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vaxlake.operators.bags import LEFT, RIGHT, left_only, paired_counts, unmatched
from vaxlake.plans.ingest import Lake, landed_rows, record_landing
from vaxlake.sources.lake import in_parallel, land_batch, literal_rows, new_run_id
from vaxlake.sources.registry import SOURCES

SCHEMA = "tablename string, source_rows long, landed_rows long, missing_rows long, extra_rows long"


def reconcile(spark: SparkSession, sources: Mapping[str, DataFrame], lake: Lake, repair_id: str | None = None) -> DataFrame:
    """Land the source rows that the lake lacks, under ``repair_id``; ``tablename`` and the counts before that.

    ``missing_rows`` are source rows without a landed partner, ``extra_rows`` landed rows without one in
    the source: deleted or changed there since.  The counts are taken while the missing rows are
    written, so each table is compared once.  A stopped repair is run again under a new id: what the
    stopped one has finished isn't missing any more.
    """
    repair_id = repair_id or new_run_id()

    def repair(table: str) -> tuple:
        source = sources[table]
        counts = Observation(f"reconcile_{uuid.uuid4().hex[:8]}")
        pairs = paired_counts(source, landed_rows(spark, lake, table, schema=source.schema)).observe(
            counts, F.sum(LEFT).alias("source"), F.sum(RIGHT).alias("landed"),
            F.sum(unmatched(LEFT, RIGHT)).alias("missing"), F.sum(unmatched(RIGHT, LEFT)).alias("extra"),
        )
        if landed := land_batch(left_only(pairs), lake.raw(table), repair_id):
            record_landing(spark, lake, repair_id, table, landed, "repair")
        return table, *(counts.get[k] or 0 for k in ("source", "landed", "missing", "extra"))

    return literal_rows(spark, in_parallel([lambda t=t: repair(t) for t in sources]), SCHEMA)


# ------------------------------------------------------------ reference SQL


def _counts_sql(table: str) -> str:
    columns = ", ".join(SOURCES[table].columns)
    landed = f"create_ts <= (SELECT max(update_ts) FROM {table})"
    return f"""SELECT '{table}' AS tablename, count(*) AS source_rows, count(*) FILTER ({landed}) AS landed_rows,
  count(*) - count(*) FILTER ({landed}) AS missing_rows, CAST(0 AS BIGINT) AS extra_rows
FROM (SELECT {columns} FROM {table})"""


PULL_RECONCILIATION_SQL = "\nUNION ALL\n".join(_counts_sql(t) for t in SOURCES)
