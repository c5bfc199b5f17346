"""High-water marks, checkpoints and run ids.

The original loader found "the latest" of something by sorting a table and
collecting it to the driver.  Here each is an aggregate, so only one value
leaves the executors.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxlake.functions.rules import utc_text_to_timestamp


def high_water_mark(df: DataFrame, ts_col: str = "update_ts"):
    """Greatest non-NULL change time, or None for an empty or unstamped table."""
    return df.agg(F.max(ts_col).alias("mark")).first()["mark"]


def latest_run(run_log: DataFrame) -> DataFrame:
    """The run with the greatest ``run_time`` (ties to the greatest id); no row when empty.

    ``run_time`` is ``yyyy-MM-dd_HH-mm`` text, whose text order is time order.
    """
    best = run_log.agg(F.max(F.struct("run_time", "id", "dag_id")).alias("r"))
    return best.filter(F.col("r").isNotNull()).select("r.id", "r.dag_id", "r.run_time")


def latest_run_id(run_log: DataFrame) -> str | None:
    """``run_time`` text of :func:`latest_run`, the id that audit rows carry."""
    row = latest_run(run_log).first()
    return row["run_time"] if row else None


def checkpoints_from_text(dag_inf: DataFrame) -> DataFrame:
    """The checkpoint log with its ``ts`` text read as UTC timestamps."""
    return dag_inf.withColumn("ts", utc_text_to_timestamp("ts"))


def latest_checkpoint(log: DataFrame) -> DataFrame:
    """Latest checkpoint per table, by time: ``tablename, checkpoint, last_run_date, checkpoints``.

    ``log.ts`` must already be a timestamp (see :func:`checkpoints_from_text`).
    """
    return log.groupBy("tablename").agg(
        F.max("ts").alias("checkpoint"),
        F.max("dagrundate").alias("last_run_date"),
        F.count(F.lit(1)).alias("checkpoints"),
    )


def checkpoint_of(log: DataFrame, table: str):
    """Latest checkpoint of one table, or None."""
    row = log.filter(F.col("tablename") == F.lit(table)).agg(F.max("ts").alias("c")).first()
    return row["c"]


def sort_by_change_time(df: DataFrame, ts_col: str = "update_ts", global_order: bool = False) -> DataFrame:
    """Order rows by change time.

    Within files (``sortWithinPartitions``) is enough to cluster the output for
    range pruning; a global order costs a range shuffle and is opt-in.
    """
    return df.orderBy(ts_col) if global_order else df.sortWithinPartitions(ts_col)


def recent_changes(df: DataFrame, as_of: _dt.date, days: int = 1, ts_col: str = "update_ts") -> DataFrame:
    """Rows changed after midnight UTC at the start of ``as_of - days`` (no upper bound)."""
    start = _dt.datetime.combine(as_of - _dt.timedelta(days=days), _dt.time(0), _dt.timezone.utc)
    return df.filter(F.col(ts_col) > F.lit(start))
