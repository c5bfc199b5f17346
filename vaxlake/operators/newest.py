"""Newest version per key, and merging change batches into a current-state table.

``newest_per_key`` is an aggregation (``max`` over a struct led by the change
time), not a window: partial aggregation collapses a hot key to one row per
task before the shuffle, so a key holding a third of all rows still costs one
row per task downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.sources.lake import commit_versions, current_version, new_run_id, read_version, write_version


def newest_per_key(df: DataFrame, key: str | list[str], ts_col: str = "update_ts") -> DataFrame:
    """One row per key: the version with the greatest ``ts_col``; NULL loses to any time.

    Versions equal in key and time are expected to be identical; if they are
    not, the greatest row wins, so the result is still deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    ranked = F.struct(
        F.col(ts_col).isNotNull().alias("_has"),
        F.col(ts_col).alias("_ts"),
        F.struct(*[F.col(c) for c in cols]).alias("_row"),
    )
    best = df.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return best.select(*[F.col(f"_best._row.{c}").alias(c) for c in cols])


def merge_into(spark: SparkSession, batch: DataFrame, path: str, key: str | list[str], ts_col: str = "update_ts") -> None:
    """Upsert ``batch`` into the published table at ``path``, newest version winning.

    The merged table is written as one new version and becomes current by one
    marker; an empty batch leaves an existing table as it is and makes a
    missing one empty.  Merging a batch again, or an older version after a
    newer one, leaves the rows unchanged.  Read the table with
    ``vaxlake.sources.lake.read_published``.
    """
    current = current_version(spark, path)
    if current is not None:
        if batch.isEmpty():
            return
        batch = read_version(spark, path, current).unionByName(batch)
    version = new_run_id()
    rows = write_version(newest_per_key(batch, key, ts_col), path, version)
    commit_versions(spark, [(path, version, rows)])
