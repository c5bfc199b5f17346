"""Keeping the published mother master up to date from one night's source changes.

The master is a join of three sources, so one changed row can change several of its rows, but only those
of one mother.  A night therefore finds the mothers of all changed source rows, builds their rows anew,
and stores the rows of mothers that differ.  Readers take each mother's rows from the last night that
stored any, else from the master itself, whose files stay as they are until the next full build.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.operators.bags import LEFT, RIGHT, paired_counts, unmatched
from vaxlake.plans.ingest import Lake
from vaxlake.plans.masters import mother_master
from vaxlake.sources.lake import committed_versions, commit_versions, current_version, ensure_checkpoint_dir, new_run_id, publish_table, read_version, write_version

MASTER, CHANGES, KEY = "nrp_mother_master", "nrp_mother_master_changes", "rch_mother_id"
SOURCES = ("eligible_couple", "pregnant_women", "delivery_outcome")


def _master(sources: Mapping[str, DataFrame]) -> DataFrame:
    """The master's rows; in each source, rows equal in all columns count once."""
    return mother_master(*(sources[t].distinct() for t in SOURCES))


def publish_mothers(spark: SparkSession, sources: Mapping[str, DataFrame], lake: Lake) -> int:
    """Build the whole master anew; nights stored before no longer count."""
    return publish_table(_master(sources), lake.published(MASTER))


def read_mothers(spark: SparkSession, lake: Lake, before: str | None = None) -> DataFrame:
    """The master with all nights applied, or those ``before`` a given one."""
    version = current_version(spark, lake.published(MASTER))
    if version is None:
        raise FileNotFoundError(f"no committed version of {lake.published(MASTER)}")
    master = read_version(spark, lake.published(MASTER), version)
    nights = [n for n in committed_versions(spark, lake.published(CHANGES)) if n > version and (before is None or n < before)]
    if not nights:
        return master
    stored = spark.read.parquet(lake.published(CHANGES)).where(F.col("version").cast("string").isin(nights))
    last = stored.groupBy(KEY).agg(F.max("version").alias("version"))
    newest = stored.join(last, [KEY, "version"], "left_semi").where("present").select(master.columns)
    return master.join(last, KEY, "left_anti").select(master.columns).unionByName(newest)


def concerned_mothers(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """``rch_id_women`` of every source row that was added, removed or changed."""
    ids = None
    for table in SOURCES:
        changed = paired_counts(old[table].distinct(), new[table].distinct()).where(F.col(LEFT) != F.col(RIGHT)).select("rch_id_women")
        ids = changed if ids is None else ids.unionByName(changed)
    return ids.dropna().distinct()


def update_mothers(spark: SparkSession, old: Mapping[str, DataFrame], new: Mapping[str, DataFrame], lake: Lake, night: str | None = None) -> DataFrame:
    """Apply the change from ``old`` to ``new`` sources; ``rch_mother_id, added, removed`` for each mother that differs.

    Rows are compared whole and matched one to one.  Repeating a night changes nothing: under its own id
    it stores the same rows again, under a new one it finds no difference.
    """
    ensure_checkpoint_dir(spark)
    night = night or new_run_id()
    concerned = concerned_mothers(old, new).checkpoint()
    rebuilt = _master({t: new[t].join(concerned, "rch_id_women", "left_semi") for t in SOURCES}).checkpoint()
    stored = read_mothers(spark, lake, before=night).join(concerned.withColumnRenamed("rch_id_women", KEY), KEY, "left_semi")
    pairs = paired_counts(rebuilt, stored.select(rebuilt.columns)).where(F.col(LEFT) != F.col(RIGHT))
    report = pairs.groupBy(KEY).agg(F.sum(unmatched(LEFT, RIGHT)).alias("added"), F.sum(unmatched(RIGHT, LEFT)).alias("removed")).checkpoint()
    # a mother without rows is stored as one row that says so
    rows = report.select(KEY).join(rebuilt.withColumn("present", F.lit(True)), KEY, "left").withColumn("present", F.coalesce("present", F.lit(False)))
    path = lake.published(CHANGES)
    commit_versions(spark, [(path, night, write_version(rows, path, night))])
    return report

