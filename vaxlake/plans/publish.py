"""Publishing the eleven cleansed tables, their audits, and accumulated dimensions.

``publish_all`` builds every table from the landed sources and publishes each
as a new version that becomes current only when complete and non-empty.  The
repair-audit counts are observed while the masters are written, so no table
is read a second time for its audit; the audit rows are appended after all
tables are published, keyed by run id so a rerun replaces them.  The table
writes are independent Spark jobs and run concurrently; their versions are
committed together once every write has finished.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vaxlake.functions.rules import phone_prefix_hit
from vaxlake.plans import masters
from vaxlake.plans.audit import AUDIT_SCHEMA, MOBILE, PLAUSIBILITY, audit_rows, name_checks
from vaxlake.plans.ingest import Lake, land_changes, landed_current_state
from vaxlake.sources.lake import (
    commit_versions,
    control_append,
    current_version,
    ensure_checkpoint_dir,
    in_parallel,
    lake_append,
    literal_rows,
    new_run_id,
    read_version,
    write_version,
)
from vaxlake.sources.registry import SOURCE_ORDER, SOURCES

PUBLISHED_NAMES = (
    "nrp_mother_master",
    "nrp_child_master",
    "nrp_anm_master",
    "nrp_asha_master",
    "nrp_anm_facility_mapping",
    "nrp_asha_facility_mapping",
    "nrp_facility_master",
    "nrp_vaccine_stock",
    "nrp_vaccine_master",
    "nrp_child_immunization",
    "nrp_date",
)

#: Published tables whose repairs are counted.
AUDITED_NAMES = ("nrp_mother_master", "nrp_child_master", "nrp_anm_master", "nrp_asha_master")


def _observed(df: DataFrame, expr) -> tuple[DataFrame, Observation]:
    obs = Observation(f"audit_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, expr.cast("long").alias("n")), obs


def _builds(sources: Mapping[str, DataFrame], names) -> tuple[dict[str, DataFrame], list]:
    """Plans for the requested tables, and (label, category, observation) per audited master.

    A master's audit count is observed on its input while the master is
    written, so no table is read a second time for its audit.
    """
    s = sources
    builds: dict[str, DataFrame] = {}
    audits = []
    if "nrp_mother_master" in names:
        joined, obs = _observed(
            masters.mother_joined(s["eligible_couple"], s["pregnant_women"], s["delivery_outcome"]),
            F.count_if(phone_prefix_hit("mother_mobile")) + F.count_if(phone_prefix_hit("husband_mobile")),
        )
        builds["nrp_mother_master"] = masters.cleanse_mothers(joined)
        audits.append(("IMMHP.pregnant_women", MOBILE, obs))
    if "nrp_child_master" in names:
        births, obs = _observed(s["delivery_outcome"], F.count_if(F.col("birth_weight") < 0))
        builds["nrp_child_master"] = masters.child_master(births)
        audits.append(("IMMHP.child_master", PLAUSIBILITY, obs))
    for role in ("anm", "asha"):
        if f"nrp_{role}_master" in names:
            workers, obs = _observed(s[f"{role}_details"], F.count_if(phone_prefix_hit(f"{role}_mobile")))
            builds[f"nrp_{role}_master"] = masters.worker_master(workers, role)
            audits.append((f"IMMHP.{role}_master", MOBILE, obs))
        if f"nrp_{role}_facility_mapping" in names:
            builds[f"nrp_{role}_facility_mapping"] = masters.facility_mapping(s[f"{role}_details"], role)
    simple = {
        "nrp_facility_master": lambda: masters.facility_master(s["facility_details"]),
        "nrp_vaccine_stock": lambda: masters.vaccine_stock(s["vaccine_details"]),
        "nrp_vaccine_master": lambda: masters.vaccine_master(s["vaccine_details"]),
        "nrp_child_immunization": lambda: masters.child_immunization(s["child_vaccination"]),
        "nrp_date": lambda: masters.date_dimension(s["child_vaccination"]),
    }
    for name, build in simple.items():
        if name in names:
            builds[name] = build()
    return builds, audits


def publish_tables(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    lake: Lake,
    run_id: str | None,
    names=PUBLISHED_NAMES,
    version: str | None = None,
) -> DataFrame:
    """Build and publish the named tables, then append the audit rows of the published masters.

    Every table's new version is written first (independent writes run
    concurrently); the non-empty ones are then committed together, and an
    empty result leaves that table's previous version current.  Audit rows
    are appended after publishing.  Returns ``table_name, rows`` read back
    from the lake.
    """
    unknown = set(names) - set(PUBLISHED_NAMES)
    if unknown:
        raise ValueError(f"unknown published tables: {sorted(unknown)}")
    version = version or new_run_id()
    names = [n for n in PUBLISHED_NAMES if n in names]
    builds, audits = _builds(sources, names)
    sizes = in_parallel([lambda n=name: write_version(builds[n], lake.published(n), version) for name in names])
    written = dict(zip(names, sizes))
    committed = {name: version for name, rows in written.items() if rows > 0}
    commit_versions(spark, [(lake.published(n), v, written[n]) for n, v in committed.items()])
    if audits:
        rows = [(label, cat, int(obs.get["n"]), run_id) for label, cat, obs in audits]
        append_audit(literal_rows(spark, rows, AUDIT_SCHEMA), lake)
    return published_counts(spark, lake, names, versions=committed)


def publish_all(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    lake: Lake,
    run_id: str | None,
    version: str | None = None,
) -> DataFrame:
    """Build and publish all eleven tables, then append the four repair-audit rows."""
    return publish_tables(spark, sources, lake, run_id, PUBLISHED_NAMES, version)


def publish_landed(spark: SparkSession, lake: Lake, run_id: str | None, version: str | None = None) -> DataFrame:
    """Publish all eleven tables and both audits from the current state of what has landed.

    The sources are not read.  A version given again is written anew, so a stopped run can be repeated.
    """
    ensure_checkpoint_dir(spark)
    state = lambda t: landed_current_state(spark, lake, t, SOURCES[t].record_key).checkpoint()
    landed = dict(zip(SOURCE_ORDER, in_parallel([lambda t=t: state(t) for t in SOURCE_ORDER], max_workers=4)))
    counts = publish_all(spark, landed, lake, run_id, version)
    append_audit(audit_rows(name_checks(landed), run_id), lake)
    return counts


def nightly_refresh(spark: SparkSession, sources: Mapping[str, DataFrame], lake: Lake, run_id: str | None, pull_id: str | None = None) -> DataFrame:
    """One night on a lasting lake: land what changed, then publish from what has landed.

    Give a stopped night's ``pull_id`` to finish it.  Returns ``table_name, rows`` of the published tables.
    """
    pull_id = pull_id or new_run_id()
    land_changes(spark, sources, lake, pull_id)
    return publish_landed(spark, lake, run_id, pull_id)


def append_audit(audit: DataFrame, lake: Lake) -> None:
    """Add audit rows keyed by run id, table and category; a rerun of the same run replaces its rows."""
    control_append(
        audit.withColumn("Data_Pull_ID", F.coalesce(F.col("Data_Pull_ID"), F.lit("unknown"))),
        lake.audit,
        ["Data_Pull_ID", "Table_Name", "Category"],
    )


def read_audit(spark: SparkSession, lake: Lake) -> DataFrame:
    return spark.read.schema(
        "Transformed_Records long, Data_Pull_ID string, Table_Name string, Category string"
    ).parquet(lake.audit).select("Table_Name", "Category", "Transformed_Records", "Data_Pull_ID")


def published_counts(
    spark: SparkSession, lake: Lake, names=PUBLISHED_NAMES, versions: dict[str, str] | None = None
) -> DataFrame:
    """Rows of the current version of each published table, read back from the lake.

    ``versions`` gives already known current versions; other tables are looked up.
    """
    versions = dict(versions or {})
    frames = []
    for name in names:
        v = versions.get(name) or current_version(spark, lake.published(name))
        if v is None:
            continue
        frames.append(
            read_version(spark, lake.published(name), v)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "rows")
        )
    out = literal_rows(spark, [], "table_name string, rows long")
    for f in frames:
        out = out.unionByName(f)
    return out


def dimension_append(spark: SparkSession, rows: DataFrame, path: str, key: str) -> int:
    """Append to the dimension at ``path`` only rows whose ``key`` is not there yet.

    New rows are first made unique on ``key``; existing rows are never
    changed, and repeating a run appends nothing.  Returns the rows appended.
    """
    fresh = rows.dropDuplicates([key])
    existing = _existing(spark, path)
    if existing is not None:
        fresh = fresh.join(existing.select(key), key, "left_anti")
    obs = Observation(f"dim_{uuid.uuid4().hex[:8]}")
    counted = fresh.observe(obs, F.count(F.lit(1)).alias("n"))
    lake_append(counted, path)
    return int(obs.get["n"])


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        df = spark.read.parquet(path)
        df.schema
        return df
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


# ------------------------------------------------------------ reference SQL


def _publish_all_sql() -> str:
    from vaxlake.plans import masters as m

    parts = {
        "nrp_mother_master": m.MOTHER_MASTER_SQL,
        "nrp_child_master": m.CHILD_MASTER_SQL,
        "nrp_anm_master": m.ANM_MASTER_SQL,
        "nrp_asha_master": m.ASHA_MASTER_SQL,
        "nrp_anm_facility_mapping": m.ANM_FACILITY_MAPPING_SQL,
        "nrp_asha_facility_mapping": m.ASHA_FACILITY_MAPPING_SQL,
        "nrp_facility_master": m.FACILITY_MASTER_SQL,
        "nrp_vaccine_stock": m.VACCINE_STOCK_SQL,
        "nrp_vaccine_master": m.VACCINE_MASTER_SQL,
        "nrp_child_immunization": m.CHILD_IMMUNIZATION_SQL,
        "nrp_date": m.DATE_DIMENSION_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT * FROM (SELECT '{name}' AS table_name, count(*) AS rows FROM ({sql})) WHERE rows > 0"
        for name, sql in parts.items()
    )


PUBLISH_ALL_SQL = _publish_all_sql()

CURRENT_STATE_MERGE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY rch_id_women ORDER BY update_ts DESC NULLS LAST) AS rn
  FROM eligible_couple)
WHERE rn = 1
"""
