"""Landing sources into the lake: full loads and incremental pulls by high-water mark.

A *pull* copies the rows of one source changed since that table's last
checkpoint into ``raw/<landing name>/pull_id=<id>``.  Each table's steps run
in commit order — data, then its statistics row, then its checkpoint — and
every step replaces what a failed attempt with the same pull id left behind,
so rerunning a stopped session with its pull id gives the same state as one
uninterrupted run.  Earlier pulls are kept; readers pick pulls by partition.
The tables of a session are independent and are pulled concurrently.

Marks and checkpoints are aggregates that return one value each to the
driver; nothing else is collected.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from vaxlake.functions.rules import timestamp_day
from vaxlake.operators.marks import checkpoints_from_text, high_water_mark, sort_by_change_time
from vaxlake.sources.lake import (
    control_append,
    in_parallel,
    land_batch,
    literal_rows,
    lake_overwrite,
    new_run_id,
    overwrite_partitions,
)
from vaxlake.sources.registry import SOURCE_ORDER, SOURCES, require_columns

CHECKPOINT_SCHEMA = "dagid string, dagrundate string, ts timestamp, pull_id string, tablename string"
STATISTICS_SCHEMA = (
    "pullid string, state string, date string, pulledrecords long, pull_id string, tablename string"
)
DEFAULT_DAGID = "registry_lake_pull"


@dataclass(frozen=True)
class Lake:
    """Paths of one lake root."""

    root: str

    def raw(self, source: str) -> str:
        return f"{self.root}/raw/{SOURCES[source].landing_name if source in SOURCES else source}"

    @property
    def checkpoints(self) -> str:
        return f"{self.root}/control/checkpoints"

    @property
    def statistics(self) -> str:
        return f"{self.root}/control/pull_statistics"

    @property
    def facility_snapshot(self) -> str:
        return f"{self.root}/facility/facility_master"

    @property
    def audit(self) -> str:
        return f"{self.root}/control/audit"

    @property
    def run_log(self) -> str:
        return f"{self.root}/control/run_log"

    def published(self, table: str) -> str:
        return f"{self.root}/published/{table}"


def _read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        df = reader.parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _utc_day(ts: _dt.datetime) -> str:
    if ts.tzinfo is None:
        ts = ts.astimezone()
    return ts.astimezone(_dt.timezone.utc).strftime("%Y-%m-%d")


def _as_utc(ts):
    if ts is None:
        return None
    if ts.tzinfo is None:
        ts = ts.astimezone()
    return ts.astimezone(_dt.timezone.utc)


# ------------------------------------------------------------------ full load


def full_load(spark: SparkSession, sources: Mapping[str, DataFrame], lake: Lake, load_id: str) -> DataFrame:
    """Land every source whole under ``load_id``; rerunning the same id replaces, never doubles.

    Returns ``landed_table, landed_rows`` read back from the raw zone.
    """
    names = [n for n in SOURCE_ORDER if n in sources]
    for name in names:
        require_columns(sources[name], name)
    rows = in_parallel([lambda n=name: land_batch(sources[n], lake.raw(n), load_id) for name in names])
    run_date = _utc_day(_dt.datetime.now(_dt.timezone.utc))
    _write_statistics(lake, spark, [(None, "full", run_date, n, load_id, name) for name, n in zip(names, rows)])
    return landed_counts(spark, lake, load_id, [n for n in SOURCE_ORDER if n in sources])


def landed_counts(spark: SparkSession, lake: Lake, pull_id: str, tables: Iterable[str]) -> DataFrame:
    """Rows stored under ``pull_id`` per landed table (tables never landed are left out)."""
    frames = []
    for name in tables:
        df = _read_or_none(spark, f"{lake.raw(name)}/pull_id={pull_id}")
        if df is not None:
            frames.append(
                df.agg(F.count(F.lit(1)).alias("landed_rows")).select(
                    F.lit(SOURCES[name].landing_name).alias("landed_table"), "landed_rows"
                )
            )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def land_mother_base(spark: SparkSession, sources: Mapping[str, DataFrame], lake: Lake, load_id: str) -> int:
    """Store the intermediate mother table (couples joined with pregnancies) as raw ``mother_master``."""
    from vaxlake.plans.masters import mother_base

    base = mother_base(sources["eligible_couple"], sources["pregnant_women"])
    return land_batch(base, lake.raw("mother_master"), load_id)


# ------------------------------------------------------------ checkpoint log


def seed_checkpoints(spark: SparkSession, lake: Lake, dag_inf: DataFrame, seed_id: str = "p0-seed") -> None:
    """Copy an existing text checkpoint log (``dag_inf``) into the lake's typed log."""
    typed = checkpoints_from_text(dag_inf).select(
        "dagid", "dagrundate", "ts", F.lit(seed_id).alias("pull_id"), "tablename"
    )
    control_append(typed, lake.checkpoints, ["pull_id", "tablename"])


def checkpoint_log(spark: SparkSession, lake: Lake) -> DataFrame | None:
    return _read_or_none(spark, lake.checkpoints, CHECKPOINT_SCHEMA)


def latest_checkpoints(spark: SparkSession, lake: Lake) -> dict[str, _dt.datetime]:
    """Latest checkpoint of every table: one row per table reaches the driver."""
    log = checkpoint_log(spark, lake)
    if log is None:
        return {}
    rows = log.groupBy("tablename").agg(F.max("ts").alias("c")).collect()
    return {r["tablename"]: _as_utc(r["c"]) for r in rows if r["c"] is not None}


def current_marks(sources: Mapping[str, DataFrame], ts_col: str = "update_ts") -> dict[str, _dt.datetime | None]:
    """Greatest change time of each source, all in one Spark job."""
    parts = [
        df.agg(F.max(ts_col).alias("mark")).select(F.lit(name).alias("t"), "mark")
        for name, df in sources.items()
    ]
    if not parts:
        return {}
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r["t"]: _as_utc(r["mark"]) for r in union.collect()}


def _write_statistics(lake: Lake, spark, rows: list[tuple]) -> None:
    """Record complete landings, as rows of STATISTICS_SCHEMA; readers skip pulls that have none."""
    control_append(literal_rows(spark, rows, STATISTICS_SCHEMA), lake.statistics, ["pull_id", "tablename"])


def record_landing(spark: SparkSession, lake: Lake, pull_id: str, table: str, rows: int, state: str) -> None:
    """Mark the rows that ``pull_id`` landed for ``table`` as complete."""
    _write_statistics(lake, spark, [(None, state, _utc_day(_dt.datetime.now(_dt.timezone.utc)), rows, pull_id, table)])


def _write_checkpoint(lake: Lake, spark, pull_id, dagid, run_date, table, mark) -> None:
    row = literal_rows(spark, [(dagid, run_date, mark, pull_id, table)], CHECKPOINT_SCHEMA)
    control_append(row, lake.checkpoints, ["pull_id", "tablename"])


# --------------------------------------------------------------------- pulls


@dataclass
class PullResult:
    table: str
    landed: int
    mark: _dt.datetime | None
    checkpoint: _dt.datetime | None


def pull_batch(source: DataFrame, checkpoint: _dt.datetime | None, mark: _dt.datetime | None) -> DataFrame | None:
    """Rows a pull lands, or None when there is nothing to pull.

    * Initial (no checkpoint): rows with ``create_ts <= mark``; NULL stamps are not landed.
    * Incremental: rows with ``checkpoint < update_ts <= mark``; None when the
      mark is not above the checkpoint.  Late rows stamped at or before the
      checkpoint, and deletes, are not seen (a full load recovers them).

    The bounds are typed timestamps, so the filter reaches the scan.
    """
    if mark is None or (checkpoint is not None and mark <= checkpoint):
        return None
    if checkpoint is None:
        batch = source.filter(F.col("create_ts") <= F.lit(mark))
    else:
        batch = source.filter((F.col("update_ts") > F.lit(checkpoint)) & (F.col("update_ts") <= F.lit(mark)))
    return sort_by_change_time(batch)


def pull_table(
    spark: SparkSession,
    source: DataFrame,
    table: str,
    lake: Lake,
    pull_id: str,
    *,
    checkpoint: _dt.datetime | None,
    mark: _dt.datetime | None,
    label: str,
    state: str = "HP",
    run_date: str,
    dagid: str = DEFAULT_DAGID,
) -> PullResult:
    """Pull one table: the initial rule without a checkpoint, the incremental rule with one.

    * Initial: land rows with ``create_ts <= mark`` (NULL stamps are not landed).
    * Incremental: land rows with ``checkpoint < update_ts <= mark``; nothing
      at all when the mark is not above the checkpoint.

    Then write the statistics row (when rows landed) and, last, the checkpoint.
    """
    batch = pull_batch(source, checkpoint, mark)
    if batch is None:
        return PullResult(table, 0, mark, checkpoint)
    landed = land_batch(batch, lake.raw(table), pull_id)
    if landed > 0:
        _write_statistics(lake, spark, [(label, state, run_date, landed, pull_id, table)])
    _write_checkpoint(lake, spark, pull_id, dagid, run_date, table, mark)
    return PullResult(table, landed, mark, mark)


def pull_label(facilities: DataFrame) -> str | None:
    """The session's ``pullid`` label: UTC day of the newest facility change."""
    return facilities.agg(timestamp_day(F.max("update_ts")).alias("d")).first()["d"]


def pull_session(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    lake: Lake,
    *,
    pull_id: str | None = None,
    state: str = "HP",
    clock: _dt.datetime | None = None,
    tables: Iterable[str] = SOURCE_ORDER,
    dagid: str = DEFAULT_DAGID,
) -> str:
    """Run one pull session over ``tables``; returns its pull id.

    Replaces the facility snapshot, labels the session with the day of the
    newest facility change (if facilities are given), then pulls each table.
    Give the pull id of a stopped session to finish it: tables that already
    have a checkpoint under this id are complete and left alone, the others are
    pulled again from their last checkpoint, so that no row is lost or lands
    twice even if the sources have moved on.
    """
    clock = clock or _dt.datetime.now(_dt.timezone.utc)
    pull_id = pull_id or new_run_id(clock)
    run_date = _utc_day(clock)
    label = None
    if facilities := sources.get("facility_details"):
        lake_overwrite(facilities, lake.facility_snapshot)
        label = pull_label(facilities)
    done = _tables_done(spark, lake, pull_id)
    tables = [t for t in tables if t in sources and t not in done]
    checkpoints = latest_checkpoints(spark, lake)
    marks = current_marks({t: sources[t] for t in tables})
    # Tables are independent; each table's own steps stay in commit order.
    in_parallel(
        [
            lambda t=t: pull_table(
                spark, sources[t], t, lake, pull_id,
                checkpoint=checkpoints.get(t), mark=marks[t], label=label,
                state=state, run_date=run_date, dagid=dagid,
            )
            for t in tables
        ]
    )
    return pull_id


def _tables_done(spark: SparkSession, lake: Lake, pull_id: str) -> set[str]:
    log = checkpoint_log(spark, lake)
    return set() if log is None else {r["tablename"] for r in log.filter(F.col("pull_id") == pull_id).select("tablename").distinct().collect()}


def land_changes(spark: SparkSession, sources: Mapping[str, DataFrame], lake: Lake, pull_id: str) -> None:
    """Land the rows of each source that changed after all those landed before; all rows the first time.

    A table's checkpoint is the greatest change time it has landed, so rows that arrive while the
    pull runs are left to the next one.  Rows without a change time land with the first pull only.
    Run again with the same ``pull_id`` to finish a stopped pull: tables with a checkpoint under it
    are left alone, the others land anew.
    """
    done, since = _tables_done(spark, lake, pull_id), latest_checkpoints(spark, lake)
    run_date = _utc_day(_dt.datetime.now(_dt.timezone.utc))

    def land(table: str) -> None:
        before = since.get(table)
        rows = sources[table] if before is None else sources[table].where(F.col("update_ts") > F.lit(before))
        landed = land_batch(rows, lake.raw(table), pull_id)
        mark = _as_utc(high_water_mark(read_landed(spark, lake, table, pull_id))) if landed else None
        if landed:
            record_landing(spark, lake, pull_id, table, landed, "changes")
        _write_checkpoint(lake, spark, pull_id, DEFAULT_DAGID, run_date, table, mark or before)

    in_parallel([lambda t=t: land(t) for t in sources if t not in done])


def pull_statistics(spark: SparkSession, lake: Lake, pull_id: str) -> DataFrame:
    """Statistics rows of one pull: ``pullid, state, date, tablename, pulledrecords``."""
    stats = _read_or_none(spark, lake.statistics, STATISTICS_SCHEMA)
    if stats is None:
        return spark.createDataFrame([], "pullid string, state string, date string, tablename string, pulledrecords long")
    return stats.filter(F.col("pull_id") == pull_id).select(
        "pullid", "state", "date", "tablename", "pulledrecords"
    )


def read_landed(spark: SparkSession, lake: Lake, table: str, pull_id: str) -> DataFrame:
    """Rows one pull landed for ``table``, columns as in the source."""
    return spark.read.parquet(f"{lake.raw(table)}/pull_id={pull_id}")


def landed_rows(spark: SparkSession, lake: Lake, table: str, since: str | None = None, schema: StructType | None = None) -> DataFrame:
    """All rows that finished pulls landed for ``table``, from the pull ``since`` on; columns as in the source.

    A pull that stopped before its statistics were written may hold part of its rows, so it is skipped.
    With a ``schema``, a table that was never landed is empty; without one it is an error.
    """
    landed = spark.read.parquet(lake.raw(table)) if schema is None else _read_or_none(spark, lake.raw(table))
    if landed is None:
        return spark.createDataFrame([], schema)
    stats = _read_or_none(spark, lake.statistics, STATISTICS_SCHEMA)
    finished = [] if stats is None else [r["pull_id"] for r in stats.where(F.col("tablename") == table).select("pull_id").distinct().collect()]
    pulls = [p for p in finished if since is None or p >= since]
    return landed.where(F.col("pull_id").cast("string").isin(pulls)).drop("pull_id")


def landed_current_state(
    spark: SparkSession, lake: Lake, table: str, key: str | Sequence[str] | None = None, since: str | None = None
) -> DataFrame:
    """Current state of a landed table across its finished pulls, for building from the lake.

    With ``key``, the newest version of each key over every pull with id at
    or after ``since`` (for example the last full load's id): a row changed in
    a later pull replaces its earlier version, and rows that never changed
    stay as first landed.  Without a key the table is append-only and every
    landed row is returned.
    """
    landed = landed_rows(spark, lake, table, since)
    if key is None:
        return landed
    from vaxlake.operators.newest import newest_per_key

    return newest_per_key(landed, key if isinstance(key, str) else list(key))


def session_state(spark: SparkSession, lake: Lake, pull_id: str, tables: Iterable[str] = SOURCE_ORDER) -> DataFrame:
    """Per table after a session: latest checkpoint, rows stored and statistics rows for ``pull_id``."""
    tables = list(tables)
    names = literal_rows(spark, [(t,) for t in tables], "tablename string")
    log = checkpoint_log(spark, lake)
    ck = (
        log.groupBy("tablename").agg(F.max("ts").alias("checkpoint"))
        if log is not None
        else spark.createDataFrame([], "tablename string, checkpoint timestamp")
    )
    landed_parts = []
    for t in tables:
        df = _read_or_none(spark, f"{lake.raw(t)}/pull_id={pull_id}")
        if df is not None:
            landed_parts.append(df.agg(F.count(F.lit(1)).alias("landed_rows")).select(F.lit(t).alias("tablename"), "landed_rows"))
    landed = landed_parts[0] if landed_parts else spark.createDataFrame([], "tablename string, landed_rows long")
    for p in landed_parts[1:]:
        landed = landed.unionByName(p)
    stats = _read_or_none(spark, lake.statistics, STATISTICS_SCHEMA)
    stat_rows = (
        stats.filter(F.col("pull_id") == pull_id).groupBy("tablename").agg(F.count(F.lit(1)).alias("stats_rows"))
        if stats is not None
        else spark.createDataFrame([], "tablename string, stats_rows long")
    )
    return (
        names.join(ck, "tablename", "left")
        .join(landed, "tablename", "left")
        .join(stat_rows, "tablename", "left")
        .select(
            "tablename",
            "checkpoint",
            F.coalesce("landed_rows", F.lit(0)).cast("long").alias("landed_rows"),
            F.coalesce("stats_rows", F.lit(0)).cast("long").alias("stats_rows"),
        )
    )


__all__ = [
    "Lake",
    "full_load",
    "landed_counts",
    "land_mother_base",
    "seed_checkpoints",
    "latest_checkpoints",
    "current_marks",
    "pull_batch",
    "pull_table",
    "pull_session",
    "pull_statistics",
    "read_landed",
    "land_changes",
    "landed_rows",
    "landed_current_state",
    "session_state",
    "overwrite_partitions",
]


# ------------------------------------------------------------ reference SQL

FULL_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{SOURCES[t].landing_name}' AS landed_table, count(*) AS landed_rows FROM {t}"
    for t in SOURCE_ORDER
)

INITIAL_PULL_SQL = """
SELECT * FROM child_vaccination
WHERE create_ts <= (SELECT max(update_ts) FROM child_vaccination)
"""

_CHECKPOINT = (
    "(SELECT max(CAST(ts AS TIMESTAMP) AT TIME ZONE 'UTC') FROM dag_inf WHERE tablename = '{t}')"
)

INCREMENTAL_PULL_SQL = f"""
SELECT * FROM child_vaccination
WHERE update_ts > {_CHECKPOINT.format(t='child_vaccination')}
  AND update_ts <= (SELECT max(update_ts) FROM child_vaccination)
"""


def _session_count_sql(t: str) -> str:
    ck = _CHECKPOINT.format(t=t)
    mark = f"(SELECT max(update_ts) FROM {t})"
    return (
        f"SELECT '{t}' AS tablename, count(*) AS n FROM {t} WHERE CASE WHEN {ck} IS NULL "
        f"THEN create_ts <= {mark} ELSE update_ts > {ck} AND update_ts <= {mark} END"
    )


PULL_SESSION_SQL = f"""
WITH c AS ({' UNION ALL '.join(_session_count_sql(t) for t in SOURCE_ORDER)})
SELECT (SELECT strftime(max(update_ts) AT TIME ZONE 'UTC', '%Y-%m-%d') FROM facility_details) AS pullid,
       'HP' AS state, strftime(now() AT TIME ZONE 'UTC', '%Y-%m-%d') AS date,
       tablename, n AS pulledrecords
FROM c WHERE n > 0
"""
