"""Reading and writing the lake: scans, sinks, landing by pull and versioned publishing.

Layout under a lake root::

    raw/<landing_name>/pull_id=<id>/...      landed batches, one partition per pull
    control/checkpoints/pull_id=<id>/tablename=<t>/   high-water marks (dag_inf)
    control/pull_statistics/pull_id=<id>/tablename=<t>/
    control/audit/Data_Pull_ID=<run>/Table_Name=<t>/Category=<c>/  repair and name audits
    control/run_log/                          job runs (dag_log)
    published/<table>/version=<v>/            one directory per publish
    published/_commits/table=<table>/         append-only commit markers
    raw/mother_master/pull_id=<id>/           the intermediate mother table

Control rows are written as one partition per key with dynamic partition
overwrite, so a retried step replaces its own row instead of adding another.
Published tables are switched by appending a commit marker after the data is
complete, so readers see the previous version until the new one is whole.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

DEFAULT_FORMAT = "parquet"


# ------------------------------------------------------------------ locations


def work_root(spark: SparkSession) -> str:
    """Shared folder for run outputs: the cluster's ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh temporary folder is made and
    registered as the checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
        if root:
            root = root.rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="vaxlake-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_id(clock: _dt.datetime | None = None) -> str:
    """Unique id whose text order is time order: ``r<UTC time><random>``."""
    now = clock or _dt.datetime.now(_dt.timezone.utc)
    return f"r{now.strftime('%Y%m%dT%H%M%S%f')}{uuid.uuid4().hex[:6]}"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder of its own for one run of a job, under :func:`work_root`."""
    return f"{work_root(spark)}/vaxlake/{label}-{new_run_id()}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has somewhere shared to write."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/vaxlake/checkpoints")


def in_parallel(tasks: Sequence[Callable[[], object]], max_workers: int = 8) -> list:
    """Run independent Spark actions from a thread pool; results in task order.

    Small independent writes do not fill a cluster on their own; submitting
    them together lets their tasks share the executors.  The first failure is
    re-raised after all tasks finish.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def literal_rows(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A DataFrame of a few rows given as Python values (control rows, markers).

    The rows become literals in the plan, so no data is shipped from Python;
    ``schema`` is ``"name type, ..."``.  Meant for a handful of rows only.
    """
    fields = [f.strip().split(None, 1) for f in schema.split(",")]
    if not rows:
        return spark.createDataFrame([], schema)
    structs = [
        F.struct(*[F.lit(v).cast(t).alias(n) for (n, t), v in zip(fields, row)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


# ---------------------------------------------------------------------- scans


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    *,
    query: str | None = None,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    predicates: Sequence[str] = (),
) -> DataFrame:
    """Read a relational table (or a pushed-down query) over JDBC.

    Give ``partition_column`` with bounds and ``num_partitions`` to read in
    parallel in even steps, or ``predicates`` to read a table by one query for each
    (see ``vaxlake.plans.ranges``); without them the whole table comes through one task.
    """
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=properties or {})
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    reader = reader.option("query", query) if query else reader.option("dbtable", table)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism))
        )
    return reader.load()


def lake_scan(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT, schema=None) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def control_scan(
    spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT, options: dict | None = None
) -> DataFrame:
    """Read a control log (checkpoints, statistics, runs) stored at ``path``."""
    return spark.read.format(fmt).options(**(options or {})).load(path)


# ---------------------------------------------------------------------- sinks


def lake_create(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Write a new table; fails when one already exists."""
    df.write.format(fmt).mode("errorifexists").save(path)


def lake_append(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Append rows, creating the table when absent."""
    df.write.format(fmt).mode("append").save(path)


def lake_overwrite(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT, partitions: Sequence[str] = ()) -> None:
    """Replace a snapshot, creating it when absent; one folder for each value of ``partitions``."""
    df.write.format(fmt).mode("overwrite").partitionBy(*partitions).save(path)


def write_nonempty(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> bool:
    """Replace the table at ``path`` unless ``df`` has no rows; returns whether it wrote."""
    if df.isEmpty():
        return False
    lake_overwrite(df, path, fmt)
    return True


def overwrite_partitions(
    df: DataFrame, path: str, partition_cols: list[str], fmt: str = DEFAULT_FORMAT
) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (
        df.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .save(path)
    )


def land_batch(df: DataFrame, path: str, pull_id: str, fmt: str = DEFAULT_FORMAT) -> int:
    """Land one pull's rows under ``pull_id=<id>``, replacing that pull's earlier attempt.

    An empty batch leaves an empty table with its schema.  Returns the number
    of rows written, observed during the write itself.
    """
    obs = Observation(f"land_{uuid.uuid4().hex[:8]}")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    lake_overwrite(counted, f"{path}/pull_id={pull_id}", fmt)
    return int(obs.get["rows"])


def read_pull(spark: SparkSession, path: str, pull_id: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Rows landed at ``path`` by one pull, without the partition column."""
    return spark.read.format(fmt).load(f"{path}/pull_id={pull_id}")


def control_append(df: DataFrame, path: str, keys: list[str], fmt: str = DEFAULT_FORMAT) -> None:
    """Add control rows keyed by ``keys``; writing the same keys again replaces them."""
    overwrite_partitions(df, path, keys, fmt)


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to a relational table over JDBC."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})


# ------------------------------------------------------------------ publishing
#
# A published table at ``<parent>/<name>`` keeps each version in
# ``<parent>/<name>/version=<v>``; the commit log of every table under
# ``<parent>`` is ``<parent>/_commits/table=<name>``, so several tables can be
# committed by one small write after all of their data is complete.


def _split(path: str) -> tuple[str, str]:
    parent, name = path.rstrip("/").rsplit("/", 1)
    return parent, name


def write_version(df: DataFrame, path: str, version: str, fmt: str = DEFAULT_FORMAT) -> int:
    """Write ``df`` as version ``version`` of the table at ``path`` (not yet current).

    Returns the number of rows written, observed during the write.
    """
    obs = Observation(f"publish_{uuid.uuid4().hex[:8]}")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    counted.write.format(fmt).mode("overwrite").save(f"{path}/version={version}")
    return int(obs.get["rows"])


def commit_versions(spark: SparkSession, entries: list[tuple[str, str, int]]) -> None:
    """Make versions current: ``[(table path, version, rows), ...]``, one write per parent folder."""
    by_parent: dict[str, list[tuple[str, str, int]]] = {}
    for path, version, rows in entries:
        parent, name = _split(path)
        by_parent.setdefault(parent, []).append((name, version, int(rows)))
    for parent, rows in by_parent.items():
        marker = literal_rows(spark, rows, "table string, version string, rows long")
        marker.coalesce(1).write.mode("append").partitionBy("table").json(f"{parent}/_commits")


def publish_table(
    df: DataFrame, path: str, version: str | None = None, fmt: str = DEFAULT_FORMAT
) -> int:
    """Publish ``df`` as the new current version of the table at ``path``.

    The data goes to its own version folder and becomes current only once it
    is complete and has at least one row; an empty result leaves the previous
    version current.  Returns the number of rows written.
    """
    version = version or new_run_id()
    rows = write_version(df, path, version, fmt)
    if rows > 0:
        commit_versions(df.sparkSession, [(path, version, rows)])
    return rows


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """All committed versions of a published table, oldest first; none if it was never published."""
    parent, name = _split(path)
    try:
        commits = spark.read.schema("version string, rows long").json(f"{parent}/_commits/table={name}")
        return sorted(r["version"] for r in commits.select("version").distinct().collect())
    except Exception as exc:  # the table was never published
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise


def current_version(spark: SparkSession, path: str) -> str | None:
    """The newest committed version of a published table, or None."""
    return max(committed_versions(spark, path), default=None)


def read_version(spark: SparkSession, path: str, version: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    return spark.read.format(fmt).load(f"{path}/version={version}")


def read_published(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed version of {path}")
    return read_version(spark, path, version, fmt)
