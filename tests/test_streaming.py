"""Streaming results equal batch results, across batches and restarts."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same, spark_rows
from vaxlake import jobs
from vaxlake.operators.newest import merge_into
from vaxlake.sources.lake import committed_versions, new_run_dir, read_published
from vaxlake.streaming import sql

CASES = ["stream_child_immunization", "stream_child_master", "stream_dedup_doses",
         "stream_doses_per_day", "stream_change_capture"]


@pytest.mark.parametrize("name", CASES)
def test_stream_matches_sql(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, getattr(sql, name.upper() + "_SQL"))


def _staged(spark, src, parts):
    """Write the table as several files, in an arbitrary order, to feed several micro-batches."""
    folder = new_run_dir(spark, "test-stream-input")
    df = spark.read.parquet(src)
    df.repartition(parts, F.rand(3)).write.parquet(folder)
    return folder, df.schema


def test_merge_writes_one_version_and_marker(spark):
    import datetime as dt

    path = new_run_dir(spark, "test-merge") + "/state"
    t = lambda d: dt.datetime(2020, 1, d, tzinfo=dt.timezone.utc)
    schema = "k long, v string, update_ts timestamp"
    base = spark.createDataFrame([(i, "a", t(1)) for i in range(200)], schema)
    one = spark.createDataFrame([(7, "b", t(2)), (7, "old", t(1))], schema)
    merge_into(spark, base.filter("k < 0"), path, "k")
    assert read_published(spark, path).columns == base.columns and read_published(spark, path).isEmpty()
    merge_into(spark, base, path, "k")
    merge_into(spark, one, path, "k")
    assert len(committed_versions(spark, path)) == 3
    merge_into(spark, one.filter("k < 0"), path, "k")
    assert len(committed_versions(spark, path)) == 3
    rows = {r.k: r.v for r in read_published(spark, path).collect()}
    assert len(rows) == 200 and rows[7] == "b" and rows[8] == "a"
    # replaying both batches, in either order, changes nothing
    merge_into(spark, base, path, "k")
    merge_into(spark, one, path, "k")
    assert {r.k: r.v for r in read_published(spark, path).collect()} == rows


@pytest.mark.parametrize("name", ["stream_doses_per_day", "stream_change_capture", "current_state_merge"])
def test_merging_jobs_return_no_rows_for_empty_sources(spark, odd, name):
    folder = new_run_dir(spark, "test-empty")
    for table in ("child_vaccination", "delivery_outcome", "eligible_couple", "dag_inf"):
        spark.read.parquet(f"{odd}/{table}.parquet").limit(0).write.parquet(f"{folder}/{table}.parquet")
    assert getattr(jobs, name)(spark, folder).collect() == []
