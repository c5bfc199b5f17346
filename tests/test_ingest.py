"""Successive pulls, retries, full loads and publishing on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from vaxlake.plans import ingest
from vaxlake.plans.ingest import Lake
from vaxlake.plans.publish import dimension_append
from vaxlake.sources.lake import new_run_dir, new_run_id, publish_table, read_published

SCHEMA = "immunization_id long, create_ts timestamp, update_ts timestamp"
SOURCES_LANDING = {
    "eligible_couple": "eligible_couple", "pregnant_women": "pregnant_women",
    "delivery_outcome": "child_details", "child_vaccination": "child_vaccination_details",
    "asha_details": "asha_details", "anm_details": "anm_details",
    "facility_details": "facility_details", "vaccine_details": "vaccine_details",
}
FAC_SCHEMA = "facility_id string, update_ts timestamp"


def day(d):
    return None if d is None else dt.datetime(2020, 1, d, tzinfo=dt.timezone.utc)


def table(spark, rows):
    return spark.createDataFrame([(k, day(c), day(u)) for k, c, u in rows], SCHEMA)


def run(spark, lake, rows, pull_id=None):
    facilities = spark.createDataFrame([("1", day(9))], FAC_SCHEMA)
    sources = {"facility_details": facilities, "child_vaccination": table(spark, rows)}
    pid = ingest.pull_session(spark, sources, lake, pull_id=pull_id, tables=["child_vaccination"],
                              clock=dt.datetime(2020, 2, 1, tzinfo=dt.timezone.utc))
    stats = ingest.pull_statistics(spark, lake, pid).collect()
    ck = ingest.latest_checkpoints(spark, lake).get("child_vaccination")
    try:
        landed = sorted(r["immunization_id"] for r in ingest.read_landed(spark, lake, "child_vaccination", pid).collect())
    except Exception:
        landed = []
    return pid, landed, ck, stats


def test_successive_pulls(spark):
    lake = Lake(new_run_dir(spark, "test-pulls"))
    # run 0: empty table
    _, landed, ck, stats = run(spark, lake, [])
    assert (landed, ck, stats) == ([], None, [])
    # run 1: a, b land; c has no create time
    t1 = [(1, 1, 1), (2, 1, 2), (3, None, 2)]
    _, landed, ck, stats = run(spark, lake, t1)
    assert landed == [1, 2] and ck == day(2)
    assert [(s["tablename"], s["pulledrecords"], s["pullid"], s["date"], s["state"]) for s in stats] == [
        ("child_vaccination", 2, "2020-01-09", "2020-02-01", "HP")
    ]
    # run 2: nothing changed
    _, landed, ck, stats = run(spark, lake, t1)
    assert (landed, ck, stats) == ([], day(2), [])
    # run 3: a changes, d is new, e is late, f has no change time
    t3 = [(1, 1, 4), (2, 1, 2), (3, None, 2), (4, 3, 3), (5, 2, 2), (6, 3, None)]
    _, landed, ck, stats = run(spark, lake, t3)
    assert landed == [1, 4] and ck == day(4) and stats[0]["pulledrecords"] == 2
    # run 4: a deleted, the mark falls back; the checkpoint must not
    t4 = [r for r in t3 if r[0] != 1]
    _, landed, ck, stats = run(spark, lake, t4)
    assert (landed, ck, stats) == ([], day(4), [])


def test_retried_pull_changes_nothing(spark):
    t1 = [(1, 1, 1), (2, 1, 2)]
    t3 = [(1, 1, 4), (2, 1, 2), (4, 3, 3), (4, 3, 3)]
    clean = Lake(new_run_dir(spark, "test-clean"))
    run(spark, clean, t1)
    _, want_landed, want_ck, want_stats = run(spark, clean, t3)

    lake = Lake(new_run_dir(spark, "test-retry"))
    run(spark, lake, t1)
    # stop after landing run 3's rows, before statistics and checkpoint
    pid = new_run_id()
    ck = ingest.latest_checkpoints(spark, lake)["child_vaccination"]
    batch = ingest.pull_batch(table(spark, t3), ck, day(4))
    from vaxlake.sources.lake import land_batch
    land_batch(batch, lake.raw("child_vaccination"), pid)
    _, landed, ck, stats = run(spark, lake, t3, pull_id=pid)
    assert landed == want_landed == [1, 4, 4]
    assert ck == want_ck
    assert [s["pulledrecords"] for s in stats] == [s["pulledrecords"] for s in want_stats] == [3]
    # and once more after it completed: still one statistics row, same rows
    _, landed, _, stats = run(spark, lake, t3, pull_id=pid)
    assert landed == [1, 4, 4] and len(stats) == 1


def test_full_load_rerun_replaces(spark):
    lake = Lake(new_run_dir(spark, "test-full"))
    rows = spark.createDataFrame([(1, None, None), (1, None, None)], SCHEMA)
    from vaxlake.sources.lake import land_batch
    land_batch(rows, lake.raw("child_vaccination"), "load1")
    land_batch(rows, lake.raw("child_vaccination"), "load1")
    assert ingest.read_landed(spark, lake, "child_vaccination", "load1").count() == 2
    land_batch(rows, lake.raw("child_vaccination"), "load2")
    assert spark.read.parquet(lake.raw("child_vaccination")).count() == 4


def test_publish_keeps_previous_version_when_empty(spark):
    path = new_run_dir(spark, "test-publish") + "/t"
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert publish_table(df, path) == 2
    assert publish_table(df.filter(F.col("x") > 5), path) == 0
    assert sorted(r.x for r in read_published(spark, path).collect()) == [1, 2]
    publish_table(df, path)
    assert read_published(spark, path).count() == 2


def test_dimension_append_adds_only_new_keys(spark):
    path = new_run_dir(spark, "test-dim") + "/d"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    later = spark.createDataFrame([(2, "changed"), (3, "c"), (3, "c")], "k int, v string")
    assert dimension_append(spark, first, path, "k") == 2
    assert dimension_append(spark, later, path, "k") == 1
    assert dimension_append(spark, later, path, "k") == 0
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_pull_filter_reaches_the_scan(spark, sf001):
    from vaxlake.sources.registry import read_source
    src = read_source(spark, sf001, "child_vaccination")
    batch = ingest.pull_batch(src, day(1), day(20))
    plan = batch._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "update_ts" in plan.split("PushedFilters")[1][:300]


def test_publish_one_master_with_its_audit(spark, odd):
    from vaxlake.plans.publish import publish_tables, read_audit
    from vaxlake.sources.registry import read_source

    lake = Lake(new_run_dir(spark, "test-publish-one"))
    sources = {"delivery_outcome": read_source(spark, odd, "delivery_outcome")}
    counts = publish_tables(spark, sources, lake, "2020-06-29_19-28", ["nrp_child_master"]).collect()
    n = sources["delivery_outcome"].count()
    assert [(r.table_name, r.rows) for r in counts] == [("nrp_child_master", n)]
    negative = sources["delivery_outcome"].filter("birth_weight < 0").count()
    audit = [tuple(r) for r in read_audit(spark, lake).collect()]
    assert audit == [("IMMHP.child_master", "Data Plausibility Check", negative, "2020-06-29_19-28")]
    # publishing again replaces the version and the audit row, never doubles them
    publish_tables(spark, sources, lake, "2020-06-29_19-28", ["nrp_child_master"])
    assert read_published(spark, lake.published("nrp_child_master")).count() == n
    assert read_audit(spark, lake).count() == 1


def test_full_load_twice_under_one_id(spark, odd):
    from vaxlake.sources.registry import SOURCE_ORDER, read_source

    lake = Lake(new_run_dir(spark, "test-full-load"))
    sources = {n: read_source(spark, odd, n) for n in SOURCE_ORDER}
    want = {SOURCES_LANDING[n]: sources[n].count() for n in SOURCE_ORDER}
    for _ in range(2):
        got = {r.landed_table: r.landed_rows for r in ingest.full_load(spark, sources, lake, "load-a").collect()}
        assert got == want
    got = {r.landed_table: r.landed_rows for r in ingest.full_load(spark, sources, lake, "load-b").collect()}
    assert got == want
    assert spark.read.parquet(lake.raw("child_vaccination")).count() == 2 * want["child_vaccination_details"]


def test_full_load_requires_columns(spark):
    import pytest

    from vaxlake.sources.registry import MissingColumnsError

    lake = Lake(new_run_dir(spark, "test-full-load-missing"))
    thin = spark.createDataFrame([(1,)], "immunization_id long")
    with pytest.raises(MissingColumnsError):
        ingest.full_load(spark, {"child_vaccination": thin}, lake, "load-x")


def test_consecutive_pulls_are_disjoint_and_cover_all_changes(spark):
    lake = Lake(new_run_dir(spark, "test-cover"))
    # rows appear on their change day; one repeated row and one unstamped row
    rows = [(k, k, k) for k in range(1, 21)] + [(7, 7, 7), (99, 3, None)]
    landed_all = []
    for upto in (5, 9, 9, 14, 20):
        snapshot = [r for r in rows if (r[2] or r[1]) <= upto]
        _, landed, ck, _ = run(spark, lake, snapshot)
        landed_all.append(landed)
        assert ck == day(upto)
    flat = [k for batch in landed_all for k in batch]
    # the first pull takes every row created by its mark (the unstamped one
    # too); later pulls take rows whose change time moved past the checkpoint
    want = [r[0] for r in rows if r[2] is not None or r[1] <= 5]
    assert sorted(flat) == sorted(want)
    assert landed_all[2] == []  # nothing changed between the second and third pull


def test_publish_keeps_previous_version_of_a_table_that_comes_out_empty(spark, odd):
    from vaxlake.plans.publish import publish_tables
    from vaxlake.sources.registry import read_source

    lake = Lake(new_run_dir(spark, "test-publish-empty"))
    full = {"facility_details": read_source(spark, odd, "facility_details"),
            "vaccine_details": read_source(spark, odd, "vaccine_details")}
    names = ["nrp_facility_master", "nrp_vaccine_master"]
    first = {r.table_name: r.rows for r in publish_tables(spark, full, lake, "run-1", names).collect()}
    emptied = dict(full, facility_details=full["facility_details"].filter("facility_id IS NULL"))
    second = {r.table_name: r.rows for r in publish_tables(spark, emptied, lake, "run-2", names).collect()}
    assert second == first
    assert read_published(spark, lake.published("nrp_facility_master")).count() == first["nrp_facility_master"]


def test_current_state_across_pulls(spark):
    schema = "immunization_id long, v string, create_ts timestamp, update_ts timestamp"
    lake = Lake(new_run_dir(spark, "test-current"))
    facilities = spark.createDataFrame([("1", day(9))], FAC_SCHEMA)

    def pull(rows):
        src = spark.createDataFrame([(k, v, day(c), day(u)) for k, v, c, u in rows], schema)
        return ingest.pull_session(spark, {"facility_details": facilities, "child_vaccination": src}, lake,
                                   tables=["child_vaccination"])

    first = pull([(1, "a", 1, 1), (2, "b", 1, 2)])
    pull([(1, "a2", 1, 5), (2, "b", 1, 2), (3, "c", 4, 4)])
    got = {r.immunization_id: r.v for r in ingest.landed_current_state(spark, lake, "child_vaccination", "immunization_id").collect()}
    assert got == {1: "a2", 2: "b", 3: "c"}
    every = ingest.landed_current_state(spark, lake, "child_vaccination")
    assert every.count() == 4 and "pull_id" not in every.columns
    since_second = ingest.landed_current_state(spark, lake, "child_vaccination", "immunization_id", since=first + "x")
    assert {r.immunization_id for r in since_second.collect()} == {1, 3}


def test_retry_after_the_source_moved_on_loses_no_row(spark):
    lake = Lake(new_run_dir(spark, "test-retry-moved"))
    first = [(1, 1, 1), (2, 2, 2), (3, 3, 3)]
    pid, landed, ck, stats = run(spark, lake, first)
    assert landed == [1, 2, 3] and ck == day(3)
    # row 4 arrives, then the finished pull is retried under its own id
    _, landed, ck, stats = run(spark, lake, [*first, (4, 4, 4)], pull_id=pid)
    assert landed == [1, 2, 3] and ck == day(3) and stats[0]["pulledrecords"] == 3
    _, landed, ck, _ = run(spark, lake, [*first, (4, 4, 4)])
    assert landed == [4] and ck == day(4)


def test_full_load_of_an_emptied_source_replaces_its_rows(spark):
    lake = Lake(new_run_dir(spark, "test-emptied"))
    full = spark.createDataFrame([(1,), (2,)], "id long")
    assert ingest.land_batch(full, lake.raw("child_vaccination"), "p1") == 2
    assert ingest.land_batch(full.limit(0), lake.raw("child_vaccination"), "p1") == 0
    assert ingest.read_landed(spark, lake, "child_vaccination", "p1").count() == 0
