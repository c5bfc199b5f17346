"""A lasting lake over several nights: changes land once, stopped runs can be finished, mothers stay current."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same, normalise
from vaxlake import jobs
from vaxlake.plans import ingest, mothers, publish, ranges, reconcile
from vaxlake.plans.ingest import Lake
from vaxlake.sources.lake import new_run_dir, new_run_id
from vaxlake.sources.registry import SOURCE_ORDER, read_source

MIDNIGHT = dt.datetime(2019, 6, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def sources(spark, sf001):
    return {t: read_source(spark, sf001, t) for t in SOURCE_ORDER}


def early(sources):
    return {t: s.where(F.col("update_ts").isNull() | (F.col("update_ts") < F.lit(MIDNIGHT))) for t, s in sources.items()}


def counts(df):
    return {r.table_name: r.rows for r in df.collect()}


def test_stopped_night_is_finished(spark, sources, monkeypatch):
    lake = Lake(new_run_dir(spark, "test-nights"))
    first = counts(publish.nightly_refresh(spark, early(sources), lake, "run-1"))
    pull, land = new_run_id(), ingest.land_batch

    def fail(df, path, pull_id):
        land(df, path, pull_id)
        if "child_vaccination" in path:
            raise RuntimeError("executor lost")
        return df.count()

    with monkeypatch.context() as patched:
        patched.setattr(ingest, "land_batch", fail)
        with pytest.raises(RuntimeError, match="executor lost"):
            publish.nightly_refresh(spark, sources, lake, "run-2", pull)
    # rows of the unfinished pull don't count yet
    old = early(sources)["child_vaccination"].distinct()
    assert ingest.landed_current_state(spark, lake, "child_vaccination", "immunization_id").count() == old.count()
    final = counts(publish.nightly_refresh(spark, sources, lake, "run-2", pull))
    assert final == counts(publish.nightly_refresh(spark, sources, lake, "run-2", pull)) == counts(publish.nightly_refresh(spark, sources, lake, "run-2"))
    assert final["nrp_child_immunization"] == sources["child_vaccination"].distinct().count() > first["nrp_child_immunization"]
    audit = publish.read_audit(spark, lake).groupBy("Data_Pull_ID", "Category").count().collect()
    assert {(r.Data_Pull_ID, r.Category): r["count"] for r in audit} == {
        (run, category): n for run in ("run-1", "run-2") for category, n in (("Data Accuracy Mobile", 3), ("Data Plausibility Check", 1), ("Incorrect Value Check", 4))
    }


def test_only_changed_rows_land_the_second_night(spark, sources):
    lake, pulls = Lake(new_run_dir(spark, "test-changes")), [new_run_id() for _ in range(3)]
    for pull, seen in zip(pulls, (early(sources), sources, sources)):
        ingest.land_changes(spark, seen, lake, pull)
    landed = [ingest.read_landed(spark, lake, "child_vaccination", p).count() for p in pulls]
    doses = sources["child_vaccination"]
    mark = early(sources)["child_vaccination"].agg(F.max("update_ts")).first()[0]
    assert landed == [early(sources)["child_vaccination"].count(), doses.where(F.col("update_ts") > F.lit(mark)).count(), 0]


def test_changed_record_replaces_its_older_version(spark):
    lake, schema = Lake(new_run_dir(spark, "test-versions")), "immunization_id long, remarks string, update_ts timestamp"
    day = lambda n: dt.datetime(2020, 1, n, tzinfo=dt.timezone.utc)
    for rows in ([(1, "a", day(1)), (2, "b", None)], [(1, "c", day(3)), (2, "b", None), (3, "d", day(3))]):
        ingest.land_changes(spark, {"child_vaccination": spark.createDataFrame(rows, schema)}, lake, new_run_id())
    state = ingest.landed_current_state(spark, lake, "child_vaccination", "immunization_id")
    assert {r.immunization_id: r.remarks for r in state.collect()} == {1: "c", 2: "b", 3: "d"}


def test_reconciliation(spark, odd):
    assert_same(jobs.pull_reconciliation(spark, odd), odd, reconcile.PULL_RECONCILIATION_SQL)
    lake, schema = Lake(new_run_dir(spark, "test-repair")), "immunization_id long, remarks string"
    table = lambda *rows: {"child_vaccination": spark.createDataFrame(list(rows), schema)}
    found = lambda s: tuple(reconcile.reconcile(spark, s, lake).first())[1:]
    assert found(table((1, None), (1, None), (2, "x"))) == (3, 0, 3, 0)  # nothing has landed yet
    assert found(table((1, None), (1, None), (1, None), (2, "X"))) == (4, 3, 2, 1)
    assert found(table((1, None), (1, None), (1, None), (2, "X"))) == (4, 5, 0, 1)
    assert ingest.latest_checkpoints(spark, lake) == {}


def test_mothers_after_several_nights_equal_a_rebuild(spark, sources):
    lake, nights = Lake(new_run_dir(spark, "test-mothers")), [{t: sources[t] for t in mothers.SOURCES}]
    # going back in time: first all rows, then a corrected name, then women and births removed
    nights.append(nights[0] | {"eligible_couple": sources["eligible_couple"].withColumn("women_name", F.when(F.col("rch_id_women") % 3 == 0, "new").otherwise(F.col("women_name")))})
    nights.append(nights[1] | {t: s.where(F.pmod(F.xxhash64("rch_id_women"), F.lit(4)) > 0) for t, s in nights[1].items() if t != "pregnant_women"})
    nights.append(nights[0])
    mothers.publish_mothers(spark, nights[0], lake)
    for old, new in zip(nights, nights[1:]):
        rebuilt = normalise(mothers.mother_master(*(new[t].distinct() for t in mothers.SOURCES)).collect())
        assert normalise(mothers.read_mothers(spark, lake).collect()) != rebuilt
        night = new_run_id()
        report = normalise(mothers.update_mothers(spark, old, new, lake, night).collect())
        assert report and normalise(mothers.read_mothers(spark, lake).collect()) == rebuilt
        assert normalise(mothers.update_mothers(spark, old, new, lake, night).collect()) == report
        assert mothers.update_mothers(spark, old, new, lake).count() == 0
        assert normalise(mothers.read_mothers(spark, lake).collect()) == rebuilt


@pytest.mark.parametrize("count", [1, 8])
def test_read_ranges_are_even_and_complete(spark, odd, count):
    rows = jobs.balanced_read_ranges(spark, odd, count).orderBy("tablename", "range_no").collect()
    for table in SOURCE_ORDER:
        source, parts = read_source(spark, odd, table), [r for r in rows if r.tablename == table]
        dated, most = source.where("update_ts is not null"), source.where("update_ts is not null").groupBy("update_ts").count().agg(F.max("count")).first()[0]
        timed = [r for r in parts if r.range_no]
        assert [r.range_no for r in timed] == list(range(1, len(timed) + 1)) and len(timed) <= count
        assert timed[0].lower is None and timed[-1].upper is None and all(a.upper == b.lower for a, b in zip(timed, timed[1:]))
        assert sum(r.rows for r in parts) == source.count()
        assert max(r.rows for r in timed) <= dated.count() * (1 / count + 0.02) + most
        bounds = ranges.range_bounds(source, count)
        assert [source.where(p).count() for p in ranges.range_predicates(bounds)] == [source.count() - dated.count(), *(r.rows for r in timed)]
