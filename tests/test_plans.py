"""Physical plan checks: native expressions only, pruned scans, pushed filters."""

import re

import pytest

from vaxlake import jobs

LAZY = [
    "mother_master_distinct", "immunization_with_date_key", "doses_by_facility_month",
    "cumulative_doses_by_facility", "asha_caseload", "late_entry_report", "duplicate_dose_entries",
    "children_without_doses", "orphan_doses", "couples_without_pregnancy", "expired_batch_use",
    "possible_duplicate_children", "children_per_mother", "worker_posting_history",
    "birth_registration_delay", "low_birth_weight_rate", "sex_ratio_at_birth", "age_at_dose_percentiles",
    "monthly_registrations", "penta_dropout", "vaccine_batch_expiry", "facility_rank_in_district",
    "facility_rollup", "high_water_mark", "latest_checkpoint", "latest_run", "recent_changes",
    "source_validation", "data_quality_scorecard", "approx_children_per_facility",
    "approx_birth_weight_quantiles", "approx_top_facilities", "dose_timeliness",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_no_python_and_no_cartesian(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not re.search(r"Python|ArrowEval|BatchEval|InPandas", plan), name
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.asha_caseload(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"immunization_id", "rch_id_child", "asha_id", "date_of_vaccination"}


def test_recent_changes_filter_is_pushed(spark, sf001):
    plan = _plan(jobs.recent_changes(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(update_ts", plan)


@pytest.mark.parametrize(
    "name",
    ["doses_by_facility_month", "cumulative_doses_by_facility", "approx_children_per_facility",
     "approx_top_facilities", "late_entry_report", "asha_caseload"],
)
def test_facility_aggregates_combine_before_shuffling(spark, sf001, name):
    """A hot facility costs one row per task: every shuffle on the facility follows a partial aggregate."""
    plan = _plan(getattr(jobs, name)(spark, sf001))
    lines = plan.splitlines()
    checked = 0
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning(facility_id" in line or "Exchange hashpartitioning(asha_id" in line:
            below = "\n".join(lines[i + 1:i + 4])
            assert re.search(r"(HashAggregate|SortAggregate|ObjectHashAggregate)\(keys=", below), (name, line)
            checked += 1
    assert checked >= 1, name


def test_work_root_refuses_local_temp_on_a_cluster(monkeypatch):
    from vaxlake.sources import lake

    class FakeConf:
        def get(self, key, default=None):
            return default

    class FakeContext:
        master = "yarn"

        def getConf(self):
            return FakeConf()

        def getCheckpointDir(self):
            return None

    class FakeSession:
        sparkContext = FakeContext()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        lake.work_root(FakeSession())
