"""Control reports, audits, ingestion and publishing against reference SQL."""

import pytest

from tests.helpers import assert_same, sql_rows, spark_rows
from vaxlake import jobs
from vaxlake.plans import audit, control, ingest, masters, publish

CASES = [
    ("high_water_mark", control.HIGH_WATER_MARK_SQL),
    ("latest_checkpoint", control.LATEST_CHECKPOINT_SQL),
    ("latest_run", control.LATEST_RUN_SQL),
    ("recent_changes", control.RECENT_CHANGES_SQL),
    ("source_validation", control.SOURCE_VALIDATION_SQL),
    ("data_quality_scorecard", control.DATA_QUALITY_SCORECARD_SQL),
    ("run_log_append", control.RUN_LOG_APPEND_SQL),
    ("repair_audit", audit.REPAIR_AUDIT_SQL),
    ("name_audit", audit.NAME_AUDIT_SQL),
    ("full_load", ingest.FULL_LOAD_SQL),
    ("initial_pull", ingest.INITIAL_PULL_SQL),
    ("incremental_pull", ingest.INCREMENTAL_PULL_SQL),
    ("pull_session", ingest.PULL_SESSION_SQL),
    ("publish_all", publish.PUBLISH_ALL_SQL),
    ("facility_dimension_append", masters.FACILITY_MASTER_SQL),
    ("date_dimension_append", masters.DATE_DIMENSION_SQL),
    ("current_state_merge", publish.CURRENT_STATE_MERGE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(jobs, name)(spark, odd), odd, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_at_sf001(spark, sf001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, sql)
