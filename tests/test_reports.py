"""Reports against their reference SQL, on regular and odd-row data."""

import pytest

from tests.helpers import assert_same
from vaxlake import jobs
from vaxlake.plans import reports

NAMES = [
    "doses_by_facility_month", "cumulative_doses_by_facility", "asha_caseload",
    "late_entry_report", "duplicate_dose_entries", "children_without_doses", "orphan_doses",
    "couples_without_pregnancy", "expired_batch_use", "possible_duplicate_children",
    "children_per_mother", "worker_posting_history", "birth_registration_delay",
    "low_birth_weight_rate", "sex_ratio_at_birth", "age_at_dose_percentiles",
    "monthly_registrations", "immunization_coverage", "penta_dropout", "vaccine_batch_expiry",
    "facility_rank_in_district", "facility_rollup", "vaccine_stock_usage",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(jobs, name)(spark, odd), odd, getattr(reports, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_at_sf001(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, getattr(reports, name.upper() + "_SQL"))


def test_percentiles_against_brute_force(spark):
    rows = [("a", v) for v in [5, 1, 3, 3, 9, 7, 2, 8, 6, 4]] + [("b", 10)] + [("c", v) for v in [1, 1, 2]]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {
        r["g"]: (r["p50"], r["p90"])
        for r in reports.nearest_rank_percentiles(df, "g", "v", {"p50": (1, 2), "p90": (9, 10)}).collect()
    }
    import math

    def nearest(vals, p):
        s = sorted(vals)
        return s[math.ceil(p * len(s)) - 1]

    for g in "abc":
        vals = [v for k, v in rows if k == g]
        assert got[g] == (nearest(vals, 0.5), nearest(vals, 0.9))
