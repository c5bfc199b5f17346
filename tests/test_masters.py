"""Published tables against their reference SQL, on regular and odd-row data."""

import pytest

from tests.helpers import assert_same
from vaxlake import jobs
from vaxlake.plans import masters
from vaxlake.plans.ingest import Lake
from vaxlake.plans.publish import read_audit
from vaxlake.sources.registry import read_source

CASES = [
    ("mother_base", jobs.mother_base, masters.MOTHER_BASE_SQL),
    ("mother_master", jobs.mother_master, masters.MOTHER_MASTER_SQL),
    ("mother_master_distinct", jobs.mother_master_distinct, masters.MOTHER_MASTER_DISTINCT_SQL),
    ("child_master", jobs.child_master, masters.CHILD_MASTER_SQL),
    ("anm_master", jobs.anm_master, masters.ANM_MASTER_SQL),
    ("asha_master", jobs.asha_master, masters.ASHA_MASTER_SQL),
    ("anm_facility_mapping", jobs.anm_facility_mapping, masters.ANM_FACILITY_MAPPING_SQL),
    ("asha_facility_mapping", jobs.asha_facility_mapping, masters.ASHA_FACILITY_MAPPING_SQL),
    ("facility_master", jobs.facility_master, masters.FACILITY_MASTER_SQL),
    ("vaccine_stock", jobs.vaccine_stock, masters.VACCINE_STOCK_SQL),
    ("vaccine_master", jobs.vaccine_master, masters.VACCINE_MASTER_SQL),
    ("child_immunization", jobs.child_immunization, masters.CHILD_IMMUNIZATION_SQL),
    ("date_dimension", jobs.date_dimension, masters.DATE_DIMENSION_SQL),
    ("immunization_with_date_key", jobs.immunization_with_date_key, masters.IMMUNIZATION_WITH_DATE_KEY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), odd, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_at_sf001(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_child_master_shape(spark, sf001):
    df = jobs.child_master(spark, sf001)
    assert [f.simpleString() for f in df.schema.fields] == [
        "rch_child_id:bigint", "child_name:string", "rch_mother_id:bigint",
        "enrollment_date:string", "child_sex:string", "child_dob:string",
        "birth_weight:float", "delivery_facility_id:string", "resident_facility_id:string",
    ]


def test_row_wise_builders_do_not_shuffle(spark, sf001):
    for build, source in ((masters.child_master, "delivery_outcome"), (masters.anm_master, "anm_details"),
                          (masters.facility_master, "facility_details"), (masters.vaccine_master, "vaccine_details"),
                          (masters.child_immunization, "child_vaccination"),
                          (masters.immunization_with_date_key, "child_vaccination")):
        plan = build(read_source(spark, sf001, source))._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan, build.__name__
        assert "Python" not in plan, build.__name__


def test_an_empty_result_leaves_the_published_table(spark, sf001, tmp_path):
    lake, empty = Lake(str(tmp_path / "lake")), str(tmp_path / "empty")
    for name in ("delivery_outcome", "eligible_couple", "pregnant_women"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    rows = jobs.child_master(spark, sf001, lake, "first").count()
    negative = spark.read.parquet(f"{sf001}/delivery_outcome.parquet").where("birth_weight < 0").count()
    assert rows > 0
    assert jobs.child_master(spark, empty, lake, "second").count() == rows
    audit = {(r.Table_Name, r.Data_Pull_ID): r.Transformed_Records for r in read_audit(spark, lake).collect()}
    assert audit == {("IMMHP.child_master", "first"): negative, ("IMMHP.child_master", "second"): 0}
    assert jobs.child_master(spark, empty).count() == jobs.mother_master(spark, empty).count() == 0
