"""Jobs about children and doses against SQL, and what their results promise beyond it."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same
from vaxlake import jobs
from vaxlake.plans import children, linkage, postings
from vaxlake.streaming import reminders


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job, sql", [
    ("child_health_cards", children.CHILD_HEALTH_CARDS_SQL), ("vaccination_due_list", children.VACCINATION_DUE_LIST_SQL),
    ("deidentified_extract", children.DEIDENTIFIED_EXTRACT_SQL), ("dose_posting_in_force", postings.DOSE_POSTING_IN_FORCE_SQL),
    ("stream_missed_dose_reminders", reminders.MISSED_DOSE_REMINDERS_SQL),
])
def test_job_matches_sql(spark, request, folder, job, sql):
    folder = request.getfixturevalue(folder)
    assert_same(getattr(jobs, job)(spark, folder), folder, sql)


def test_one_card_is_found_in_one_folder(spark, sf01, tmp_path):
    cards = jobs.child_health_cards(spark, sf01)
    children.write_cards(cards, f"{tmp_path}/cards")
    wanted = cards.where(F.size("doses") > 3).first()
    found = children.read_card(spark, f"{tmp_path}/cards", wanted.rch_id_child)
    assert found.collect() == [wanted]
    read = {f.rsplit("/", 2)[1] for f in found.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]}
    assert len(read) == 1 and "PartitionFilters: [isnotnull(card_group" in found._jdf.queryExecution().executedPlan().toString()


def test_extract_has_no_small_group(spark, sf01):
    for k in (1, 5, 40):
        sizes = jobs.deidentified_extract(spark, sf01, k).groupBy("birth_year", "district", "sex").count().collect()
        assert sizes and min(r["count"] for r in sizes) >= k


def test_large_groups_are_written_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(children, "PIECE", 7)
    births = spark.range(50).selectExpr("id as rch_id_child", "date'2019-05-05' as dob", "'1' as facility_id", "'M' as sex_of_infant")
    doses, places = spark.createDataFrame([(1, 2)], "rch_id_child long, vaccine_id long"), spark.createDataFrame([("1", "d")], "facility_id string, district string")
    rows = children.deidentified_extract(births, doses, places).groupBy("vaccines").count().collect()
    assert {r.vaccines: r["count"] for r in rows} == {0: 49, 1: 1}


def test_weights_are_learnt_and_links_are_one_to_one(spark):
    # made-up children; the list has swapped letters, a missing field or a day's error
    rng = random.Random(8)
    name = lambda: " ".join("".join(rng.choices(["ka", "ri", "sha", "na", "vi", "mo", "ta", "lu"], k=3)).title() for _ in "ab")
    rows = [(k, name(), name(), dt.date(2019, 1, 1) + dt.timedelta(days=rng.randrange(90)), rng.choice("MF"), 2 + rng.randrange(20) / 10, str(rng.randrange(6))) for k in range(800)]
    listed = [(-k, None if k % 4 == 0 else c, m[1] + m[0] + m[2:], d + dt.timedelta(days=k % 3 == 0), s, w, None if k % 4 == 1 else f) for k, c, m, d, s, w, f in rows[::2]]
    schema = ", ".join(f"{f} {t}" for f, t in zip(linkage.FIELDS, ("string", "string", "date", "string", "double", "string")))
    links = linkage.link_births(spark.createDataFrame(rows, f"rch_id_child long, {schema}"), spark.createDataFrame(listed, f"entry_id long, {schema}")).collect()
    assert len({r.rch_id_child for r in links}) == len({r.entry_id for r in links}) == len(links)
    assert sum(r.rch_id_child == -r.entry_id for r in links) > 0.97 * len(links) > 0.9 * 400
    empty = spark.createDataFrame([], f"entry_id long, {schema}")
    assert linkage.link_births(spark.createDataFrame(rows, f"rch_id_child long, {schema}"), empty).count() == 0
