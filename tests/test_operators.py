"""Relational building blocks and marks on rows built here, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

from vaxlake.functions.rules import phone_prefix_hit, rewrite_non_null
from vaxlake.operators import marks
from vaxlake.operators import relational as R
from vaxlake.plans import masters

UTC = dt.timezone.utc


def ts(day):
    return None if day is None else dt.datetime(2020, 1, day, tzinfo=UTC)


def test_projection_constants_and_rewrites(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k long, v string")
    out = R.add_constants(R.project_rename(df, [("id", "k"), ("copy1", "v"), ("copy2", "v")]), {"c": "x"})
    assert out.columns == ["id", "copy1", "copy2", "c"]
    assert [tuple(r) for r in out.collect()] == [(1, "a", "a", "x"), (2, None, None, "x")]
    up = rewrite_non_null(df, ["v"], F.upper).collect()
    assert [r.v for r in up] == ["A", None]


def test_filters(spark):
    df = spark.createDataFrame(
        [(1, ts(1), -1.0, "Me@"), (2, ts(2), 0.0, "ok"), (3, ts(3), 2.0, "a!b"), (4, None, None, None)],
        "k long, t timestamp, w double, n string",
    )
    keys = lambda d: sorted(r.k for r in d.collect())
    assert keys(R.filter_equals(df, "k", 2)) == [2]
    assert keys(R.filter_cutoff(df, "t", ts(2))) == [1, 2]
    assert keys(R.filter_change_range(df, "t", ts(1), ts(3))) == [2, 3]
    assert keys(R.filter_negative(df, "w")) == [1]
    assert keys(R.filter_special_chars(df, "n")) == [1, 3]
    assert keys(marks.recent_changes(df, dt.date(2020, 1, 3), 1, "t")) == [3]


def test_sql_over_tables(spark):
    a = spark.createDataFrame([(1,), (2,)], "k long")
    got = R.sql_over_tables(spark, {"ops_t": a}, "SELECT sum(k) AS s FROM ops_t").first().s
    assert got == 3


def test_aggregates(spark):
    df = spark.createDataFrame([("+919000000001", "0900000001x"), ("91-9000000001", None), (None, None)], "a string, b string")
    assert R.row_count(df) == 3
    assert R.count_where(df, phone_prefix_hit("a")) == 2
    cells = df.agg(R.count_across_columns(df, ["a", "b"], phone_prefix_hit).alias("n")).first().n
    assert cells == 3
    twice = df.agg(R.count_across_columns(df, ["a", "a"], phone_prefix_hit).alias("n")).first().n
    assert twice == 4
    assert R.distinct_rows(df, ["b"]).count() == 2


def test_marks(spark):
    df = spark.createDataFrame([(1, ts(3)), (2, None), (3, ts(5))], "k long, update_ts timestamp")
    assert marks.high_water_mark(df) == dt.datetime(2020, 1, 5)
    assert marks.high_water_mark(df.filter("k = 2")) is None
    log = spark.createDataFrame(
        [(1, "a", "2020-01-02_10-00"), (2, "b", "2020-01-03_09-00"), (3, "c", "2020-01-03_09-00")],
        "id long, dag_id string, run_time string",
    )
    assert tuple(marks.latest_run(log).first()) == (3, "c", "2020-01-03_09-00")
    assert marks.latest_run_id(log.filter("id < 0")) is None
    ck = spark.createDataFrame(
        [("d", "2020-01-01", "t1", "2020-01-02 10:00:00.0"), ("d", "2020-01-03", "t1", "2020-01-01 10:00:00.0"),
         ("d", "2020-01-03", "t1", "2020-01-01 10:00:00.0"), ("d", "2020-01-02", "T1", "2020-02-01 00:00:00.0")],
        "dagid string, dagrundate string, tablename string, ts string",
    )
    rows = {r.tablename: r for r in marks.latest_checkpoint(marks.checkpoints_from_text(ck)).collect()}
    assert set(rows) == {"t1", "T1"}
    assert rows["t1"].checkpoint == dt.datetime(2020, 1, 2, 10) and rows["t1"].checkpoints == 3
    assert rows["t1"].last_run_date == "2020-01-03"


def test_sort_by_change_time(spark):
    df = spark.createDataFrame([(1, ts(3)), (2, ts(1)), (3, None), (4, ts(2))], "k long, update_ts timestamp")
    assert [r.k for r in marks.sort_by_change_time(df.coalesce(1)).collect()] == [3, 2, 4, 1]
    assert [r.k for r in marks.sort_by_change_time(df, global_order=True).collect()] == [3, 2, 4, 1]


COUPLE = (
    "rch_id_women long, women_name string, age_at_regn int, husband_name string, women_education string, "
    "women_occupation string, husband_education string, husband_occupation string, family_annual_income long, "
    "no_of_children int, women_mobile string, husband_mobile string, religion string, caste string, aadhar_number string"
)


def _couple(i, wm, hm):
    # names and phone numbers are made up for the test
    return (i, f"W{i}", 25, f"H{i}", "e", "o", "he", "ho", 1000, 1, wm, hm, "r", "c", None)


def test_mothers_scenario(spark):
    couples = spark.createDataFrame(
        [_couple(1, "+919000000001", "9000000011"), _couple(2, "9000000002", "09000000012"),
         _couple(3, "919000000003", None), _couple(4, None, None), _couple(5, None, None)],
        COUPLE,
    )
    pregnancies = spark.createDataFrame(
        [(1, dt.date(1990, 1, 1)), (2, dt.date(1991, 1, 1)), (3, dt.date(1992, 1, 1)),
         (5, dt.date(1993, 1, 1)), (5, dt.date(1993, 1, 2)), (None, dt.date(1994, 1, 1))],
        "rch_id_women long, dob date",
    )
    deliveries = spark.createDataFrame([(1,), (1,), (2,), (4,), (5,), (5,), (None,)], "rch_id_women long")
    base = masters.mother_base(couples, pregnancies)
    assert base.count() == 5
    assert masters.mother_master(couples, pregnancies, deliveries).count() == 7
    assert masters.mother_master(couples, pregnancies, deliveries, fan_out=False).count() == 4
    joined = masters.mother_joined(couples, pregnancies, deliveries)
    assert joined.agg(masters.mother_mobile_hits(joined).alias("n")).first().n == 3
    m1 = masters.mother_master(couples, pregnancies, deliveries).filter("rch_mother_id = 1").first()
    assert (m1.mother_mobile, m1.husband_mobile, m1.mother_dob) == ("9000000001", "9000000011", "01-Jan-1990")


def test_literal_rows(spark):
    from vaxlake.sources.lake import literal_rows

    rows = [(1, "a", ts(2)), (2, None, None)]
    df = literal_rows(spark, rows, "k long, v string, t timestamp")
    assert [f.simpleString() for f in df.schema.fields] == ["k:bigint", "v:string", "t:timestamp"]
    assert [tuple(r) for r in df.collect()] == [(1, "a", dt.datetime(2020, 1, 2)), (2, None, None)]
    assert literal_rows(spark, [], "k long").count() == 0


def test_in_parallel_keeps_order_and_raises():
    import pytest

    from vaxlake.sources.lake import in_parallel

    assert in_parallel([lambda i=i: i * i for i in range(5)]) == [0, 1, 4, 9, 16]

    def boom():
        raise ValueError("failed task")

    with pytest.raises(ValueError, match="failed task"):
        in_parallel([lambda: 1, boom, lambda: 3])


def test_number_within_spreads_a_hot_key_and_matches_a_window(spark):
    import random

    from pyspark.sql import Window

    rnd = random.Random(5)
    rows = [(1, f"f{i:04d}", dt.date(2019, 1, 1) + dt.timedelta(days=rnd.randrange(400)) if i % 9 else None)
            for i in range(600)]  # one worker with most postings
    rows += [(k, f"f{k}", dt.date(2020, 1, k % 28 + 1)) for k in range(2, 60)]
    rows += [(k, f"g{k}", None) for k in range(2, 20)]
    df = spark.createDataFrame(rows, "w long, facility string, d date")
    order = [F.col("d").asc_nulls_last(), F.col("facility").asc()]
    got = R.number_within(df, "w", order, "d", partitions=7)
    win = Window.partitionBy("w").orderBy(*order)
    want = df.select("*", F.row_number().over(win).alias("_no"), F.lead("d").over(win).alias("_next"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_basic_sinks_and_scans(spark):
    import pytest

    from vaxlake.sources import lake as L

    root = L.new_run_dir(spark, "test-sinks")
    df = spark.createDataFrame([(1,), (2,)], "k long")
    L.lake_create(df, f"{root}/t")
    with pytest.raises(Exception, match="already exists|PATH_ALREADY_EXISTS"):
        L.lake_create(df, f"{root}/t")
    L.lake_append(df, f"{root}/t")
    assert L.lake_scan(spark, f"{root}/t").count() == 4
    L.lake_overwrite(df.limit(1), f"{root}/t")
    assert L.lake_scan(spark, f"{root}/t").count() == 1
    assert L.write_nonempty(df.filter("k > 5"), f"{root}/t") is False
    assert L.lake_scan(spark, f"{root}/t").count() == 1
    assert L.write_nonempty(df, f"{root}/t") is True
    assert L.lake_scan(spark, f"{root}/t").count() == 2
    L.control_append(df.withColumn("p", F.lit("a")), f"{root}/c", ["p"])
    L.control_append(df.withColumn("p", F.lit("a")), f"{root}/c", ["p"])
    L.control_append(df.withColumn("p", F.lit("b")), f"{root}/c", ["p"])
    assert L.control_scan(spark, f"{root}/c").count() == 4
    assert L.land_batch(df, f"{root}/raw", "p1") == 2
    assert L.read_pull(spark, f"{root}/raw", "p1").columns == ["k"]
