"""Cleansing rules: fixed vectors, every listed spelling, and properties."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vaxlake.functions import rules

# Phone numbers, names and dates below are made up for the test.
PHONES = [
    ("+919000000001", "9000000001", True),
    ("919000000001", "9000000001", True),
    ("09000000001", "9000000001", True),
    ("(91)9000000001", "9000000001", True),
    ("0919000000001", "9000000001", True),
    ("91-9000000001", "9000000001", True),
    ("91 9000000001", "9000000001", True),
    ("9100000001", "9100000001", False),
    ("91900000001", "91900000001", False),
    ("+91 9000000001", "+91 9000000001", False),
    ("+91-9000000001", "+91-9000000001", False),
    ("00919000000001", "00919000000001", False),
    ("91abcdefghij", "abcdefghij", True),
    ("91-900000001", "-900000001", True),
    ("12345", "12345", False),
    ("", "", False),
    (None, None, None),
]

NAMES = [  # (input, cleaned, flagged, alphabetic)
    ("Meera", "Meera", False, True),
    ("Meera Devi", "Meera Devi", False, False),
    ("Me@era#", "Meera", True, False),
    ("M. Devi-Rao", "M DeviRao", False, False),
    ("Meera!", "Meera!", True, False),
    ("-+.^:,@#$%&*", "", True, False),
    ("D'Souza_2 (a/b)", "D'Souza_2 (a/b)", False, False),
    ("मीरा*", "मीरा", True, False),
    ("Meera\n", "Meera\n", False, False),
    ("", "", False, True),
    (None, None, None, None),
]

SEX = [("MaLe", "M"), ("mal", "M"), ("FEMAl", "F"), ("f", "F"), ("M", "M"),
       ("FeMale", "FeMale"), (" male", " male"), (None, None)]

WEIGHTS = [(-2.5, 2.5, True), (0.0, 0.0, False), (3.25, 3.25, False), (2500.0, 2500.0, False), (None, None, None)]

DATES = [  # (date, display, key, weekday, holiday)
    (dt.date(2019, 7, 6), "06-Jul-2019", "06072019", "Sat", "no"),
    (dt.date(2019, 7, 7), "07-Jul-2019", "07072019", "Sun", "yes"),
    (dt.date(2019, 9, 2), "02-Sep-2019", "02092019", "Mon", "no"),
    (dt.date(2019, 12, 31), "31-Dec-2019", "31122019", "Tue", "no"),
    (dt.date(2020, 2, 29), "29-Feb-2020", "29022020", "Sat", "no"),
]


def one_col(spark, values, type_):
    return spark.createDataFrame([(v,) for v in values], f"c {type_}")


def test_phone_vectors(spark):
    df = one_col(spark, [p for p, _, _ in PHONES], "string")
    got = df.select(rules.strip_phone_prefix("c").alias("s"), rules.phone_prefix_hit("c").alias("h")).collect()
    assert [(r.s, r.h) for r in got] == [(s, h) for _, s, h in PHONES]


def test_name_vectors(spark):
    df = one_col(spark, [n for n, *_ in NAMES], "string")
    got = df.select(
        rules.clean_name("c").alias("n"), rules.has_flagged_chars("c").alias("f"), rules.is_alphabetic("c").alias("a")
    ).collect()
    assert [(r.n, r.f, r.a) for r in got] == [(n, f, a) for _, n, f, a in NAMES]


def test_sex_vectors_and_every_spelling(spark):
    values = [s for s, _ in SEX] + list(rules.MALE_SPELLINGS) + list(rules.FEMALE_SPELLINGS)
    want = [w for _, w in SEX] + ["M"] * 9 + ["F"] * 8
    got = one_col(spark, values, "string").select(rules.recode_sex("c").alias("s")).collect()
    assert [r.s for r in got] == want
    assert len(rules.MALE_SPELLINGS) == 9 and len(rules.FEMALE_SPELLINGS) == 8


def test_weight_vectors(spark):
    df = one_col(spark, [w for w, _, _ in WEIGHTS], "float")
    got = df.select(rules.repair_sign("c").alias("w"), (F.col("c") < 0).alias("neg")).collect()
    assert [(r.w, r.neg) for r in got] == [(w, n) for _, w, n in WEIGHTS]
    assert df.select(rules.repair_sign("c")).schema.fields[0].dataType.simpleString() == "float"


def test_date_vectors(spark):
    df = one_col(spark, [d for d, *_ in DATES] + [None], "date")
    got = df.select(
        rules.display_date("c").alias("a"), rules.date_key("c").alias("b"),
        rules.weekday_name("c").alias("w"), rules.holiday_flag("c").alias("h"),
    ).collect()
    assert [tuple(r) for r in got] == [d[1:] for d in DATES] + [(None, None, None, "no")]


def test_id_prefix_and_override(spark):
    ids = one_col(spark, ["7", "027", "", None], "string").select(rules.prefix_id("c").alias("p")).collect()
    assert [r.p for r in ids] == ["027", "02027", "02", None]
    df = spark.createDataFrame([("BCG", "1 year"), ("BCG", None), ("bcg", "1 year"), (None, "15 days")], "n string, d string")
    got = df.select(rules.override_where("d", F.col("n") == "BCG", "4 months").alias("d")).collect()
    assert [r.d for r in got] == ["4 months", "4 months", "1 year", "15 days"]


def test_utc_helpers_ignore_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.createDataFrame([("2019-11-02 20:00:00.0",)], "t string")
        row = df.select(rules.utc_text_to_timestamp("t").alias("ts")).select(
            rules.utc_date("ts").alias("d"), F.unix_micros("ts").alias("us")
        ).first()
        assert row.d == dt.date(2019, 11, 2)
        assert row.us == int(dt.datetime(2019, 11, 2, 20, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


phone_text = st.one_of(
    st.none(),
    st.builds(lambda p, d: p + d, st.sampled_from(list(rules.PHONE_PREFIXES) + ["", "+91-", "00"]),
              st.text(alphabet="0123456789ab -", min_size=0, max_size=14)),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(phone_text, min_size=1, max_size=20))
def test_phone_repair_properties(spark, values):
    df = one_col(spark, values, "string")
    rows = df.select(
        "c",
        rules.strip_phone_prefix("c").alias("once"),
        rules.strip_phone_prefix(rules.strip_phone_prefix("c")).alias("twice"),
        rules.phone_prefix_hit("c").alias("hit"),
    ).collect()
    for r in rows:
        # the flag is set exactly when the repair changes the value
        assert (r.hit is True) == (r.c is not None and r.once != r.c)
        if r.c is not None and len(r.c) <= 13:
            # stripping a prefix leaves ten characters, which never strip again
            assert r.twice == r.once or len(r.once) > 10


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=12)), min_size=1, max_size=20))
def test_name_and_sex_rules_are_idempotent(spark, values):
    df = one_col(spark, values, "string")
    rows = df.select(
        rules.clean_name("c").alias("a"), rules.clean_name(rules.clean_name("c")).alias("b"),
        rules.recode_sex("c").alias("s"), rules.recode_sex(rules.recode_sex("c")).alias("t"),
    ).collect()
    assert all(r.a == r.b and r.s == r.t for r in rows)


@pytest.mark.parametrize("value", [-3.5, 0.0, 2.25, 2500.0])
def test_weight_repair_is_idempotent(spark, value):
    df = one_col(spark, [value], "float")
    r = df.select(rules.repair_sign("c").alias("a"), rules.repair_sign(rules.repair_sign("c")).alias("b")).first()
    assert r.a == r.b


def test_timestamp_day_is_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(dt.datetime(2020, 3, 1, 2, 30, tzinfo=dt.timezone.utc),), (None,)], "t timestamp")
        assert [r.d for r in df.select(rules.timestamp_day("t").alias("d")).collect()] == ["2020-03-01", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
