"""The immunization schedule read from the vaccine catalog, and reports that use it.

The catalog states when a vaccine is due as free text (``At birth``,
``6 weeks``, ``9-12 months``, ``5-6 years``) and how late it may be given
(``24 hours``, ``15 days``, ``1 yr``, ``365 days``, ``5 years``).  Both are
parsed into a calendar offset (unit and count); a range takes its lower end.
A vaccine id repeats once per batch with inconsistent text, so each id takes
its most frequent parsable value (ties to the smaller text), after the
published master's fixed maximum delay is applied.

Due and deadline dates use calendar arithmetic: weeks and days add days,
months and years add months.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxlake.plans.masters import vaccine_master
from vaxlake.plans.reports import bounded_rows

_DUE = r"^\s*(\d+)\s*(?:-\s*\d+\s*)?(day|week|month|year)s?\s*$"
_DELAY = r"^\s*(\d+)\s*(hour|day|week|month|year|yr)s?\s*$"


def _parsed(text: Column, pattern: str) -> tuple[Column, Column]:
    t = F.lower(F.trim(text))
    n = F.regexp_extract(t, pattern, 1)
    unit = F.regexp_extract(t, pattern, 2)
    ok = t.rlike(pattern)
    return F.when(ok, n.cast("int")), F.when(ok, unit)


def shift(date: Column, unit: Column, n: Column) -> Column:
    """``date`` moved forward by ``n`` units (hour, day, week, month, year)."""
    return (
        F.when(unit == "day", F.date_add(date, n))
        .when(unit == "week", F.date_add(date, n * 7))
        .when(unit == "month", F.add_months(date, n))
        .when(unit.isin("year", "yr"), F.add_months(date, n * 12))
        .when(unit == "hour", F.date_add(date, F.ceil(n / F.lit(24)).cast("int")))
    )


def approx_days(unit: Column, n: Column) -> Column:
    """Offset length in days, for ordering and comparing schedule entries."""
    return (
        F.when(unit == "day", n)
        .when(unit == "week", n * 7)
        .when(unit == "month", n * F.lit(30.4375))
        .when(unit.isin("year", "yr"), n * F.lit(365.25))
        .when(unit == "hour", n / F.lit(24.0))
    ).cast("double")


def vaccine_schedule(vaccines: DataFrame) -> DataFrame:
    """``vaccine_id, vaccine_name, due_n, due_unit, due_days, delay_n, delay_unit``; one row per id.

    Each vaccine id takes its most frequent name, due age and maximum delay
    (ties to the greater value); all three are voted in one grouping.
    """
    published = vaccine_master(vaccines)
    at_birth = F.lower(F.trim(F.col("when_to_use"))) == "at birth"
    due_n, due_unit = _parsed(F.col("when_to_use"), _DUE)
    delay_n, delay_unit = _parsed(F.col("max_delay"), _DELAY)
    none_int, none_text = F.lit(None).cast("int"), F.lit(None).cast("string")

    def vote(kind: str, n, unit, name) -> Column:
        return F.struct(F.lit(kind).alias("kind"), n.alias("n"), unit.alias("unit"), name.alias("name"))

    votes = published.select(
        "vaccine_id",
        F.explode(
            F.array(
                vote("name", none_int, none_text, F.trim("vaccine_name")),
                vote(
                    "due",
                    F.when(at_birth, F.lit(0)).otherwise(due_n),
                    F.when(at_birth, F.lit("day")).otherwise(due_unit),
                    none_text,
                ),
                vote("delay", delay_n, delay_unit, none_text),
            )
        ).alias("v"),
    ).select("vaccine_id", "v.*")
    counted = (
        votes.filter(F.col("name").isNotNull() | F.col("unit").isNotNull())
        .groupBy("vaccine_id", "kind", "n", "unit", "name")
        .agg(F.count(F.lit(1)).alias("c"))
    )

    def best(kind: str, *cols: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.struct(F.col("c"), *[F.col(x) for x in cols]))).alias(kind)

    top = counted.groupBy("vaccine_id").agg(best("name", "name"), best("due", "n", "unit"), best("delay", "n", "unit"))
    return top.filter(F.col("due").isNotNull()).select(
        "vaccine_id",
        F.col("name.name").alias("vaccine_name"),
        F.col("due.n").alias("due_n"),
        F.col("due.unit").alias("due_unit"),
        approx_days(F.col("due.unit"), F.col("due.n")).alias("due_days"),
        F.col("delay.n").alias("delay_n"),
        F.col("delay.unit").alias("delay_unit"),
    )


def with_schedule(df: DataFrame, schedule_rows: list, name: str = "_s") -> DataFrame:
    """Attach every schedule entry to every row of ``df`` by exploding a literal array."""
    entries = F.array(
        *[
            F.struct(
                F.lit(r["vaccine_id"]).cast("long").alias("vaccine_id"),
                F.lit(r["due_n"]).cast("int").alias("due_n"),
                F.lit(r["due_unit"]).alias("due_unit"),
                F.lit(r["due_days"]).cast("double").alias("due_days"),
                F.lit(r["delay_n"]).cast("int").alias("delay_n"),
                F.lit(r["delay_unit"]).alias("delay_unit"),
            )
            for r in schedule_rows
        ]
    )
    return df.withColumn(name, F.explode(entries)).select("*", f"{name}.*").drop(name)


def dose_timeliness(vaccinations: DataFrame, deliveries: DataFrame, vaccines: DataFrame) -> DataFrame:
    """Per vaccine: doses given before the due date, within the allowed delay after it, or later.

    Doses are distinct ``immunization_id`` with a date, for children with a
    known birth date and vaccines whose due age and maximum delay parse.
    """
    sched = vaccine_schedule(vaccines).filter(F.col("delay_unit").isNotNull())
    doses = (
        vaccinations.filter(F.col("date_of_vaccination").isNotNull())
        .select("immunization_id", "rch_id_child", "vaccine_id", "date_of_vaccination")
        .distinct()
    )
    births = (
        deliveries.filter(F.col("dob").isNotNull()).select("rch_id_child", "dob").distinct()
    )
    timed = (
        doses.join(births, "rch_id_child", "inner")
        .join(sched, "vaccine_id", "inner")
        .withColumn("due_date", shift(F.col("dob"), F.col("due_unit"), F.col("due_n")))
        .withColumn("deadline", shift(F.col("due_date"), F.col("delay_unit"), F.col("delay_n")))
    )
    day = F.col("date_of_vaccination")
    return (
        timed.groupBy("vaccine_id", "vaccine_name")
        .agg(
            F.count(F.lit(1)).alias("doses"),
            F.count_if(day < F.col("due_date")).alias("early"),
            F.count_if((day >= F.col("due_date")) & (day <= F.col("deadline"))).alias("on_time"),
            F.count_if(day > F.col("deadline")).alias("late"),
        )
        .withColumn("on_time_share", F.col("on_time") / F.col("doses"))
    )


def full_immunization_status(
    deliveries: DataFrame,
    vaccinations: DataFrame,
    vaccines: DataFrame,
    as_of: _dt.date = _dt.date(2020, 6, 30),
) -> DataFrame:
    """Per child: whether every vaccine due before the first birthday was received.

    ``status`` is ``fully_immunized`` (all received by the first birthday),
    ``completed_late`` (all received, some after it), ``incomplete`` (first
    birthday on or before ``as_of`` with some missing) or ``in_progress``
    (first birthday after ``as_of``).
    """
    sched = vaccine_schedule(vaccines)
    due_first_year = sched.filter(F.col("due_days") < 365).select("vaccine_id")
    n_due = due_first_year.count()
    kids = (
        deliveries.filter(F.col("dob").isNotNull())
        .select("rch_id_child", "facility_id", "dob")
        .distinct()
        .withColumn("first_birthday", F.add_months("dob", 12))
    )
    first_doses = (
        vaccinations.select("rch_id_child", "vaccine_id", "date_of_vaccination")
        .join(due_first_year, "vaccine_id", "left_semi")
        .groupBy("rch_id_child", "vaccine_id")
        .agg(F.min("date_of_vaccination").alias("first_date"))
    )
    per_child = (
        first_doses.join(kids.select("rch_id_child", "first_birthday"), "rch_id_child", "inner")
        .groupBy("rch_id_child")
        .agg(
            F.count(F.lit(1)).alias("received"),
            F.count_if(F.col("first_date") <= F.col("first_birthday")).alias("received_by_first_birthday"),
        )
    )
    received = F.coalesce(F.col("received"), F.lit(0)).cast("long")
    by_birthday = F.coalesce(F.col("received_by_first_birthday"), F.lit(0)).cast("long")
    status = (
        F.when(by_birthday >= n_due, "fully_immunized")
        .when(received >= n_due, "completed_late")
        .when(F.col("first_birthday") <= F.lit(as_of), "incomplete")
        .otherwise("in_progress")
    )
    return kids.join(per_child, "rch_id_child", "left").select(
        "rch_id_child",
        "facility_id",
        "dob",
        "first_birthday",
        F.lit(n_due).cast("long").alias("vaccines_due"),
        received.alias("vaccines_received"),
        by_birthday.alias("received_by_first_birthday"),
        status.alias("status"),
    )


def full_immunization_coverage(status: DataFrame) -> DataFrame:
    """Per facility and birth year: children past their first birthday and the share fully immunized.

    ``status`` is :func:`full_immunization_status`.  Children still before
    their first birthday (``in_progress``) are not yet due and are left out.
    """
    due = status.filter(F.col("status") != "in_progress")
    return (
        due.groupBy("facility_id", F.year("dob").alias("birth_year"))
        .agg(
            F.count(F.lit(1)).alias("children"),
            F.count_if(F.col("status") == "fully_immunized").alias("fully_immunized"),
            F.count_if(F.col("status") == "completed_late").alias("completed_late"),
            F.count_if(F.col("status") == "incomplete").alias("incomplete"),
        )
        .withColumn("coverage", F.col("fully_immunized") / F.col("children"))
    )
