"""Risk that a child misses their next scheduled dose, to direct field follow-up.

Every (child, scheduled vaccine) pair is a *due event*: due date and deadline
from the catalog's schedule (see :mod:`vaxlake.plans.schedule`).  Events whose
deadline passed before ``as_of`` are labelled *missed* when no dose of that
vaccine was given by the deadline, and train a logistic regression (Spark
MLlib, fitted with distributed aggregation).  Each child's next open event —
the earliest scheduled vaccine not yet received whose deadline is still ahead —
is then scored.  Scoring is a native column expression built from the
fitted coefficients, so it stays inside whole-stage code generation.

Features are known at the event's reference date (its due date, or ``as_of``
when that is earlier): doses received before it, days since the last dose,
how late the last dose was against its own due date, the vaccine's due age,
birth weight, how many children the mother had, and how many doses the
child's facility had given.

Per child, doses are first reduced to the first date of each vaccine, so the
per-child window runs over at most twice the schedule length whatever the
raw row count; the schedule itself (bounded by the catalog) is attached as a
literal array rather than joined.
"""

from __future__ import annotations

import datetime as _dt

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxlake.functions.rules import weight_kg
from vaxlake.sources.lake import ensure_checkpoint_dir
from vaxlake.plans.reports import bounded_rows
from vaxlake.plans.schedule import shift, vaccine_schedule, with_schedule

FEATURES = [
    "doses_before",
    "days_since_last_dose",
    "last_dose_delay",
    "due_days",
    "birth_kg",
    "low_birth_weight",
    "mother_children",
    "facility_log_doses",
]


def due_events(
    vaccinations: DataFrame, deliveries: DataFrame, vaccines: DataFrame, as_of: _dt.date
) -> DataFrame:
    """One row per (child, scheduled vaccine) with dates, label and features."""
    sched = vaccine_schedule(vaccines).filter(F.col("delay_unit").isNotNull())
    entries = bounded_rows(sched)
    day = F.lit(as_of)
    kids = (
        deliveries.filter(F.col("dob").isNotNull())
        .select("rch_id_child", "rch_id_women", "facility_id", "dob", weight_kg("birth_weight").alias("birth_kg"))
        .distinct()
    )
    first = (
        vaccinations.filter(F.col("date_of_vaccination").isNotNull() & (F.col("date_of_vaccination") <= day))
        .groupBy("rch_id_child", "vaccine_id")
        .agg(F.min("date_of_vaccination").alias("given"))
    )
    due = (
        with_schedule(kids, entries)
        .withColumn("due_date", shift(F.col("dob"), F.col("due_unit"), F.col("due_n")))
        .withColumn("deadline", shift(F.col("due_date"), F.col("delay_unit"), F.col("delay_n")))
        .withColumn("ref_date", F.least(F.col("due_date"), day))
    )
    births = deliveries.groupBy("rch_id_women", "rch_id_child").agg(F.min("dob").alias("dob"))
    mothers = _known_by(births, "dob", due, "rch_id_women", "mother_children")
    volume = _known_by(vaccinations, "date_of_vaccination", due, "facility_id", "facility_doses")
    # Each side below grows with the children, but its size is underestimated:
    # without the hints it would be sent whole to the driver and all tasks.
    events = due.join(first.hint("merge"), ["rch_id_child", "vaccine_id"], "left")
    # Per child, order events and first doses on one time line to get the
    # dose history known at each event's reference date.
    timeline = events.select(
        "rch_id_child", F.col("ref_date").alias("t"), F.lit(1).alias("order"), "vaccine_id",
        F.lit(None).cast("date").alias("dose_day"), F.lit(None).cast("int").alias("dose_delay"),
    ).unionByName(
        events.filter(F.col("given").isNotNull()).select(
            "rch_id_child", F.col("given").alias("t"), F.lit(0).alias("order"), "vaccine_id",
            F.col("given").alias("dose_day"), F.datediff("given", "due_date").alias("dose_delay"),
        )
    )
    w = Window.partitionBy("rch_id_child").orderBy("t", "order").rowsBetween(Window.unboundedPreceding, -1)
    history = timeline.select(
        "rch_id_child", "vaccine_id", "order",
        F.count("dose_day").over(w).alias("doses_before"),
        F.last("dose_day", ignorenulls=True).over(w).alias("last_dose_day"),
        F.last("dose_delay", ignorenulls=True).over(w).alias("last_dose_delay"),
    ).filter(F.col("order") == 1).drop("order")
    return (
        events.join(history.hint("merge"), ["rch_id_child", "vaccine_id"], "inner")
        .join(mothers.hint("merge"), ["rch_id_women", "ref_date"], "left")
        .join(volume.hint("merge"), ["facility_id", "ref_date"], "left")
        .select(
            "rch_id_child", "facility_id", "vaccine_id", "due_date", "deadline", "given", "ref_date",
            F.col("doses_before").cast("double").alias("doses_before"),
            F.coalesce(F.datediff("ref_date", "last_dose_day"), F.datediff("ref_date", "due_date"))
            .cast("double").alias("days_since_last_dose"),
            F.coalesce(F.col("last_dose_delay"), F.lit(0)).cast("double").alias("last_dose_delay"),
            F.col("due_days").cast("double"),
            F.coalesce(F.col("birth_kg"), F.lit(2.9)).alias("birth_kg"),
            (F.coalesce(F.col("birth_kg"), F.lit(2.9)) < 2.5).cast("double").alias("low_birth_weight"),
            F.coalesce(F.col("mother_children"), F.lit(1)).cast("double").alias("mother_children"),
            F.log1p(F.coalesce(F.col("facility_doses"), F.lit(0))).alias("facility_log_doses"),
            F.when(F.col("deadline") < day, (F.col("given").isNull() | (F.col("given") > F.col("deadline"))).cast("double"))
            .alias("missed"),
        )
    )


def _known_by(facts: DataFrame, day: str, events: DataFrame, key: str, name: str) -> DataFrame:
    """For each ``key`` and ``ref_date`` of the events, how many facts are dated up to then.

    Facts and reference dates are counted by key and day before they are
    sorted, so a busy key costs one row a day.
    """
    dated = facts.select(key, F.col(day).alias("ref_date"), F.lit(1).alias("n"))
    asked = events.select(key, "ref_date", F.lit(0).alias("n"))
    days = dated.unionByName(asked).dropna().groupBy(key, "ref_date").agg(F.sum("n").alias("n"))
    upto = Window.partitionBy(key).orderBy("ref_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(key, "ref_date", F.sum("n").over(upto).alias(name))


@dataclass(frozen=True)
class RiskModel:
    """A fitted logistic regression: ``risk = 1 / (1 + exp(-(intercept + sum(coef * feature))))``."""

    intercept: float
    coefficients: tuple[float, ...]
    features: tuple[str, ...] = tuple(FEATURES)

    def margin(self) -> Column:
        m = F.lit(self.intercept)
        for name, c in zip(self.features, self.coefficients):
            m = m + F.lit(c) * F.col(name)
        return m

    def risk(self) -> Column:
        """The missed-dose probability as a native column expression."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin()))


def fit(events: DataFrame, reg_param: float = 0.01, max_iter: int = 50, tol: float = 1e-4) -> RiskModel:
    """Fit the dropout model on events whose outcome is known.

    The regression standardises features internally and reports coefficients
    in the features' own units, so scoring needs no scaler.
    """
    labelled = events.filter(F.col("missed").isNotNull())
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="error").transform(labelled)
    lr = LogisticRegression(
        featuresCol="features", labelCol="missed", maxIter=max_iter, regParam=reg_param, tol=tol,
        standardization=True,
    ).fit(assembled)
    return RiskModel(float(lr.intercept), tuple(float(c) for c in lr.coefficients))


def next_dose_risk(
    vaccinations: DataFrame,
    deliveries: DataFrame,
    vaccines: DataFrame,
    as_of: _dt.date = _dt.date(2020, 6, 30),
) -> DataFrame:
    """Each child's next open scheduled dose with its risk of being missed."""
    # Fitting and scoring both read the events: write them once to the
    # shared checkpoint folder, which also cuts the long lineage.
    ensure_checkpoint_dir(vaccinations.sparkSession)
    events = due_events(vaccinations, deliveries, vaccines, as_of).checkpoint()
    model = fit(events)
    day = F.lit(as_of)
    open_events = events.filter(F.col("given").isNull() & (F.col("deadline") >= day))
    nxt = Window.partitionBy("rch_id_child").orderBy("due_date", "vaccine_id")
    upcoming = open_events.withColumn("_n", F.row_number().over(nxt)).filter(F.col("_n") == 1)
    return upcoming.select(
        "rch_id_child",
        "facility_id",
        F.col("vaccine_id").alias("next_vaccine_id"),
        "due_date",
        "deadline",
        F.col("doses_before").cast("long").alias("doses_received"),
        F.col("days_since_last_dose").cast("int").alias("days_since_last_dose"),
        F.greatest(F.datediff(day, F.col("due_date")), F.lit(0)).alias("days_overdue"),
        model.risk().alias("risk_score"),
    )
