"""Immunization performance and registry reports over the source tables.

Conventions shared by the reports:

* A *dose* is a ``child_vaccination`` row counted once per distinct
  ``immunization_id`` (rows sharing an id are copies; a dose typed in again
  under a new id counts again).
* A *child* is a distinct ``rch_id_child`` of ``delivery_outcome`` (rows
  sharing an id are copies).

Because rows sharing those ids are exact copies, one row per id is taken
with ``distinct()`` over just the columns a report needs.  That runs as a
hash aggregation keyed on those columns; ``dropDuplicates`` would keep the
other columns with ``first()``, which falls back to sort-based aggregation
for text columns.
* ``facility_id`` is compared as stored text; NULL forms its own group.

Distinct counts use Spark's two-phase distinct aggregation, which spreads a
hot facility over many tasks.  Percentiles are read from a (group, value)
histogram of whole days, whose size is bounded by the range of ages rather
than by the number of doses.  Small dimension tables (facilities, vaccines)
are joined without hints; adaptive execution broadcasts them when their
measured size allows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaxlake.functions.rules import (
    FEMALE_SPELLINGS,
    MALE_SPELLINGS,
    recode_sex,
    utc_date,
    weight_kg,
)
from vaxlake.operators.relational import number_within
from vaxlake.plans.sqltext import zero_count_if

# Largest calendar- or catalog-bounded side collected into a literal array.
LITERAL_ROWS = 10_000


def bounded_rows(df: DataFrame, limit: int = LITERAL_ROWS) -> list:
    """Collect a side whose size is bounded by a calendar or catalog, after checking the bound."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} rows on the bounded side, found more")
    return rows


def _month(c: str | Column) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def doses(vaccinations: DataFrame, *cols: str | Column) -> DataFrame:
    """One row per ``immunization_id`` with the given columns (copies share an id)."""
    return vaccinations.select("immunization_id", *cols).distinct()


def children(deliveries: DataFrame, *cols: str | Column) -> DataFrame:
    """One row per ``rch_id_child`` with the given columns (copies share an id)."""
    return deliveries.select("rch_id_child", *cols).distinct()


# --------------------------------------------------------------- dose counts


def doses_by_facility_month(vaccinations: DataFrame) -> DataFrame:
    v = vaccinations.filter(F.col("date_of_vaccination").isNotNull())
    return v.groupBy(
        "facility_id", _month("date_of_vaccination").alias("month"), "vaccine_id"
    ).agg(
        F.countDistinct("immunization_id").alias("doses"),
        F.countDistinct("rch_id_child").alias("children"),
    )


def cumulative_doses_by_facility(vaccinations: DataFrame) -> DataFrame:
    monthly = (
        vaccinations.filter(F.col("date_of_vaccination").isNotNull())
        .groupBy("facility_id", _month("date_of_vaccination").alias("month"))
        .agg(F.countDistinct("immunization_id").alias("doses"))
    )
    w = Window.partitionBy("facility_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.withColumn("cumulative_doses", F.sum("doses").over(w))


def asha_caseload(vaccinations: DataFrame) -> DataFrame:
    return (
        vaccinations.filter(F.col("asha_id").isNotNull())
        .groupBy("asha_id")
        .agg(
            F.countDistinct("immunization_id").alias("doses"),
            F.countDistinct("rch_id_child").alias("children"),
            F.min("date_of_vaccination").alias("first_dose"),
            F.max("date_of_vaccination").alias("last_dose"),
        )
    )


def late_entry_report(vaccinations: DataFrame, late_days: int = 30) -> DataFrame:
    entered = utc_date("create_ts")
    v = (
        vaccinations.filter(F.col("date_of_vaccination").isNotNull() & F.col("create_ts").isNotNull())
        .select(
            "immunization_id",
            "facility_id",
            F.year(entered).alias("entry_year"),
            F.datediff(entered, F.col("date_of_vaccination")).alias("lag"),
        )
        .distinct()
    )
    return (
        v.groupBy("facility_id", "entry_year")
        .agg(F.count(F.lit(1)).alias("doses"), F.count_if(F.col("lag") > late_days).alias("late"))
        .withColumn("late_share", F.col("late") / F.col("doses"))
    )


def duplicate_dose_entries(vaccinations: DataFrame) -> DataFrame:
    return (
        vaccinations.filter(F.col("date_of_vaccination").isNotNull())
        .groupBy("rch_id_child", "vaccine_id", "date_of_vaccination")
        .agg(F.countDistinct("immunization_id").alias("entries"))
        .filter(F.col("entries") >= 2)
    )


# ------------------------------------------------------- registry integrity


def children_without_doses(deliveries: DataFrame, vaccinations: DataFrame) -> DataFrame:
    kids = children(deliveries, "rch_id_women", "dob", "facility_id")
    return kids.join(vaccinations.select("rch_id_child").distinct(), "rch_id_child", "left_anti")


def orphan_doses(vaccinations: DataFrame, deliveries: DataFrame, vaccines: DataFrame) -> DataFrame:
    d = doses(vaccinations, "rch_id_child", "vaccine_id")
    known_kids = deliveries.select("rch_id_child").distinct().withColumn("_kid", F.lit(True))
    known_vax = vaccines.select("vaccine_id").distinct().withColumn("_vax", F.lit(True))
    flagged = (
        d.join(known_kids, "rch_id_child", "left")
        .join(known_vax, "vaccine_id", "left")
        .select(
            "immunization_id",
            "rch_id_child",
            "vaccine_id",
            F.col("_kid").isNull().alias("missing_child"),
            F.col("_vax").isNull().alias("missing_vaccine"),
        )
    )
    return flagged.filter(F.col("missing_child") | F.col("missing_vaccine"))


def couples_without_pregnancy(couples: DataFrame, pregnancies: DataFrame) -> DataFrame:
    women = couples.select("rch_id_women", "registration_date", "facility_id").distinct()
    return women.join(pregnancies.select("rch_id_women").distinct(), "rch_id_women", "left_anti")


def expired_batch_use(vaccinations: DataFrame, vaccines: DataFrame) -> DataFrame:
    d = (
        vaccinations.filter(F.col("batch_no").isNotNull() & F.col("date_of_vaccination").isNotNull())
        .select("immunization_id", "batch_no", "date_of_vaccination")
        .distinct()
    )
    batches = vaccines.select("batch_no", "date_of_issue", "expiry_date").distinct()
    day = F.col("date_of_vaccination")
    problem = F.when(F.col("expiry_date").isNotNull() & (day > F.col("expiry_date")), "expired").when(
        F.col("date_of_issue").isNotNull() & (day < F.col("date_of_issue")), "before_issue"
    )
    return (
        d.join(batches, "batch_no", "inner")
        .withColumn("problem", problem)
        .filter(F.col("problem").isNotNull())
        .select("immunization_id", "batch_no", "date_of_vaccination", "date_of_issue", "expiry_date", "problem")
    )


def vaccine_stock_usage(vaccinations: DataFrame, vaccines: DataFrame) -> DataFrame:
    """Per (batch, facility): doses given, first and last use, and doses given after the batch expired.

    Doses are distinct ``immunization_id`` rows with a batch number; the batch
    is looked up by exact ``batch_no`` (unknown batches keep NULL vaccine and
    expiry, and never count as expired).
    """
    used = doses(vaccinations, "batch_no", "facility_id", "date_of_vaccination").filter(
        F.col("batch_no").isNotNull()
    )
    batches = vaccines.select("batch_no", "vaccine_id", "expiry_date").distinct()
    return (
        used.join(batches, "batch_no", "left")
        .groupBy("batch_no", "facility_id", "vaccine_id")
        .agg(
            F.count(F.lit(1)).alias("doses"),
            F.min("date_of_vaccination").alias("first_use"),
            F.max("date_of_vaccination").alias("last_use"),
            F.count_if(F.col("date_of_vaccination") > F.col("expiry_date")).alias("used_after_expiry"),
        )
    )


def possible_duplicate_children(deliveries: DataFrame) -> DataFrame:
    kids = children(deliveries, "rch_id_women", "dob", recode_sex("sex_of_infant").alias("child_sex"))
    return (
        kids.filter(
            F.col("rch_id_women").isNotNull() & F.col("dob").isNotNull() & F.col("child_sex").isNotNull()
        )
        .groupBy("rch_id_women", "dob", "child_sex")
        .agg(F.countDistinct("rch_id_child").alias("children"))
        .filter(F.col("children") >= 2)
    )


def children_per_mother(deliveries: DataFrame) -> DataFrame:
    per_mother = (
        deliveries.filter(F.col("rch_id_women").isNotNull())
        .groupBy("rch_id_women")
        .agg(F.countDistinct("rch_id_child").alias("children"))
    )
    return per_mother.groupBy("children").agg(F.count(F.lit(1)).alias("mothers"))


def worker_posting_history(workers: DataFrame, role: str = "anm") -> DataFrame:
    """Each worker's distinct postings in join-date order (NULL last, then facility id).

    Numbered with :func:`vaxlake.operators.relational.number_within`, so a
    worker with very many postings is spread over several tasks.
    """
    key = f"{role}_id"
    postings = workers.select(key, "facility_id", "join_date").distinct()
    numbered = number_within(
        postings, key, [F.col("join_date").asc_nulls_last(), F.col("facility_id").asc()], "join_date"
    )
    return numbered.select(
        key, "facility_id", "join_date", F.col("_no").alias("posting_no"), F.col("_next").alias("next_join_date")
    )


# ------------------------------------------------------------- births, weights


def birth_registration_delay(deliveries: DataFrame, facilities: DataFrame) -> DataFrame:
    kids = (
        deliveries.filter(F.col("dob").isNotNull() & F.col("date_of_reg").isNotNull())
        .select("rch_id_child", "facility_id", F.datediff("date_of_reg", "dob").alias("delay"))
        .distinct()
    )
    types = facilities.select("facility_id", "facility_type").distinct()
    return (
        kids.join(types, "facility_id", "left")
        .withColumn("facility_type", F.coalesce(F.col("facility_type"), F.lit("unknown")))
        .groupBy("facility_type")
        .agg(
            F.count(F.lit(1)).alias("children"),
            F.avg("delay").alias("mean_delay_days"),
            F.count_if(F.col("delay") < 0).alias("before_birth"),
        )
    )


def low_birth_weight_rate(deliveries: DataFrame, low_kg: float = 2.5) -> DataFrame:
    kids = children(
        deliveries, "facility_id", F.year("dob").alias("birth_year"), weight_kg("birth_weight").alias("kg")
    ).filter(F.col("birth_year").isNotNull() & F.col("kg").isNotNull())
    return (
        kids.groupBy("facility_id", "birth_year")
        .agg(F.count(F.lit(1)).alias("weighed"), F.count_if(F.col("kg") < low_kg).alias("low"))
        .withColumn("rate", F.col("low") / F.col("weighed"))
    )


def sex_ratio_at_birth(deliveries: DataFrame) -> DataFrame:
    s = F.col("sex_of_infant")
    males = s.isin(*MALE_SPELLINGS, "M")
    females = s.isin(*FEMALE_SPELLINGS, "F")
    kids = children(deliveries, "dob", "sex_of_infant").filter(F.col("dob").isNotNull())
    return (
        kids.groupBy(F.year("dob").alias("birth_year"))
        .agg(
            F.count_if(males).alias("males"),
            F.count_if(females).alias("females"),
            F.count_if(s.isNotNull() & ~males & ~females).alias("other"),
            F.count_if(s.isNull()).alias("unknown"),
        )
        .withColumn(
            "ratio",
            F.when(F.col("males") > 0, F.lit(1000.0) * F.col("females") / F.col("males")),
        )
    )


def nearest_rank_percentiles(
    values: DataFrame, group: str, value: str, percents: dict[str, tuple[int, int]]
) -> DataFrame:
    """Exact nearest-rank percentiles of an integer column per group.

    ``percents`` maps an output name to ``(numerator, denominator)``; the
    result is the smallest value ``a`` with ``count(v <= a) * den >= num * n``.
    Works from a (group, value) histogram, so no group is ever sorted whole.
    """
    hist = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(group)
    cum = hist.select(
        group,
        value,
        F.sum("_n").over(running).alias("_cum"),
        F.sum("_n").over(whole).alias("_total"),
    )
    aggs = [F.first("_total").alias("_total")]
    for name, (num, den) in percents.items():
        aggs.append(
            F.min(F.when(F.col("_cum") * den >= F.col("_total") * num, F.col(value))).alias(name)
        )
    return cum.groupBy(group).agg(*aggs)


def age_at_dose_percentiles(vaccinations: DataFrame, deliveries: DataFrame) -> DataFrame:
    d = (
        vaccinations.filter(F.col("date_of_vaccination").isNotNull())
        .select("immunization_id", "rch_id_child", "vaccine_id", "date_of_vaccination")
        .distinct()
    )
    births = children(deliveries, "dob").filter(F.col("dob").isNotNull())
    ages = (
        d.join(births, "rch_id_child", "inner")
        .select("vaccine_id", F.datediff("date_of_vaccination", "dob").alias("age"))
        .filter(F.col("age") >= 0)
    )
    pct = nearest_rank_percentiles(ages, "vaccine_id", "age", {"p50_days": (1, 2), "p90_days": (9, 10)})
    return pct.select(
        "vaccine_id",
        F.col("_total").cast("long").alias("doses"),
        F.col("p50_days").cast("int"),
        F.col("p90_days").cast("int"),
    )


def monthly_registrations(couples: DataFrame, pregnancies: DataFrame, deliveries: DataFrame) -> DataFrame:
    def per_month(df: DataFrame, id_col: str, month: Column, name: str) -> DataFrame:
        counted = (
            df.select(id_col, month.alias("month"))
            .filter(F.col("month").isNotNull())
            .groupBy("month")
            .agg(F.countDistinct(id_col).alias("n"))
        )
        return counted.select("month", F.lit(name).alias("kind"), "n")

    parts = (
        per_month(couples, "rch_id_women", _month("registration_date"), "couples")
        .unionByName(per_month(pregnancies, "pregnancy_id", _month(utc_date("create_ts")), "pregnancies"))
        .unionByName(per_month(deliveries, "rch_id_child", _month("dob"), "births"))
    )
    return parts.groupBy("month").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).cast("long").alias(k)
            for k in ("couples", "pregnancies", "births")
        ]
    )


# --------------------------------------------------------------- coverage


def immunization_coverage(deliveries: DataFrame, vaccinations: DataFrame, vaccines: DataFrame) -> DataFrame:
    kids = (
        deliveries.filter(F.col("dob").isNotNull())
        .select("rch_id_child", F.year("dob").alias("birth_year"))
        .distinct()
    )
    per_year = kids.groupBy("birth_year").agg(F.count(F.lit(1)).alias("children"))
    vax = vaccines.select("vaccine_id").distinct()
    got = (
        vaccinations.select("rch_id_child", "vaccine_id")
        .distinct()
        .join(kids, "rch_id_child", "inner")
        .groupBy("birth_year", "vaccine_id")
        .agg(F.count(F.lit(1)).alias("vaccinated"))
    )
    # Every (year, vaccine) pair is reported, even with nobody vaccinated.  The
    # birth years are bounded by the calendar, so they are checked, collected
    # and attached to each vaccine as a literal array: an equi-join, not a cross join.
    years = [r["birth_year"] for r in bounded_rows(per_year.select("birth_year"))]
    year_list = F.array(*[F.lit(y) for y in years]).cast("array<int>")
    grid = vax.withColumn("birth_year", F.explode(year_list)).join(per_year, "birth_year", "inner")
    return (
        grid.join(got, ["birth_year", "vaccine_id"], "left")
        .select(
            "birth_year",
            "vaccine_id",
            "children",
            F.coalesce(F.col("vaccinated"), F.lit(0)).cast("long").alias("vaccinated"),
        )
        .withColumn("coverage", F.col("vaccinated") / F.col("children"))
    )


def penta_dropout(
    vaccinations: DataFrame,
    deliveries: DataFrame,
    vaccines: DataFrame,
    first: str = "penta-1",
    last: str = "penta-3",
) -> DataFrame:
    name = F.lower(F.trim(F.col("vaccine_name")))
    series = (
        vaccines.filter(name.isin(first, last))
        .select("vaccine_id", (name == first).alias("is_first"), (name == last).alias("is_last"))
        .groupBy("vaccine_id")
        .agg(F.max("is_first").alias("is_first"), F.max("is_last").alias("is_last"))
    )
    per_child = (
        vaccinations.select("rch_id_child", "vaccine_id")
        .join(series, "vaccine_id", "inner")
        .groupBy("rch_id_child")
        .agg(F.max("is_first").alias("p1"), F.max("is_last").alias("p3"))
        .filter(F.col("p1"))
    )
    kids = children(deliveries, "facility_id")
    return (
        kids.join(per_child, "rch_id_child", "inner")
        .groupBy("facility_id")
        .agg(F.count(F.lit(1)).alias("penta1"), F.count_if(F.col("p3")).alias("penta3"))
        .withColumn("dropout_rate", (F.col("penta1") - F.col("penta3")) / F.col("penta1"))
    )


def vaccine_batch_expiry(vaccines: DataFrame, as_of: _dt.date = _dt.date(2020, 6, 30), window_days: int = 90) -> DataFrame:
    e = F.col("expiry_date")
    day = F.lit(as_of)
    horizon = F.date_add(day, window_days)
    return vaccines.groupBy("vaccine_id").agg(
        F.count_if(e <= day).alias("expired"),
        F.count_if((e > day) & (e <= horizon)).alias("expiring_90d"),
        F.count_if(e > horizon).alias("valid"),
        F.count_if(e.isNull()).alias("unknown"),
    )


# --------------------------------------------------------------- facilities


def _doses_at_known_facilities(vaccinations: DataFrame, facilities: DataFrame, cols: list[str]) -> DataFrame:
    """Dose counts per known facility (exact id match), with the facility's ``cols``."""
    per_facility = (
        doses(vaccinations, "facility_id")
        .groupBy("facility_id")
        .agg(F.count(F.lit(1)).alias("doses"))
    )
    known = facilities.select("facility_id", *cols).distinct()
    return per_facility.join(known, "facility_id", "inner")


def facility_rank_in_district(vaccinations: DataFrame, facilities: DataFrame, top: int = 10) -> DataFrame:
    per = _doses_at_known_facilities(vaccinations, facilities, ["district"])
    w = Window.partitionBy("district").orderBy(F.col("doses").desc())
    return (
        per.withColumn("rank", F.rank().over(w))
        .filter(F.col("rank") <= top)
        .select("district", "facility_id", "doses", "rank")
    )


def facility_rollup(vaccinations: DataFrame, facilities: DataFrame) -> DataFrame:
    per = _doses_at_known_facilities(vaccinations, facilities, ["district", "block"])
    rolled = per.rollup("district", "block", "facility_id").agg(
        F.sum("doses").cast("long").alias("doses"), F.grouping_id().alias("_g")
    )
    level = (
        F.when(F.col("_g") == 0, "facility")
        .when(F.col("_g") == 1, "block")
        .when(F.col("_g") == 3, "district")
        .otherwise("state")
    )
    return rolled.select(level.alias("level"), "district", "block", "facility_id", "doses")


# ------------------------------------------------------------ reference SQL

_DOSES = "(SELECT DISTINCT * FROM child_vaccination)"

DOSES_BY_FACILITY_MONTH_SQL = """
SELECT facility_id, CAST(date_trunc('month', date_of_vaccination) AS DATE) AS month, vaccine_id,
       count(DISTINCT immunization_id) AS doses, count(DISTINCT rch_id_child) AS children
FROM child_vaccination WHERE date_of_vaccination IS NOT NULL
GROUP BY 1, 2, 3
"""

CUMULATIVE_DOSES_BY_FACILITY_SQL = """
WITH m AS (
  SELECT facility_id, CAST(date_trunc('month', date_of_vaccination) AS DATE) AS month,
         count(DISTINCT immunization_id) AS doses
  FROM child_vaccination WHERE date_of_vaccination IS NOT NULL GROUP BY 1, 2)
SELECT facility_id, month, doses,
       CAST(sum(doses) OVER (PARTITION BY facility_id ORDER BY month
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_doses
FROM m
"""

ASHA_CASELOAD_SQL = """
SELECT asha_id, count(DISTINCT immunization_id) AS doses, count(DISTINCT rch_id_child) AS children,
       min(date_of_vaccination) AS first_dose, max(date_of_vaccination) AS last_dose
FROM child_vaccination WHERE asha_id IS NOT NULL GROUP BY 1
"""

LATE_ENTRY_REPORT_SQL = """
WITH d AS (
  SELECT DISTINCT immunization_id, facility_id,
         CAST(year(CAST(create_ts AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS entry_year,
         CAST(create_ts AT TIME ZONE 'UTC' AS DATE) - date_of_vaccination AS lag
  FROM child_vaccination
  WHERE date_of_vaccination IS NOT NULL AND create_ts IS NOT NULL)
SELECT facility_id, entry_year, count(*) AS doses, CAST(count_if(lag > 30) AS BIGINT) AS late,
       CAST(count_if(lag > 30) AS DOUBLE) / count(*) AS late_share
FROM d GROUP BY 1, 2
"""

DUPLICATE_DOSE_ENTRIES_SQL = """
SELECT rch_id_child, vaccine_id, date_of_vaccination, count(DISTINCT immunization_id) AS entries
FROM child_vaccination WHERE date_of_vaccination IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT immunization_id) >= 2
"""

CHILDREN_WITHOUT_DOSES_SQL = """
SELECT DISTINCT rch_id_child, rch_id_women, dob, facility_id FROM delivery_outcome d
WHERE NOT EXISTS (SELECT 1 FROM child_vaccination v WHERE v.rch_id_child = d.rch_id_child)
"""

ORPHAN_DOSES_SQL = """
WITH d AS (SELECT DISTINCT immunization_id, rch_id_child, vaccine_id FROM child_vaccination),
f AS (
  SELECT d.*,
    NOT EXISTS (SELECT 1 FROM delivery_outcome o WHERE o.rch_id_child = d.rch_id_child) AS missing_child,
    NOT EXISTS (SELECT 1 FROM vaccine_details x WHERE x.vaccine_id = d.vaccine_id) AS missing_vaccine
  FROM d)
SELECT * FROM f WHERE missing_child OR missing_vaccine
"""

COUPLES_WITHOUT_PREGNANCY_SQL = """
SELECT DISTINCT rch_id_women, registration_date, facility_id FROM eligible_couple c
WHERE NOT EXISTS (SELECT 1 FROM pregnant_women p WHERE p.rch_id_women = c.rch_id_women)
"""

EXPIRED_BATCH_USE_SQL = """
WITH d AS (SELECT DISTINCT immunization_id, batch_no, date_of_vaccination FROM child_vaccination
           WHERE batch_no IS NOT NULL AND date_of_vaccination IS NOT NULL),
b AS (SELECT DISTINCT batch_no, date_of_issue, expiry_date FROM vaccine_details),
j AS (
  SELECT d.immunization_id, d.batch_no, d.date_of_vaccination, b.date_of_issue, b.expiry_date,
    CASE WHEN b.expiry_date IS NOT NULL AND d.date_of_vaccination > b.expiry_date THEN 'expired'
         WHEN b.date_of_issue IS NOT NULL AND d.date_of_vaccination < b.date_of_issue THEN 'before_issue'
    END AS problem
  FROM d JOIN b ON d.batch_no = b.batch_no)
SELECT * FROM j WHERE problem IS NOT NULL
"""

POSSIBLE_DUPLICATE_CHILDREN_SQL = """
WITH k AS (
  SELECT DISTINCT rch_id_child, rch_id_women, dob,
    CASE WHEN sex_of_infant IN ('Male','male','m','mal','Mal','MALE','mALE','MaLe','MAL') THEN 'M'
         WHEN sex_of_infant IN ('Female','female','f','FEMALE','Femal','femal','FEMAl','FEMAL') THEN 'F'
         ELSE sex_of_infant END AS child_sex
  FROM delivery_outcome)
SELECT rch_id_women, dob, child_sex, count(DISTINCT rch_id_child) AS children FROM k
WHERE rch_id_women IS NOT NULL AND dob IS NOT NULL AND child_sex IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT rch_id_child) >= 2
"""

CHILDREN_PER_MOTHER_SQL = """
SELECT children, count(*) AS mothers FROM (
  SELECT rch_id_women, count(DISTINCT rch_id_child) AS children FROM delivery_outcome
  WHERE rch_id_women IS NOT NULL GROUP BY 1)
GROUP BY 1
"""

WORKER_POSTING_HISTORY_SQL = """
WITH p AS (SELECT DISTINCT anm_id, facility_id, join_date FROM anm_details)
SELECT anm_id, facility_id, join_date,
  CAST(row_number() OVER (PARTITION BY anm_id ORDER BY join_date ASC NULLS LAST, facility_id) AS INTEGER) AS posting_no,
  lead(join_date) OVER (PARTITION BY anm_id ORDER BY join_date ASC NULLS LAST, facility_id) AS next_join_date
FROM p
"""

BIRTH_REGISTRATION_DELAY_SQL = """
WITH k AS (SELECT DISTINCT rch_id_child, facility_id, date_of_reg - dob AS delay FROM delivery_outcome
           WHERE dob IS NOT NULL AND date_of_reg IS NOT NULL)
SELECT coalesce(f.facility_type, 'unknown') AS facility_type, count(*) AS children,
       avg(k.delay) AS mean_delay_days, CAST(count_if(k.delay < 0) AS BIGINT) AS before_birth
FROM k LEFT JOIN facility_details f ON f.facility_id = k.facility_id
GROUP BY 1
"""

_KG = """CASE WHEN abs(CAST(birth_weight AS DOUBLE)) >= 100 THEN abs(CAST(birth_weight AS DOUBLE)) / 1000.0
              ELSE abs(CAST(birth_weight AS DOUBLE)) END"""

LOW_BIRTH_WEIGHT_RATE_SQL = f"""
WITH k AS (SELECT DISTINCT rch_id_child, facility_id, CAST(year(dob) AS INTEGER) AS birth_year,
                  {_KG} AS kg FROM delivery_outcome),
w AS (SELECT * FROM k WHERE birth_year IS NOT NULL AND kg > 0 AND kg <= 10)
SELECT facility_id, birth_year, count(*) AS weighed, CAST(count_if(kg < 2.5) AS BIGINT) AS low,
       CAST(count_if(kg < 2.5) AS DOUBLE) / count(*) AS rate
FROM w GROUP BY 1, 2
"""

SEX_RATIO_AT_BIRTH_SQL = """
WITH k AS (SELECT DISTINCT rch_id_child, CAST(year(dob) AS INTEGER) AS birth_year,
    CASE WHEN sex_of_infant IN ('Male','male','m','mal','Mal','MALE','mALE','MaLe','MAL','M') THEN 'male'
         WHEN sex_of_infant IN ('Female','female','f','FEMALE','Femal','femal','FEMAl','FEMAL','F') THEN 'female'
         WHEN sex_of_infant IS NOT NULL THEN 'other' ELSE 'unknown' END AS s
  FROM delivery_outcome WHERE dob IS NOT NULL)
SELECT birth_year, CAST(count_if(s = 'male') AS BIGINT) AS males,
       CAST(count_if(s = 'female') AS BIGINT) AS females,
       CAST(count_if(s = 'other') AS BIGINT) AS other, CAST(count_if(s = 'unknown') AS BIGINT) AS unknown,
       CASE WHEN count_if(s = 'male') > 0
            THEN 1000.0 * count_if(s = 'female') / count_if(s = 'male') END AS ratio
FROM k GROUP BY 1
"""

AGE_AT_DOSE_PERCENTILES_SQL = """
WITH d AS (SELECT DISTINCT immunization_id, rch_id_child, vaccine_id, date_of_vaccination
           FROM child_vaccination WHERE date_of_vaccination IS NOT NULL),
b AS (SELECT DISTINCT rch_id_child, dob FROM delivery_outcome WHERE dob IS NOT NULL),
a AS (SELECT d.vaccine_id, d.date_of_vaccination - b.dob AS age FROM d JOIN b USING (rch_id_child)),
r AS (SELECT vaccine_id, age,
             row_number() OVER (PARTITION BY vaccine_id ORDER BY age) AS rn,
             count(*) OVER (PARTITION BY vaccine_id) AS n
      FROM a WHERE age >= 0)
SELECT vaccine_id, max(n) AS doses,
       CAST(min(age) FILTER (WHERE rn * 2 >= n) AS INTEGER) AS p50_days,
       CAST(min(age) FILTER (WHERE rn * 10 >= n * 9) AS INTEGER) AS p90_days
FROM r GROUP BY 1
"""

MONTHLY_REGISTRATIONS_SQL = """
WITH c AS (SELECT CAST(date_trunc('month', registration_date) AS DATE) AS month,
                  count(DISTINCT rch_id_women) AS n FROM eligible_couple
           WHERE registration_date IS NOT NULL GROUP BY 1),
p AS (SELECT CAST(date_trunc('month', CAST(create_ts AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month,
             count(DISTINCT pregnancy_id) AS n FROM pregnant_women
      WHERE create_ts IS NOT NULL GROUP BY 1),
b AS (SELECT CAST(date_trunc('month', dob) AS DATE) AS month,
             count(DISTINCT rch_id_child) AS n FROM delivery_outcome WHERE dob IS NOT NULL GROUP BY 1),
m AS (SELECT month FROM c UNION SELECT month FROM p UNION SELECT month FROM b)
SELECT m.month, coalesce(c.n, 0) AS couples, coalesce(p.n, 0) AS pregnancies, coalesce(b.n, 0) AS births
FROM m LEFT JOIN c USING (month) LEFT JOIN p USING (month) LEFT JOIN b USING (month)
"""

IMMUNIZATION_COVERAGE_SQL = """
WITH k AS (SELECT DISTINCT rch_id_child, CAST(year(dob) AS INTEGER) AS birth_year
           FROM delivery_outcome WHERE dob IS NOT NULL),
y AS (SELECT birth_year, count(*) AS children FROM k GROUP BY 1),
v AS (SELECT DISTINCT vaccine_id FROM vaccine_details),
g AS (SELECT k.birth_year, x.vaccine_id, count(*) AS vaccinated
      FROM (SELECT DISTINCT rch_id_child, vaccine_id FROM child_vaccination) x
      JOIN k USING (rch_id_child) GROUP BY 1, 2)
SELECT y.birth_year, v.vaccine_id, y.children, coalesce(g.vaccinated, 0) AS vaccinated,
       CAST(coalesce(g.vaccinated, 0) AS DOUBLE) / y.children AS coverage
FROM y CROSS JOIN v LEFT JOIN g ON g.birth_year = y.birth_year AND g.vaccine_id = v.vaccine_id
"""

PENTA_DROPOUT_SQL = """
WITH p1 AS (SELECT DISTINCT vaccine_id FROM vaccine_details WHERE lower(trim(vaccine_name)) = 'penta-1'),
p3 AS (SELECT DISTINCT vaccine_id FROM vaccine_details WHERE lower(trim(vaccine_name)) = 'penta-3'),
k AS (SELECT DISTINCT rch_id_child, facility_id FROM delivery_outcome),
s AS (SELECT k.facility_id, k.rch_id_child,
        EXISTS (SELECT 1 FROM child_vaccination v WHERE v.rch_id_child = k.rch_id_child
                AND v.vaccine_id IN (SELECT vaccine_id FROM p1)) AS has1,
        EXISTS (SELECT 1 FROM child_vaccination v WHERE v.rch_id_child = k.rch_id_child
                AND v.vaccine_id IN (SELECT vaccine_id FROM p3)) AS has3
      FROM k)
SELECT facility_id, count(*) AS penta1, CAST(count_if(has3) AS BIGINT) AS penta3,
       CAST(count(*) - count_if(has3) AS DOUBLE) / count(*) AS dropout_rate
FROM s WHERE has1 GROUP BY 1
"""

VACCINE_BATCH_EXPIRY_SQL = """
SELECT vaccine_id,
  CAST(count_if(expiry_date <= DATE '2020-06-30') AS BIGINT) AS expired,
  CAST(count_if(expiry_date > DATE '2020-06-30' AND expiry_date <= DATE '2020-06-30' + INTERVAL 90 DAY) AS BIGINT) AS expiring_90d,
  CAST(count_if(expiry_date > DATE '2020-06-30' + INTERVAL 90 DAY) AS BIGINT) AS valid,
  CAST(count_if(expiry_date IS NULL) AS BIGINT) AS unknown
FROM vaccine_details GROUP BY 1
"""

FACILITY_RANK_IN_DISTRICT_SQL = """
WITH d AS (SELECT DISTINCT immunization_id, facility_id FROM child_vaccination),
c AS (SELECT f.district, d.facility_id, count(*) AS doses FROM d JOIN facility_details f
      ON f.facility_id = d.facility_id GROUP BY 1, 2),
r AS (SELECT district, facility_id, doses,
        CAST(rank() OVER (PARTITION BY district ORDER BY doses DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10
"""

FACILITY_ROLLUP_SQL = """
WITH d AS (SELECT DISTINCT v.immunization_id, f.district, f.block, f.facility_id
           FROM child_vaccination v JOIN facility_details f ON f.facility_id = v.facility_id)
SELECT 'facility' AS level, district, block, facility_id, count(*) AS doses FROM d GROUP BY 2, 3, 4
UNION ALL SELECT 'block', district, block, NULL, count(*) FROM d GROUP BY 2, 3
UNION ALL SELECT 'district', district, NULL, NULL, count(*) FROM d GROUP BY 2
UNION ALL SELECT 'state', NULL, NULL, NULL, count(*) FROM d
"""

VACCINE_STOCK_USAGE_SQL = """
WITH d AS (SELECT DISTINCT immunization_id, batch_no, facility_id, date_of_vaccination
           FROM child_vaccination WHERE batch_no IS NOT NULL),
b AS (SELECT DISTINCT batch_no, vaccine_id, expiry_date FROM vaccine_details)
SELECT d.batch_no, d.facility_id, b.vaccine_id, count(*) AS doses,
       min(d.date_of_vaccination) AS first_use, max(d.date_of_vaccination) AS last_use,
       CAST(coalesce(count_if(d.date_of_vaccination > b.expiry_date), 0) AS BIGINT) AS used_after_expiry
FROM d LEFT JOIN b ON b.batch_no = d.batch_no
GROUP BY 1, 2, 3
"""


# A count is 0, not NULL, for a group whose condition is never known.
AGE_AT_DOSE_PERCENTILES_SQL = zero_count_if(AGE_AT_DOSE_PERCENTILES_SQL)
ASHA_CASELOAD_SQL = zero_count_if(ASHA_CASELOAD_SQL)
BIRTH_REGISTRATION_DELAY_SQL = zero_count_if(BIRTH_REGISTRATION_DELAY_SQL)
CHILDREN_PER_MOTHER_SQL = zero_count_if(CHILDREN_PER_MOTHER_SQL)
CHILDREN_WITHOUT_DOSES_SQL = zero_count_if(CHILDREN_WITHOUT_DOSES_SQL)
COUPLES_WITHOUT_PREGNANCY_SQL = zero_count_if(COUPLES_WITHOUT_PREGNANCY_SQL)
CUMULATIVE_DOSES_BY_FACILITY_SQL = zero_count_if(CUMULATIVE_DOSES_BY_FACILITY_SQL)
DOSES_BY_FACILITY_MONTH_SQL = zero_count_if(DOSES_BY_FACILITY_MONTH_SQL)
DUPLICATE_DOSE_ENTRIES_SQL = zero_count_if(DUPLICATE_DOSE_ENTRIES_SQL)
EXPIRED_BATCH_USE_SQL = zero_count_if(EXPIRED_BATCH_USE_SQL)
FACILITY_RANK_IN_DISTRICT_SQL = zero_count_if(FACILITY_RANK_IN_DISTRICT_SQL)
FACILITY_ROLLUP_SQL = zero_count_if(FACILITY_ROLLUP_SQL)
IMMUNIZATION_COVERAGE_SQL = zero_count_if(IMMUNIZATION_COVERAGE_SQL)
LATE_ENTRY_REPORT_SQL = zero_count_if(LATE_ENTRY_REPORT_SQL)
LOW_BIRTH_WEIGHT_RATE_SQL = zero_count_if(LOW_BIRTH_WEIGHT_RATE_SQL)
MONTHLY_REGISTRATIONS_SQL = zero_count_if(MONTHLY_REGISTRATIONS_SQL)
ORPHAN_DOSES_SQL = zero_count_if(ORPHAN_DOSES_SQL)
PENTA_DROPOUT_SQL = zero_count_if(PENTA_DROPOUT_SQL)
POSSIBLE_DUPLICATE_CHILDREN_SQL = zero_count_if(POSSIBLE_DUPLICATE_CHILDREN_SQL)
SEX_RATIO_AT_BIRTH_SQL = zero_count_if(SEX_RATIO_AT_BIRTH_SQL)
VACCINE_BATCH_EXPIRY_SQL = zero_count_if(VACCINE_BATCH_EXPIRY_SQL)
VACCINE_STOCK_USAGE_SQL = zero_count_if(VACCINE_STOCK_USAGE_SQL)
WORKER_POSTING_HISTORY_SQL = zero_count_if(WORKER_POSTING_HISTORY_SQL)
