"""Records about single children: health cards, due doses, and an extract that names nobody."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaxlake.functions.rules import clean_name, recode_sex, strip_phone_prefix

#: Folders that a table of health cards is split into; one look-up reads a single folder.
CARD_GROUPS = 64

#: Rows of the extract that one task writes at once.
PIECE = 100_000


# ------------------------------------------------------------------ health cards


def child_health_cards(deliveries: DataFrame, vaccinations: DataFrame, schedule: DataFrame) -> DataFrame:
    """One row per child with all its doses in order of date (unknown dates last) and vaccine.

    Doses equal in vaccine and date are one, that of the least ``immunization_id``.
    """
    names = schedule.select("vaccine_id", "dose_name")
    least = F.min(F.struct("immunization_id", "batch_no", "facility_id")).alias("dose")
    once = vaccinations.groupBy("rch_id_child", "vaccine_id", "date_of_vaccination").agg(least).join(names, "vaccine_id", "left")
    fields = "vaccine_id", "dose_name", "date_of_vaccination", "dose.batch_no", "dose.facility_id"
    order = F.struct(F.col("date_of_vaccination").isNull().alias("undated"), F.col("date_of_vaccination").alias("day"), F.col("vaccine_id").alias("vaccine"), F.struct(*fields).alias("dose"))
    histories = once.groupBy("rch_id_child").agg(F.transform(F.sort_array(F.collect_list(order)), lambda x: x["dose"]).alias("doses"))
    children = deliveries.select("rch_id_child", "rch_id_women", clean_name("child_name").alias("child_name"), "dob").distinct()
    none = F.array().cast(histories.schema["doses"].dataType)
    return children.join(histories, "rch_id_child", "left").withColumn("doses", F.coalesce("doses", none))


def _card_group(child) -> F.Column:
    return F.pmod(F.xxhash64(child.cast("long")), F.lit(CARD_GROUPS)).cast("int")


def write_cards(cards: DataFrame, path: str) -> None:
    """Store cards so that one child's is found by reading one folder, and in it few row groups."""
    grouped = cards.withColumn("card_group", _card_group(F.col("rch_id_child")))
    spread = grouped.repartition("card_group", F.pmod(F.hash("rch_id_child"), F.lit(8)))
    spread.sortWithinPartitions("card_group", "rch_id_child").write.mode("errorifexists").partitionBy("card_group").parquet(path)


def read_card(spark: SparkSession, path: str, child: int) -> DataFrame:
    """The stored card of one child."""
    group = spark.range(1).select(_card_group(F.lit(child)).alias("g")).first()["g"]
    return spark.read.parquet(path).where((F.col("card_group") == group) & (F.col("rch_id_child") == child)).drop("card_group")


# ---------------------------------------------------------------------- due doses


def vaccination_due_list(
    deliveries: DataFrame, vaccinations: DataFrame, schedule: DataFrame, couples: DataFrame,
    as_of: _dt.date = _dt.date(2020, 6, 30), ahead: int = 30,
) -> DataFrame:
    """Doses that are due by ``ahead`` days after ``as_of``, not yet entered, and may still be given."""
    last = F.col("due_age_days") + F.col("max_delay_days")
    plan = schedule.select("vaccine_id", "due_age_days", last.alias("last_age_days"))
    children = deliveries.select("rch_id_child", "rch_id_women", "facility_id", "dob").where("dob is not null").distinct()
    age = F.datediff(F.lit(as_of), "dob")
    open_now = (F.col("due_age_days") <= age + ahead) & (F.col("last_age_days").isNull() | (F.col("last_age_days") >= age))
    due = children.join(plan, open_now).join(vaccinations.select("rch_id_child", "vaccine_id"), ["rch_id_child", "vaccine_id"], "left_anti")
    mothers = couples.select("rch_id_women", "asha_id", strip_phone_prefix("women_mobile").alias("mobile")).distinct()
    due_date = F.date_add("dob", F.col("due_age_days"))
    return due.join(mothers, "rch_id_women", "left").select(
        "rch_id_child", "vaccine_id", due_date.alias("due_date"), F.date_add("dob", F.col("last_age_days")).alias("last_date"),
        (due_date < F.lit(as_of)).alias("overdue"), "facility_id", "asha_id", "mobile",
    )


# ------------------------------------------------------------------------ extract


def deidentified_extract(deliveries: DataFrame, vaccinations: DataFrame, facilities: DataFrame, k: int = 10) -> DataFrame:
    """``birth_year, district, sex, vaccines`` per child, each combination of the first three at least ``k`` times.

    Rarer combinations first lose their district; those still too rare are left out.  Equal rows are
    kept as one with a count until the end, so no group is too large for a task and the order of the
    output says nothing about the source.
    """
    sex = recode_sex("sex_of_infant")
    children = deliveries.select("rch_id_child", F.year("dob").alias("birth_year"), "facility_id", F.when(sex.isin("M", "F"), sex).alias("sex")).distinct()
    places = facilities.select("facility_id", "district").distinct()
    counts = vaccinations.select("rch_id_child", "vaccine_id").distinct().groupBy("rch_id_child").agg(F.count(F.lit(1)).alias("vaccines"))
    described = children.join(places, "facility_id", "left").join(counts, "rch_id_child", "left").withColumn("vaccines", F.coalesce("vaccines", F.lit(0)).cast("long"))
    group = Window.partitionBy("birth_year", "district", "sex")
    cells = described.groupBy("birth_year", "district", "sex", "vaccines").agg(F.count(F.lit(1)).alias("n"))
    coarse = cells.withColumn("size", F.sum("n").over(group)).withColumn("district", F.when(F.col("size") >= k, F.col("district")))
    kept = coarse.withColumn("size", F.sum("n").over(group)).where(F.col("size") >= k)
    pieces = kept.withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(PIECE)))).repartition("birth_year", "district", "sex", "vaccines", "piece")
    copies = F.sequence(F.lit(1), F.least(F.col("n") - F.col("piece"), F.lit(PIECE)))
    return pieces.select("birth_year", "district", "sex", "vaccines", F.explode(copies)).drop("col")


# ------------------------------------------------------------ reference SQL

CHILD_HEALTH_CARDS_SQL = """
WITH d AS (
  SELECT rch_id_child, vaccine_id, date_of_vaccination, arg_min(struct_pack(b := batch_no, f := facility_id), immunization_id) AS r
  FROM child_vaccination GROUP BY ALL),
h AS (
  SELECT rch_id_child, list({'vaccine_id': vaccine_id, 'dose_name': dose_name, 'date_of_vaccination': date_of_vaccination,
                             'batch_no': r.b, 'facility_id': r.f} ORDER BY date_of_vaccination NULLS LAST, vaccine_id) AS doses
  FROM d LEFT JOIN vaccine_schedule USING (vaccine_id) GROUP BY rch_id_child)
SELECT c.rch_id_child, rch_id_women, translate(child_name, '-+.^:,@#$%&*', '') AS child_name, dob, coalesce(doses, []) AS doses
FROM (SELECT DISTINCT rch_id_child, rch_id_women, child_name, dob FROM delivery_outcome) c LEFT JOIN h USING (rch_id_child)
"""

VACCINATION_DUE_LIST_SQL = """
WITH c AS (SELECT DISTINCT rch_id_child, rch_id_women, facility_id, dob FROM delivery_outcome WHERE dob IS NOT NULL),
d AS (SELECT c.*, vaccine_id, dob + due_age_days AS due_date, dob + due_age_days + max_delay_days AS last_date FROM c, vaccine_schedule),
m AS (SELECT DISTINCT rch_id_women, asha_id, women_mobile FROM eligible_couple)
SELECT rch_id_child, vaccine_id, due_date, last_date, due_date < DATE '2020-06-30' AS overdue, facility_id, asha_id,
  CASE WHEN length(women_mobile) > 10 AND left(women_mobile, length(women_mobile) - 10) IN ('+91', '91', '0', '(91)', '091', '91-', '91 ')
       THEN right(women_mobile, 10) ELSE women_mobile END AS mobile
FROM d LEFT JOIN m USING (rch_id_women)
WHERE due_date <= DATE '2020-07-30' AND (last_date IS NULL OR last_date >= DATE '2020-06-30')
  AND NOT EXISTS (SELECT 1 FROM child_vaccination v WHERE v.rch_id_child = d.rch_id_child AND v.vaccine_id = d.vaccine_id)
"""

DEIDENTIFIED_EXTRACT_SQL = """
WITH c AS (
  SELECT DISTINCT rch_id_child, CAST(year(dob) AS INTEGER) AS birth_year, facility_id,
    CASE WHEN sex_of_infant IN ('Male', 'male', 'm', 'mal', 'Mal', 'MALE', 'mALE', 'MaLe', 'MAL', 'M') THEN 'M'
         WHEN sex_of_infant IN ('Female', 'female', 'f', 'FEMALE', 'Femal', 'femal', 'FEMAl', 'FEMAL', 'F') THEN 'F' END AS sex
  FROM delivery_outcome),
r AS (
  SELECT birth_year, f.district, sex,
    (SELECT count(DISTINCT vaccine_id) FROM child_vaccination v WHERE v.rch_id_child = c.rch_id_child) AS vaccines
  FROM c LEFT JOIN facility_details f USING (facility_id)),
s AS (SELECT birth_year, CASE WHEN count(*) OVER (PARTITION BY birth_year, district, sex) >= 10 THEN district END AS district, sex, vaccines FROM r)
SELECT * FROM s QUALIFY count(*) OVER (PARTITION BY birth_year, district, sex) >= 10
"""
