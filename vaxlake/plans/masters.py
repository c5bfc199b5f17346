"""Builders of the intermediate mother table and the eleven published tables.

Each builder is one declarative plan from source DataFrames to the published
shape.  The row-wise builders (child, worker, facility, vaccine and
immunization tables) are single projections with no shuffle; the mother
tables need two equi-joins and the mappings and date dimension one
aggregation each.  The ``*_SQL`` constants state the same results in DuckDB
SQL over tables named after the sources; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxlake.functions.rules import (
    STATE_NAME,
    clean_name,
    date_key,
    display_date,
    holiday_flag,
    override_where,
    phone_prefix_hit,
    prefix_id,
    recode_sex,
    repair_sign,
    strip_phone_prefix,
    weekday_name,
)
from vaxlake.operators.relational import (
    add_constants,
    join_couple_pregnancy,
    join_mother_child,
    project_rename,
)

MOTHER_BASE_COLUMNS = [
    ("rch_mother_id", "rch_id_women"),
    ("mother_name", "women_name"),
    ("age_at_regn", "age_at_regn"),
    ("husband_name", "husband_name"),
    ("mother_education", "women_education"),
    ("mother_occupation", "women_occupation"),
    ("mother_dob", "pregnancy_dob"),
    ("husband_education", "husband_education"),
    ("husband_occupation", "husband_occupation"),
    ("family_annual_income", "family_annual_income"),
    ("no_of_children", "no_of_children"),
    ("mother_mobile", "women_mobile"),
    ("husband_mobile", "husband_mobile"),
    ("religion", "religion"),
    ("caste", "caste"),
    ("aadhar_number", "aadhar_number"),
]

MOTHER_MASTER_ORDER = [
    "rch_mother_id", "mother_name", "mother_dob", "age_at_regn", "husband_name",
    "mother_education", "mother_occupation", "husband_education", "husband_occupation",
    "family_annual_income", "no_of_children", "mother_mobile", "husband_mobile",
    "religion", "caste", "ration_number", "scheme_name", "aadhar_number",
]


def mother_base(couples: DataFrame, pregnancies: DataFrame) -> DataFrame:
    """Couples joined with their pregnancies, renamed, plus two constant fields.

    One row per matching (couple row, pregnancy row) pair; ``mother_dob`` is
    the pregnancy row's date of birth and stays a date.
    """
    joined = join_couple_pregnancy(couples, pregnancies)
    return add_constants(
        project_rename(joined, MOTHER_BASE_COLUMNS),
        {"scheme_name": "No Scheme", "ration_number": "NA"},
    )


def mother_joined(
    couples: DataFrame, pregnancies: DataFrame, deliveries: DataFrame, fan_out: bool = True
) -> DataFrame:
    """Mother base rows that have a delivery, before any repair."""
    return join_mother_child(mother_base(couples, pregnancies), deliveries, fan_out=fan_out)


def cleanse_mothers(joined: DataFrame) -> DataFrame:
    """Format the birth date, strip both phones and clean the mother's name."""
    fixed = joined.withColumns(
        {
            "mother_dob": display_date("mother_dob"),
            "mother_mobile": strip_phone_prefix("mother_mobile"),
            "husband_mobile": strip_phone_prefix("husband_mobile"),
            "mother_name": clean_name("mother_name"),
        }
    )
    return fixed.select(*MOTHER_MASTER_ORDER)


def mother_master(
    couples: DataFrame, pregnancies: DataFrame, deliveries: DataFrame, fan_out: bool = True
) -> DataFrame:
    """Cleansed mother master: one row per (mother base row, delivery) pair.

    With ``fan_out=False`` each mother base row with a delivery appears once.
    """
    return cleanse_mothers(mother_joined(couples, pregnancies, deliveries, fan_out))


def mother_mobile_hits(joined: DataFrame) -> Column:
    """Audit expression over joined mother rows: phone cells the repair changes."""
    return F.count_if(phone_prefix_hit("mother_mobile")) + F.count_if(
        phone_prefix_hit("husband_mobile")
    )


def child_master(deliveries: DataFrame) -> DataFrame:
    """Cleansed child master: one projection over delivery outcomes."""
    return deliveries.select(
        F.col("rch_id_child").alias("rch_child_id"),
        clean_name("child_name").alias("child_name"),
        F.col("rch_id_women").alias("rch_mother_id"),
        display_date("date_of_reg").alias("enrollment_date"),
        recode_sex("sex_of_infant").alias("child_sex"),
        display_date("dob").alias("child_dob"),
        repair_sign("birth_weight").alias("birth_weight"),
        prefix_id("facility_id").alias("delivery_facility_id"),
        prefix_id("facility_id").alias("resident_facility_id"),
    )


def worker_master(workers: DataFrame, role: str) -> DataFrame:
    """ANM or ASHA master: formatted birth date, stripped phone, cleaned name.

    ``role`` is ``anm`` or ``asha`` and names the id, name and mobile columns.
    """
    return workers.select(
        F.col(f"{role}_id"),
        clean_name(f"{role}_name").alias(f"{role}_name"),
        display_date("dob").alias(f"{role}_dob"),
        strip_phone_prefix(f"{role}_mobile").alias(f"{role}_mobile"),
        F.col("address").alias(f"{role}_address"),
    )


def anm_master(anm: DataFrame) -> DataFrame:
    return worker_master(anm, "anm")


def asha_master(asha: DataFrame) -> DataFrame:
    return worker_master(asha, "asha")


def facility_mapping(workers: DataFrame, role: str) -> DataFrame:
    """Distinct postings ``(facility_id, <role>_id, join_date)`` with prefixed facility ids."""
    return workers.select(
        prefix_id("facility_id").alias("facility_id"), F.col(f"{role}_id"), F.col("join_date")
    ).distinct()


def anm_facility_mapping(anm: DataFrame) -> DataFrame:
    return facility_mapping(anm, "anm")


def asha_facility_mapping(asha: DataFrame) -> DataFrame:
    return facility_mapping(asha, "asha")


def facility_master(facilities: DataFrame) -> DataFrame:
    return facilities.select(
        prefix_id("facility_id").alias("facility_id"),
        "facility_name",
        "facility_type",
        F.lit(STATE_NAME).alias("state"),
        "district",
        "block",
        "phc",
        "sc",
        "village",
    )


def vaccine_stock(vaccines: DataFrame) -> DataFrame:
    return vaccines.select(
        "vaccine_id",
        "batch_no",
        display_date("date_of_issue").alias("date_of_issue"),
        display_date("expiry_date").alias("expiry_date"),
    )


def vaccine_master(vaccines: DataFrame, override_name: str = "BCG", override_delay: str = "4 months") -> DataFrame:
    """Vaccine rows with the dosage renamed and a fixed maximum delay for one vaccine name.

    The name match is exact (case and spaces matter) and applies even when
    the source delay is NULL.
    """
    return vaccines.select(
        "vaccine_id",
        "vaccine_name",
        "when_to_use",
        override_where("max_delay", F.col("vaccine_name") == F.lit(override_name), override_delay).alias(
            "max_delay"
        ),
        "vaccine_type",
        F.col("vaccine_unit").alias("vaccine_dosage"),
    )


def child_immunization(vaccinations: DataFrame) -> DataFrame:
    """Every dose row in source column order, with prefixed facility id and display date."""
    return vaccinations.withColumns(
        {
            "facility_id": prefix_id("facility_id"),
            "date_of_vaccination": display_date("date_of_vaccination"),
        }
    )


def date_rows(dates: DataFrame, col: str = "date_of_vaccination") -> DataFrame:
    """Date dimension columns for a DataFrame holding one date column."""
    d = F.col(col)
    return dates.select(
        d.alias("date_of_vaccination"),
        date_key(d).alias("date_id"),
        F.year(d).alias("year_value"),
        F.month(d).alias("month_value"),
        F.dayofmonth(d).alias("date_value"),
        weekday_name(d).alias("day_of_date"),
        holiday_flag(d).alias("holiday"),
    )


def date_dimension(vaccinations: DataFrame) -> DataFrame:
    """One row per observed, non-NULL vaccination date (not a full calendar)."""
    dates = (
        vaccinations.select("date_of_vaccination")
        .filter(F.col("date_of_vaccination").isNotNull())
        .distinct()
    )
    return date_rows(dates)


def immunization_with_date_key(vaccinations: DataFrame, dimension: DataFrame | None = None) -> DataFrame:
    """The immunization fact keyed to the date dimension through its display date text.

    With no ``dimension`` the dimension is the one built from these same
    doses, which holds every non-NULL date, so the lookup reduces to a
    projection of rows with a date: no second scan and no shuffle.  A stored
    (for example accumulated) dimension is joined on the parsed date.
    """
    fact = child_immunization(vaccinations).select(
        "immunization_id",
        "rch_id_child",
        "vaccine_id",
        "facility_id",
        F.to_date("date_of_vaccination", "dd-MMM-yyyy").alias("date_of_vaccination"),
    )
    out = ["immunization_id", "rch_id_child", "vaccine_id", "facility_id",
           "date_id", "year_value", "month_value", "holiday"]
    if dimension is None:
        return fact.filter(F.col("date_of_vaccination").isNotNull()).select(
            "immunization_id", "rch_id_child", "vaccine_id", "facility_id",
            date_key("date_of_vaccination").alias("date_id"),
            F.year("date_of_vaccination").alias("year_value"),
            F.month("date_of_vaccination").alias("month_value"),
            holiday_flag("date_of_vaccination").alias("holiday"),
        )
    dim = dimension.select("date_of_vaccination", "date_id", "year_value", "month_value", "holiday")
    return fact.join(dim, "date_of_vaccination", "inner").select(*out)


# ------------------------------------------------------------ reference SQL

_PHONE_LIST = "('+91', '91', '0', '(91)', '091', '91-', '91 ')"


def _strip_sql(c: str) -> str:
    return (
        f"CASE WHEN length({c}) > 10 AND left({c}, length({c}) - 10) IN {_PHONE_LIST} "
        f"THEN right({c}, 10) ELSE {c} END"
    )


_CLEAN = "translate({c}, '-+.^:,@#$%&*', '')"
_DISPLAY = "strftime({c}, '%d-%b-%Y')"
_SEX = (
    "CASE WHEN {c} IN ('Male','male','m','mal','Mal','MALE','mALE','MaLe','MAL') THEN 'M' "
    "WHEN {c} IN ('Female','female','f','FEMALE','Femal','femal','FEMAl','FEMAL') THEN 'F' "
    "ELSE {c} END"
)

MOTHER_BASE_SQL = """
SELECT c.rch_id_women AS rch_mother_id, c.women_name AS mother_name, c.age_at_regn,
       c.husband_name, c.women_education AS mother_education,
       c.women_occupation AS mother_occupation, p.dob AS mother_dob,
       c.husband_education, c.husband_occupation, c.family_annual_income,
       c.no_of_children, c.women_mobile AS mother_mobile, c.husband_mobile,
       c.religion, c.caste, c.aadhar_number,
       'No Scheme' AS scheme_name, 'NA' AS ration_number
FROM eligible_couple c JOIN pregnant_women p ON c.rch_id_women = p.rch_id_women
"""

_MOTHER_SELECT = f"""
SELECT b.rch_mother_id, {_CLEAN.format(c='b.mother_name')} AS mother_name,
       {_DISPLAY.format(c='b.mother_dob')} AS mother_dob, b.age_at_regn, b.husband_name,
       b.mother_education, b.mother_occupation, b.husband_education, b.husband_occupation,
       b.family_annual_income, b.no_of_children,
       {_strip_sql('b.mother_mobile')} AS mother_mobile,
       {_strip_sql('b.husband_mobile')} AS husband_mobile,
       b.religion, b.caste, b.ration_number, b.scheme_name, b.aadhar_number
"""

MOTHER_MASTER_SQL = f"""
WITH b AS ({MOTHER_BASE_SQL})
{_MOTHER_SELECT}
FROM b JOIN delivery_outcome d ON b.rch_mother_id = d.rch_id_women
"""

MOTHER_MASTER_DISTINCT_SQL = f"""
WITH b AS ({MOTHER_BASE_SQL})
{_MOTHER_SELECT}
FROM b WHERE EXISTS (SELECT 1 FROM delivery_outcome d WHERE d.rch_id_women = b.rch_mother_id)
"""

CHILD_MASTER_SQL = f"""
SELECT rch_id_child AS rch_child_id, {_CLEAN.format(c='child_name')} AS child_name,
       rch_id_women AS rch_mother_id, {_DISPLAY.format(c='date_of_reg')} AS enrollment_date,
       {_SEX.format(c='sex_of_infant')} AS child_sex, {_DISPLAY.format(c='dob')} AS child_dob,
       CAST(abs(birth_weight) AS FLOAT) AS birth_weight,
       '02' || facility_id AS delivery_facility_id, '02' || facility_id AS resident_facility_id
FROM delivery_outcome
"""


def _worker_sql(role: str) -> str:
    return f"""
SELECT {role}_id, {_CLEAN.format(c=f'{role}_name')} AS {role}_name,
       {_DISPLAY.format(c='dob')} AS {role}_dob, {_strip_sql(f'{role}_mobile')} AS {role}_mobile,
       address AS {role}_address
FROM {role}_details
"""


ANM_MASTER_SQL = _worker_sql("anm")
ASHA_MASTER_SQL = _worker_sql("asha")

ANM_FACILITY_MAPPING_SQL = (
    "SELECT DISTINCT '02' || facility_id AS facility_id, anm_id, join_date FROM anm_details"
)
ASHA_FACILITY_MAPPING_SQL = (
    "SELECT DISTINCT '02' || facility_id AS facility_id, asha_id, join_date FROM asha_details"
)

FACILITY_MASTER_SQL = """
SELECT '02' || facility_id AS facility_id, facility_name, facility_type,
       'HimachalPradesh' AS state, district, block, phc, sc, village
FROM facility_details
"""

VACCINE_STOCK_SQL = f"""
SELECT vaccine_id, batch_no, {_DISPLAY.format(c='date_of_issue')} AS date_of_issue,
       {_DISPLAY.format(c='expiry_date')} AS expiry_date
FROM vaccine_details
"""

VACCINE_MASTER_SQL = """
SELECT vaccine_id, vaccine_name, when_to_use,
       CASE WHEN vaccine_name = 'BCG' THEN '4 months' ELSE max_delay END AS max_delay,
       vaccine_type, vaccine_unit AS vaccine_dosage
FROM vaccine_details
"""

CHILD_IMMUNIZATION_SQL = f"""
SELECT immunization_id, rch_id_child, vaccine_id, batch_no,
       {_DISPLAY.format(c='date_of_vaccination')} AS date_of_vaccination,
       '02' || facility_id AS facility_id, anm_id, asha_id, remarks, create_ts, update_ts
FROM child_vaccination
"""

DATE_DIMENSION_SQL = """
SELECT d AS date_of_vaccination, strftime(d, '%d%m%Y') AS date_id,
       CAST(year(d) AS INTEGER) AS year_value, CAST(month(d) AS INTEGER) AS month_value,
       CAST(day(d) AS INTEGER) AS date_value, strftime(d, '%a') AS day_of_date,
       CASE WHEN dayofweek(d) = 0 THEN 'yes' ELSE 'no' END AS holiday
FROM (SELECT DISTINCT date_of_vaccination AS d FROM child_vaccination
      WHERE date_of_vaccination IS NOT NULL)
"""

IMMUNIZATION_WITH_DATE_KEY_SQL = """
SELECT v.immunization_id, v.rch_id_child, v.vaccine_id, '02' || v.facility_id AS facility_id,
       strftime(v.date_of_vaccination, '%d%m%Y') AS date_id,
       CAST(year(v.date_of_vaccination) AS INTEGER) AS year_value,
       CAST(month(v.date_of_vaccination) AS INTEGER) AS month_value,
       CASE WHEN dayofweek(v.date_of_vaccination) = 0 THEN 'yes' ELSE 'no' END AS holiday
FROM child_vaccination v
WHERE v.date_of_vaccination IS NOT NULL
"""
