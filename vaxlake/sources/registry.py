"""The registry's eight operational source tables and two control logs.

For each source this module records the columns a load requires (extra
columns are allowed and passed through), the column read as its key, and the
name it lands under in the raw zone.  ``read_table`` is the one place that
turns a folder of Parquet files into DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class SourceTable:
    name: str
    columns: tuple[str, ...]
    key: str
    landing_name: str
    #: Columns besides ``key`` that tell one record from another.
    more_keys: tuple[str, ...] = ()

    @property
    def required(self) -> tuple[str, ...]:
        return self.columns

    @property
    def record_key(self) -> tuple[str, ...]:
        return (self.key, *self.more_keys)


_STAMPS = ("create_ts", "update_ts")

SOURCES: dict[str, SourceTable] = {
    t.name: t
    for t in (
        SourceTable(
            "eligible_couple",
            (
                "rch_id_women", "women_name", "age_at_regn", "husband_name",
                "women_education", "women_occupation", "husband_education",
                "husband_occupation", "family_annual_income", "no_of_children",
                "women_mobile", "husband_mobile", "religion", "caste", "aadhar_number",
                "facility_id", "asha_id", "anm_id", "registration_date",
            ) + _STAMPS,
            "rch_id_women",
            "eligible_couple",
        ),
        SourceTable(
            "pregnant_women",
            (
                "pregnancy_id", "rch_id_women", "dob", "lmp_date", "edd_date",
                "facility_id", "anm_id", "asha_id",
            ) + _STAMPS,
            "pregnancy_id",
            "pregnant_women",
        ),
        SourceTable(
            "delivery_outcome",
            (
                "rch_id_child", "child_name", "rch_id_women", "date_of_reg",
                "sex_of_infant", "dob", "birth_weight", "facility_id", "pregnancy_id",
            ) + _STAMPS,
            "rch_id_child",
            "child_details",
        ),
        SourceTable(
            "child_vaccination",
            (
                "immunization_id", "rch_id_child", "vaccine_id", "batch_no",
                "date_of_vaccination", "facility_id", "anm_id", "asha_id", "remarks",
            ) + _STAMPS,
            "immunization_id",
            "child_vaccination_details",
        ),
        SourceTable(
            "asha_details",
            ("asha_id", "asha_name", "dob", "asha_mobile", "address", "facility_id", "join_date")
            + _STAMPS,
            "asha_id",
            "asha_details",
            ("facility_id",),
        ),
        SourceTable(
            "anm_details",
            ("anm_id", "anm_name", "dob", "anm_mobile", "address", "facility_id", "join_date")
            + _STAMPS,
            "anm_id",
            "anm_details",
            ("facility_id",),
        ),
        SourceTable(
            "facility_details",
            (
                "facility_id", "facility_name", "facility_type", "district", "block",
                "phc", "sc", "village",
            ) + _STAMPS,
            "facility_id",
            "facility_details",
        ),
        SourceTable(
            "vaccine_details",
            (
                "vaccine_id", "vaccine_name", "when_to_use", "max_delay", "vaccine_type",
                "vaccine_unit", "batch_no", "date_of_issue", "expiry_date",
            ) + _STAMPS,
            "vaccine_id",
            "vaccine_details",
            ("batch_no",),
        ),
    )
}

# The order in which a load or pull session visits the sources.
SOURCE_ORDER = (
    "eligible_couple",
    "pregnant_women",
    "delivery_outcome",
    "child_vaccination",
    "asha_details",
    "anm_details",
    "facility_details",
    "vaccine_details",
)

CONTROL_COLUMNS = {
    "dag_inf": ("dagid", "dagrundate", "tablename", "ts"),
    "dag_log": ("id", "dag_id", "run_time"),
}


class MissingColumnsError(ValueError):
    """A source lacks columns that the load requires."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def missing_columns(df: DataFrame, name: str) -> list[str]:
    present = set(df.columns)
    wanted = SOURCES[name].required if name in SOURCES else CONTROL_COLUMNS[name]
    return [c for c in wanted if c not in present]


def require_columns(df: DataFrame, name: str) -> DataFrame:
    """Return ``df`` unchanged, or fail when a required column is absent."""
    missing = missing_columns(df, name)
    if missing:
        raise MissingColumnsError(f"{name} lacks required columns: {', '.join(missing)}")
    return df


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return require_columns(read_table(spark, data_dir, name), name)
