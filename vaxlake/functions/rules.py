"""Cleansing rules as native Spark column expressions.

Every rule here is a function from ``Column`` to ``Column`` so that it stays
inside whole-stage code generation; none needs a Python UDF.  NULL in gives
NULL out unless a rule says otherwise.  The DataFrame-level wrappers at the
bottom apply a rule to several columns in place.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

__all__ = [
    "MALE_SPELLINGS",
    "FEMALE_SPELLINGS",
    "PHONE_PREFIXES",
    "NAME_DELETED_CHARS",
    "NAME_FLAGGED_CLASS",
    "STATE_CODE",
    "STATE_NAME",
    "as_col",
    "display_date",
    "date_key",
    "weekday_name",
    "holiday_flag",
    "prefix_id",
    "repair_sign",
    "recode_sex",
    "phone_prefix_hit",
    "strip_phone_prefix",
    "is_alphabetic",
    "clean_name",
    "has_flagged_chars",
    "override_where",
    "utc_date",
    "timestamp_day",
    "utc_text_to_timestamp",
    "weight_kg",
    "format_dates",
    "prefix_ids",
    "strip_phone_prefixes",
    "clean_names",
    "rewrite_non_null",
]

# Spellings that the sex recoding maps to "M" and to "F"; matching is exact,
# so case and surrounding spaces matter.
MALE_SPELLINGS = ("Male", "male", "m", "mal", "Mal", "MALE", "mALE", "MaLe", "MAL")
FEMALE_SPELLINGS = ("Female", "female", "f", "FEMALE", "Femal", "femal", "FEMAl", "FEMAL")

# Text that may precede the ten-digit mobile number and is stripped off.
PHONE_PREFIXES = ("+91", "91", "0", "(91)", "091", "91-", "91 ")

# Characters deleted from person names (nothing else is changed).
NAME_DELETED_CHARS = "-+.^:,@#$%&*"

# Characters whose presence flags a name for the "Incorrect Value Check" audit.
NAME_FLAGGED_CLASS = "[@!#$%^&*]"

# State code prepended to facility ids, and the state's name on the facility master.
STATE_CODE = "02"
STATE_NAME = "HimachalPradesh"

_MICROS_PER_DAY = 86_400_000_000


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def display_date(c: str | Column) -> Column:
    """Date as display text ``07-Jul-2019`` (English month abbreviation)."""
    return F.date_format(as_col(c), "dd-MMM-yyyy")


def date_key(c: str | Column) -> Column:
    """Date as the text key ``07072019``; the leading zero is kept."""
    return F.date_format(as_col(c), "ddMMyyyy")


def weekday_name(c: str | Column) -> Column:
    """English three-letter weekday, ``Mon`` to ``Sun``."""
    return F.date_format(as_col(c), "EEE")


def holiday_flag(c: str | Column) -> Column:
    """``yes`` on Sundays, ``no`` otherwise; there is no holiday calendar."""
    return F.when(F.dayofweek(as_col(c)) == 1, F.lit("yes")).otherwise(F.lit("no"))


def prefix_id(c: str | Column, prefix: str = STATE_CODE) -> Column:
    """Prepend the state code to an id; no padding, trimming or idempotence check."""
    return F.concat(F.lit(prefix), as_col(c).cast("string"))


def repair_sign(c: str | Column) -> Column:
    """Absolute value as a 32-bit float (no range check)."""
    return F.abs(as_col(c).cast("float"))


def recode_sex(
    c: str | Column,
    male: Sequence[str] = MALE_SPELLINGS,
    female: Sequence[str] = FEMALE_SPELLINGS,
) -> Column:
    """Map the listed spellings to ``M`` or ``F``; anything else is unchanged."""
    col = as_col(c)
    return (
        F.when(col.isin(*male), F.lit("M"))
        .when(col.isin(*female), F.lit("F"))
        .otherwise(col)
    )


def phone_prefix_hit(c: str | Column, prefixes: Sequence[str] = PHONE_PREFIXES) -> Column:
    """True when the text before the last ten characters is exactly a listed prefix.

    NULL for a NULL phone, so that counting with ``count_if`` ignores it.
    """
    col = as_col(c)
    n = F.length(col)
    head = col.substr(F.lit(1), n - F.lit(10))
    return F.when(col.isNull(), F.lit(None).cast("boolean")).otherwise(
        (n > 10) & head.isin(*prefixes)
    )


def strip_phone_prefix(c: str | Column, prefixes: Sequence[str] = PHONE_PREFIXES) -> Column:
    """Keep the last ten characters when :func:`phone_prefix_hit` is true."""
    col = as_col(c)
    last10 = col.substr(F.length(col) - F.lit(9), F.lit(10))
    return F.when(phone_prefix_hit(col, prefixes), last10).otherwise(col)


def is_alphabetic(c: str | Column) -> Column:
    """True when the text is only ASCII letters (or empty)."""
    return ~as_col(c).rlike("[^a-zA-Z]")


def clean_name(c: str | Column, deleted: str = NAME_DELETED_CHARS) -> Column:
    """Delete the listed punctuation characters; no trim or case change."""
    return F.translate(as_col(c), deleted, "")


def has_flagged_chars(c: str | Column, pattern: str = NAME_FLAGGED_CLASS) -> Column:
    """True when the text contains any flagged special character."""
    return as_col(c).rlike(pattern)


def override_where(c: str | Column, predicate: Column, value: str) -> Column:
    """Set ``value`` where ``predicate`` holds (even over NULL), else the text of ``c``."""
    return F.when(predicate, F.lit(value)).otherwise(as_col(c).cast("string"))


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(as_col(c)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def timestamp_day(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text of a timestamp's UTC day (a mark's or a run clock's day)."""
    return F.date_format(utc_date(c), "yyyy-MM-dd")


def utc_text_to_timestamp(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.f]`` text written in UTC into a timestamp."""
    return F.concat(F.trim(as_col(c)), F.lit("Z")).cast("timestamp")


def weight_kg(c: str | Column) -> Column:
    """Birth weight in kilograms: absolute value, read as grams when 100 or more.

    Returns NULL for values that cannot be a newborn's weight (0 or above 10 kg).
    """
    w = F.abs(as_col(c).cast("double"))
    kg = F.when(w >= 100, w / F.lit(1000.0)).otherwise(w)
    return F.when((kg > 0) & (kg <= 10), kg)


# ---------------------------------------------------------------- DataFrame level


def rewrite_non_null(df: DataFrame, cols: Iterable[str], rule) -> DataFrame:
    """Rewrite columns in place with ``rule``; NULL stays NULL."""
    return df.withColumns({c: F.when(F.col(c).isNotNull(), rule(F.col(c))) for c in cols})


def format_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.withColumns({c: display_date(c) for c in cols})


def prefix_ids(df: DataFrame, cols: Iterable[str], prefix: str = STATE_CODE) -> DataFrame:
    return df.withColumns({c: prefix_id(c, prefix) for c in cols})


def strip_phone_prefixes(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.withColumns({c: strip_phone_prefix(c) for c in cols})


def clean_names(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.withColumns({c: clean_name(c) for c in cols})
