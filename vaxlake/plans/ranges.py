"""Reading a source in change-time ranges of about equal size, each row exactly once.

A database reads fastest as several queries at a time, but even steps in time give uneven ranges:
registrations come in waves.  Bounds taken from approximate quantiles even them out.  Ranges are half
open and rows without a change time form one of their own, so none is read twice or left out.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.plans.ingest import Lake
from vaxlake.sources.lake import in_parallel, lake_overwrite, literal_rows, read_pull

COLUMNS = ["tablename", "range_no", "lower", "upper", "rows"]


def range_bounds(source: DataFrame, ranges: int = 8, column: str = "update_ts") -> list[_dt.datetime]:
    """Ascending times that cut the rows with a change time into at most ``ranges`` parts, none of them empty.

    A part holds at most its even share of the rows, one in a thousand more, and the rows that share one time.
    """
    if ranges < 2:
        return []
    micros = F.unix_micros(column)
    cuts = F.percentile_approx(micros, [k / ranges for k in range(1, ranges)], 1000)
    row = source.agg(F.min(micros).alias("first"), cuts.alias("cuts")).first()
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return [epoch + _dt.timedelta(microseconds=c) for c in sorted(set(row["cuts"] or ())) if c > row["first"]]


def range_number(bounds: list[_dt.datetime], column: str = "update_ts") -> F.Column:
    """0 for rows without a time, else the number of the range from 1 on."""
    passed = sum((F.when(F.col(column) >= F.lit(b), 1).otherwise(0) for b in bounds), F.lit(1))
    return F.when(F.col(column).isNull(), 0).otherwise(passed).cast("int")


def range_predicates(bounds: list[_dt.datetime], column: str = "update_ts") -> list[str]:
    """SQL conditions, one for each range, for a reader that sends one query for each (``jdbc_scan``)."""
    text = [f"TIMESTAMP '{b:%Y-%m-%d %H:%M:%S.%f}'" for b in bounds]
    lower, upper = ["", *(f"{column} >= {t}" for t in text)], [*(f"{column} < {t}" for t in text), ""]
    return [f"{column} IS NULL", *(" AND ".join(filter(None, pair)) or f"{column} IS NOT NULL" for pair in zip(lower, upper))]


def load_by_ranges(spark: SparkSession, sources: Mapping[str, DataFrame], lake: Lake, load_id: str, ranges: int = 8) -> DataFrame:
    """Land each source in one folder for each range; COLUMNS with the rows counted from what has landed."""

    def load(table: str) -> DataFrame:
        bounds = range_bounds(sources[table], ranges)
        numbered = sources[table].withColumn("range_no", range_number(bounds))
        lake_overwrite(numbered, f"{lake.raw(table)}/pull_id={load_id}", partitions=["range_no"])
        limits = [(0, None, None), *((k + 1, *pair) for k, pair in enumerate(zip([None, *bounds], [*bounds, None])))]
        landed = read_pull(spark, lake.raw(table), load_id) if numbered.head(1) else numbered
        counts = landed.groupBy(F.col("range_no").cast("int").alias("range_no")).agg(F.count(F.lit(1)).alias("rows"))
        return literal_rows(spark, limits, "range_no int, lower timestamp, upper timestamp").join(counts, "range_no").select(F.lit(table).alias("tablename"), *COLUMNS[1:])

    first, *rest = in_parallel([lambda t=t: load(t) for t in sources])
    for part in rest:
        first = first.unionByName(part)
    return first
