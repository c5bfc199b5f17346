"""Reminders for missed doses, from streams of births and doses.

Children are dealt into a fixed number of buckets.  A bucket's state holds their birth dates, the vaccines
entered for them and when, and a timer for the next reminder date, so that many children cost one call
and array operations.  The clock is a stream of its own.  It moves only when a tick says that all rows entered
up to then have arrived, so rows may come in any order and none is reminded of too early.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

DAY = 86_400_000
REMINDER_SCHEMA = "rch_id_child long, vaccine_id long, reminder_date date"
TICK_SCHEMA = "clock timestamp"
#: Last clock in days since 1970; rows of child and birth date, in such days; rows of child, vaccine and the milliseconds when it was first entered.
STATE_SCHEMA = "reminded long, births binary, doses binary"
#: Buckets of children; a checkpoint is bound to their number.
BUCKETS = 1 << 12


def reminder_ages(schedule: DataFrame, grace: int) -> DataFrame:
    """``vaccine_id, age``: days after birth when a missing dose is reminded of, if it may still be given then."""
    still_open = F.col("max_delay_days").isNull() | (F.col("max_delay_days") >= grace)
    return schedule.where(still_open).select("vaccine_id", (F.col("due_age_days") + grace).alias("age"))


def tick(spark: SparkSession, folder: str, day: _dt.date) -> None:
    """Tell the stream that all rows entered before ``day`` have arrived."""
    moment = F.lit(day).cast("timestamp_ntz").cast("string")
    utc = F.to_timestamp(F.concat(moment, F.lit("+00:00"))) + F.expr("INTERVAL 1 MILLISECOND")  # timers go off once the clock has passed them
    spark.range(1).select(utc.alias("clock")).write.mode("append").parquet(folder)


def missed_doses(births: DataFrame, doses: DataFrame, ticks: DataFrame, ages: Sequence[tuple[int, int]]) -> DataFrame:
    """A stream of reminders: one for each child and vaccine not entered before the reminder date.

    ``births``, ``doses`` and ``ticks`` are streams, ``ages`` the pairs of ``reminder_ages``.  A dose
    without an entry time counts as entered in time; one entered later takes nothing back.  Repeated
    rows change nothing.
    """
    none = lambda kind: F.lit(None).cast(kind)
    born = F.datediff("dob", F.lit(_dt.date(1970, 1, 1))).cast("long")
    events = births.where("dob is not null and rch_id_child is not null").select("rch_id_child", none("long").alias("vaccine_id"), born.alias("time"), none("timestamp").alias("clock"))
    entered = F.coalesce(F.unix_millis("create_ts"), F.lit(-(1 << 60)))
    events = events.unionByName(doses.where("rch_id_child is not null and vaccine_id is not null").select("rch_id_child", "vaccine_id", entered.alias("time"), none("timestamp").alias("clock")))
    bucket = F.pmod(F.xxhash64(F.col("rch_id_child").cast("long")), F.lit(BUCKETS))
    events = events.select(bucket.alias("bucket"), F.col("rch_id_child").cast("long"), F.col("vaccine_id").isNull().alias("birth"), F.coalesce(F.col("vaccine_id").cast("long"), F.lit(0)).alias("vaccine_id"), "time", "clock")
    events = events.unionByName(ticks.select(none("long").alias("bucket"), F.lit(0).cast("long").alias("rch_id_child"), F.lit(False).alias("birth"), F.lit(0).cast("long").alias("vaccine_id"), F.lit(0).cast("long").alias("time"), "clock"))
    by_age = sorted((int(age), int(vaccine)) for vaccine, age in ages)
    age, vaccine = np.array(by_age, np.int64).reshape(-1, 2).T

    def remind(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if key[0] is None or key[0] != key[0]:  # ticks have no child
            return
        reminded, births, doses = state.get if state.exists else (-(1 << 40), b"", b"")
        births, doses = np.frombuffer(births, np.int64).reshape(-1, 2), np.frombuffer(doses, np.int64).reshape(-1, 3)
        known = len(births)
        if not state.hasTimedOut:
            for part in rows:
                values, birth = part[["rch_id_child", "vaccine_id", "time"]].to_numpy(np.int64), part["birth"].to_numpy(bool)
                births, doses = np.concatenate([births, values[birth][:, [0, 2]]]), np.concatenate([doses, values[~birth]])
            births = births[np.sort(np.unique(births[:, 0], return_index=True)[1])]  # a child's first birth date stays
            doses = doses[np.lexsort(doses.T[::-1])]
            doses = doses[np.append(True, (doses[1:, :2] != doses[:-1, :2]).any(axis=1))[: len(doses)]]
        today = (state.getCurrentWatermarkMs() - 1) // DAY
        date = births[:, 1:] + age
        due = date <= today
        due[:known] &= date[:known] > reminded
        if due.any():
            order = np.argsort(births[:, 0])
            at = order[np.minimum(np.searchsorted(births[:, 0], doses[:, 0], sorter=order), len(order) - 1)]
            theirs = births[at, 0] == doses[:, 0]
            for k, v in enumerate(vaccine.tolist()):
                given = theirs & (doses[:, 1] == v)
                due[at[given], k] &= doses[given, 2] >= date[at[given], k] * DAY
            child, entry = np.nonzero(due)
            dates = [_dt.date(1970, 1, 1) + _dt.timedelta(days=d) for d in date[child, entry].tolist()]
            yield pd.DataFrame({"rch_id_child": births[child, 0], "vaccine_id": vaccine[entry], "reminder_date": dates})
        state.update((max(today, reminded), births.tobytes(), doses.tobytes()))
        if (date > today).any():
            state.setTimeoutTimestamp(int(date[date > today].min()) * DAY)

    return events.withWatermark("clock", "0 seconds").groupBy("bucket").applyInPandasWithState(remind, REMINDER_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def reminder_stream(births: DataFrame, doses: DataFrame, ticks: DataFrame, ages: Sequence[tuple[int, int]], out: str, checkpoint: str) -> StreamingQuery:
    """Send reminders to the files at ``out``, each once, also across restarts from ``checkpoint``."""
    writer = missed_doses(births, doses, ticks, ages).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return writer.outputMode("append").trigger(availableNow=True).start(out)


# ------------------------------------------------------------ reference SQL

MISSED_DOSE_REMINDERS_SQL = """
WITH r AS (
  SELECT DISTINCT rch_id_child, vaccine_id, dob + due_age_days + 30 AS reminder_date
  FROM delivery_outcome, vaccine_schedule WHERE dob IS NOT NULL AND coalesce(max_delay_days >= 30, true))
SELECT * FROM r
WHERE reminder_date <= DATE '2020-06-30' AND NOT EXISTS (
  SELECT 1 FROM child_vaccination v WHERE v.rch_id_child = r.rch_id_child AND v.vaccine_id = r.vaccine_id
    AND (v.create_ts IS NULL OR v.create_ts < CAST(reminder_date AS TIMESTAMP) AT TIME ZONE 'UTC'))
"""
