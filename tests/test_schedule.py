"""Schedule parsing and schedule reports against a brute-force Python version."""

import datetime as dt
import re
from collections import Counter

import pyarrow.parquet as pq
from dateutil.relativedelta import relativedelta

from vaxlake import jobs
from vaxlake.plans import schedule


def _table(d, name):
    return pq.read_table(f"{d}/{name}.parquet").to_pylist()


def _parse(text, pattern):
    if text is None:
        return None
    t = text.strip().lower()
    if pattern == "due" and t == "at birth":
        return (0, "day")
    rx = r"^\s*(\d+)\s*(?:-\s*\d+\s*)?(day|week|month|year)s?\s*$" if pattern == "due" else \
        r"^\s*(\d+)\s*(hour|day|week|month|year|yr)s?\s*$"
    m = re.match(rx, t)
    return (int(m.group(1)), m.group(2)) if m else None


def _schedule(d):
    votes_due, votes_delay = {}, {}
    for r in _table(d, "vaccine_details"):
        delay = "4 months" if r["vaccine_name"] == "BCG" else r["max_delay"]
        for votes, parsed in ((votes_due, _parse(r["when_to_use"], "due")), (votes_delay, _parse(delay, "delay"))):
            if parsed:
                votes.setdefault(r["vaccine_id"], Counter())[parsed] += 1

    def best(c):
        return max(c.items(), key=lambda kv: (kv[1], kv[0]))[0]

    return {v: (best(c), best(votes_delay[v]) if v in votes_delay else None) for v, c in votes_due.items()}


def _shift(day, n, unit):
    if unit == "day":
        return day + dt.timedelta(days=n)
    if unit == "week":
        return day + dt.timedelta(days=7 * n)
    if unit == "month":
        return day + relativedelta(months=n)
    if unit in ("year", "yr"):
        return day + relativedelta(months=12 * n)
    if unit == "hour":
        return day + dt.timedelta(days=-(-n // 24))


def _days(n, unit):
    return {"day": n, "week": 7 * n, "month": 30.4375 * n, "year": 365.25 * n, "yr": 365.25 * n, "hour": n / 24}[unit]


def test_dose_timeliness_brute_force(spark, sf001, odd):
    for d in (sf001, odd):
        sched = _schedule(d)
        dob = {r["rch_id_child"]: r["dob"] for r in _table(d, "delivery_outcome") if r["dob"]}
        doses = {r["immunization_id"]: r for r in _table(d, "child_vaccination") if r["date_of_vaccination"]}
        want = {}
        for r in doses.values():
            s = sched.get(r["vaccine_id"])
            if r["rch_id_child"] not in dob or not s or not s[1]:
                continue
            due = _shift(dob[r["rch_id_child"]], *s[0])
            deadline = _shift(due, *s[1])
            w = want.setdefault(r["vaccine_id"], [0, 0, 0, 0])
            w[0] += 1
            day = r["date_of_vaccination"]
            w[1 if day < due else 3 if day > deadline else 2] += 1
        got = {r.vaccine_id: [r.doses, r.early, r.on_time, r.late] for r in jobs.dose_timeliness(spark, d).collect()}
        assert got == want


def test_full_immunization_status_brute_force(spark, sf001):
    sched = _schedule(sf001)
    due = {v for v, (s, _) in sched.items() if _days(*s) < 365}
    first = {}
    for r in _table(sf001, "child_vaccination"):
        if r["vaccine_id"] in due:
            k = (r["rch_id_child"], r["vaccine_id"])
            day = r["date_of_vaccination"]
            if k not in first:
                first[k] = day
            elif day is not None and (first[k] is None or day < first[k]):
                first[k] = day
    got = {r.rch_id_child: r for r in jobs.full_immunization_status(spark, sf001).collect()}
    kids = {r["rch_id_child"]: r for r in _table(sf001, "delivery_outcome") if r["dob"]}
    assert set(got) == set(kids)
    for kid, r in kids.items():
        bday = r["dob"] + relativedelta(months=12)
        mine = {v: day for (c, v), day in first.items() if c == kid}
        by = sum(1 for day in mine.values() if day is not None and day <= bday)
        status = ("fully_immunized" if by >= len(due) else "completed_late" if len(mine) >= len(due)
                  else "incomplete" if bday <= dt.date(2020, 6, 30) else "in_progress")
        g = got[kid]
        assert (g.vaccines_due, g.vaccines_received, g.received_by_first_birthday, g.status) == (
            len(due), len(mine), by, status)


def test_schedule_parses_catalog_text(spark, sf001):
    rows = {r.vaccine_id: r for r in schedule.vaccine_schedule(spark.read.parquet(f"{sf001}/vaccine_details.parquet")).collect()}
    want = _schedule(sf001)
    assert set(rows) == set(want)
    for v, (due, delay) in want.items():
        assert (rows[v].due_n, rows[v].due_unit) == due
        assert (rows[v].delay_n, rows[v].delay_unit) == (delay if delay else (None, None))


def test_full_immunization_coverage_adds_up(spark, sf001):
    status = jobs.full_immunization_status(spark, sf001).collect()
    want = {}
    for r in status:
        if r.status == "in_progress":
            continue
        k = (r.facility_id, r.dob.year)
        w = want.setdefault(k, [0, 0, 0, 0])
        w[0] += 1
        w[{"fully_immunized": 1, "completed_late": 2, "incomplete": 3}[r.status]] += 1
    got = {
        (r.facility_id, r.birth_year): [r.children, r.fully_immunized, r.completed_late, r.incomplete]
        for r in jobs.full_immunization_coverage(spark, sf001).collect()
    }
    assert got == want
