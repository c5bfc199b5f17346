"""Comparison helpers: run reference SQL in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.astimezone()
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), repr(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def sql_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir)
    rel = con.sql(sql)
    return list(rel.columns), normalise(rel.fetchall())


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), normalise(df.collect())


def assert_same(df, data_dir: str, sql: str) -> None:
    cols, got = spark_rows(df)
    want_cols, want = sql_rows(data_dir, sql)
    assert cols == want_cols, (cols, want_cols)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
