"""Identity clusters and estimates: reference SQL, brute force and error bounds."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same, duck
from vaxlake import jobs
from vaxlake.plans import estimates


def union_find(nodes, node_attr):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for n, a in node_attr:
        if a in first:
            ra, rb = find(n), find(first[a])
            parent[max(ra, rb)] = min(ra, rb)
        else:
            first[a] = n
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: min(c) for c in comps.values() for n in c}


def test_approx_children_per_facility_within_bounds(spark, sf01):
    got = {r["facility_id"]: (r["children_est"], r["doses"]) for r in jobs.approx_children_per_facility(spark, sf01).collect()}
    con = duck(sf01)
    exact = con.sql(
        "SELECT facility_id, count(DISTINCT rch_id_child), count(*) FROM child_vaccination GROUP BY 1"
    ).fetchall()
    within5 = 0
    for fac, kids, doses in exact:
        est, got_doses = got[fac]
        assert got_doses == doses
        err = abs(est - kids)
        if kids < 100:
            assert err <= 5
            within5 += 1
        else:
            assert err <= 0.15 * kids
            within5 += err <= 0.05 * kids
    assert within5 >= 0.95 * len(exact) and len(got) == len(exact)


def test_approx_quantiles_rank_error(spark, sf01):
    got = jobs.approx_birth_weight_quantiles(spark, sf01).collect()
    rows = (
        spark.read.parquet(f"{sf01}/delivery_outcome.parquet")
        .dropDuplicates(["rch_id_child"])
        .select(F.year("dob").alias("y"), F.abs(F.col("birth_weight").cast("double")).alias("w"))
        .collect()
    )
    by_year = {}
    for r in rows:
        if r.y is None or r.w is None:
            continue
        kg = r.w / 1000.0 if r.w >= 100 else r.w
        if 0 < kg <= 10:
            by_year.setdefault(r.y, []).append(kg)
    assert {r["birth_year"] for r in got} == set(by_year)
    for r in got:
        vals = sorted(by_year[r["birth_year"]])
        n = len(vals)
        assert r["weighed"] == n
        for p, v in ((0.1, r["p10_kg"]), (0.5, r["p50_kg"]), (0.9, r["p90_kg"])):
            assert v in vals
            exact_rank = max(1, math.ceil(p * n))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)


def test_top_facilities_matches_sql(spark, sf01, odd):
    for d in (sf01, odd):
        assert_same(jobs.approx_top_facilities(spark, d), d, estimates.APPROX_TOP_FACILITIES_SQL)


def test_audit_sample_is_reproducible_and_bounded(spark, sf01):
    full = jobs.child_master(spark, sf01)
    n = full.count()
    a = jobs.audit_sample(spark, sf01, 0.1, 7).collect()
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    b = jobs.audit_sample(spark, sf01, 0.1, 7).collect()
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert sorted(a, key=repr) == sorted(b, key=repr)
    f = 0.1
    assert abs(len(a) - f * n) <= 4 * math.sqrt(f * (1 - f) * n)
    pool = {}
    for r in full.collect():
        pool[tuple(r)] = pool.get(tuple(r), 0) + 1
    for r in a:
        pool[tuple(r)] -= 1
        assert pool[tuple(r)] >= 0
