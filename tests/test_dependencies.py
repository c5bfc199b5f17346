"""Column dependencies against a search by hand over every set of columns."""

import random
from itertools import combinations

import pytest

from vaxlake.jobs import column_dependencies
from vaxlake.plans import dependencies
from vaxlake.sources.registry import SOURCE_ORDER, read_table


def plain(columns, rows, most=2):
    found = set()
    for dependent in range(len(columns)):
        minimal = []
        for size in range(most + 1):
            for some in combinations([k for k in range(len(columns)) if k != dependent], size):
                if any(set(m) <= set(some) for m in minimal):
                    continue
                seen = {}
                if all(seen.setdefault(tuple(r[k] for k in some), r[dependent]) == r[dependent] for r in rows):
                    minimal.append(some)
        found |= {(tuple(sorted(columns[k] for k in some)), columns[dependent]) for some in minimal}
    return found


def test_whole_sources(spark, sf001):
    got = {}
    for r in column_dependencies(spark, sf001).collect():
        assert list(r.determinant) == sorted(r.determinant)
        got.setdefault(r.tablename, []).append((tuple(r.determinant), r.dependent))
    for table in SOURCE_ORDER:
        rows = read_table(spark, sf001, table).distinct().collect()
        assert sorted(got[table]) == sorted(plain(rows[0].__fields__, [tuple(r) for r in rows])), table


@pytest.mark.parametrize("first_look", [4_000_000, 200])
def test_made_up_tables(spark, monkeypatch, first_look):
    monkeypatch.setattr(dependencies, "FIRST_LOOK", first_look)
    rng = random.Random(9)
    rows = [(a, b, (a or 0) * 3 + (b or 0), c, None, "x ") for a, b, c in ((rng.choice([None, 0, 1, 2]), rng.choice([None, 1, 2]), rng.choice("Aa")) for _ in range(300))]
    table = spark.createDataFrame(rows, "a int, b int, `a b` int, c string, none int, x string")
    got = {(tuple(sorted(s)), c) for s, columns in dependencies.minimal_dependencies(table, 3).items() for c in columns}
    assert got == plain(table.columns, rows, 3)
    assert dependencies.minimal_dependencies(table.limit(0)) == {frozenset(): set(table.columns)}


def test_the_table_is_not_stored(spark):
    stored = lambda: len(spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(spark.sparkContext.getCheckpointDir()).select("path").collect())
    spark.range(1).checkpoint()
    before = stored()
    table = spark.range(3000).selectExpr("id", "id % 7 as a", "id % 7 * 2 as b")
    assert dependencies.minimal_dependencies(table) == {frozenset(["id"]): {"a", "b"}, frozenset("a"): {"b"}, frozenset("b"): {"a"}}
    assert stored() == before
