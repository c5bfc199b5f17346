"""Finding which columns of a table determine others, to learn keys that nobody declared.

The search goes by the size of the determining set.  At each size one grouping tests all sets at once: a
set determines a column if no group of rows that agree in the set holds two values of the column.  Sets
that can't give a minimal answer are never tested.  Large tables are first searched over a growing share of
each set's groups; one exception there refutes a dependency for good, and only what is left is tested on all
rows.  The table is read anew each time rather than stored.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxlake.sources.lake import in_parallel, literal_rows

#: Rows times sets that the first search of a size looks at, about.
FIRST_LOOK = 500_000
#: How much more each further search looks at.
MORE = 16

Dependencies = dict[frozenset[str], set[str]]


def _hashed(table: DataFrame) -> DataFrame:
    """Two lists of 64-bit hashes, one for each column, null having one of its own."""
    value = lambda c, salt: F.when(F.col(c).isNull(), F.lit(salt).cast("long")).otherwise(F.xxhash64(F.lit(salt), c))
    return table.select([F.array([value(c, salt) for c in table.columns]).alias(f"hashes_{salt}") for salt in (1, 2)])


def _placed(rows: DataFrame, sets: list[frozenset[int]]) -> DataFrame:
    """Each row once for every set (all of one size), with the set's number and a 128-bit key of the row's group."""
    members = F.posexplode(F.lit([[-1, *sorted(s)] for s in sets])).alias("set", "members")  # -1 so that no list is empty
    key = lambda salt: F.xxhash64(F.lit(salt), *[F.get(f"hashes_{salt}", F.get("members", F.lit(k + 1))) for k in range(len(sets[0]))])
    return rows.select("*", members).select("set", key(1).alias("one"), key(2).alias("two"), "hashes_1")


def _whole(rows: DataFrame, wanted: Mapping[frozenset[int], set[int]]) -> dict[frozenset[int], set[int]]:
    """Those of ``wanted`` where the set determines all its columns; one hash stands for these, so that little is moved."""
    if not wanted:
        return {}
    sets = sorted(wanted, key=sorted)
    columns, most = F.get(F.lit([sorted(wanted[s]) for s in sets]), "set"), max(map(len, wanted.values()))
    value = F.xxhash64(*[F.get("hashes_1", F.get(columns, F.lit(k))) for k in range(most)])
    apart = _placed(rows, sets).select("set", "one", "two", value.alias("value")).groupBy("set", "one", "two").agg((F.min("value") != F.max("value")).alias("apart"))
    broken = {r["set"] for r in apart.where("apart").select("set").distinct().collect()}  # one row for each set
    return {s: wanted[s] for n, s in enumerate(sets) if n not in broken}


def _unbroken(rows: DataFrame, wanted: Mapping[frozenset[int], set[int]], share: int) -> dict[frozenset[int], set[int]]:
    """What is left of ``wanted`` (sets of one size, and the columns they may determine) after looking at one in ``share`` groups."""
    if not wanted:
        return {}
    sets, tested = sorted(wanted, key=sorted), sorted(set().union(*wanted.values()))
    placed = _placed(rows, sets).select("set", "one", "two", *[F.get("hashes_1", F.lit(k)).alias(f"c{k}") for k in tested])
    placed = placed.where(F.pmod("two", F.lit(share)) == 0) if share > 1 else placed
    apart = placed.groupBy("set", "one", "two").agg(*[(F.min(f"c{k}") != F.max(f"c{k}")).alias(f"apart_{k}") for k in tested])
    found = apart.groupBy("set").agg(*[F.max(f"apart_{k}").alias(f"apart_{k}") for k in tested]).collect()  # one row for each set
    broken = {r["set"]: {k for k in tested if r[f"apart_{k}"]} for r in found}
    left = {s: wanted[s] - broken.get(n, set()) for n, s in enumerate(sets)}
    return {s: columns for s, columns in left.items() if columns}


def _candidates(columns: int, size: int, known: Mapping[frozenset[int], set[int]]) -> dict[frozenset[int], set[int]]:
    """Sets of ``size`` columns with the columns that no part of them is known to determine.

    If a part determines another member, the set says no more than it does without that member.
    """
    wanted = {}
    for some in map(frozenset, combinations(range(columns), size)):
        reached = set().union(*(found for part, found in known.items() if part <= some))
        if not reached & some and (left := set(range(columns)) - some - reached):
            wanted[some] = left
    return wanted


def minimal_dependencies(table: DataFrame, max_columns: int = 2) -> Dependencies:
    """Minimal sets of up to ``max_columns`` columns, with the columns that each determines.

    Nulls agree with each other, text counts exactly, repeated rows change nothing.  Values are compared
    by hashes of 64 bits and groups by 128.
    """
    rows, count, known = _hashed(table), table.count(), {}
    for size in range(max_columns + 1):
        wanted, look, whole = _candidates(len(table.columns), size, known), FIRST_LOOK, {}
        if size and count * len(wanted) > FIRST_LOOK:
            while (share := count * len(wanted) // look) > 1:
                wanted, look = _unbroken(rows, wanted, share), look * MORE
            whole = _whole(rows, wanted)
        known |= whole | _unbroken(rows, {s: columns for s, columns in wanted.items() if s not in whole}, 1)
    return {frozenset(table.columns[k] for k in some): {table.columns[k] for k in found} for some, found in known.items()}


def column_dependencies(spark: SparkSession, tables: Mapping[str, DataFrame], max_columns: int = 2) -> DataFrame:
    """``tablename, determinant, dependent`` for each column and minimal set that determines it."""
    found: Iterable[Dependencies] = in_parallel([lambda t=t: minimal_dependencies(tables[t], max_columns) for t in tables])
    rows = [(t, ",".join(sorted(some)), c) for t, sets in zip(tables, found) for some, columns in sets.items() for c in sorted(columns)]
    listed = literal_rows(spark, rows, "tablename string, names string, dependent string")
    return listed.select("tablename", F.when(F.col("names") != "", F.split("names", ",")).otherwise(F.array().cast("array<string>")).alias("determinant"), "dependent")
