"""Comparing two tables as bags of whole rows.

Rows are equal if all their columns are: nulls equal each other and text counts exactly.  Repeats are
matched one to one.  One grouping over both tables does it, so no key is needed and a row that fills a
large share of a table is counted within each task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Count columns beside the compared ones.
LEFT, RIGHT = "_left_rows", "_right_rows"


def paired_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Each distinct row with the number of times that each table holds it."""
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = left.select("*", one.alias(LEFT), none.alias(RIGHT)).unionByName(right.select(*left.columns, none.alias(LEFT), one.alias(RIGHT)))
    return both.groupBy(*left.columns).agg(F.sum(LEFT).alias(LEFT), F.sum(RIGHT).alias(RIGHT))


def unmatched(a: str, b: str) -> F.Column:
    """Rows counted by ``a`` that have no partner in ``b``."""
    return F.greatest(F.col(a) - F.col(b), F.lit(0))


def left_only(counts: DataFrame) -> DataFrame:
    """The left table's rows without a partner, as often as they miss one."""
    columns = [c for c in counts.columns if c not in (LEFT, RIGHT)]
    missing = counts.where(F.col(LEFT) > F.col(RIGHT))
    return missing.select(*columns, F.explode(F.sequence(F.lit(1), F.col(LEFT) - F.col(RIGHT))).alias("_copy")).drop("_copy")
