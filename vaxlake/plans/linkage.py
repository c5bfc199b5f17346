"""Linking an outside list of births to the registry's children without a shared id.

Pairs that share a block (a name and a birth date, say) are compared field by field.  How much an
agreement tells is learnt from the pairs themselves: expectation-maximisation splits their patterns of
agreement into those of one child and those of two, so no known links are needed.  Links are then
chosen best first, each child and each entry once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaxlake.functions.rules import recode_sex
from vaxlake.sources.lake import ensure_checkpoint_dir

#: What both sides hold; the registry's children by ``rch_id_child``, the list by ``entry_id``.
FIELDS = ("child_name", "mother_name", "dob", "sex_of_infant", "birth_weight", "facility_id")

#: Children in one block at most; common blocks tell little, and such pairs share a rarer one.
CROWDED = 200


def registered_children(deliveries: DataFrame, couples: DataFrame) -> DataFrame:
    """FIELDS of every registered child once; the mother's name is null if she isn't registered."""
    mothers = couples.select("rch_id_women", F.col("women_name").alias("mother_name")).distinct()
    children = deliveries.select("rch_id_child", "rch_id_women", *[f for f in FIELDS if f != "mother_name"]).distinct()
    return children.join(mothers, "rch_id_women", "left").select("rch_id_child", *FIELDS)


def _letters(name: str) -> Column:
    """The letters of a name in alphabetical order, which swapped letters don't change; null without any."""
    text = F.lower(F.regexp_replace(name, r"[^\p{L}\p{M}]", ""))
    return F.when(text != "", F.array_join(F.array_sort(F.split(text, "")), ""))


def _prepared(side: DataFrame, key: str, days: Sequence[int]) -> DataFrame:
    """Comparable fields and one row for each block; ``days`` widens the blocks by date."""
    ready = side.select(
        key, *FIELDS[:2], "dob", "facility_id", recode_sex(F.trim("sex_of_infant")).alias("sex"), F.abs("birth_weight").alias("weight"),
        _letters("child_name").alias("child_letters"), _letters("mother_name").alias("mother_letters"),
    )
    block = lambda name, *parts: F.concat(F.lit(name), *[F.concat(F.lit("|"), F.col(p).cast("string") if isinstance(p, str) else p.cast("string")) for p in parts])
    near = [F.date_add("dob", d) for d in days]
    blocks = [block("mother", "mother_letters", d) for d in near] + [block("child", "child_letters", d) for d in near]
    blocks += [block("place", "mother_letters", "facility_id", "sex"), block("birth", "dob", "facility_id", "weight")]
    return ready.withColumn("block", F.explode(F.array_distinct(F.array_compact(F.array(*blocks)))))


def compared_pairs(children: DataFrame, entries: DataFrame) -> DataFrame:
    """``rch_id_child, entry_id`` of pairs that share a block, and how far each field agrees.

    0 means not at all and the greatest number fully; null means that a side lacks the field.
    """
    ours, theirs = _prepared(children, "rch_id_child", [0]), _prepared(entries, "entry_id", [-1, 0, 1])
    usual = ours.groupBy("block").count().where(F.col("count") <= CROWDED).select("block")
    a, b = ours.join(usual, "block", "left_semi").alias("a"), theirs.alias("b")
    level = lambda name, *tests: F.when(F.col(f"a.{name}").isNotNull() & F.col(f"b.{name}").isNotNull(), sum((t.cast("int") for t in tests), F.lit(0))).alias(f"{name}_level")
    same = lambda name: F.col(f"a.{name}") == F.col(f"b.{name}")
    name = lambda n: level(n, same(n), F.coalesce(same(n.replace("name", "letters")), same(n)))
    apart = F.abs(F.datediff("a.dob", "b.dob"))
    return a.join(b, "block").select(
        "rch_id_child", "entry_id", name("child_name"), name("mother_name"), level("dob", apart == 0, apart <= 1),
        level("sex", same("sex")), level("weight", same("weight")), level("facility_id", same("facility_id")),
    ).distinct()


def learn_weights(patterns: Sequence[tuple[Sequence[int | None], int]], rounds: int = 200) -> tuple[float, list[dict[int, float]]]:
    """The log odds that a pair is one child, and what each field's level adds to them.

    ``patterns`` holds levels of agreement and the number of pairs that show them.  Fields are taken as
    independent among the pairs of one child, and among those of two.
    """
    fields = range(len(patterns[0][0])) if patterns else range(0)
    levels = [sorted({p[f] for p, _ in patterns if p[f] is not None}) for f in fields]
    # start from the view that the highest level of agreement is likely for one child, unlikely for two
    one = [{v: 0.9 if v == max(known) else 0.1 / max(1, len(known) - 1) for v in known} for known in levels]
    two = [{v: 0.1 if v == max(known) else 0.9 / max(1, len(known) - 1) for v in known} for known in levels]
    lead, total = 0.0, sum(n for _, n in patterns)
    gain = lambda f, v: math.log(one[f][v] / two[f][v])
    for _ in range(rounds):
        chances = [1 / (1 + math.exp(-max(-500.0, min(500.0, lead + sum(gain(f, p[f]) for f in fields if p[f] is not None))))) for p, _ in patterns]
        matched = sum(c * n for c, (_, n) in zip(chances, patterns))
        lead = math.log((matched + 0.5) / (total - matched + 0.5))
        for f in fields:
            for side, share in ((one, chances), (two, [1 - c for c in chances])):
                counts = {v: 0.5 for v in levels[f]}
                for c, (p, n) in zip(share, patterns):
                    if p[f] is not None:
                        counts[p[f]] += c * n
                side[f] = {v: x / sum(counts.values()) for v, x in counts.items()}
    return lead, [{v: gain(f, v) for v in levels[f]} for f in fields]


def link_births(children: DataFrame, entries: DataFrame, least: float = 0.5) -> DataFrame:
    """``rch_id_child, entry_id, score``: the chosen links and the chance that each is right.

    Pairs below ``least`` aren't linked.  Equal chances, as for twins told apart by nothing the list
    holds, are decided by a hash.
    """
    ensure_checkpoint_dir(children.sparkSession)
    pairs = compared_pairs(children, entries).checkpoint()
    levels = pairs.columns[2:]
    patterns = pairs.groupBy(*levels).count().collect()  # at most a few hundred patterns
    lead, weights = learn_weights([(tuple(r[c] for c in levels), r["count"]) for r in patterns])
    odds = F.lit(lead)
    for column, weight in zip(levels, weights):
        odds = odds + reduce(lambda rest, v: F.when(F.col(column) == v, F.lit(weight[v])).otherwise(rest), weight, F.lit(0.0))
    scored = pairs.select("rch_id_child", "entry_id", (1 / (1 + F.exp(-odds))).alias("score"), odds.alias("odds"), F.xxhash64("rch_id_child", "entry_id").alias("tie"))
    return _best_first(scored.where(F.col("score") >= least)).select("rch_id_child", "entry_id", "score")


def _best_first(pairs: DataFrame) -> DataFrame:
    """Pairs that are the best of both their sides, then the same among what is left, until nothing is."""
    chosen, left = pairs.limit(0), pairs.checkpoint()
    while not left.isEmpty():
        rank = F.max(F.struct("odds", "tie")).alias("best")
        of_child, of_entry = (left.groupBy(key).agg(rank).select(key, "best.odds", "best.tie") for key in ("rch_id_child", "entry_id"))
        taken = left.join(of_child, ["rch_id_child", "odds", "tie"], "left_semi").join(of_entry, ["entry_id", "odds", "tie"], "left_semi").select(pairs.columns).checkpoint()
        chosen = chosen.unionByName(taken)
        left = left.join(taken.select("rch_id_child"), "rch_id_child", "left_anti").join(taken.select("entry_id"), "entry_id", "left_anti").select(pairs.columns).checkpoint()
    return chosen
