"""Connected components as stars: links are bent towards smaller ids until each component is one star.

Each round looks at every node's least neighbour, once for the greater ones and once for the lesser ones.
A grouping finds it, so a node with very many links costs each task one row, and one join brings it back
to the links, whose hot keys adaptive execution splits.  The number of links never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vaxlake.sources.lake import ensure_checkpoint_dir


def _towards_least(pairs: DataFrame) -> DataFrame:
    """``node, near, least`` for each of ``pairs`` (``node, near``): the node's least neighbour, or itself."""
    least = pairs.groupBy("node").agg(F.min("near").alias("least"))
    return pairs.join(least.hint("merge"), "node").select("node", "near", F.least("node", "least").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links`` (``src, dst``, in any direction): the least id that links reach."""
    ensure_checkpoint_dir(links.sparkSession)
    ends = F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("near")
    stars, before = links.where("src is not null and dst is not null").select(*ends).distinct().checkpoint(), None
    state = F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "near")), F.sum(F.xxhash64("near", "node") % 1_000_003)
    while (now := stars.agg(*state).first()) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("near").alias("node"), F.col("node").alias("near")))
        large = _towards_least(both).where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        small = _towards_least(large.where("node != near").distinct())
        moved = F.explode(F.array(F.struct("node", F.col("least").alias("near")), F.struct(F.col("near").alias("node"), F.col("least").alias("near"))))
        stars = small.select(moved.alias("link")).select("link.node", "link.near").where("node != near").distinct().checkpoint()
    centres = links.select(F.explode(F.array("src", "dst")).alias("node")).dropna().distinct()
    return centres.join(stars.hint("merge"), "node", "left").select("node", F.coalesce("near", "node").alias("component"))
