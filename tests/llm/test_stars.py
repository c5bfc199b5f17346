"""Components against a plain union of sets."""

import random

from vaxlake.llm.stars import components


def plain(links):
    of = {}
    for a, b in links:
        group = of.get(a, {a}) | of.get(b, {b})
        of |= {k: group for k in group}
    return {k: min(group) for k, group in of.items()}


def test_components(spark):
    rng = random.Random(3)
    path = list(range(0, 900, 3))
    rng.shuffle(path)
    links = [*zip(path, path[1:]), *((1000, k) for k in range(1001, 1500)), *((rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(180)), (7, 7), (1, 4), (4, 1)]
    got = components(spark.createDataFrame(links, "src long, dst long")).collect()
    assert {r.node: r.component for r in got} == plain(links) and len(got) == len(plain(links))
    assert components(spark.createDataFrame([], "src long, dst long")).count() == 0
