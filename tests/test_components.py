"""Connected components against a union-find, and on a long chain."""

from __future__ import annotations

import random

from quarry.operators.components import connected_components


def _labels(links):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(root)}


def test_random_graph_equals_union_find(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    links = [(a, b) for a, b in links if a != b]
    got = {r.node: r.label for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == _labels(links)


def test_long_chain_is_one_component(spark):
    n = 700
    order = random.Random(1).sample(range(n), n)
    links = list(zip(order, order[1:])) + [(None, 3)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == n and {r.label for r in got} == {0}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
