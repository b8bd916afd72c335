"""Connected components against union-find, and on a long chain."""

import random

from docketflow.operators.components import connected_components


def union_find(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = root(a), root(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: root(x) for x in parent}


def components(spark, edges):
    frame = spark.createDataFrame(edges, "a long, b long")
    rows = connected_components(frame).collect()
    assert len(rows) == len({r["node"] for r in rows})
    return {r["node"]: r["component"] for r in rows}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    assert components(spark, edges + edges[:20] + [(500, 500)]) == union_find(edges + [(500, 500)])


def test_chain_of_a_thousand_links_settles(spark):
    order = list(range(1000))
    random.Random(5).shuffle(order)
    edges = list(zip(order, order[1:]))
    assert set(components(spark, edges).values()) == {0}


def test_no_edges(spark):
    assert components(spark, []) == {}
    assert components(spark, [(None, 1)]) == {}
