"""Connected components against a union-find over small generated graphs."""

from __future__ import annotations

import random

from activity_lake.operators.graph import connected_components, reviewer_components


def _expected(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(900, 900), (7, 7)]
    got = connected_components(spark.createDataFrame(edges + [(None, 3)], "u long, v long"))
    rows = got.collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == _expected(edges)


def test_a_long_chain_is_one_component(spark):
    chain = list(range(1000))
    random.Random(1).shuffle(chain)
    got = connected_components(spark.createDataFrame(list(zip(chain, chain[1:])), "u long, v long"))
    assert got.count() == 1000 and {r.component for r in got.select("component").distinct().collect()} == {0}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


def test_reviewers_link_businesses(spark):
    rows = [("u1", "b"), ("u1", "a"), ("u2", "b"), ("u2", "c"), ("u3", "x"), (None, "lone"), ("u4", None)]
    got = {tuple(r) for r in reviewer_components(spark.createDataFrame(rows, "user_id string, business_id string")).collect()}
    assert got == {("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("x", "x", 1), ("lone", "lone", 1)}
