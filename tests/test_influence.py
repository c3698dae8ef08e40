"""Chains of influence and seed sets against brute force."""

import random

import pytest

from spograph.operators import influence
from spograph.plans import tables


def successors(edges):
    after = {v: set() for edge in edges for v in edge}
    for a, b in edges:
        after[a].add(b)
    return after


def chains(edges, source):
    """All shortest chains level by level, the smallest of each vertex kept."""
    after = successors(edges)
    found = {source: [source]} if source in after else {}
    level = dict(found)
    while level:
        longer = {}
        for chain in level.values():
            for v in after[chain[-1]] - found.keys():
                longer[v] = min(longer.get(v, chain + [v]), chain + [v])
        found |= longer
        level = longer
    return {(v, len(chain) - 1, tuple(chain)) for v, chain in found.items()}


def seeds(edges, k):
    after = successors(edges)
    reach = {v: {v} | after[v] | {w for u in after[v] for w in after[u]} for v in after}
    rows, seen = [], set()
    while len(rows) < k and seen != set(after):
        best = min(reach, key=lambda v: (-len(reach[v] - seen), v))
        new = len(reach[best] - seen)
        seen |= reach[best]
        rows.append((len(rows) + 1, best, new, len(seen)))
    return rows


def random_edges(seed, vertices, n):
    rng = random.Random(seed)
    return [(f"v{rng.randrange(vertices)}", f"v{rng.randrange(vertices)}") for _ in range(n)]


def frame(spark, edges):
    return spark.createDataFrame(edges, "src string, dst string")


@pytest.mark.parametrize("seed,vertices,n", [(1, 12, 20), (2, 30, 60)])
def test_chains_random(spark, seed, vertices, n):
    edges = random_edges(seed, vertices, n)
    got = {(r.id, r.hops, tuple(r.chain)) for r in influence.shortest_chains(frame(spark, edges), edges[0][0]).collect()}
    assert got == chains(edges, edges[0][0])


def test_chains_of_ends_and_strangers(spark):
    edges = frame(spark, [("a", "b"), ("a", "b"), ("b", "b")])
    assert [tuple(r) for r in influence.shortest_chains(edges, "b").collect()] == [("b", 0, ["b"])]
    assert influence.shortest_chains(edges, "nobody").count() == 0


def test_seeds_end_when_all_are_reached(spark):
    edges = [("a", "b"), ("b", "c"), ("x", "x")]
    assert [tuple(r) for r in influence.seed_set(frame(spark, edges)).collect()] == [(1, "a", 3, 3), (2, "x", 1, 4)]
    assert influence.seed_set(frame(spark, [])).count() == 0
