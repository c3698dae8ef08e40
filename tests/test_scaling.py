"""Algorithms on graphs where a plain listing, or long names, would cost far too much."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spograph import session
from spograph.operators import coordination, triads


def _proximity(edges, decay=0.8):
    """The proximity of all pairs by matrix powers."""
    names = sorted({v for e in edges for v in e})
    at = {v: i for i, v in enumerate(names)}
    links = np.zeros((len(names), len(names)))
    for a, b in edges:
        if a != b:
            links[at[a], at[b]] = links[at[b], at[a]] = 1
    degree = links.sum(axis=1)
    walk = links / degree[:, None]
    power, total = np.eye(len(names)), 0
    for k in range(1, 5):
        power = power @ walk
        total = total + decay**k * power
    return names, total * (1 + degree[:, None] / degree[None, :])


def _named_files(folder):
    """Bytes of the files under ``folder`` that are large enough to hold long names."""
    sizes = [os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names]
    return sum(size for size in sizes if size > 4000)


def test_posts_that_share_several_tags_count_once(spark):
    # Made-up posts.
    posts = [("1", "ann", 0, ["x", "y"]), ("2", "bob", 30, ["x", "y", "z"]), ("3", "bob", 60, ["y"]), ("4", "bob", 61, ["x"]), ("5", "ann", 5, ["z"])]
    table = spark.createDataFrame(posts, "tweet string, author string, at long, hashtags array<string>").withColumn("created_at", F.timestamp_seconds("at"))
    found = coordination.coordinated_pairs(table, 60)
    assert [tuple(r) for r in found.collect()] == [("ann", "bob", 3, 3)]
    assert "Expand" not in found._jdf.queryExecution().toString()


def test_edges_into_sinks_go_before_pairs_are_counted(spark, monkeypatch):
    plans = []

    def planned(frame, job):
        plans.append((job, frame._jdf.queryExecution().optimizedPlan().toString()))
        return session.stored(frame, job)

    monkeypatch.setattr(triads, "stored", planned)
    edges = spark.createDataFrame([("a", "b"), ("a", "b"), ("b", "a"), ("a", "sink"), ("b", "sink")], "src string, dst string")
    pairs = triads.pair_table(edges, triads.out_degree_table(edges))
    assert sorted(tuple(r) for r in pairs.collect()) == [("a", "b", 2, 3, 2), ("b", "a", 1, 2, 3)]
    plan = dict(plans)["triad_pairs"]
    assert plan.rindex("Join") > plan.rindex("Aggregate")


def test_closed_triads_group_the_pairs_once(spark):
    # Two vertices with self-loops and repeated edges, beside a triangle.
    edges = spark.createDataFrame([tuple(e) for e in ("aa", "ab", "ab", "ba", "bb", "bc", "ca", "ac")], "src string, dst string")
    pairs = triads.pair_table(edges, triads.out_degree_table(edges))
    found = triads.closed_triad_groups(pairs)
    assert not set(found.inputFiles()) & set(pairs.inputFiles())
    counts = {(a, b): sum(e == (a, b) for e in map(tuple, edges.collect())) for a in "abc" for b in "abc"}
    want = {(x, y, z): counts[x, y] * counts[y, z] * counts[x, z] for x in "abc" for y in "abc" for z in "abc"}
    assert {(r.v1, r.v2, r.v3): int(r.m) for r in found.collect()} == {triad: m for triad, m in want.items() if m}


def test_edges_without_an_end_only_count_for_the_degree(spark):
    edges = [("a", "b"), ("b", "c"), ("a", "c"), ("c", "d"), ("d", "a"), ("b", "b")]

    def scores(more):
        return sorted(map(tuple, triads.triad_scores(spark.createDataFrame(edges + more, "src string, dst string")).collect()))

    assert scores([("a", None), (None, "b"), (None, None)]) == scores([("a", "sink")]) != []
