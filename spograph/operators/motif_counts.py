"""Counting the matches of a motif without listing them.

Every edge of a motif is a table of vertex pairs with the number of edges
between them.  A vertex of the motif is summed out by joining the tables that
hold it and adding up the products of their counts for what is left.  So a
fork costs one row for each vertex, not one for each pair of edges.

Where a vertex closes a triangle, its walks can outnumber the edges by far.
Walks are then listed only through vertices of low degree; at the few vertices
of high degree, the third edge is looked up instead.  Both kinds of work stay
below the number of edges times its square root.

A negated edge is counted by exclusion: the matches without that condition
minus those in which the edge exists.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spograph.functions.weights import EXACT, exact
from spograph.operators.motifs import Edge
from spograph.session import stored

#: Tables by the motif vertices that they hold; column ``n`` counts.
Tables = dict[frozenset[str], DataFrame]


def edge_pairs(edges: DataFrame) -> DataFrame:
    """Distinct ``src, dst`` with the number of edges ``n`` and of labels ``n_labels``, stored."""
    pairs = edges.groupBy("src", "dst", "label").agg(F.count(F.lit(1)).alias("n"))
    counts = pairs.groupBy("src", "dst").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_labels"))
    return stored(counts, "motif_pairs")


def _times(one: DataFrame, two: DataFrame) -> DataFrame:
    """Join on the shared motif vertices and multiply the counts."""
    shared = [c for c in one.columns if c in two.columns and c != "n"]
    other = two.withColumnRenamed("n", "_n")
    joined = one.join(other, shared) if shared else one.crossJoin(other)  # without vertices, both have one row
    return joined.withColumn("n", (F.col("n") * F.col("_n")).cast(EXACT)).drop("_n")


def _put(tables: Tables, table: DataFrame) -> None:
    key = frozenset(table.columns) - {"n"}
    tables[key] = _times(tables[key], table) if key in tables else table


def _closed(one: DataFrame, two: DataFrame, third: DataFrame, vertex: str, limit: float) -> DataFrame:
    """Triangles made of three tables, of which the first two hold ``vertex``."""
    hot = stored(one.groupBy(vertex).count().where(F.col("count") > limit).select(vertex), "motif_hot_vertices")
    through = _times(_times(one.join(hot, vertex, "left_anti"), two), third)
    return through.unionByName(_times(_times(third, one.join(hot, vertex, "left_semi")), two))


def _sum_out(tables: Tables, vertex: str, exists: bool, limit: float) -> None:
    near = {key: tables.pop(key) for key in list(tables) if vertex in key}
    left = sorted(frozenset().union(*near) - {vertex})
    alone = near.pop(frozenset({vertex}), None)
    parts = list(near.values())
    if alone is not None:
        parts = [_times(parts[0], alone), *parts[1:]] if parts else [alone]
    if len(parts) == 2 and len(left) == 2 and frozenset(left) in tables:
        joined = _closed(*parts, tables.pop(frozenset(left)), vertex, limit)
    else:
        joined = reduce(_times, parts)
    count = F.max(exact(F.lit(1))) if exists else F.sum("n")
    _put(tables, joined.groupBy(*left).agg(count.cast(EXACT).alias("n")))


def _count(pairs: DataFrame, pattern: Sequence[Edge], distinct: bool, limit: float) -> DataFrame:
    """One row with the number of matches ``n``; with ``distinct``, of those that differ in a named part."""
    tables: Tables = {}
    for a, name, b in pattern:
        count = F.lit(1) if distinct and not name else F.col("n_labels") if distinct else F.col("n")
        rows = pairs.where(F.col("src") == F.col("dst")) if a == b else pairs
        ends = {a: "src", b: "dst"} if a != b else {a: "src"}
        _put(tables, rows.select(*[F.col(c).alias(v) for v, c in ends.items()], exact(count).alias("n")))
    edges_named = {v for a, name, b in pattern if name for v in (a, b)}
    left = dict.fromkeys(v for a, _, b in pattern for v in (a, b))
    while left:
        # What only has to exist goes first, then the vertex with the fewest neighbours.
        free = [v for v in left if distinct and v.startswith("_") and v not in edges_named]
        vertex = min(free or left, key=lambda v: len(frozenset().union(*[key for key in tables if v in key])))
        _sum_out(tables, vertex, bool(free), limit)
        del left[vertex]
    return tables[frozenset()].select(F.coalesce("n", exact(F.lit(0))).alias("n"))


def count_matches(pairs: DataFrame, pattern: Sequence[Edge], absent: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """One row ``n_matches``: how many rows :func:`spograph.operators.motifs.match_motif` would return.

    ``pairs`` comes from :func:`edge_pairs`.  Every end of an edge counts as a
    vertex, and a pattern may fall into parts without a common vertex.
    """
    limit, terms = math.sqrt(pairs.count()), []
    for size in range(len(absent) + 1):
        for present in combinations(absent, size):
            found = _count(pairs, [*pattern, *[(a, None, b) for a, b in present]], bool(absent), limit)
            terms.append(found.select((F.col("n") * (-1) ** size).cast(EXACT).alias("n")))
    return reduce(DataFrame.unionByName, terms).agg(F.sum("n").cast("bigint").alias("n_matches"))
