"""The difference between two tweet graphs, and its application.

Edges are compared as a multiset, so a changed number of parallel edges is a
change.  Vertices are compared by their whole attribute set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spograph.graph import Graph


def graph_changes(old: Graph, new: Graph, keys: Sequence[str] = ()) -> DataFrame:
    """What turns ``old`` into ``new``: ``keys..., kind, src, dst, label, change, id, old_attrs, attrs``.

    An ``edge`` row gives the change in the number of equal edges.  A
    ``vertex`` row gives the attributes before and after, null where the
    vertex doesn't exist.  What stays the same has no row.
    """
    signed = [g.edges.select(*keys, "src", "dst", "label", F.lit(sign).cast("long").alias("n")) for g, sign in ((old, -1), (new, 1))]
    edges = signed[0].unionByName(signed[1]).groupBy(*keys, "src", "dst", "label").agg(F.sum("n").alias("change"))
    before = old.vertices.select(*keys, "id", F.col("attrs").alias("old_attrs"))
    vertices = before.join(new.vertices.select(*keys, "id", "attrs"), [*keys, "id"], "full")
    return (
        edges.where("change <> 0")
        .withColumn("kind", F.lit("edge"))
        .unionByName(vertices.where(~F.col("old_attrs").eqNullSafe(F.col("attrs"))).withColumn("kind", F.lit("vertex")), True)
        .select(*keys, "kind", "src", "dst", "label", "change", "id", "old_attrs", "attrs")
    )


def apply_changes(g: Graph, changes: DataFrame) -> Graph:
    """The graph after ``changes`` from :func:`graph_changes`."""
    edges = g.edges.select("src", "dst", "label", F.lit(1).cast("long").alias("change"))
    edges = edges.unionByName(changes.where("kind = 'edge'").select("src", "dst", "label", "change"))
    counts = edges.groupBy("src", "dst", "label").agg(F.sum("change").alias("n")).where("n > 0")
    touched = changes.where("kind = 'vertex'")
    kept = g.vertices.select("id", "attrs").join(touched.select("id"), "id", "left_anti")
    return Graph(
        kept.unionByName(touched.where("attrs is not null").select("id", "attrs")),
        counts.select("src", "dst", "label", F.explode(F.sequence(F.lit(1), "n"))).drop("col"),
    )
