"""Groups of documents connected by links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spograph.session import stored


def components(links: DataFrame) -> DataFrame:
    """Connected components of links ``a``, ``b``: one row for each ``node`` with its smallest member.

    A union-find over tables: in each round every vertex joins the neighbour
    that comes first in an order drawn anew, links move to what their ends
    joined, and links inside a vertex vanish.  A fixed share of the vertices
    disappears in each round, whatever the shape of the graph, so the rounds
    grow with the logarithm of its size.
    """
    edges = stored(links.where("a <> b").select("a", "b").distinct(), "component_links")
    labels = stored(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "component_nodes")
    labels = labels.withColumn("label", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        turn += 1
        order = lambda vertex: F.struct(F.xxhash64(vertex, F.lit(turn)).alias("place"), F.col(vertex).alias("id"))
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = ends.groupBy("a").agg(F.min(order("b")).alias("next"))
        joined = stored(
            joined.select(F.col("a").alias("vertex"), F.least(order("a"), F.col("next"))["id"].alias("to")),
            "component_joins",
        )
        moved = _replaced(_replaced(edges, "a", joined), "b", joined).where("a <> b")
        edges = stored(moved.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "component_links")
        labels = stored(_replaced(labels, "label", joined), "component_labels")
    smallest = stored(labels.groupBy("label").agg(F.min("node").alias("component")), "component_ids")
    return labels.join(smallest, "label").select("node", "component")


def _replaced(df: DataFrame, column: str, joined: DataFrame) -> DataFrame:
    """Move the vertices in ``column`` to what they joined."""
    to: Column = F.coalesce("to", column)
    return df.join(joined, F.col(column) == F.col("vertex"), "left").withColumn(column, to).drop("vertex", "to")
