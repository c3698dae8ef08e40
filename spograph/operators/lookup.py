"""A graph stored for lookups of single vertices.

Every edge is stored from both of its ends, in the folder that the end's hash
names, and sorted by vertex inside it.  A lookup reads the folders of the
vertices asked for, and in them only the row groups whose range of ids fits.
Vertices lie in folders of the same kind.

A vertex that a third of all edges touch is spread over several files, since
tasks take ranges of (vertex, neighbour).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spograph.graph import Graph
from spograph.session import read_or_empty

BUCKETS = 64
SIDES_SCHEMA = "id string, direction string, other string, label string, n_edges bigint, bucket int"
VERTICES_SCHEMA = "id string, attrs array<string>, bucket int"


def _bucket(vertex: Column | str) -> Column:
    return F.pmod(F.xxhash64(vertex), F.lit(BUCKETS)).cast("int")


def edge_sides(edges: DataFrame) -> DataFrame:
    """Edges seen from each end: ``id, direction, other, label, n_edges`` with parallel edges counted."""
    sides = F.array(
        F.struct(F.col("src").alias("id"), F.lit("out").alias("direction"), F.col("dst").alias("other")),
        F.struct(F.col("dst").alias("id"), F.lit("in").alias("direction"), F.col("src").alias("other")),
    )
    rows = edges.select(F.explode(sides).alias("s"), "label").select("s.id", "s.direction", "s.other", "label")
    return rows.groupBy("id", "direction", "other", "label").agg(F.count(F.lit(1)).alias("n_edges"))


def write_lookup_store(g: Graph, dest: str) -> None:
    """Write ``dest/sides`` and ``dest/vertices``."""
    for table, name, order in ((edge_sides(g.edges), "sides", ["id", "other"]), (g.vertices, "vertices", ["id"])):
        rows = table.withColumn("bucket", _bucket("id")).repartitionByRange("bucket", *order)
        rows.sortWithinPartitions("bucket", *order).write.mode("errorifexists").partitionBy("bucket").parquet(f"{dest}/{name}")


def read_sides(spark: SparkSession, dest: str) -> DataFrame:
    """The stored sides of all edges."""
    return read_or_empty(spark, f"{dest}/sides", SIDES_SCHEMA).drop("bucket")


def _of(rows: DataFrame, nodes: Sequence[str]) -> DataFrame:
    """Rows of the given vertices, reading only their folders."""
    folders = rows.sparkSession.range(1).select(F.explode(F.array(*[_bucket(F.lit(node)) for node in nodes])).alias("b"))
    return rows.where(F.col("bucket").isin([row["b"] for row in folders.distinct().collect()]) & F.col("id").isin(list(nodes)))


def stored_neighborhood(spark: SparkSession, dest: str, *nodes: str) -> Graph:
    """The edges at the given vertices and the vertices at their ends, from the stored tables.

    An edge between two of the vertices, and a self-loop, is found from both
    ends and returned once.  Vertices are read from the folders that the found
    edges lead to.
    """
    if not nodes:
        raise ValueError("name at least one vertex")
    sides = _of(read_or_empty(spark, f"{dest}/sides", SIDES_SCHEMA), nodes)
    out = F.col("direction") == "out"
    # From its target, an edge counts only if its source isn't looked up as well.
    sides = sides.where(out | ~F.col("other").isin(list(nodes)))
    edges = sides.select(F.when(out, F.col("id")).otherwise(F.col("other")).alias("src"), F.when(out, F.col("other")).otherwise(F.col("id")).alias("dst"), "label", "n_edges")
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct().withColumn("bucket", _bucket("id"))
    vertices = read_or_empty(spark, f"{dest}/vertices", VERTICES_SCHEMA).join(ends, ["bucket", "id"], "left_semi")
    repeated = edges.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n_edges"))))
    return Graph(vertices.select("id", "attrs"), repeated.select("src", "dst", "label"))
