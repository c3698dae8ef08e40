"""Degree tables and hub selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spograph.operators.build import edge_endpoints


def total_degrees(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``id, degree``: edge ends per vertex; a self-loop counts twice.

    The count is combined before the shuffle, so a vertex holding a third of
    all edges costs one row per task.
    """
    return edge_endpoints(edges, keys).groupBy(*keys, "id").agg(F.count(F.lit(1)).alias("degree"))


def in_degrees(edges: DataFrame, min_degree: int = 1) -> DataFrame:
    """``id, indegree`` for vertices with at least ``min_degree`` in-edges."""
    return (
        edges.groupBy(F.col("dst").alias("id"))
        .agg(F.count(F.lit(1)).alias("indegree"))
        .where(F.col("indegree") >= min_degree)
    )


def out_degrees(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``id, outdegree`` for every vertex with an out-edge (parallel edges count)."""
    return edges.groupBy(*keys, F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("outdegree"))


def degree_histogram(degrees: DataFrame) -> DataFrame:
    """``degree, n_vertices``."""
    return degrees.groupBy("degree").agg(F.count(F.lit(1)).alias("n_vertices"))


def top_hubs(degrees: DataFrame, k: int = 15, min_degree: int = 3, keys: Sequence[str] = ()) -> DataFrame:
    """The ``k`` highest-degree vertices with degree at least ``min_degree``.

    Ties are broken by ascending id.  Without keys this plans as a distributed
    top-k (each task keeps k rows); with keys the rank filter is pushed below
    the shuffle as a per-group limit.  Returns ``keys..., id, degree, rank``.
    """
    eligible = degrees.where(F.col("degree") >= min_degree)
    if not keys:
        top = eligible.orderBy(F.col("degree").desc(), F.col("id").asc()).limit(k)
        # At most k rows remain, so a window over all of them is cheap.
        w = Window.orderBy(F.col("degree").desc(), F.col("id").asc())
        return top.withColumn("rank", F.row_number().over(w).cast("int"))
    w = Window.partitionBy(*keys).orderBy(F.col("degree").desc(), F.col("id").asc())
    return (
        eligible.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
    )
