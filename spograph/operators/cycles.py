"""Reciprocal edges and directed three-cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spograph.operators.triads import triangles, undirected_pairs


def reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """``a, b, n_ab, n_ba`` for different vertices with edges both ways, ``a < b``.

    One aggregation keyed by the unordered pair counts both directions; no
    self-join is needed.  Self-loops are ignored.
    """
    fwd = F.col("src") < F.col("dst")
    return (
        edges.where(F.col("src") != F.col("dst"))
        .groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .agg(
            F.count(F.when(fwd, F.lit(1))).alias("n_ab"),
            F.count(F.when(~fwd, F.lit(1))).alias("n_ba"),
        )
        .where((F.col("n_ab") > 0) & (F.col("n_ba") > 0))
    )


def three_cycles(edges: DataFrame) -> DataFrame:
    """Directed cycles ``v1->v2->v3->v1`` over three different vertices.

    Each cycle appears once, rotated to start at its smallest name; the two
    orientations of a triangle are different cycles.  ``n_walks`` multiplies
    the three edge multiplicities.  Triangles are listed once each by the
    degree-ordered enumeration of :func:`spograph.operators.triads.triangles`.
    """
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")).select(
        "src", "dst", "n", F.lit(1).alias("d_src"), F.lit(1).alias("d_dst")
    )
    tri = triangles(undirected_pairs(pairs))

    def cycle(p: str, q: str, r: str, e1: str, e2: str, e3: str):
        return F.struct(
            F.col(p).alias("p"), F.col(q).alias("q"), F.col(r).alias("r"),
            (F.col(e1) * F.col(e2) * F.col(e3)).cast("bigint").alias("n"),
        )

    both = tri.select(
        F.explode(F.array(cycle("a", "b", "c", "n_ab", "n_bc", "n_ca"), cycle("a", "c", "b", "n_ac", "n_cb", "n_ba"))).alias("t")
    ).where(F.col("t.n") > 0)
    p, q, r = F.col("t.p"), F.col("t.q"), F.col("t.r")
    first = F.least(p, q, r)
    return both.select(
        first.alias("v1"),
        F.when(first == p, q).when(first == q, r).otherwise(p).alias("v2"),
        F.when(first == p, r).when(first == q, p).otherwise(q).alias("v3"),
        F.col("t.n").alias("n_walks"),
    )
