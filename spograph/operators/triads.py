"""Open and closed triads of a directed multigraph, and the triad score.

Definitions (``d(v)`` is the out-degree; only vertices with ``d >= 1`` take
part in any position):

* a two-hop walk is a pair of edges ``v1->v2``, ``v2->v3``;
* an open triad is a distinct ``(v1, v2, v3)`` with such a walk and no edge
  ``v1->v3``; vertices may coincide;
* a closed triad is one combination of edges ``v1->v2``, ``v2->v3`` and
  ``v1->v3``, so parallel edges multiply closed triads.

The weight of a triad is ``d(v1) d(v2) d(v3)``; ``ac`` and ``pc`` sum it over
the open and closed triads a vertex starts; the score is ``ac pc / (ac + pc)``.

Listing all two-hop walks is quadratic in the degrees, so scoring never does:

* edges are first collapsed to distinct pairs with a multiplicity ``n``;
* the weight of all distinct walks from ``v1`` is
  ``d(v1) * sum over v1->v2 of d(v2) * reach(v2)`` with
  ``reach(v2) = sum over v2->v3 of d(v3)``: two aggregations and one join;
* closed triads of three different vertices are found by listing each
  undirected triangle once, from its lowest-ranked vertex (rank = undirected
  degree, then name), so no vertex expands more than about ``sqrt(2m)``
  higher-ranked neighbours; the six orientations of a triangle are then
  checked against the six directed multiplicities carried along;
* closed triads with a repeated vertex need a self-loop and come from one join
  with the (small) self-loop table;
* ``ac = walk weight - weight of the distinct closed triads``.

Every function accepts ``keys``: extra columns that split the edges into
independent graphs (for example one graph per predicate).  All sums are exact
38-digit decimals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spograph.functions.weights import EXACT, balance_score, exact, triad_weight
from spograph.session import stored


def _k(keys: Sequence[str]) -> list[str]:
    return list(keys)


def out_degree_table(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``keys..., id, outdegree`` of every vertex with an out-edge, stored.

    Both triad kinds and the score read it, so it is computed once.  Stored, it
    also lets Spark split the joins with vertices that many edges point to.
    """
    degrees = edges.groupBy(*keys, F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("outdegree"))
    return stored(degrees, "out_degrees")


def pair_table(edges: DataFrame, degrees: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct ``(src, dst)`` pairs between non-sink vertices.

    Columns ``keys..., src, dst, n, d_src, d_dst``: ``n`` counts parallel
    edges; pairs into a sink are dropped since a sink never takes part.  The
    table feeds every later step (walks, triangles, self-loop cases), so it is
    stored in the shared folder: it is computed once, later plans start
    from it instead of from the raw lines, and a lost executor does not send
    the work back to the parser.
    """
    k = _k(keys)
    d_src = degrees.select(*k, F.col("id").alias("src"), F.col("outdegree").alias("d_src"))
    d_dst = degrees.select(*k, F.col("id").alias("dst"), F.col("outdegree").alias("d_dst"))
    # Edges into sinks, often most of them, go before anything else is shuffled.
    inner = edges.select(*k, "src", "dst").join(d_dst, [*k, "dst"])
    pairs = inner.groupBy(*k, "src", "dst", "d_dst").agg(F.count(F.lit(1)).alias("n"))
    return stored(pairs.join(d_src, [*k, "src"]).select(*k, "src", "dst", "n", "d_src", "d_dst"), "triad_pairs")


def walk_weights(pairs: DataFrame, keys: Sequence[str] = (), distinct: bool = True) -> DataFrame:
    """``keys..., v1, walk_weight``: summed weight of the walks from v1.

    With ``distinct`` each ``(v1, v2, v3)`` counts once; otherwise every pair
    of edges counts, so parallel edges multiply.
    """
    k = _k(keys)
    mult = (lambda c: exact(c) * exact("n")) if not distinct else exact
    reach = pairs.groupBy(*k, F.col("src").alias("dst")).agg(F.sum(mult("d_dst")).alias("reach"))
    return (
        pairs.join(stored(reach, "triad_reach"), [*k, "dst"])
        .groupBy(*k, F.col("src").alias("v1"))
        .agg((exact(F.max("d_src")) * F.sum(mult("d_dst") * F.col("reach"))).cast(EXACT).alias("walk_weight"))
    )


def walk_count(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``keys..., n_walks``: number of distinct two-hop walks ``(v1, v2, v3)``."""
    k = _k(keys)
    ins = pairs.groupBy(*k, F.col("dst").alias("v")).agg(F.count(F.lit(1)).alias("n_in"))
    outs = pairs.groupBy(*k, F.col("src").alias("v")).agg(F.count(F.lit(1)).alias("n_out"))
    return ins.join(outs, [*k, "v"]).groupBy(*k).agg(F.sum(exact("n_in") * exact("n_out")).cast(EXACT).alias("n_walks"))


def undirected_pairs(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct undirected pairs ``x < y`` of different vertices.

    Columns ``keys..., x, y, n_xy, n_yx, d_x, d_y``: both directed
    multiplicities (0 when absent) and both out-degrees.
    """
    k = _k(keys)
    fwd = F.col("src") < F.col("dst")
    return (
        pairs.where(F.col("src") != F.col("dst"))
        .select(
            *k,
            F.least("src", "dst").alias("x"),
            F.greatest("src", "dst").alias("y"),
            F.when(fwd, F.col("n")).otherwise(F.lit(0)).alias("n_xy"),
            F.when(fwd, F.lit(0)).otherwise(F.col("n")).alias("n_yx"),
            F.when(fwd, F.col("d_src")).otherwise(F.col("d_dst")).alias("d_x"),
            F.when(fwd, F.col("d_dst")).otherwise(F.col("d_src")).alias("d_y"),
        )
        .groupBy(*k, "x", "y")
        .agg(
            F.sum("n_xy").alias("n_xy"),
            F.sum("n_yx").alias("n_yx"),
            F.max("d_x").alias("d_x"),
            F.max("d_y").alias("d_y"),
        )
    )


def triangles(upairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every undirected triangle of three different vertices, listed once.

    Columns ``keys..., a, b, c`` with the six multiplicities ``n_ab, n_ba,
    n_ac, n_ca, n_bc, n_cb`` and the out-degrees ``d_a, d_b, d_c``.
    Each undirected edge is oriented from the lower to the higher rank, where
    rank is (undirected degree, name); a triangle is found once, at its
    lowest-ranked vertex, from two of its higher-ranked neighbours.
    """
    k = _k(keys)
    ends = upairs.select(*k, F.explode(F.array("x", "y")).alias("v"))
    udeg = stored(ends.groupBy(*k, "v").agg(F.count(F.lit(1)).alias("r")), "triangle_ranks")
    ranked = upairs.join(
        udeg.select(*k, F.col("v").alias("x"), F.col("r").alias("r_x")), [*k, "x"]
    ).join(udeg.select(*k, F.col("v").alias("y"), F.col("r").alias("r_y")), [*k, "y"])
    x_low = (F.col("r_x") < F.col("r_y")) | ((F.col("r_x") == F.col("r_y")) & (F.col("x") < F.col("y")))

    def pick(low: str, high: str) -> Column:
        return F.when(x_low, F.col(low)).otherwise(F.col(high))

    # Read three times below (two wedge sides and the closing edge): stored.
    oriented = stored(ranked.select(
        *k,
        pick("x", "y").alias("lo"),
        pick("y", "x").alias("hi"),
        pick("r_y", "r_x").alias("r_hi"),
        pick("n_xy", "n_yx").alias("n_lh"),
        pick("n_yx", "n_xy").alias("n_hl"),
        pick("d_x", "d_y").alias("d_lo"),
        pick("d_y", "d_x").alias("d_hi"),
    ), "triangle_edges")
    first = oriented.select(
        *k,
        F.col("lo").alias("a"),
        F.col("hi").alias("b"),
        F.col("r_hi").alias("r_b"),
        F.col("n_lh").alias("n_ab"),
        F.col("n_hl").alias("n_ba"),
        F.col("d_lo").alias("d_a"),
        F.col("d_hi").alias("d_b"),
    )
    second = oriented.select(
        *k,
        F.col("lo").alias("a"),
        F.col("hi").alias("c"),
        F.col("r_hi").alias("r_c"),
        F.col("n_lh").alias("n_ac"),
        F.col("n_hl").alias("n_ca"),
        F.col("d_hi").alias("d_c"),
    )
    closing = oriented.select(
        *k,
        F.col("lo").alias("b"),
        F.col("hi").alias("c"),
        F.col("n_lh").alias("n_bc"),
        F.col("n_hl").alias("n_cb"),
    )
    b_before_c = (F.col("r_b") < F.col("r_c")) | ((F.col("r_b") == F.col("r_c")) & (F.col("b") < F.col("c")))
    wedges = first.join(second, [*k, "a"]).where(b_before_c)
    return wedges.join(closing, [*k, "b", "c"]).select(
        *k, "a", "b", "c", "n_ab", "n_ba", "n_ac", "n_ca", "n_bc", "n_cb", "d_a", "d_b", "d_c"
    )


def closed_triad_groups(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct closed triads ``keys..., v1, v2, v3, m, mw, w``.

    ``m`` is the number of edge combinations (the triad's multiplicity), ``mw``
    the number of two-hop walks ``v1->v2->v3`` alone, and ``w`` the weight
    ``d(v1) d(v2) d(v3)``.
    """
    k = _k(keys)
    # Read for the ranks, the triangles and the self-loops: grouped once.
    upairs = stored(undirected_pairs(pairs, k), "triad_undirected_pairs")

    def orient(v1: str, v2: str, v3: str, e12: str, e23: str, e13: str) -> Column:
        mw = exact(F.col(e12)) * exact(F.col(e23))
        m = mw * exact(F.col(e13))
        return F.struct(
            F.col(v1).alias("v1"), F.col(v2).alias("v2"), F.col(v3).alias("v3"),
            m.cast(EXACT).alias("m"), mw.cast(EXACT).alias("mw"),
        )

    def closed(table: DataFrame, weight: Column, *triads: Column) -> DataFrame:
        each = table.select(*k, F.explode(F.array(*triads)).alias("t"), weight.alias("w"))
        return each.where(F.col("t.m") > 0).select(*k, "t.v1", "t.v2", "t.v3", "t.m", "t.mw", "w")

    distinct_three = closed(
        triangles(upairs, k),
        triad_weight("d_a", "d_b", "d_c"),
        orient("a", "b", "c", "n_ab", "n_bc", "n_ac"),
        orient("a", "c", "b", "n_ac", "n_cb", "n_ab"),
        orient("b", "a", "c", "n_ba", "n_ac", "n_bc"),
        orient("b", "c", "a", "n_bc", "n_ca", "n_ba"),
        orient("c", "a", "b", "n_ca", "n_ab", "n_cb"),
        orient("c", "b", "a", "n_cb", "n_ba", "n_ca"),
    )

    # Stored, the few self-loops have a known size, so the edges needn't be shuffled to meet them.
    loops = stored(
        pairs.where(F.col("src") == F.col("dst")).select(
            *k, F.col("src").alias("x"), F.col("n").alias("n_xx"), F.col("d_src").alias("d_x")
        ),
        "triad_loops",
    )
    alone = closed(loops, triad_weight("d_x", "d_x", "d_x"), orient("x", "x", "x", "n_xx", "n_xx", "n_xx"))

    def seen_from(x: str, y: str) -> Column:
        return F.struct(
            F.col(x).alias("x"), F.col(y).alias("y"), F.col(f"n_{x}{y}").alias("n_xy"),
            F.col(f"n_{y}{x}").alias("n_yx"), F.col(f"d_{y}").alias("d_y"),
        )

    sides = upairs.select(*k, F.explode(F.array(seen_from("x", "y"), seen_from("y", "x"))).alias("s")).select(*k, "s.*")
    with_loop = closed(
        sides.join(loops, [*k, "x"]),
        triad_weight("d_x", "d_x", "d_y"),
        orient("x", "x", "y", "n_xx", "n_xy", "n_xy"),
        orient("y", "x", "x", "n_yx", "n_xx", "n_yx"),
        orient("x", "y", "x", "n_xy", "n_yx", "n_xx"),
    )
    return distinct_three.unionByName(alone).unionByName(with_loop)


def closed_triads(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row ``keys..., v1, v2, v3`` per combination of closing edges."""
    k = _k(keys)
    return closed_triad_groups(pairs, k).select(
        *k, "v1", "v2", "v3", F.explode(F.array_repeat(F.lit(True), F.col("m").cast("int"))).alias("_r")
    ).drop("_r")


def open_triads(pairs: DataFrame, keys: Sequence[str] = (), distinct: bool = True) -> DataFrame:
    """Walks ``keys..., v1, v2, v3`` with no edge ``v1->v3``.

    With ``distinct`` each open triad is one row; otherwise one row per pair
    of edges, so parallel edges repeat it.  This lists every open triad, so
    its size is that of the output.
    """
    k = _k(keys)
    first = pairs.select(*k, F.col("src").alias("v1"), F.col("dst").alias("v2"), F.col("n").alias("n1"))
    second = pairs.select(*k, F.col("src").alias("v2"), F.col("dst").alias("v3"), F.col("n").alias("n2"))
    direct = pairs.select(*k, F.col("src").alias("v1"), F.col("dst").alias("v3"))
    found = first.join(second, [*k, "v2"]).join(direct, [*k, "v1", "v3"], "left_anti")
    if distinct:
        return found.select(*k, "v1", "v2", "v3")
    return found.select(
        *k, "v1", "v2", "v3", F.explode(F.array_repeat(F.lit(True), (F.col("n1") * F.col("n2")).cast("int"))).alias("_r")
    ).drop("_r")


def two_hop_walks(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per pair of edges ``v1->v2``, ``v2->v3``; parallel edges multiply rows."""
    k = _k(keys)
    first = pairs.select(*k, F.col("src").alias("v1"), F.col("dst").alias("v2"), F.col("n").alias("n1"))
    second = pairs.select(*k, F.col("src").alias("v2"), F.col("dst").alias("v3"), F.col("n").alias("n2"))
    walks = first.join(second, [*k, "v2"])
    return walks.select(
        *k, "v1", "v2", "v3", F.explode(F.array_repeat(F.lit(True), (F.col("n1") * F.col("n2")).cast("int"))).alias("_r")
    ).drop("_r")


def closed_weights(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``keys..., v1, pc, closed_distinct_weight, closed_walk_weight, n_closed, n_closed_distinct``.

    ``closed_walk_weight`` weighs each closed triad by its two-hop walks only,
    the part of the non-distinct walk weight that closes.
    """
    k = _k(keys)
    return closed_triad_groups(pairs, k).groupBy(*k, "v1").agg(
        F.sum(F.col("m") * F.col("w")).cast(EXACT).alias("pc"),
        F.sum("w").cast(EXACT).alias("closed_distinct_weight"),
        F.sum(F.col("mw") * F.col("w")).cast(EXACT).alias("closed_walk_weight"),
        F.sum("m").cast(EXACT).alias("n_closed"),
        F.count(F.lit(1)).alias("n_closed_distinct"),
    )


def triad_weights(pairs: DataFrame, keys: Sequence[str] = (), distinct_open: bool = True) -> DataFrame:
    """``keys..., v1, ac, pc`` (null where a vertex has no triad of a kind).

    ``ac`` is the walk weight minus the closed triads' share of it; a vertex
    has an open triad exactly when ``ac > 0`` (weights are positive).  With
    ``distinct_open=False`` open triads count once per pair of edges.
    """
    k = _k(keys)
    closed = closed_weights(pairs, k)
    walks = walk_weights(pairs, k, distinct_open)
    both = walks.join(closed, [*k, "v1"], "full")
    closing = "closed_distinct_weight" if distinct_open else "closed_walk_weight"
    ac = (F.coalesce(F.col("walk_weight"), F.lit(0).cast(EXACT)) - F.coalesce(F.col(closing), F.lit(0).cast(EXACT))).cast(EXACT)
    return both.select(
        *k,
        "v1",
        F.when(ac > 0, ac).alias("ac"),
        F.when(F.col("pc") > 0, F.col("pc")).alias("pc"),
    )


def triad_scores(edges: DataFrame, keys: Sequence[str] = (), distinct_open: bool = True) -> DataFrame:
    """``keys..., id, outdegree, ac, pc, score`` for vertices with both triad kinds."""
    k = _k(keys)
    degrees = out_degree_table(edges, k)
    pairs = pair_table(edges, degrees, k)
    w = triad_weights(pairs, k, distinct_open).where(F.col("ac").isNotNull() & F.col("pc").isNotNull())
    return (
        w.withColumnRenamed("v1", "id")
        .join(degrees, [*k, "id"])
        .select(*k, "id", "outdegree", "ac", "pc", balance_score("ac", "pc").alias("score"))
    )


def triad_totals(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``keys..., n_open, n_closed``: exact triad counts without listing the triads."""
    k = _k(keys)
    degrees = out_degree_table(edges, k)
    pairs = pair_table(edges, degrees, k)
    zero = F.lit(0).cast(EXACT)
    walks = walk_count(pairs, k).select(*k, "n_walks", zero.alias("n_closed"), zero.alias("n_closed_distinct"))
    closed = closed_triad_groups(pairs, k).select(
        *k, zero.alias("n_walks"), F.col("m").alias("n_closed"), F.lit(1).cast(EXACT).alias("n_closed_distinct")
    )
    # One aggregation over both parts (no join): the totals per key.
    totals = walks.unionByName(closed).groupBy(*k).agg(
        F.sum("n_walks").alias("n_walks"), F.sum("n_closed").alias("n_closed"), F.sum("n_closed_distinct").alias("n_cd")
    )
    return totals.select(
        *k,
        (F.coalesce("n_walks", zero) - F.coalesce("n_cd", zero)).cast(EXACT).alias("n_open"),
        F.coalesce("n_closed", zero).cast(EXACT).alias("n_closed"),
    )
