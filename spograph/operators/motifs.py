"""Motif matching: named vertices, named or anonymous edges, negated edges.

A pattern is a list of edges ``(src_name, edge_name, dst_name)``; an edge name
of ``None`` is anonymous, and so is a vertex whose name begins with ``_``.
``absent`` lists ``(src_name, dst_name)`` pairs that must have no edge.
:func:`parse_motif` reads both from text such as ``(a)-[e]->(b); !(b)-[]->(a)``.

Matching is a chain of equi-joins, one per pattern edge, joined on the vertex
names they share, then one anti-join per negated edge and one inner join per
named vertex (a vertex must exist in the vertex table).  Each named vertex and
edge becomes a struct column of the result, so a match is one row.  Vertex
names may bind the same vertex.  Parallel edges multiply matches, except with
negated edges: then matches that agree in every named part are one match.

Fork motifs, the most used patterns, have direct forms below.  To count the
matches of a motif without listing them, see :mod:`spograph.operators.motif_counts`.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spograph.graph import Graph

Edge = tuple[str, str | None, str]

#: One edge of a motif's text; the exclamation mark negates it.
MOTIF_EDGE = re.compile(r"\s*(!?)\s*\((\w*)\)-\[(\w*)\]->\((\w*)\)\s*")


def parse_motif(text: str) -> tuple[list[Edge], list[tuple[str, str]]]:
    """The pattern and the absent edges of a motif; its edges are separated by semicolons."""
    pattern: list[Edge] = []
    absent: list[tuple[str, str]] = []
    for number, part in enumerate(text.strip().rstrip(";").split(";")):
        found = MOTIF_EDGE.fullmatch(part)
        if not found:
            raise ValueError(f"not a motif edge: {part.strip()!r}")
        negated, a, name, b = found.groups()
        if any(v.startswith("_") for v in (a, name, b)):
            raise ValueError(f"names in a motif can't begin with an underscore: {part.strip()!r}")
        a, b = a or f"_{number}_src", b or f"_{number}_dst"
        if not negated:
            pattern.append((a, name or None, b))
        elif name:
            raise ValueError(f"a negated edge can't have a name: {part.strip()!r}")
        else:
            absent.append((a, b))
    names = [name for _, name, _ in pattern if name]
    if not pattern or len(set(names)) < len(names) or set(names) & {v for a, _, b in pattern for v in (a, b)}:
        raise ValueError(f"a motif needs an edge that isn't negated, and a name of its own for each named edge: {text!r}")
    return pattern, absent


def _edge_rows(g: Graph, a: str, b: str, tag: str | None) -> DataFrame:
    """Edges as ``_v_a, _v_b`` (one column for a self-loop pattern) plus the named struct."""
    edges = g.edges
    cols = [F.col("src").alias(f"_v_{a}")]
    if a == b:
        edges = edges.where(F.col("src") == F.col("dst"))
    else:
        cols.append(F.col("dst").alias(f"_v_{b}"))
    if tag:
        cols.append(F.struct(*[F.col(c) for c in g.edges.columns]).alias(tag))
    return edges.select(*cols)


def _connected_order(pattern: Sequence[Edge]) -> list[Edge]:
    order = [pattern[0]]
    rest = list(pattern[1:])
    bound = {pattern[0][0], pattern[0][2]}
    while rest:
        nxt = next((e for e in rest if e[0] in bound or e[2] in bound), None)
        if nxt is None:
            raise ValueError("pattern edges must form one connected pattern; a disconnected one is a cross product")
        rest.remove(nxt)
        order.append(nxt)
        bound |= {nxt[0], nxt[2]}
    return order


def match_motif(g: Graph, pattern: Sequence[Edge], absent: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Every match of ``pattern`` in ``g``; see the module docstring."""
    if not pattern:
        raise ValueError("a pattern needs at least one edge")
    result: DataFrame | None = None
    bound: list[str] = []
    for a, name, b in _connected_order(pattern):
        rows = _edge_rows(g, a, b, name)
        shared = [f"_v_{v}" for v in dict.fromkeys((a, b)) if v in bound]
        result = rows if result is None else result.join(rows, shared)
        bound += [v for v in dict.fromkeys((a, b)) if v not in bound]
    for a, b in absent:
        ends = [f"_v_{v}" for v in dict.fromkeys((a, b)) if v in bound]
        if not ends:
            raise ValueError("a negated edge must share a vertex with the pattern")
        result = result.join(_edge_rows(g, a, b, None).select(*ends).distinct(), ends, "left_anti")
    named = [v for v in bound if not v.startswith("_")]
    if absent:
        result = result.select(*[f"_v_{v}" for v in named], *[name for _, name, _ in pattern if name]).distinct()
    for v in named:
        props = g.vertices.select(
            F.col("id").alias(f"_v_{v}"), F.struct(*[F.col(c) for c in g.vertices.columns]).alias(v)
        )
        result = result.join(props, f"_v_{v}")
    ordered = dict.fromkeys(c for edge in pattern for c in edge if c and not c.startswith("_"))
    return result.select(*ordered)


def forks(edges: DataFrame) -> DataFrame:
    """Ordered pairs of edge rows leaving the same vertex, an edge paired with itself included.

    Columns ``a, b, ab_label, c, ac_label``; the row count is the sum of
    squared out-degrees.  The join is on the source, so the work per source is
    its own output.
    """
    first = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("label").alias("ab_label"))
    second = edges.select(F.col("src").alias("a"), F.col("dst").alias("c"), F.col("label").alias("ac_label"))
    return first.join(second, "a").select("a", "b", "ab_label", "c", "ac_label")


def author_forks(edges: DataFrame, label_text: str = "user_id") -> DataFrame:
    """Forks whose first edge label contains ``label_text``.

    The filter is applied to the first edge before the join, so only author
    edges are expanded.
    """
    first = edges.where(F.col("label").contains(label_text)).select(
        F.col("src").alias("a"), F.col("dst").alias("b"), F.col("label").alias("ab_label")
    )
    second = edges.select(F.col("src").alias("a"), F.col("dst").alias("c"), F.col("label").alias("ac_label"))
    return first.join(second, "a").select("a", "b", "ab_label", "c", "ac_label")


def author_link_counts(edges: DataFrame, link_label: str, left: str, right: str) -> DataFrame:
    """Per (author, linked entity): the number of distinct tweets pairing them.

    Author edges (label containing ``user_id``) are joined on the tweet with
    edges labelled exactly ``link_label``; the distinct count is combined
    before the shuffle.
    """
    authors = edges.where(F.col("label").contains("user_id")).select(F.col("src").alias("a"), F.col("dst").alias(left))
    links = edges.where(F.col("label") == F.lit(link_label)).select(F.col("src").alias("a"), F.col("dst").alias(right))
    return authors.join(links, "a").groupBy(left, right).agg(F.count_distinct("a").alias("n_tweets"))
