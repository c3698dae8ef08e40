"""Counted motif matches against the listed ones, on small random multigraphs."""

import random

import pytest

from spograph.graph import Graph
from spograph.operators import build
from spograph.operators.motif_counts import count_matches, edge_pairs
from spograph.operators.motifs import match_motif, parse_motif

MOTIFS = [
    "(a)-[ab]->(b); (a)-[ac]->(c)",
    "(a)-[]->(b); (b)-[]->(c); (a)-[]->(c)",
    "(a)-[]->(b); (b)-[x]->(c); (c)-[]->(a)",
    "(a)-[]->(a); (a)-[e]->(b)",
    "(a)-[]->(b); (b)-[]->(c); !(a)-[]->(c)",
    "(a)-[e]->(b); (b)-[]->(c); !(a)-[]->(c); !(c)-[]->(a)",
    "(a)-[]->(b); (b)-[]->(c); (c)-[]->(d); (d)-[]->(a)",
    "(a)-[]->(b); (b)-[]->(); !(b)-[]->(a)",
    "(a)-[]->(b); !(b)-[]->()",
    "(a)-[]->(); (a)-[]->()",
    "(a)-[]->(b); (b)-[]->(c); (a)-[]->(c); (a)-[]->(d)",
]


@pytest.fixture(scope="module", params=[1, 2])
def multigraph(spark, request):
    draw = random.Random(request.param)
    # One vertex has most of the edges, and some edges are repeated or loops.
    rows = [(str(min(draw.randrange(9), draw.randrange(9))), str(draw.randrange(9)), draw.choice("xy")) for _ in range(45)]
    edges = spark.createDataFrame(rows, "src string, dst string, label string")
    return Graph(build.edge_endpoints(edges).distinct(), edges), edge_pairs(edges)


@pytest.mark.parametrize("text", MOTIFS)
def test_counts_equal_listed_matches(multigraph, text):
    graph, pairs = multigraph
    pattern, absent = parse_motif(text)
    counted = count_matches(pairs, pattern, absent).first()["n_matches"]
    assert counted == match_motif(graph, pattern, absent).count()


def test_parts_without_a_common_vertex_are_counted(multigraph):
    _, pairs = multigraph
    edges = count_matches(pairs, [("a", None, "b")]).first()["n_matches"]
    assert edges == 45 and count_matches(pairs, [("a", None, "b"), ("c", None, "d")]).first()["n_matches"] == 45**2


def test_no_edges_no_matches(spark):
    pairs = edge_pairs(spark.createDataFrame([], "src string, dst string, label string"))
    assert [count_matches(pairs, *parse_motif(text)).first()["n_matches"] for text in MOTIFS[:5]] == [0] * 5


@pytest.mark.parametrize("text", ["", "(a)->(b)", "!(a)-[]->(b)", "(a)-[e]->(b); (b)-[e]->(c)", "(a)-[]->(b); !(a)-[e]->(b)", "(_a)-[]->(b)", "(a)-[a]->(b)"])
def test_unclear_motifs_are_refused(text):
    with pytest.raises(ValueError):
        parse_motif(text)
