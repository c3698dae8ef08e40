"""Invariants on random small multigraphs (parallel edges and self-loops included)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spograph.operators import build, degrees, motifs, triads

VERTICES = st.sampled_from(["a", "b", "c", "d", "e", "É", "", "x y"])
EDGES = st.lists(st.tuples(VERTICES, VERTICES), min_size=0, max_size=30)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, edges):
    return spark.createDataFrame(edges, "src string, dst string").withColumn("label", F.lit("l"))


@SETTINGS
@given(edges=EDGES)
def test_degrees_and_forks(spark, edges):
    df = frame(spark, edges)
    total = sum(r.degree for r in degrees.total_degrees(df).collect())
    assert total == 2 * len(edges)
    out = {}
    for a, _ in edges:
        out[a] = out.get(a, 0) + 1
    assert motifs.forks(df).count() == sum(v * v for v in out.values())


@SETTINGS
@given(edges=EDGES)
def test_walks_split_into_open_and_closed(spark, edges):
    df = frame(spark, edges)
    pairs = triads.pair_table(df, triads.out_degree_table(df))
    walks = {tuple(r) for r in triads.two_hop_walks(pairs).collect()}
    opened = {tuple(r) for r in triads.open_triads(pairs).collect()}
    closed = {tuple(r) for r in triads.closed_triads(pairs).collect()}
    assert opened | closed == walks and not opened & closed
    totals = triads.triad_totals(df).first()
    assert int(totals.n_open) == len(opened)
    assert int(totals.n_closed) == triads.closed_triads(pairs).count()


@SETTINGS
@given(edges=EDGES)
def test_scores_do_not_depend_on_partitioning(spark, edges):
    df = frame(spark, edges)
    one = sorted(tuple(r) for r in triads.triad_scores(df.coalesce(1)).collect())
    many = sorted(tuple(r) for r in triads.triad_scores(df.repartition(7)).collect())
    assert one == many


@SETTINGS
@given(facts=st.lists(st.tuples(VERTICES, st.sampled_from(["<p>", "<q>"]), VERTICES), min_size=1, max_size=20))
def test_kb_graph_decodes_to_input(spark, facts):
    lines = spark.createDataFrame(
        [("f", "\t".join(["<id>", s, p, o])) for s, p, o in facts], "file_name string, value string"
    )
    g = build.kb_graph(spark, lines)
    names = {r.id: r.name for r in g.vertices.collect()}
    decoded = sorted((names[r.src], r.label, names[r.dst]) for r in g.edges.collect())
    # Lines whose last fields are empty have fewer than four fields and are not facts.
    kept = [(s, p, o) for s, p, o in facts if o != ""]
    assert decoded == sorted(kept)
