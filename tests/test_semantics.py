"""Hand-sized inputs with expected values worked out by hand, and edge cases.

All lines here are made up for the tests.
"""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spograph.functions import balance_score, predicate_label
from spograph.graph import Graph
from spograph.operators import build, cycles, degrees, motifs, triads
from spograph.plans import tweet_jobs
from spograph.sources import kb, tweets

TWEETS = [
    "t1|tweet_user_id|u1",
    "t1|tweet_entities_hashtags_text|spark",
    "t1|tweet_entities_user_mentions_id|u2",
    "t1|tweet_place_id|p1",
    "t1|tweet_text|hello: world",
    "t1|tweet_user_screen_name|ann",
    "t1|tweet_entities_user_mentions_screen_name|bo",
    "t1|tweet_place_name|Oslo",
    "t2|tweet_user_id|u1",
    "t2|tweet_entities_hashtags_text|spark",
    "t2|tweet_entities_hashtags_text|spark",
    "t3|tweet_user_id|u2|",
    "t3|tweet_text|what is place_id",
    "t4|tweet_text|alone",
    "t5|tweet_user_id|",
    "t5|tweet_lang|en",
]

FACTS = [
    ("<f1>", "<A>", "<influences>", "<B>"),
    ("<f2>", "<A>", "<influences>", "<C>"),
    ("<f3>", "<B>", "<influences>", "<C>"),
    ("<f4>", "<B>", "<influences>", "<D>"),
    ("<f5>", "<C>", "<influences>", "<D>"),
    ("<f6>", "<C>", "<influences>", "<A>"),
    ("<f7>", "<D>", "<influences>", "<E>"),
    ("<f8>", "<A>", "<actedIn>", "<M>"),
    ("<f9>", "<B>", "<directed>", "<M>"),
]


def lines(spark, values, name="tweets/2031030100.txt"):
    return spark.createDataFrame([(name, v) for v in values], "file_name string, value string")


def fact_lines(spark, facts):
    return lines(spark, ["\t".join(f) for f in facts], "facts/kb.tsv")


@pytest.fixture(scope="module")
def tweet_graph(spark):
    return build.tweet_graph(lines(spark, TWEETS))


def test_tweet_graph_edges_and_vertices(tweet_graph):
    edges = sorted(tuple(r) for r in tweet_graph.edges.collect())
    assert len(edges) == 9
    assert edges.count(("t2", "spark", "hashtags_text")) == 2
    assert ("t3", "what is place_id", "tweet_text") in edges
    ids = {r.id for r in tweet_graph.vertices.collect()}
    assert ids == {"t1", "t2", "t3", "t4", "u1", "u2", "spark", "p1", "what is place_id"}


def test_attribute_sets(tweet_graph):
    attrs = {r.id: r.attrs for r in tweet_graph.vertices.collect()}
    assert attrs["t1"] == ["id", "place_name:Oslo", "screen_name:ann", "screen_name:bo", "tweet_text:hello: world"]
    assert attrs["t4"] == ["tweet_text:alone"]


def test_forks(tweet_graph):
    assert motifs.forks(tweet_graph.edges).count() == 29
    assert motifs.author_forks(tweet_graph.edges).count() == 9


def test_general_motif_matches_forks(tweet_graph):
    found = motifs.match_motif(tweet_graph, [("a", "ab", "b"), ("a", "ac", "c")])
    assert found.count() == 29
    assert found.columns == ["a", "ab", "b", "ac", "c"]
    # Tweets linking to an entity with no edge back: every edge here, the repeated one once.
    assert motifs.match_motif(tweet_graph, [("a", None, "b")], absent=[("b", "a")]).count() == 8
    with pytest.raises(ValueError):
        motifs.match_motif(tweet_graph, [("a", None, "b"), ("c", None, "d")])


def test_triad_motifs_match_the_triad_listing(spark):
    edges = build.influence_edges(kb.read_kb_facts(fact_lines(spark, FACTS)))
    outdegrees = triads.out_degree_table(edges)
    pairs = triads.pair_table(edges, outdegrees)
    g = Graph(outdegrees.select("id"), edges)  # only vertices with out-edges take part
    walk = [("v1", None, "v2"), ("v2", None, "v3")]
    ends = lambda df: sorted(tuple(row) for row in df.select("v1.id", "v2.id", "v3.id").collect())
    rows = lambda df: sorted(tuple(row) for row in df.select("v1", "v2", "v3").collect())
    assert ends(motifs.match_motif(g, [*walk, ("v1", None, "v3")])) == rows(triads.closed_triads(pairs)) != []
    assert ends(motifs.match_motif(g, walk, absent=[("v1", "v3")])) == rows(triads.open_triads(pairs)) != []


def test_motif_query_takes_a_pattern_and_a_graph(spark, sf_small):
    found = tweet_jobs.motif_match(spark, sf_small)
    assert found.columns == ["graph", "a", "first", "b", "second"]
    assert found.where("graph = 'tweets'").count() > 0
    forks = tweet_jobs.motif_match(spark, sf_small, [("a", "ab", "b"), ("a", "ac", "c")], graphs=["tweets"], where=None)
    assert forks.count() == tweet_jobs.forks(spark, sf_small).count()


def test_published_views(spark, sf_small):
    doc = tweet_jobs.tweet_hub_subgraph_export(spark, sf_small).first()
    assert spark.table("tweets_edges").count() == tweet_jobs.tweet_edges(spark, sf_small).count()
    assert spark.table("tweets_vertices").count() == tweet_jobs.vertex_attribute_sets(spark, sf_small).count()
    tweet_jobs.author_forks_report(spark, sf_small)
    assert spark.table("hubs_edges").count() == len(json.loads(doc["doc"])["edges"]) > 0


def test_pipe_in_text_and_short_lines(spark):
    rows = tweets.read_tweet_triples(lines(spark, ["t9|tweet_text|a|b", "t9|tweet_place_id|", "", "x|y\r"])).collect()
    assert [(r.subject, r.predicate, r.object) for r in rows] == [("t9", "tweet_text", "a|b")]
    q = {(r.value, r.n_fields) for r in tweets.tweet_line_quarantine(lines(spark, ["t9|tweet_place_id|", "", "x|y\r"])).collect()}
    assert q == {("t9|tweet_place_id|", 2), ("", 0), ("x|y\r", 2)}


def test_line_separator_filter(spark):
    text = "t1|tweet_user_id|u 1"
    l = lines(spark, [text, "t2|tweet_user_id|u 2", "t3|tweet_user_id|u3\r"])
    assert {r.subject for r in tweets.relation_triples(l).collect()} == {"t1", "t3"}
    assert {r.subject for r in tweets.relation_triples(l, match="predicate").collect()} == {"t1", "t2", "t3"}


def test_predicate_labels(spark):
    df = spark.createDataFrame([("text",), ("a_b_c_",), ("tweet_user_id_str",), ("a__b",)], "p string")
    assert [r[0] for r in df.select(predicate_label("p")).collect()] == ["text", "b_c", "id_str", "_b"]


def test_kb_lines(spark):
    raw = ["<f>\t<A>\t<p>\t<B>", "\t<A>\t<p>\t<B>\textra", "<A>\t<p>\t<B>", "<f>\t<A>\t<p>\t\t", "", "#c", "<f>\t<A>\t<p>\t<B>\t"]
    facts = kb.read_kb_facts(lines(spark, raw)).collect()
    assert [(r.rdf_id, r.subject, r.object) for r in facts] == [("<f>", "<A>", "<B>"), ("", "<A>", "<B>"), ("<f>", "<A>", "<B>")]
    q = sorted(r.n_fields for r in kb.kb_line_quarantine(lines(spark, raw)).collect())
    assert q == [0, 1, 3, 3]
    with pytest.raises(Exception):
        kb.read_kb_facts(lines(spark, raw), strict=True).collect()


def _scores(spark, facts):
    edges = build.influence_edges(kb.read_kb_facts(fact_lines(spark, facts)))
    return {r.id: (int(r.ac), int(r.pc), round(r.score, 6)) for r in triads.triad_scores(edges).collect()}


def test_triad_scores_small(spark):
    assert _scores(spark, FACTS) == {"<A>": (16, 8, 5.333333), "<B>": (8, 4, 2.666667)}


def test_triad_scores_parallel_edge(spark):
    got = _scores(spark, FACTS + [("<f10>", "<A>", "<influences>", "<B>")])
    assert got["<A>"] == (30, 24, 13.333333)
    assert got["<B>"][2] == 3.0


def test_self_loop_triads(spark):
    edges = spark.createDataFrame([("X", "X")], "src string, dst string")
    pairs = triads.pair_table(edges, triads.out_degree_table(edges))
    assert [tuple(r) for r in triads.closed_triads(pairs).collect()] == [("X", "X", "X")]
    assert triads.open_triads(pairs).count() == 0
    assert degrees.total_degrees(edges.withColumn("label", F.lit("l"))).first().degree == 2


def test_triads_match_brute_force(spark):
    import random

    rng = random.Random(7)
    for _ in range(5):
        es = [(rng.choice("ABCDEF"), rng.choice("ABCDEFG")) for _ in range(25)]
        edges = spark.createDataFrame(es, "src string, dst string")
        pairs = triads.pair_table(edges, triads.out_degree_table(edges))
        d = {}
        for a, _ in es:
            d[a] = d.get(a, 0) + 1
        live = [(a, b) for a, b in es if b in d]
        walks = [(a, b, c) for a, b in live for b2, c in live if b2 == b]
        present = set(live)
        want_open = {w for w in walks if (w[0], w[2]) not in present}
        want_closed = sorted((a, b, c) for a, b in live for b2, c in live if b2 == b for a3, c3 in live if a3 == a and c3 == c)
        assert {tuple(r) for r in triads.open_triads(pairs).collect()} == want_open
        assert sorted(tuple(r) for r in triads.closed_triads(pairs).collect()) == want_closed
        assert sorted(tuple(r) for r in triads.two_hop_walks(pairs).collect()) == sorted(walks)
        totals = triads.triad_totals(edges).first()
        assert (int(totals.n_open), int(totals.n_closed)) == (len(want_open), len(want_closed))


def test_cycles(spark):
    es = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "a"), ("a", "c"), ("c", "b"), ("b", "a"), ("x", "x")]
    edges = spark.createDataFrame(es, "src string, dst string")
    assert sorted(tuple(r) for r in cycles.three_cycles(edges).collect()) == [("a", "b", "c", 2), ("a", "c", "b", 1)]
    assert sorted(tuple(r) for r in cycles.reciprocal_pairs(edges).collect()) == [
        ("a", "b", 1, 1), ("a", "c", 1, 2), ("b", "c", 1, 1)
    ]


def test_ties_at_the_cut(spark):
    rows = [(f"v{i:02d}", 3) for i in range(16)]
    top = degrees.top_hubs(spark.createDataFrame(rows, "id string, degree bigint"))
    assert sorted(r.id for r in top.collect()) == [f"v{i:02d}" for i in range(15)]


def test_score_past_64_bits(spark):
    df = spark.createDataFrame([(Decimal(4_000_000_000), Decimal(4_000_000_000))], "ac decimal(38,0), pc decimal(38,0)")
    assert df.select(balance_score("ac", "pc")).first()[0] == 2.0e9


def test_kb_graph_decodes_to_its_facts(spark):
    g = build.kb_graph(spark, fact_lines(spark, FACTS))
    names = {r.id: r.name for r in g.vertices.collect()}
    decoded = sorted((names[r.src], r.label, names[r.dst]) for r in g.edges.collect())
    assert decoded == sorted((s, p, o) for _, s, p, o in FACTS)


def test_stacked_graph_columns(spark, tweet_graph):
    from spograph.graph import stack_tweet_graph

    stacked = stack_tweet_graph(Graph(tweet_graph.vertices, tweet_graph.edges))
    assert stacked.columns == ["kind", "src", "dst", "label", "id", "attrs"]
    assert stacked.where(F.col("kind") == "vertex").count() == 9


def test_triad_scores_with_repeated_open_triads(spark):
    facts = FACTS + [("<f10>", "<A>", "<influences>", "<B>")]
    edges = build.influence_edges(kb.read_kb_facts(fact_lines(spark, facts)))
    got = {r.id: (int(r.ac), int(r.pc), round(r.score, 6)) for r in triads.triad_scores(edges, distinct_open=False).collect()}
    assert got["<A>"] == (36, 24, 14.4)
    assert got["<B>"][2] == 3.0
    pairs = triads.pair_table(edges, triads.out_degree_table(edges))
    from_a = [tuple(r) for r in triads.open_triads(pairs, distinct=False).where(F.col("v1") == "<A>").collect()]
    assert sorted(from_a) == sorted([("<A>", "<B>", "<D>")] * 2 + [("<A>", "<C>", "<D>"), ("<A>", "<C>", "<A>")])


def test_non_distinct_walk_weights_match_brute_force(spark):
    import random

    rng = random.Random(11)
    for _ in range(4):
        es = [(rng.choice("ABCDE"), rng.choice("ABCDEF")) for _ in range(30)]
        edges = spark.createDataFrame(es, "src string, dst string")
        d = {}
        for a, _ in es:
            d[a] = d.get(a, 0) + 1
        live = [(a, b) for a, b in es if b in d]
        present = set(live)
        want = {}
        for a, b in live:
            for b2, c in live:
                if b2 == b and (a, c) not in present:
                    want[a] = want.get(a, 0) + d[a] * d[b] * d[c]
        pairs = triads.pair_table(edges, triads.out_degree_table(edges))
        got = {r.v1: int(r.ac) for r in triads.triad_weights(pairs, distinct_open=False).collect() if r.ac is not None}
        assert got == want


def test_strict_tweet_reading(spark):
    ok = lines(spark, ["t1|tweet_text|plain", "t2|tweet_place_id|"])
    assert tweets.read_tweet_triples(ok, strict=True).count() == 1
    with pytest.raises(Exception):
        tweets.read_tweet_triples(lines(spark, ["t9|tweet_text|a|b"]), strict=True).collect()
