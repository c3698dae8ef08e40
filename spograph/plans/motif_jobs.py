"""Motifs over the tweet graph and the influence graph."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spograph.graph import Graph
from spograph.operators import build, motif_counts, motifs
from spograph.plans import tables
from spograph.session import stored
from spograph.sources import kb, tweets

MOTIFS = {
    "fork": "(a)-[ab]->(b); (a)-[ac]->(c)",
    "open": "(v1)-[]->(v2); (v2)-[]->(v3); !(v1)-[]->(v3)",
    "closed": "(v1)-[]->(v2); (v2)-[]->(v3); (v1)-[]->(v3)",
}


def motif_graphs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Edges ``src, dst, label`` by graph: ``tweets``, and ``influence`` among entities with out-going influence."""
    influence = build.influence_edges(kb.read_kb_facts(tables.kb_fact_lines(spark, folder)))
    active = influence.select(F.col("src").alias("dst")).distinct()
    return {
        "tweets": build.tweet_edges(tweets.relation_triples(tables.tweet_lines(spark, folder))),
        "influence": influence.join(active, "dst", "left_semi").select("src", "dst", F.lit("influences").alias("label")),
    }


def motif_census(spark: SparkSession, folder: str, named: Mapping[str, str] = MOTIFS) -> DataFrame:
    """Count the matches of each motif in the tweet graph and in the influence graph.

    The profile shows how a graph is built, such as how often influence
    closes.  ``named`` maps names to motif texts.
    """
    rows = []
    for graph, edges in motif_graphs(spark, folder).items():
        pairs = motif_counts.edge_pairs(edges)
        for name, text in named.items():
            counts = motif_counts.count_matches(pairs, *motifs.parse_motif(text))
            rows.append(counts.select(F.lit(graph).alias("graph"), F.lit(name).alias("motif"), "n_matches"))
    return reduce(DataFrame.unionByName, rows)


def motif_matches(spark: SparkSession, folder: str, graph: str, text: str) -> DataFrame:
    """The matches themselves: one row each, with a column for every named vertex and edge."""
    edges = stored(motif_graphs(spark, folder)[graph], "motif_edges")
    vertices = stored(build.edge_endpoints(edges).distinct(), "motif_vertices")
    return motifs.match_motif(Graph(vertices, edges), *motifs.parse_motif(text))
