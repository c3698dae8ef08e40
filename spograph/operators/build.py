"""Building the two graphs from parsed lines.

Tweet graph: one edge per relation triple, labelled with the predicate's last
two tokens; a vertex per edge endpoint or attribute subject, carrying the sorted
set of its attributes and the ``id`` marker when it is an endpoint.

Knowledge-base graph: entities numbered densely by name, one edge per fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spograph.functions.labels import ID_MARKER, predicate_label
from spograph.graph import Graph
from spograph.operators.dense_ids import assign_dense_ids
from spograph.session import new_output_dir
from spograph.sources.kb import read_kb_facts
from spograph.sources.tweets import (
    attribute_line,
    attribute_triples,
    parse_tweet_lines,
    relation_line,
    relation_triples,
)


def tweet_edges(relations: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``src, dst, label`` per relation triple; duplicates kept."""
    return relations.select(
        *keys,
        F.col("subject").alias("src"),
        F.col("object").alias("dst"),
        predicate_label("predicate").alias("label"),
    )


def edge_endpoints(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Both ends of every edge as ``id`` (a bag: one row per edge end)."""
    return edges.select(*keys, F.explode(F.array("src", "dst")).alias("id"))


def vertex_attribute_sets(edges: DataFrame, attributes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``id, attrs``: the sorted attribute set of every endpoint or attribute subject.

    The bag of ``(id, 'id')`` marker rows and ``(subject, attr)`` rows is
    aggregated in one shuffle; the set aggregate runs partially before the
    shuffle, so a hot endpoint sends one marker per task, not one per edge.
    """
    markers = edge_endpoints(edges, keys).withColumn("attr", F.lit(ID_MARKER))
    attrs = attributes.select(*keys, F.col("subject").alias("id"), "attr")
    return (
        markers.unionByName(attrs)
        .groupBy(*keys, "id")
        .agg(F.array_sort(F.collect_set("attr")).alias("attrs"))
    )


def tweet_graph(lines: DataFrame, keys: Sequence[str] = (), match: str = "line") -> Graph:
    """The mixed tweet graph of a line table (optionally one graph per ``keys`` value)."""
    edges = tweet_edges(relation_triples(lines, match), keys)
    vertices = vertex_attribute_sets(edges, attribute_triples(lines, match), keys)
    return Graph(vertices, edges)


def tweet_graph_rows(lines: DataFrame, markers: bool = True) -> DataFrame:
    """What ``lines`` add to the tweet graph: edge rows and ``(id, attr)`` rows.

    One pass: every line is parsed once and yields its edge if it is a relation
    line, with the ``id`` markers of both ends unless ``markers`` is off, and
    its attribute if it is an attribute line (a line can be both).  Other
    columns of ``lines`` (the staged hour) are carried along.
    """
    keys = [c for c in lines.columns if c not in ("file_name", "value")]
    parsed = parse_tweet_lines(lines).where(F.col("n_fields") >= 3)
    rel = relation_line()
    att = attribute_line()
    subject, predicate, obj = (F.get(F.col("parts"), i) for i in range(3))
    label = predicate_label(predicate)
    none = F.lit(None).cast("string")

    def row(kind: str, src, dst, lab, vid, attr):
        return F.struct(
            F.lit(kind).alias("kind"), src.alias("src"), dst.alias("dst"), lab.alias("label"),
            vid.alias("id"), attr.alias("attr"),
        )

    ends = [F.when(rel, row("attr", none, none, none, end, F.lit(ID_MARKER))) for end in (subject, obj)]
    rows = F.array(
        F.when(rel, row("edge", subject, obj, label, none, none)),
        *(ends if markers else []),
        F.when(att, row("attr", none, none, none, subject, F.concat(label, F.lit(":"), obj))),
    )
    return (
        parsed.where(rel | att)
        .select(*keys, F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("r"))
        .select(*keys, "r.kind", "r.src", "r.dst", "r.label", "r.id", "r.attr")
    )


def stored_tweet_graph(lines: DataFrame, dest: str | None = None) -> Graph:
    """The graph of :func:`tweet_graph` from one stored pass over the lines, for jobs that read it more than once.

    Edges and attributes are written once, to a folder each under ``dest``
    (by default under the shared folder); the vertices are put together from
    both when they are read.
    """
    dest = dest or new_output_dir(lines.sparkSession, "tweet_graph_rows")
    rows = tweet_graph_rows(lines.select("value"), markers=False)
    rows.write.partitionBy("kind").parquet(dest)
    stored_rows = lines.sparkSession.read.schema(rows.schema).parquet(dest)
    edges = stored_rows.where(F.col("kind") == "edge").select("src", "dst", "label")
    attributes = stored_rows.where(F.col("kind") == "attr").select(F.col("id").alias("subject"), "attr")
    return Graph(vertex_attribute_sets(edges, attributes), edges)


def influence_edges(facts: DataFrame, predicate: str = "<influences>") -> DataFrame:
    """``src, dst`` per fact with exactly this predicate; repeats and self-loops kept."""
    return facts.where(F.col("predicate") == F.lit(predicate)).select(
        F.col("subject").alias("src"), F.col("object").alias("dst")
    )


def distinct_entities(facts: DataFrame) -> DataFrame:
    """Every distinct subject or object as ``entity``."""
    return facts.select(F.explode(F.array("subject", "object")).alias("entity")).distinct()


def encode_facts(facts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace subject and object by dictionary ids: ``src, dst, label``; the fact id is dropped."""
    subj = dictionary.select(F.col("name").alias("subject"), F.col("id").alias("src"))
    obj = dictionary.select(F.col("name").alias("object"), F.col("id").alias("dst"))
    return (
        facts.select("subject", "predicate", "object")
        .join(subj, "subject")
        .join(obj, "object")
        .select("src", "dst", F.col("predicate").alias("label"))
    )


def kb_graph(spark, lines: DataFrame, predicate: str | None = None) -> Graph:
    """Dictionary-encoded graph: ``(id, name)`` vertices and ``(src, dst, label)`` edges.

    Ids are the zero-based rank of the name in binary string order.  With
    ``predicate`` only facts of that predicate take part.
    """
    facts = read_kb_facts(lines)
    if predicate is not None:
        facts = facts.where(F.col("predicate") == F.lit(predicate))
    facts = facts.select("subject", "predicate", "object")
    dictionary = assign_dense_ids(spark, distinct_entities(facts).withColumnRenamed("entity", "name"), "name")
    return Graph(dictionary, encode_facts(facts, dictionary))
