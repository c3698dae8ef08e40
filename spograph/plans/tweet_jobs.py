"""Jobs over the tweet line table: parsing, the tweet graph, degrees and hubs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spograph.functions.labels import attribute_map, join_attributes
from spograph.functions.time import file_base_name, staged_hour
from spograph.graph import Graph, stack_tweet_graph
from spograph.operators import build, changes, coordination, degrees, erasure, lookup, motifs, pairs, records, subgraphs
from spograph.plans import tables
from spograph.session import new_output_dir, stored
from spograph.sources import graph_json, kb, tweets

# Vertex looked up when no node is given: a much-mentioned account.
DEFAULT_NODE = "9921003"
#: Accounts, each an id and a screen name, that are erased when none are given.
ERASED_ACCOUNTS = (("40417", "relay_bot_7"), ("9921003", "daily_herald_feed"))
#: Requests of one node that are answered together, on average.
SHARED_ANSWERS = 100
#: Two edges from one vertex to another.
TWO_RELATIONS = (("a", "first", "b"), ("a", "second", "b"))


def _graph(spark: SparkSession, folder: str) -> Graph:
    return build.tweet_graph(tables.tweet_lines(spark, folder))


def _stored_graph(spark: SparkSession, folder: str) -> Graph:
    return build.stored_tweet_graph(tables.tweet_lines(spark, folder))


def read_tweet_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Every tweet line with three fields as ``file_name, subject, predicate, object``."""
    return tweets.read_tweet_triples(tables.tweet_lines(spark, folder))


def tweet_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Tweet lines that are not triples, with their field count, for review."""
    return tweets.tweet_line_quarantine(tables.tweet_lines(spark, folder))


def relation_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that link entities (authors, hashtags, mentions, places)."""
    return tweets.relation_triples(tables.tweet_lines(spark, folder))


def attribute_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that describe vertices, with ``attr = label:object``."""
    return tweets.attribute_triples(tables.tweet_lines(spark, folder))


def accidental_relation_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Relation triples that match only through a token outside their predicate."""
    return tweets.accidental_relations(tables.tweet_lines(spark, folder)).select(
        "file_name", "subject", "predicate", "object", "label"
    )


def tweet_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled directed edges of the tweet graph; duplicates kept."""
    return _graph(spark, folder).edges


def vertex_attribute_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex with its sorted attribute set and the ``id`` marker."""
    return _graph(spark, folder).vertices


def tweet_graph_build(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Build and store the tweet graph; returns both tables stacked.

    ``dest`` (a fresh folder under the shared folder by default) receives the
    edges and the single attributes as they are parsed, in ``rows/kind=edge``
    and ``rows/kind=attr``, and the vertices with their attribute sets in
    ``vertices``.  The result is read back.
    """
    dest = dest or new_output_dir(spark, "tweet_graph")
    g = build.stored_tweet_graph(tables.tweet_lines(spark, folder), f"{dest}/rows")
    g.vertices.write.mode("errorifexists").parquet(f"{dest}/vertices")
    return stack_tweet_graph(Graph(spark.read.schema(g.vertices.schema).parquet(f"{dest}/vertices"), g.edges))


def tweet_record_rebuild(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """One typed record per tweet, put together from its flattened lines and stored in ``dest``."""
    dest = dest or new_output_dir(spark, "tweet_records")
    triples = tweets.read_tweet_triples(tables.tweet_lines(spark, folder))
    records.tweet_records(triples).write.mode("errorifexists").parquet(dest)
    return spark.read.parquet(dest)


def account_erasure(
    spark: SparkSession, folder: str, accounts: Sequence[tuple[str, str]] = ERASED_ACCOUNTS, dest: str | None = None
) -> DataFrame:
    """The tweet lines that remain when accounts are erased on request, written to ``dest``.

    The accounts' own tweets go, and the links by which other tweets mention them.
    """
    dest = dest or new_output_dir(spark, "remaining_lines")
    erasure.erase_accounts(tables.tweet_lines(spark, folder), accounts).write.mode("errorifexists").parquet(dest)
    return spark.read.schema("file_name string, value string").parquet(dest)


def coordinated_accounts(spark: SparkSession, folder: str, window: int = 60) -> DataFrame:
    """Pairs of accounts that post the same hashtag within ``window`` seconds, a sign of coordinated posting."""
    triples = tweets.read_tweet_triples(tables.tweet_lines(spark, folder))
    return coordination.coordinated_pairs(stored(records.tweet_records(triples), "tweet_records"), window)


def window_graphs(lines: DataFrame, days: int = 3) -> Graph:
    """For each date, as column ``day``, the tweet graph of the lines of that date and the ``days - 1`` before it.

    A line's date is that of the hour that its file is named for; lines of
    other files don't count.  Dates run without gaps to the last one.
    """
    date = F.to_date(F.substring(file_base_name("file_name"), 1, 8), "yyyyMMdd")
    dated = lines.where(staged_hour("file_name").isNotNull()).select("value", date.alias("date"))
    last = F.lit(dated.agg(F.max("date")).first()[0])
    later = F.sequence(F.col("date"), F.least(F.date_add("date", days - 1), last))
    g = build.tweet_graph(dated.select("value", F.explode(later).alias("day")), ["day"])
    return Graph(stored(g.vertices, "window_vertices"), stored(g.edges, "window_edges"))


def daily_graph_changes(spark: SparkSession, folder: str, days: int = 3) -> DataFrame:
    """What moves a stored graph of the last ``days`` days forward, day by day."""
    new = window_graphs(tables.tweet_lines(spark, folder), days)
    last = F.lit(new.edges.select("day").unionByName(new.vertices.select("day")).agg(F.max("day")).first()[0])
    moved = [t.withColumn("day", F.date_add("day", 1)).where(F.col("day") <= last) for t in (new.vertices, new.edges)]
    return changes.graph_changes(Graph(*moved), new, ["day"])


def graph_lookup_store(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Store the tweet graph so that a vertex's neighbourhood can be read alone; returns every vertex's edges.

    :func:`spograph.operators.lookup.stored_neighborhood` answers lookups from ``dest``.
    """
    dest = dest or new_output_dir(spark, "lookup_store")
    lookup.write_lookup_store(_stored_graph(spark, folder), dest)
    return lookup.read_sides(spark, dest)


def tweet_total_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """In-degree plus out-degree of every edge endpoint."""
    return degrees.total_degrees(_graph(spark, folder).edges)


def tweet_in_degrees(spark: SparkSession, folder: str, min_indegree: int = 1) -> DataFrame:
    """In-degree of every vertex with at least ``min_indegree`` in-edges."""
    return degrees.in_degrees(_graph(spark, folder).edges, min_indegree)


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many vertices have each total degree."""
    return degrees.degree_histogram(degrees.total_degrees(_graph(spark, folder).edges))


def parallel_edge_report(spark: SparkSession, folder: str) -> DataFrame:
    """Edges ``(src, dst, label)`` that occur more than once, with their copy count."""
    return (
        _graph(spark, folder)
        .edges.groupBy("src", "dst", "label")
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )


def top_hubs(spark: SparkSession, folder: str, k: int = 15, min_degree: int = 3) -> DataFrame:
    """The k best-connected vertices (degree at least ``min_degree``), ranked."""
    return degrees.top_hubs(degrees.total_degrees(_graph(spark, folder).edges), k, min_degree)


def hub_subgraph(spark: SparkSession, folder: str, k: int = 15, min_degree: int = 3) -> DataFrame:
    """Every edge touching a top hub, with its endpoint vertices, stacked."""
    return stack_tweet_graph(subgraphs.hub_subgraph(_stored_graph(spark, folder), k, min_degree))


def node_neighborhood(spark: SparkSession, folder: str, node_id: str = DEFAULT_NODE) -> DataFrame:
    """Edges at one vertex in both directions, with their endpoint vertices, stacked."""
    return stack_tweet_graph(subgraphs.neighborhood(_graph(spark, folder), node_id))


def vertex_attribute_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Each vertex's attributes as a map from label to sorted values."""
    return _graph(spark, folder).vertices.select("id", attribute_map("attrs").alias("attr_map"))


def joined_vertex_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Each vertex's attribute set joined with underscores."""
    return _graph(spark, folder).vertices.select("id", join_attributes("attrs").alias("joined"))


def graph_rows_json(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """The tweet graph as JSON lines, one object per row, written to a folder."""
    dest = dest or new_output_dir(spark, "graph_rows_json")
    rows = graph_json.graph_rows_json(_stored_graph(spark, folder))
    rows.write.mode("errorifexists").parquet(f"{dest}/rows")
    written = spark.read.parquet(f"{dest}/rows")
    graph_json.write_json_lines(written, f"{dest}/json")
    return written


def tweet_hub_subgraph_export(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Hub subgraph of the tweet graph as one node-link JSON document.

    The lines are parsed once; the full graph is published as the views
    ``tweets_vertices``/``tweets_edges``; the document is written to ``dest``.
    """
    dest = dest or new_output_dir(spark, "hub_subgraph_export")
    # Parsed once: the views, the degrees and the subgraph all read the stored graph.
    g = _stored_graph(spark, folder)
    g.register("tweets")
    hub = subgraphs.hub_subgraph(g)
    doc = graph_json.node_link_document(hub)
    doc.write.mode("errorifexists").parquet(f"{dest}/document")
    written = spark.read.parquet(f"{dest}/document")
    written.select("doc").write.mode("errorifexists").text(f"{dest}/json")
    return written


def node_neighborhood_lookup(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Answer every logged lookup with the node's one-hop node-link document.

    The graph is built once.  Documents are built once per distinct requested
    node and joined back to the requests, so a node asked for many times costs
    one document.  The answers (one document per request) are written to
    ``dest/answers`` in the order of their nodes, where equal documents share
    their room, and read back.
    """
    dest = dest or new_output_dir(spark, "neighborhood_lookup")
    g = _stored_graph(spark, folder)
    requests = tables.graph_requests(spark, folder).select("request_id", "node_id")
    nodes = requests.where(F.col("node_id").isNotNull()).select("node_id")
    edges = subgraphs.request_edges(g.edges, nodes)
    ends = build.edge_endpoints(edges, ["node_id"]).distinct()
    vertices = g.vertices.join(ends, "id").select("node_id", "id", "attrs")
    docs = graph_json.node_link_documents(Graph(vertices, edges), ["node_id"])
    # The requests of a node asked for very often are dealt out, each share with one copy of the document.
    shares = stored(nodes.groupBy("node_id").agg(F.ceil(F.count(F.lit(1)) / SHARED_ANSWERS).alias("shares")), "request_shares")
    asked = requests.join(shares, "node_id", "left").withColumn("share", F.pmod(F.xxhash64("request_id"), "shares"))
    copies = docs.join(shares, "node_id").withColumn("share", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shares") - 1))).drop("shares")
    # A merge join puts equal documents side by side; a broadcast would hold all of them in each executor.
    out = asked.join(copies.hint("merge"), ["node_id", "share"], "left")
    answers = out.select(
        "request_id",
        "node_id",
        F.coalesce(F.col("doc"), F.lit(graph_json.EMPTY_DOCUMENT)).alias("doc"),
        F.coalesce(F.col("n_edges"), F.lit(0).cast("bigint")).alias("n_edges"),
        F.coalesce(F.col("n_vertices"), F.lit(0).cast("bigint")).alias("n_vertices"),
    )
    answers.write.mode("errorifexists").options(**graph_json.DOCUMENT_FILES).parquet(f"{dest}/answers")
    return spark.read.parquet(f"{dest}/answers")


def neighborhood_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per lookup, edges at the node by label and direction (self-loops in both)."""
    edges = stored(_graph(spark, folder).edges, "requested_edges")
    requests = tables.graph_requests(spark, folder).where(F.col("node_id").isNotNull()).select("request_id", "node_id")
    nodes = stored(requests.select("node_id").distinct(), "requested_nodes")
    out_c = (
        edges.join(nodes, F.col("src") == F.col("node_id"))
        .groupBy("node_id", "label")
        .agg(F.count(F.lit(1)).alias("n_edges"))
        .withColumn("direction", F.lit("out"))
    )
    in_c = (
        edges.join(nodes, F.col("dst") == F.col("node_id"))
        .groupBy("node_id", "label")
        .agg(F.count(F.lit(1)).alias("n_edges"))
        .withColumn("direction", F.lit("in"))
    )
    counts = out_c.unionByName(in_c)
    return requests.join(counts, "node_id").select("request_id", "label", "direction", "n_edges")


def forks(spark: SparkSession, folder: str) -> DataFrame:
    """Every ordered pair of edges leaving the same vertex."""
    return motifs.forks(_graph(spark, folder).edges)


def author_forks(spark: SparkSession, folder: str) -> DataFrame:
    """Forks whose first edge is an author edge: what occurs with each tweet's author."""
    return motifs.author_forks(_graph(spark, folder).edges)


def author_forks_report(spark: SparkSession, folder: str) -> DataFrame:
    """The batch entry point: author forks, with the hub subgraph defined for later use.

    The hub subgraph is built as a plan and published as the views
    ``hubs_vertices``/``hubs_edges`` but not run.
    """
    g = _graph(spark, folder)
    subgraphs.hub_subgraph(g).register("hubs")
    return motifs.author_forks(g.edges)


def author_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tweets per (author, hashtag)."""
    return motifs.author_link_counts(_graph(spark, folder).edges, "hashtags_text", "author", "hashtag")


def author_mention_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Who mentions whom: tweets per (author, mentioned account)."""
    return motifs.author_link_counts(_graph(spark, folder).edges, "mentions_id", "author", "mentioned")


def co_linked_entity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of entities linked from the same vertices, with the number of such vertices."""
    return pairs.shared_source_pairs(_graph(spark, folder).edges, "src", "dst", "b", "c", "n_sources")


def motif_match(
    spark: SparkSession,
    folder: str,
    pattern: Sequence[motifs.Edge] = TWO_RELATIONS,
    absent: Sequence[tuple[str, str]] = (),
    graphs: Sequence[str] = ("tweets", "facts"),
    where: str | None = "first.label < second.label",
) -> DataFrame:
    """Match a pattern against the tweet graph, the graph of all facts, or each of them.

    ``pattern`` and ``absent`` are those of :func:`motifs.match_motif`; ``where``
    is a condition on the named vertices (``id``) and edges (``src, dst,
    label``).  ``graph`` names the graph of each match.  By default: vertices
    that one vertex is linked to by two different relations, such as an author
    whom the tweet also mentions.
    """
    edges = {
        "tweets": lambda: _graph(spark, folder).edges,
        "facts": lambda: kb.read_kb_facts(tables.kb_fact_lines(spark, folder)).select(
            F.col("subject").alias("src"), F.col("object").alias("dst"), F.col("predicate").alias("label")
        ),
    }
    found = []
    for name in graphs:
        links = stored(edges[name](), "motif_edges")
        vertices = stored(build.edge_endpoints(links).distinct(), "motif_vertices")
        matches = motifs.match_motif(Graph(vertices, links), pattern, absent)
        found.append((matches.where(where) if where else matches).select(F.lit(name).alias("graph"), "*"))
    return reduce(DataFrame.unionByName, found)


def approx_top_hubs(spark: SparkSession, folder: str, k: int = 15, min_degree: int = 3) -> DataFrame:
    """The k highest-degree vertices, found in bounded memory per task.

    Degrees are counted with partial aggregation (bounded per task and
    spillable) and the top k kept per task before the final merge, so no step
    holds more than one partition's keys or k rows; the estimates are exact.
    """
    top = degrees.top_hubs(degrees.total_degrees(_graph(spark, folder).edges), k, min_degree)
    return top.select("id", F.col("degree").cast("double").alias("est_degree"))


def approx_degree_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Degree quantiles 0.5, 0.9, 0.99 and 0.999 from a mergeable sketch (rank error 1/accuracy)."""
    qs = [0.5, 0.9, 0.99, 0.999]
    d = degrees.total_degrees(_graph(spark, folder).edges)
    values = d.agg(F.percentile_approx("degree", qs, accuracy).alias("v"))
    return values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))).alias("t")
    ).select(F.col("t.q").alias("q"), F.col("t.value").cast("bigint").alias("value"))


def saved_graph_reload(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Flatten saved node-link documents into rows; quarantine unreadable ones.

    The quarantine (``doc_id, reason``) is written to ``dest/quarantine``.
    """
    dest = dest or new_output_dir(spark, "saved_graph_reload")
    docs = tables.saved_graph_docs(spark, folder).select("doc_id", "body")
    graph_json.saved_document_quarantine(docs).write.mode("errorifexists").parquet(f"{dest}/quarantine")
    return graph_json.saved_document_rows(docs)
