"""Jobs over the knowledge-base fact lines: parsing, dictionaries, triads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spograph.graph import Graph, stack_kb_graph
from spograph.operators import build, contradictions, cycles, pairs, rules, triads
from spograph.operators.dense_ids import assign_dense_ids
from spograph.plans import tables
from spograph.session import new_output_dir, stored
from spograph.sources import kb
from spograph.sources.kb import fact_line

INFLUENCES = "<influences>"
CITIZEN_OF = "<isCitizenOf>"
#: Predicates that allow one value per subject.
SINGLE_VALUED = ("<wasBornOnDate>", "<wasBornIn>")


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return kb.read_kb_facts(tables.kb_fact_lines(spark, folder))


def _influence(spark: SparkSession, folder: str) -> DataFrame:
    return build.influence_edges(_facts(spark, folder), INFLUENCES)


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    edges = _influence(spark, folder)
    return triads.pair_table(edges, triads.out_degree_table(edges))


def read_kb_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact lines with at least four tab-separated fields, as typed facts."""
    return _facts(spark, folder)


def kb_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Fact lines too short to be facts, with their field count, for review."""
    return kb.kb_line_quarantine(tables.kb_fact_lines(spark, folder))


def distinct_predicates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct predicates of the parsed facts, in binary string order."""
    return _facts(spark, folder).select("predicate").distinct().orderBy("predicate")


def distinct_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct subject or object of the parsed facts."""
    return build.distinct_entities(_facts(spark, folder))


def dense_entity_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The entity dictionary: ``name, id`` with id the name's zero-based rank."""
    names = build.distinct_entities(_facts(spark, folder)).withColumnRenamed("entity", "name")
    return assign_dense_ids(spark, names, "name")


def encoded_kb_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Influence facts as integer edges over a dictionary of the entities they name."""
    facts = _facts(spark, folder).where(F.col("predicate") == F.lit(INFLUENCES))
    names = build.distinct_entities(facts).withColumnRenamed("entity", "name")
    return build.encode_facts(facts, assign_dense_ids(spark, names, "name"))


def kb_graph_build(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Build and store the dictionary-encoded graph of all facts; returns it stacked."""
    dest = dest or new_output_dir(spark, "kb_graph")
    g = build.kb_graph(spark, tables.kb_fact_lines(spark, folder))
    g.vertices.write.mode("errorifexists").parquet(f"{dest}/vertices")
    g.edges.write.mode("errorifexists").parquet(f"{dest}/edges")
    return stack_kb_graph(Graph(spark.read.parquet(f"{dest}/vertices"), spark.read.parquet(f"{dest}/edges")))


def kb_out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Out-going influence edges per entity with at least one."""
    return _influence(spark, folder).groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("outdegree"))


def two_hop_walks(spark: SparkSession, folder: str) -> DataFrame:
    """Every two-step influence walk between non-sink entities, with multiplicity."""
    return triads.two_hop_walks(_pairs(spark, folder))


def open_triads(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct open influence triads."""
    return triads.open_triads(_pairs(spark, folder))


def closed_triads(spark: SparkSession, folder: str) -> DataFrame:
    """Closed influence triads, one per combination of edges."""
    return triads.closed_triads(_pairs(spark, folder))


def open_triad_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Summed weight of the distinct open triads each entity starts."""
    w = triads.triad_weights(_pairs(spark, folder))
    return w.where(F.col("ac").isNotNull()).select("v1", "ac")


def closed_triad_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Summed weight of the closed triads each entity starts."""
    w = triads.closed_weights(_pairs(spark, folder))
    return w.select("v1", "pc")


def influence_triad_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Entities scored by their degree-weighted open and closed influence triads."""
    scores = triads.triad_scores(_influence(spark, folder))
    return scores.orderBy(F.col("score").desc(), F.col("id").asc())


def influence_triad_scores_with_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The triad scores with parallel edges kept in open triads too, as they are in closed ones."""
    scores = triads.triad_scores(_influence(spark, folder), distinct_open=False)
    return scores.orderBy(F.col("score").desc(), F.col("id").asc())


def kb_fact_consolidation(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """One stored row per statement with the number of its lines and all its fact ids.

    Degrees and triad scores of the result aren't inflated by repeated facts.
    """
    dest = dest or new_output_dir(spark, "statements")
    named = F.when(F.col("rdf_id") != "", F.col("rdf_id"))
    statements = _facts(spark, folder).groupBy("subject", "predicate", "object").agg(
        F.count(F.lit(1)).alias("n_lines"), F.array_sort(F.collect_set(named)).alias("fact_ids")
    )
    statements.write.mode("errorifexists").parquet(dest)
    return spark.read.parquet(dest)


def country_influence_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Influence links between the citizens of every pair of countries.

    The links are counted by country of their subject before the countries of
    their objects are looked up, so a large country costs one row per object.
    """
    facts = _facts(spark, folder)
    links = stored(_influence(spark, folder).distinct(), "influence_links")
    citizens = facts.where(F.col("predicate") == CITIZEN_OF).select("subject", F.col("object").alias("country")).distinct()
    citizens = stored(citizens, "citizens")
    sent = links.join(citizens.select(F.col("subject").alias("src"), F.col("country").alias("from_country")), "src")
    sent = stored(sent.groupBy("from_country", "dst").agg(F.count(F.lit(1)).alias("n")), "influence_sent")
    flows = sent.join(citizens.select(F.col("subject").alias("dst"), F.col("country").alias("to_country")), "dst")
    return flows.groupBy("from_country", "to_country").agg(F.sum("n").alias("n_pairs"))


def contradictory_kb_facts(spark: SparkSession, folder: str, predicates: Sequence[str] = SINGLE_VALUED) -> DataFrame:
    """Entities with contradictory values where only one can be true, such as two birth dates."""
    return contradictions.contradictory_facts(_facts(spark, folder), predicates)


def kb_rule_mining(spark: SparkSession, folder: str) -> DataFrame:
    """Rules that chain two predicates into a third, with how often they hold.

    :func:`spograph.operators.rules.predicted_facts` gives the facts that a rule would add.
    """
    return rules.mine_rules(_facts(spark, folder))


def top_triad_scores(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` highest triad scores, ranked."""
    top = triads.triad_scores(_influence(spark, folder)).orderBy(F.col("score").desc(), F.col("id").asc()).limit(n)
    w = Window.orderBy(F.col("score").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "outdegree", "score")


def predicate_triad_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The triad score applied to the graph of every predicate separately."""
    edges = _facts(spark, folder).select(
        "predicate", F.col("subject").alias("src"), F.col("object").alias("dst")
    )
    return triads.triad_scores(edges, ["predicate"])


def approx_triad_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total open and closed influence triads, counted without listing them.

    The counts are exact: distinct walks per middle vertex come from in- and
    out-degree products, and closed triads from the triangle enumeration.
    """
    totals = triads.triad_totals(_influence(spark, folder))
    return totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("open").alias("kind"), F.col("n_open").cast("double").alias("estimate")),
                F.struct(F.lit("closed").alias("kind"), F.col("n_closed").cast("double").alias("estimate")),
            )
        ).alias("t")
    ).select("t.kind", "t.estimate")


def reciprocal_influences(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of different entities that influence each other."""
    return cycles.reciprocal_pairs(_influence(spark, folder))


def directed_three_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Directed influence cycles through three different entities."""
    return cycles.three_cycles(_influence(spark, folder))


def country_citizen_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Citizens per country; the distinct count is combined before the shuffle."""
    return (
        _facts(spark, folder)
        .where(F.col("predicate") == F.lit(CITIZEN_OF))
        .groupBy(F.col("object").alias("country"))
        .agg(F.count_distinct("subject").alias("n_citizens"), F.count(F.lit(1)).alias("n_facts"))
    )


def _selected_facts(spark: SparkSession, folder: str) -> DataFrame:
    # The selection table is a short configuration list; Spark broadcasts it
    # when its size is under the broadcast threshold.
    selections = tables.predicate_selections(spark, folder).select("selection", "predicate")
    return selections.join(_facts(spark, folder), "predicate")


def kb_predicate_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Facts of every named predicate selection, tagged with the selection."""
    return _selected_facts(spark, folder).select("selection", "rdf_id", "subject", "predicate", "object")


def movie_collaborations(spark: SparkSession, folder: str) -> DataFrame:
    """People linked to the same work through acting or directing facts."""
    movies = _selected_facts(spark, folder).where(F.col("selection") == F.lit("movies"))
    return pairs.shared_source_pairs(movies, "object", "subject", "p1", "p2", "n_works")


def kb_fact_subsets_export(
    spark: SparkSession, folder: str, dest: str | None = None, selections: tuple[str, ...] = ("influence", "movies")
) -> DataFrame:
    """Write the sorted predicate list and the fact subsets as text; return them.

    The predicate list is one text file in ascending order; each subset is a
    folder of tab-separated fact lines that parse back to the same facts.
    """
    dest = dest or new_output_dir(spark, "kb_fact_subsets")
    facts = _facts(spark, folder)
    predicates = facts.select(F.col("predicate").alias("value")).distinct()
    # The distinct predicate vocabulary is small; one sorted file is the format.
    predicates.orderBy("value").coalesce(1).write.mode("errorifexists").text(f"{dest}/predicates")
    subset = _selected_facts(spark, folder).where(F.col("selection").isin(*selections))
    lines = subset.select("selection", fact_line().alias("value"))
    lines.write.mode("errorifexists").partitionBy("selection").text(f"{dest}/subsets")
    stored_pred = spark.read.option("lineSep", "\n").text(f"{dest}/predicates").select(F.lit("predicates").alias("subset"), "value")
    stored_subsets = spark.read.option("lineSep", "\n").text(f"{dest}/subsets").select(F.col("selection").alias("subset"), "value")
    return stored_pred.unionByName(stored_subsets)


def kb_predicate_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per predicate: facts, distinct subjects, distinct objects and self-loops.

    Distinct counts are combined before the shuffle, so a predicate holding a
    large share of all facts does not land whole in one task.
    """
    return (
        _facts(spark, folder)
        .groupBy("predicate")
        .agg(
            F.count(F.lit(1)).alias("n_facts"),
            F.count_distinct("subject").alias("n_subjects"),
            F.count_distinct("object").alias("n_objects"),
            F.count(F.when(F.col("subject") == F.col("object"), F.lit(1))).alias("n_self_loops"),
        )
    )
