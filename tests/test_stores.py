"""Stored graphs: lookups, differences, and scores and summaries kept current."""

import collections
import os
import random

import pytest
from pyspark.sql import functions as F

from spograph.graph import Graph, stack_tweet_graph
from spograph.operators import build, changes, lookup, score_upkeep, triads
from spograph.plans import streaming_jobs, tables, tweet_jobs
from spograph.streaming import frequent, jobs
from tests.oracle import spark_rows


@pytest.fixture(scope="module")
def small_graph(spark, sf_small):
    return build.stored_tweet_graph(tables.tweet_lines(spark, sf_small))


def test_lookup_reads_few_files(spark, small_graph, scratch):
    lookup.write_lookup_store(small_graph, f"{scratch}/store")
    every = len(spark.read.parquet(f"{scratch}/store/sides").inputFiles())
    found = lookup.stored_neighborhood(spark, f"{scratch}/store", "9921003")
    edges = found.edges
    assert edges.collect()
    scan = edges._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert every >= lookup.BUCKETS / 2 and scan.metrics().apply("numFiles").value() <= every / 10
    plan = found.vertices._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan


def test_difference_turns_one_graph_into_the_other(spark):
    def graph(edges, vertices):
        return Graph(spark.createDataFrame(vertices, "id string, attrs array<string>"), spark.createDataFrame(edges, "src string, dst string, label string"))

    old = graph([("a", "b", "x")] * 3 + [("a", "c", "x")], [("a", ["id"]), ("b", ["id", "n:1"]), ("c", ["id"])])
    new = graph([("a", "b", "x")] * 2 + [("a", "d", "x")], [("a", ["id"]), ("b", ["id", "n:2"]), ("d", ["id"])])
    found = changes.graph_changes(old, new)
    assert found.count() == 6 and {(r.dst, r.change) for r in found.where("kind = 'edge'").collect()} == {("b", -1), ("c", -1), ("d", 1)}
    moved = changes.apply_changes(old, found)
    assert spark_rows(stack_tweet_graph(moved)) == spark_rows(stack_tweet_graph(new))
    assert changes.graph_changes(new, new).count() == 0


def test_daily_changes_lead_to_each_days_graph(spark, sf_small):
    found = tweet_jobs.daily_graph_changes(spark, sf_small).cache()
    graphs = tweet_jobs.window_graphs(tables.tweet_lines(spark, sf_small))
    now = Graph(graphs.vertices.limit(0).drop("day"), graphs.edges.limit(0).drop("day"))
    days = sorted(row.day for row in graphs.edges.select("day").distinct().collect())
    assert len(days) == 7
    for day in days[:4]:
        now = changes.apply_changes(now, found.where(F.col("day") == F.lit(day)))
        expected = Graph(*[t.where(F.col("day") == F.lit(day)).drop("day") for t in (graphs.vertices, graphs.edges)])
        assert spark_rows(stack_tweet_graph(now)) == spark_rows(stack_tweet_graph(expected))


def test_scores_after_each_batch_equal_a_full_run(spark, scratch):
    draw, seen = random.Random(4), []
    for batch in range(1, 5):
        rows = [(str(min(draw.randrange(12), draw.randrange(12))), str(draw.randrange(12))) for _ in range(14 if batch != 3 else 0)]
        seen += rows
        edges = spark.createDataFrame(rows, "src string, dst string")
        score_upkeep.apply_batch(spark, scratch, batch, edges)
        full = triads.triad_scores(spark.createDataFrame(seen, "src string, dst string"))
        assert spark_rows(score_upkeep.stored_scores(spark, scratch)) == spark_rows(full)
    before = spark_rows(score_upkeep.score_changes(spark, scratch))
    score_upkeep.apply_batch(spark, scratch, 4, edges)
    assert spark_rows(score_upkeep.score_changes(spark, scratch)) == before
    last: dict = {}
    for row in sorted(score_upkeep.score_changes(spark, scratch).collect(), key=lambda row: row.batch_id):
        assert last.get(row.id) != (row.outdegree, row.ac, row.pc)
        last[row.id] = (row.outdegree, row.ac, row.pc)


def test_summary_keeps_every_frequent_vertex(spark):
    draw, exact = random.Random(5), collections.Counter()
    summary, counters = spark.createDataFrame([], frequent.SUMMARY_ROW), 20
    for _ in range(5):
        batch = collections.Counter(str(int(draw.paretovariate(0.7))) for _ in range(2000))
        exact += batch
        summary = frequent.merge_counts(summary, spark.createDataFrame(list(batch.items()), "id string, n long"), counters)
        summary = spark.createDataFrame(summary.collect(), frequent.SUMMARY_ROW)
        assert summary.count() <= counters + 1
    rows = {row.id: row for row in summary.collect()}
    assert rows[None].n == 10000 and rows[None].lost <= 10000 / (counters + 1)
    for name, count in exact.items():
        assert 0 <= count - (rows[name].n if name in rows else 0) <= rows[None].lost


@pytest.mark.parametrize("share", [0.001, 0.01])
def test_frequent_vertices_of_a_stream(spark, sf_small, share):
    found = {row.id: row.est_degree for row in streaming_jobs.streaming_frequent_vertices(spark, sf_small, share=share).collect()}
    degrees = {row.id: row.degree for row in tweet_jobs.tweet_total_degrees(spark, sf_small).collect()}
    least = share * sum(degrees.values())
    assert {name for name, degree in degrees.items() if degree >= least} <= set(found)
    assert all(degrees[name] >= 0.9 * least and abs(degrees[name] - count) <= 0.1 * least for name, count in found.items())


def test_staged_partitions_carry_the_hour_of_the_file(spark, scratch):
    rows = [(f"tweets/20311102{hour:02}.txt", "1|tweet_lang|en") for hour in range(24)]  # New York leaves summer time
    spark.createDataFrame(rows, "file_name string, value string").write.parquet(f"{scratch}/lines")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        jobs.run_tweet_ingest(spark, f"{scratch}/lines", f"{scratch}/out")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    staged = spark.read.option("basePath", f"{scratch}/out/staged").parquet(f"{scratch}/out/staged")
    assert {(row.file_name, str(row.staged_hour)) for row in staged.collect()} == {(name, name[7:17]) for name, _ in rows}


def test_answers_share_equal_documents(spark, scratch):
    # Made-up tweets with one tag; its document is longer than a megabyte.
    lines = spark.range(6000).select(F.lit("tweets/2031030100.txt").alias("file_name"), F.concat(F.sha2(F.col("id").cast("string"), 256), F.lit("|tweet_entities_hashtags_text|tag")).alias("value"))
    lines.write.parquet(f"{scratch}/tweet_lines.parquet")
    node = F.when(F.col("id") < 250, "tag").when(F.col("id") < 252, "nobody")
    requests = spark.range(254).select(F.col("id").alias("request_id"), F.timestamp_seconds("id").alias("requested_at"), node.alias("node_id"), F.lit("web").alias("client"))
    requests.write.parquet(f"{scratch}/graph_requests.parquet")
    found = tweet_jobs.node_neighborhood_lookup(spark, scratch, f"{scratch}/out")
    sizes = found.groupBy("node_id", "n_edges", "n_vertices", F.length("doc").alias("size")).count().collect()
    assert {(r.node_id, r.n_edges, r.n_vertices, r["count"]) for r in sizes} == {("tag", 6000, 6001, 250), ("nobody", 0, 0, 2), (None, 0, 0, 2)}
    longest = max(r["size"] for r in sizes)
    files = f"{scratch}/out/answers"
    assert 1 << 20 < longest and sum(os.path.getsize(f"{files}/{name}") for name in os.listdir(files)) < 10 * longest
