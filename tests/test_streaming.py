"""Streaming jobs fed in two arrivals with a restart in between equal the batch jobs."""

import os

import pytest
from pyspark.sql import functions as F

from spograph.plans import kb_jobs, tables, tweet_jobs
from spograph.streaming import jobs
from tests.oracle import spark_rows


def _land(df, folder, part_col):
    """Write one Parquet file per value of ``part_col`` into a landing folder, in two halves."""
    values = sorted(r[0] for r in df.select(part_col).distinct().collect())
    half = len(values) // 2
    first, second = values[:half], values[half:]
    return first, second


def _arrive(df, landing, values, part_col):
    for i, v in enumerate(values):
        df.where(F.col(part_col) == v).coalesce(1).write.mode("append").parquet(os.path.join(landing, f"batch_{v.replace('/', '_')}"))


@pytest.fixture()
def tweet_landing(spark, sf_small, scratch):
    lines = tables.tweet_lines(spark, sf_small)
    first, second = _land(lines, scratch, "file_name")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    return lines, landing, first, second


def _two_arrivals(spark, lines, landing, first, second, run, dest):
    _arrive(lines, landing, first, "file_name")
    run(spark, landing + "/*", dest, max_files_per_trigger=7)
    _arrive(lines, landing, second, "file_name")
    run(spark, landing + "/*", dest, max_files_per_trigger=7)
    # A restart with nothing new changes nothing.
    run(spark, landing + "/*", dest, max_files_per_trigger=7)


def test_total_degrees_restart(spark, sf_small, scratch, tweet_landing):
    lines, landing, first, second = tweet_landing
    dest = f"file://{scratch}/out"  # a URI, as shared storage has
    _two_arrivals(spark, lines, landing, first, second, jobs.run_total_degrees, dest)
    assert spark_rows(jobs.total_degrees_result(spark, dest)) == spark_rows(tweet_jobs.tweet_total_degrees(spark, sf_small))


def test_hub_watch_runs_each_batch_once(spark, scratch, monkeypatch):
    # Made-up lines: three tweets of one hour by one author, then a late one that lifts another author to the limit.
    def lines(name, rows):
        table = [("2017/" + name, f"{tweet}|tweet_user_id|{author}") for tweet, author in rows]
        spark.createDataFrame(table, "file_name string, value string").coalesce(1).write.parquet(f"{scratch}/in/{name}_{len(rows)}")

    plans, writer = [], jobs.changelog_writer

    def planned(out):
        def write(frame, batch_id):
            plans.append((os.path.basename(out), frame._jdf.queryExecution().optimizedPlan().toString()))
            writer(out)(frame, batch_id)

        return write

    monkeypatch.setattr(jobs, "changelog_writer", planned)
    lines("2017010203.txt", [("1", "ann"), ("2", "ann"), ("3", "ann"), ("4", "bob"), ("5", "bob")])
    jobs.run_hub_watch(spark, f"{scratch}/in/*", f"{scratch}/out")
    assert [(r.id, r.rank, r.degree) for r in jobs.hub_watch_result(spark, f"{scratch}/out").collect()] == [("ann", 1, 3)]
    lines("2017010203.txt", [("6", "bob"), ("7", "bob")])
    lines("2017010204.txt", [("8", "ann")])
    jobs.run_hub_watch(spark, f"{scratch}/in/*", f"{scratch}/out")
    found = jobs.hub_watch_result(spark, f"{scratch}/out").orderBy("rank").collect()
    assert [(r.id, r.rank, r.degree) for r in found] == [("bob", 1, 4), ("ann", 2, 3)]
    # Only the degrees come from the stream; the hubs are read from what was written.
    streamed = {name for name, plan in plans if "LogicalRDD" in plan}
    assert streamed == {"degrees"}, plans


def test_kb_ingest_restart(spark, sf_small, scratch):
    facts = tables.kb_fact_lines(spark, sf_small)
    first, second = _land(facts, scratch, "file_name")
    landing = os.path.join(scratch, "landing")
    dest = os.path.join(scratch, "out")
    _arrive(facts, landing, first, "file_name")
    jobs.run_kb_fact_ingest(spark, landing + "/*", dest, max_files_per_trigger=2)
    _arrive(facts, landing, second, "file_name")
    jobs.run_kb_fact_ingest(spark, landing + "/*", dest, max_files_per_trigger=2)
    assert spark_rows(jobs.kb_fact_ingest_result(spark, dest)) == spark_rows(kb_jobs.read_kb_facts(spark, sf_small))
    assert spark.read.parquet(os.path.join(dest, "quarantine")).count() == kb_jobs.kb_line_quarantine(spark, sf_small).count()


def test_request_neighborhoods(spark, sf_small, scratch):
    dest = os.path.join(scratch, "out")
    source = os.path.join(sf_small, "graph_requests.parquet")
    jobs.run_request_neighborhoods(spark, source, tables.tweet_lines(spark, sf_small), dest)
    want = tweet_jobs.node_neighborhood_lookup(spark, sf_small).select("request_id", "node_id", "n_edges", "n_vertices")
    assert spark_rows(jobs.request_neighborhoods_result(spark, dest)) == spark_rows(want)


def test_a_batch_takes_a_bounded_share_of_the_files(spark, scratch, monkeypatch):
    # Made-up lines of three hours, one file each.
    for h in range(3):
        lines = spark.createDataFrame([(f"tweets/203103010{h}.txt", f"t{h}|tweet_user_id|u")], "file_name string, value string")
        lines.coalesce(1).write.mode("append").parquet(f"{scratch}/lines")
    monkeypatch.setattr(jobs, "BATCH_BYTES", 1)
    jobs.run_hourly_edge_counts(spark, f"{scratch}/lines", f"{scratch}/out")
    log = jobs.read_changelog(spark, f"{scratch}/out/counts", jobs.HOUR_LABEL_SRC_ROW)
    assert log.select("batch_id").distinct().count() == 3
    assert [row["n_edges"] for row in jobs.hourly_edge_counts_result(spark, f"{scratch}/out").collect()] == [1, 1, 1]
