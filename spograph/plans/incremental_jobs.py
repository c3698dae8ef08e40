"""Keeping stored tables current by merging new input instead of rebuilding.

Tweet graph: staged hours are merged one at a time in ascending order.  Each
has a delta, ``hours/staged_hour=<h>/run=<id>``, holding its edges and one row
per vertex attribute (the ``id`` marker included).  A merge enters the hour in
the merge record; deltas without an entry are never read.  A rerun skips merged hours, and a job stopped midway
resumes at the first hour without an entry.

Vertices are upserted by id with merge-on-read: the vertex table is the latest
compacted snapshot united with the attribute rows of the hours that it doesn't
cover, so hours may arrive in any order.  Each merge run ends with a compaction
that writes a new snapshot, so an hour costs one write of its own size rather
than a rewrite of every vertex.

Entity dictionary: new entities are appended with ids after the current
largest, in name order, so existing ids never change and ids stay dense.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spograph.graph import Graph, stack_tweet_graph
from spograph.operators import build
from spograph.operators.dense_ids import assign_dense_ids
from spograph.plans import tables
from spograph.plans.hourly_jobs import stage_hourly
from spograph.session import new_output_dir, read_or_empty

STAGED_SCHEMA = "hour timestamp, file_name string, value string, staged_hour string"
SNAPSHOT_SCHEMA = "hours array<string>, path string"
MERGED_SCHEMA = "staged_hour string, run string"
DELTA_COLUMNS = "kind string, src string, dst string, label string, id string, attr string"
DELTA_SCHEMA = DELTA_COLUMNS + ", staged_hour string, run string"
VERTEX_SCHEMA = "id string, attrs array<string>"


def _merged(spark: SparkSession, store: str) -> DataFrame:
    """The merge record: each merged hour with the run that holds its delta."""
    record = read_or_empty(spark, f"{store}/merged", MERGED_SCHEMA)
    return record.groupBy("staged_hour").agg(F.min("run").alias("run"))


def _deltas(spark: SparkSession, store: str) -> DataFrame:
    """Deltas of merged hours, one run per hour (a second run of an hour can only repeat it)."""
    deltas = read_or_empty(spark, f"{store}/hours", DELTA_SCHEMA)
    return deltas.join(_merged(spark, store), ["staged_hour", "run"], "left_semi")


def merged_hours(spark: SparkSession, store: str) -> list[str]:
    """Hours merged so far, ascending (a short list: one entry per hour)."""
    return sorted(r.staged_hour for r in _merged(spark, store).collect())


def _snapshot(spark: SparkSession, store: str) -> tuple[list[str], DataFrame]:
    """The vertex snapshot that covers most hours: those hours and its table."""
    last = read_or_empty(spark, f"{store}/snapshots", SNAPSHOT_SCHEMA).orderBy(F.size("hours").desc(), "path").first()
    if last is None:
        return [], spark.createDataFrame([], VERTEX_SCHEMA)
    return last["hours"], spark.read.schema(VERTEX_SCHEMA).parquet(last["path"])


def _unite(vertices: DataFrame, attr_rows: DataFrame) -> DataFrame:
    rows = vertices.select("id", F.explode("attrs").alias("attr")).unionByName(attr_rows.select("id", "attr"))
    return rows.groupBy("id").agg(F.array_sort(F.collect_set("attr")).alias("attrs"))


def stored_graph(spark: SparkSession, store: str) -> Graph:
    """The graph as of the last merged hour."""
    deltas = _deltas(spark, store)
    edges = deltas.where(F.col("kind") == "edge").select("src", "dst", "label")
    covered, base = _snapshot(spark, store)
    later = deltas.where((F.col("kind") == "attr") & ~F.col("staged_hour").isin(covered))
    return Graph(_unite(base, later), edges)


def compact(spark: SparkSession, store: str) -> None:
    """Write a vertex snapshot covering every merged hour (the upsert by id)."""
    hours = merged_hours(spark, store)
    if set(hours) == set(_snapshot(spark, store)[0]):
        return
    path = f"{store}/vertices/{hours[-1]}-{uuid.uuid4().hex}"
    stored_graph(spark, store).vertices.write.mode("errorifexists").parquet(path)
    spark.createDataFrame([(hours, path)], SNAPSHOT_SCHEMA).write.mode("append").parquet(f"{store}/snapshots")


def _record_hour(spark: SparkSession, store: str, staged_hour: str, run: str) -> None:
    """Enter an hour in the merge record, with the run that wrote its delta."""
    record = spark.range(1, numPartitions=1).select(F.lit(staged_hour).alias("staged_hour"), F.lit(run).alias("run"))
    record.write.mode("append").parquet(f"{store}/merged")


def merge_hour(store: str, staged_hour: str, delta: DataFrame) -> None:
    """Append one hour's delta, then record the hour as merged, even if it holds no graph rows."""
    run = f"r{uuid.uuid4().hex}"
    delta.drop("staged_hour").write.mode("errorifexists").parquet(f"{store}/hours/staged_hour={staged_hour}/run={run}")
    _record_hour(delta.sparkSession, store, staged_hour, run)


def merge_staged_hours(spark: SparkSession, staged: str, store: str) -> list[str]:
    """Merge every staged hour not yet in the store, in ascending order, then compact.

    One hour is too small to keep a cluster busy, so the deltas of all waiting
    hours are written by one job.  The hours then enter the merge record one at
    a time, which is what makes their deltas part of the stored graph.
    """
    lines = spark.read.schema(STAGED_SCHEMA).parquet(staged).select("file_name", "value", "staged_hour")
    hours = sorted(r.staged_hour for r in lines.select("staged_hour").distinct().collect())
    done = set(merged_hours(spark, store))
    waiting = [h for h in hours if h not in done]
    if waiting:
        run = f"r{uuid.uuid4().hex}"
        deltas = build.tweet_graph_rows(lines.where(F.col("staged_hour").isin(waiting))).withColumn("run", F.lit(run))
        deltas.write.mode("append").partitionBy("staged_hour", "run").parquet(f"{store}/hours")
        for h in waiting:
            _record_hour(spark, store, h, run)
    compact(spark, store)
    return waiting


def incremental_tweet_graph_merge(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Stage the tweet lines by hour, merge the hours one by one, return the stored graph."""
    dest = dest or new_output_dir(spark, "incremental_graph")
    stage_hourly(tables.tweet_lines(spark, folder), f"{dest}/staging")
    merge_staged_hours(spark, f"{dest}/staging/staged", f"{dest}/store")
    return stack_tweet_graph(stored_graph(spark, f"{dest}/store"))


def read_dictionary(spark: SparkSession, store: str) -> DataFrame:
    """The stored entity dictionary ``name, id``."""
    return read_or_empty(spark, f"{store}/dictionary", "name string, id bigint")


def read_encoded_edges(spark: SparkSession, store: str) -> DataFrame:
    """Encoded facts of every applied batch: ``src, dst, label, batch`` (one run per batch)."""
    edges = read_or_empty(spark, f"{store}/edges", "src bigint, dst bigint, label string, batch string, run string")
    chosen = edges.groupBy("batch").agg(F.min("run").alias("run"))
    return edges.join(chosen, ["batch", "run"], "left_semi").drop("run")


def upsert_dictionary(spark: SparkSession, store: str, facts: DataFrame, batch: str | None = None) -> DataFrame:
    """Add the entities of ``facts`` missing from the stored dictionary; re-encode only these facts.

    New names get ids ``n, n+1, ...`` (``n`` = current size) in name order and
    are appended; existing rows are never rewritten.  The facts are encoded
    against the updated dictionary and appended as batch ``batch``; a batch
    whose edges are already stored is not applied again, so a rerun adds
    nothing.  Returns the newly added dictionary rows.
    """
    batch = batch or uuid.uuid4().hex
    applied = read_encoded_edges(spark, store).where(F.col("batch") == F.lit(batch)).limit(1).count() > 0
    current = read_dictionary(spark, store)
    if applied:
        return current.limit(0)
    start = current.agg(F.coalesce(F.max("id") + 1, F.lit(0)).alias("n")).first()["n"]
    names = build.distinct_entities(facts).withColumnRenamed("entity", "name")
    fresh = names.join(current, "name", "left_anti")
    added = assign_dense_ids(spark, fresh, "name", start=int(start))
    added.write.mode("append").parquet(f"{store}/dictionary")
    dictionary = read_dictionary(spark, store)
    build.encode_facts(facts, dictionary).write.mode("errorifexists").parquet(
        f"{store}/edges/batch={batch}/run=r{uuid.uuid4().hex}"
    )
    return added
