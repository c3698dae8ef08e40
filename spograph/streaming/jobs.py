"""Streaming jobs: running degrees, hourly counts, hub watch, lookups, ingest.

Sources are folders (or globs) of Parquet line files that grow over time; each
job runs until the available files are processed (``availableNow``) and can be
started again on the same checkpoint, picking up only new files.  State lives
in the checkpoint, so a restart neither loses nor repeats input.  No
watermark drops late data: a late file still updates its own hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from spograph.functions.time import file_base_name, staged_hour
from spograph.operators import build, degrees
from spograph.session import checkpointed, stored
from spograph.sources import kb, tweets
from spograph.sources.lines import LINE_SCHEMA, stream_source_path
from spograph.streaming.changelog import changelog_writer, latest_values, read_changelog

REQUEST_SCHEMA = "request_id bigint, requested_at timestamp, node_id string, client string"


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


#: Bytes of line files that one micro-batch takes, so that its tasks need the same memory however much has arrived.
BATCH_BYTES = 64 * 1024**2


def prefer_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a store.

    No watermark drops late files here, so state grows with the data; the
    default store holds it in executor memory, RocksDB on local disk with
    checkpointed snapshots.  A restarted query keeps the store it began with.
    """
    current = spark.conf.get(STATE_STORE_CONF, None)
    if current in (None, DEFAULT_STATE_STORE):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of ``file_name, value`` rows from Parquet line files under ``source``.

    A micro-batch takes up to :data:`BATCH_BYTES` of files, or as many files as given.
    """
    prefer_disk_state(spark)
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(stream_source_path(source))


def _run(writer) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()


def _edges(lines: DataFrame, keys=()) -> DataFrame:
    return build.tweet_edges(tweets.relation_triples(lines), keys)


def _hour_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumn("hour", staged_hour("file_name")).where(F.col("hour").isNotNull())


# -- running total degrees ---------------------------------------------------

DEGREE_ROW = StructType([StructField("id", StringType()), StructField("degree", LongType())])


def run_total_degrees(spark: SparkSession, source: str, dest: str, max_files_per_trigger: int | None = None) -> None:
    """Maintain total degrees of tweet-graph vertices as line files arrive."""
    counts = build.edge_endpoints(_edges(line_stream(spark, source, max_files_per_trigger))).groupBy("id").agg(
        F.count(F.lit(1)).alias("degree")
    )
    _run(
        counts.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(f"{dest}/degrees"))
        .option("checkpointLocation", f"{dest}/_checkpoints/degrees")
    )


def total_degrees_result(spark: SparkSession, dest: str) -> DataFrame:
    """Current degrees: ``id, degree``."""
    return latest_values(read_changelog(spark, f"{dest}/degrees", DEGREE_ROW), ["id"], ["degree"])


# -- hourly edge counts --------------------------------------------------------

HOUR_LABEL_SRC_ROW = StructType(
    [
        StructField("hour", TimestampType()),
        StructField("label", StringType()),
        StructField("src", StringType()),
        StructField("n", LongType()),
    ]
)


def run_hourly_edge_counts(spark: SparkSession, source: str, dest: str, max_files_per_trigger: int | None = None) -> None:
    """Count edges per hour, label and source as files arrive; late files update their hour.

    Streams cannot count distinct values, so the state is kept per source
    vertex; the per-label totals and distinct-source counts are read from it.
    """
    edges = _edges(_hour_lines(line_stream(spark, source, max_files_per_trigger)), ["hour"])
    counts = edges.groupBy("hour", "label", "src").agg(F.count(F.lit(1)).alias("n"))
    _run(
        counts.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(f"{dest}/counts"))
        .option("checkpointLocation", f"{dest}/_checkpoints/counts")
    )


def hourly_edge_counts_result(spark: SparkSession, dest: str) -> DataFrame:
    """``hour, label, n_edges, n_distinct_src`` from the current state."""
    latest = latest_values(read_changelog(spark, f"{dest}/counts", HOUR_LABEL_SRC_ROW), ["hour", "label", "src"], ["n"])
    return latest.groupBy("hour", "label").agg(
        F.sum("n").cast("bigint").alias("n_edges"), F.count(F.lit(1)).alias("n_distinct_src")
    )


# -- first-seen hours ----------------------------------------------------------


def run_first_seen_vertices(spark: SparkSession, source: str, dest: str, max_files_per_trigger: int | None = None) -> None:
    """Record each (vertex, hour) the first time it is seen; an append-only file sink."""
    edges = _edges(_hour_lines(line_stream(spark, source, max_files_per_trigger)), ["hour"])
    seen = build.edge_endpoints(edges, ["hour"]).dropDuplicates(["id", "hour"])
    _run(
        seen.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{dest}/seen")
        .option("checkpointLocation", f"{dest}/_checkpoints/seen")
    )


def first_seen_result(spark: SparkSession, dest: str) -> DataFrame:
    """``id, first_hour, n_hours``."""
    seen = spark.read.schema("hour timestamp, id string").parquet(f"{dest}/seen")
    return seen.groupBy("id").agg(F.min("hour").alias("first_hour"), F.count(F.lit(1)).alias("n_hours"))


# -- hub watch -------------------------------------------------------------------

HOUR_DEGREE_ROW = StructType(
    [StructField("hour", TimestampType()), StructField("id", StringType()), StructField("degree", LongType())]
)
HUB_ROW = StructType(
    [
        StructField("hour", TimestampType()),
        StructField("id", StringType()),
        StructField("degree", LongType()),
        StructField("rank", LongType()),
    ]
)


def run_hub_watch(
    spark: SparkSession, source: str, dest: str, k: int = 15, min_degree: int = 3, max_files_per_trigger: int | None = None
) -> None:
    """Keep per-hour degrees and, after each batch, re-rank the hours it touched.

    The hub lists of the touched hours are written as a new revision; a late
    file therefore revises its own hour's list.
    """
    edges = _edges(_hour_lines(line_stream(spark, source, max_files_per_trigger)), ["hour"])
    counts = build.edge_endpoints(edges, ["hour"]).groupBy("hour", "id").agg(F.count(F.lit(1)).alias("degree"))
    degree_log = f"{dest}/degrees"
    write_degrees = changelog_writer(degree_log)
    write_hubs = changelog_writer(f"{dest}/hubs")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_degrees(batch, batch_id)
        # Read back from the log, as each use of ``batch`` itself would run the stream and update its state anew.
        log = read_changelog(batch.sparkSession, degree_log, HOUR_DEGREE_ROW)
        touched = stored(log.where(F.col("batch_id") == batch_id).select("hour").distinct(), "touched_hours")
        # Degrees only grow, so a row below the limit is either outdated or no hub.
        eligible = log.where(F.col("degree") >= min_degree).join(touched, "hour", "left_semi")
        current = latest_values(eligible, ["hour", "id"], ["degree"])
        hubs = degrees.top_hubs(current, k, min_degree, ["hour"]).select(
            "hour", "id", "degree", F.col("rank").cast("bigint").alias("rank")
        )
        # Hours whose list became empty still get a revision row marking it so.
        marker = touched.select("hour", F.lit(None).cast("string").alias("id"), F.lit(None).cast("bigint").alias("degree"), F.lit(None).cast("bigint").alias("rank"))
        write_hubs(hubs.unionByName(marker), batch_id)

    _run(
        counts.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", f"{dest}/_checkpoints/hubs")
    )


def hub_watch_result(spark: SparkSession, dest: str) -> DataFrame:
    """``hour, id, rank, degree``: the latest revision of every hour's hub list."""
    log = read_changelog(spark, f"{dest}/hubs", HUB_ROW)
    newest = log.groupBy("hour").agg(F.max("batch_id").alias("batch_id"))
    return (
        log.join(newest, ["hour", "batch_id"], "left_semi")
        .where(F.col("id").isNotNull())
        .select("hour", "id", F.col("rank").cast("int").alias("rank"), "degree")
    )


# -- node lookups ------------------------------------------------------------------


def node_summaries(edges: DataFrame) -> DataFrame:
    """``node_id, n_edges, n_vertices`` of every vertex's one-hop neighbourhood.

    Edges at a node count once each (a self-loop once); vertices are the node
    itself and its distinct neighbours.
    """
    touching = edges.select(F.col("src").alias("node_id"), F.col("dst").alias("other")).unionByName(
        edges.where(F.col("src") != F.col("dst")).select(F.col("dst").alias("node_id"), F.col("src").alias("other"))
    )
    n_edges = touching.groupBy("node_id").agg(F.count(F.lit(1)).alias("n_edges"))
    neighbours = (
        touching.where(F.col("other") != F.col("node_id"))
        .select("node_id", "other")
        .distinct()
        .groupBy("node_id")
        .agg(F.count(F.lit(1)).alias("n_others"))
    )
    return n_edges.join(neighbours, "node_id", "left").select(
        "node_id", "n_edges", (F.coalesce("n_others", F.lit(0)) + 1).cast("bigint").alias("n_vertices")
    )


def run_request_neighborhoods(
    spark: SparkSession, requests_source: str, lines: DataFrame, dest: str, max_files_per_trigger: int | None = None
) -> None:
    """Answer streamed lookups against the static tweet graph of ``lines``.

    Neighbourhood sizes are computed once for every vertex and checkpointed, so
    each micro-batch is a join of its requests with a stored table.
    """
    summaries = checkpointed(node_summaries(build.tweet_graph(lines).edges))
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    requests = reader.parquet(stream_source_path(requests_source)).select("request_id", "node_id")
    answered = requests.join(summaries, "node_id", "left").select(
        "request_id",
        "node_id",
        F.coalesce("n_edges", F.lit(0).cast("bigint")).alias("n_edges"),
        F.coalesce("n_vertices", F.lit(0).cast("bigint")).alias("n_vertices"),
    )
    _run(
        answered.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{dest}/answers")
        .option("checkpointLocation", f"{dest}/_checkpoints/answers")
    )


def request_neighborhoods_result(spark: SparkSession, dest: str) -> DataFrame:
    return spark.read.schema("request_id bigint, node_id string, n_edges bigint, n_vertices bigint").parquet(
        f"{dest}/answers"
    )


# -- ingest --------------------------------------------------------------------------


def run_kb_fact_ingest(spark: SparkSession, source: str, dest: str, max_files_per_trigger: int | None = None) -> None:
    """Parse fact lines as they arrive into a fact table and a quarantine table.

    Two append-only file sinks, each with its own checkpoint: a restart resumes
    both exactly where they stopped.
    """
    lines = line_stream(spark, source, max_files_per_trigger)
    _run(
        kb.read_kb_facts(lines).writeStream.outputMode("append").format("parquet")
        .option("path", f"{dest}/facts").option("checkpointLocation", f"{dest}/_checkpoints/facts")
    )
    _run(
        kb.kb_line_quarantine(lines).writeStream.outputMode("append").format("parquet")
        .option("path", f"{dest}/quarantine").option("checkpointLocation", f"{dest}/_checkpoints/quarantine")
    )


def kb_fact_ingest_result(spark: SparkSession, dest: str) -> DataFrame:
    return spark.read.schema(
        "file_name string, rdf_id string, subject string, predicate string, object string"
    ).parquet(f"{dest}/facts")


def run_tweet_ingest(spark: SparkSession, source: str, dest: str, max_files_per_trigger: int | None = None) -> None:
    """Stage arriving tweet lines by the hour named in their file; quarantine the rest."""
    lines = line_stream(spark, source, max_files_per_trigger).withColumn("hour", staged_hour("file_name"))
    staged = lines.where(F.col("hour").isNotNull()).withColumn(
        "staged_hour", F.substring(file_base_name("file_name"), 1, 10)  # UTC, as the file names it
    )
    _run(
        staged.select("hour", "file_name", "value", "staged_hour").writeStream.outputMode("append")
        .format("parquet").partitionBy("staged_hour")
        .option("path", f"{dest}/staged").option("checkpointLocation", f"{dest}/_checkpoints/staged")
    )
    _run(
        lines.where(F.col("hour").isNull()).select("file_name", "value").writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{dest}/quarantine").option("checkpointLocation", f"{dest}/_checkpoints/quarantine")
    )


def tweet_ingest_result(spark: SparkSession, dest: str) -> DataFrame:
    return spark.read.parquet(f"{dest}/staged").select("hour", "file_name", "value")
