"""The vertices that take a large share of all links, from an endless stream in fixed memory.

A summary holds a bounded number of counters.  Each batch adds its counts;
then the largest counter that no longer fits is subtracted from all, and those
that reach zero are dropped.  Every subtraction takes as much from more
counters than are kept, so all of them together stay below the number of link
ends divided by the number of counters, in any order and any division of the
stream.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spograph.operators import build
from spograph.session import stored
from spograph.sources import tweets
from spograph.streaming.changelog import changelog_writer, read_changelog
from spograph.streaming.jobs import line_stream

#: Counters, and one row without an id that holds all link ends (``n``) and all subtractions (``lost``).
SUMMARY_ROW = StructType().add("id", "string").add("n", "long").add("lost", "long")


def counters_for(share: float) -> int:
    """Counters that keep the error below a twentieth of the share."""
    return math.ceil(20 / share)


def merge_counts(summary: DataFrame, counts: DataFrame, counters: int) -> DataFrame:
    """The summary after ``counts`` (``id, n``) are added."""
    spark = summary.sparkSession
    total = counts.agg(F.sum("n")).first()[0] or 0
    known = summary.where("id is null").first()
    ends, lost = (known["n"], known["lost"]) if known else (0, 0)
    both = summary.where("id is not null").select("id", "n").unionByName(counts.where("id is not null"))
    largest = both.groupBy("id").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "id").limit(counters + 1)
    largest = stored(largest, "frequent_counters")
    first_left = largest.agg(F.count(F.lit(1)).alias("rows"), F.min("n").alias("n")).first()
    cut = first_left["n"] if first_left["rows"] > counters else 0
    kept = largest.select("id", (F.col("n") - cut).alias("n"), F.lit(0).cast("long").alias("lost")).where("n > 0")
    return kept.unionByName(spark.createDataFrame([(None, ends + total, lost + cut)], SUMMARY_ROW))


def run_frequent_vertices(
    spark: SparkSession, source: str, dest: str, share: float = 0.001, max_files_per_trigger: int | None = None
) -> None:
    """Follow the line files under ``source`` and keep the summary of their link ends in ``dest``.

    Each batch reads the summary before it and writes its own, so a batch that
    is repeated after a stop changes nothing.
    """
    ends = build.edge_endpoints(build.tweet_edges(tweets.relation_triples(line_stream(spark, source, max_files_per_trigger))))
    write = changelog_writer(f"{dest}/summaries")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        log = read_changelog(batch.sparkSession, f"{dest}/summaries", SUMMARY_ROW)
        last = log.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
        before = log.where(F.col("batch_id") == F.lit(last)).drop("batch_id")
        write(merge_counts(before, batch.groupBy("id").agg(F.count(F.lit(1)).alias("n")), counters_for(share)), batch_id)

    stream = ends.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{dest}/_checkpoints/frequent")
    stream.trigger(availableNow=True).start().awaitTermination()


def frequent_vertices_result(spark: SparkSession, dest: str, share: float = 0.001) -> DataFrame:
    """``id, est_degree``: every vertex with at least ``share`` of all link ends, and perhaps some just below."""
    log = read_changelog(spark, f"{dest}/summaries", SUMMARY_ROW)
    last = log.agg(F.max("batch_id")).first()[0]
    now = log.where(F.col("batch_id") == F.lit(last))
    total = now.where("id is null").first()
    least = share * total["n"] - total["lost"] if total else 0.0
    return now.where(F.col("id").isNotNull() & (F.col("n") >= least)).select("id", F.col("n").alias("est_degree"))
