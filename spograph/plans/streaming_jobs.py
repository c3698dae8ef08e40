"""Streaming jobs run over a stored table until it is consumed.

Each job reads the table as a file stream, processes everything available,
stops, and returns the result it maintains.  Running it again on the same
``dest`` resumes from its checkpoint and only reads new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spograph.plans import tables
from spograph.session import new_output_dir, table_path
from spograph.streaming import frequent, jobs


def streaming_total_degrees(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Running total degrees of the tweet graph, as lines arrive."""
    dest = dest or new_output_dir(spark, "stream_degrees")
    jobs.run_total_degrees(spark, table_path(folder, "tweet_lines"), dest)
    return jobs.total_degrees_result(spark, dest)


def streaming_hourly_edge_counts(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Edges per staged hour and label, updated as files (late ones too) arrive."""
    dest = dest or new_output_dir(spark, "stream_hourly_counts")
    jobs.run_hourly_edge_counts(spark, table_path(folder, "tweet_lines"), dest)
    return jobs.hourly_edge_counts_result(spark, dest)


def streaming_first_seen_vertices(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """First staged hour and number of hours in which each vertex appears."""
    dest = dest or new_output_dir(spark, "stream_first_seen")
    jobs.run_first_seen_vertices(spark, table_path(folder, "tweet_lines"), dest)
    return jobs.first_seen_result(spark, dest)


def streaming_hub_watch(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Top hubs of every staged hour, revised as the hour's lines arrive."""
    dest = dest or new_output_dir(spark, "stream_hub_watch")
    jobs.run_hub_watch(spark, table_path(folder, "tweet_lines"), dest)
    return jobs.hub_watch_result(spark, dest)


def streaming_request_neighborhoods(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Neighbourhood sizes for streamed lookups against the full tweet graph."""
    dest = dest or new_output_dir(spark, "stream_requests")
    jobs.run_request_neighborhoods(
        spark, table_path(folder, "graph_requests"), tables.tweet_lines(spark, folder), dest
    )
    return jobs.request_neighborhoods_result(spark, dest)


def streaming_kb_fact_ingest(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Typed facts parsed from arriving fact lines (short lines quarantined)."""
    dest = dest or new_output_dir(spark, "stream_kb_ingest")
    jobs.run_kb_fact_ingest(spark, table_path(folder, "kb_fact_lines"), dest)
    return jobs.kb_fact_ingest_result(spark, dest)


def tweet_stream_ingest(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Arriving tweet lines staged by the hour named in their file."""
    dest = dest or new_output_dir(spark, "stream_tweet_ingest")
    jobs.run_tweet_ingest(spark, table_path(folder, "tweet_lines"), dest)
    return jobs.tweet_ingest_result(spark, dest)


def streaming_frequent_vertices(spark: SparkSession, folder: str, dest: str | None = None, share: float = 0.001) -> DataFrame:
    """The vertices that take at least ``share`` of all link ends, from a stream and in fixed memory."""
    dest = dest or new_output_dir(spark, "stream_frequent")
    frequent.run_frequent_vertices(spark, table_path(folder, "tweet_lines"), dest, share)
    return frequent.frequent_vertices_result(spark, dest, share)
