"""Loading the input tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spograph.session import table_path
from spograph.sources.lines import read_line_table


def tweet_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tweet triple lines: ``file_name, value``."""
    return read_line_table(spark, table_path(folder, "tweet_lines"))


def kb_fact_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw knowledge-base fact lines: ``file_name, value``."""
    return read_line_table(spark, table_path(folder, "kb_fact_lines"))


def graph_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Logged node lookups: ``request_id, requested_at, node_id, client``."""
    return spark.read.parquet(table_path(folder, "graph_requests"))


def saved_graph_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Saved node-link documents: ``doc_id, saved_at, route, node_id, body``."""
    return spark.read.parquet(table_path(folder, "saved_graph_docs"))


def predicate_selections(spark: SparkSession, folder: str) -> DataFrame:
    """Named predicate subsets: ``selection, predicate``."""
    return spark.read.parquet(table_path(folder, "predicate_selections"))
