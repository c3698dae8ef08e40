"""An append-only changelog sink for streaming aggregations.

A stateful aggregation in update mode emits, per micro-batch, the keys whose
value changed.  Each batch is written once per attempt to
``<out>/batch_id=<n>/run=r<uuid>``; a batch replayed after a failure writes a
second, identical attempt instead of touching the first, so nothing is ever
deleted.  Files of an attempt that died before its commit stay in a hidden
temporary folder and are never read.  Readers keep one attempt per batch and,
per key, the value of the latest batch: exactly the final aggregate.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from spograph.session import read_or_empty


def changelog_writer(out: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's updated rows to ``out``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{out}/batch_id={batch_id}/run=r{uuid.uuid4().hex}")

    return write


def _log_schema(row_schema: StructType) -> StructType:
    return StructType(
        list(row_schema.fields)
        + [StructField("batch_id", LongType(), False), StructField("run", StringType(), False)]
    )


def read_changelog(spark: SparkSession, out: str, row_schema: StructType) -> DataFrame:
    """All committed rows of one attempt per batch, with ``batch_id``."""
    schema = _log_schema(row_schema)
    log = read_or_empty(spark, out, schema)
    chosen = log.groupBy("batch_id").agg(F.min("run").alias("run"))
    return log.join(chosen, ["batch_id", "run"], "left_semi").drop("run")


def latest_values(log: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the values written by the latest batch."""
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
