"""Triad scores kept current as edges arrive in batches.

A new edge changes the out-degree of its source.  That changes the weight of
every triad with this vertex, and so the scores of the vertices that such
triads start at: the source itself and those that reach it in one or two
steps.  Only their scores are computed again, from the edges that leave them
and the vertices after them.

The store is a log.  Each batch appends the edges that it brought and the score
rows that it changed; the latest row of a vertex is its current score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spograph.functions.weights import EXACT, balance_score
from spograph.operators.triads import triad_weights
from spograph.session import stored
from spograph.streaming.changelog import changelog_writer, latest_values, read_changelog

EDGE_ROW = StructType().add("src", "string").add("dst", "string").add("n", "long")
SCORE_ROW = StructType().add("id", "string").add("outdegree", "long").add("ac", EXACT).add("pc", EXACT).add("score", "double")
VALUES = ["outdegree", "ac", "pc", "score"]


def score_changes(spark: SparkSession, store: str) -> DataFrame:
    """Every change so far: ``batch_id``, ``id`` and the new values, all null where the score ended."""
    return read_changelog(spark, f"{store}/scores", SCORE_ROW)


def stored_scores(spark: SparkSession, store: str) -> DataFrame:
    """The current scores: ``id, outdegree, ac, pc, score``."""
    return latest_values(score_changes(spark, store), ["id"], VALUES).where("outdegree is not null")


def _starts(pairs: DataFrame, changed: DataFrame) -> DataFrame:
    """Vertices that reach a changed one in at most two steps."""
    found = changed
    for _ in range(2):
        before = pairs.join(found.withColumnRenamed("id", "dst"), "dst", "left_semi").select(F.col("src").alias("id"))
        found = stored(found.unionByName(before).distinct(), "upkeep_starts")
    return found


def apply_batch(spark: SparkSession, store: str, batch: int, edges: DataFrame) -> None:
    """Add ``edges`` (``src, dst``) as batch number ``batch`` and update the scores they change.

    Batches are applied in ascending order.  The edges are written last, so a
    batch that was stopped midway is applied anew, and one that is in the store
    already is left alone.
    """
    log = read_changelog(spark, f"{store}/edges", EDGE_ROW)
    if not log.where(F.col("batch_id") >= batch).isEmpty():
        return
    fresh = stored(edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")), "upkeep_edges")
    counts = log.select("src", "dst", "n").unionByName(fresh).groupBy("src", "dst").agg(F.sum("n").alias("n"))
    counts = stored(counts, "upkeep_counts")
    degrees = stored(counts.groupBy(F.col("src").alias("id")).agg(F.sum("n").alias("outdegree")), "upkeep_degrees")
    starts = _starts(counts, stored(fresh.select(F.col("src").alias("id")).distinct(), "upkeep_sources"))
    after = counts.join(starts.withColumnRenamed("id", "src"), "src", "left_semi").select(F.col("dst").alias("id"))
    near = stored(starts.unionByName(after).distinct(), "upkeep_near")
    pairs = counts.join(near.withColumnRenamed("id", "src"), "src", "left_semi")
    for end in ("src", "dst"):
        pairs = pairs.join(degrees.select(F.col("id").alias(end), F.col("outdegree").alias(f"d_{end}")), end)
    weights = triad_weights(stored(pairs, "upkeep_pairs")).withColumnRenamed("v1", "id").where("ac is not null and pc is not null")
    new = weights.join(starts, "id", "left_semi").join(degrees, "id").withColumn("score", balance_score("ac", "pc"))
    earlier = score_changes(spark, store).where(F.col("batch_id") < batch)
    old = latest_values(earlier, ["id"], VALUES).where("outdegree is not null").join(starts, "id", "left_semi")
    both = old.select("id", F.struct(*VALUES[:3]).alias("old")).join(new.select("id", F.struct(*VALUES).alias("new")), "id", "full")
    same = F.col("old").eqNullSafe(F.when(F.col("new").isNotNull(), F.struct(*[F.col(f"new.{c}") for c in VALUES[:3]])))
    changelog_writer(f"{store}/scores")(both.where(~same).select("id", "new.*"), batch)
    changelog_writer(f"{store}/edges")(fresh, batch)
