"""Mixing sources to target weights without sorting documents.

Every document has a fixed random position, the hash of its id.  A source's
budget then is a threshold on that position: documents below it are taken.
Thresholds of growing budgets are nested, so a larger mix contains a smaller
one, and reruns agree.  The threshold is found from a histogram of sizes by
source and position, refined once inside the one bucket that holds it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spograph.session import stored, table_path

#: Positions have two levels of this many bits: 1,048,576 steps for each source.
BUCKET_BITS = 10
#: Weights given to the sources in turn, in order of their names.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words.
SHARE = 1.5
#: Largest number of times that a source may be repeated.
MOST_REPEATS = 2


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Share ``share`` times the sum of ``source_size`` out by weight, at most ``most`` times each size.

    What a full source can't take goes to the others by weight.  In order of
    size for each unit of weight, the sources before some place are full and
    the rest share what remains evenly; that place is found with running sums.

    ``sizes`` has one row for each source, so one task can order it.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("weight", cycle[(F.row_number().over(by_name) - 1) % len(weights)])
    ranked = ranked.withColumn("most", F.col("source_size") * float(most))
    fill = Window.orderBy((F.col("most") / F.col("weight")), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    full = F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * float(share) - full) / open_weight
    place = F.struct((F.col("most") / F.col("weight")).alias("place"), "level")
    first = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), place)).over(everything)
    leveled = ranked.withColumn("level", level).withColumn("settled", first["level"])
    target = F.least(F.col("most"), F.coalesce(F.col("settled") * F.col("weight"), F.col("most")))
    return leveled.select("source", "source_size", target.alias("target"))


def _with_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Add the columns that ``right`` holds for each source; null is a source like any other."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def _boundary(histogram: DataFrame, bucket: str) -> DataFrame:
    """Each source's first bucket at which the running size exceeds its budget, and what the budget leaves for it."""
    running = Window.partitionBy("source").orderBy(bucket)
    over = histogram.withColumn("running", F.sum("size").over(running)).where("running > budget")
    left = (F.col("budget") - F.col("running") + F.col("size")).alias("budget")
    edge = F.min(F.struct(bucket, left, F.col("size").alias("edge_size"))).alias("edge")
    return over.groupBy("source").agg(edge).select("source", "edge.*")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST_REPEATS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Decide how often the mix takes each document.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words the mix should take from its source),
    ``copies`` and ``taken`` (``copies`` times ``size``).

    A source is taken whole as often as its target allows; the remainder comes
    from the documents below its threshold.  The words taken from a source
    differ from its target by at most the documents of one histogram step.
    Null is a source of its own, last in order.  Null and empty texts have size
    0 and take nothing.  Rows that repeat an id are taken or left together.  An
    empty table gives an empty one.
    """
    steps = 1 << BUCKET_BITS
    place = F.xxhash64(F.col(id_col), F.lit("mix"))
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            F.shiftrightunsigned(place, 64 - BUCKET_BITS).cast("int").alias("bucket"),
            (F.shiftrightunsigned(place, 64 - 2 * BUCKET_BITS) % steps).cast("int").alias("step"),
        ),
        "mixing_sizes",
    )
    histogram = stored(rows.groupBy("source", "bucket").agg(F.sum("size").alias("size")), "mixing_histogram")
    sizes = histogram.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(
        source_targets(sizes, weights, share, most)
        .withColumn("whole", whole.cast("int"))
        .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size")),
        "mixing_targets",
    )
    coarse = stored(_boundary(_with_source(histogram, targets.select("source", "budget")), "bucket"), "mixing_edges")
    inside = _with_source(rows, coarse.withColumnRenamed("bucket", "edge")).where("bucket = edge")
    fine = _boundary(inside.groupBy("source", "step", "budget").agg(F.sum("size").alias("size")), "step")
    # The step at the threshold is taken when that comes closer to the target than leaving it.
    closer = (F.col("budget") * 2 >= F.col("edge_size")).cast("int")
    edges = _with_source(
        coarse.select("source", "bucket"), fine.select("source", (F.col("step") + closer).alias("step")), "left"
    ).select("source", (F.col("bucket") * steps + F.coalesce("step", F.lit(0))).alias("threshold"))
    plan = stored(_with_source(targets.drop("budget"), edges, "left"), "mixing_plan")
    below = F.col("bucket") * steps + F.col("step") < F.coalesce("threshold", F.lit(0))
    copies = F.col("whole") + below.cast("int")
    return _with_source(rows, plan).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def apply_mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, all columns unchanged.

    Takes the options of :func:`mix_sources`.
    """
    names = {name: options.get(name, default) for name, default in (("id_col", "doc_id"), ("source_col", "source"))}
    copies = mix_sources(docs, **options).where("copies > 0")
    plan = copies.select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("copies").alias("_copies"))
    same = docs[names["id_col"]].eqNullSafe(F.col("_id")) & docs[names["source_col"]].eqNullSafe(F.col("_source"))
    taken = docs.join(stored(plan.distinct(), "mixing_copies"), same).drop("_id", "_source")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copy", "_copies")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the ``documents`` table: how many words of each document the mix takes, with its source's target."""
    return mix_sources(spark.read.parquet(table_path(folder, "documents"))).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
