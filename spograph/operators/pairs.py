"""Co-occurrence pairs: entities linked from the same source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_source_pairs(links: DataFrame, source: str, target: str, left: str, right: str, count_name: str) -> DataFrame:
    """Pairs of different targets linked from the same source, with the number of sources.

    ``links`` holds ``(source, target)`` rows; duplicates do not count.  The
    pair is ordered ``left < right`` in binary string order.  Distinct links
    are joined on the source, so the work is the number of such pairs per
    source summed over sources, which is what the result counts.
    """
    distinct = links.select(F.col(source).alias("_s"), F.col(target).alias("_t")).distinct()
    l = distinct.select("_s", F.col("_t").alias(left))
    r = distinct.select("_s", F.col("_t").alias(right))
    return (
        l.join(r, "_s")
        .where(F.col(left) < F.col(right))
        .groupBy(left, right)
        .agg(F.count(F.lit(1)).alias(count_name))
    )
