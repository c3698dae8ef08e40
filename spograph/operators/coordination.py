"""Accounts that post the same thing at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def coordinated_pairs(posts: DataFrame, window: int) -> DataFrame:
    """Pairs of authors who posted a shared tag at most ``window`` seconds apart.

    ``posts`` holds ``tweet, author, created_at`` and the array ``hashtags``.
    Returns ``account_a, account_b`` (the smaller first), ``n_tweet_pairs`` and
    ``n_hashtags``.

    Time is cut into slots of ``window`` seconds, and each post meets those of
    its own slot and the two beside it.  So even the most common tag is joined
    only with what was posted around the same time.

    Two posts that share several tags meet at each of them and count at the
    smallest.  So meetings are summed up as they are found, instead of being
    gathered for each pair of accounts to be told apart.
    """
    timed = posts.where("author is not null and created_at is not null")
    posted = timed.select("author", F.unix_seconds("created_at").alias("at"), F.array_distinct("hashtags").alias("tags"))
    tags = posted.select("*", F.explode("tags").alias("tag"))
    slot = F.floor(F.col("at") / window)
    one = tags.select("tag", slot.alias("slot"), *[F.col(c).alias(f"{c}_a") for c in ("author", "at", "tags")])
    two = tags.select("tag", F.explode(F.sequence(slot - 1, slot + 1)).alias("slot"), *[F.col(c).alias(f"{c}_b") for c in ("author", "at", "tags")])
    close = F.abs(F.col("at_a") - F.col("at_b")) <= window
    met = one.join(two, ["tag", "slot"]).where((F.col("author_a") < F.col("author_b")) & close)
    counted = F.array_min(F.array_intersect("tags_a", "tags_b")) == F.col("tag")
    by_tag = met.groupBy(F.col("author_a").alias("account_a"), F.col("author_b").alias("account_b"), "tag").agg(F.count_if(counted).alias("n"))
    return by_tag.groupBy("account_a", "account_b").agg(F.sum("n").alias("n_tweet_pairs"), F.count(F.lit(1)).alias("n_hashtags"))
