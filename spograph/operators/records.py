"""Typed records from flattened triples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spograph.functions.time import created_at_timestamp


def _count_or_null(text: Column) -> Column:
    return F.when(text.rlike(r"^[0-9]+\z"), F.expr("try_cast(object as bigint)"))


#: Fields with one value: the predicate that gives it and how it is read.
SINGLE = {
    "created_at": ("tweet_created_at", created_at_timestamp),
    "author": ("tweet_user_id", None),
    "screen_name": ("tweet_user_screen_name", None),
    "text": ("tweet_text", None),
    "lang": ("tweet_lang", None),
    "place_id": ("tweet_place_id", None),
    "place_name": ("tweet_place_name", None),
    "retweet_count": ("tweet_retweet_count", _count_or_null),
}
#: Fields with any number of values.
MANY = {
    "hashtags": "tweet_entities_hashtags_text",
    "mentions": "tweet_entities_user_mentions_id",
    "mention_names": "tweet_entities_user_mentions_screen_name",
}


def tweet_records(triples: DataFrame) -> DataFrame:
    """One record per tweet from its ``subject, predicate, object`` triples, in one aggregation.

    Of several readable values of a single field the smallest counts, and the
    fields with many values are sorted sets.  So neither repeated lines nor
    their order change a record.  Missing and unreadable values are null.
    """
    given = F.col("object")

    def single(predicate: str, read) -> Column:
        return F.min(F.when(F.col("predicate") == predicate, read(given) if read else given))

    return triples.groupBy(F.col("subject").alias("tweet")).agg(
        *[single(*source).alias(name) for name, source in SINGLE.items()],
        *[F.array_sort(F.collect_set(F.when(F.col("predicate") == source, given))).alias(name) for name, source in MANY.items()],
    )
