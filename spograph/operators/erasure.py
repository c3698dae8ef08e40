"""Removing accounts from tweet lines: their own tweets, and the links by which others mention them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spograph.session import stored
from spograph.sources.tweets import PIPE, parse_tweet_lines, read_tweet_triples


def erase_accounts(lines: DataFrame, accounts: Sequence[tuple[str, str]]) -> DataFrame:
    """The ``file_name, value`` rows of ``lines`` that stay when ``accounts`` are erased, unchanged.

    ``accounts`` holds ids with screen names, matched exactly.  A tweet goes
    whole if any file says that an erased account wrote it: every line that
    starts with its id, also one too short to be a triple.  Of other tweets,
    only the mentions of an erased id or screen name go.  Their text stays,
    and so do lines without a pipe.
    """
    ids, names = [account[0] for account in accounts], [account[1] for account in accounts]
    written = (F.col("predicate") == "tweet_user_id") & F.col("object").isin(ids)
    tweets = stored(read_tweet_triples(lines).where(written).select(F.col("subject").alias("tweet")).distinct(), "erased_tweets")
    predicate, value = F.get("parts", 1), F.get("parts", 2)
    mention = (F.col("n_fields") >= 3) & (
        ((predicate == "tweet_entities_user_mentions_id") & value.isin(ids))
        | ((predicate == "tweet_entities_user_mentions_screen_name") & value.isin(names))
    )
    others = parse_tweet_lines(lines).where(~F.coalesce(mention, F.lit(False)))
    # A line without a pipe gets no tweet, so it matches none.
    tweet = F.when(F.contains("value", F.lit(PIPE)), F.substring_index("value", PIPE, 1))
    return others.withColumn("tweet", tweet).join(tweets, "tweet", "left_anti").select("file_name", "value")
