"""Reference SQL (DuckDB dialect) for the staged-hour jobs of :mod:`spograph.plans.hourly_jobs`."""

from spograph.plans.tweet_reference_sql import (
    HOURLY_EDGE_LABEL_COUNTS_SQL,
    HOURLY_HUB_LISTS_SQL,
    HOURLY_HUB_SUBGRAPHS_SQL,
    HOURLY_TOP_HASHTAGS_SQL,
    HUB_RANK_CHANGES_SQL,
    INCREMENTAL_TWEET_GRAPH_SQL,
    LATE_TWEETS_SQL,
    REDELIVERED_TWEETS_SQL,
    STREAMING_FIRST_SEEN_VERTICES_SQL,
    TWEET_HOURLY_STAGING_SQL,
)

__all__ = [
    "HOURLY_EDGE_LABEL_COUNTS_SQL",
    "HOURLY_HUB_LISTS_SQL",
    "HOURLY_HUB_SUBGRAPHS_SQL",
    "HOURLY_TOP_HASHTAGS_SQL",
    "HUB_RANK_CHANGES_SQL",
    "INCREMENTAL_TWEET_GRAPH_SQL",
    "LATE_TWEETS_SQL",
    "REDELIVERED_TWEETS_SQL",
    "STREAMING_FIRST_SEEN_VERTICES_SQL",
    "TWEET_HOURLY_STAGING_SQL",
]
