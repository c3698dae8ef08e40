"""Physical plans: no Python evaluation, no nested-loop join or Cartesian product."""

import pytest

from spograph.operators import build
from spograph.plans import tables, tweet_jobs
from spograph.session import stored

BANNED = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def test_hubs_are_broadcast(spark, sf_small):
    # The hub list is at most k rows: it reaches the edge table as a broadcast, not a shuffle.
    plan = tweet_jobs.hub_subgraph(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan and "TakeOrderedAndProject" in plan


def test_tweet_graph_reads_the_lines_once(spark, sf_small):
    lines = tables.tweet_lines(spark, sf_small)
    plan = build.tweet_graph_rows(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    g = build.stored_tweet_graph(lines)
    for table in (g.vertices, g.edges):
        assert table.inputFiles() and not any("tweet_lines" in path for path in table.inputFiles())


#: Small limits, so that a small graph shows which joins are split.
SKEW = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.files.maxPartitionBytes": "32k",
    "spark.sql.files.openCostInBytes": "1k",
    "spark.sql.files.minPartitionNum": "8",
}


@pytest.fixture()
def low_limits(spark):
    before = {name: spark.conf.get(name, None) for name in SKEW}
    for name, value in SKEW.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
