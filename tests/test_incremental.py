"""Incremental stores: hourly graph merges and the append-only entity dictionary."""

import os

from pyspark.sql import functions as F
from spograph.plans import incremental_jobs, tables
from spograph.sources import kb


def test_dictionary_upsert_keeps_ids(spark, scratch):
    # Made-up facts in two arrival batches.
    def facts(rows):
        lines = spark.createDataFrame([("f", "\t".join(r)) for r in rows], "file_name string, value string")
        return kb.read_kb_facts(lines)

    store = os.path.join(scratch, "dict")
    first = facts([("<1>", "<b>", "<p>", "<d>"), ("<2>", "<a>", "<p>", "<b>")])
    second = facts([("<3>", "<c>", "<p>", "<a>"), ("<4>", "<e>", "<p>", "<b>"), ("<5>", "<a>", "<p>", "<b>")])
    incremental_jobs.upsert_dictionary(spark, store, first, batch="1")
    before = {r.name: r.id for r in incremental_jobs.read_dictionary(spark, store).collect()}
    assert before == {"<a>": 0, "<b>": 1, "<d>": 2}
    added = {r.name: r.id for r in incremental_jobs.upsert_dictionary(spark, store, second, batch="2").collect()}
    assert added == {"<c>": 3, "<e>": 4}
    after = {r.name: r.id for r in incremental_jobs.read_dictionary(spark, store).collect()}
    assert after == {**before, **added}
    # Applying the same batch again changes nothing.
    assert incremental_jobs.upsert_dictionary(spark, store, second, batch="2").count() == 0
    edges = incremental_jobs.read_encoded_edges(spark, store)
    assert edges.count() == 2 + 3
    names = incremental_jobs.read_dictionary(spark, store).select(F.col("id").alias("src"), F.col("name").alias("s"))
    decoded = {(r.s, r.label) for r in edges.join(names, "src").collect()}
    assert decoded == {("<b>", "<p>"), ("<a>", "<p>"), ("<c>", "<p>"), ("<e>", "<p>")}
