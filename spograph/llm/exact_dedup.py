"""Exact deduplication of texts by content hash.

Texts are equal when they are identical after lower-casing A-Z only; a null
text counts as empty.  Of equal texts the row with the largest id stays.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spograph.session import stored, table_path


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def content_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every row to the group of rows with equal text.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id of
    its group), ``group_size``, ``kept`` and ``text_sha256`` (hexadecimal digest
    of the lower-cased text).

    Rows are grouped by the 128-bit hash of their text and, inside a hash, by
    the text's bytes, so colliding texts stay apart.  Copies combine before the
    shuffle, so a text that fills a third of the table costs one row per task.

    Rows without an id are counted, and kept only if their whole group has
    none.  Rows that repeat both id and text are all marked as kept;
    :func:`drop_copies` leaves one of them.  An empty table gives an empty one.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), ascii_lower(F.coalesce(F.col(text_col), F.lit(""))).alias("content")
    )
    digest = F.unhex(F.sha2("content", 256)).alias("digest")
    hashed = F.unhex(F.md5("content"))
    members = stored(rows.select("doc_id", hashed.alias("hash"), digest), "exact_dedup_members")
    groups = (
        rows.groupBy(hashed.alias("hash"), "content")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", digest, "keep_id", "group_size")
    )
    return members.join(stored(groups, "exact_dedup_groups"), ["hash", "digest"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text no row with a larger id repeats, all columns unchanged.

    Rows with the same id and the same text count as one row; one of them stays.
    """
    copies = content_groups(docs, id_col, text_col).where(~F.col("kept"))
    dropped = copies.select(F.col("doc_id").alias("_dropped_id"), F.unhex("text_sha256").alias("_dropped_text"))
    digest = F.unhex(F.sha2(ascii_lower(F.coalesce(docs[text_col], F.lit(""))), 256))
    same = docs[id_col].eqNullSafe(F.col("_dropped_id")) & (digest == F.col("_dropped_text"))
    repeated = docs.groupBy(id_col).count().where("count > 1").limit(1).count()
    left = docs.join(dropped, same, "left_anti")
    return left.dropDuplicates([id_col, text_col]) if repeated else left


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the ``documents`` table by equal text: one row per document with its group."""
    return content_groups(spark.read.parquet(table_path(folder, "documents")))
