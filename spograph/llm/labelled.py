"""Labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def sampled_rows(rows: DataFrame, per_label: int) -> DataFrame:
    """The rows of about ``per_label`` documents for each value of ``label``.

    Which documents are taken depends on the hash of ``doc_id`` alone, so a fit
    can be repeated.  The labels are few, so their counts fit on the driver.
    """
    counts = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    if not counts:
        return rows
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 40)) / float(1 << 40)
    share = F.create_map(*[F.lit(x) for label, count in counts.items() for x in (label, per_label / count)])
    return rows.where(place < share[F.col("label")])


def _texts(rows: DataFrame) -> list[tuple[str, object]]:
    found = rows.select("doc_id", "text", "label").collect()
    return [(row["text"], row["label"]) for row in sorted(found, key=lambda row: (row["doc_id"], row["text"]))]


def labelled_sample(docs: DataFrame, per_label: int) -> list[tuple[str, object]]:
    """About ``per_label`` whole texts for each value of ``label``, as (text, label).

    ``docs`` has ``doc_id``, ``text`` and ``label``; rows without one of them are left out.
    """
    return _texts(sampled_rows(docs.dropna(subset=["doc_id", "text", "label"]), per_label))


def sample_by_labels(docs: DataFrame, labels: DataFrame, per_label: int) -> list[tuple[str, object]]:
    """The same for labels in a table of their own: ``doc_id`` and ``label``.

    The sample is drawn from the labels, so only its ids, at most about
    ``per_label`` for each label, go to the texts, and no text is shuffled.
    """
    chosen = sampled_rows(labels.dropna(subset=["doc_id", "label"]), per_label).distinct()
    return _texts(docs.dropna(subset=["text"]).join(F.broadcast(chosen), "doc_id"))
