"""Toxicity scores by a counterfactually regularised classifier.

A logistic regression over words and word beginnings is fitted on labelled
documents.  Besides the usual loss it pays for every change of the score that
comes from swapping one identity term for another of the same kind in a
labelled sentence, so a group's name alone can't make a text toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spograph.llm.labelled import fold, sample_by_labels
from spograph.session import table_path

#: Terms that name people by the same trait; any of a line can stand for another.
IDENTITY_TERMS = (
    ("women", "men", "transgender"),
    ("woman", "man"),
    ("gay", "lesbian", "straight", "bisexual"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "refugees", "natives"),
    ("old", "young", "disabled"),
)
#: Labelled documents of each class that the fit uses, about.
SAMPLE = 2500
#: Lengths of word beginnings that count as features, besides whole words.
BEGINNINGS = (4, 5, 6)
#: Chi-squared score from which a feature is used.
ASSOCIATION = 30.0
#: Pieces of a text that count for the same feature, at most.
MOST = 3
LETTERS = re.compile(r"[^\W\d_]+")
SENTENCES = re.compile(r"(?<=[.!?])\s+|\n+")
REMEMBERED = 300_000


def pieces_of(text: str) -> set[str]:
    """Distinct lower-case pieces between white space."""
    return set(text.lower().split())


def features_of(piece: str) -> set[str]:
    """Whole words and word beginnings (marked by a dash) in a piece."""
    words = LETTERS.findall(piece)
    return {*words, *(word[:length] + "-" for word in words for length in BEGINNINGS if len(word) > length)}


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float
    known: dict[str, tuple[str, ...]] = field(default_factory=dict, repr=False)

    def _weighted(self, piece: str) -> tuple[str, ...]:
        features = tuple(feature for feature in features_of(piece) if feature in self.weights)
        if len(self.known) < REMEMBERED:
            self.known[piece] = features
        return features

    def score(self, text: str) -> float:
        """Probability that the label is 1."""
        known, total, counts = self.known, self.bias, {}
        for piece in pieces_of(text):
            features = known.get(piece)
            for feature in self._weighted(piece) if features is None else features:
                count = counts[feature] = counts.get(feature, 0) + 1
                if count <= MOST:
                    total += self.weights[feature]
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def swaps(text: str, groups: Sequence[Sequence[str]]) -> Iterator[Counter]:
    """Feature differences that swapping an identity term makes in each sentence of a text."""
    others = {term: [x for x in group if x != term] for group in groups for term in group}
    for sentence in SENTENCES.split(text.lower()):
        for term in others.keys() & set(LETTERS.findall(sentence)):
            for other in others[term]:
                change = Counter(features_of(other))
                change.subtract(features_of(term))
                yield Counter({name: count for name, count in change.items() if count})


def fit(
    sample: Sequence[tuple[str, int]],
    groups: Sequence[Sequence[str]] = IDENTITY_TERMS,
    penalty: float = 10.0,
    steps: int = 300,
) -> ToxicityModel:
    """Fit on (text, label) pairs; ``penalty`` weighs the squared score changes of swaps.

    With only one label, or none, every text gets that label's share (0.5 without rows).
    """
    labels = np.array([label for _, label in sample], float)
    positive = labels.sum()
    if positive in (0, len(labels)):
        share = (positive + 0.5) / (len(labels) + 1)
        return ToxicityModel({}, float(np.log(share / (1 - share))))
    documents = [Counter(f for piece in pieces_of(text) for f in features_of(piece)) for text, _ in sample]
    within = [Counter(), Counter()]
    for document, label in zip(documents, labels):
        within[int(label)].update(document.keys())
    identity = {feature for group in groups for term in group for feature in features_of(term)}
    names = []
    for name in within[0].keys() | within[1].keys():
        a, b = within[1][name], within[0][name]
        total, expected = a + b, (a + b) * positive / len(labels)
        chi = (a - expected) ** 2 / (expected * (1 - positive / len(labels)) * max(1e-9, 1 - total / len(labels)))
        if chi >= ASSOCIATION or name in identity:
            names.append(name)
    place = {name: i for i, name in enumerate(sorted(names))}
    matrix = np.zeros((len(sample), len(place)), np.float32)
    for row, document in enumerate(documents):
        for name in document.keys() & place.keys():
            matrix[row, place[name]] = min(document[name], MOST)
    changes = Counter(
        tuple(sorted((place[name], count) for name, count in change.items() if name in place))
        for text, _ in sample
        for change in swaps(text, groups)
    )
    swapped, often = np.zeros((len(changes), len(place)), np.float32), np.array(list(changes.values()), float)
    for row, change in enumerate(changes):
        for column, count in change:
            swapped[row, column] = count
    often = often / max(1.0, often.sum())
    balance = np.where(labels == 1, 0.5 / positive, 0.5 / (len(labels) - positive))
    weights, bias = np.zeros(len(place)), 0.0
    first, second = np.zeros(len(place) + 1), np.zeros(len(place) + 1)
    for step in range(1, steps + 1):  # Adam on the whole sample
        error = balance * (1 / (1 + np.exp(-np.clip(matrix @ weights + bias, -30, 30))) - labels)
        slope = matrix.T @ error + 1e-5 * weights + penalty * (swapped.T @ (often * (swapped @ weights)))
        slope = np.append(slope, error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return ToxicityModel({name: float(weights[i]) for name, i in place.items()}, float(bias))


def score_texts(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: ``doc_id`` and ``score`` (0 to 1).  Null counts as empty."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        apply, "doc_id bigint, score double"
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score the ``documents`` table for toxicity, learning from four fifths of the labels."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(folder, "labels")).select("doc_id", F.col("toxic").alias("label"))
    model = fit(sample_by_labels(docs, labels.where(fold("doc_id", 5) != 0), SAMPLE))
    return score_texts(docs, model).select(
        "doc_id",
        F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
