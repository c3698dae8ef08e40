"""Language identification by a linear-chain conditional random field.

Every word is labelled with a language.  A word's own evidence comes from its
character n-grams, those at its ends being its affixes, and from a lexicon of
whole words; learned transitions tie it to its neighbours, so text that
switches languages is labelled run by run.  Forward-backward gives each word's
probabilities.  Neighbours with the same likeliest language form a run, and a
document's language is the one that its runs hold most of.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spograph.llm.labelled import fold, labelled_sample
from spograph.llm.shingles import mix, text_blocks
from spograph.session import table_path

#: Labelled documents of each language that the fit uses, about.
SAMPLE = 150
#: Words in a chain; a text is labelled in chains of this length, none left out.
CHAIN = 48
#: Hashed features: n-grams of one to four characters and whole words.
BUCKETS, LONGEST = 1 << 17, 4
REMEMBERED = 300_000
UNDETERMINED = "und"
NO_LETTERS = regex.compile(r"[^\p{L}]+")
PIECES = re.compile(r"\S+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_features(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of all words, and the word each belongs to."""
    marked = ["\2" + word + "\3" for word in words]
    letters = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.array([len(word) for word in marked])
    owner = np.repeat(np.arange(len(words)), lengths)
    hashes, buckets, owners = np.zeros(len(letters), np.uint64), [], []
    for length in range(LONGEST):
        inside = owner[: len(owner) - length] == owner[length:]
        hashes = hashes[: len(inside)] * _FACTOR + letters[length:] + np.uint64(1)
        buckets.append(mix(hashes[inside]))
        owners.append(owner[: len(inside)][inside])
    within = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    whole = mix(letters * np.uint64(31) + mix(within.astype(np.uint64)))
    buckets.append(mix(np.add.reduceat(whole, np.cumsum(lengths) - lengths)))
    owners.append(np.arange(len(words)))
    return (np.concatenate(buckets) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owners)


def evidence(words: Sequence[str], weights: np.ndarray) -> np.ndarray:
    """Each word's score for each label: the mean weight of its features."""
    if not words:
        return np.zeros((0, weights.shape[1]))
    buckets, owners = word_features(words)
    count = np.bincount(owners, minlength=len(words))
    return np.stack([np.bincount(owners, column[buckets], len(words)) / count for column in weights.T], axis=1)


def chain_marginals(scores: np.ndarray, used: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward on many chains at once.

    ``scores`` is chains x words x labels, ``used`` tells real words from
    filling at the end, ``moves`` holds transition scores.  Returns the words'
    label probabilities and the expected number of moves between labels.
    """
    chains, length, labels = scores.shape
    strength = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(moves)
    forward = np.empty_like(strength)
    forward[:, 0] = strength[:, 0] / strength[:, 0].sum(axis=1, keepdims=True)
    for word in range(1, length):
        reached = (forward[:, word - 1] @ step) * strength[:, word]
        reached /= reached.sum(axis=1, keepdims=True)
        forward[:, word] = np.where(used[:, word, None], reached, forward[:, word - 1])
    backward = np.ones((chains, labels))
    marginals, expected = np.empty_like(strength), np.zeros((labels, labels))
    for word in range(length - 1, -1, -1):
        joint = forward[:, word] * backward
        marginals[:, word] = joint / joint.sum(axis=1, keepdims=True)
        if word:
            onward = strength[:, word] * backward
            pairs = forward[:, word - 1]
            total = ((pairs @ step) * onward).sum(axis=1)
            share = np.where(used[:, word], 1 / total, 0)
            expected += (pairs * share[:, None]).T @ onward * step
            earlier = onward @ step.T
            earlier /= earlier.sum(axis=1, keepdims=True)
            backward = np.where(used[:, word, None], earlier, backward)
    return marginals, expected


def chained(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words in chains (words of document i are ``rows[i]`` to ``rows[i + 1]``), -1 for filling."""
    counts = np.diff(rows)
    chains = -(-counts // CHAIN)
    document = np.repeat(np.arange(len(counts)), chains)
    number = np.arange(len(document)) - np.repeat(np.cumsum(chains) - chains, chains)
    places = (rows[document] + number * CHAIN)[:, None] + np.arange(CHAIN)
    return np.where(places < rows[document + 1][:, None], places, -1), document


class Runs(NamedTuple):
    """Runs of words in one language, in order, as arrays with one entry per run."""

    text: np.ndarray
    label: np.ndarray
    words: np.ndarray
    #: Mean probability of the label over the words.
    probability: np.ndarray
    #: Numbers of the first and last piece between white space in the text.
    first: np.ndarray
    last: np.ndarray


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray
    moves: np.ndarray
    known: dict[str, int] = field(default_factory=dict, repr=False)
    table: np.ndarray | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        self.table = np.zeros((0, len(self.labels)), np.float32)

    def runs(self, texts: Sequence[str]) -> Runs:
        """The language runs of all texts; pieces without letters belong to none."""
        documents = [text.lower().split() for text in texts]
        new = list(set(chain.from_iterable(documents)).difference(self.known))
        room, before = len(self.known) < REMEMBERED, len(self.table)
        words = [NO_LETTERS.sub("", piece) for piece in new]
        scores = evidence(words, self.weights).astype(np.float32)
        scores[[not word for word in words]] = np.nan  # pieces without letters aren't labelled
        self.known.update(zip(new, range(before, before + len(new))))
        table = np.concatenate([self.table, scores])
        ids = np.fromiter(map(self.known.__getitem__, chain.from_iterable(documents)), np.int64)
        rows = np.concatenate([[0], np.cumsum([len(document) for document in documents])])
        if room:
            self.table = table
        else:
            for piece in new:
                del self.known[piece]
        pieces = np.flatnonzero(~np.isnan(table[ids, 0]))
        if not len(pieces):
            return Runs(*[np.zeros(0, int)] * 6)
        places, _ = chained(np.searchsorted(pieces, rows))
        used = places >= 0
        marginals = chain_marginals(table[ids[pieces][places]], used, self.moves)[0][used]
        label, text = marginals.argmax(axis=1), np.searchsorted(rows, pieces, "right") - 1
        begin = np.flatnonzero(np.diff(label, prepend=-1) | np.diff(text, prepend=-1))
        words = np.diff(begin, append=len(pieces))
        probability = np.add.reduceat(marginals.max(axis=1), begin) / words
        text, last = text[begin], pieces[begin + words - 1]
        return Runs(text, label[begin], words, probability.clip(0, 1), pieces[begin] - rows[text], last - rows[text])

    def predict(self, texts: Sequence[str]) -> tuple[list[str], list[float]]:
        """The language that the runs of each text hold most of, and its share of the words, both by probability."""
        runs, totals = self.runs(texts), np.zeros((len(texts), len(self.labels)))
        np.add.at(totals, (runs.text, runs.label), runs.words * runs.probability)
        words = np.bincount(runs.text, runs.words, len(texts))
        languages = [self.labels[b] if n else UNDETERMINED for b, n in zip(totals.argmax(axis=1), words)]
        return languages, (totals.max(axis=1) / np.maximum(words, 1)).clip(0, 1).tolist()


def fit(sample: Sequence[tuple[str, str]], steps: int = 40) -> LanguageModel:
    """Fit on (text, language) pairs.

    Chains are made of runs of words from different documents, so the
    transitions see text that switches languages.  Without usable rows every
    text stays undetermined.
    """
    split = [([w for p in text.lower().split() if (w := NO_LETTERS.sub("", p))], label) for text, label in sample]
    labels = sorted({label for words, label in split if words})
    if not labels:
        return LanguageModel([UNDETERMINED], np.zeros((BUCKETS, 1)), np.zeros((1, 1)))
    draw = np.random.default_rng(0)
    runs = []
    for words, label in split:
        begin = 0
        while begin < len(words):
            end = begin + int(draw.integers(8, 2 * CHAIN))
            runs.append((words[begin:end], labels.index(label)))
            begin = end
    runs = [runs[i] for i in draw.permutation(len(runs))]
    place: dict[str, int] = {}
    ids = np.array([place.setdefault(word, len(place)) for words, _ in runs for word in words])
    truth = np.repeat([label for _, label in runs], [len(words) for words, _ in runs])
    places, _ = chained(np.array([0, len(ids)]))
    used = places >= 0
    buckets, owners = word_features(list(place))
    share = 1 / np.bincount(owners)[owners]
    right = np.eye(len(labels))[truth]
    follow = used[:, 1:]
    seen = np.zeros((len(labels), len(labels)))
    np.add.at(seen, (truth[places[:, :-1]][follow], truth[places[:, 1:]][follow]), 1)
    weights, moves = np.zeros((BUCKETS, len(labels))), np.zeros((len(labels), len(labels)))
    past, past_moves = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    for _ in range(steps):  # AdaGrad on the whole sample
        scores = np.stack([np.bincount(owners, c[buckets] * share, len(place)) for c in weights.T], axis=1)
        marginals, expected = chain_marginals(scores[ids[places]], used, moves)
        error = right[places] - marginals
        slope = np.zeros_like(weights)
        for label in range(len(labels)):
            by_word = np.bincount(ids[places][used], error[:, :, label][used], len(place))
            slope[:, label] = np.bincount(buckets, by_word[owners] * share, BUCKETS)
        past, past_moves = past + slope**2, past_moves + (seen - expected) ** 2
        weights += 2.0 * slope / np.sqrt(past)
        moves += 0.5 * (seen - expected) / np.sqrt(past_moves)
    return LanguageModel(labels, weights.astype(np.float32), moves)


def label_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict every whole text's language: ``doc_id``, ``lang_pred``, ``score`` (0 to 1).

    Null texts and texts without letters are ``und`` with score 0.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, offsets in text_blocks(batch.column("text")):
                part = batch.slice(first, len(offsets) - 1)
                languages, scores = model.predict(part.column("text").fill_null("").to_pylist())
                columns = [part.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        apply, "doc_id bigint, lang_pred string, score double"
    )


def keep_languages(
    docs: DataFrame, model: LanguageModel, languages: Sequence[str] | None = None, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The rows of ``docs`` whose text is in one of ``languages``, with the predicted language as ``lang``.

    By default every language that the model knows is kept, so only null texts
    and texts without letters go.  Other columns, repeated rows and null ids
    stay as they are; the rows aren't shuffled.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, offsets in text_blocks(batch.column(text_col)):
                part = batch.slice(first, len(offsets) - 1)
                found, _ = model.predict(part.column(text_col).fill_null("").to_pylist())
                place = part.schema.get_field_index(lang_col)
                part = part.set_column(place, pa.field(lang_col, pa.string()), pa.array(found, pa.string()))
                wanted = [language != UNDETERMINED and (languages is None or language in languages) for language in found]
                yield part.filter(pa.array(wanted, pa.bool_()))

    return docs.mapInArrow(apply, docs.schema)


def language_runs(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of words in one language of every whole text: ``doc_id`` and ``runs``, one row per input row.

    A run has ``start`` and ``end`` (characters of the text, the end not
    included), ``language`` and ``probability``, the mean over its words.  Null
    texts and texts without letters have no runs.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, offsets in text_blocks(batch.column("text")):
                part = batch.slice(first, len(offsets) - 1)
                texts = part.column("text").fill_null("").to_pylist()
                spans = [[piece.span() for piece in PIECES.finditer(text)] for text in texts]
                found: list[list[dict]] = [[] for _ in texts]
                for text, label, _, probability, begin, last in zip(*map(np.ndarray.tolist, model.runs(texts))):
                    start, end = spans[text][begin][0], spans[text][last][1]
                    found[text].append({"start": start, "end": end, "language": model.labels[label], "probability": probability})
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, kind)], ["doc_id", "runs"])

    kind = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "language": pa.string(), "probability": pa.float64()}))
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        apply, "doc_id bigint, runs array<struct<start: int, end: int, language: string, probability: double>>"
    )


def fit_documents(docs: DataFrame) -> LanguageModel:
    """Learn from the ``lang`` of documents outside the held-out fold."""
    known = docs.where(fold("doc_id", 4) != 2).select("doc_id", "text", F.col("lang").alias("label"))
    return fit(labelled_sample(known, SAMPLE))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of the ``documents`` table, learning from three quarters of the labels."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return label_languages(docs, fit_documents(docs)).select(
        "doc_id", F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )
