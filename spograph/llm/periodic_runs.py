"""Runs of words that repeat with a period, and texts without the repetitions.

A run is a stretch of words with smallest period ``q`` that holds at least two
periods and twelve words, and that no neighbouring word extends.  Looping
generators, templates and copied lists leave such stretches in a corpus.

Short periods are found by comparing a text with itself at each lag.  Longer
ones are found at scales that double.  At each scale, the grams whose hash is
the least in some window are the minimizers.  Inside a run they recur at the
distance of its period, so two equal minimizers at such a distance are a seed,
which grows to both sides while the words agree.

Grams that are periodic themselves would give a seed for every pair of their
many occurrences.  Those lie in runs that smaller scales have found, so only
the first and last gram of such a run count.  What these miss are runs around
the place where two runs of equal period meet; their periods follow from the
ends of the two.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spograph.llm.shingles import mix, text_blocks

#: Words in the shortest run.
LEAST_WORDS = 12
#: The least period found by minimizers; their grams have half as many words.
LEAST_SEEDED = 2 * LEAST_WORDS
_BASE = np.uint64(0x9E3779B97F4A7C15)

RUNS_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>"


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive unsigned values."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    behind = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    return np.minimum(ahead[:count], behind[width - 1 : width - 1 + count])


def minimizers(grams: np.ndarray, width: int) -> np.ndarray:
    """Places whose value is the least in some window of ``width`` places."""
    if len(grams) < width:
        return np.zeros(0, np.int64)
    least = np.pad(sliding_min(grams, width), width - 1)
    return np.flatnonzero(~sliding_min(~least, width) == grams)


def _joined(grams: np.ndarray, step: int) -> np.ndarray:
    """Hashes of grams followed by the gram ``step`` places on."""
    return mix(grams[:-step] * _BASE + grams[step:])


def _stretches(same: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the stretches of at least ``least`` true values."""
    edges = np.flatnonzero(np.diff(same, prepend=False, append=False))
    begins, ends = edges[::2], edges[1::2]
    long = ends - begins >= least
    return begins[long], ends[long]


def _grown(words: np.ndarray, place: int, lag: int) -> tuple[int, int]:
    """The stretch around ``place`` whose words equal those ``lag`` places on."""
    end, step = place, 16
    while end + lag < len(words):
        ahead = words[end + lag : end + lag + step]
        differ = np.flatnonzero(words[end : end + len(ahead)] != ahead)
        if len(differ):
            end += int(differ[0])
            break
        end, step = end + len(ahead), 2 * step
    begin, step = place, 16
    while begin:
        low = max(0, begin - step)
        differ = np.flatnonzero(words[low:begin] != words[low + lag : begin + lag])
        if len(differ):
            begin = low + int(differ[-1]) + 1
            break
        begin, step = low, 2 * step
    return begin, end


def _seeds(grams: np.ndarray, places: np.ndarray, least: int) -> np.ndarray:
    """Pairs (lag, place) of equal grams at a distance from ``least`` to below twice that."""
    names = grams[places]
    order = np.lexsort((places, names))
    places, names, found = places[order], names[order], [np.zeros((0, 2), np.int64)]
    first, step = np.arange(len(places)), 1
    while len(first := first[first + step < len(places)]):
        lags = places[first + step] - places[first]
        near = (names[first + step] == names[first]) & (lags < 2 * least)
        first, lags = first[near], lags[near]
        far = lags >= least
        found.append(np.stack([lags[far], places[first[far]]], axis=1))
        step += 1
    return np.unique(np.concatenate(found), axis=0)


def _around_meetings(words: np.ndarray, runs: np.ndarray, least: int) -> Iterator[np.ndarray]:
    """Runs with periods from ``least`` to below twice that, around the place where two runs of equal period meet."""
    runs = runs[runs[:, 1] - runs[:, 0] >= least]
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    meet = (runs[1:, 2] == runs[:-1, 2]) & (runs[1:, 0] <= runs[:-1, 1])
    for one, two in zip(runs[:-1][meet].tolist(), runs[1:][meet].tolist()):
        (begin, end, period), (later, last, _) = one, two
        root, tail = words[later : later + period], words[end - 2 * period : end]
        for turn in np.flatnonzero(tail[:period] == root[0]).tolist():
            if np.array_equal(tail[turn : turn + period], root):
                lag = (later - end - turn) % period
                lags = np.arange(least + (lag - least) % period, 2 * least, period)
                first, stop = np.maximum(begin, later - lags), np.minimum(end, last - lags)
                # Where both begin or end alike, the words beyond may agree too; those have seeds.
                good = (stop - first >= lags) & (later - lags != begin) & (last - lags != end)
                yield np.stack([first, stop + lags, lags], axis=1)[good]
                break


def _smallest_periods(runs: list[np.ndarray]) -> np.ndarray:
    """Each stretch once, with its smallest period."""
    every = np.concatenate([np.zeros((0, 3), np.int64), *runs])
    every = every[np.lexsort((every[:, 2], every[:, 1], every[:, 0]))]
    new = np.ones(len(every), bool)
    new[1:] = (every[1:, :2] != every[:-1, :2]).any(axis=1)
    return every[new]


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All runs (start, end, period) of sequences that lie one after another.

    The longest sequence comes first, and a word found nowhere else follows
    each, so no run crosses from one into the next.  ``lengths`` leaves these
    words out.
    """
    ends = np.cumsum(lengths + 1)

    def long_ones(least: int) -> np.ndarray:
        count = int(np.count_nonzero(lengths >= least))
        return words[: ends[count - 1] if count else 0]

    found = []
    for lag in range(1, LEAST_SEEDED):
        part = long_ones(max(LEAST_WORDS, 2 * lag))
        begins, stops = _stretches(part[lag:] == part[:-lag], max(LEAST_WORDS - lag, lag))
        found.append(np.stack([begins, stops + lag, np.full(len(begins), lag)], axis=1))
    runs, least, grams = _smallest_periods(found), LEAST_SEEDED, None
    while len(part := long_ones(2 * least)):
        size = least // 2
        if grams is None:
            fours = _joined(_joined(mix(part.astype(np.uint64)), 1), 2)
            grams = mix(_joined(fours, 4)[:-4] * _BASE + fours[8:])
        else:
            grams = _joined(grams[: len(part) - size // 2 + 1], size // 2)
        places = minimizers(grams, size + 1)
        inner = runs[(runs[:, 2] <= size // 2) & (runs[:, 1] - runs[:, 0] >= size) & (runs[:, 1] <= len(part))]
        if len(inner):
            covered = np.zeros(len(grams) + 1, np.int64)
            np.add.at(covered, inner[:, 0], 1)
            np.add.at(covered, inner[:, 1] - size + 1, -1)
            places = places[np.cumsum(covered)[places] == 0]
            places = np.unique(np.concatenate([places, inner[:, 0], inner[:, 1] - size]))
        new, seen = [], (0, 0)
        for lag, place in _seeds(grams, places, least).tolist():
            if seen[0] != lag or place >= seen[1]:
                begin, end = _grown(part, place, lag)
                seen = lag, end
                if end - begin >= lag:
                    new.append((begin, end + lag, lag))
        runs = _smallest_periods([runs, np.array(new, np.int64).reshape(-1, 3), *_around_meetings(part, inner, least)])
        least *= 2
    return runs


def _texts_runs(texts: pa.Array) -> Iterator[tuple[pa.Array, pa.Array, pa.Array]]:
    """Word counts, runs and collapsed texts of blocks of whole texts, in row order."""
    for _, data, offsets in text_blocks(texts):
        data, bounds = data.tobytes(), offsets.tolist()
        texts_words = [data[a:b].split() for a, b in zip(bounds, bounds[1:])]
        lengths = np.array([len(words) for words in texts_words])
        order = np.argsort(-lengths, kind="stable")
        names: dict[bytes, int] = {}
        ids = np.zeros(int(lengths.sum()) + len(order), np.int64)
        starts = np.concatenate([[0], np.cumsum(lengths[order] + 1)])
        for start, row in zip(starts.tolist(), order.tolist()):
            words = texts_words[row]
            ids[start : start + len(words)] = [names.setdefault(word, len(names)) for word in words]
        ids[starts[1:] - 1] = -1 - np.arange(len(order))
        runs = find_runs(ids, lengths[order])

        dropped = np.zeros(len(ids) + 1, np.int64)
        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
        np.add.at(dropped, runs[:, 1], -1)
        kept = np.cumsum(dropped) == 0
        place = np.searchsorted(starts, runs[:, 0], side="right") - 1
        for which in np.unique(place).tolist():
            row, start = int(order[which]), int(starts[which])
            texts_words[row] = list(compress(texts_words[row], kept[start : start + int(lengths[row])].tolist()))

        rows = order[place]
        by_row = np.lexsort((runs[:, 2], runs[:, 0], rows))
        first = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(order)))])
        columns = [runs[:, 0] - starts[place], runs[:, 1] - runs[:, 0], runs[:, 2]]
        structs = pa.StructArray.from_arrays([pa.array(c[by_row], pa.int64()) for c in columns], ["start", "length", "period"])
        yield (
            pa.array(lengths, pa.int64()),
            pa.ListArray.from_arrays(pa.array(first, pa.int32()), structs),
            pa.array([b" ".join(words) for words in texts_words], pa.binary()),
        )


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find every run of each whole text and drop its repetitions.

    Returns one row per input row: ``doc_id``, ``n_words``, ``runs`` (start,
    length and period in words, by start and then period) and ``collapsed``,
    the text with one blank between words and without the words that follow
    the first period of a run.  Words are split at ASCII white space and
    compared with regard to case.

    Null, empty and blank texts have no words, no runs and an empty
    ``collapsed``.  Repeated rows each have their own row, a null id stays
    null, and an empty table gives an empty one.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").cast("binary").alias("text"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for columns in _texts_runs(batch.column("text")):
                ids = batch.column("doc_id").slice(first, len(columns[0]))
                first += len(ids)
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "n_words", "runs", "collapsed"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(apply, f"doc_id {id_type}, n_words bigint, {RUNS_SCHEMA}, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))
