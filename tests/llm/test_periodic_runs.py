import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from spograph.llm.periodic_runs import collapse_runs, find_runs


def runs_at_every_lag(words):
    """Brute force: (start, end, smallest period) of every run."""
    found, words = {}, np.array(words)
    for lag in range(1, len(words) // 2 + 1):
        same = np.concatenate([[0], words[lag:] == words[:-lag], [0]]).astype(int)
        for start, stop in zip(np.flatnonzero(np.diff(same) == 1), np.flatnonzero(np.diff(same) == -1)):
            if stop - start + lag >= max(12, 2 * lag):
                found.setdefault((int(start), int(stop) + lag), lag)
    return sorted((*place, lag) for place, lag in found.items())


# Loops inside loops: parts of one or two words, each repeated and cut off somewhere.
loops = st.tuples(st.lists(st.integers(0, 1), min_size=1, max_size=5), st.integers(1, 40), st.integers(0, 4))
sequence = st.lists(loops, max_size=8).map(lambda parts: [w for root, times, cut in parts for w in root * times + root[:cut]])


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(sequence, st.integers(1, 3)), min_size=1, max_size=3))
def test_runs_equal_brute_force(drawn):
    sequences = sorted((words * times for words, times in drawn), key=len, reverse=True)
    joined, expected = [], []
    for number, words in enumerate(sequences):
        expected += [(start + len(joined), end + len(joined), lag) for start, end, lag in runs_at_every_lag(words)]
        joined += [*words, -1 - number]
    found = find_runs(np.array(joined, np.int64), np.array([len(words) for words in sequences]))
    assert [tuple(run) for run in found.tolist()] == expected


def test_collapsed_texts(spark):
    loop = "a b c d "  # made-up texts
    rows = [
        (1, "Start " + loop * 5 + "end", "x"),
        (2, loop * 2, "x"),
        (3, None, "x"),
        (4, " \t\n", None),
        (5, "A a " * 10, "x"),
        (5, "A a " * 10, "x"),
        (None, "é " * 12, "x"),
        (7, " ".join(map(str, range(40))) + " " + " ".join(map(str, range(40))), "x"),
    ]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"))
    got = sorted(((r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in found.collect()), key=str)
    numbers = " ".join(map(str, range(40)))
    assert got == sorted(
        [
            (1, 22, [(1, 20, 4)], "Start a b c d end"),
            (2, 8, [], "a b c d a b c d"),
            (3, 0, [], ""),
            (4, 0, [], ""),
            (5, 20, [(0, 20, 2)], "A a"),
            (5, 20, [(0, 20, 2)], "A a"),
            (None, 12, [(0, 12, 1)], "é"),
            (7, 80, [(0, 80, 40)], numbers),
        ],
        key=str,
    )


def test_long_and_empty_tables(spark, odd_docs, no_docs):
    assert collapse_runs(no_docs).count() == 0
    long = {r.doc_id: r for r in collapse_runs(odd_docs).collect()}[11]
    assert (long.n_words, long.collapsed) == (30000, "word")
