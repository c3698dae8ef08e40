"""Exact and near-duplicate groups against brute force."""

import re
import string
from itertools import combinations

import numpy as np

from spograph.llm.exact_dedup import content_groups, drop_copies
from spograph.llm.near_dedup import drop_near_copies, near_groups
from spograph.llm.superminhash import signatures
from spograph.llm.vector_dedup import similar_vectors

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def groups_of(nodes, links):
    smallest = {node: node for node in nodes}
    for _ in nodes:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return smallest


def test_exact_groups(odd_docs, no_docs):
    rows = odd_docs.collect()
    text = lambda row: (row.text or "").translate(LOWER)
    same = lambda row: [other for other in rows if text(other) == text(row)]
    want = sorted(
        (str(row.doc_id), max((o.doc_id for o in same(row) if o.doc_id is not None), default=None), len(same(row)))
        for row in rows
    )
    got = content_groups(odd_docs).collect()
    assert sorted((str(row.doc_id), row.keep_id, row.group_size) for row in got) == want
    left = drop_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(str(row.doc_id) for row in left.collect()) == sorted(map(str, [2, 4, 6, 7, 8, 9, 10, 11, 12, None]))
    assert content_groups(no_docs).count() == drop_copies(no_docs).count() == 0


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_near_groups(spark, odd_docs, no_docs):
    # Made-up near copies: a common text with a few words replaced, more than one block of them.
    draw = np.random.default_rng(5)
    base = [f"w{i}" for i in range(120)]
    texts = {}
    for number in range(100, 400):
        words = list(base)
        for place in draw.choice(120, int(draw.integers(0, 9)), replace=False):
            words[place] = f"n{number}x{place}"
        texts[number] = " ".join(words)
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    sets = {}
    for row in docs.collect():
        if row.doc_id is not None:
            sets[row.doc_id] = shingles(row.text, 4)
    near = lambda a, b: a and b and 100 * len(a & b) >= 80 * len(a | b)
    want = groups_of(sets, [(a, b) for a, b in combinations(sets, 2) if near(sets[a], sets[b])])
    got = near_groups(docs, width=4).collect()
    assert len(got) == docs.count()
    assert {row.doc_id: row.component_id for row in got if row.doc_id is not None} == want
    assert all(row.n_shingles == len(sets[row.doc_id]) for row in got if row.doc_id is not None)
    assert drop_near_copies(no_docs).columns == no_docs.columns
    assert drop_near_copies(no_docs).count() == 0


def test_signatures_estimate_similarity():
    draw = np.random.default_rng(1)
    shared = draw.integers(0, 2**63, 800, dtype=np.uint64)
    sets = [np.concatenate([shared, draw.integers(0, 2**63, 100, dtype=np.uint64)]) for _ in range(200)]
    made = signatures(np.concatenate(sets), np.arange(201) * 900, 63)
    assert abs((made[::2] == made[1::2]).mean() - 0.8) < 0.02


def test_similar_vectors(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + draw.normal(size=16) * 0.18).tolist(), i % 2) for i in range(500)]
    rows += [(600, rows[0][1], 0), (601, [2 * x for x in rows[0][1]], 0), (602, rows[0][1], None), (603, None, 0)]
    rows += [(604, [0.0] * 16, 0), (605, [float("nan")] * 16, 0), (606, [None] * 16, 0), (607, [1.0], 0), (608, [], 0)]
    usable = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i < 602}
    links = [
        (a, b) for a, b in combinations(usable, 2) if usable[a][1] == usable[b][1] and usable[a][0] @ usable[b][0] >= 0.93
    ]
    got = {row.vec_id: row for row in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(got) == len(rows)
    count = {i: sum(i in link for link in links) for i in got}
    assert all(got[i].n_links <= count[i] for i in got)
    assert sum(row.n_links for row in got.values()) >= 0.99 * sum(count.values()) > 0
    want = groups_of(got, links)
    assert np.mean([got[i].component_id == want[i] for i in got]) >= 0.99


def test_vectors_of_mixed_lengths(spark):
    # Made-up vectors close to one axis; all four lengths are padded to eight.
    draw = np.random.default_rng(0)
    rows = [(10 * size + i, [1.0, *(draw.normal(size=size - 1) / 100).tolist()], 0) for size in (5, 6, 7, 8) for i in range(10)]
    got = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(row.vec_id, row.n_links, row.component_id) for row in got} == {(row[0], 9, row[0] // 10 * 10) for row in rows}
