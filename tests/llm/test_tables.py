"""What the corpus jobs return for whole tables, against plain Python and the tokenizers library."""

import hashlib
import itertools
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from spograph.llm import byte_bpe, exact_dedup, language_id, mixing, near_dedup, token_files, toxicity

UPPER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {row.doc_id: row for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def groups(links, ids):
    """The smallest id that each one reaches over the links."""
    first = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(first[a], first[b])
            changed |= first[a] != first[b]
            first[a] = first[b] = least
    return first


def test_exact_duplicates(spark, folder, docs):
    texts = {i: (row.text or "").translate(UPPER) for i, row in docs.items()}
    members: dict = {}
    for i, text in texts.items():
        members.setdefault(text, []).append(i)
    for i, row in by_id(exact_dedup.exact_duplicates(spark, folder)).items():
        group = members[texts[i]]
        digest = hashlib.sha256(texts[i].encode()).hexdigest()
        assert tuple(row) == (i, max(group), len(group), i == max(group), digest)


def test_near_duplicates(spark, folder, docs):
    sets = {}
    for i, row in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (row.text or "").translate(UPPER))
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    owners: dict = {}
    for i, shingles in sets.items():
        for shingle in shingles:
            owners.setdefault(shingle, []).append(i)
    pairs = {pair for group in owners.values() for pair in itertools.combinations(group, 2)}
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    first = groups(links, sets)
    for i, row in by_id(near_dedup.near_duplicates(spark, folder)).items():
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[i]), first[i], first[i] == i)


def test_round_trip(spark, folder, docs):
    tokenizer = library("byte_bpe_50k.json")
    for i, row in by_id(byte_bpe.round_trip(spark, folder)).items():
        ids = tokenizer.encode(docs[i].text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(data).hexdigest() for data in (np.array(ids, "<u4").tobytes(), decoded.encode())]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [len(ids), *digests]


def test_written_tokens(spark, folder, docs):
    tokenizer, start = library("word_bpe_49k.json"), 0
    found = by_id(token_files.written_tokens(spark, folder))
    for i in sorted(docs):
        ids = tokenizer.encode(docs[i].text or "", add_special_tokens=False).ids + [1]
        assert tuple(found[i])[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_source_mix(spark, folder, docs):
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", row.text or "")) for i, row in docs.items()}
    sources = sorted({row.source for row in docs.values()}, key=lambda s: (s is None, s or ""))
    total = {s: sum(size[i] for i, row in docs.items() if row.source == s) for s in sources}
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(sources)}
    target, open_ones, left = {}, set(sources), 1.5 * sum(size.values())
    while open_ones:
        share = left / sum(weight[s] for s in open_ones)
        full = {s for s in open_ones if share * weight[s] > 2 * total[s]}
        for s in full or open_ones:
            target[s] = 2 * total[s] if full else share * weight[s]
        left -= sum(target[s] for s in full)
        open_ones = open_ones - full if full else set()
    taken = dict.fromkeys(sources, 0)
    for i, row in by_id(mixing.source_mix(spark, folder)).items():
        source = docs[i].source
        assert (row.size, row.source_size) == (size[i], total[source]) and abs(row.target - target[source]) < 1e-6
        assert row.taken <= 2 * row.size
        taken[source] += row.taken
    longest = {s: max(size[i] for i, row in docs.items() if row.source == s) for s in sources}
    assert all(abs(taken[s] - target[s]) <= 2 * longest[s] for s in sources)


def test_held_out_predictions(spark, folder, docs):
    remainder = lambda i, n: zlib.crc32(str(i).encode()) % n
    languages = by_id(language_id.document_languages(spark, folder))
    held = [row for i, row in languages.items() if remainder(i, 4) == 2]
    assert all(row.held_out == (remainder(i, 4) == 2) for i, row in languages.items())
    judged = [row for row in held if docs[row.doc_id].lang and row.lang_pred != "und"]
    assert sum(row.lang_pred == docs[row.doc_id].lang for row in judged) >= 0.9 * len(judged)
    scores = by_id(toxicity.toxic_documents(spark, folder))
    assert set(scores) == set(docs)
    assert all(row.held_out == (remainder(i, 5) == 0) and row.predicted == (row.score >= 0.5) for i, row in scores.items())


def test_pipeline_stages(spark, odd_docs):
    """Each stage's decisions take effect, on rows with nulls, copies and near copies."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    learned = spark.read.parquet(f"{path}/documents.parquet")
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]).select(*learned.columns[:4])
    table = learned.select(*docs.columns).unionByName(docs.withColumn("doc_id", docs["doc_id"] + 1_000_000))
    stages, left = dict(corpus_pipeline.STAGES), table
    kept = {}
    for name in ("language id", "exact dedup", "near dedup", "mixing"):
        left = corpus_pipeline.stored(stages[name](spark, left, path), "stage")
        assert left.columns == table.columns
        kept[name] = [row.doc_id - 1_000_000 for row in left.where("doc_id >= 1000000").collect()]
    assert sorted(kept["language id"]) == [1, 2, 3, 4, 8, 9, 10, 11, 12]
    assert left.where("lang is null").isEmpty()
    assert set(kept["exact dedup"]) == {2, 4, 8, 9, 10, 11, 12}
    assert set(kept["near dedup"]) == {2, 8, 9, 10, 11, 12}
    tokens = stages["tokenizing"](spark, left, path)
    assert tokens.count() == left.count() and tokens.where("n_tokens = 0 or lang is null").isEmpty()
