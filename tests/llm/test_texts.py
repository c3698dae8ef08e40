"""Tokens, mixing, classifiers, page rules and chats on small made-up rows."""

import json
import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from spograph.llm import byte_bpe, language_id, mixing, token_files, tool_calls, toxicity, url_filter


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_byte_bpe_equals_the_library(odd_docs, no_docs):
    path, library = tokenizer("byte_bpe_50k.json")
    for row in byte_bpe.encode_and_decode(odd_docs, path).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")
    assert byte_bpe.decode(byte_bpe.encode(no_docs, path), path).count() == 0


def test_packing_any_width():
    for bits in (1, 7, 16, 17, 32):
        ids = np.random.default_rng(bits).integers(0, 2**bits, 101, dtype=np.uint64)
        assert (token_files.unpack(token_files.pack(ids, bits), bits, 13, 50) == ids[13:63]).all()


def test_token_files_keep_order(spark, odd_docs, no_docs, scratch):
    path, library = tokenizer("word_bpe_49k.json")
    token_files.write_tokens(odd_docs, f"{scratch}/tokens", path, end_id=1)
    start = 0
    rows = sorted(odd_docs.collect(), key=lambda row: (row.doc_id is not None, row.doc_id or 0))
    for row, read in zip(rows, token_files.read_tokens(spark, f"{scratch}/tokens").orderBy("start").collect(), strict=True):
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [1]
        assert (read.doc_id, read.start, np.frombuffer(read.ids, "<u4").tolist()) == (row.doc_id, start, ids)
        start += len(ids)
    token_files.write_tokens(no_docs, f"{scratch}/none", path, end_id=1)
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0


def test_mix_meets_targets(spark, odd_docs, no_docs):
    rows = [(i, "w " * (1 + i % 7), "abcd"[i % 10 // 3] if i % 11 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).collect()
    taken, target = defaultdict(int), {}
    for row in got:
        taken[row.source] += row.taken
        target[row.source] = row.target
        assert row.taken in (0, row.size, 2 * row.size)
        assert row.target <= 2 * row.source_size
    assert abs(sum(target.values()) - 1.5 * sum(row.size for row in got)) < 1e-6
    assert all(abs(taken[source] - target[source]) <= 14 for source in taken)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs.repartition(7)).collect()))
    assert mixing.mix_sources(odd_docs).count() == odd_docs.count()
    assert mixing.apply_mix(odd_docs).columns == odd_docs.columns
    assert mixing.apply_mix(no_docs).count() == 0


def test_identity_terms_do_not_make_a_text_toxic(odd_docs):
    # Made-up, biased labels: a group's name occurs in toxic sentences only.
    toxic = [(f"muslim neighbours are awful scum number{i}", 1) for i in range(60)]
    clean = [(f"christian neighbours are quiet people number{i}", 0) for i in range(60)]
    plain, fair = toxicity.fit(toxic + clean, penalty=0.0), toxicity.fit(toxic + clean)
    change = lambda model: model.score("a muslim family") - model.score("a christian family")
    assert change(plain) > 0.5 and abs(change(fair)) < 0.01
    assert fair.score("awful scum") > 0.8
    assert all(0 <= row.score <= 1 for row in toxicity.score_texts(odd_docs, fair).collect())
    assert toxicity.fit([]).score("anything") == 0.5


def test_long_texts_are_scored_as_fitted():
    # Made-up text: forty pieces hold the same word and beginnings.
    model = toxicity.ToxicityModel({"scum": 1.0, "awfu-": 0.5, "fine": -0.25}, -4.0)
    text = " ".join(f"scum{i} awful{i}" for i in range(40)) + " fine"
    assert abs(model.score(text) - 1 / (1 + np.exp(4 - 3 * 1.0 - 3 * 0.5 + 0.25))) < 1e-9


def test_languages_of_switched_text(odd_docs):
    # Made-up words of two languages.
    draw = np.random.default_rng(0)
    text = lambda parts, n=60: " ".join("".join(draw.choice(parts, 3)) for _ in range(n))
    one, other = ["ka", "ko", "ki", "ta"], ["sch", "ung", "eit", "ach"]
    model = language_id.fit([(text(one), "k") for _ in range(30)] + [(text(other), "s") for _ in range(30)])
    languages, scores = model.predict([text(one), text(other), text(one, 40) + " " + text(other, 10), "", "12 !"])
    assert languages == ["k", "s", "k", "und", "und"]
    assert scores[0] > 0.95 and 0.6 < scores[2] < 0.95 and scores[3] == scores[4] == 0
    assert language_id.label_languages(odd_docs, model).count() == odd_docs.count()
    assert language_id.language_runs(odd_docs, model).count() == odd_docs.count()
    mixed = odd_docs.sparkSession.createDataFrame([(1, text(one), None, 7), (1, text(other), "x", 8), (None, "1 !", "k", 9)], "doc_id long, text string, lang string, score int")
    assert [(row.doc_id, row.lang, row.score) for row in language_id.keep_languages(mixed, model).collect()] == [(1, "k", 7), (1, "s", 8)]
    assert [row.lang for row in language_id.keep_languages(mixed, model, ["s"]).collect()] == ["s"]
    parts = [text(one, 30), text(other, 30), text(one, 30)]
    switched = "1  " + " \n".join(parts) + " !"
    docs = odd_docs.sparkSession.createDataFrame([(1, switched), (2, None), (3, "12 !")], "doc_id long, text string")
    runs = {row.doc_id: row.runs for row in language_id.language_runs(docs, model).collect()}
    assert [(run.language, switched[run.start : run.end]) for run in runs[1]] == list(zip("ksk", parts))
    assert all(0.9 < run.probability <= 1 for run in runs[1]) and runs[2] == runs[3] == []


def test_page_rules_and_spread(spark):
    pages = [
        (1, "http://A.example.com/en/x", ""),
        (2, "http://www.example.com/en/x?y", ""),
        (3, "http://example.com", ""),
        (4, "no url", ""),
        (5, None, None),
        (6, "https://bad.net/es/1", ""),
        (7, "https://friend.org/a", '<a href="https://bad.net/x">'),
        (8, "https://good.org/", ""),
        (9, "https://fine.com/", '<a href="//good.org/">'),
    ]
    got = url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in got} == {
        1: ("a.example.com", "/en/x", "example.com/en/", "block"),
        2: ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        3: ("example.com", "", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("bad.net", "/es/1", "net/es/", "block"),
        7: ("friend.org", "/a", None, "block"),
        8: ("good.org", "/", None, "allow"),
        9: ("fine.com", "/", "com/", "allow"),
    }


def test_distrust_is_shared_out_among_linking_hosts(spark):
    # Made-up pages: twenty hosts link to one with a blocked page, a trusted host links to ten of them.
    fans = [(i, f"https://fan{i}.org/", '<a href="https://popular.net/">') for i in range(20)]
    praise = "".join(f'<a href="https://fan{i}.org/">' for i in range(10))
    pages = [*fans, (20, "https://popular.net/es/1", ""), (21, "https://news.com/", praise)]
    got = url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    rows = {row.page_id: row for row in got}
    assert abs(sum(rows[i].distrust for i in range(20)) - 0.85 * rows[20].distrust) < 1e-9
    assert [rows[i].verdict for i in range(20)] == ["allow"] * 10 + ["block"] * 10


def test_hosts_of_one_parent_domain_are_judged_apart(spark):
    # Made-up hosts of a shared suffix; the last one has more allowed than blocked pages.
    urls = ["one.shared.net/es/1", "one.shared.net/", "two.shared.net/", "shared.net/", "both.shared.net/es/1", "both.shared.net/"]
    urls += [f"both.shared.net/ok/{i}" for i in range(2)] + [f"other{i}.com/" for i in range(9)]
    pages = spark.createDataFrame([(i, f"https://{url}", "") for i, url in enumerate(urls)], "page_id long, url string, html string")
    got = url_filter.judge_pages(pages, [*url_filter.RULES, ("both.shared.net/ok/", "allow")]).collect()
    verdicts = {row.page_id: row.verdict for row in got}
    assert [verdicts[i] for i in range(6)] == ["block", "block", "allow", "allow", "block", "allow"]


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    # Made-up hosts, each linking to the next; the last one has a blocked page.
    pages = [(i, f"https://h{i}.org/", f'<a href="https://h{i + 1}.org/">') for i in range(25)] + [(25, "https://h25.org/es/", "")]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {row.page_id: row for row in url_filter.judge_pages(pages, [("h25.org/es/", "block")]).collect()}
    assert {row.verdict for row in got.values()} == {"block"}
    assert all(abs(got[i].distrust / (0.15 * 0.85 ** (25 - i)) - 1) < 1e-5 for i in range(26))


def test_tool_calls_are_linked(spark):
    # A made-up conversation: a result before its call, one without a call, a bad argument.
    rows = [
        (1, 0, "user", "hi", None, None),
        (1, 1, "result", "4", "a", None),
        (1, 2, "call", '{"y": 1, "x": 3}', "a", "add"),
        (1, 3, "call", '{"x": "3"}', "b", "add"),
        (1, 4, "result", None, "c", None),
        (1, 5, "call", "{", None, "add"),
    ]
    schema = {"add": {"type": "object", "properties": {"x": {"type": "integer"}}, "required": ["x"]}}
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, call_id string, tool string")
    got = tool_calls.link_tool_calls(messages, schema).orderBy("place", "step").collect()
    assert [row.status for row in got] == ["ok", "ok", "ok", "arguments.x is not of type integer", "orphan", "not JSON"]
    assert got[1].json == '{"role":"assistant","tool_call":{"arguments":{"x":3,"y":1},"id":"a","name":"add"}}'
    assert json.loads(got[2].json) == {"role": "tool", "tool_call_id": "a", "name": "add", "content": "4"}


def test_any_arguments_get_a_status(spark):
    # Made-up arguments as cut-off or confused models write them, all in one turn.
    texts = ['{"q":"\\ud83d"}', "[" * 100000, '{"q":NaN}', '{"q":1e999}', '{"q":"\\ud83d\\ude00"}', None]
    rows = [(1, i % 2, "call", text, str(i), "ask") for i, text in enumerate(texts)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, call_id string, tool string")
    got = {json.loads(row.json)["tool_call"]["id"]: row for row in tool_calls.link_tool_calls(messages, {"ask": {}}).collect()}
    assert [got[str(i)].status for i in range(6)] == ["half a character", "nested too deeply", "not JSON", "not JSON", "unanswered", "not JSON"]
    assert json.loads(got["0"].json)["tool_call"]["arguments"] == texts[0] and "\U0001f600" in got["4"].json
    assert tool_calls.link_tool_calls(messages.limit(0), {"ask": {}}).count() == 0


def test_results_stay_in_order_behind_their_call(spark):
    # A made-up call with two results: both follow the call, in the order of their own turns.
    rows = [(1, 3, "result", "late", "a", None), (1, 0, "result", "early", "a", None), (1, 1, "call", "{}", "a", "ask")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, call_id string, tool string")
    got = tool_calls.link_tool_calls(messages, {"ask": {}}).orderBy("place", "step", "turn").collect()
    assert [(row.place, row.step, row.turn) for row in got] == [(1, 1, 1), (1, 2, 0), (1, 2, 3)]


def test_words_with_odd_letters_equal_the_library():
    path, library = tokenizer("word_bpe_49k.json")
    words = ["Don't", "É!'s", "İstanbul", "½x", "ΟΔΟΣ", "a\u0301b", "x<|endoftext|>Y", "\x1c|\x85|\xa0", "'Ve", "", "''s", "日本 9'll"]
    texts = [a + gap + b for a in words for b in words for gap in ("", " ", "\t ")]
    encoded = token_files.load(path).pieces.encode(texts)
    expected = [encoding.ids for encoding in library.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected


def test_schema_keywords():
    node = {"type": "object", "properties": {"next": {"anyOf": [{"$ref": "#/$defs/node"}, {"type": "null"}]}}, "required": ["next"]}
    cases = [
        ({"type": ["string", "null"]}, ["a", None], [1]),
        ({"const": 1}, [1, 1.0], [True, 2]),
        ({"type": "integer", "minimum": 2, "exclusiveMaximum": 5, "multipleOf": 2}, [2, 4.0], [0, 3, 6, 2.5, True]),
        ({"pattern": "^a+$", "maxLength": 2}, ["aa", 7], ["b", "aaa"]),
        ({"oneOf": [{"type": "number"}, {"type": "integer"}], "not": {"enum": [0.5]}}, [1.5], [1, 0.5, "x"]),
        ({"items": {"type": "string"}, "minItems": 1, "uniqueItems": True}, [["a", "b"]], [[], ["a", "a"], [1]]),
        ({"additionalProperties": {"type": "string"}}, [{"a": "b"}], [{"a": 1}]),
        ({"$ref": "#/$defs/node", "$defs": {"node": node}}, [{"next": {"next": None}}], [{"next": {}}, {"next": 1}]),
    ]
    for schema, good, bad in cases:
        tool_calls.check_schema(schema, "tool")
        assert [tool_calls.argument_error(json.dumps(value), schema) for value in good] == [None] * len(good)
        assert all(tool_calls.argument_error(json.dumps(value), schema) for value in bad)
    loop = {"$ref": "#/$defs/a", "$defs": {"a": {"anyOf": [{"$ref": "#/$defs/a"}]}}}
    for schema in ({"properties": {"x": {"format": "date"}}}, {"type": "text"}, {"$ref": "#/$defs/none"}, {"pattern": "("}, loop):
        with pytest.raises(ValueError):
            tool_calls.link_tool_calls(None, {"tool": schema})
