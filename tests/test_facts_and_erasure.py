"""Contradictory facts, mined rules and the erasure of accounts on small made-up rows."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F
from spograph.operators.contradictions import contradictory_facts, values_disagree
from spograph.operators.erasure import erase_accounts


def disagree(a, b):
    same = len(a) == len(b) and all(
        x == y or (x == "#" and y in "0123456789") or (y == "#" and x in "0123456789") for x, y in zip(a, b, strict=True)
    )
    return not same


@pytest.mark.parametrize(
    "values",
    [
        ["184#-##-##", "1843-04-11"], ["184#-##-##", "1851-04-11"], ["1#", "#2", "13"], ["1#", "#2", "12"],
        ["#", "a"], ["é1", "é#"], ["a", "ab"], ["", "1"], ["1", "#", "2"], ["x"], [""],
    ],
)
def test_values_disagree_as_their_pairs_do(spark, values):
    got = spark.createDataFrame([(values,)], "v array<string>").select(values_disagree(F.col("v"))).first()[0]
    assert got == any(disagree(a, b) for a, b in combinations(values, 2))


def test_contradictions_keep_agreeing_values_and_ids(spark):
    facts = spark.createDataFrame(
        [("1", "a", "born", "19##"), ("", "a", "born", "1901"), ("2", "a", "born", "1902"), ("2", "a", "born", "1902"),
         ("3", "b", "born", "19##"), ("4", "b", "born", "1901"), ("5", "c", "likes", "x"), ("6", "c", "likes", "y"),
         ("", "d", "born", "x"), ("", "d", "born", "y")],
        "rdf_id string, subject string, predicate string, object string",
    )
    got = sorted(tuple(r) for r in contradictory_facts(facts, ["born"]).collect())
    assert got == [("a", "born", ["19##", "1901", "1902"], ["1", "2"]), ("d", "born", ["x", "y"], [])]


def test_erasure(spark):
    # Made-up accounts and tweets: 7 is erased, 8 isn't.
    gone = [
        ("f", "1|tweet_user_id|7"), ("f", "1|tweet_text|hello"), ("g", "1|short"), ("g", "1|tweet_user_id|8"),
        ("f", "2|tweet_entities_user_mentions_id|7\r"), ("f", "2|tweet_entities_user_mentions_screen_name|seven||"),
    ]
    stay = [
        ("f", "2|tweet_user_id|8"), ("f", "2|tweet_user_id|8"), ("f", "2|tweet_text|@seven 7\r"), ("f", "1"), ("f", ""),
        ("f", "2|tweet_entities_user_mentions_screen_name|Seven"), ("f", "2|tweet_entities_user_mentions_id|seven"),
        ("f", "12|tweet_text|x"),
    ]
    lines = spark.createDataFrame(gone + stay, "file_name string, value string")
    left = erase_accounts(lines, [("7", "seven")])
    assert sorted(tuple(r) for r in left.collect()) == sorted(stay)
    assert sorted(tuple(r) for r in erase_accounts(left, [("7", "seven")]).collect()) == sorted(stay)
    assert erase_accounts(lines, [("9", "nine")]).count() == erase_accounts(lines, []).count() == lines.count()
