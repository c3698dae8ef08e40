"""Tweet triple lines: ``subject|predicate|object``, one field path per line.

A line loses one trailing carriage return and then every trailing pipe.  It is
split at its first two pipes, so the object (tweet text) keeps any further
pipes.  Lines with fewer than three fields are not triples.

Two line filters select the graph's inputs.  Both test the *whole line*, not
just the predicate, for a case-sensitive token, and reject lines holding a
carriage return or a Unicode line separator; a tweet whose text mentions
``place_id`` therefore becomes an edge too (see ``accidental_relations``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spograph.functions.labels import format_attribute, predicate_label
from spograph.functions.text import (
    contains_any,
    field_count,
    is_single_line,
    split_fields,
    strip_carriage_return,
    trim_trailing,
)

PIPE = "|"

# Tokens of lines that link two entities: hashtags, mentions, places and authors.
RELATION_TOKENS = ("_hashtags_text", "entities_user_mentions_id", "place_id", "tweet_user_id")

# Tokens of lines that describe a vertex: text, screen names and place names.
ATTRIBUTE_TOKENS = (
    "tweet_text",
    "tweet_user_screen_name",
    "mentions_screen_name",
    "user_screen_name",
    "place_name",
)

TRIPLE_COLUMNS = ("file_name", "subject", "predicate", "object")


_PARSED = ("value", "line", "parts", "n_fields")


def parse_tweet_lines(lines: DataFrame) -> DataFrame:
    """Add ``line`` (without the CR), ``parts`` (at most 3) and ``n_fields``.

    Columns besides ``file_name`` and ``value`` (an hour, say) are carried along.
    """
    line = strip_carriage_return("value")
    trimmed = trim_trailing(line, PIPE)
    parts = split_fields(trimmed, PIPE, 3)
    return lines.select(
        "*",
        line.alias("line"),
        parts.alias("parts"),
        field_count(trimmed, parts).alias("n_fields"),
    )


def _triples(parsed: DataFrame) -> DataFrame:
    carried = [c for c in parsed.columns if c not in _PARSED]
    return parsed.where(F.col("n_fields") >= 3).select(
        *carried,
        F.get(F.col("parts"), 0).alias("subject"),
        F.get(F.col("parts"), 1).alias("predicate"),
        F.get(F.col("parts"), 2).alias("object"),
    )


def read_tweet_triples(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Every line with three fields as ``file_name, subject, predicate, object``.

    With ``strict`` the result raises at run time on a line whose object holds
    further pipes, instead of keeping them in the object.
    """
    parsed = parse_tweet_lines(lines)
    if strict:
        extra = F.size(F.split(trim_trailing("line", PIPE), r"\|", -1)) > 3
        parsed = parsed.where(
            F.when(extra, F.raise_error(F.concat(F.lit("tweet line with more than three fields: "), F.col("value"))))
            .otherwise(F.lit(True))
        )
    return _triples(parsed)


def tweet_line_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that are not triples, with their field count (0, 1 or 2)."""
    return (
        parse_tweet_lines(lines)
        .where(F.col("n_fields") < 3)
        .select("file_name", "value", "n_fields")
    )


def relation_line(line: str = "line") -> Column:
    """A parsed line (CR removed) that the whole-line relation filter selects."""
    return contains_any(line, RELATION_TOKENS) & is_single_line(line)


def attribute_line(line: str = "line") -> Column:
    """A parsed line (CR removed) that the whole-line attribute filter selects."""
    return contains_any(line, ATTRIBUTE_TOKENS) & is_single_line(line)


def _selected(lines: DataFrame, tokens: tuple[str, ...], match: str) -> DataFrame:
    parsed = parse_tweet_lines(lines)
    if match == "line":
        parsed = parsed.where(contains_any("line", tokens) & is_single_line("line"))
        return _triples(parsed)
    if match == "predicate":
        triples = _triples(parsed)
        return triples.where(contains_any("predicate", tokens))
    raise ValueError(f"match must be 'line' or 'predicate', not {match!r}")


def relation_triples(lines: DataFrame, match: str = "line") -> DataFrame:
    """Triples that link entities (authorship, hashtags, mentions, places).

    ``match='line'`` tests the whole line; ``match='predicate'`` only the
    predicate field, which avoids edges made by tokens inside tweet text.
    """
    return _selected(lines, RELATION_TOKENS, match)


def attribute_triples(lines: DataFrame, match: str = "line") -> DataFrame:
    """Triples that describe a vertex, with ``attr = label:object``."""
    return _selected(lines, ATTRIBUTE_TOKENS, match).withColumn(
        "attr", format_attribute("predicate", "object")
    )


def accidental_relations(lines: DataFrame) -> DataFrame:
    """Relation triples whose predicate holds no relation token.

    They pass the whole-line filter only through their subject or object, for
    example a ``tweet_text`` line whose text mentions ``place_id``.
    """
    return (
        relation_triples(lines)
        .where(~contains_any("predicate", RELATION_TOKENS))
        .withColumn("label", predicate_label("predicate"))
    )
