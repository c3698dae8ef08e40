"""Readers, writers and parsers of the raw line tables and saved documents."""

from spograph.sources.kb import kb_line_quarantine, parse_kb_lines, read_kb_facts
from spograph.sources.lines import read_line_table, read_text_lines
from spograph.sources.tweets import (
    ATTRIBUTE_TOKENS,
    RELATION_TOKENS,
    attribute_triples,
    read_tweet_triples,
    relation_triples,
    tweet_line_quarantine,
)

__all__ = [
    "ATTRIBUTE_TOKENS",
    "RELATION_TOKENS",
    "attribute_triples",
    "kb_line_quarantine",
    "parse_kb_lines",
    "read_kb_facts",
    "read_line_table",
    "read_text_lines",
    "read_tweet_triples",
    "relation_triples",
    "tweet_line_quarantine",
]
