"""Splitting and matching raw text lines."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that end a line for a regular expression's ".": a line holding one
# of them is not a single text line and never matches a line filter.
LINE_BREAKS = "\r\u0085\u2028\u2029"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_carriage_return(line: Column | str) -> Column:
    """Remove one carriage return at the very end of a line (part of a CRLF line end)."""
    col = _col(line)
    return F.when(col.endswith("\r"), F.left(col, F.length(col) - 1)).otherwise(col)


def trim_trailing(line: Column | str, sep: str) -> Column:
    """Remove every trailing ``sep``: empty fields at the end of a line do not count."""
    return F.rtrim(_col(line), F.lit(sep))


def split_fields(trimmed: Column | str, sep: str, limit: int = -1) -> Column:
    """Split at a literal separator; with ``limit`` > 0 the last field keeps the rest."""
    return F.split(_col(trimmed), re.escape(sep), limit)


def field_count(trimmed: Column | str, fields: Column) -> Column:
    """Number of fields of an already trimmed line; an empty line has none."""
    return F.when(_col(trimmed) == "", F.lit(0)).otherwise(F.size(fields)).cast("int")


def contains_any(text: Column | str, tokens: Iterable[str]) -> Column:
    """Case-sensitive substring test for any of ``tokens``."""
    col = _col(text)
    return reduce(lambda a, b: a | b, [col.contains(t) for t in tokens])


def is_single_line(text: Column | str) -> Column:
    """True when the text holds no line-break character."""
    return ~contains_any(text, tuple(LINE_BREAKS))
