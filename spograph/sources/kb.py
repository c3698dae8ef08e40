"""Knowledge-base fact lines: ``factId TAB subject TAB predicate TAB object``.

Lines are split at every tab, a literal separator with no quoting.  Empty
fields at the end of a line do not count, so a trailing tab is harmless and a
line whose object is empty has three fields.  Lines with fewer than four fields
cannot be facts and go to the quarantine; fields past the fourth are ignored.
Values are never trimmed, unquoted or case-folded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spograph.functions.text import field_count, split_fields, trim_trailing

TAB = "\t"
FACT_FIELDS = ("rdf_id", "subject", "predicate", "object")


def parse_kb_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (the split line) and ``n_fields`` to a line table."""
    trimmed = trim_trailing("value", TAB)
    fields = split_fields(trimmed, TAB)
    return lines.select(
        "file_name",
        "value",
        fields.alias("fields"),
        field_count(trimmed, fields).alias("n_fields"),
    )


def read_kb_facts(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Facts with the fixed schema ``file_name, rdf_id, subject, predicate, object``.

    With ``strict`` the result raises at run time on the first short line.
    """
    parsed = parse_kb_lines(lines)
    if strict:
        parsed = parsed.where(
            F.when(F.col("n_fields") >= 4, F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("short fact line: "), F.col("value")))
            )
        )
    else:
        parsed = parsed.where(F.col("n_fields") >= 4)
    return parsed.select(
        "file_name",
        *[F.get(F.col("fields"), i).alias(name) for i, name in enumerate(FACT_FIELDS)],
    )


def kb_line_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that are not facts, with their field count (0 to 3)."""
    return (
        parse_kb_lines(lines)
        .where(F.col("n_fields") < 4)
        .select("file_name", "value", "n_fields")
    )


def fact_line() -> Column:
    """A fact rendered as a tab-separated line that :func:`read_kb_facts` reads again."""
    return F.concat_ws(TAB, *[F.col(c) for c in FACT_FIELDS])


def write_kb_facts(facts: DataFrame, dest: str) -> None:
    """Save facts as tab-separated text lines that :func:`read_kb_facts` reads back."""
    facts.select(fact_line().alias("value")).write.mode("errorifexists").text(dest)
