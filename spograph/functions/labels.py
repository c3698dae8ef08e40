"""Edge labels and vertex attributes of the tweet graph."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The attribute that marks a vertex as the endpoint of at least one edge.
ID_MARKER = "id"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def predicate_label(predicate: Column | str) -> Column:
    """Last two underscore tokens of a field path: ``tweet_user_id`` gives ``user_id``.

    Trailing underscores are removed first; a path without an underscore is kept whole.
    """
    stripped = F.regexp_replace(_col(predicate), r"_+\z", "")
    return F.substring_index(stripped, "_", -2)


def format_attribute(predicate: Column | str, value: Column | str) -> Column:
    """``label:value`` with no escaping."""
    return F.concat(predicate_label(predicate), F.lit(":"), _col(value))


def join_attributes(attrs: Column | str, sep: str = "_") -> Column:
    """Render an attribute array as one string, elements joined by ``sep``."""
    return F.array_join(_col(attrs), sep)


def attribute_map(attrs: Column | str) -> Column:
    """Map each attribute label to the sorted, distinct values it carries.

    The ``id`` marker is skipped; each attribute is split at its first colon.
    Labels can repeat (author and mention screen names share one), hence arrays.
    """
    entries = F.filter(_col(attrs), lambda a: a != F.lit(ID_MARKER))

    def label(a: Column) -> Column:
        return F.substring_index(a, ":", 1)

    def value(a: Column) -> Column:
        return F.substr(a, F.instr(a, ":") + 1)

    keys = F.array_sort(F.array_distinct(F.transform(entries, label)))
    values = F.transform(
        keys,
        lambda k: F.array_sort(F.array_distinct(F.transform(F.filter(entries, lambda a: label(a) == k), value))),
    )
    return F.map_from_arrays(keys, values)
