"""Column expressions used by the readers and graph operators.

Every function here returns a native Spark ``Column``: nothing is evaluated in
Python, so all of it runs inside whole-stage code generation.
"""

from spograph.functions.labels import (
    attribute_map,
    format_attribute,
    join_attributes,
    predicate_label,
)
from spograph.functions.text import (
    contains_any,
    field_count,
    is_single_line,
    split_fields,
    strip_carriage_return,
    trim_trailing,
)
from spograph.functions.time import created_at_timestamp, file_base_name, staged_hour
from spograph.functions.weights import balance_score, exact, triad_weight

__all__ = [
    "attribute_map",
    "balance_score",
    "contains_any",
    "created_at_timestamp",
    "exact",
    "field_count",
    "file_base_name",
    "format_attribute",
    "is_single_line",
    "join_attributes",
    "predicate_label",
    "split_fields",
    "staged_hour",
    "strip_carriage_return",
    "triad_weight",
    "trim_trailing",
]
