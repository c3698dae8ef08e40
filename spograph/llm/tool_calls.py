"""Chat messages with tool calls, linked to their results and written as canonical JSON.

A conversation arrives as messages in any order: ordinary turns, calls
(``role`` call) with an identifier, a tool name and JSON arguments, and results
(``role`` result) with the identifier of their call.  Calls and results are
joined by identifier, so a conversation of any length is spread over tasks.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator, Mapping
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from spograph.session import stored


#: JSON types by their names in a schema.
TYPES = {"string": str, "number": (int, float), "integer": int, "boolean": bool, "array": list, "object": dict, "null": type(None)}
#: Keywords that hold a schema, a list of schemas, or schemas by name.
ONE, LISTED, NAMED = ("items", "additionalProperties", "not"), ("allOf", "anyOf", "oneOf"), ("properties", "$defs", "definitions")
#: Limits by keyword: the type they are for, and whether a value of it fits.
LIMITS = {
    "minimum": ("number", lambda x, limit: x >= limit),
    "maximum": ("number", lambda x, limit: x <= limit),
    "exclusiveMinimum": ("number", lambda x, limit: x > limit),
    "exclusiveMaximum": ("number", lambda x, limit: x < limit),
    "multipleOf": ("number", lambda x, step: math.isfinite(x) and Fraction(str(x)) % Fraction(str(step)) == 0),
    "minLength": ("string", lambda x, limit: len(x) >= limit),
    "maxLength": ("string", lambda x, limit: len(x) <= limit),
    "pattern": ("string", lambda x, pattern: re.search(pattern, x) is not None),
    "minItems": ("array", lambda x, limit: len(x) >= limit),
    "maxItems": ("array", lambda x, limit: len(x) <= limit),
    "uniqueItems": ("array", lambda x, unique: not unique or len(set(map(_plain, x))) == len(x)),
    "minProperties": ("object", lambda x, limit: len(x) >= limit),
    "maxProperties": ("object", lambda x, limit: len(x) <= limit),
}
#: Keywords that tell people about a value and allow any.
REMARKS = ("$schema", "$comment", "title", "description", "default", "examples", "deprecated", "readOnly", "writeOnly")
KEYWORDS = {"type", "enum", "const", "required", "$ref", *ONE, *LISTED, *NAMED, *LIMITS, *REMARKS}


def check_schema(schema: Mapping | bool, place: str, root: Mapping | bool | None = None) -> None:
    """Raise a ValueError if a schema has a keyword, type or reference that can't be checked."""
    root = schema if root is None else root
    if isinstance(schema, bool):
        return
    if not isinstance(schema, Mapping):
        raise ValueError(f"{place} is not a schema")
    if unknown := sorted(schema.keys() - KEYWORDS):
        raise ValueError(f"{place} has unsupported keywords: {', '.join(unknown)}")
    if unknown := [kind for kind in _kinds(schema) if kind not in TYPES]:
        raise ValueError(f"{place} has unknown types: {unknown}")
    if "pattern" in schema:
        try:
            re.compile(schema["pattern"])
        except re.error as error:
            raise ValueError(f"{place} has a bad pattern: {error}") from error
    _follow(schema, root, ())
    parts = [(name, schema[name]) for name in ONE if name in schema]
    parts += [(f"{name}[{i}]", part) for name in LISTED for i, part in enumerate(schema.get(name, ()))]
    parts += [(f"{name}.{key}", part) for name in NAMED for key, part in schema.get(name, {}).items()]
    for name, part in parts:
        check_schema(part, f"{place}.{name}", root)


def _follow(schema: Mapping | bool, root: Mapping | bool, passed: tuple[str, ...]) -> None:
    """Follow the references that apply to the same value; one that comes back to itself would never end."""
    if isinstance(schema, Mapping):
        if (name := schema.get("$ref")) is not None:
            if name in passed:
                raise ValueError(f"{name} refers to itself")
            _follow(_referred(name, root), root, (*passed, name))
        for part in [*(part for key in LISTED for part in schema.get(key, ())), schema.get("not", True)]:
            _follow(part, root, passed)


def _referred(name: str, root: Mapping | bool) -> Mapping | bool:
    start, *steps = name.split("/")
    found = root if start == "#" else None
    for step in steps:
        found = found.get(step.replace("~1", "/").replace("~0", "~")) if isinstance(found, Mapping) else None
    if not isinstance(found, (Mapping, bool)):
        raise ValueError(f"{name} is not found in the schema")
    return found


def _kinds(schema: Mapping) -> list[str]:
    kinds = schema.get("type", [])
    return [kinds] if isinstance(kinds, str) else list(kinds)


def _is(value: object, kind: str) -> bool:
    if kind in ("number", "integer") and isinstance(value, bool):  # a truth value is no number
        return False
    return isinstance(value, TYPES[kind]) or (kind == "integer" and isinstance(value, float) and value.is_integer())


def _plain(value: object) -> object:
    """A form that is equal for equal JSON values only: 1 equals 1.0, but not true."""
    if isinstance(value, bool):
        return ("truth", value)
    if isinstance(value, list):
        return ("list", *map(_plain, value))
    return ("object", frozenset((k, _plain(v)) for k, v in value.items())) if isinstance(value, dict) else value


def read_arguments(text: str | None) -> tuple[object, str | None]:
    """The JSON value of a call's arguments, and why it can't be written as JSON again, or None.

    Models cut off or invent arguments, so any text must give an answer.
    """
    try:
        value = json.loads(text or "")
        canonical(value).encode()
    except UnicodeEncodeError:  # an escape that names half a character
        return None, "half a character"
    except ValueError:
        return None, "not JSON"
    except RecursionError:
        return None, "nested too deeply"
    return value, None


def argument_error(arguments: str | None, schema: Mapping | None) -> str | None:
    """Why JSON arguments don't fit a tool's schema, or None if they do."""
    if schema is None:
        return "unknown tool"
    value, error = read_arguments(arguments)
    try:
        return error or _mismatch(value, schema, "arguments", schema)
    except RecursionError:
        return "nested too deeply"


def _mismatch(value: object, schema: Mapping | bool, place: str, root: Mapping | bool) -> str | None:
    if isinstance(schema, bool):
        return None if schema else f"{place} is not allowed"
    kinds = _kinds(schema)
    if kinds and not any(_is(value, kind) for kind in kinds):
        return f"{place} is not of type {' or '.join(kinds)}"
    allowed = [*([schema["enum"]] if "enum" in schema else []), *([[schema["const"]]] if "const" in schema else [])]
    if any(_plain(value) not in map(_plain, values) for values in allowed):
        return f"{place} is not an allowed value"
    for name, (kind, fits) in LIMITS.items():
        if name in schema and _is(value, kind) and not fits(value, schema[name]):
            return f"{place} does not fit {name} {schema[name]}"
    if "$ref" in schema and (error := _mismatch(value, _referred(schema["$ref"], root), place, root)):
        return error
    errors = {name: [_mismatch(value, part, place, root) for part in schema[name]] for name in LISTED if name in schema}
    if error := next(filter(None, errors.get("allOf", ())), None):
        return error
    if None not in errors.get("anyOf", [None]) or errors.get("oneOf", [None]).count(None) != 1:
        return f"{place} does not fit {'anyOf' if None not in errors.get('anyOf', [None]) else 'oneOf'}"
    if "not" in schema and _mismatch(value, schema["not"], place, root) is None:
        return f"{place} fits what it must not"
    if isinstance(value, dict):
        known, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        for name in schema.get("required", ()):
            if name not in value:
                return f"{place}.{name} is missing"
        for name in sorted(value):
            if name not in known and others is False:
                return f"{place}.{name} is not known"
            if error := _mismatch(value[name], known.get(name, others), f"{place}.{name}", root):
                return error
    if isinstance(value, list) and "items" in schema:
        return next((e for i, x in enumerate(value) if (e := _mismatch(x, schema["items"], f"{place}[{i}]", root))), None)
    return None


def canonical(value: object) -> str:
    """JSON with sorted keys, no white space and unescaped letters; a ValueError for numbers that JSON lacks."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def link_tool_calls(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Link, order, validate and write chat messages.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text`` (of a call: its
    arguments), ``call_id`` and ``tool``.  Returns one row per message:
    ``conv_id``, ``place``, ``step`` and ``turn`` (their order is a topological
    one: turns keep their order, and a result follows its call even if it was
    recorded before it), ``status`` and ``json``, the message as one line.

    ``status`` is ``ok`` for turns, valid answered calls and linked results;
    ``unanswered``, ``orphan`` (a result without a call, left at its own turn),
    or the reason why a call's arguments don't fit its schema.  If calls repeat
    an identifier, results belong to the earliest.  A null identifier links
    with nothing, a null text is null in the JSON.  A schema that can't be
    checked in full is an error before anything runs.  Arguments that aren't
    JSON, hold half a character or are nested too deeply stay as text.
    Repeated rows each have their own row, and an empty table gives an empty one.
    """
    for name, schema in schemas.items():
        check_schema(schema, name)
    columns = ["conv_id", "turn", "role", "text", "call_id", "tool"]
    rows = stored(messages.select(*columns), "chat_messages")
    keys = ["conv_id", "call_id"]
    calls = rows.where("role = 'call' and call_id is not null").groupBy(*keys).agg(F.min(F.struct("turn", "tool")).alias("call"))
    answers = rows.where("role = 'result' and call_id is not null").groupBy(*keys).agg(F.count(F.lit(1)).alias("answers"))
    links = stored(calls.join(answers, keys, "full"), "chat_links")
    linked = rows.join(links, keys, "left")
    follows = (F.col("role") == "result") & F.col("call").isNotNull()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, states = [], []
            for row in batch.to_pylist():
                message, status = {"role": row["role"], "content": row["text"]}, "ok"
                if row["role"] == "call":
                    error = argument_error(row["text"], schemas.get(row["tool"]))
                    status = error or ("ok" if row["answers"] else "unanswered")
                    value, unread = read_arguments(row["text"])
                    arguments = row["text"] if unread or error == "unknown tool" else value
                    message = {"role": "assistant", "tool_call": {"id": row["call_id"], "name": row["tool"], "arguments": arguments}}
                elif row["role"] == "result":
                    status = "ok" if row["linked"] else "orphan"
                    message = {"role": "tool", "tool_call_id": row["call_id"], "name": row["called"], "content": row["text"]}
                lines.append(canonical(message))
                states.append(status)
            kept = {name: batch.column(name) for name in ("conv_id", "place", "step", "turn")}
            yield pa.RecordBatch.from_pydict(kept | {"status": pa.array(states, pa.string()), "json": pa.array(lines, pa.string())})

    return linked.select(
        "conv_id",
        F.when(follows, F.col("call.turn")).otherwise(F.col("turn")).cast("long").alias("place"),
        F.when(follows, 2).when(F.col("role") == "call", 1).otherwise(0).cast("int").alias("step"),
        F.col("turn").cast("long").alias("turn"),
        "role",
        "text",
        "call_id",
        "tool",
        "answers",
        F.col("call").isNotNull().alias("linked"),
        F.col("call.tool").alias("called"),
    ).mapInArrow(write, "conv_id bigint, place bigint, step int, turn bigint, status string, json string")
