"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import numpy as np

TABLES = ("tweet_lines", "kb_fact_lines", "graph_requests", "saved_graph_docs", "predicate_selections")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or of the odd tables.

    A test whose folder is missing is skipped.
    """
    import pytest

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no tables at {folder}")
    return folder


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}")
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in df.collect())


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = Counter()
    for row in cur.fetchall():
        out = []
        for x in row:
            if isinstance(x, dict) and set(x) == {"key", "value"}:
                x = dict(zip(x["key"], x["value"], strict=True))
            out.append(_norm(x))
        rows[tuple(out)] += 1
    return cols, rows


def assert_same(df, sql: str, folder: str) -> None:
    """The Spark DataFrame and the DuckDB query hold the same multiset of rows."""
    cols, expected = duckdb_rows(sql, folder)
    assert list(df.columns) == cols, (df.columns, cols)
    got = spark_rows(df)
    if got != expected:
        missing = list((expected - got).items())[:5]
        extra = list((got - expected).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(expected.values())} expected; missing {missing}; extra {extra}"
        )
