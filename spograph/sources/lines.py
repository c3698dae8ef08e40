"""Raw line tables: ``(file_name, value)`` rows, one per text line."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "file_name string, value string"


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored line table (Parquet with ``file_name`` and ``value``)."""
    return spark.read.parquet(path).select("file_name", "value")


def read_text_lines(spark: SparkSession, paths: str | list[str], root: str | None = None) -> DataFrame:
    """Read text files as a line table.

    Lines are split at ``\\n`` only, so a carriage return of a CRLF line end stays
    in the value, where the parsers expect it.  ``file_name`` is the path
    relative to ``root`` when given, else the full path.  ``root`` is a local
    folder or the address of one on shared storage.
    """
    df = spark.read.option("lineSep", "\n").text(paths)
    name = F.col("_metadata.file_path")
    if root:
        prefix = (root if "://" in root else os.path.abspath(root)).rstrip("/") + "/"
        name = F.regexp_replace(name, "^.*?" + re.escape(prefix), "")
    return df.select(name.alias("file_name"), F.col("value"))


def stream_source_path(path: str) -> str:
    """Path a file stream source accepts for ``path``, a folder or a single file.

    A stream source lists a folder or what a glob matches, so the path is given
    as a glob that matches exactly itself; a glob is returned unchanged.
    """
    path = path.rstrip("/")
    if re.search(r"[*?\[{]", path):
        return path
    return f"{path[:-1]}[{path[-1]}]"
