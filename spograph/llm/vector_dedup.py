"""Near-duplicate embeddings by cross-polytope hashing.

Vectors are rotated at random with sign flips and fast Hadamard transforms;
the axis that a rotated vector lies closest to, with its sign, is its hash.
Two hashes and the vector's length make a bucket, and each vector also visits the buckets of its next
best axes.  Vectors that meet are compared by cosine in double precision.  A
pair that meets in several buckets counts in the first one only, so links are
counted without passing pairs on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spograph.llm.components import components
from spograph.llm.near_dedup import spanning_links
from spograph.session import stored, table_path

#: Hash tables, and buckets that a vector visits in each.
TABLES, PROBES = 12, 3
#: Vectors of a bucket that are compared with each other, or with as many others, at once.
BLOCK = 256


def hadamard(vectors: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    rows, width = vectors.shape
    step = 1
    while step < width:
        pairs = vectors.reshape(rows, width // (2 * step), 2, step)
        vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, width)
        step *= 2
    return vectors / np.sqrt(width)


def bucket_keys(vectors: np.ndarray, tables: int = TABLES, probes: int = PROBES) -> np.ndarray:
    """The buckets that each unit vector visits (vectors x tables * probes)."""
    rows, size = vectors.shape
    width = 1 << max(1, (size - 1).bit_length())
    padded = np.zeros((rows, width))
    padded[:, :size] = vectors
    draw, keys = np.random.default_rng(0), []
    for table in range(tables):
        axes, gaps = [], []
        for _ in range(2):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * draw.choice([-1.0, 1.0], width))
            order = np.argsort(-np.abs(turned), axis=1)[:, :2]
            best = np.take_along_axis(turned, order, axis=1)
            axes.append(2 * order + (best < 0))
            gaps.append(np.abs(best[:, 0]) - np.abs(best[:, 1]))
        # First the best axes, then the second best where the choice was closer, then where it was wider.
        first = (gaps[0] < gaps[1]).astype(int)
        choices = [(0 * first, 0 * first), (first, 1 - first), (1 - first, first)][:probes]
        line = np.arange(rows)
        for one, other in choices:
            keys.append((table * 2 * width + axes[0][line, one]) * 2 * width + axes[1][line, other])
    return np.stack(keys, axis=1).astype(np.int64)


def _hashed(vectors: DataFrame) -> DataFrame:
    """Unit vectors with the buckets they visit; vectors without a direction are left out."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [np.array(v, float) for v in batch.column("vector").to_pylist()]  # null components become nan
            by_size: dict[int, list[int]] = {}
            for row, value in enumerate(values):
                if len(value) and np.isfinite(value).all() and value.any():
                    by_size.setdefault(len(value), []).append(row)
            for rows in by_size.values():
                block = np.stack([values[row] for row in rows])
                block /= np.abs(block).max(axis=1, keepdims=True)
                block /= np.linalg.norm(block, axis=1, keepdims=True)
                part = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_pydict(
                    {
                        "class": part.column("class"),
                        "members": part.column("members"),
                        "label": part.column("label"),
                        "length": pa.array([block.shape[1]] * len(rows), pa.int32()),
                        "unit": pa.array([one.tobytes() for one in block], pa.binary()),
                        "keys": pa.array(list(bucket_keys(block)), pa.list_(pa.int64())),
                    }
                )

    return vectors.mapInArrow(apply, "class bigint, members bigint, label int, length int, unit binary, keys array<bigint>")


def _compare(rows: list[dict], least: float) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Linked members of each vector in one comparison, and links that connect the linked ones."""
    key, sides = rows[0]["key"], np.array([row["side"] for row in rows])
    units = np.stack([np.frombuffer(row["unit"]) for row in rows])
    near = units @ units.T >= least
    earlier = [[k for k in row["keys"] if k < key] for row in rows]
    names = {k: i for i, k in enumerate({k for keys in earlier for k in keys})}
    visits = np.zeros((len(rows), len(names)), np.float32)
    for row, keys in enumerate(earlier):
        visits[row, [names[k] for k in keys]] = 1
    near &= (visits @ visits.T) == 0  # these have met before
    if sides.any():  # two blocks: each is compared with itself elsewhere
        near &= sides[:, None] != sides[None, :]
    np.fill_diagonal(near, False)
    return near @ np.array([row["members"] for row in rows]), spanning_links(near)


def _bucket_links(blocks: DataFrame, least: float) -> DataFrame:
    """Linked members (``links``) and connecting links (``other``) of the vectors in each comparison."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held = None, []

        def found() -> pa.RecordBatch:
            counts, links = _compare(held, least) if len(held) > 1 else ([], [])
            rows = [(held[i]["class"], int(n), None) for i, n in enumerate(counts) if n]
            rows += [(held[i]["class"], 0, held[j]["class"]) for i, j in links]
            return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], pa.int64()) for i in range(3)], ["class", "links", "other"])

        for batch in batches:
            for row in batch.to_pylist():
                if place != (here := tuple(row[name] for name in order)):
                    yield found()
                    place, held = here, []
                held.append(row)
        yield found()

    order = ["label", "length", "key", "pair"]
    return blocks.repartition(*order).sortWithinPartitions(*order).mapInArrow(apply, "class bigint, links bigint, other bigint")


def similar_vectors(
    vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id that links reach) and ``kept``
    (that id is its own).  Vectors that are null, zero, or hold null or
    non-finite components, and rows without a label or id, are linked with
    nothing.  Equal vectors are compared once and counted as often as they
    occur.  Vectors of different length are never linked.
    """
    rows = vectors.select(
        F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).cast("int").alias("label")
    )
    usable = rows.where("vec_id is not null and vector is not null and label is not null")
    classes = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("class"), F.count(F.lit(1)).alias("members"))
    classes = stored(classes, "vector_classes")
    hashed = stored(_hashed(classes), "vector_buckets")
    visits = hashed.select("class", "label", "length", F.explode(F.array_distinct("keys")).alias("key"))
    sizes = stored(visits.groupBy("label", "length", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "vector_sizes")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("class"), blocks).cast("int")
    visits = visits.join(sizes, ["label", "length", "key"]).select("class", "label", "key", blocks.alias("blocks"), own.alias("own"))
    # Every pair of blocks is one comparison; a vector takes part in those of its own block.
    visits = visits.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "class",
        "key",
        (F.least("own", "other").cast("long") * F.col("blocks") + F.greatest("own", "other")).alias("pair"),
        (F.col("own") > F.col("other")).cast("int").alias("side"),
    )
    links = stored(_bucket_links(visits.join(hashed, "class"), least), "vector_links")
    groups = stored(components(links.where("other is not null").select(F.col("class").alias("a"), F.col("other").alias("b"))), "vector_groups")
    counts = stored(links.groupBy("class").agg(F.sum("links").alias("links")), "vector_counts")
    directed = hashed.select("class", F.lit(True).alias("directed"))
    found = classes.join(directed, "class", "left").join(counts, "class", "left").join(groups, F.col("class") == F.col("node"), "left")
    found = stored(
        found.where("directed").select(
            "label",
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("members") - 1).alias("n_links"),
            F.coalesce("component", "class").alias("component"),
        ),
        "vector_found",
    )
    usable_id = F.when(F.col("vec_id").isNotNull(), F.col("component"))
    component = F.coalesce(usable_id, "vec_id")
    return rows.join(found, ["label", "vector"], "left").select(
        "vec_id",
        F.when(usable_id.isNotNull(), F.col("n_links")).otherwise(0).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group the ``embeddings`` table by similar vectors of equal label."""
    return similar_vectors(spark.read.parquet(table_path(folder, "embeddings")))
