"""Whitening of embeddings by shifted CholeskyQR.

Whitened vectors are centred, turned to their principal directions and scaled
to unit variance, so that cosines aren't ruled by a few strong directions.

The covariance matrix squares the spread of its data, which costs half of the
digits.  So the centred rows themselves are factored into orthogonal rows and
a small triangle.  Each pass over the table sums the products of the rows'
columns, and the triangle of that sum orthogonalises the rows further.  A
small shift lets the first pass succeed however alike the columns are; two
more passes bring the rows to full precision.  Directions and variances come
from the product of the triangles, which is as small as a vector is long.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spograph.session import stored, table_path

PASSES = 3
#: Directions with a smaller share of the largest standard deviation count as flat.
FLAT = 1e-10


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``directions`` has a column for each component, largest variance first."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened values (vectors x components)."""
        return (vectors - self.sums / max(self.count, 1)) @ self.directions / np.sqrt(self.variances)


def _matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(len(vectors), -1)


def _summed(vectors: DataFrame, of_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Add up a small matrix made from each block of vectors; the driver gets the sum alone."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of_block(_matrix(batch.column("vector")))
                total = part if total is None else total + part
        if total is not None:
            lines = pa.array(list(total), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), lines], ["line", "numbers"])

    cells = vectors.select("vector").mapInArrow(parts, "line int, numbers array<double>").select("line", F.posexplode("numbers"))
    cells = cells.groupBy("line", "pos").agg(F.sum("col").alias("number")).toPandas()
    return cells.pivot(index="line", columns="pos", values="number").to_numpy()


def solved(rows: np.ndarray, triangle: np.ndarray) -> np.ndarray:
    """Rows times the inverse of an upper triangle, column by column."""
    out = np.empty_like(rows)
    for column in range(rows.shape[1]):
        known = out[:, :column] @ triangle[:column, column]
        out[:, column] = (rows[:, column] - known) / triangle[column, column]
    return out


def fit(vectors: DataFrame, components: int) -> Whitening:
    """Learn from all rows of ``vector``, arrays of numbers of one length without nulls.

    The table is read once for the sums and once in each pass, so it should be
    stored.  Sums of whole numbers are exact up to 2**53.  Directions in which
    the vectors don't vary are left out, so there may be fewer components than
    asked for, and none for an empty table.
    """
    totals = _summed(vectors, lambda block: np.vstack([block.sum(axis=0), np.full(block.shape[1], len(block))]))
    if not totals.size:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    sums, count = totals[0], int(totals[1, 0])
    size, mean, triangles = len(sums), sums / count, []
    whole = np.eye(size)
    for turn in range(PASSES):

        def products(block: np.ndarray) -> np.ndarray:
            rows = block - mean
            for triangle in triangles:
                rows = solved(rows, triangle)
            return rows.T @ rows

        gram = _summed(vectors, products)
        spread = np.trace(gram)
        if not spread:
            return Whitening(count, sums, np.zeros((size, 0)), np.zeros(0), 0.0)
        # Rounding of the sums grows with the rows; later passes only need to survive flat directions.
        terms = 11 * (count * size + size * (size + 1)) if turn == 0 else size
        shift = terms * np.finfo(float).eps * spread
        triangles.append(np.linalg.cholesky((gram + gram.T) / 2 + shift * np.eye(size)).T)
        whole = triangles[-1] @ whole
    _, spreads, directions = np.linalg.svd(whole)
    kept = int(np.count_nonzero(spreads[:components] > FLAT * spreads[0]))
    directions = directions[:kept].T
    largest = directions[np.abs(directions).argmax(axis=0), np.arange(kept)]
    return Whitening(count, sums, directions * np.sign(largest), spreads[:kept] ** 2 / count, float((spreads**2).sum() / count))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    if not len(model.variances):
        return 0.0

    def products(block: np.ndarray) -> np.ndarray:
        white = model.apply(block)
        return white.T @ white

    return float(np.abs(_summed(vectors, products) / model.count - np.eye(len(model.variances))).max())


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """Add ``whitened``, an array with a value for each component, to rows with a ``vector``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = model.apply(_matrix(batch.column("vector"))) if batch.num_rows else []
            columns = [*batch.columns, pa.array(list(white), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "whitened"])

    kept = [f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema.fields if field.name != "whitened"]
    return rows.drop("whitened").mapInArrow(apply, ", ".join([*kept, "whitened array<double>"]))


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows whose vector is complete and finite.

    If lengths differ, those of the most frequent length stay, the longer one
    on ties.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    whole = rows.select(F.col(id_col).alias("vec_id"), vector.alias("vector")).where(finite & (F.size(vector) > 0))
    sizes = whole.groupBy(F.size("vector").alias("size")).count()
    commonest = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size("vector") == (commonest["size"] if commonest else 0))


def whitened_grid(vectors: DataFrame, components: int = 4, steps: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whiten vectors after rounding their entries down to multiples of ``1 / steps``.

    On the grid, embeddings that differ only by noise are equal, and each
    counts once in the fit, however often it is repeated.  Returns a row for
    each vector and component, numbered from 1 by falling variance: ``vec_id``,
    ``component``, ``n`` (vectors in the fit), ``deviation`` (squared distance
    from the mean, times ``n`` squared, exact in whole grid steps; null beyond 64 bits), ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error`` (see :func:`identity_error`).

    Vectors that are null, empty, or hold null or non-finite entries are
    dropped.  Repeated rows and null ids keep their rows.  Vectors that don't
    vary at all have no components, so no rows; nor has an empty table.
    """
    grid = F.transform("vector", lambda c: F.floor(c * steps).cast("long"))
    rows = stored(whole_vectors(vectors, id_col, vector_col).select("vec_id", grid.alias("vector")), "whitening_rows")
    distinct = stored(rows.select("vector").distinct(), "whitening_fit")
    model = fit(distinct, components)
    error = identity_error(distinct, model)
    count, sums = F.lit(model.count).cast("long"), F.array(*[F.lit(int(s)).cast("long") for s in model.sums])
    off = F.zip_with("vector", sums, lambda x, s: F.try_subtract(F.try_multiply(count, x), s))
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    shares = model.variances / model.total_variance if model.total_variance else model.variances
    return (
        whiten(rows, model)
        .select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            count.alias("n"),
            "deviation",
            "whitened",
            F.get(F.array(*[F.lit(float(share)) for share in shares]).cast("array<double>"), "place").alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every vector of the ``embeddings`` table."""
    return whitened_grid(spark.read.parquet(table_path(folder, "embeddings")))
