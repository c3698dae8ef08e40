"""Approximate nearest neighbours by counting collisions in sorted projections.

Every vector is projected on a set of random directions, and each projection
is a sorted array.  A query opens a window around its own place in each of
them.  A vector that lies in enough windows is close to the query with high
probability and is verified: its inner product is computed.  Windows widen,
as if all vectors were hashed anew with wider buckets, until as many vectors
as asked for lie within the distance that the windows stand for.

The measure is the inner product.  Vectors get one more component that makes
them all equally long, so that a larger inner product is a smaller distance.

Vectors and queries are dealt into blocks of bounded size, each pair of blocks
is one task's work, and the best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spograph.session import stored, table_path

#: Vectors and queries in a block, on average.
BLOCK_VECTORS, BLOCK_QUERIES = 16384, 512
PROJECTIONS = 64
#: The windows for a distance reach as far as one standard deviation of the projected distance.
#: A vector at that distance lies in 68 % of them on average, and this share makes a candidate.
CANDIDATE_SHARE = 0.6
#: The first distance that windows stand for; vectors have length 1 and can't be more than 2 apart.
FIRST_DISTANCE = 0.25

FOUND_SCHEMA = "query_id bigint, vec_id bigint, score double"


def directions(size: int, count: int = PROJECTIONS) -> np.ndarray:
    """Random unit directions (size x count), at right angles to each other in groups of up to ``size``."""
    draw, groups, left = np.random.default_rng(size), [], count
    while left:
        groups.append(np.linalg.qr(draw.standard_normal((size, min(size, left))))[0])
        left -= groups[-1].shape[1]
    return np.concatenate(groups, axis=1)


def _best(scores: np.ndarray, k: int) -> float:
    """The score of the k-th best."""
    return float(np.partition(scores, len(scores) - k)[len(scores) - k])


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> list[np.ndarray]:
    """Rows of the ``k`` vectors nearest to each query, in no order; ties at the end may add more.

    Vectors with the query's own id take no part.
    """
    lengths = np.linalg.norm(vectors, axis=1)
    longest = lengths.max()
    lifted = np.column_stack([vectors / longest, np.sqrt(np.maximum(0, 1 - (lengths / longest) ** 2))])
    size, count = lifted.shape[1], len(vectors)
    turned = directions(size)
    projected = np.ascontiguousarray((lifted @ turned).T)
    order = np.argsort(projected, axis=1)
    values = np.take_along_axis(projected, order, axis=1)
    query_lengths = np.linalg.norm(queries, axis=1)
    centres = (queries / query_lengths[:, None]) @ turned[:-1]

    least = int(np.ceil(CANDIDATE_SHARE * PROJECTIONS))
    collisions = np.zeros((len(queries), count), np.uint8)
    windows = np.stack([np.searchsorted(line, centre) for line, centre in zip(values, centres.T)], axis=1)
    windows = np.stack([windows, windows])  # first and last place of each window
    distance, found = np.full(len(queries), FIRST_DISTANCE), [np.zeros(0, np.int64)] * len(queries)
    active = np.arange(len(queries))
    while len(active):
        reach, before = distance[active] / np.sqrt(size), windows[:, active]
        for axis, line in enumerate(values):
            windows[0, active, axis] = np.searchsorted(line, centres[active, axis] - reach, side="left")
            windows[1, active, axis] = np.searchsorted(line, centres[active, axis] + reach, side="right")
        unsettled = []
        for place, one in enumerate(active.tolist()):
            (low, high), (new_low, new_high) = before[:, place].tolist(), windows[:, one].tolist()
            met = [line[a:b] for line, a, b in zip(order, new_low, low)] + [line[a:b] for line, a, b in zip(order, high, new_high)]
            collisions[one] += np.bincount(np.concatenate(met), minlength=count).astype(np.uint8)
            everything = distance[one] >= 2
            near = np.arange(count) if everything else np.flatnonzero(collisions[one] >= least)
            near = near[ids[near] != query_ids[one]]
            if len(near) < k:
                found[one], distance[one] = near, min(2, 2 * distance[one])
                if not everything:
                    unsettled.append(one)
                continue
            scores = vectors[near] @ queries[one]
            worst = _best(scores, k)
            apart = np.sqrt(max(0.0, 2 - 2 * worst / (longest * query_lengths[one])))
            found[one] = near[scores >= worst - 1e-9 * longest * query_lengths[one]]
            if apart > distance[one] and not everything:
                distance[one] = apart
                unsettled.append(one)
        active = np.array(unsettled, np.int64)
    return found


def _search_blocks(k: int):
    def apply(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        query_ids, found_ids, scores = [], [], []
        if vectors.num_rows and queries.num_rows:
            sides = [side.column("vector").combine_chunks().flatten().to_numpy().reshape(side.num_rows, -1) for side in (vectors, queries)]
            ids, asked = vectors.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
            for query, own, rows in zip(sides[1], asked.tolist(), search(sides[0], ids, sides[1], asked, k)):
                exact = (sides[0][rows] * query).sum(axis=1)  # equal vectors get equal scores
                first = np.lexsort((ids[rows], -exact))[:k]
                query_ids.append(np.full(len(first), own))
                found_ids.append(ids[rows[first]])
                scores.append(exact[first])
        columns = [np.concatenate(c) if c else [] for c in (query_ids, found_ids, scores)]
        types = [pa.int64(), pa.int64(), pa.float64()]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["query_id", "vec_id", "score"])

    return apply


def _usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    rows = rows.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))
    return rows.where(finite & F.exists("vector", lambda c: c != 0) & F.col("vec_id").isNotNull())


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors found with the largest inner product with each query.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to
    the smaller id.  A query has fewer rows only if there are fewer other
    vectors of its length.  A few near vectors may be missed; scores are exact.

    Vectors that are null, zero, or hold null or non-finite components, and
    rows without an id, take no part on either side.  A query isn't compared
    with rows of its own id.  Repeated rows count as often as they occur; of
    queries that share an id, the one with the largest vector is asked.  Empty
    tables give no rows.
    """
    vectors = stored(_usable(vectors, id_col, vector_col), "search_vectors")
    queries = _usable(queries, id_col, vector_col).groupBy("vec_id").agg(F.max("vector").alias("vector"))
    queries = stored(queries, "search_queries")
    across = max(1, -(-vectors.count() // BLOCK_VECTORS))
    down = max(1, -(-queries.count() // BLOCK_QUERIES))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row in one of ``blocks`` blocks, once for each block of the other side."""
        block = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        rows = rows.withColumn(own, block).withColumn(other, every).withColumn("length", F.size("vector"))
        return rows.repartition(across * down, *keys)

    keys = ["across", "down", "length"]
    blocks = dealt(vectors, "across", across, "down", down).groupBy(*keys)
    found = blocks.cogroup(dealt(queries, "down", down, "across", across).groupBy(*keys)).applyInArrow(_search_blocks(k), FOUND_SCHEMA)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth row of the ``embeddings`` table."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
