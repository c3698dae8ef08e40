"""Near-duplicate documents by SuperMinHash signatures, banding and full comparison.

1. Texts with the same shingle set form one class, stood for by its smallest id.
2. Each class's signature is cut into bands; classes that agree in a band meet
   in a bucket.  Three slots a band and 21 bands miss a pair at a similarity of
   0.8 with a chance below one in a million.
3. The class that shares most buckets leads each bucket, and all classes of
   buckets with the same leader form a court.  Courts are compared on full
   shingle sets in blocks of bounded size, each with the leader in it.
4. Where a court of several blocks isn't connected yet, the classes outside the
   leader's component are compared with every block of the court.

So all pairs that share a bucket are compared unless they are known to be
connected, no task holds more than two blocks at once, and only the links that
connect are passed on, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spograph.llm.components import components
from spograph.llm.shingles import mix, shingle_hashes, shingle_sets, text_blocks, word_hashes
from spograph.llm.superminhash import band_keys, signatures
from spograph.session import stored, table_path

BANDS, SLOTS = 21, 63
#: Classes of a court that are compared with each other at once.
BLOCK = 128


def _features(texts: DataFrame, width: int) -> DataFrame:
    """Set size, a 128-bit fingerprint of the set, and band keys of each text."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                hashes, rows = shingle_hashes(*word_hashes(data, offsets), width)
                sets = [np.unique(hashes[begin:end]) for begin, end in zip(rows[:-1], rows[1:])]
                sizes = np.array([len(one) for one in sets])
                elements, rows = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)])
                keys = band_keys(signatures(elements, rows, SLOTS), BANDS).view(np.int64)
                sums = [np.concatenate([[0], np.cumsum(mix(elements + np.uint64(salt)))]).astype(np.uint64) for salt in (1, 2)]
                prints = [(one[rows[1:]] - one[rows[:-1]]).view(np.int64) for one in sums]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(sizes)),
                        pa.array(sizes, pa.int64()),
                        *map(pa.array, prints),
                        pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.reshape(-1)),
                    ],
                    ["doc_id", "n_shingles", "print_1", "print_2", "bands"],
                )

    schema = "doc_id bigint, n_shingles bigint, print_1 bigint, print_2 bigint, bands array<bigint>"
    return texts.mapInArrow(apply, schema)


def _sets(texts: DataFrame, width: int) -> DataFrame:
    """Each text's full shingle set as packed 64-bit hashes."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [one.tobytes() for one in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], ["doc", "elements"])

    return texts.mapInArrow(apply, "doc bigint, elements binary")


def connecting_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Fewest links that connect the sets whose Jaccard similarity is at least ``percent`` / 100."""
    sizes = np.array([len(one) for one in sets])
    if len(sets) <= 8:
        shared = np.zeros((len(sets), len(sets)), np.int64)
        for i, one in enumerate(sets):
            for j in range(i):
                if 100 * min(sizes[i], sizes[j]) >= percent * max(sizes[i], sizes[j]):
                    shared[i, j] = len(np.intersect1d(one, sets[j], assume_unique=True))
    else:
        shared = _shared_counts(sets, sizes)
    near = 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)
    return spanning_links(near)


def spanning_links(near: np.ndarray) -> list[tuple[int, int]]:
    """Fewest of the links in a symmetric table that connect the same members (union-find)."""
    root, links = list(range(len(near))), []

    def find(one: int) -> int:
        while root[one] != one:
            root[one] = one = root[root[one]]
        return one

    for i, j in zip(*(side.tolist() for side in np.nonzero(np.tril(near, -1)))):
        a, b = find(i), find(j)
        if a != b:
            root[max(a, b)] = min(a, b)
            links.append((i, j))
    return links


def _shared_counts(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Sizes of all intersections, from products of incidence matrices a slice of elements at a time."""
    elements, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(elements, kind="stable")
    elements, owners = elements[order], owners[order]
    column = np.concatenate([[0], np.cumsum(elements[1:] != elements[:-1])])
    common = np.bincount(column)[column] > 1
    column, owners = column[common], owners[common]
    shared = np.zeros((len(sets), len(sets)), np.float64)
    if len(column):
        column = np.concatenate([[0], np.cumsum(column[1:] != column[:-1])])
        for begin in range(0, int(column[-1]) + 1, 8192):
            low, high = np.searchsorted(column, [begin, begin + 8192])
            table = np.zeros((len(sets), 8192), np.float32)
            table[owners[low:high], column[low:high] - begin] = 1
            shared += table @ table.T
    return np.rint(shared).astype(np.int64)


def _block_links(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare the documents ``doc`` of each ``leader`` and ``block`` on their full sets."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, docs, held = None, [], []

        def found() -> pa.RecordBatch:
            links = connecting_links(held, percent)
            ends = [pa.array([docs[link[side]] for link in links], pa.int64()) for side in (0, 1)]
            return pa.RecordBatch.from_arrays(ends, ["a", "b"])

        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("leader", "block", "doc", "elements")]
            for leader, block, doc, elements in zip(*columns):
                if key != (leader, block):
                    if len(docs) > 1:
                        yield found()
                    key, docs, held = (leader, block), [], []
                docs.append(doc)
                held.append(np.frombuffer(elements, np.uint64))
        if len(docs) > 1:
            yield found()

    together = blocks.join(sets.hint("merge"), "doc").repartition("leader", "block").sortWithinPartitions("leader", "block")
    return together.select("leader", "block", "doc", "elements").mapInArrow(apply, "a bigint, b bigint")


def _dealt(doc: str, blocks: str) -> F.Column:
    return F.pmod(F.xxhash64(doc), F.col(blocks)).cast("int")


def _courts(classes: DataFrame) -> DataFrame:
    """Leaders with the classes that share a bucket they lead: ``leader``, ``doc``, ``members``."""
    rows = classes.select("doc", F.explode("bands").alias("key"))
    sizes = stored(rows.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "near_buckets")
    shared = stored(rows.join(sizes, "key"), "near_members")
    weights = stored(shared.groupBy("doc").agg(F.sum("size").alias("weight")), "near_weights")
    first = F.max(F.struct("weight", (-F.col("doc")).alias("doc")))
    leaders = stored(
        shared.join(weights, "doc").groupBy("key").agg((-first["doc"]).alias("leader")), "near_leaders"
    )
    courts = stored(shared.join(leaders, "key").select("leader", "doc").distinct(), "near_courts")
    members = stored(courts.groupBy("leader").agg(F.count(F.lit(1)).alias("members")), "near_court_sizes")
    return stored(courts.join(members, "leader"), "near_courts")


def near_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents connected by links between similar texts.

    Two texts are linked if their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100; a shorter text's only
    shingle is its whole sequence of words.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id that links reach) and ``kept`` (that id is its own).

    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows that repeat an id are one document, near to whatever one of its texts
    is near to.  A row without an id is linked with nothing, has no component
    and is kept.  An empty table gives an empty one.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    features = stored(_features(texts, width), "near_features")
    same_set = ["n_shingles", "print_1", "print_2"]
    classes = stored(
        features.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*same_set)
        .agg(F.min(F.struct("doc_id", "bands")).alias("first"))
        .select(*same_set, F.col("first.doc_id").alias("doc"), "first.bands"),
        "near_classes",
    )
    courts = _courts(classes)
    compared = courts.select(F.col("doc").alias("doc_id")).distinct()
    sets = stored(_sets(texts.join(stored(compared, "near_compared").hint("merge"), "doc_id", "left_semi"), width), "near_sets")

    blocks = courts.withColumn("blocks", F.ceil(F.col("members") / BLOCK).cast("int"))
    own = F.when(F.col("doc") == F.col("leader"), F.sequence(F.lit(0), F.col("blocks") - 1))
    blocks = blocks.withColumn("block", F.explode(F.coalesce(own, F.array(_dealt("doc", "blocks")))))
    links = stored(_block_links(blocks, sets, percent), "near_links")
    groups = stored(components(links), "near_components")
    rest = _unconnected(courts.where(F.col("members") > BLOCK), groups)
    if not rest.isEmpty():
        groups = stored(components(links.unionByName(_block_links(rest, sets, percent))), "near_components")

    found = stored(
        classes.join(groups, F.col("doc") == F.col("node"), "left").select(
            *same_set, F.coalesce("component", "doc").alias("component")
        ),
        "near_class_groups",
    )
    component = F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("component")), "doc_id")
    return (
        features.drop("bands")
        .join(found, same_set, "left")
        .select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
    )


def _unconnected(courts: DataFrame, groups: DataFrame) -> DataFrame:
    """Blocks that pair each class outside its leader's component with all classes of the court."""
    of = lambda node, name: groups.select(F.col("node").alias(node), F.col("component").alias(name))
    known = courts.join(of("doc", "own"), "doc", "left").withColumn("own", F.coalesce("own", "doc"))
    known = stored(known.join(of("leader", "leading"), "leader", "left"), "near_court_groups")
    outside = known.where("own <> coalesce(leading, leader)")
    counts = stored(outside.groupBy("leader").agg(F.count(F.lit(1)).alias("others")), "near_court_others")
    many = lambda column: F.ceil(F.col(column) / BLOCK).cast("int")
    dealt = known.join(counts, "leader").select(
        "leader", "doc", (F.col("own") != F.coalesce("leading", "leader")).alias("asks"), many("others").alias("rows"), many("members").alias("columns")
    )
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    asking = dealt.where("asks").withColumn("row", _dealt("doc", "rows")).withColumn("column", every("columns"))
    asked = dealt.withColumn("column", _dealt("doc", "columns")).withColumn("row", every("rows"))
    place = (F.col("row") * F.col("columns") + F.col("column")).alias("block")
    both = asking.select("leader", "doc", place).unionByName(asked.select("leader", "doc", place))
    return stored(both.distinct(), "near_rest")


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its group, all columns unchanged."""
    groups = near_groups(docs, width, percent, id_col, text_col).where(~F.col("kept"))
    dropped = stored(groups.select(F.col("doc_id").alias("_dropped_id")).distinct(), "near_dropped")
    return docs.join(dropped, docs[id_col] == F.col("_dropped_id"), "left_anti")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the ``documents`` table by similar text, on shingles of four words."""
    return near_groups(spark.read.parquet(table_path(folder, "documents")), width=4)
