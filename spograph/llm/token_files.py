"""Token ids in fixed-width bit-packed files.

Documents lie in ascending order of id.  A file row is one block of whole
documents: the shard it belongs to, the tokens before it in that shard, the
documents' ids, the place of each in the block's stream, and the stream itself with every token in the fewest bits that the vocabulary needs.
The place of any token follows from its number, so a block unpacks with a few
numpy operations and a single document can be read alone.

Blocks are stored as Parquet, so Spark writes them to any storage, commits
them as a whole, and repeats the part of a lost executor.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spograph.llm.pieces import PieceEncoder
from spograph.llm.shingles import text_blocks
from spograph.session import new_output_dir, stored, table_path

#: Bytes of text in a block; a longer text has a block of its own.
BLOCK_BYTES = 4 << 20
BLOCK_SCHEMA = "shard int, start bigint, doc_ids array<bigint>, places array<bigint>, bits int, tokens binary"


def bits_for(vocabulary: int) -> int:
    """Bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each, lowest bit first."""
    every = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(every[:, :bits].reshape(-1), bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from the one numbered ``first`` on, as unsigned 32-bit integers."""
    places = np.arange(first, first + count) * bits
    low = int(places[0]) // 8 if count else 0
    high = (int(places[-1]) + bits + 7) // 8 if count else 0
    data = packed[low:high] + bytes(8)
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    shifted = windows[places // 8 - low] >> (places % 8).astype(np.uint64)
    return (shifted & np.uint64((1 << bits) - 1)).astype("<u4")


#: Pieces, and words, that a Python worker remembers.
REMEMBERED = 600_000
#: Pieces of Latin letters are split into words here as the vocabulary file says; words outside this range are rare.
BEYOND_LATIN = "\u0250"
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\t-\r a-z0-9]+")
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: How the file must normalise and split for that.
LOWER_CASE_WORDS = (
    [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}],
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
)
#: How byte-level vocabularies show the bytes that aren't printable Latin-1: as the letters from U+0100 on, in order.
HIDDEN = [byte for byte in range(256) if not (33 <= byte <= 126 or 161 <= byte <= 172 or 174 <= byte)]
SHOWN = {byte: 256 + place for place, byte in enumerate(HIDDEN)}


class WordTokenizer:
    """The tokenizers library on whole texts, run once for each distinct word.

    Texts are cut into pieces at blanks.  A new piece such as ``"Word,`` mostly
    consists of known words, so the library only gets the others.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pieces = PieceEncoder(self._encode_pieces, REMEMBERED)
        self.words: dict[str, bytes] = {}
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        steps, splits = ((rules.get(name) or {}).get(kind, [{}]) for name, kind in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers")))
        self.special = [token["content"] for token in rules["added_tokens"]]
        rule = (steps, splits[0].get("pattern", {}).get("Regex"))
        self.splits_words = rule == LOWER_CASE_WORDS and all(token.startswith("<") for token in self.special)
        self.bits = bits_for(self.tokenizer.get_vocab_size(with_added_tokens=True))

    def _words(self, piece: str) -> list[str]:
        """The words of a piece; if only the library can split it, the piece itself behind a blank, which it drops."""
        if "<" in piece and any(token in piece for token in self.special):
            return [" " + piece]
        if piece.isascii():
            return ASCII_WORDS.findall(piece.lower())
        return [" " + piece] if max(piece) >= BEYOND_LATIN else WORDS.findall(piece.lower())

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        if not self.splits_words:
            return self._encode_whole(pieces)
        split = list(map(self._words, pieces))
        room = len(self.words) < REMEMBERED
        new = set(chain.from_iterable(split)).difference(self.words)
        whole = [word for word in new if word.startswith(" ") or not word]
        self.words.update(zip(whole, self._encode_whole(whole)))
        self.words.update((word, self._encode_word(word)) for word in new.difference(whole))
        encoded = [b"".join(map(self.words.__getitem__, words)) for words in split]
        if not room:
            for word in new:
                del self.words[word]
        return encoded

    def _encode_word(self, word: str) -> bytes:
        """A lower-case word that is split from its neighbours already."""
        shown = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(SHOWN)
        ids = [token.id for token in self.tokenizer.model.tokenize(shown)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_whole(self, pieces: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        lengths = [len(e.ids) for e in encoded]
        ids = np.fromiter(chain.from_iterable(e.ids for e in encoded), "<u4", sum(lengths)).tobytes()
        ends = (np.cumsum(lengths) * 4).tolist()
        return [ids[begin:end] for begin, end in zip([0, *ends], ends)]


@lru_cache(maxsize=2)
def load(path: str) -> WordTokenizer:
    """The tokenizer in ``path``, read once by each Python worker."""
    return WordTokenizer(path)


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode whole texts and write them to ``path`` in ascending order of id.

    Each document ends with ``end_id``; null and empty texts consist of it
    alone.  Rows without an id come first, rows that repeat an id stand
    together in order of text.  An empty table gives files without blocks.
    """
    ordered = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, start = load(tokenizer), np.array([end_id], "<u4").tobytes(), 0
        for batch in batches:
            for first, _, offsets in text_blocks(batch.column("text"), BLOCK_BYTES):
                part = batch.slice(first, len(offsets) - 1)
                encoded = encoder.pieces.encode(part.column("text").fill_null("").to_pylist())
                places = np.cumsum([0, *[len(ids) // 4 + 1 for ids in encoded]])
                stream = np.frombuffer(end.join(encoded) + end, "<u4")
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": part.column("shard")[:1],
                        "start": pa.array([start], pa.int64()),
                        "doc_ids": pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                        "places": pa.array([places], pa.list_(pa.int64())),
                        "bits": pa.array([encoder.bits], pa.int32()),
                        "tokens": pa.array([pack(stream, encoder.bits)], pa.binary()),
                    }
                )
                start += len(stream)

    ordered.withColumn("shard", F.spark_partition_id()).mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read documents back: ``doc_id``, ``start`` (tokens of all documents before it) and ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    lengths = blocks.groupBy("shard").agg(F.sum(F.element_at("places", -1)).alias("length"))
    # One row for each shard, so one task can add them up.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = lengths.select("shard", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("shard_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                (row,) = batch.slice(index, 1).to_pylist()
                places = row["places"]
                ids = unpack(row["tokens"], row["bits"], 0, places[-1]).tobytes()
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": pa.array([row["shard"]] * len(row["doc_ids"]), pa.int32()),
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "place": pa.array([row["start"] + place for place in places[:-1]], pa.int64()),
                        "ids": pa.array([ids[4 * a : 4 * b] for a, b in zip(places, places[1:])], pa.binary()),
                    }
                )

    read = blocks.mapInArrow(documents, "shard int, doc_id bigint, place bigint, ids binary")
    shards = stored(shards, "token_shards")  # Spark then knows its size before it plans the join
    return read.join(shards, "shard").select("doc_id", (F.col("shard_start") + F.col("place")).alias("start"), "ids")


def written_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ``documents`` table as token files and report what they hold for each document."""
    path = new_output_dir(spark, "token_files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(spark.read.parquet(table_path(folder, "documents")), path, tokenizer, end_id=1)
    return read_tokens(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
