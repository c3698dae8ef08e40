"""Byte-level BPE encoding and decoding with a public tokenizer's vocabulary.

A document is cut before every blank that precedes a visible character; no
token crosses such a cut.  Pieces that a worker has met are looked up, so the
merges run once for each distinct word.  New words are merged together: an
index maps each pair of neighbouring symbols to all its positions in the words
at hand, the pair of lowest rank is merged at all its positions, and the lists
of the pairs that appear are extended.

Token ids are kept as binary: little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, DataType, StringType, StructField, StructType

from spograph.llm.pieces import PieceEncoder
from spograph.llm.shingles import text_blocks
from spograph.session import table_path

#: Words as the vocabulary's own splitting rule defines them.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Bytes of text encoded at once; a longer text is encoded alone.
BLOCK_BYTES = 4 << 20
#: Marks in the array of symbols: behind a word, and where a symbol went into the one before it.
GAP, GONE = -1, -2


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PairRanks:
    """Ranks of symbol pairs, looked up for many pairs at once in two sparse hash tables."""

    BITS = 21

    def __init__(self, pairs: np.ndarray):
        keys = self._keys(pairs[:, 0], pairs[:, 1])
        self.keys = np.append(keys, self._keys(np.array([-3]), np.array([-3])))  # no such symbols
        left, self.tables, factor = np.arange(len(keys)), [], 0x9E3779B97F4A7C15
        while len(left):  # pairs that share a place in one table go to the next
            table = np.full(1 << self.BITS, len(keys), np.int32)
            places = self._places(keys[left], factor)
            table[places] = left
            self.tables.append((factor, table))
            left, factor = left[table[places] != left], factor * 5 % 2**64

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint32)

    def _places(self, keys: np.ndarray, factor: int) -> np.ndarray:
        return ((keys ^ (keys >> np.uint64(29))) * np.uint64(factor)) >> np.uint64(64 - self.BITS)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1."""
        keys, ranks = self._keys(left, right), np.full(len(left), -1, np.int64)
        for factor, table in self.tables:
            found = table[self._places(keys, factor)]
            ranks = np.where(self.keys[found] == keys, found, ranks)
        return ranks


def _apart(places: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of places whose pairs overlap (``aaa``), those that merging from the left takes."""
    taken, blocked = [], -1
    for place, following in zip(places.tolist(), after[places].tolist()):
        if place != blocked:
            taken.append(place)
            blocked = following
    return np.array(taken, np.int64)


class ByteBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        symbols, ids = byte_symbols(), stored["model"]["vocab"]
        as_bytes = lambda token: bytes(symbols[c] for c in token)
        self.tokens = {number: as_bytes(token) for token, number in ids.items()}
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.tokens |= {number: token.encode() for token, number in self.special.items()}
        self.first = np.zeros(256, np.int64)
        for token, number in ids.items():
            if len(token) == 1:
                self.first[symbols[token]] = number
        pairs = [m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"]]
        self.merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        if len({merged for _, _, merged in self.merges}) < len(self.merges):
            raise ValueError(f"two merges in {path} give the same token, so ranks don't ascend within a word")
        self.ranks = PairRanks(np.array([pair[:2] for pair in self.merges], np.int64))
        self.splitter = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.pieces = PieceEncoder(self.encode_pieces)

    def merge_words(self, words: list[str]) -> list[bytes]:
        """Token ids of each word, by merging all words' pairs in order of rank."""
        if not words:
            return []
        text = "\0".join(words) + "\0"
        data = np.frombuffer(text.encode(), np.uint8)
        # Words lie one after another with a gap of -1 behind each, which no pair spans.
        symbol = self.first[data]
        ends = np.cumsum([len(word.encode()) + 1 for word in words]) - 1
        symbol[ends] = GAP
        size = len(symbol)
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(places: np.ndarray) -> None:
            ranks = self.ranks.find(symbol[places], symbol[after[places]])
            known = ranks >= 0
            places, ranks = places[known], ranks[known]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            edges = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            begins = [0, *edges.tolist()]
            for rank, begin, end in zip(ranks[begins].tolist(), begins, [*begins[1:], len(ranks)]):
                if rank in index:
                    index[rank].append(places[begin:end])
                else:
                    index[rank] = [places[begin:end]]
                    heapq.heappush(active, rank)

        add(np.arange(size - 1))
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            places = lists[0] if len(lists) == 1 else np.sort(np.concatenate(lists))
            left, right, merged = self.merges[rank]
            places = places[(symbol[places] == left) & (symbol[after[places]] == right)]
            if left == right:
                places = _apart(places, after)
            if not len(places):
                continue
            gone = after[places]
            beyond = after[gone]
            symbol[places], symbol[gone] = merged, GONE
            after[places], before[beyond] = beyond, places
            previous = before[places]
            # A pair of two merged neighbours would be found from both sides.
            add(np.concatenate([places, previous[(previous >= 0) & (symbol[previous] != merged)]]))
        kept = symbol >= 0
        ids = symbol[kept].astype("<u4").tobytes()
        stops = (np.cumsum(kept)[ends] * 4).tolist()
        return [ids[begin:end] for begin, end in zip([0, *stops], stops)]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Token ids of pieces of text, special tokens' strings included as their tokens."""
        split = [self._words_of(piece) for piece in pieces]
        new = list({word for words in split for word in words if word not in self.special})
        known = dict(zip(new, self.merge_words(new)))
        known |= {text: np.array([number], "<u4").tobytes() for text, number in self.special.items()}
        return [b"".join([known[word] for word in words]) for words in split]

    def _words_of(self, piece: str) -> list[str]:
        if not self.special or not self.splitter.search(piece):
            return WORDS.findall(piece)
        words, begin = [], 0
        for found in self.splitter.finditer(piece):
            words += [*WORDS.findall(piece[begin : found.start()]), found[0]]
            begin = found.end()
        return words + WORDS.findall(piece[begin:])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of whole texts."""
        return self.pieces.encode(texts)

    def decode(self, ids: bytes) -> str:
        """Text of packed ids; bytes that are no UTF-8 become replacement characters."""
        tokens = self.tokens
        return b"".join([tokens[number] for number in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The tokenizer in ``path``, read once by each Python worker."""
    return ByteBpe(path)


def _mapped(df: DataFrame, column: str, outputs: dict[str, DataType], work: Callable[[pa.Array], list]) -> DataFrame:
    """``df`` with the columns ``outputs``, which ``work`` makes from ``column`` block by block."""
    schema = StructType([*[f for f in df.schema if f.name not in outputs], *[StructField(*o) for o in outputs.items()]])
    types = [to_arrow_type(kind) for kind in outputs.values()]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(column)
            for first, _, offsets in text_blocks(batch.column(at), BLOCK_BYTES):
                part = batch.slice(first, len(offsets) - 1)
                made = [pa.array(*made) for made in zip(work(part.column(at)), types)]
                kept = {n: part.column(i) for i, n in enumerate(part.schema.names) if n not in outputs}
                yield pa.RecordBatch.from_pydict(kept | dict(zip(outputs, made)))

    return df.mapInArrow(apply, schema)


def encode(docs: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add the token ids of each whole text as packed binary.

    ``tokenizer`` is the path of the vocabulary file, readable on every
    executor.  Null and empty texts get no ids (an empty value).  An existing
    column named ``ids_col`` is replaced.
    """
    return _mapped(docs, text_col, {ids_col: BinaryType()}, lambda texts: [_encoded(tokenizer, texts)])


def decode(docs: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the text of packed token ids; null ids count as none."""
    work = lambda ids: [[load(tokenizer).decode(x or b"") for x in ids.to_pylist()]]
    return _mapped(docs, ids_col, {text_col: StringType()}, work)


def encode_and_decode(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Add ``ids`` and ``decoded``, the text that the ids give, in one pass over the texts."""

    def work(texts: pa.Array) -> list:
        ids = _encoded(tokenizer, texts)
        return [ids, [load(tokenizer).decode(x) for x in ids]]

    return _mapped(docs, text_col, {"ids": BinaryType(), "decoded": StringType()}, work)


def _encoded(tokenizer: str, texts: pa.Array) -> list[bytes]:
    return load(tokenizer).encode(texts.fill_null("").to_pylist())


def round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode the ``documents`` table: token counts, and digests of the ids and of the text they give."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return encode_and_decode(docs, tokenizer).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
