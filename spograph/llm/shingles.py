"""Word shingles of whole texts, hashed in bulk from an Arrow string column.

Words are runs of characters other than ASCII white space (tab to carriage
return, and blank), compared without regard to the case of A-Z.  A text's
shingles are its runs of ``width`` consecutive words; a shorter text has one
shingle, the whole sequence.  Null and blank texts have none.

Everything works on the column's UTF-8 bytes with numpy, so the cost for a
byte is constant and no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
#: Bytes handled at once: about 40 bytes of temporary arrays for each.
BLOCK_BYTES = 4 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets into them) for runs of whole texts or binary values.

    A run holds at most ``limit`` bytes unless a single text is longer.  Null
    texts have no bytes.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block in order, and each row's offsets into them."""
    size = len(data)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    begins = ~blank
    begins[1:] &= blank[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] = ~blank[edges]
    ends = ~blank
    ends[:-1] &= blank[1:]
    last = edges[1:] - 1
    ends[last] = ~blank[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lower = data + np.uint8(32) * ((data >= 65) & (data <= 90)).astype(np.uint8)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, size), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _powers(_INVERSE, size)[start] + (end - start).astype(np.uint64))
    return hashes, np.searchsorted(start, offsets)


def shingle_hashes(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of a block in order, repeats included, and row offsets into them."""
    counts = np.diff(rows)
    shingles = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(shingles)])
    first = np.repeat(rows[:-1] - offsets[:-1], shingles) + np.arange(offsets[-1])
    length = np.repeat(np.minimum(counts, width), shingles)
    out = np.full(len(first), np.uint64(width), dtype=np.uint64)
    for step in range(width):
        inside = length > step
        word = words[np.minimum(first + step, len(words) - 1)] if len(words) else out
        out = np.where(inside, mix(out * _BASE + word), out)
    return out, offsets


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in row order."""
    for _, data, offsets in text_blocks(texts):
        hashes, rows = shingle_hashes(*word_hashes(data, offsets), width)
        for begin, end in zip(rows[:-1], rows[1:]):
            yield np.unique(hashes[begin:end])
