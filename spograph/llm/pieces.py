"""Pieces of texts that can be tokenized alone, with a memory of those met before."""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain

#: No token of a tokenizer that splits at white space crosses such a place.
CUTS = re.compile(r" (?=\S)")
#: Where white space follows a blank, which :func:`str.split` can't tell from a cut.
BLANK_RUNS = re.compile(r" \s")
#: Pieces that a Python worker remembers, about 220 bytes each; later ones are encoded each time.
REMEMBERED = 300_000


def cut(text: str) -> list[str | tuple[str]]:
    """Pieces of a text: the first as a tuple, the others without the blank before them."""
    pieces: list = CUTS.split(text) if BLANK_RUNS.search(text) else text.split(" ")
    pieces[0] = (pieces[0],)
    return pieces


class PieceEncoder:
    """Encodes whole texts, calling ``encode_new`` once for all pieces not remembered."""

    def __init__(self, encode_new: Callable[[list[str]], list[bytes]], remembered: int = REMEMBERED):
        self.encode_new, self.remembered = encode_new, remembered
        self.known: dict[str | tuple[str], bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        documents, known = [cut(text) for text in texts], self.known
        room = len(known) < self.remembered
        new = list(set(chain.from_iterable(documents)).difference(known))
        known.update(zip(new, self.encode_new([p[0] if isinstance(p, tuple) else " " + p for p in new])))
        encoded = [b"".join(map(known.__getitem__, pieces)) for pieces in documents]
        if not room:
            for piece in new:
                del known[piece]
        return encoded
