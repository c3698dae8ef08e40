"""SuperMinHash signatures of shingle sets, for many sets at once.

Each set element draws one random permutation of the signature's slots and
offers slot ``p[j]`` the value ``j + r_j`` with ``r_j`` in [0, 1); a slot keeps
its smallest offer.  Because an element's offers go to different slots, the
slots are negatively correlated and the share of equal slots estimates the
Jaccard similarity with less variance than independent hashes do.  Step ``j``
can only lower slots that still hold ``j`` or more, so a set stops as soon as
all its slots lie below ``j``: most texts stop after one or two steps.
"""

from __future__ import annotations

import numpy as np

from spograph.llm.shingles import mix

_STEP = 0xD1342543DE82EF95
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)
#: Elements whose permutations are held at once.
_PERMUTED = 1 << 20


def _offers(elements: np.ndarray, step: int, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Values and permutation targets that the elements draw in one step."""
    drawn = mix(elements + np.uint64((step + 1) * _STEP % 2**64))
    target = step + (((drawn & _LOW) * np.uint64(slots - step)) >> _HALF).astype(np.int64)
    return (np.uint64(step) << _HALF) | (drawn >> _HALF), target


def signatures(elements: np.ndarray, rows: np.ndarray, slots: int) -> np.ndarray:
    """Signatures (sets x slots, 64-bit) of sets given as concatenated elements and offsets.

    An empty set's slots all hold the largest value.
    """
    sets = len(rows) - 1
    signature = np.full((sets, slots), np.iinfo(np.uint64).max, dtype=np.uint64)
    owner = np.repeat(np.arange(sets), np.diff(rows))
    values, target = _offers(elements, 0, slots)
    np.minimum.at(signature.reshape(-1), owner * slots + target, values)
    sizes = np.diff(rows)
    open_sets = np.flatnonzero((signature.max(axis=1) >= (np.uint64(1) << _HALF)) & (sizes > 0))
    ends = np.cumsum(sizes[open_sets])
    first = 0
    while first < len(open_sets):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + _PERMUTED, side="right")))
        _finish(signature, elements, rows, open_sets[first:last])
        first = last
    return signature


def _finish(signature: np.ndarray, elements: np.ndarray, rows: np.ndarray, open_sets: np.ndarray) -> None:
    """Later steps for the sets that need them, with one permutation held per element."""
    slots = signature.shape[1]
    sizes = rows[open_sets + 1] - rows[open_sets]
    owner = np.repeat(open_sets, sizes)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    own = elements[rows[owner] + within]
    order = np.tile(np.arange(slots, dtype=np.uint16), (len(own), 1))
    for step in range(slots):
        line = np.arange(len(own))
        values, target = _offers(own, step, slots)
        slot = order[line, target]
        order[line, target] = order[:, step]
        if step:  # the first step's offers are in the signature already
            np.minimum.at(signature.reshape(-1), owner * slots + slot, values)
        going = signature.max(axis=1) >= (np.uint64(step + 1) << _HALF)
        keep = going[owner]
        if not keep.all():
            owner, own, order = owner[keep], own[keep], order[keep]
        if not len(own):
            return


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of ``slots // bands`` consecutive slots (sets x bands)."""
    width = signature.shape[1] // bands
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(signature), 1))
    for step in range(width):
        keys = mix(keys * np.uint64(_STEP) + signature[:, step : bands * width : width])
    return keys
