"""Weighted MinHash signatures by dart throwing.

Every element of a weighted set owns a strip as wide as its weight in a plane
of (weight, rank).  Hashed darts fall on that plane with density one, each with
a coordinate of the signature.  The dart of lowest rank at a coordinate is its
value, so two sets agree there with a probability equal to their weighted
Jaccard similarity.  Only the part of the plane that is likely to hold a dart
for every coordinate is looked at, which makes the work linear in the elements
plus ``k log k`` instead of ``k`` times the elements.
"""

from __future__ import annotations

import math

import numpy as np

from tillbook.llm.words import mix

# Ranks are cut into slabs: the lowest is this wide, each other as wide as all below it.
_LOWEST = 1 / 64


def _throw(element: np.ndarray, slab: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Darts in one rank slab of strips of width one.

    Returns, for each dart, the position of its element, its rank and its 64-bit hash.
    Slabs wider than one are cut into cells of width one, so a cell holds one dart on average.
    """
    low = 0.0 if slab == 0 else _LOWEST * 2 ** (slab - 1)
    cells = max(1, int(low))
    area = _LOWEST if slab == 0 else low / cells
    source = np.repeat(np.arange(len(element)), cells)
    cell = np.tile(np.arange(cells, dtype=np.uint64), len(element))
    seed = mix(element[source] + mix(cell + np.uint64((slab + 1) << 32)))
    chance = (seed >> np.uint64(11)).astype(np.float64) * 2.0 ** -53
    term = math.exp(-area)
    at, hashes, upto, nth = [], [], term, 0
    left = np.flatnonzero(chance >= upto)
    while len(left):
        # a cell holds more than nth darts where its chance exceeds the Poisson sum up to nth
        at.append(left)
        hashes.append(mix(seed[left] + np.uint64(nth + 1)))
        nth += 1
        term *= area / nth
        upto += term
        left = left[chance[left] >= upto] if term > 1e-17 else left[:0]
    if not at:
        return np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.uint64)
    at, hashed = np.concatenate(at), np.concatenate(hashes)
    share = (hashed >> np.uint64(11)).astype(np.float64) * 2.0 ** -53
    return source[at], low + area * (cell[at].astype(np.float64) + share), hashed


def signatures(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, docs: int,
               k: int) -> np.ndarray:
    """A ``docs`` by ``k`` array of 64-bit values; a set without weight has only zeros.

    ``doc`` numbers the set that each element belongs to, with positive
    ``weight``.  No element may occur twice in a set.
    """
    strips = np.ceil(weight).astype(np.int64)
    source = np.repeat(np.arange(len(doc)), strips)
    strip = np.arange(len(source)) - (np.cumsum(strips) - strips)[source]
    width = np.minimum(weight[source] - strip, 1.0)
    owner = doc[source]
    key = mix(element[source] + mix(strip.astype(np.uint64)))
    total = np.bincount(doc, weight, minlength=docs)
    need = np.where(total > 0, (k * math.log(k) + 2 * k) / np.maximum(total, 1e-300), 0.0)
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    best = np.full(docs * k, empty)
    done, slab = total <= 0, 0
    partial = bool((weight % 1).any())
    while not done.all():
        open_ = ~done[owner]
        key, owner, width = key[open_], owner[open_], width[open_]
        at, rank, hashed = _throw(key, slab)
        if partial:
            # the lowest bits of the hash say where in the strip the dart falls
            inside = (mix(hashed) >> np.uint64(11)).astype(np.float64) * 2.0 ** -53 < width[at]
            at, rank, hashed = at[inside], rank[inside], hashed[inside]
        coordinate = (hashed & np.uint64(0xFFFFFFFF)) % np.uint64(k)
        # ranks are positive, so their bits sort as they do; the hash tells darts apart
        value = (rank.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
                 | mix(hashed) & np.uint64(0xFFFFFFFF))
        np.minimum.at(best, owner[at] * k + coordinate.astype(np.int64), value)
        due = ~done & (need <= _LOWEST * 2 ** slab)
        if due.any():
            done[due] = (best.reshape(docs, k)[due] != empty).all(axis=1)
        slab += 1
    best = best.reshape(docs, k)
    best[total <= 0] = 0
    return best
