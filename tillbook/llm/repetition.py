"""Runs of words that repeat with one period, and texts without the repeats.

A run is a stretch of words in which each equals the word one period later, long
enough for three periods.  Texts are worked on as arrays of word numbers:

1. Periods of up to 15 words are scanned directly: a word is compared with the one
   at each lag.
2. Longer periods are looked for at several scales.  Inside a run, the smallest hash
   of a window comes back one period later, so two neighbouring window minima that
   are equal stand one period apart.  A scale hashes as many words at once as its
   longest period, which makes equal minima inside a run exact multiples of the period.
3. Every such pair is a seed.  It is extended word by word in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.llm.words import mix, text_runs

_SCANNED = 15
_BASE = 0x9E3779B97F4A7C15


def numbered_words(texts: list[str]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """Words of each text, their numbers laid end to end, and where each text begins.

    Words are separated by ASCII white space.  A number of its own follows every text.
    """
    words = [text.encode("utf-8", "surrogatepass").split() for text in texts]
    flat = np.empty(sum(map(len, words)) + len(words), object)
    begin = np.cumsum([0, *[len(w) + 1 for w in words]])
    for i, own in enumerate(words):
        flat[begin[i]:begin[i + 1] - 1] = own
        flat[begin[i + 1] - 1] = i
    return words, pd.factorize(flat)[0].astype(np.int32), begin


def _scanned(word: np.ndarray, period: int, least: int) -> Iterator[tuple[int, int, int]]:
    """Start, end and period of every stretch of at least ``least`` words with this lag."""
    same = np.flatnonzero(word[:-period] == word[period:])
    if not len(same):
        return
    edge = np.flatnonzero(np.diff(same) != 1)
    first = same[np.append(0, edge + 1)]
    last = same[np.append(edge, len(same) - 1)]
    for i in np.flatnonzero(last - first + 1 + period >= least):
        yield int(first[i]), int(last[i]) + 1 + period, period


def _window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places whose hash is the smallest of some window of ``width`` (a power of two)."""
    low, step = hashes, 1
    while step < width:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    # a hash is a window's minimum if the largest minimum of the windows around it is itself
    edge = np.zeros(width - 1, np.uint64)
    high, step = np.concatenate([edge, low, edge]), 1
    while step < width:
        high = np.maximum(high[:-step], high[step:])
        step *= 2
    return np.flatnonzero(high == hashes)


def _seeds(word: np.ndarray, low: int, high: int) -> Iterator[tuple[int, int]]:
    """Places and periods from ``low`` to ``high`` - 1 at which a run may be."""
    size = high - 1
    width = 1 << ((2 * low - size + 1).bit_length() - 1)
    if len(word) < size + 2 * width:
        return
    powers = np.full(len(word), _BASE, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.append(np.uint64(0), np.cumsum(mix(word.astype(np.uint64) + np.uint64(1)) * powers))
    # the later of two equal stretches has the larger powers, so the earlier one is raised
    hashes = mix((sums[size:] - sums[:-size]) * powers[::-1][size - 1:])
    at = _window_minima(hashes, width)
    at = at[np.argsort(hashes[at], kind="stable")]
    apart = np.diff(at)
    pair = np.flatnonzero((apart >= low) & (apart < high) & (np.diff(hashes[at]) == 0))
    order = np.lexsort((at[pair], apart[pair]))
    place, period = at[pair][order], apart[pair][order]
    # seeds of one period that overlap lie in the same run: the first one stands for all
    fresh = (np.diff(period, prepend=-1) != 0) | (np.diff(place, prepend=-1) > size)
    yield from zip(place[fresh].tolist(), period[fresh].tolist())


def _extended(word: np.ndarray, place: int, period: int) -> tuple[int, int, int]:
    """The longest stretch around ``place`` that repeats with ``period``."""
    first, last = place, place
    size = 64
    while first:
        low = max(0, first - size)
        differs = np.flatnonzero(word[low:first] != word[low + period:first + period])
        first = low + int(differs[-1]) + 1 if len(differs) else low
        if len(differs):
            break
        size *= 2
    size, most = 64, len(word) - period
    while last < most:
        high = min(most, last + size)
        differs = np.flatnonzero(word[last:high] != word[last + period:high + period])
        last = last + int(differs[0]) if len(differs) else high
        if len(differs):
            break
        size *= 2
    return first, last + period, period


def runs_of(word: np.ndarray, begin: np.ndarray, min_words: int = 24) -> np.ndarray:
    """Start, end (exclusive) and smallest period of every run, sorted by start and period.

    ``word`` and ``begin`` are those of :func:`numbered_words`; places count in ``word``.
    """
    found = [run for period in range(1, min(_SCANNED, len(word) // 3) + 1)
             for run in _scanned(word, period, max(min_words, 3 * period))]
    low, size = _SCANNED + 1, np.diff(begin)
    while 3 * low < size.max(initial=0):
        # only texts that can hold three periods are looked at
        long = np.repeat(size > 3 * low, size)
        where, part = np.flatnonzero(long), word[long]
        for place, period in _seeds(part, low, low * 3 // 2):
            first, end, _ = _extended(part, place, period)
            if end - first >= max(min_words, 3 * period):
                found.append((int(where[first]), int(where[end - 1]) + 1, period))
        low = low * 3 // 2
    # a stretch found with several periods has the smallest of them
    smallest: dict[tuple[int, int], int] = {}
    for first, end, period in found:
        smallest[first, end] = min(period, smallest.get((first, end), period))
    return np.array(sorted((a, p, b) for (a, b), p in smallest.items()),
                    np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _periodic(texts: pd.Series, min_words: int) -> pd.DataFrame:
    out = {name: [] for name in ("start", "length", "period", "collapsed")}
    for _, part in text_runs(texts):
        words, word, begin = numbered_words(part)
        runs = runs_of(word, begin, min_words)
        owner = np.searchsorted(begin, runs[:, 0], "right") - 1
        bound = np.searchsorted(owner, np.arange(len(part) + 1))
        for i, own in enumerate(words):
            first, end, period = runs[bound[i]:bound[i + 1]].T
            first, end = first - begin[i], end - begin[i]
            if len(first):
                inside = np.zeros(len(own) + 1, np.int64)
                np.add.at(inside, first + period, 1)
                np.add.at(inside, end, -1)
                own = [own[k] for k in np.flatnonzero(np.cumsum(inside)[:-1] == 0)]
            out["start"].append(first)
            out["length"].append(end - first)
            out["period"].append(period)
            out["collapsed"].append(b" ".join(own))
    return pd.DataFrame(out)


def periodic_runs(text: Column, min_words: int = 24) -> Column:
    """A struct with the ``runs`` of a text and the text ``collapsed`` to one period of each.

    A run has ``start`` (word number from 0), ``length`` and ``period`` in words.  It has
    at least ``min_words`` words and three periods, its period is the smallest possible,
    and no neighbouring word continues it.  Runs are sorted by start, then period.
    ``collapsed`` joins by one space all words that no run repeats.

    Words are separated by ASCII white space.  A missing text counts as empty: it has no
    runs and collapses to an empty text.
    """
    found = F.pandas_udf(lambda texts: _periodic(texts, min_words),
                         "start array<long>, length array<long>, period array<long>, "
                         "collapsed binary")(text.cast("string"))
    return F.struct(F.arrays_zip(found["start"].alias("start"), found["length"].alias("length"),
                                 found["period"].alias("period")).alias("runs"),
                    found["collapsed"].cast("string").alias("collapsed"))
