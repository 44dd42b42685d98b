"""Words of many texts at once, as numpy arrays.

Texts are lower-cased and laid end to end as code points; a word is a run of
letters and digits.  Word hashes are polynomial in the code points, so one
running sum gives the hash of every word without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
# Texts are worked on in runs of about this many characters, which bounds memory.
RUN_CHARS = 1_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: similar inputs give unrelated outputs."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def letters_and_digits() -> np.ndarray:
    """For every code point, whether it belongs to a word."""
    return np.fromiter((chr(i).isalnum() for i in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=1)
def _code_values() -> np.ndarray:
    return mix(np.arange(1, 0x110001, dtype=np.uint64) * _BASE)


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_runs(texts, limit: int = RUN_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Cut a column of texts into runs of about ``limit`` characters.

    Yields the position of the first text and the texts (a missing one is
    empty).  A text is never cut: one longer than ``limit`` is a run by itself.
    """
    first, run, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text if isinstance(text, str) else ""
        if run and size + len(text) > limit:
            yield first, run
            first, run, size = i, [], 0
        run.append(text)
        size += len(text)
    if run:
        yield first, run


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the lower-cased texts with a 0 after each, and each text's end."""
    texts = [t.lower() for t in texts]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    codes = np.frombuffer(("\0".join(texts) + "\0").encode("utf-32-le", "surrogatepass"),
                          np.uint32)
    return codes, np.cumsum(lengths)


def word_bounds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) of every word."""
    inside = letters_and_digits()[codes]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    return edges[::2], edges[1::2]


def word_hashes(texts: list[str],
                beginnings: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """The number of the text that each word is in, and the word's 64-bit hash.

    For every length in ``beginnings``, the beginnings of longer words follow as words.
    """
    codes, ends = code_points(texts)
    start, end = word_bounds(codes)
    longer = [(start[end - start > n], n) for n in beginnings]
    end = np.concatenate([end, *[first + n for first, n in longer]])
    start = np.concatenate([start, *[first for first, _ in longer]])
    size = 1 << max(20, int(len(codes) - 1).bit_length())
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(_code_values()[codes] * _powers(int(_BASE), size)[:len(codes)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _powers(int(_BASE_INVERSE), size)[start])
    return np.searchsorted(ends, start, "right"), hashes


def shingles(texts: list[str], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 64-bit hash of every run of ``width`` words.

    A text of fewer words has one shingle of all its words; one without words has none.
    """
    doc, word = word_hashes(texts)
    words = np.bincount(doc, minlength=len(texts))
    place = np.arange(len(doc)) - (np.cumsum(words) - words)[doc]
    out = np.zeros(len(doc), np.uint64)
    for i in range(min(width, len(doc))):
        step = word[i:] * _powers(int(_BASE), 1 << 20)[i + 1]
        out[:len(out) - i] += np.where(doc[i:] == doc[:len(doc) - i], step, np.uint64(0))
    keep = place < np.maximum(words - width + 1, 1)[doc]
    return doc[keep], mix(out[keep])
