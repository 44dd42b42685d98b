"""Byte-pair encoding and decoding with a given tokenizer file.

The merges of a word are found with a segment tree over the ranks of its adjacent
pairs.  The root is the lowest rank, the leftmost one if several are equal; a merge
changes three leaves and the nodes above them.  A word of ``n`` characters so takes
``n log n`` steps, also if it is very long.

A tokenizer file has the JSON form of the ``tokenizers`` library.  Its white space
must only separate words, as in vocabularies with word ends; then a text can be cut
at white space and the result for every piece kept for later texts.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# The ids of so many different words are kept in a Python worker.
KEPT = 700_000
_NONE = 1 << 62
# Byte-level vocabularies write a byte as the character of that number; those without
# a visible one get the numbers from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(sorted({*range(256)} - {*_VISIBLE}))}
# str.split() also cuts at these four, which are no white space in Unicode.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_PIECE = re.compile("[^\t-\r \x85\xa0  -     　]+")


def is_latin(text: str) -> bool:
    """Whether all characters are among the first 256, the Latin-1 ones."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def latin_pattern(pattern: str) -> str:
    """A pattern with classes of letters, numbers and white space, for Latin-1 texts only."""
    classes = {r"\p{L}": "", r"\p{N}": ""}
    for character in map(chr, range(256)):
        group = rf"\p{{{unicodedata.category(character)[0]}}}"
        if group in classes:
            classes[group] += character
    for group, characters in classes.items():
        pattern = pattern.replace(group, characters)
    return pattern.replace(r"\s", "\t-\r \x85\xa0")


def merge_word(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Merge adjacent symbols, always the leftmost pair of the lowest rank, while any is known.

    ``merges`` gives the rank and the new symbol of a pair.
    """
    n = len(symbols)
    if n < 2:
        return symbols
    symbols = list(symbols)
    find = merges.get
    size = 1 << (n - 2).bit_length()
    # a leaf holds rank * n + place, so that equal ranks are told apart by their place
    tree = [_NONE] * (2 * size)
    node = size
    for pair in zip(symbols, symbols[1:]):
        known = find(pair)
        if known:
            tree[node] = known[0] * n + node - size
        node += 1
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    after, before = list(range(1, n + 2)), list(range(-1, n))
    while tree[1] != _NONE:
        at = tree[1] % n
        gone = after[at]
        following, previous = after[gone], before[at]
        symbols[at] = merges[symbols[at], symbols[gone]][1]
        symbols[gone] = -1
        after[at], before[following] = following, at
        # the pair that began at the symbol that is gone, the one here and the one before
        changed = [(gone, None), (at, find((symbols[at], symbols[following]))
                                  if following < n else None)]
        if previous >= 0:
            changed.append((previous, find((symbols[previous], symbols[at]))))
        for place, known in changed:
            node = size + place
            if node >= 2 * size:
                continue
            low = known[0] * n + place if known else _NONE
            while tree[node] != low:
                tree[node] = low
                if node == 1:
                    break
                beside = tree[node ^ 1]
                if beside < low:
                    low = beside
                node >>= 1
    return [s for s in symbols if s >= 0]


class WordBpe(dict):
    """Encoder and decoder of one tokenizer file; as a dict, the ids of words met so far."""

    def __init__(self, spec: str):
        super().__init__()
        parts = json.loads(spec)
        model, cuts = parts["model"], parts["pre_tokenizer"]["pretokenizers"]
        steps = [s["type"] for s in parts["normalizer"]["normalizers"] + cuts]
        if steps != ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]:
            raise ValueError(f"this tokenizer prepares its texts in another way: {steps}")
        vocabulary = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
                       for rank, (a, b) in enumerate(pairs)}
        self.vocabulary = vocabulary
        self.added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.token = {i: t for t, i in (vocabulary | self.added).items()}
        self.cut = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
                              or "(?!)")
        self.latin_words = re.compile(latin_pattern(cuts[0]["pattern"]["Regex"]))
        self.library = Tokenizer.from_str(spec)
        self.pieces: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        """The ids of a word in lower case and normal form."""
        letters = word if word.isascii() and word.isprintable() else (
            word.encode().decode("latin-1").translate(BYTE_CHARACTERS))
        symbols = [*letters[:-1], letters[-1] + self.end]
        ids = [self.vocabulary[s] for s in symbols if s in self.vocabulary]
        found = array("I", merge_word(ids, self.merges)).tobytes()
        if len(word) < 100:
            if len(self) >= KEPT:
                self.clear()
            self[word] = found
        return found

    def piece(self, piece: str) -> bytes:
        """The ids of a text without white space, prepared by the library."""
        found = self.pieces.get(piece)
        if found is None:
            found, end = b"", 0
            for added in [*self.cut.finditer(piece), None]:
                text = self.library.normalizer.normalize_str(
                    piece[end:added.start() if added else None])
                for _, (first, last) in self.library.pre_tokenizer.pre_tokenize_str(text):
                    found += self[text[first:last]]
                if added:
                    found += array("I", [self.added[added[0]]]).tobytes()
                    end = added.end()
            if len(piece) < 100:
                if len(self.pieces) >= KEPT // 4:
                    self.pieces.clear()
                self.pieces[piece] = found
        return found

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if is_latin(text) and not self.cut.search(text):
            # letters are composed already, so only their case is left to change
            return b"".join(map(self.__getitem__, self.latin_words.findall(text.lower())))
        pieces = _PIECE.findall(text) if _SEPARATORS.search(text) else text.split()
        return b"".join(map(self.piece, pieces))

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids`` joined by blanks, as the library does without a decoder."""
        return " ".join(map(self.token.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def _encoder(spec: str) -> WordBpe:
    return WordBpe(spec)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``).

    Only the caller needs the file; Spark sends its text to the executors.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode(text: Column, spec: str) -> Column:
    """The ids of a text as little-endian 32-bit integers in a binary column (null: none)."""
    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        bpe = _encoder(spec)
        return pd.Series([bpe.encode(t) if isinstance(t, str) else b"" for t in texts], dtype=object)
    return ids(text)


def decode(ids: Column, spec: str) -> Column:
    """The text of ids as :func:`encode` gives them (null: an empty text)."""
    @F.pandas_udf("string")
    def texts(column: pd.Series) -> pd.Series:
        bpe = _encoder(spec)
        return pd.Series([bpe.decode(i) if i else "" for i in column], dtype=object)
    return texts(ids)


def encoded_documents(docs: DataFrame, spec: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` for every row of ``docs``.

    A missing or empty text has no ids and decodes to an empty text.  Rows are
    worked on one by one, so repeated ones give equal rows.
    """
    ids = docs.select("doc_id", encode(F.col("text").cast("string"), spec).alias("ids"))
    return ids.withColumn("decoded", decode(F.col("ids"), spec))
