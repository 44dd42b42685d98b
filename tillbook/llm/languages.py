"""Languages of texts and of the spans in mixed texts.

Every word gets a score for every language from its letters and their neighbours.
The script of a word narrows the languages that it can belong to.  A Viterbi search
then labels the words of a text so that the sum of their scores, less a penalty for
every change of language, is largest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.words import text_runs

# First and last code point of the letters of a script.
SCRIPTS = (
    ("latin", 0x41, 0x24F), ("greek", 0x370, 0x3FF), ("cyrillic", 0x400, 0x52F),
    ("armenian", 0x530, 0x58F), ("hebrew", 0x590, 0x5FF), ("arabic", 0x600, 0x77F),
    ("devanagari", 0x900, 0x97F), ("bengali", 0x980, 0x9FF), ("tamil", 0xB80, 0xBFF),
    ("thai", 0xE00, 0xE7F), ("georgian", 0x10A0, 0x10FF), ("latin", 0x1E00, 0x1EFF),
    ("greek", 0x1F00, 0x1FFF), ("kana", 0x3040, 0x30FF), ("han", 0x3400, 0x9FFF),
    ("hangul", 0xAC00, 0xD7AF),
)
SCRIPT_NAMES = sorted({name for name, _, _ in SCRIPTS}) + ["other"]
# Letters with their neighbours are counted in this many buckets.
BUCKETS = 1 << 16
_IMPOSSIBLE = -1e4


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every code point: whether it is a letter, its lower case and its script."""
    letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    lower = np.fromiter((ord(chr(i).lower()[0]) for i in range(0x110000)), np.uint32, 0x110000)
    script = np.full(0x110000, SCRIPT_NAMES.index("other"), np.int8)
    for name, first, last in SCRIPTS:
        script[first:last + 1] = SCRIPT_NAMES.index(name)
    return letter, lower, script


@dataclass(frozen=True)
class Words:
    """Words of several texts: text number, place in the text, script, and letter buckets."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    script: np.ndarray
    first: np.ndarray
    buckets: np.ndarray


def words_of(texts: list[str]) -> Words:
    """Words are runs of letters; places are code points, ends exclusive."""
    letter, lower, script = _letters()
    codes = np.frombuffer(("\0".join(texts) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    inside = letter[codes]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    # outside of words every character counts as the same one
    known = np.where(inside, lower[codes], np.uint32(0))
    mixed = known * np.uint32(0x9E3779B1)
    mixed[1:] ^= known[:-1] * np.uint32(0x85EBCA6B)
    mixed[:-1] ^= known[1:] * np.uint32(0xC2B2AE35)
    mixed = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)
    doc = np.searchsorted(ends, start, "right")
    begin = (ends - np.diff(ends, prepend=0))[doc]
    length = end - start
    return Words(doc, start - begin, end - begin, script[codes[start]],
                 np.cumsum(length) - length, mixed[inside])


def viterbi(score: np.ndarray, doc: np.ndarray, penalty: float) -> np.ndarray:
    """The label of every word: largest sum of scores less ``penalty`` for each change.

    ``doc`` numbers the texts in order.  A word that prefers its best label by more
    than two changes cost has that label on every best path.  Texts are cut at such
    words, and all parts are searched at once, word by word.
    """
    words, labels = score.shape
    if labels < 2 or not words:
        return np.zeros(words, np.int64)
    top = np.partition(score, labels - 2, axis=1)
    certain = top[:, -1] - top[:, -2] > 2 * penalty
    opens = np.append(True, doc[1:] != doc[:-1])
    start = np.flatnonzero(opens | certain)
    follows = np.append(start[1:], words)
    # a part ends with the certain word that the next one starts with
    shared = np.append(~opens[start[1:]], False)
    length = follows - start + shared
    order = np.argsort(-length, kind="stable")
    start, length = start[order], length[order]
    open_at = np.searchsorted(-length, -np.arange(1, length[0] + 1), "right")
    value = score[start].copy()
    steps = []
    for step in range(1, int(length[0])):
        now = value[:open_at[step]]
        source = now.argmax(axis=1)
        moved = now[np.arange(len(now)), source][:, None] - penalty
        stays = now >= moved
        steps.append((source.astype(np.int8), stays))
        value[:len(now)] = np.where(stays, now, moved) + score[start[:len(now)] + step]
    label = np.zeros(words, np.int64)
    at = value.argmax(axis=1)
    for step in range(int(length[0]) - 1, 0, -1):
        n = open_at[step]
        label[start[:n] + step] = at[:n]
        source, stays = steps[step - 1]
        at[:n] = np.where(stays[np.arange(n), at[:n]], at[:n], source)
    label[start] = at
    return label


@dataclass(frozen=True)
class LanguageModel:
    """Languages, log chance of every letter bucket in each, and the scripts of each."""

    languages: list[str]
    chances: np.ndarray
    written: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        if not len(words.doc):
            return np.zeros((0, len(self.languages)), np.float32)
        score = np.add.reduceat(self.chances[words.buckets], words.first, axis=0)
        possible = self.written[words.script]
        # a script that no known language uses says nothing
        return np.where(possible | ~possible.any(axis=1, keepdims=True), score,
                        np.float32(_IMPOSSIBLE))


def _letter_counts(frames: Iterator[pd.DataFrame], languages: list[str]):
    """Counts of letter buckets and scripts in each language, once for every task."""
    buckets = np.zeros((len(languages), BUCKETS), np.int64)
    scripts = np.zeros((len(languages), len(SCRIPT_NAMES)), np.int64)
    for frame in frames:
        number = frame["lang"].map(languages.index).to_numpy(np.int64)
        for first, texts in text_runs(frame["text"]):
            words = words_of(texts)
            own = number[first + words.doc]
            length = words.end - words.start
            np.add.at(scripts, (own, words.script), length)
            for language in np.unique(own):
                buckets[language] += np.bincount(
                    words.buckets[np.repeat(own == language, length)], minlength=BUCKETS)
    for what, counts in (("letters", buckets), ("scripts", scripts)):
        language, bucket = np.nonzero(counts)
        yield pd.DataFrame({"what": what, "language": language, "bucket": bucket,
                            "n": counts[language, bucket]})


def fit_languages(docs: DataFrame, max_texts: int = 20_000,
                  min_share: float = 0.01) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; rows without either are left out.

    About ``max_texts`` different texts of each language are used at most, chosen by their
    hash, so that rare languages are learned at every size.  A language is written in the
    scripts that hold at least ``min_share`` of its letters.
    """
    known = docs.where("text is not null and lang is not null").select(
        F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    texts = (known.select("lang", F.xxhash64("text").alias("h")).distinct()
             .groupBy("lang").agg(F.count("*").alias("n")).collect())
    languages = sorted(row["lang"] for row in texts)
    # hashes are spread evenly, so a share of their range holds that share of the texts
    parts = 1 << 40
    limits = known.sparkSession.createDataFrame(
        [(row["lang"], -(-parts * max_texts // max(row["n"], max_texts))) for row in texts],
        "lang string, below long")
    sample = (known.join(F.broadcast(limits), "lang")
              .where(F.pmod(F.xxhash64("text"), F.lit(parts)) < F.col("below"))
              .select("text", "lang").distinct())
    counts = (sample.mapInPandas(lambda frames: _letter_counts(frames, languages),
                                 "what string, language int, bucket int, n long")
              .groupBy("what", "language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    letters, scripts = np.full((BUCKETS, len(languages)), 0.1), np.zeros(
        (len(SCRIPT_NAMES), len(languages)))
    for what, table in (("letters", letters), ("scripts", scripts)):
        part = counts[counts["what"] == what]
        table[part["bucket"].astype(int), part["language"].astype(int)] += part["n"].astype(float)
    chances = np.log(letters / letters.sum(axis=0)).astype(np.float32)
    return LanguageModel(languages, chances, scripts >= min_share * np.maximum(
        scripts.sum(axis=0), 1))


def _labelled(texts: list[str], model: LanguageModel, penalty: float) -> pd.DataFrame:
    words = words_of(texts)
    label = viterbi(model.word_scores(words), words.doc, penalty)
    count = len(model.languages)
    letters = np.bincount(words.doc * count + label, words.end - words.start,
                          len(texts) * count).reshape(-1, count)
    total, best = letters.sum(axis=1), letters.argmax(axis=1)
    new = np.flatnonzero(np.append(True, (np.diff(words.doc) != 0) | (np.diff(label) != 0))
                         [:len(label)])
    last = np.append(new[1:], len(label)) - 1
    spans: list[list[dict]] = [[] for _ in texts]
    for doc, start, end, language in zip(words.doc[new].tolist(), words.start[new].tolist(),
                                         words.end[last].tolist(), label[new].tolist()):
        spans[doc].append({"start": start, "end": end, "lang": model.languages[language]})
    return pd.DataFrame({
        "lang": [model.languages[i] if n else "und" for i, n in zip(best, total)],
        "score": letters.max(axis=1) / np.maximum(total, 1), "spans": spans})


def languages(text: Column, model: LanguageModel, penalty: float = 12.0) -> Column:
    """Main language of a text, its share of the letters, and the spans of all languages.

    A missing text, one without letters, and every text if no language was learned
    is ``und`` with a score of 0 and no spans.
    """
    @F.pandas_udf("lang string, score double, "
                  "spans array<struct<start: int, end: int, lang: string>>")
    def find(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for column in columns:
            none = pd.DataFrame({"lang": "und", "score": 0.0, "spans": [[] for _ in column]})
            parts = [_labelled(texts, model, penalty) for _, texts in text_runs(column)
                     if model.languages]
            yield pd.concat(parts, ignore_index=True) if parts else none
    return find(text.cast("string"))
