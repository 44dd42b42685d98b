"""Ranked lexical search: the best documents for every one of a set of queries.

1. Every document becomes its length and its counts of the terms that queries hold.
2. A task turns its documents into indexes of bounded size.  A term's posting list has
   the documents that hold it, their impact (how much one of the term's occurrences in a
   query adds to the score) and a sparse table that gives the largest impact in any range.
3. A query starts with one interval: all documents of the index.  The largest impacts of
   its terms there, summed, bound every score in the interval.  The most promising
   intervals are split first, at the document of their largest impact.  That document
   is scored, and the two sides are bounded anew.  An interval goes once its bound
   cannot reach the best documents known.
4. The best documents of all tasks are ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tillbook.session import materialized

# ASCII letters (lower-cased), ASCII digits and every other character beyond ASCII
_TERM_BYTES = bytes(ord(chr(c).lower()) if chr(c).isalnum() or c > 127 else 32
                    for c in range(128)) + bytes(range(128, 256))
# Intervals of one query that are split at a time.
_AT_ONCE = 256


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def _counted(frames: Iterator[pd.DataFrame], number: dict[bytes, int]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        length, held, times = [], [], []
        for text in frame["text"]:
            words = terms(text)
            counts = Counter(map(number.get, words))
            counts.pop(None, None)
            length.append(len(words))
            held.append(np.fromiter(counts.keys(), np.int32, len(counts)))
            times.append(np.fromiter(counts.values(), np.int32, len(counts)))
        yield pd.DataFrame({"id": frame["id"], "length": length, "term": held, "times": times})


class Postings:
    """Posting lists of some documents, with range maxima of their impacts."""

    def __init__(self, ids: np.ndarray, penalty: np.ndarray, held: list, times: list):
        """``penalty`` weakens the impacts of long documents; ``held`` has each one's terms."""
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        size = [len(h) for h in held]
        key = np.concatenate(held).astype(np.int64) << 32 | np.repeat(place, size)
        order = np.argsort(key)
        count = np.concatenate(times).astype(np.int64)[order]
        # by term, then document; one more at the end stands for none
        self.key = np.append(key[order], np.iinfo(np.int64).max)
        self.doc = self.key & 0xFFFFFFFF
        self.impact = np.append(10**9 * count // (
            1000 * count + 8 * np.repeat(penalty, size)[order]), 0).astype(np.int32)
        longest = int(np.unique(key >> 32, return_counts=True)[1].max(initial=1))
        # best[k, i]: where the largest impact of the 2**k postings from i on is
        self.best = np.zeros((longest.bit_length(), len(self.key)), np.int32)
        self.best[0] = np.arange(len(self.key))
        for k in range(1, len(self.best)):
            half = 1 << k - 1
            self.best[k] = self.best[k - 1]
            self.best[k, :-half] = self._larger(self.best[k - 1, :-half], self.best[k - 1, half:])

    def _larger(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(self.impact[a] >= self.impact[b], a, b)

    def _bounds(self, first, last, weight) -> tuple[np.ndarray, np.ndarray]:
        """Bound of each interval's scores, and the document of the largest impact.

        ``first`` and ``last`` have a row for every term and a column for every interval.
        """
        level = np.maximum(np.frexp((last - first).astype(np.float64))[1] - 1, 0)
        at = self._larger(self.best[level, first],
                          self.best[level, np.maximum(last - (1 << level), 0)])
        most = np.where(last > first, weight * self.impact[at], 0)
        return most.sum(axis=0), self.doc[at[most.argmax(axis=0), np.arange(at.shape[1])]]

    def search(self, term: np.ndarray, weight: np.ndarray, top: int, score: np.ndarray,
               ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``top`` best documents, among them those given.

        ``weight`` has what each different ``term`` adds to a score, a unit of impact.
        """
        first, last = np.searchsorted(self.key, np.stack([term, term + 1]) << 32)
        there = last > first
        term, weight = term[there, None] << 32, weight[there, None]
        first, last = first[there, None], last[there, None]
        if not len(term):
            return score, ids
        start = np.zeros(1, np.int64)
        bound, split = self._bounds(first, last, weight)
        while True:
            # documents are in the order of their ids, the lower of which wins a tie
            least, before = (score[-1], ids[-1]) if len(score) == top else (1, math.inf)
            inside = self.ids[np.minimum(start, len(self.ids) - 1)] < before
            open_ = np.flatnonzero((bound > least) | (bound == least) & inside)
            if not len(open_):
                return score, ids
            if len(open_) > _AT_ONCE:
                open_ = open_[np.argpartition(-bound[open_], _AT_ONCE)]
            now, later = open_[:_AT_ONCE], open_[_AT_ONCE:]
            doc = split[now]
            at = np.searchsorted(self.key, term | doc)
            hit = self.key[at] == term | doc
            found = np.where(hit, weight * self.impact[at], 0).sum(axis=0)
            score, ids = np.append(score, found), np.append(ids, self.ids[doc])
            order = np.lexsort((ids, -score))[:top]
            score, ids = score[order], ids[order]
            sides = (np.hstack([first[:, now], at + hit]), np.hstack([at, last[:, now]]))
            new_bound, new_split = self._bounds(*sides, weight)
            first = np.hstack([first[:, later], sides[0]])
            last = np.hstack([last[:, later], sides[1]])
            start = np.concatenate([start[later], start[now], doc + 1])
            bound = np.append(bound[later], new_bound)
            split = np.append(split[later], new_split)


def _best(frames: Iterator[pd.DataFrame], queries: list[tuple[np.ndarray, np.ndarray]],
          documents: int, words: int, top: int, postings: int) -> Iterator[pd.DataFrame]:
    """The best documents of a task for every query, one index after the other."""
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]

    def add(part: pd.DataFrame) -> None:
        penalty = 25 + 75 * part["length"].to_numpy(np.int64) * documents // words
        index = Postings(part["id"].to_numpy(np.int64), penalty, part["term"].tolist(),
                         part["times"].tolist())
        for i, (term, weight) in enumerate(queries):
            best[i] = index.search(term, weight, top, *best[i])

    held, size = [], 0
    for frame in frames:
        total = np.cumsum(frame["term"].map(len).to_numpy())
        while len(frame):
            # as many documents as still fit, but one at least
            fit = int(np.searchsorted(total, postings - size, "right")) or int(not held)
            held.append(frame.iloc[:fit])
            size += int(total[fit - 1]) if fit else 0
            if fit < len(frame):
                add(pd.concat(held))
                held, size = [], 0
            total = total[fit:] - (total[fit - 1] if fit else 0)
            frame = frame.iloc[fit:]
    if held:
        add(pd.concat(held))
    yield pd.DataFrame({"query": np.repeat(np.arange(len(queries)), [len(s) for s, _ in best]),
                        "doc_id": np.concatenate([ids for _, ids in best]),
                        "score": np.concatenate([score for score, _ in best])})


def _blocks(items: DataFrame, block: int) -> Iterator[list[Row]]:
    rows = []
    for row in items.toLocalIterator():
        rows.append(row)
        if len(rows) == block:
            yield rows
            rows = []
    if rows:
        yield rows


def _search_block(docs: DataFrame, items: list[Row], top: int, postings: int) -> DataFrame:
    spark = docs.sparkSession
    held = [Counter(terms(row["text"])) for row in items]
    number = {term: i for i, term in enumerate(sorted(set().union(*held)))}
    counted = materialized(docs.mapInPandas(
        lambda frames: _counted(frames, number),
        "id long, length long, term array<int>, times array<int>"), "search-terms")
    documents, words = counted.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
    # at most a row for every term of the queries
    having = {r["term"]: r["count"] for r in counted.where("size(term) > 0").select(
        F.explode("term").alias("term")).groupBy("term").count().collect()}
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * having.get(i, 0) + 1)))
                       for i in range(len(number))], np.int64)
    queries = []
    for counts in held:
        term = np.array([number[t] for t in counts], np.int64)
        queries.append((term, weight[term] * np.array(list(counts.values()), np.int64)))
    found = counted.where("size(term) > 0").select("id", "length", "term", "times").mapInPandas(
        lambda frames: _best(frames, queries, documents, words, top, postings),
        "query int, doc_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= top)
    names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(items)],
                                  "query int, item_id long")
    return ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = 10, block: int = 2000,
                     postings: int = 1_000_000) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the best documents for every item.

    ``items`` (``item_id``, ``text``) are the queries.  All ``docs`` (``doc_id``, ``text``)
    are searched for ``block`` of them at a time; ``postings`` bounds an index.  A term is
    a run of ASCII letters and digits and of characters beyond ASCII; ASCII letters match
    in either case.

    A term that ``df`` of ``N`` documents with terms hold weighs
    ``w = floor(1000 * ln((2 N + 2) / (2 df + 1)))``.  Each of its occurrences in a query
    adds ``w * (10**9 * tf div (1000 * tf + 8 * m))`` to the score of a document that holds
    it ``tf`` times, with ``m = 25 + 75 * length div mean length``.  Ranks count from 1;
    of equal scores the lower ``doc_id`` comes first.  Documents with a score of 0 are left
    out, so an item has fewer than ``top`` rows, or none, if too few documents match.

    A missing text has no terms.  A document without ``doc_id`` is left out.  Rows that
    repeat an item or a document are ranked as items and documents of their own.
    """
    docs = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    found = [_search_block(docs, rows, top, postings) for rows in _blocks(items, block)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame(
        [], "item_id long, rank int, doc_id long, score long")
