"""Severity of toxic text by cumulative-link ordinal regression.

A text has a score ``w . x`` over its words and their beginnings.  The chance that its
grade is above ``j`` is ``sigmoid(w . x - t_j)``: all grades share the weights ``w`` and
differ only in their thresholds ``t_0 <= t_1 <= ...``.  The sum of these chances is the
expected severity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.words import text_runs, word_hashes

# Beginnings of words of these lengths are features too, as an insult has many endings.
BEGINNINGS = (4, 5)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass(frozen=True)
class SeverityModel:
    """Sorted word hashes with their weights, and one threshold for each step up in grade."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, texts: list[str]) -> np.ndarray:
        """For each text, the chance that its grade is above 0, above 1 and so on."""
        doc, word, value = word_features(texts, self.words)
        score = np.bincount(doc, self.weights[word] * value, minlength=len(texts))
        return sigmoid(score[:, None] - self.thresholds)


def word_features(texts: list[str], words: np.ndarray):
    """Text number, position in ``words`` and log(1 + count) of the known words in the texts."""
    doc, hashes = word_hashes(texts, BEGINNINGS)
    at = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
    known = words[at] == hashes if len(words) else np.zeros(len(hashes), bool)
    pair, count = np.unique(doc[known] * max(len(words), 1) + at[known], return_counts=True)
    return pair // max(len(words), 1), pair % max(len(words), 1), np.log1p(count)


def fit_ordinal(doc: np.ndarray, word: np.ndarray, value: np.ndarray, grade: np.ndarray,
                words: int, penalty: float = 1e-4, steps: int = 500):
    """Weights and thresholds by Adam on the penalised likelihood of the ordered grades.

    Weights stay at 0 or above, so no word can excuse another.
    """
    steps_up = int(grade.max(initial=0))
    if steps_up == 0:
        return np.zeros(words), np.array([50.0])
    # thresholds are the first one plus positive gaps, so they stay in order
    params = np.concatenate([np.zeros(words), [1.0], np.zeros(steps_up - 1)])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    rows = np.arange(len(grade))
    for step in range(1, steps + 1):
        gaps = np.exp(params[words + 1:])
        cuts = params[words] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(doc, params[:words][word] * value, minlength=len(grade))
        above = np.column_stack([np.ones(len(grade)), sigmoid(score[:, None] - cuts),
                                 np.zeros(len(grade))])
        chance = np.maximum(above[rows, grade] - above[rows, grade + 1], 1e-12)
        slope = above * (1 - above)
        by_score = (slope[rows, grade] - slope[rows, grade + 1]) / chance
        by_cut = np.zeros((len(grade), steps_up + 2))
        by_cut[rows, grade] -= slope[rows, grade] / chance
        by_cut[rows, grade + 1] += slope[rows, grade + 1] / chance
        by_cut = by_cut[:, 1:-1].mean(axis=0)
        ascent = np.concatenate([
            np.bincount(word, by_score[doc] * value, minlength=words) / len(grade)
            - penalty * params[:words],
            [by_cut.sum()], gaps * np.cumsum(by_cut[::-1])[::-1][1:]])
        mean = 0.9 * mean + 0.1 * ascent
        square = 0.99 * square + 0.01 * ascent ** 2
        params += 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
        params[:words] = np.maximum(params[:words], 0)
    gaps = np.exp(params[words + 1:])
    return params[:words], params[words] + np.concatenate([[0.0], np.cumsum(gaps)])


def _word_counts(frames: Iterator[pd.DataFrame]):
    """Of every word hash, the number of toxic and of other texts that hold it."""
    for frame in frames:
        toxic = frame["toxic"].to_numpy(bool)
        for first, texts in text_runs(frame["text"]):
            doc, word = word_hashes(texts, BEGINNINGS)
            order = np.lexsort((doc, word))
            doc, word = doc[order], word[order]
            new = np.append(True, (np.diff(doc) != 0) | (word[1:] != word[:-1]))[:len(doc)]
            flags = toxic[first:first + len(texts)][doc[new]]
            unique, at = np.unique(word[new], return_inverse=True)
            yield pd.DataFrame({"word": unique.view(np.int64),
                                "toxic": np.bincount(at, flags, len(unique)).astype(int),
                                "other": np.bincount(at, ~flags, len(unique)).astype(int)})


def fit_severity(docs: DataFrame, labels: DataFrame, grades: int = 3, max_labelled: int = 20_000,
                 min_texts: int = 2, certainty: float = 3.0, penalty: float = 1e-4) -> SeverityModel:
    """Fit the model on ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``docs``.

    At most ``max_labelled`` labelled rows are used, chosen by a hash of their id.
    The words are all those in at least ``min_texts`` of these texts that surely tell of a
    toxic text: their log odds are at least ``certainty`` standard errors above 0.  Words typical of clean texts are left out, so much clean text around an
    insult does not excuse it.

    The labels only say whether a text is toxic.  Toxic texts get a grade from 1
    to ``grades`` by how many of the words that are typical of toxic texts they
    hold: the grades split them into parts of about equal size.
    """
    sample = (labels.where("doc_id is not null and toxic is not null")
              .select("doc_id", (F.col("toxic") > 0).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labelled)
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    # at most max_labelled short rows, so handing them to every executor is safe
    texts = (docs.select("doc_id", F.col("text").cast("string").alias("text"))
             .join(F.broadcast(sample), "doc_id").select("text", "toxic"))
    sizes = texts.groupBy("toxic").count().collect()
    size = {row["toxic"]: row["count"] for row in sizes}
    toxic, other = size.get(True, 0), size.get(False, 0)
    if not toxic or not other:
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([50.0]))
    odds = (F.log((F.col("toxic") + 0.5) / (toxic - F.col("toxic") + 0.5))
            - F.log((F.col("other") + 0.5) / (other - F.col("other") + 0.5)))
    spread = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (toxic - F.col("toxic") + 0.5)
                    + 1 / (F.col("other") + 0.5) + 1 / (other - F.col("other") + 0.5))
    told = (texts.mapInPandas(_word_counts, "word long, toxic long, other long")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
            .where(F.col("toxic") + F.col("other") >= min_texts)
            .select("word", odds.alias("odds"), (odds / spread).alias("z"))
            .where(F.col("z") >= certainty).toPandas())
    told["word"] = told["word"].to_numpy(np.int64).view(np.uint64)
    told = told.sort_values("word")
    words = told["word"].to_numpy()

    def features(frames):
        for frame in frames:
            for first, run in text_runs(frame["text"]):
                doc, word, value = word_features(run, words)
                cuts = np.searchsorted(doc, np.arange(1, len(run)))
                yield pd.DataFrame({
                    "toxic": frame["toxic"].iloc[first:first + len(run)].array,
                    "word": np.split(word, cuts), "value": np.split(value, cuts)})

    rows = texts.mapInPandas(features, "toxic boolean, word array<int>, value array<float>")
    rows = rows.toPandas()
    doc = np.repeat(np.arange(len(rows)), rows["word"].map(len))
    word = np.concatenate(rows["word"].tolist()).astype(int)
    value = np.concatenate(rows["value"].tolist()).astype(float)
    is_toxic = rows["toxic"].to_numpy(bool)
    amount = np.bincount(doc, value, minlength=len(rows))
    cuts = np.quantile(amount[is_toxic], np.arange(1, grades) / grades)
    grade = np.where(is_toxic, 1 + np.searchsorted(np.unique(cuts), amount, "left"), 0)
    weights, thresholds = fit_ordinal(doc, word, value, grade, len(words), penalty)
    return SeverityModel(words, weights, thresholds)


def severity(text: Column, model: SeverityModel) -> Column:
    """Expected severity (``severity``) and chance of a grade above 0 (``p_toxic``) of a text.

    A missing or empty text is scored as one without known words.
    """
    @F.pandas_udf("severity double, p_toxic double")
    def score(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for column in columns:
            above = [model.above(run) for _, run in text_runs(column)]
            above = np.concatenate(above) if above else np.zeros((0, 1))
            yield pd.DataFrame({"severity": above.sum(axis=1), "p_toxic": above[:, 0]})
    return score(text.cast("string"))


def toxicity(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """``doc_id``, expected ``severity``, ``p_toxic`` and ``toxic`` of every row of ``docs``.

    A text is toxic if a grade above 0 is more likely than grade 0.
    """
    model = fit_severity(docs, labels, **options)
    scored = docs.select("doc_id", severity(F.col("text"), model).alias("s"))
    return scored.select("doc_id", "s.severity", "s.p_toxic",
                         (F.col("s.p_toxic") > 0.5).alias("toxic"))


def drop_toxic(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """``docs`` without the toxic ones."""
    model = fit_severity(docs, labels, **options)
    return docs.where(severity(docs["text"], model)["p_toxic"] <= 0.5)
