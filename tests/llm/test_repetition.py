"""Periodic runs of words, held against a search over all periods.  All texts are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from tillbook.llm import queries
from tillbook.llm.repetition import numbered_words, periodic_runs, runs_of


def all_runs(words, least=24):
    """Start, length and period of every run, by comparing words at every lag."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        first = 0
        while first < len(words) - period:
            end = first
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - first + period >= max(least, 3 * period):
                found.setdefault((first, end + period - first), period)
            first = max(end, first + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_text(rng):
    words = []
    while len(words) < rng.choice([10, 100, 400]):
        unit = [rng.choice("abcdefghij"[:rng.choice([2, 3, 10])]) for _ in range(rng.randint(1, 90))]
        words += (unit * 6)[:rng.randint(1, 6 * len(unit))]
    return " ".join(words)


def test_runs_match_a_search_over_all_periods():
    rng = random.Random(3)
    for _ in range(150):
        texts = [made_up_text(rng) for _ in range(3)]
        _, word, begin = numbered_words(texts)
        expected = [(start + begin[i], start + length + begin[i], period)
                    for i, text in enumerate(texts)
                    for start, length, period in all_runs(text.split())]
        assert [tuple(run) for run in runs_of(word, begin)] == expected


def test_long_period_in_a_long_text():
    rng = random.Random(4)
    unit = [str(rng.random()) for _ in range(7001)]
    _, word, begin = numbered_words(["x y", " ".join(["before"] + unit * 3 + unit[:5] + ["after"])])
    assert runs_of(word, begin).tolist() == [[4, 4 + 3 * 7001 + 5, 7001]]


def test_runs_of_odd_texts(documents):
    texts = [None, "", " \n\t ", "one", "a " * 24, "a " * 23, "x y\x1cz " * 30,
             "start " + "a b\tc\n" * 9 + "a stop"]
    docs = documents([(i, text) for i, text in enumerate(texts)] + [(None, "b " * 30)])
    found = {r["doc_id"]: r["found"] for r in docs.select(
        "doc_id", periodic_runs(F.col("text")).alias("found")).collect()}
    runs = {i: [tuple(run) for run in f["runs"]] for i, f in found.items()}
    assert runs == {0: [], 1: [], 2: [], 3: [], 4: [(0, 24, 1)], 5: [], 6: [(0, 30, 1)],
                    7: [(1, 28, 3)], None: [(0, 30, 1)]}
    assert found[0]["collapsed"] == found[2]["collapsed"] == ""
    assert found[4]["collapsed"] == "a" and found[7]["collapsed"] == "start a b c stop"
    assert docs.limit(0).select(periodic_runs(F.col("text"))).collect() == []


def test_run_with_most_periods(documents):
    twice = "a b c " * 9 + "- " + "d " * 27 + "+ " + "e f g " * 9
    rows = queries.repetition_in_documents(documents([(1, twice), (2, None)])).collect()
    assert [tuple(r)[:6] for r in rows] == [(1, 3, 28, 27, 1, 27000), (2, 0, *[None] * 4)]
    assert np.unique([len(r["runs_sha256"]) for r in rows]).tolist() == [64]
