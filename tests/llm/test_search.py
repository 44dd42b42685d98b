"""Ranked search, held against the scores of all documents.  All texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np

from tillbook.llm.search import ranked_documents, terms


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in
            re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def scores_of_all(docs, items, top):
    held = {i: Counter(plain_terms(text)) for i, text in docs}
    having = Counter(term for words in held.values() for term in words)
    n = sum(1 for words in held.values() if words)
    total = sum(words.total() for words in held.values())
    out = set()
    for item, text in items:
        found = []
        for i, words in held.items():
            score = 0
            for term in plain_terms(text):
                tf = words[term]
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * having[term] + 1)))
                length = 100 - 75 + 75 * words.total() * n // total
                score += weight * (1000000000 * tf // (1000 * tf + 8 * length))
            if score > 0:
                found.append((-score, i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:top], 1)}
    return out


def test_terms():
    text = "Ünï-CÖDE_x9 \x00漢字\x7f\x85 a.B\nÉ"
    assert [t.decode() for t in terms(text)] == plain_terms(text)
    assert terms(None) == []


def test_best_documents_match_scores_of_all(spark, documents):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(60)]
    odds = [1 / (i + 1) for i in range(60)]
    docs = [(i, " ".join(rng.choices(words, odds, k=rng.choice([1, 5, 30, 200]))))
            for i in range(0, 900, 3)]
    docs += [(i + 1, text) for i, text in docs[:40]] + [(2, None), (5, ""), (8, "... !"),
                                                        (11, "w0 " * 30_000)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 4, 25])))) for i in range(25)]
    items += [(100, docs[7][1].upper()), (101, None), (102, "unseen words"), (103, "w0 W0 unseen")]
    expected = scores_of_all(docs, items, 10)
    queries = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(docs + [(None, "w1 w2")]).repartition(3)
    for options in ({}, {"postings": 50, "block": 10}):
        rows = ranked_documents(docs, queries, **options).collect()
        assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected
    assert ranked_documents(docs, queries.limit(0)).collect() == []
    assert ranked_documents(docs.limit(0), queries).collect() == []
    assert np.unique([r["rank"] for r in rows]).max() == 10
