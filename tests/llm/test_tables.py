"""Operators that compare or spread documents and vectors.  All texts are made up."""

import random
import zlib
from collections import Counter

import numpy as np

from tillbook.llm import embeddings, near_duplicates, sharding


def parts(nodes, linked):
    """Smallest node of each connected part."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_near_duplicates_match_brute_force(documents):
    rng = random.Random(7)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randint(0, 500)}" for _ in range(rng.randint(60, 200))]
        for _ in range(rng.randint(1, 6)):
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    texts += ["two words", "Two, words!", "other words", "", None, None, "x " * 20_000, "x " * 20_000]

    def shingles(text):
        words = text.lower().replace(",", "").replace("!", "").split()
        return Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))) if words else {}

    sets = [shingles(t or "") for t in texts]
    linked = []
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j]:
                both = sum((a & sets[j]).values())
                if both / (sum(a.values()) + sum(sets[j].values()) - both) >= 0.8:
                    linked.append((i, j))
    expected = parts(range(len(texts)), linked)
    docs = documents([(i, t) for i, t in enumerate(texts)] + [(0, texts[0]), (None, "two words")])
    for block in (512, 2):
        found = near_duplicates.near_duplicate_classes(docs, block=block)
        assert {r["doc_id"]: r["class_id"] for r in found.collect()} == expected
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {*expected.values(), None}


def test_near_duplicates_of_nothing(documents):
    assert near_duplicates.near_duplicate_classes(documents([])).count() == 0
    assert near_duplicates.near_duplicate_classes(documents([(1, None)])).first()["kept"]


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(15, 8))
    rows = [centres[i % 15] + rng.normal(size=8) * rng.choice([0.05, 0.3]) for i in range(240)]
    rows += [rows[0], rows[0] * 1e-200, -rows[0], rows[1] * 1e200]
    plain = [[float(x) for x in row] for row in rows]
    odd = [None, [0.0] * 8, [], [float("nan")] * 8, [1.0, None], [float("inf"), 1.0]]
    vectors = spark.createDataFrame(
        [(i, v, "clash") for i, v in enumerate(plain + odd)] + [(None, plain[0], "x")],
        "vec_id long, embedding array<double>, key_a string")
    unit = np.array([np.array(v) / np.abs(v).max() for v in plain])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    label = parts(range(len(plain) + len(odd)), np.argwhere(close).tolist())
    for block, cell_size in ((2048, 1024), (7, 20)):
        found = {r["vec_id"]: r for r in embeddings.near_duplicate_vectors(
            vectors, block=block, cell_size=cell_size).collect()}
        assert len(found) == len(plain) + len(odd)
        for i, row in found.items():
            assert row["n_links"] == (close[i].sum() if i < len(plain) else 0)
            assert row["component_id"] == label[i] and row["kept"] == (label[i] == i)
    assert embeddings.near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_shards_are_balanced_and_numbered(documents):
    rows = [(i, "é" * (i % 9)) for i in range(500)] + [(7, None), (7, None), (None, "a"), (None, None)]
    found = sharding.balanced_shards(documents(rows), shards=6).collect()
    assert len(found) == len(rows)
    slots = {}
    for row in found:
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert {len(s) for s in slots.values()} == {84}
    assert all(sorted(s) == list(range(84)) for s in slots.values())
    row = next(r for r in found if r["doc_id"] == 5)
    assert row["size"] == 11 and row["text_crc32"] == zlib.crc32("ééééé".encode())
    assert sharding.balanced_shards(documents([]), shards=6).count() == 0


def test_few_documents_move_to_a_new_shard(documents):
    docs = documents([(i, "a") for i in range(3000)])
    before = {r["doc_id"]: r["shard"] for r in sharding.balanced_shards(docs, 10).collect()}
    after = {r["doc_id"]: r["shard"] for r in sharding.balanced_shards(docs, 11).collect()}
    assert sum(before[i] != after[i] for i in before) < 1200
