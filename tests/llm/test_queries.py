"""The entry points over small tables: columns and checksums against plain Python.

All texts, addresses and numbers are made up.
"""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_texts import base_spans
from tillbook.llm import queries


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with small tables, and the texts of its documents."""
    rng = random.Random(9)
    common = "the of and to in is that it was for on are with as his they be at one have".split()
    rare = [f"{a}{b}{c}" for a in "bdfg" for b in ("ar", "on", "el") for c in ("tin", "mor", "sa")]
    texts = {i: " ".join(rng.choice(common if rng.random() < 0.5 else rare)
                         for _ in range(rng.randint(40, 120))) for i in range(80)}
    texts |= {100: texts[3], 101: texts[3], 102: None, 103: "", 104: "zxq " * 9,
              105: texts[5] + " write to ann@mail.example.com or 10.0.0.7, +1 (555) 123-4567"}
    texts |= {200 + i: f"you vile rotten scum {texts[i]} vile scum" for i in range(12)}
    folder = str(tmp_path_factory.mktemp("corpus"))
    for name, rows, schema in (
            ("documents", [(i, t, "en", "made up", len(t or "")) for i, t in texts.items()],
             "doc_id long, text string, lang string, source string, n_chars int"),
            ("labels", [(i, 1, int(i >= 200)) for i in texts],
             "doc_id long, quality int, toxic int")):
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return folder, texts


def by_id(df, columns):
    assert df.columns[:len(columns)] == columns
    return {r["doc_id"]: r for r in df.collect()}


def test_personal_data_checksums(spark, corpus):
    folder, texts = corpus
    found = by_id(queries.personal_data_spans(spark, folder), [
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])
    assert set(found) == set(texts)
    for i, text in texts.items():
        spans = ",".join(f"{k}:{a}:{b}" for k, a, b in base_spans(text or ""))
        assert found[i]["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
    assert tuple(found[105])[1:5] == (1, 1, 0, 1)


def test_shards_are_even_and_gapless(spark, corpus):
    folder, texts = corpus
    found = by_id(queries.document_shards(spark, folder), [
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"])
    slots = defaultdict(list)
    for i, text in texts.items():
        data = (text or "").encode()
        assert (found[i]["size"], found[i]["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        slots[found[i]["shard"]].append(found[i]["slot"])
    assert sorted(slots) == list(range(16)) and {r["law"] for r in found.values()} == {"rows"}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_held_out_documents(spark, corpus):
    folder, texts = corpus
    found = by_id(queries.document_languages(spark, folder),
                  ["doc_id", "held_out", "lang_pred", "score"])
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in found.items())
    assert {r["lang_pred"] for i, r in found.items() if texts[i]} == {"en"}
    assert found[102]["lang_pred"] == found[103]["lang_pred"] == "und"


def test_tokens_and_their_places(spark, corpus):
    folder, texts = corpus
    words = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    coded = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    found = by_id(queries.document_tokens(spark, folder),
                  ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    filled = defaultdict(list)
    places = queries.packed_documents(spark, folder).collect()
    for i, text in texts.items():
        ids = words.encode(text or "", add_special_tokens=False).ids
        back = words.decode(ids, skip_special_tokens=False).encode()
        assert tuple(found[i])[1:4] == (
            len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            hashlib.sha256(back).hexdigest())
    assert sorted(r["doc_id"] for r in places) == sorted(texts)
    for r in places:
        ids = [*coded.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 0]
        assert (r["length"], r["ids_crc32"]) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in filled.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_pipeline_from_end_to_end(spark, corpus):
    folder, texts = corpus
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    # toxic and poor documents go, and copies but one
    assert kept.isdisjoint(range(200, 212)) and kept.isdisjoint({102, 103, 104})
    assert len(kept & {3, 100, 101}) == 1
    assert len(kept & set(range(80))) >= 78
