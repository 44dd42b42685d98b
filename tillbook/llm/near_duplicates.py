"""Near-duplicate documents: dart MinHash signatures, banded joining, exact check.

1. Each text becomes a weighted set of its runs of five words.  Texts with equal
   sets are copies; only the smallest id of each group of copies goes on.
2. A signature (:mod:`tillbook.llm.dart_minhash`) is cut into bands.  Documents
   that agree on a whole band meet in a bucket.
3. The documents of a bucket are compared by their exact weighted Jaccard
   similarity, in blocks of bounded size.  A block returns only as many links as
   connect its documents, never all pairs.
4. Linked documents form a class, named by its smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.dart_minhash import signatures
from tillbook.llm.words import mix, shingles, text_runs
from tillbook.operators.graph import component_labels
from tillbook.session import materialized

_LOW_44 = np.uint64((1 << 44) - 1)


def shingle_counts(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, 44-bit hash and count of every distinct shingle, sorted by both."""
    doc, shingle = shingles(texts, width)
    key = np.sort(doc.astype(np.uint64) << np.uint64(44) | shingle >> np.uint64(20))
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, int)
    count = np.diff(np.append(first, len(key)))
    return (key[first] >> np.uint64(44)).astype(np.int64), key[first] & _LOW_44, count


def _signed(frames: Iterator[pd.DataFrame], width: int, bands: int, rows: int):
    for frame in frames:
        for first, texts in text_runs(frame["text"]):
            doc, shingle, count = shingle_counts(texts, width)
            values = signatures(doc, shingle, count.astype(float), len(texts), bands * rows)
            keys = np.zeros((len(texts), bands), np.uint64)
            for row in range(rows):
                keys = mix(keys * np.uint64(31) + values[:, row::rows])
            keys = mix(keys + np.arange(1, bands + 1, dtype=np.uint64)).view(np.int64)
            unit = mix(shingle + mix(count.astype(np.uint64)))
            sums = np.zeros((2, len(texts)), np.uint64)
            np.add.at(sums[0], doc, unit)
            np.add.at(sums[1], doc, mix(unit + np.uint64(1)))
            has_words = np.bincount(doc, minlength=len(texts)) > 0
            yield pd.DataFrame({
                "id": frame["id"].iloc[first:first + len(texts)].array,
                "copy_a": sums[0].view(np.int64), "copy_b": sums[1].view(np.int64),
                "bands": [k if w else None for k, w in zip(keys, has_words)]})


def connected_rows(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric boolean matrix, the first row that it is connected to."""
    label = np.arange(len(linked))
    while True:
        low = np.where(linked, label, len(linked)).min(axis=1, initial=len(linked))
        fresh = np.minimum(label, low)
        fresh = fresh[fresh]
        if (fresh == label).all():
            return label
        label = fresh


def similar(texts: list[str], width: int, similarity: float) -> np.ndarray:
    """Which pairs of texts have at least this weighted Jaccard similarity."""
    doc, shingle, count = shingle_counts(texts, width)
    # a shingle that occurs twice counts as two elements, so that sets can be compared
    source = np.repeat(np.arange(len(doc)), count)
    nth = np.arange(len(source)) - (np.cumsum(count) - count)[source]
    doc, unit = doc[source], mix(shingle[source] + mix(nth.astype(np.uint64)))
    size = np.bincount(doc, minlength=len(texts)).astype(float)
    _, column, seen = np.unique(unit, return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    doc = doc[shared]
    _, column = np.unique(column[shared], return_inverse=True)
    order = np.argsort(column, kind="stable")
    doc, column = doc[order], column[order]
    common = np.zeros((len(texts), len(texts)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        part = np.zeros((len(texts), min(4096, int(column[-1]) + 1 - start)), np.float32)
        part[doc[a:b], column[a:b] - start] = 1
        common += part @ part.T
    either = size[:, None] + size - common
    return (common >= similarity * either - 1e-9) & (common > 0)


def _block_links(frame: pd.DataFrame, width: int, similarity: float) -> pd.DataFrame:
    ids = np.sort(frame["id"].unique())
    texts = frame.drop_duplicates("id").sort_values("id")["text"].tolist()
    label = connected_rows(similar(texts, width, similarity))
    linked = label != np.arange(len(ids))
    return pd.DataFrame({"a": ids[linked], "b": ids[label[linked]]})


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, width: int = 5,
                           bands: int = 24, rows: int = 5, block: int = 512) -> DataFrame:
    """``doc_id``, ``class_id`` (smallest ``doc_id`` of the class) and ``kept`` per document.

    With 24 bands of 5 rows, a pair at a similarity of 0.8 meets with a chance of
    0.9999.  ``block`` bounds the documents that one comparison holds; larger
    buckets are compared block by block.

    A document with a missing text or no word is a class of its own.  One with
    fewer than ``width`` words has a single shingle of all its words.  Rows that
    repeat an id with an equal text give one row; a row without an id is left out.
    """
    text = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    signed = materialized(text.mapInPandas(
        lambda frames: _signed(frames, width, bands, rows),
        "id long, copy_a long, copy_b long, bands array<long>"), "near-duplicate-signatures")
    worded = signed.where("bands is not null")
    first = worded.groupBy("copy_a", "copy_b").agg(F.min_by("bands", "id").alias("bands"),
                                                   F.min("id").alias("first_id"))
    first = materialized(first, "near-duplicate-firsts")
    met = first.select(F.col("first_id").alias("id"), F.explode("bands").alias("bucket"))
    # buckets that hold the same documents need one comparison
    shared = (met.groupBy("bucket").agg(F.count("*").alias("n"),
                                        F.bit_xor(F.xxhash64("id")).alias("who"),
                                        F.min("id").alias("low"))
              .where("n > 1").groupBy("n", "who", "low").agg(F.min("bucket").alias("bucket")))
    parts = F.ceil(F.col("n") / block).cast("int")
    part = F.pmod(F.xxhash64("id"), parts).cast("int")
    members = (met.join(shared, "bucket")
               .select("id", "bucket", part.alias("own"),
                       F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
               .select("id", "bucket", F.least("own", "other").alias("i"),
                       F.greatest("own", "other").alias("j")))
    links = (members.join(text, "id").groupBy("bucket", "i", "j")
             .applyInPandas(lambda frame: _block_links(frame, width, similarity),
                            "a long, b long"))
    labels = component_labels(links)
    classes = (first.join(labels, first["first_id"] == labels["id"], "left")
               .select("copy_a", "copy_b", F.coalesce("label", "first_id").alias("class_id")))
    return (signed.select("id", "copy_a", "copy_b", F.col("bands").isNotNull().alias("worded"))
            .distinct().join(classes, ["copy_a", "copy_b"], "left")
            .select(F.col("id").alias("doc_id"),
                    F.when(F.col("worded"), F.col("class_id")).otherwise(F.col("id"))
                    .alias("class_id"))
            .withColumn("kept", F.col("doc_id") == F.col("class_id")))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each class; options as in the classes' function.

    Ids must be unique: rows that share a ``doc_id`` go together if the text of one of them is a
    copy.  Rows without an id stay.
    """
    classes = near_duplicate_classes(docs, **options)
    gone = classes.where("not kept").select("doc_id").distinct()
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["doc_id"]), "left_anti")
