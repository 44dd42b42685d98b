"""Near-duplicate vectors: spherical k-means cells, blocked cosines, one kept per group.

1. Vectors that are equal are compared once and counted as often as they occur.
2. Spherical k-means on a bounded sample gives cells of similar direction.  A
   vector lives in the cell of its nearest centre, in one of several blocks if the
   cell is large.
3. Blocks are compared in pairs.  A vector takes part only where it can have a
   partner: two unit vectors whose cosine is ``c`` are ``sqrt(2 - 2c)`` apart, so a
   vector further than that from the border between two cells has none beyond it.
   No link is lost, whatever the cells look like.
4. A pair of blocks returns the number of links of each vector, and only as many
   links as connect them.  Groups are the connected parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.words import mix
from tillbook.operators.graph import component_labels
from tillbook.session import materialized


def unit_rows(vectors, size: int | None = None) -> np.ndarray:
    """Vectors as rows of length one, padded with zeros; unusable ones become rows of NaN."""
    size = size or max((len(v) for v in vectors if v is not None), default=1)
    rows = np.full((len(vectors), size), np.nan)
    for i, vector in enumerate(vectors):
        if vector is not None:
            rows[i] = 0
            rows[i, :len(vector)] = vector
    # scaled first, so that squares of very large or small numbers stay exact
    with np.errstate(invalid="ignore", divide="ignore"):
        rows /= np.abs(rows).max(axis=1, keepdims=True)
        rows /= np.sqrt((rows * rows).sum(axis=1, keepdims=True))
    return rows


def spherical_kmeans(rows: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """At most ``cells`` centres of length one for the directions of ``rows``."""
    centres = rows[np.linspace(0, len(rows) - 1, min(cells, len(rows))).astype(int)]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        length = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return np.unique(centres, axis=0)


def connected_links(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For nodes 0 to ``count`` - 1 with links ``a``-``b``: the smallest node of each one's part."""
    label = np.arange(count)
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
    return label


def _block_of(ids: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    return (mix(ids.view(np.uint64)) % blocks.astype(np.uint64)).astype(np.int64)


def _meetings(frames: Iterator[pd.DataFrame], centres: np.ndarray, blocks: np.ndarray,
              similarity: float):
    """A row for every pair of blocks in which a vector may find a partner."""
    first_block = np.cumsum(blocks) - blocks
    size = centres.shape[1]
    cell_of_block = np.repeat(np.arange(len(blocks)), blocks)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-18))
    reach = np.sqrt(2 - 2 * similarity) + 1e-9
    for frame in frames:
        ids = frame["id"].to_numpy(np.int64)
        unit = unit_rows(frame["embedding"], size)
        near = unit @ centres.T
        cell = frame["cell"].to_numpy(np.int64)
        own = first_block[cell] + _block_of(ids, blocks[cell])
        # distance from the border between the own cell and each other one
        border = (near[np.arange(len(ids)), cell][:, None] - near) / apart[cell]
        row, other = np.nonzero((border <= reach)[:, cell_of_block])
        packed = np.array([vector.tobytes() for vector in unit], object)
        for at in np.array_split(np.arange(len(row)), len(row) // 20_000 + 1):
            yield pd.DataFrame({
                "i": np.minimum(own[row[at]], other[at]), "j": np.maximum(own[row[at]], other[at]),
                "own": own[row[at]], "id": ids[row[at]], "copies": frame["copies"].array[row[at]],
                "unit": packed[row[at]]})


def linked_rows(a: np.ndarray, b: np.ndarray,
                similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of ``a`` and ``b`` whose product is at least ``similarity``, part by part.

    Single precision finds the rows that may have a partner; double precision decides.
    """
    rough_a, rough_b = a.astype(np.float32), b.astype(np.float32).T
    for start in range(0, len(a), 256):
        rough = rough_a[start:start + 256] @ rough_b
        rows = start + np.flatnonzero(rough.max(axis=1, initial=-1) >= similarity - 1e-4)
        if len(rows):
            row, column = np.nonzero(a[rows] @ b.T >= similarity)
            yield rows[row], column


def _compare(frame: pd.DataFrame, similarity: float, size: int) -> pd.DataFrame:
    """Links of every vector in a pair of blocks, and one other vector of its group."""
    frame = frame.sort_values("id")
    left = frame[frame["own"] == frame["i"]]
    right = frame[frame["own"] == frame["j"]]
    same = frame["i"].iat[0] == frame["j"].iat[0]
    nodes = left if same else pd.concat([left, right])
    ids, copies = nodes["id"].to_numpy(np.int64), nodes["copies"].to_numpy(np.int64)
    a, b = (np.frombuffer(b"".join(side["unit"])).reshape(-1, size) for side in (left, right))
    links, every = np.zeros(len(ids)), np.arange(len(ids))
    label = every
    for x, y in linked_rows(a, b, similarity):
        y = y if same else y + len(a)
        x, y = x[x != y], y[x != y]
        links += np.bincount(x, copies[y], len(ids))
        if not same:
            links += np.bincount(y, copies[x], len(ids))
        # what was connected before stays so through its label; no pairs are kept
        label = connected_links(np.append(every, x), np.append(label, y), len(ids))
    linked = links > 0
    return pd.DataFrame({"id": ids[linked], "links": links[linked].astype(np.int64),
                         "other": ids[label[linked]]})


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.9, cell_size: int = 8192,
                           max_cells: int = 256, sample: int = 20_000,
                           block: int = 8192) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Vectors are linked if their cosine, in double precision, is at least
    ``similarity``.  The centres are fitted on at most ``sample`` of them; all are
    compared.  ``block`` bounds the vectors on each side of one comparison.

    A vector that is null, zero, or holds a null or a number that is not finite
    links with nothing.  A shorter one counts as ended by zeros.  Rows that repeat
    an id are vectors of their own with a common group; a row without an id is left out.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = (F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))
              & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    rows = (vectors.where("vec_id is not null")
            .select(F.col("vec_id").cast("long").alias("id"), vector.alias("embedding"))
            .withColumn("embedding", F.when(usable, F.col("embedding")))
            # two hashes tell vectors apart
            .select("id", "embedding", F.xxhash64("embedding").alias("key_a"),
                    F.xxhash64(F.lit(1), "embedding").alias("key_b")))
    first = materialized(
        rows.where("embedding is not null").groupBy("key_a", "key_b")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"),
             F.first("embedding").alias("embedding")), "vectors")
    facts = first.agg(F.count("*"), F.max(F.size("embedding"))).first()
    size = facts[1] or 1
    chosen = first.orderBy(F.xxhash64("id"), "id").limit(sample).select("embedding").toPandas()
    centres = spherical_kmeans(unit_rows(chosen["embedding"], size),
                               min(max_cells, -(-facts[0] // cell_size))) if facts[0] else \
        np.ones((1, size))

    @F.pandas_udf("int")
    def nearest(column: pd.Series) -> pd.Series:
        return pd.Series((unit_rows(column, size) @ centres.T).argmax(axis=1))

    celled = materialized(first.withColumn("cell", nearest("embedding")), "vector-cells")
    # at most max_cells rows
    held = {r["cell"]: r["count"] for r in celled.groupBy("cell").count().collect()}
    blocks = np.array([-(-held.get(cell, 0) // block) or 1 for cell in range(len(centres))])
    kind = ("i long, j long, own long, id long, copies long, unit binary")
    met = (celled.select("id", "copies", "cell", "embedding")
           .mapInPandas(lambda frames: _meetings(frames, centres, blocks, similarity), kind))
    found = materialized(met.groupBy("i", "j").applyInPandas(
        lambda frame: _compare(frame, similarity, size), "id long, links long, other long"),
        "vector-links")
    groups = component_labels(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (first.drop("embedding").join(counts, "id", "left").join(groups, "id", "left")
             .select("key_a", "key_b", (F.col("copies") - 1 + F.coalesce("links", F.lit(0)))
                     .alias("n_links"), F.coalesce("label", "id").alias("component_id")))
    usable_key = F.when(F.col("embedding").isNotNull(), F.col("key_a"))
    return (rows.withColumn("key_a", usable_key).drop("embedding")
            .join(known, ["key_a", "key_b"], "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
