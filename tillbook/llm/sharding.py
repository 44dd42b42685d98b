"""Balanced shards by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many arcs of a ring.  A document's id is hashed to an arc, and
the document goes to the arc's shard unless that shard is full; then it goes on
clockwise to the next arc whose shard has room.  The capacities add up to the
number of documents and differ by at most one, so the shards do too.

Only the number of documents on each arc decides where they go.  These counts
are few, whatever the size of the corpus, and the walk around the ring is done on
them alone; Spark then places the documents by their rank on their arc.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.words import mix
from tillbook.session import materialized


def ring(shards: int, virtual_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Where every arc ends and which shard owns it, in clockwise order."""
    shard = np.repeat(np.arange(shards), virtual_nodes)
    node = np.tile(np.arange(virtual_nodes), shards)
    ends = mix((shard << 32 | node).astype(np.uint64) + np.uint64(1)).view(np.int64)
    order = np.argsort(ends, kind="stable")
    return ends[order], shard[order]


def arc_of(key: Column, ends: np.ndarray) -> Column:
    """The arc that holds the hash of ``key``; past the last end, the ring starts again."""
    @F.pandas_udf("int")
    def find(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(ends, places.to_numpy(np.int64)) % len(ends))
    return find(F.xxhash64(key))


def walk(counts: list[int], owners: list[int], capacity: list[int]) -> list[tuple]:
    """Where the documents of every arc go, as (arc, first rank, end rank, shard).

    First every shard takes what its own arcs hold, as far as it has room.  What
    is left over then moves clockwise, one arc at a time, until it finds room.
    """
    room, moves = list(capacity), []
    waiting = [(arc, 0, count) for arc, count in enumerate(counts) if count]
    for step in range(len(counts)):
        left = []
        for arc, start, end in waiting:
            shard = owners[(arc + step) % len(counts)]
            split = start + min(end - start, room[shard])
            room[shard] -= split - start
            if start < split:
                moves.append((arc, start, split, shard))
            if split < end:
                left.append((arc, split, end))
        waiting = left
    return moves


def balanced_shards(docs: DataFrame, shards: int = 16, virtual_nodes: int = 64) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row of ``docs``.

    ``size`` is the text's length in UTF-8 bytes plus one (a missing text: 1) and
    ``slot`` numbers the rows of a shard from 0 without gaps.  Rows that share an
    id, or have none, are told apart by their text's checksum and size.
    """
    ends, owners = ring(shards, virtual_nodes)
    data = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    rows = materialized(docs.select(
        "doc_id", (F.octet_length(data) + 1).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        arc_of(F.col("doc_id"), ends).alias("arc")), "shard-arcs")
    found = {row["arc"]: row["count"] for row in rows.groupBy("arc").count().collect()}
    total = sum(found.values())
    capacity = [total // shards + (shard < total % shards) for shard in range(shards)]
    moves = walk([found.get(arc, 0) for arc in range(len(ends))], owners.tolist(), capacity)
    used, plan = [0] * shards, []
    for arc, start, end, shard in moves:
        plan.append((arc, start, end, shard, used[shard] - start))
        used[shard] += end - start
    plan = rows.sparkSession.createDataFrame(
        plan, "arc int, start long, end long, shard int, shift long")
    order = Window.partitionBy("arc").orderBy("doc_id", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(order) - 1)
    # the plan has about one row for each arc, so it is small on every corpus
    return (ranked.join(F.broadcast(plan), "arc").where("rank >= start and rank < end")
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("rank") + F.col("shift")).alias("slot")))
