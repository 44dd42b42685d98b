"""Documents packed into sequences of a fixed number of tokens by bin completion.

Only a document's length decides where it fits, and there are no more lengths than
tokens in a sequence.  So the driver solves the packing on the number of pieces of
each length, a table of a few thousand rows on every corpus.  The plan says which
lengths fill a sequence together and how often; Spark then gives every piece its
place by its rank among the pieces of its length.

A sequence is filled around the longest piece that is left.  Its fillings are
enumerated from large to small; one that leaves room for another piece, or for a
larger piece in place of its last, is dominated and not looked at.  The first full
plan takes the best filling each time.  If it needs more sequences than the tokens
require, the search goes back and tries other fillings, as long as the waste so far
could still lead to a better plan.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.byte_tokens import byte_tokens
from tillbook.session import materialized

END = b"\0\0\0\0"
# A pattern: the lengths in one sequence, longest first, and the number of such sequences.
Pattern = tuple[tuple[int, ...], int]


def fillings(count: list[int], room: int,
             looked_at: int | None) -> list[tuple[int, tuple[int, ...]]]:
    """Undominated ways to fill ``room`` with the lengths in stock, with their waste, best first.

    Ends at a filling without waste, or after ``looked_at`` of them (None: after the last).
    """
    stock = [length for length in range(1, min(room, len(count) - 1) + 1) if count[length]]
    if not stock:
        return [(room, ())]
    below, at = [0] * (room + 1), 0
    for length in range(1, room + 1):
        at = length if length < len(count) and count[length] else at
        below[length] = at
    found: list[tuple[int, tuple[int, ...]]] = []
    left = list(count[:room + 1])
    chosen: list[int] = []
    # each level holds the next length to try there
    levels = [below[room]]
    free = room
    while levels and (looked_at is None or len(found) < looked_at):
        length = levels[-1]
        while length and not left[length]:
            length = below[length - 1]
        if not length:
            levels.pop()
            if chosen:
                free += chosen[-1]
                left[chosen.pop()] += 1
            continue
        # after this length, a smaller one is only worth a try if another fits beside it
        smaller = below[length - 1]
        levels[-1] = smaller if smaller and free - smaller >= stock[0] else 0
        chosen.append(length)
        left[length] -= 1
        free -= length
        following = below[min(free, length)] if free else 0
        while following and not left[following]:
            following = below[following - 1]
        if following:
            levels.append(following)
            continue
        found.append((free, tuple(chosen)))
        if not free:
            return [found[-1]]
        free += length
        left[chosen.pop()] += 1
    return sorted(found) or [(room, ())]


def complete_bins(count: dict[int, int], size: int, looked_at: int | None = 200,
                  steps: int | None = 20_000) -> list[Pattern]:
    """Patterns that hold ``count`` pieces of each length in as few sequences as found.

    Two limits keep the search short: ``looked_at`` bounds the fillings that are weighed
    around one piece, ``steps`` the sequences of patterns that are tried after the first
    plan.  All pieces are packed in any case, but the plan is only sure to be the best
    among undominated fillings if both are None, or if it has no more sequences than the
    tokens need.
    """
    steps = float("inf") if steps is None else steps
    stock = [count.get(length, 0) for length in range(size + 1)]
    total = sum(length * n for length, n in enumerate(stock))
    fewest = -(-total // size)
    best: list[Pattern] | None = None
    best_bins = None
    # of each level: stock before it, options left, waste before it
    path: list[Pattern] = []
    levels: list[tuple[list[int], Iterator, int]] = []

    def options(stock: list[int]) -> Iterator:
        longest = max((length for length, n in enumerate(stock) if n), default=0)
        if not longest:
            return iter(())
        rest = list(stock)
        rest[longest] -= 1
        return iter([(waste, (longest, *filling))
                     for waste, filling in fillings(rest, size - longest, looked_at)])

    levels.append((stock, options(stock), 0))
    while levels:
        stock, untried, waste = levels[-1]
        allowed = None if best_bins is None else (best_bins - 1) * size - total
        option = next(untried, None)
        if option is None or allowed is not None and (waste + option[0] > allowed or steps <= 0):
            levels.pop()
            if path:
                path.pop()
            if steps <= 0 and best is not None:
                break
            continue
        steps -= best is not None
        times = min(stock[length] // n for length, n in Counter(option[1]).items())
        if allowed is not None and option[0]:
            times = min(times, (allowed - waste) // option[0])
        rest = list(stock)
        for length in option[1]:
            rest[length] -= times
        path.append((option[1], times))
        if any(rest):
            levels.append((rest, options(rest), waste + times * option[0]))
            continue
        bins = sum(n for _, n in path)
        if best_bins is None or bins < best_bins:
            best, best_bins = list(path), bins
        if best_bins == fewest:
            break
        path.pop()
    return best or []


def _pieces(frames: Iterator[pd.DataFrame], spec: str, size: int):
    """Pieces of every text, numbered by length within the task (``nth``)."""
    coder, seen = byte_tokens(spec), [0] * (size + 1)
    for frame in frames:
        rows: list[tuple] = []
        for doc_id, text in zip(frame["doc_id"].array, frame["text"]):
            ids = memoryview((coder.encode(text) if isinstance(text, str) else b"") + END)
            start, tokens, piece = 0, len(ids) // 4, 0
            while start < tokens:
                # only the first piece may be shorter than a sequence
                length = (tokens - start - 1) % size + 1
                rows.append((doc_id, piece, start, length, seen[length],
                             zlib.crc32(ids[4 * start:4 * (start + length)])))
                seen[length] += 1
                start, piece = start + length, piece + 1
        yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "nth", "ids_crc32"])


def _placed(length: Column, rank: Column, patterns: list[Pattern], size: int) -> Column:
    """Sequence and offset of the piece with this rank among those of its length."""
    taken, rows, first = Counter(), [], 0
    for lengths, times in patterns:
        offset = 0
        for item, n in Counter(lengths).items():
            rows.append((item, taken[item], n, first, offset))
            taken[item] += n * times
            offset += item * n
        first += times
    rows.sort()
    item, start, each, first, offset = np.array(rows, np.int64).reshape(-1, 5).T
    begins = np.searchsorted(item, np.arange(size + 2))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        lengths, ranks = lengths.to_numpy(np.int64), ranks.to_numpy(np.int64)
        at = np.zeros(len(lengths), np.int64)
        order = np.argsort(lengths, kind="stable")
        cuts = np.flatnonzero(np.diff(lengths[order], prepend=-1, append=-1))
        for a, b in zip(cuts, cuts[1:]):
            low, high = begins[lengths[order[a]]], begins[lengths[order[a]] + 1]
            at[order[a:b]] = low + np.searchsorted(start[low:high], ranks[order[a:b]], "right") - 1
        within = ranks - start[at]
        return pd.DataFrame({"sequence_id": first[at] + within // each[at],
                             "offset": offset[at] + within % each[at] * lengths})
    return place(length, rank)


def packed(docs: DataFrame, spec: str, size: int = 2048) -> DataFrame:
    """Where every piece of every row of ``docs`` goes.

    A document is the ids of its text by the byte-level vocabulary ``spec`` and a
    closing 0; a missing text counts as an empty one.  One that is longer than
    ``size`` is cut into pieces of that size, the first of which may be shorter.
    Rows with equal or missing ids are packed one by one.

    Returns ``doc_id``, ``piece``, ``start`` (in the document), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` (in the sequence).
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    pieces = materialized(
        texts.mapInPandas(lambda frames: _pieces(frames, spec, size),
                          "doc_id long, piece int, start long, length long, nth long, "
                          "ids_crc32 long").withColumn("task", F.spark_partition_id()),
        "packing-pieces")
    # pieces of a length get ranks: those of earlier tasks, then those before in the task
    parts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    parts = materialized(parts.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0))),
                         "packing-ranks")
    # at most one row for each length
    found = parts.groupBy("length").agg(F.sum("n").alias("n")).collect()
    patterns = complete_bins({row["length"]: row["n"] for row in found}, size)
    ranked = pieces.join(parts.drop("n"), ["length", "task"])
    return ranked.withColumn(
        "place", _placed(F.col("length"), F.col("nth") + F.col("earlier"), patterns, size)
    ).select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
