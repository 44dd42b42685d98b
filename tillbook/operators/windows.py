"""Ranked and cumulative windows.

Plain window functions put every row of a window partition into one task.  That
is fine after an aggregation has shrunk the partitions (months per employee,
products per store), but a running total per staff member over all orders, or a
position count per store and product over all lines, keeps growing with the
data while the number of partitions stays fixed.  :func:`ranged_cumulative`
handles those: it cuts each group into ranges of its order column, derived from
the group's row count, minimum and maximum, so a large group is split over many
tasks; it computes the cumulative value inside each range and adds the totals of
the group's earlier ranges.  Equal (group, order) values always land in the same
range, so peers still share one value, exactly as in a RANGE frame.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def top_n_per_group(df: DataFrame, group: list[str], value: str, n: int,
                    rank_col: str = "ranking", method: str = "dense_rank") -> DataFrame:
    """Rows whose rank of ``value`` (highest first) within ``group`` is at most ``n``.

    ``method`` is ``dense_rank`` (whole tied levels) or ``rank`` (ties share a rank,
    gaps follow).  Ties are never broken, so more than ``n`` rows can come back.
    A NULL value ranks last.  Spark applies the limit partially before the shuffle.
    """
    fn = {"dense_rank": F.dense_rank, "rank": F.rank}[method]
    w = Window.partitionBy(*group).orderBy(F.col(value).desc_nulls_last())
    return df.withColumn(rank_col, fn().over(w)).where(F.col(rank_col) <= n)


def leaders_per_group(df: DataFrame, group: list[str], value: str,
                      rank_col: str | None = None) -> DataFrame:
    """Rows holding the largest non-NULL ``value`` of their group, ties kept."""
    w = Window.partitionBy(*group).orderBy(F.col(value).desc_nulls_last())
    out = df.withColumn("_rank", F.rank().over(w)).where(
        (F.col("_rank") == 1) & F.col(value).isNotNull())
    if rank_col:
        return out.withColumnRenamed("_rank", rank_col)
    return out.drop("_rank")


def running_sum(df: DataFrame, group: list[str], order: list[str], value: str,
                out: str = "running_total") -> DataFrame:
    """Cumulative sum of ``value`` within ``group`` in ``order``; peers share a value."""
    w = (Window.partitionBy(*group).orderBy(*order)
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(out, F.sum(value).over(w))


def change_from_previous(df: DataFrame, group: list[str], order: list[Column], value: str,
                         prev: str, change: str) -> DataFrame:
    """Previous row's ``value`` (0 on the first row) and the difference to it."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(prev, F.lag(value, 1, 0).over(w))
              .withColumn(change, F.col(value) - F.col(prev)))


def join_groups(df: DataFrame, other: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on equal ``keys``, NULL = NULL, keeping those of ``df``."""
    other = other.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    on = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    return df.join(other, on, how).drop(*[f"_of_{k}" for k in keys])


def _range_cuts(df: DataFrame, group: list[str], order: str, rows_per_range: int,
                pieces: int = 1000) -> DataFrame:
    """Where to cut each ``group`` of more than ``rows_per_range`` rows, written once."""
    large = df.groupBy(*group).agg(F.count("*").alias("_rows")).where(
        F.col("_rows") > rows_per_range)
    steps = [i / pieces for i in range(1, pieces)]
    # there is one such group per ``rows_per_range`` rows at most
    return (join_groups(df, F.broadcast(large), group, "left_semi").groupBy(*group)
            .agg(F.percentile_approx(order, steps, 10 * pieces).alias("_cuts"))).checkpoint()


def _cut(df: DataFrame, cuts: DataFrame, group: list[str], order: str, out: str) -> DataFrame:
    number = F.size(F.filter(F.array_distinct("_cuts"), lambda cut: cut < F.col(order)))
    return join_groups(df, F.broadcast(cuts), group).select(
        *df.columns, F.when(F.col("_cuts").isNull(), 0).otherwise(number).alias(out))


def with_ranges(df: DataFrame, group: list[str], order: str, rows_per_range: int,
                out: str = "_range", pieces: int = 1000) -> DataFrame:
    """Number the stretches of ``order`` that each large ``group`` is cut into, from 0.

    A group of up to ``rows_per_range`` rows stays whole.  Others are cut at approximate
    quantiles, so every stretch has about the same number of rows wherever the values lie.
    Rows with equal values share a stretch; those without one are in the first.

    The cuts are written once to the shared checkpoint folder.  So a row has the same
    stretch wherever the result is used, and when a stage runs again.
    """
    return _cut(df, _range_cuts(df, group, order, rows_per_range, pieces), group, order, out)


def ranged_cumulative(df: DataFrame, group: list[str], order: str, out: str,
                      value: str | None = None, rows_per_range: int = 2_000_000) -> DataFrame:
    """Cumulative value within ``group`` in numeric ``order``, split over ranges of rows.

    With ``value`` set: running sum of ``value`` (RANGE frame, NULLs ignored).
    With ``value`` None: dense rank of ``order`` (1 for the group's smallest).
    NULL group values form a group of their own.

    The ranges are those of :func:`with_ranges`.

    The input is read several times (sizes, ranges, range totals), so it is
    first checkpointed to the shared checkpoint folder (persisted while the
    checkpoint is written, so it is computed once): its upstream plan runs once
    and the lineage is cut there.
    """
    keys = list(group)
    cached = df.persist()
    df = cached.checkpoint(eager=True)
    cached.unpersist()
    cuts = _range_cuts(df, keys, order, rows_per_range)
    ranged = _cut(df, cuts, keys, order, "_range")
    local_w = Window.partitionBy(*keys, "_range").orderBy(order)
    if value is None:
        local = ranged.withColumn("_local", F.dense_rank().over(local_w))
        summary = F.count_distinct(order) + F.max(F.col(order).isNull().cast("int"))
    else:
        local = ranged.withColumn(
            "_local", F.sum(value).over(local_w.rangeBetween(Window.unboundedPreceding,
                                                             Window.currentRow)))
        summary = F.sum(value)
    # only groups of several ranges have rows in front of a range
    totals = (join_groups(ranged, F.broadcast(cuts), keys, "left_semi")
              .groupBy(*keys, "_range").agg(summary.alias("_range_total")))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_range", F.sum("_range_total").over(before).alias("_offset")
                            ).where("_offset is not null")
    joined = join_groups(local, F.broadcast(offsets), [*keys, "_range"])
    offset = F.coalesce(F.col("_offset"), F.lit(0))
    if value is None:
        result = (F.col("_local") + offset).cast("int")
    else:
        result = F.when(F.col("_local").isNull(), F.col("_offset")).otherwise(
            F.col("_local") + offset)
    return joined.select(*df.columns, result.alias(out))


def count_below(df: DataFrame, value: str, out: str, ranges: int = 256,
                weight: str | None = None) -> DataFrame:
    """Add ``out``: the number of rows whose ``value`` is smaller than the row's own.

    With ``weight``, a whole number or decimal, ``out`` is the sum of those rows' weights.

    It is a rank over all rows without sorting them in one task.  Rows are first counted
    per value.  Approximate quantiles cut the values into ``ranges``; counts are summed
    up within each range, and the rows of all lower ranges are added.  The cuts only
    spread the work: the result is exact wherever they lie.  Rows without a value are
    left out.
    """
    steps = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(df.agg(F.percentile_approx(value, steps, 100 * ranges)).first()[0] or []))
    kind = df.schema[value].dataType
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(
        (F.count("*") if weight is None else F.sum(weight)).alias("_n")).withColumn(
        "_range", F.size(F.filter(F.array(*map(F.lit, cuts)).cast(T.ArrayType(kind)),
                                  lambda cut: cut < F.col(value))))
    # at most ``ranges`` rows
    totals, below = {r["_range"]: r["n"] for r in counts.groupBy("_range").agg(
        F.sum("_n").alias("n")).collect()}, [0]
    for i in range(len(cuts)):
        below.append(below[-1] + (totals.get(i) or 0))
    before = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    sums = counts.schema["_n"].dataType
    lower = F.element_at(F.array(*map(F.lit, below)).cast(T.ArrayType(sums)), F.col("_range") + 1)
    ranked = counts.select(F.col(value).alias("_of"), (
        F.coalesce(F.sum("_n").over(before), F.lit(0)) + lower).cast(sums).alias(out))
    return df.join(ranked, F.col(value) == F.col("_of")).drop("_of")
