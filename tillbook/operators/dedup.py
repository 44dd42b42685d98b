"""Selecting current versions and reporting repeated rows.

Repeated-row reports aggregate identical rows first (a hash aggregate with a
map-side partial step) and then expand each group back to the wanted number of
rows, instead of numbering rows in a window.  A group that holds a large share
of the table is thus reduced on the map side and never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.windows import join_groups, with_ranges


def latest_version(df: DataFrame, keys: list[str], version_col: str = "loaded_at",
                   cluster_by: list[str] | None = None,
                   tie_break: list[str] | None = None) -> DataFrame:
    """Keep one row per ``keys``: the one with the greatest ``version_col``.

    Rows that tie on keys and version but differ elsewhere are decided by
    ``tie_break`` (default: every other column), each descending with NULLs
    last, so the choice never depends on row order.  Spark plans the
    ``row_number() = 1`` filter with a partial window-group limit before the
    shuffle, so repeats and old versions are dropped map-side.

    ``cluster_by`` (a subset of ``keys``) hash-partitions the input on those
    columns first, so that a later join or aggregate on them needs no second
    shuffle.
    """
    if cluster_by:
        df = df.repartition(*cluster_by)
    if tie_break is None:
        tie_break = [c for c in df.columns if c not in keys and c != version_col]
    order = [F.col(version_col).desc_nulls_last()] + [F.col(c).desc_nulls_last()
                                                      for c in tie_break]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def split_by_keys(df: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose ``column`` may be in ``keys``, and those where it surely isn't.

    ``keys`` has one row per value.  The first part has every row with such a value and about
    one in sixteen of the others.  Only that part needs an exact join, so most of a large table
    isn't shuffled for a few changed keys.  Each key sets one of 16 bits per key, and only these
    bits are sent to all tasks.
    """
    page = 8 * 4096
    bits = page * (16 * keys.count() // page + 1)

    def place(of: str):
        spot = F.pmod(F.xxhash64(of), F.lit(bits))
        return F.floor(spot / page), spot % page

    at, bit = place(keys.columns[0])
    marks = keys.groupBy(at.alias("_page")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    at, bit = place(column)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    is_set = F.when(F.col("_bits").isNull(), False).otherwise(
        F.getbit(byte.cast("int"), (bit % 8).cast("int")) == 1)
    marked = df.join(F.broadcast(marks), at == F.col("_page"), "left").withColumn("_may", is_set)
    return tuple(marked.where(part).select(*df.columns) for part in ("_may", "not _may"))


def _with_copies(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def _expanded(df: DataFrame, first: int, tag: str, block: int) -> DataFrame:
    """Identical rows numbered from ``first`` on in ``tag``.

    A group of more than ``block`` copies is written out by several tasks.
    """
    cols, copies = df.columns, F.col("_copies")
    counted = _with_copies(df).where(copies >= first)
    small = counted.where(copies <= block).select(
        *cols, F.explode(F.sequence(F.lit(first).cast("long"), copies)).alias(tag))
    parts = (counted.where(copies > block)
             .select(*cols, "_copies", F.explode(F.sequence(
                 F.lit(first).cast("long"), copies, F.lit(block).cast("long"))).alias("_from"))
             .repartition(df.sparkSession.sparkContext.defaultParallelism, "_from", *cols))
    large = parts.select(*cols, F.explode(F.sequence(
        "_from", F.least(copies, F.col("_from") + block - 1))).alias(tag))
    return small.unionByName(large).withColumn(tag, F.col(tag).cast("int"))


def duplicate_rows(df: DataFrame, block: int = 100_000) -> DataFrame:
    """Second and later copies of identical rows (all columns equal, NULL = NULL).

    A group of n identical rows yields n - 1 rows; nothing is removed from
    the input.  One task writes out at most ``block`` copies of a row.
    """
    return _expanded(df, 2, "_n", block).drop("_n")


def tag_duplicates(df: DataFrame, tag: str = "row_num", block: int = 100_000) -> DataFrame:
    """Every row, with the copies of identical rows numbered 1..n in ``tag``.

    One task writes out at most ``block`` copies of a row.
    """
    return _expanded(df, 1, tag, block)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats counted once."""
    return df.dropDuplicates()


def surplus_by_key(df: DataFrame, keys: list[str], order_by: list[str],
                   tag: str = "row_num", rows_per_range: int = 2_000_000) -> DataFrame:
    """Rows beyond the first of each key group, numbered within the group.

    Rows sharing ``keys`` are ordered by ``order_by`` (ascending, NULLs first)
    and numbered from 1; those numbered 2 or more are returned with the number.

    A group of more than ``rows_per_range`` rows, such as all rows without a key, is
    sorted in ranges of the first column of ``order_by``, which must be a number.
    """
    ranged = with_ranges(df, keys, order_by[0], rows_per_range)
    order = [F.col(c).asc_nulls_first() for c in order_by]
    local = ranged.withColumn(tag, F.row_number().over(
        Window.partitionBy(*keys, "_range").orderBy(*order)))
    # only groups of several ranges have rows in front of a range
    sizes = ranged.groupBy(*keys, "_range").agg(F.count("*").alias("_size"))
    earlier = sizes.withColumn("_earlier", F.sum("_size").over(
        Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    ).where("_earlier is not null").drop("_size")
    return (join_groups(local, earlier, [*keys, "_range"])
            .withColumn(tag, (F.col(tag) + F.coalesce("_earlier", F.lit(0))).cast("int"))
            .select(*df.columns, tag).where(F.col(tag) >= 2))
