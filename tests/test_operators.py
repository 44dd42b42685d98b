"""Operators checked against brute-force results on small hand-made rows."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillbook.operators.dedup import duplicate_rows, split_by_keys, surplus_by_key, tag_duplicates
from tillbook.operators.windows import ranged_cumulative, with_ranges


def _rows(seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        g = rnd.choice([1, 1, 1, 1, 2, 3, None])  # group 1 is hot
        o = rnd.randint(1, 120)
        v = None if rnd.random() < 0.05 else Decimal(rnd.randint(-500, 5000)) / 100
        rows.append((g, o, v))
    return rows


def test_ranged_running_sum_matches_plain_window(spark):
    df = spark.createDataFrame(_rows(), "g int, o long, v decimal(10,2)")
    got = ranged_cumulative(df, ["g"], "o", "run", value="v", rows_per_range=17)
    w = (Window.partitionBy("g").orderBy("o")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    want = df.withColumn("run", F.sum("v").over(w))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_ranged_dense_rank_matches_plain_window(spark):
    df = spark.createDataFrame([(g, o) for g, o, _ in _rows(11)], "g int, o long")
    got = ranged_cumulative(df, ["g"], "o", "seq", rows_per_range=9)
    want = df.withColumn("seq", F.dense_rank().over(Window.partitionBy("g").orderBy("o")))
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def test_ranges_follow_the_rows_and_not_the_values(spark):
    # one far-off value must not leave all others in one range
    df = spark.createDataFrame([(1, i) for i in range(1000)] + [(1, 10**12), (2, 5), (None, 3)],
                               "g int, o long")
    sizes = {(r["g"], r["_range"]): r["count"] for r in with_ranges(
        df, ["g"], "o", 100, pieces=10).groupBy("g", "_range").count().collect()}
    assert len(sizes) == 12 and sizes[2, 0] == sizes[None, 0] == 1
    assert max(sizes.values()) <= 110


def test_large_groups_of_copies_are_written_in_parts(spark):
    df = spark.createDataFrame([(1,)] * 57 + [(2,)] * 3 + [(None,)] * 10 + [(4,)], "k int")
    tags = sorted(map(tuple, tag_duplicates(df, block=10).collect()), key=str)
    assert tags == sorted([(k, i + 1) for k, n in ((1, 57), (2, 3), (None, 10), (4, 1))
                           for i in range(n)], key=str)
    assert duplicate_rows(df, block=10).count() == 56 + 2 + 9


def test_rows_of_a_large_key_group_are_numbered_in_ranges(spark):
    rows = [(None, i % 40, i) for i in range(300)] + [(1, 2, 3), (1, 1, 1), (2, None, None)]
    df = spark.createDataFrame(rows, "k int, a int, b int")
    got = [tuple(r) for r in surplus_by_key(df, ["k"], ["a", "b"], rows_per_range=50).collect()]
    order = sorted(rows[:300], key=lambda r: r[1:])
    assert sorted(got, key=str) == sorted([(*r, i + 1) for i, r in enumerate(order) if i]
                                          + [(1, 2, 3, 2)], key=str)


def test_duplicate_reports(spark):
    rows = [(1, "a"), (1, "a"), (1, "a"), (2, None), (2, None), (3, "b")]
    df = spark.createDataFrame(rows, "k int, s string")
    assert sorted(duplicate_rows(df).collect(), key=str) == sorted(
        [(1, "a"), (1, "a"), (2, None)], key=str)
    tags = sorted(tuple(r) for r in tag_duplicates(df).collect() if r.k == 1)
    assert tags == [(1, "a", 1), (1, "a", 2), (1, "a", 3)]
    assert tag_duplicates(df).count() == len(rows)


def test_surplus_by_key_numbers_after_ordering(spark):
    rows = [(1, 1, 5), (1, 1, 3), (1, 1, None), (1, 2, 1), (None, 2, 1), (None, 2, 2)]
    df = spark.createDataFrame(rows, "a int, b int, c int")
    got = sorted((tuple(r) for r in surplus_by_key(df, ["a", "b"], ["c"]).collect()), key=str)
    assert got == sorted([(1, 1, 3, 2), (1, 1, 5, 3), (None, 2, 2, 2)], key=str)


def test_a_line_end_is_neither_blank_nor_part_of_a_time(spark):
    from tillbook.functions.dates import parse_month_first
    from tillbook.operators.constraints import is_blank

    df = spark.createDataFrame([("1/5/2024 9:07",), ("1/5/2024 9:07\n",), ("\n",), ("  ",)],
                               "t string")
    rows = df.select(parse_month_first("t").isNotNull(), is_blank("t")).collect()
    assert [tuple(r) for r in rows] == [(True, False), (False, False), (False, False),
                                        (False, True)]


def test_only_rows_that_may_have_a_key_are_set_apart(spark):
    keys = spark.createDataFrame([(7 * i,) for i in range(3000)], "k long")
    df = spark.range(200_000).select(F.when(F.col("id") > 0, F.col("id")).alias("id"))
    may, surely_not = split_by_keys(df, keys.where("k > 0"), "id")
    assert may.join(keys, F.col("id") == F.col("k")).count() == 2999
    assert may.count() + surely_not.count() == 200_000 and may.count() < 30_000
    may, surely_not = split_by_keys(df, keys.limit(0), "id")
    assert (may.count(), surely_not.count()) == (0, 200_000)


def test_running_values_need_no_shuffled_joins(spark):
    df = spark.range(1000).selectExpr("id % 3 as g", "id as o")
    found = ranged_cumulative(df, ["g"], "o", "seq")
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.where("seq != 1 + floor(o / 3)").isEmpty()
