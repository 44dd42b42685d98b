"""Jobs over several tables: imports, repairs, refreshes, and what happens after a stop."""

from __future__ import annotations

import random
import tempfile
from collections import Counter
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import as_bag, make_tables
from tillbook.operators.windows import count_below
from tillbook.plans import history, ledger, reports, retail
from tillbook.sources import raw
from tillbook.sources.raw import RAW_SCHEMAS, RETAIL_TABLES, read_raw

CUTOFF = "2025-07-01 00:00:00"


class Stopped(Exception):
    """A job that ends at a chosen moment."""


# -- text import ---------------------------------------------------------------------

@pytest.fixture
def text_files(spark, tmp_path):
    """Empty text files of all tables, and a way to write the text of one."""
    def put(name, body):
        (tmp_path / f"{name}.csv").write_text(",".join(RAW_SCHEMAS[name].names) + "\n" + body,
                                              newline="")
    for name in RETAIL_TABLES:
        put(name, "")
    return str(tmp_path), put


def test_large_text_files_are_split_between_whole_records(spark, tmp_path, monkeypatch):
    # made-up records, some of them damaged on purpose
    lines = ['{},"a ""b"", c"', '{},', '{},""', '{},x,y', '{}', '', '"{}",\\N', '{},é\\\\', '{}," "'] * 40
    last = {"whole": '{},end', "break": '{},"two\n\nlines"', "stray": '{},5" pipe', "blank": ' ',
            "open": '{},"never closed'}
    (tmp_path / "brands.csv").mkdir()
    for name, line in last.items():
        body = "\n".join(text.format(f"{name}{n}") for n, text in enumerate([*lines, line, *lines]))
        (tmp_path / f"brands.csv/{name}.csv").write_text(f"brand_id,brand_name\n{body}\n")
    expected = as_bag(raw.read_text(spark, str(tmp_path), "brands").collect())
    split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    monkeypatch.setattr(raw, "LARGE_FILE", 1000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = raw.read_text(spark, str(tmp_path), "brands").select("*", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_size)
    assert as_bag(row[:-1] for row in rows) == expected
    tasks = {name: len({row[-1] for row in rows if (row[0] or "").startswith(name)}) for name in last}
    assert tasks.pop("whole") > 3 and set(tasks.values()) == {1}


# -- ledger quarantine ---------------------------------------------------------------


def test_names_fill_in_ids_only_where_clear(spark):
    # made-up sales: "ann lee" stands for 1 in 10 of 11 rows, "bo" for 2 in 9 of 10
    rows = ([(1, "Ann Lee")] * 6 + [(1, "ann  lee")] * 4 + [(3, "ANN LEE"), (None, "Ánn Lee")]
            + [(2, "Bo")] * 9 + [(4, "bo"), (None, "BO"), (None, " "), (None, None), (2, ""), (5, None)])
    sales = spark.createDataFrame([(*r, None, None) for r in rows], "emp_id int, emp_name string, "
                                  "sale_ts timestamp_ntz, amount decimal(10,2)")
    got = Counter((r["emp_id"], r["emp_name"]) for r in ledger.standardised(sales).collect())
    assert got == Counter({(1, "Ann Lee"): 11, (2, "Bo"): 10, (3, "ANN LEE"): 1, (4, "bo"): 1,
                           (None, "BO"): 1, (None, " "): 1, (None, None): 1, (5, None): 1})
    assert ledger.standardised(sales.limit(0)).collect() == []


# -- refresh -------------------------------------------------------------------------


# -- exports and master data ---------------------------------------------------------


# -- ranks and transfers -------------------------------------------------------------

def test_rows_below_match_plain_counts(spark):
    values = [7] * 400 + list(range(100)) + [-5, 10**9, None]
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(3)
    known = [v for v in values if v is not None]
    expected = Counter((v, sum(o < v for o in known)) for v in known)
    for ranges in (2, 16):
        assert Counter(map(tuple, count_below(df, "v", "w", ranges).collect())) == expected
    assert count_below(df.limit(0), "v", "w").collect() == []


def test_changes_between_two_tables(spark):
    old = spark.createDataFrame([(1, 5, None), (2, 6, "a"), (3, 7, "b"), (4, 8, "c")],
                                "k int, n int, s string")
    new = spark.createDataFrame([(1, 5, None), (2, 7, None), (3, 7, "b"), (5, 8, "c")], old.schema)
    got = {tuple(r) for r in retail.table_changes(old, new, "k", ["n", "s"]).collect()}
    assert got == {(2, "changed", "n", "6", "7"), (2, "changed", "s", "a", None),
                   (4, "removed", None, None, None), (5, "added", None, None, None)}


def test_transfers_use_spare_stock_only(spark, odd):
    stocks = reports.clean_stocks(spark, odd)
    held = {(r["product_id"], r["store_id"]): r["quantity"] for r in stocks.collect()
            if r["quantity"] is not None}
    spare, short, given, taken = (Counter() for _ in range(4))
    for (product, _), quantity in held.items():
        spare[product] += max(quantity - 5, 0)
        short[product] += max(5 - quantity, 0)
    moved, pairs = Counter(), set()
    for r in retail.stock_transfers(stocks).collect():
        pairs.add((r["product_id"], r["from_store_id"], r["to_store_id"]))
        given[r["product_id"], r["from_store_id"]] += r["quantity"]
        taken[r["product_id"], r["to_store_id"]] += r["quantity"]
        moved[r["product_id"]] += r["quantity"]
        assert r["quantity"] >= 1
    assert all(held[key] - n >= 5 for key, n in given.items())
    assert all(held[key] + n <= 5 for key, n in taken.items())
    assert moved == Counter({p: min(spare[p], short[p]) for p in spare if min(spare[p], short[p])})
    assert len(pairs) == retail.stock_transfers(stocks).count() > 0


def test_a_product_counts_whatever_its_price(spark, tmp_path):
    day = datetime(2024, 3, 5)
    base = make_tables(spark, str(tmp_path), {
        "products": [(1, "Gold frame", 1, 1, 2024, 1e12)], "stocks": [(1, 1, 2)],
        "categories": [(1, "Frames")], "brands": [(1, "Acme")], "stores": [(1, "Main", *[""] * 6)],
        "shop_orders": [(1, 1, 4, day, day, day, 1, 1, day)],
        "order_items": [(1, 1, 1, 3, 10.0, 0.0, day)]})
    for report in (reports.store_top_products, reports.product_order_sequence, reports.low_stock,
                   reports.stock_catalog, reports.low_stock_by_category):
        assert report(spark, base).count() == 1, report.__name__
    assert reports.sales_fact(spark, base).first()["category_id"] == 1
    assert reports.clean_products(spark, base).count() == 0


# -- history -------------------------------------------------------------------------


def test_latest_history_is_the_present_revenue(spark, odd):
    found = reports.revenue_history(spark, odd)
    last = found.agg(F.max("known_month")).first()[0]
    now = found.where(F.col("known_month") == last).select("month", "revenue")
    assert as_bag(now.collect()) == as_bag(reports.monthly_revenue(spark, odd).collect())


def test_a_day_is_final_after_its_limit(spark, tmp_path):
    day, in_time, late = datetime(2024, 1, 1, 9), datetime(2024, 1, 31, 23), datetime(2024, 2, 1)
    moved = datetime(2024, 1, 20)
    base = make_tables(spark, str(tmp_path), {
        # order 1 moves to another day too late; order 2 ships too late; order 3 moves in time
        "shop_orders": [(1, 1, 4, day, day, day, 1, 1, day), (1, 1, 4, moved, day, day, 1, 1, late),
                        (2, 1, 3, day, day, None, 1, 1, day), (2, 1, 4, day, day, day, 1, 1, late),
                        (3, 1, 4, day, day, day, 2, 1, day), (3, 1, 4, moved, day, day, None, 1, in_time)],
        "order_items": [(1, 1, 1, 1, 10.0, 0.0, in_time), (1, 1, 1, 2, 10.0, 0.0, late),
                        (1, 2, 1, 5, 10.0, 0.0, late), (2, 1, 1, 1, 5.0, 0.0, day),
                        (3, 1, 1, 1, 7.0, None, day)]})
    tables = (read_raw(spark, base, name) for name in ("shop_orders", "order_items"))
    assert {tuple(r) for r in history.daily_revenue(*tables, 30).collect()} == {
        (1, date(2024, 1, 1), 10, 1), (1, date(2024, 1, 20), 70, 2), (None, date(2024, 1, 20), None, 1)}
