"""Loading, snapshots, retyping and constraint checks on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.conftest import make_tables
from tillbook.functions.dates import parse_month_first
from tillbook.operators.constraints import (ConstraintViolation, enforce, key_violations,
                                            length_violations, missing_values,
                                            not_null_violations)
from tillbook.operators.retype import (decimal_rejects, retype_date, retype_datetime,
                                       retype_decimal, update_column)


def test_retyping(spark):
    df = spark.createDataFrame(
        [(1.005, dt.datetime(2024, 1, 5, 9, 7), "2024-03-01 10:00:00", "x"),
         (2.5, None, None, "y")],
        "p double, ts timestamp_ntz, iso string, s string")
    out = retype_datetime(retype_date(retype_decimal(df, ["p"]), ["ts"]), ["iso"]).collect()
    assert out[0].p == Decimal("1.01") and out[0].ts == dt.date(2024, 1, 5)
    assert out[0].iso == dt.datetime(2024, 3, 1, 10, 0)
    assert update_column(df, "p", F.lit("3")).schema["p"].dataType.simpleString() == "double"
    big = spark.createDataFrame([(1e9,), (-5.0,), (None,)], "p double")
    assert [r.p for r in decimal_rejects(big, "p").collect()] == [1e9]
    with pytest.raises(PySparkException):
        retype_decimal(big, ["p"]).collect()


def test_constraint_checks(spark):
    keys = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (2, None)], "a int, b int")
    got = sorted(tuple(r) for r in key_violations(keys, ["a", "b"]).collect())
    assert got == sorted([(1, 1, 2), (2, None, 1)], key=str)
    with pytest.raises(ConstraintViolation):
        enforce(key_violations(keys, ["a", "b"]), "pk")
    texts = spark.createDataFrame([("x" * 20,), ("y" * 21,), (None,)], "phone string")
    assert [r.phone for r in length_violations(texts, "phone").collect()] == ["y" * 21]
    raw = spark.createDataFrame([("1",), ("x",), (None,), ("99999999999",), ("2.7",)], "v string")
    assert sorted(str(r.v) for r in not_null_violations(raw, ["v"], "int").collect()) == \
        sorted(["x", "None", "99999999999", "2.7"])
    fractional = spark.createDataFrame([(2.7,), (None,)], "v double")
    assert not_null_violations(fractional, ["v"], "int").count() == 1
    # made-up names for the test, including a blank-only one
    names = spark.createDataFrame([(None,), ("",), (" ",), ("Bo",)], "n string")
    assert missing_values(names).count() == 1
    assert missing_values(names, blank_cols=["n"]).count() == 3


def test_month_first_parse_edge_cases(spark):
    df = spark.createDataFrame([("junk",), ("2/30/2020 9:07",), ("12/31/2020 23:59",),
                                ("2/29/2024 0:00",), ("1/5/2024  9:07",)], "s string")
    got = [r.t for r in df.select(parse_month_first("s").alias("t")).collect()]
    assert got == [None, None, dt.datetime(2020, 12, 31, 23, 59), dt.datetime(2024, 2, 29),
                   None]


def test_small_retail_edge_cases(spark):
    """Hand-computed answers on a four-order shop (made-up rows for the test)."""
    from tillbook.plans import reports

    ts = dt.datetime
    folder = make_tables(spark, tempfile.mkdtemp(prefix="tillbook-shop-"), {
        "shop_orders": [
            (1, 10, 4, ts(2024, 1, 30, 15, 0), ts(2024, 2, 2), ts(2024, 2, 1), 1, 1, ts(2024, 2, 1)),
            (2, 11, 4, ts(2024, 2, 1), ts(2024, 2, 4), ts(2024, 2, 3), 1, 1, ts(2024, 2, 3)),
            (3, 10, 1, ts(2024, 2, 9), ts(2024, 2, 12), None, 1, 2, ts(2024, 2, 9)),
            (4, 12, 4, ts(2024, 2, 10), ts(2024, 2, 13), ts(2024, 2, 11), 2, 1, ts(2024, 2, 11)),
        ],
        "order_items": [
            (1, 1, 100, 2, 10.0, 0.1, ts(2024, 2, 1)),
            (1, 2, 101, 1, 5.5, 0.0, ts(2024, 2, 1)),
            (2, 1, 101, 1, 5.5, 0.2, ts(2024, 2, 3)),
            (3, 1, 100, 9, 10.0, 0.0, ts(2024, 2, 9)),
            (99, 1, 100, 1, 10.0, 0.0, ts(2024, 2, 9)),
        ],
        "products": [(100, "Bike", 1, 1, 2024, 10.0), (101, "Bell", 1, 1, 2024, 5.5)],
        "staffs": [(s, "A", "B", "e", "p", 1, 1, None if s == 1 else 1) for s in (1, 2, 3)],
        "stores": [(s, f"S{s}", "p", "e", "st", "c", "s", "z") for s in (1, 2)],
        "stocks": [(1, 100, 0), (1, 101, 10), (2, 100, 4), (2, 101, 5)],
        "categories": [(1, "Cat")],
        "brands": [(1, "Brand")],
    })

    def rows(name, **kw):
        return sorted((tuple(r) for r in getattr(reports, name)(spark, folder, **kw).collect()),
                      key=str)

    assert rows("monthly_revenue") == [("2024-01", Decimal("23.5000")),
                                       ("2024-02", Decimal("4.4000"))]
    assert rows("store_revenue") == [(1, Decimal("27.9000"))]
    assert len(rows("store_top_products", n=1)) == 2
    seq = {(r[1], r[2]): r[5] for r in rows("product_order_sequence")}
    assert seq[(1, 101)] == 1 and seq[(2, 101)] == 2
    assert sorted(r[5] for r in rows("store_product_monthly")) == [
        Decimal("4.4000"), Decimal("5.5000"), Decimal("9.0000")]
    assert rows("staff_revenue_rank") == [(1, Decimal("27.9000"), 1)]
    assert rows("staff_order_counts") == [(1, 3)]
    assert [r[3] for r in sorted(rows("staff_running_revenue"), key=lambda r: r[1])] == [
        Decimal("23.5000"), Decimal("27.9000")]
    assert [r[2] for r in rows("low_stock")] == [100]
    assert len(rows("stock_catalog")) == 4
    assert [r[3] for r in rows("low_stock_by_category")] == [1, 1]
    assert rows("orphan_order_lines")[0][0] == 99
