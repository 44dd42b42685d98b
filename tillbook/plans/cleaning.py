"""Clean retail tables from raw imports.

Rules:

* orders: the latest ``loaded_at`` version of each ``order_id``; dates lose their
  time of day.  Doubtful values (shipped before ordered, unknown staff) are kept.
* order lines: rows without a full (order_id, item_id) key are quarantined; the
  latest version of each line is kept; prices and discounts become decimal(10,2).
* keyed tables (customers, products, stocks and the dimensions): exact repeats
  count once; a key with differing rows, or a NULL key part, sends all of that
  key's raw rows to quarantine.

Each ``*_split`` function returns ``(clean, quarantine)``; quarantine rows are
the raw rows unchanged.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import drop_time, month_of
from tillbook.functions.money import line_net, money_overflows, to_money, try_money
from tillbook.operators.dedup import latest_version

# Primary keys of the retail tables.
KEYS: dict[str, list[str]] = {
    "brands": ["brand_id"],
    "categories": ["category_id"],
    "stores": ["store_id"],
    "staffs": ["staff_id"],
    "customers": ["customer_id"],
    "products": ["product_id"],
    "stocks": ["store_id", "product_id"],
    "shop_orders": ["order_id"],
    "order_items": ["order_id", "item_id"],
}

ORDER_COLUMNS = ["order_id", "customer_id", "order_status", "order_date", "required_date",
                 "shipped_date", "store_id", "staff_id", "loaded_at"]
LINE_COLUMNS = ["order_id", "item_id", "product_id", "quantity", "list_price", "discount",
                "loaded_at"]


def _any_null(cols: list[str]):
    return reduce(or_, [F.col(c).isNull() for c in cols])


def typed_orders(shop_orders: DataFrame) -> DataFrame:
    """Order rows with order, required and ship dates as dates."""
    return shop_orders.select(
        "order_id", "customer_id", "order_status",
        drop_time("order_date").alias("order_date"),
        drop_time("required_date").alias("required_date"),
        drop_time("shipped_date").alias("shipped_date"),
        "store_id", "staff_id", "loaded_at")


def typed_order_lines(order_items: DataFrame) -> DataFrame:
    """Order lines with price and discount as decimal(10,2)."""
    return order_items.select(
        "order_id", "item_id", "product_id", "quantity",
        to_money("list_price").alias("list_price"),
        to_money("discount").alias("discount"), "loaded_at")


def clean_orders_split(shop_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current version of each order, and the rows without an order_id."""
    keyed = shop_orders.where(F.col("order_id").isNotNull())
    clean = typed_orders(latest_version(keyed, ["order_id"]))
    return clean, shop_orders.where(F.col("order_id").isNull())


def clean_orders(shop_orders: DataFrame) -> DataFrame:
    """One row per order_id: its latest load, dates without time of day."""
    return clean_orders_split(shop_orders)[0]


def clean_order_items_split(order_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current version of each order line, and the rows lacking a key part.

    The lines are hash-partitioned on ``order_id`` before versions are chosen,
    which also serves the join to orders that every line analysis makes next.
    """
    has_key = F.col("order_id").isNotNull() & F.col("item_id").isNotNull()
    latest = latest_version(order_items.where(has_key), ["order_id", "item_id"],
                            cluster_by=["order_id"])
    return typed_order_lines(latest), order_items.where(~has_key)


def clean_order_items(order_items: DataFrame) -> DataFrame:
    """One row per (order_id, item_id): its latest load, money as decimals."""
    return clean_order_items_split(order_items)[0]


def keyed_split(df: DataFrame, keys: list[str],
                reject=None) -> tuple[DataFrame, DataFrame]:
    """One row per key where the key's rows agree; quarantine the rest.

    Exact repeats count once.  A key that is NULL in any part, has rows that
    differ in any column, or has a row for which ``reject`` (a Column) is true,
    sends all of its raw rows (repeats included) to quarantine.
    """
    cols = df.columns
    versions = (df.repartition(*keys)
                  .groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")))
    w = Window.partitionBy(*keys)
    bad = F.count(F.lit(1)).over(w) > 1
    if reject is not None:
        bad = bad | (F.max(reject.cast("int")).over(w) == 1)
    flagged = versions.withColumn("_bad", bad | _any_null(keys))
    clean = flagged.where(~F.col("_bad")).select(*cols)
    quarantine = (flagged.where(F.col("_bad"))
                  .select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))
                          .alias("_n"))
                  .select(*cols))
    return clean, quarantine


def clean_keyed(df: DataFrame, keys: list[str]) -> DataFrame:
    return keyed_split(df, keys)[0]


def clean_products_split(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Products keyed by id with list_price as decimal(10,2).

    A price that does not fit decimal(10,2) quarantines the product's rows.
    """
    clean, quarantine = keyed_split(products, ["product_id"],
                                    reject=money_overflows("list_price"))
    return clean.withColumn("list_price", try_money("list_price")), quarantine


def clean_products(products: DataFrame) -> DataFrame:
    return clean_products_split(products)[0]


def clean_customers(customers: DataFrame) -> DataFrame:
    return clean_keyed(customers, ["customer_id"])


def clean_stocks(stocks: DataFrame) -> DataFrame:
    return clean_keyed(stocks, ["store_id", "product_id"])


FACT_COLUMNS = ["order_id", "item_id", "product_id", "quantity", "list_price", "discount", "net",
                "customer_id", "store_id", "staff_id", "order_date", "shipped_date", "month",
                "category_id", "brand_id"]


def shipped_lines(orders: DataFrame, lines: DataFrame,
                  products: DataFrame | None = None) -> DataFrame:
    """The shipped-line fact: clean lines of clean orders that have a ship date.

    ``orders``, ``lines`` and ``products`` are the clean tables.  Lines without a
    shipped order are left out.  ``net`` is exact; ``month`` is the order month.
    With ``products`` given, each line also gets its product's category and
    brand (NULL when the product is missing).  These few numbers per product are
    sent to all tasks, so the lines aren't shuffled again; reports that do not
    need the two columns leave ``products`` out.
    """
    shipped = orders.where(F.col("shipped_date").isNotNull()).select(
        "order_id", "customer_id", "store_id", "staff_id", "order_date", "shipped_date")
    fact = lines.join(shipped, "order_id", "inner")
    cols = ["order_id", "item_id", "product_id", "quantity", "list_price", "discount",
            line_net().alias("net"), "customer_id", "store_id", "staff_id", "order_date",
            "shipped_date", month_of("order_date").alias("month")]
    if products is None:
        return fact.select(*cols)
    fact = fact.join(F.broadcast(products.select("product_id", "category_id", "brand_id")),
                     "product_id", "left")
    return fact.select(*cols, "category_id", "brand_id")
