"""Audits of the raw imports: profiles, key checks, duplicates, lengths, orphans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.constraints import key_violations, length_violations

LINE_SURPLUS_ORDER = ["product_id", "quantity", "list_price", "discount", "loaded_at"]

# Single-column keys checked by :func:`primary_key_violations`.
SINGLE_KEYS = {
    "brands": "brand_id",
    "categories": "category_id",
    "stores": "store_id",
    "staffs": "staff_id",
    "customers": "customer_id",
    "products": "product_id",
    "shop_orders": "order_id",
}

# Tables whose phone column must fit a 20-character text column, with their id.
PHONE_TABLES = {"customers": "customer_id", "staffs": "staff_id", "stores": "store_id"}


def column_profile(table_name: str, df: DataFrame) -> DataFrame:
    """One row per column: type, rows, NULLs and distinct non-NULL values.

    All counts of a table come from one aggregation pass.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count(F.col(c)).alias(f"_nn{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"_d{i}"))
    stats = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.lit(i).alias("_pos"),
                        (F.col("_rows") - F.col(f"_nn{i}")).alias("null_count"),
                        F.col(f"_d{i}").alias("distinct_count"))
               for i, (c, f) in enumerate(zip(df.columns, df.schema.fields))]
    return (stats.select(F.col("_rows").alias("row_count"),
                         F.explode(F.array(*entries)).alias("e"))
            .select(F.lit(table_name).alias("table_name"), "e.column_name", "e.data_type",
                    "row_count", "e.null_count", "e.distinct_count"))


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName,
                  [column_profile(name, df) for name, df in tables.items()])


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL or repeated single-column key values per table, with their row counts."""
    parts = []
    for name, key in SINGLE_KEYS.items():
        v = key_violations(tables[name].select(key), [key])
        parts.append(v.select(F.lit(name).alias("table_name"),
                              F.col(key).cast("bigint").alias("key_value"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


def composite_key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    return key_violations(df.select(*keys), keys)


def phone_length_violations(tables: dict[str, DataFrame], max_len: int = 20) -> DataFrame:
    parts = []
    for name, key in PHONE_TABLES.items():
        v = length_violations(tables[name].select(key, "phone"), "phone", max_len)
        parts.append(v.select(F.lit(name).alias("table_name"),
                              F.col(key).cast("bigint").alias("row_id"), "phone",
                              F.char_length("phone").alias("phone_length")))
    return reduce(DataFrame.unionByName, parts)


def orphan_order_lines(lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Clean lines whose order_id never occurs among the orders."""
    return (lines.join(shop_orders.select("order_id"), "order_id", "left_anti")
            .select("order_id", "item_id", "product_id", "quantity", "list_price", "discount"))


# References between the raw retail tables: child table and column, and the parent table.
REFERENCES = (
    ("order_items", "order_id", "shop_orders"), ("order_items", "product_id", "products"),
    ("stocks", "product_id", "products"), ("stocks", "store_id", "stores"),
    ("shop_orders", "customer_id", "customers"), ("shop_orders", "store_id", "stores"),
    ("shop_orders", "staff_id", "staffs"), ("staffs", "store_id", "stores"),
    ("staffs", "manager_id", "staffs"), ("products", "brand_id", "brands"),
    ("products", "category_id", "categories"))


def foreign_key_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """Per reference: rows, rows without a value, and rows and values that no parent row has.

    Each child table is read once for all its references.  Their values are counted
    first, so the join with the parents' ids handles every value once, not every row.
    """
    counted, parents = [], []
    for child in dict.fromkeys(child for child, _, _ in REFERENCES):
        refs = [F.struct(F.lit(i).alias("ref"), F.lit(parent).alias("parent"),
                         F.col(column).cast("long").alias("value"))
                for i, (table, column, parent) in enumerate(REFERENCES) if table == child]
        counted.append(raw[child].select(F.inline(F.array(*refs)))
                       .groupBy("ref", "parent", "value").agg(F.count("*").alias("n")))
    for parent in dict.fromkeys(parent for _, _, parent in REFERENCES):
        parents.append(raw[parent].select(F.lit(parent).alias("parent"), F.col(
            SINGLE_KEYS[parent]).cast("long").alias("value")).distinct()
            .withColumn("known", F.lit(True)))
    values = reduce(DataFrame.unionByName, counted).join(
        reduce(DataFrame.unionByName, parents), ["parent", "value"], "left")
    orphan = F.col("value").isNotNull() & F.col("known").isNull()
    found = values.groupBy("ref").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_rows"),
        F.sum(F.when(orphan, F.col("n"))).alias("orphan_rows"), F.count_if(orphan).alias("orphan_values"))
    every = raw["stores"].sparkSession.createDataFrame(
        [(i, *reference) for i, reference in enumerate(REFERENCES)],
        "ref int, child_table string, child_column string, parent_table string")
    return every.join(found, "ref", "left").select(
        "child_table", "child_column", "parent_table",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("row_count", "null_rows", "orphan_rows", "orphan_values")])
