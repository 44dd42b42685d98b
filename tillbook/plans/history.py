"""Results as they were known at an earlier time, from all loaded versions of orders and lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import drop_time, month_of
from tillbook.functions.money import line_net, to_money
from tillbook.operators.dedup import latest_version
from tillbook.plans.retail import REVENUE


def _load_month():
    return F.trunc(drop_time("loaded_at"), "month")


def _monthly_versions(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The last version of each key in every month that brought one.

    It held from the month ``<name>_from`` until before ``<name>_until`` (NULL: until now).
    """
    known = " and ".join(f"{column} is not null" for column in [*keys, "loaded_at"])
    since = f"{name}_from"
    latest = latest_version(rows.where(known).withColumn(since, _load_month()), [*keys, since],
                            cluster_by=["order_id"])
    return latest.withColumn(f"{name}_until", F.lead(since).over(
        Window.partitionBy(*keys).orderBy(since)))


def revenue_history(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Shipped lines and revenue per order month, as known at the end of every load month.

    A line counts while both its version and a shipped version of its order hold.  It is added
    in the first month of that time and taken away in the month after the last, so every version
    is read once, however many months there are.  Rows without ``loaded_at`` are left out.
    """
    orders = _monthly_versions(shop_orders, ["order_id"], "order").where(
        "shipped_date is not null").select(
        "order_id", "order_from", "order_until", month_of("order_date").alias("month"))
    lines = _monthly_versions(order_items, ["order_id", "item_id"], "line").withColumns(
        {c: to_money(c) for c in ("list_price", "discount")}).select(
        "order_id", "line_from", "line_until", line_net().alias("net"))
    held = orders.join(lines, "order_id").select(
        "month", "net", F.greatest("order_from", "line_from").alias("since"),
        F.least("order_until", "line_until").alias("until")).where("until is null or since < until")
    changes = held.select("month", F.inline(F.array(
        F.struct(F.col("since").alias("known"), F.lit(1).alias("lines"), F.col("net").alias("net")),
        F.struct(F.col("until").alias("known"), F.lit(-1).alias("lines"), (-F.col("net")).alias("net"))
    ))).where("known is not null").groupBy("month", "known").agg(
        F.sum("lines").alias("lines"), F.sum(F.when(F.col("net").isNotNull(), F.col("lines")))
        .alias("valued"), F.sum("net").cast(REVENUE).alias("revenue"))

    loads = shop_orders.select(_load_month().alias("known")).union(
        order_items.select(_load_month())).where("known is not null").distinct()
    last = F.lit(loads.agg(F.max("known")).first()[0]).cast("date")
    in_order = Window.partitionBy("month").orderBy("known")
    until_now = in_order.rowsBetween(Window.unboundedPreceding, 0)
    sums = changes.select("month", "known", *[F.sum(c).over(until_now).alias(c)
                                              for c in ("lines", "valued", "revenue")],
                          F.add_months(F.lead("known").over(in_order), -1).alias("upto"))
    months = F.sequence("known", F.coalesce("upto", last), F.expr("interval 1 month"))
    return (sums.where("lines > 0").withColumn("known", F.explode(months))
            .join(loads, "known", "left_semi")
            .select("month", month_of("known").alias("known_month"), "lines",
                    F.when(F.col("valued") > 0, F.col("revenue")).cast(REVENUE).alias("revenue")))


def _versions(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Every version of each key, with when it was loaded and when the next one was."""
    known = " and ".join(f"{column} is not null" for column in [*keys, "loaded_at"])
    once = latest_version(rows.where(known), [*keys, "loaded_at"], cluster_by=["order_id"])
    return once.withColumns({f"{name}_from": F.col("loaded_at"), f"{name}_until": F.lead(
        "loaded_at").over(Window.partitionBy(*keys).orderBy("loaded_at"))})


def daily_revenue(shop_orders: DataFrame, order_items: DataFrame, lateness_days: int) -> DataFrame:
    """Shipped revenue and lines per store and order day, as known ``lateness_days`` after the day.

    What is loaded later changes nothing: new orders and lines are left out, and of corrected
    ones the earlier version counts.  An order that moves to another day after its first day
    became final can therefore count on both.
    """
    limit = F.date_add("order_date", 1 + lateness_days).cast("timestamp_ntz")

    def held(name: str):
        until = F.col(f"{name}_until")
        return (F.col(f"{name}_from") < limit) & (until.isNull() | (until >= limit))

    orders = _versions(shop_orders, ["order_id"], "order").select(
        "order_id", "store_id", drop_time("order_date").alias("order_date"), "shipped_date",
        "order_from", "order_until").where(held("order") & F.col("shipped_date").isNotNull())
    lines = _versions(order_items, ["order_id", "item_id"], "line").withColumns(
        {c: to_money(c) for c in ("list_price", "discount")}).select(
        "order_id", "line_from", "line_until", line_net().alias("net"))
    return (orders.join(lines, "order_id").where(held("line")).groupBy("store_id", "order_date")
            .agg(F.sum("net").cast(REVENUE).alias("revenue"), F.count("*").alias("lines")))
