"""Retail analyses over the clean tables and the shipped-line fact.

``fact`` is :func:`tillbook.plans.cleaning.shipped_lines`; ``orders``,
``products`` and ``stocks`` are the clean tables; ``stores``, ``staffs``,
``categories`` and ``brands`` are fixed-size dimension tables (a dozen stores,
a few dozen staff), which are broadcast to the fact-side tasks.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import try_money
from tillbook.operators.windows import (change_from_previous, count_below, leaders_per_group,
                                        ranged_cumulative, top_n_per_group)
from tillbook.session import materialized

REVENUE = "decimal(38,4)"


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Shipped revenue per order month (``yyyy-MM``)."""
    return fact.groupBy("month").agg(F.sum("net").cast(REVENUE).alias("revenue"))


def store_revenue(fact: DataFrame) -> DataFrame:
    """Shipped revenue per store; stores without shipped lines are absent."""
    return fact.groupBy("store_id").agg(F.sum("net").cast(REVENUE).alias("revenue"))


def store_top_products(fact: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """Products at each store's ``n`` highest distinct unit totals (whole tied levels)."""
    units = (fact.groupBy("store_id", "product_id")
                 .agg(F.sum("quantity").cast("bigint").alias("units"))
                 .join(products.select("product_id", "product_name"), "product_id", "inner"))
    ranked = top_n_per_group(units, ["store_id"], "units", n, method="dense_rank")
    return ranked.select("store_id", "product_id", "product_name", "units", "ranking")


def product_order_sequence(fact: DataFrame, products: DataFrame) -> DataFrame:
    """For each shipped line, its order's position among the store's orders of the product.

    The position is a dense rank of ``order_id`` per (store, product), computed
    over row ranges so that a best-selling product at a large store is not
    ranked in one task.  Names are added last, so they aren't shuffled with the lines.
    """
    lines = fact.select("store_id", "order_id", "product_id", "quantity")
    ranked = ranged_cumulative(lines, ["store_id", "product_id"], "order_id", "order_seq")
    named = ranked.join(F.broadcast(products.select("product_id", "product_name")), "product_id")
    return named.select("store_id", "order_id", "product_id", "product_name", "quantity",
                         "order_seq")


def order_amounts(fact: DataFrame) -> DataFrame:
    """Value of each order with shipped lines."""
    return (fact.groupBy("order_id", "customer_id", "order_date")
                .agg(F.sum("net").cast(REVENUE).alias("amount")))


def store_product_monthly(fact: DataFrame) -> DataFrame:
    """Units and unit-weighted net price per store, product, line price and month.

    ``avg_price`` divides the exact net sum by the units and rounds once to 4
    places (half away from zero); NULL when there are no units.
    """
    g = fact.groupBy("store_id", "product_id", "list_price", "month").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("net").alias("_net"))
    ratio = (F.col("_net").cast("decimal(24,4)") /
             F.nullif(F.col("units"), F.lit(0)).cast("decimal(13,0)"))
    return g.select("store_id", "product_id", "list_price", "month", "units",
                    F.round(ratio, 4).cast(REVENUE).alias("avg_price"))


def staff_revenue_rank(fact: DataFrame, staffs: DataFrame) -> DataFrame:
    """Listed staff members with shipped revenue, ranked (gaps after ties)."""
    rev = (fact.join(staffs.select("staff_id"), "staff_id", "left_semi")
               .groupBy("staff_id").agg(F.sum("net").cast(REVENUE).alias("revenue")))
    w = Window.orderBy(F.col("revenue").desc_nulls_last())
    return rev.withColumn("ranking", F.rank().over(w))


def _shipped_orders(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("shipped_date").isNotNull())


def staff_order_counts(orders: DataFrame, staffs: DataFrame) -> DataFrame:
    """Shipped orders per listed staff member who has any (orders without lines count)."""
    return (_shipped_orders(orders).join(staffs.select("staff_id"), "staff_id", "left_semi")
            .groupBy("staff_id").agg(F.count("order_id").alias("order_count")))


def staff_order_counts_all(orders: DataFrame, staffs: DataFrame) -> DataFrame:
    """Shipped orders for every listed staff member, zero when there are none."""
    counts = (_shipped_orders(orders).groupBy("staff_id")
              .agg(F.count("order_id").alias("order_count")))
    return (staffs.select("staff_id").distinct().join(counts, "staff_id", "left")
            .select("staff_id", F.coalesce("order_count", F.lit(0)).cast("bigint")
                    .alias("order_count")))


def staff_running_revenue(fact: DataFrame) -> DataFrame:
    """Each staff member's cumulative shipped revenue in order-id sequence.

    One row per order.  The running total is computed over ranges of orders, so
    a staff member with a large share of all orders is spread over many tasks.
    """
    per_order = (fact.groupBy("staff_id", "order_id")
                     .agg(F.sum("net").cast(REVENUE).alias("revenue")))
    run = ranged_cumulative(per_order, ["staff_id"], "order_id", "running_total",
                            value="revenue")
    return run.select("staff_id", "order_id", "revenue",
                      F.col("running_total").cast(REVENUE).alias("running_total"))


def low_stock(stocks: DataFrame, stores: DataFrame, products: DataFrame,
              store_id: int = 1, below: int = 10) -> DataFrame:
    """One store's products with stock strictly below ``below``."""
    s = stocks.where((F.col("store_id") == store_id) & (F.col("quantity") < below))
    return (s.join(stores.select("store_id", "store_name"), "store_id", "inner")
             .join(products.select("product_id", "product_name"), "product_id", "inner")
             .select("store_id", "store_name", "product_id", "product_name", "quantity"))


def stock_catalog(stocks: DataFrame, stores: DataFrame, products: DataFrame,
                  categories: DataFrame) -> DataFrame:
    """Every stock row with store, product and category names (zero stock included)."""
    return (stocks.join(stores.select("store_id", "store_name"), "store_id", "inner")
            .join(products.select("product_id", "product_name", "category_id"),
                  "product_id", "inner")
            .join(categories.select("category_id", "category_name"), "category_id",
                  "inner")
            .select("store_id", "store_name", "product_id", "product_name", "quantity",
                    "category_name"))


def low_stock_by_category(catalog: DataFrame, below: int = 5) -> DataFrame:
    """Per store and category name, products whose own stock is below ``below``."""
    return (catalog.where(F.col("quantity") < below)
            .groupBy("store_id", "store_name", "category_name")
            .agg(F.count("product_id").alias("product_count")))


def store_monthly_revenue_change(fact: DataFrame) -> DataFrame:
    """Store revenue per month and its change since the store's previous month with sales."""
    g = (fact.where(F.col("month").isNotNull()).groupBy("store_id", "month")
             .agg(F.sum("net").cast(REVENUE).alias("revenue")))
    out = change_from_previous(g, ["store_id"], [F.col("month")], "revenue",
                               "prev_revenue", "change")
    return out.select("store_id", "month", "revenue",
                      F.col("prev_revenue").cast(REVENUE).alias("prev_revenue"),
                      F.col("change").cast(REVENUE).alias("change"))


def category_brand_revenue(fact: DataFrame, categories: DataFrame,
                           brands: DataFrame) -> DataFrame:
    """Shipped units and revenue per product category and brand."""
    g = fact.groupBy("category_id", "brand_id").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("net").cast(REVENUE).alias("revenue"))
    return (g.join(categories.select("category_id", "category_name"), "category_id", "left")
             .join(brands.select("brand_id", "brand_name"), "brand_id", "left")
             .select("category_id", "category_name", "brand_id", "brand_name", "units",
                     "revenue"))


def late_shipments_by_store(orders: DataFrame) -> DataFrame:
    """Per store: shipped orders, those shipped after the required date, and the share."""
    late = F.col("shipped_date") > F.col("required_date")
    g = (_shipped_orders(orders).groupBy("store_id")
         .agg(F.count(F.lit(1)).alias("shipped_orders"),
              F.count(F.when(late, 1)).alias("late_orders")))
    return g.withColumn("late_share",
                        F.col("late_orders").cast("double") / F.col("shipped_orders"))


def unshipped_backlog(orders: DataFrame) -> DataFrame:
    """Open (pending or processing) unshipped orders per store and the oldest order date."""
    open_orders = orders.where(F.col("shipped_date").isNull() &
                               F.col("order_status").isin(1, 2))
    return open_orders.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("open_orders"),
        F.min("order_date").alias("oldest_order_date"))


def customer_lifetime_value(fact: DataFrame) -> DataFrame:
    """Per customer: shipped orders, revenue, first and last order date.

    Aggregates to one row per order first, so counting orders needs no
    distinct aggregate.
    """
    per_order = fact.groupBy("customer_id", "order_id").agg(
        F.sum("net").alias("_net"), F.min("order_date").alias("_date"))
    return per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_net").cast(REVENUE).alias("revenue"),
        F.min("_date").alias("first_order_date"),
        F.max("_date").alias("last_order_date"))


def top_customers_per_store(fact: DataFrame, n: int = 10) -> DataFrame:
    """Each store's highest-spending customers (rank, ties kept)."""
    g = (fact.where(F.col("customer_id").isNotNull() & F.col("net").isNotNull())
             .groupBy("store_id", "customer_id")
             .agg(F.sum("net").cast(REVENUE).alias("revenue")))
    return top_n_per_group(g, ["store_id"], "revenue", n, method="rank").select(
        "store_id", "customer_id", "revenue", "ranking")


def staff_monthly_leaders(fact: DataFrame) -> DataFrame:
    """Each month's top-earning staff members (as on the order), ties kept."""
    g = (fact.where(F.col("month").isNotNull() & F.col("net").isNotNull())
             .groupBy("staff_id", "month")
             .agg(F.sum("net").cast(REVENUE).alias("revenue")))
    return leaders_per_group(g, ["month"], "revenue").select("month", "staff_id", "revenue")


def _month_index(col: str):
    return (F.substring(col, 1, 4).cast("int") * 12 + F.substring(col, 6, 2).cast("int"))


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers of each first-purchase month who buy in each later month."""
    active = (fact.where(F.col("customer_id").isNotNull() & F.col("month").isNotNull())
                  .select("customer_id", "month").distinct())
    w = Window.partitionBy("customer_id")
    cohorts = active.withColumn("cohort_month", F.min("month").over(w))
    return (cohorts.withColumn("months_since",
                               (_month_index("month") - _month_index("cohort_month")).cast("int"))
            .groupBy("cohort_month", "months_since")
            .agg(F.count(F.lit(1)).alias("customers")))


def stock_cover(stocks: DataFrame, fact: DataFrame, as_of: str = "2025-10-01",
                days: int = 90) -> DataFrame:
    """Stock on hand against shipped units of the ``days`` before ``as_of``."""
    end = F.lit(as_of).cast("date")
    recent = fact.where((F.col("order_date") >= F.date_sub(end, days)) &
                        (F.col("order_date") < end))
    demand = recent.groupBy("store_id", "product_id").agg(
        F.sum("quantity").cast("bigint").alias("_units"))
    joined = stocks.join(demand, ["store_id", "product_id"], "left")
    units = F.coalesce("_units", F.lit(0)).cast("bigint")
    cover = F.when(units != 0, F.col("quantity").cast("double") * days / units)
    return joined.select("store_id", "product_id", "quantity", units.alias("units_90d"),
                         cover.alias("cover_days"))


def product_pair_counts(fact: DataFrame, min_orders: int = 5) -> DataFrame:
    """Pairs of different products bought in the same shipped order, with order counts.

    Products that occur in fewer than ``min_orders`` orders cannot be part of a
    qualifying pair, so they are removed before the self-join on order.
    """
    baskets = fact.select("order_id", "product_id").where(
        F.col("product_id").isNotNull()).distinct()
    frequent = (baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
                .where(F.col("_orders") >= min_orders).select("product_id"))
    kept = baskets.join(frequent, "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
            .where(F.col("orders") >= min_orders))


def revenue_reconciliation(fact: DataFrame) -> DataFrame:
    """Grand totals of revenue grouped by month, by store and by order, and whether they agree.

    The three groupings come from one pass over the fact (grouping sets), and
    each grand total sums its grouping's per-group revenues, as the monthly,
    store and order reports would.
    """
    per_group = fact.groupingSets([["month"], ["store_id"], ["order_id"]],
                                  "month", "store_id", "order_id").agg(
        F.sum("net").alias("_v"), F.grouping_id().alias("_set"))
    # grouping_id bits, highest first: month, store_id, order_id (1 = rolled up)
    by = {"by_month": 3, "by_store": 5, "by_order": 6}
    totals = per_group.agg(*[F.sum(F.when(F.col("_set") == gid, F.col("_v"))).cast(REVENUE)
                             .alias(name) for name, gid in by.items()])
    same = (F.col("by_month").eqNullSafe(F.col("by_store")) &
            F.col("by_store").eqNullSafe(F.col("by_order")))
    return totals.withColumn("consistent", same)


def staff_hierarchy_revenue(fact: DataFrame, staffs: DataFrame) -> DataFrame:
    """Each listed staff member's own shipped revenue and that of their whole team.

    The team is the member and everyone below them through ``manager_id``
    links; ``depth`` counts the links up to the head of the chain.
    """
    from tillbook.operators.graph import hierarchy_paths

    people = staffs.select("staff_id", "manager_id").dropDuplicates(["staff_id"])
    own = (fact.join(people.select("staff_id"), "staff_id", "left_semi")
               .groupBy("staff_id").agg(F.sum("net").alias("_own")))
    paths = hierarchy_paths(people, node="staff_id", parent="manager_id")
    with_own = paths.join(own.withColumnRenamed("staff_id", "node"), "node", "left")
    team = with_own.groupBy(F.col("ancestor").alias("staff_id")).agg(
        F.sum(F.coalesce("_own", F.lit(0))).cast(REVENUE).alias("team_revenue"))
    depth = paths.groupBy(F.col("node").alias("staff_id")).agg(
        F.max("distance").cast("int").alias("depth"))
    return (people.join(depth, "staff_id").join(own, "staff_id", "left").join(team, "staff_id")
            .select("staff_id", "manager_id", "depth",
                    F.coalesce("_own", F.lit(0)).cast(REVENUE).alias("own_revenue"),
                    "team_revenue"))


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Group customer ids that share an email (trimmed, any case) or a phone (blanks removed).

    Links chain: ids are clustered by connected components.  Each id gets the
    smallest id of its cluster and the cluster's size.
    """
    from tillbook.operators.graph import connected_components, star_links

    email = F.lower(F.trim(F.col("email")))
    phone = F.regexp_replace(F.col("phone"), r"\s", "")
    keys = (customers.select("customer_id", F.concat(F.lit("e:"), email).alias("k"))
            .where(email != "")
            .unionByName(customers.select("customer_id", F.concat(F.lit("p:"), phone).alias("k"))
                         .where(phone != "")))
    ids = customers.select("customer_id").distinct()
    labels = connected_components(ids, star_links(keys, "customer_id", "k"),
                                  node="customer_id")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("customer_id", F.col("label").alias("cluster_id"),
                                              "cluster_size")


def approx_distinct_customers(fact: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct buying customers per store and month.

    Every group is summarised by a sketch of ``2**precision`` registers, which is
    combined before the shuffle.  It counts small groups almost exactly; the
    standard error on large ones is below 1 %.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", precision))
    return (fact.where(F.col("customer_id").isNotNull()).groupBy("store_id", "month")
            .agg(sketch.cast("double").alias("customers_est")))


def approx_order_value_quantiles(fact: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile shipped order value per store.

    Order values are summed per order first; the percentiles come from
    mergeable quantile sketches, so a large store is summarised map-side.
    """
    per_order = (fact.groupBy("order_id", "store_id").agg(F.sum("net").alias("amount"))
                 .where(F.col("amount").isNotNull()))
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (per_order.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("store_id", "orders", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def top_products_by_share(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products whose shipped units are at least ``min_share`` of all shipped units.

    Units per product are summed exactly (a partially aggregated group-by), so
    the estimates carry no error; the total is a scalar subquery.
    """
    units = fact.groupBy("product_id").agg(F.sum("quantity").cast("double").alias("units_est"))
    total = fact.agg(F.sum("quantity").cast("double")).scalar()
    return (units.where(F.col("units_est") >= total * min_share)
            .select("product_id", "units_est", (F.col("units_est") / total).alias("share_est")))


def store_revenue_forecast(fact: DataFrame, horizon: int = 3) -> DataFrame:
    """Linear-trend forecast of each store's shipped revenue for the next months."""
    from tillbook.operators.forecast import linear_trend_forecast

    monthly = (fact.where(F.col("month").isNotNull()).groupBy("store_id", "month")
               .agg(F.sum("net").alias("revenue")))
    return linear_trend_forecast(monthly, ["store_id"], "month", "revenue", horizon,
                                 out="revenue_forecast")


def _ratio4(num: str, den: str):
    """``num / den`` rounded once to 4 places (half away from zero); NULL when ``den`` is 0."""
    ratio = (F.col(num).cast("decimal(24,4)") /
             F.nullif(F.col(den), F.lit(0)).cast("decimal(13,0)"))
    return F.round(ratio, 4).cast(REVENUE)


def store_basket_size(fact: DataFrame) -> DataFrame:
    """Mean shipped lines, units and net value per shipped order, per store and order month.

    Lines are first summed per order; the fact is already hash-partitioned on
    ``order_id`` by its join, so that step adds no shuffle.  The second step
    has one group per store and month and is combined map-side.
    """
    per_order = fact.groupBy("order_id", "store_id", "month").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("quantity").alias("_units"),
        F.sum("net").alias("_value"))
    g = per_order.groupBy("store_id", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_lines").alias("_lines"),
        F.sum("_units").alias("_units"),
        F.sum("_value").alias("_value"))
    return g.select("store_id", "month", "orders",
                    _ratio4("_lines", "orders").alias("avg_lines"),
                    _ratio4("_units", "orders").alias("avg_units"),
                    _ratio4("_value", "orders").alias("avg_value"))


def inactive_staff_sales(fact: DataFrame, staffs: DataFrame) -> DataFrame:
    """Shipped sales booked under staff members marked inactive, per order store.

    ``staffs`` is the fixed staff dimension; its inactive members are
    broadcast and semi-joined to the fact before aggregating, so only their
    lines reach the shuffle.
    """
    inactive = staffs.where(F.col("active") == 0).select(
        "staff_id", "first_name", "last_name", F.col("store_id").alias("home_store_id"))
    lines = fact.join(inactive.select("staff_id"), "staff_id", "left_semi")
    per_order = lines.groupBy("store_id", "staff_id", "order_id").agg(
        F.sum("net").alias("_net"), F.min("order_date").alias("_date"))
    g = per_order.groupBy("store_id", "staff_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_net").cast(REVENUE).alias("revenue"),
        F.min("_date").alias("first_order_date"),
        F.max("_date").alias("last_order_date"))
    return g.join(inactive, "staff_id", "inner").select(
        "store_id", "staff_id", "first_name", "last_name", "home_store_id", "orders",
        "revenue", "first_order_date", "last_order_date")


def customer_repeat_interval(orders: DataFrame) -> DataFrame:
    """Days between a customer's consecutive shipped orders: median and mean.

    Orders are counted per customer and order date first (combined map-side,
    so a customer who orders very often ships one row per day).  Orders on the
    same day are 0 days apart, so the gaps are those zeros plus one gap between
    each pair of consecutive distinct dates.  A window over a customer
    therefore holds at most one row per calendar day, and the exact median is
    read from a histogram of gap values.  The mean telescopes to
    (last - first) / (orders - 1).  Customers with one shipped order have NULL
    gaps.  After the per-day step every operator keeps the partitioning on
    ``customer_id``.
    """
    shipped = _shipped_orders(orders).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    days = shipped.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("_n"))
    customer = Window.partitionBy("customer_id")
    w = customer.orderBy("order_date")
    gaps = days.select(
        "customer_id", "_n",
        F.datediff("order_date", F.lag("order_date").over(w)).alias("_gap"),
        F.sum("_n").over(customer).cast("bigint").alias("orders"),
        F.min("order_date").over(customer).alias("first_order_date"),
        F.max("order_date").over(customer).alias("last_order_date"))
    totals = ["customer_id", "orders", "first_order_date", "last_order_date"]
    # each day gives (_n - 1) gaps of 0 and, after the first day, one gap to the day
    # before; the zero-weight row keeps customers with a single order
    pieces = F.explode(F.array(
        F.struct(F.lit(0).alias("gap"), (F.col("_n") - 1).alias("k")),
        F.struct(F.col("_gap").alias("gap"), F.lit(1).cast("bigint").alias("k"))))
    hist = (gaps.select(*totals, pieces.alias("_p"))
                .select(*totals, "_p.gap", "_p.k")
                .where(F.col("gap").isNotNull())
                .groupBy(*totals, "gap").agg(F.sum("k").alias("k")))
    cw = customer.orderBy("gap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("_cum", F.sum("k").over(cw))
    # the two middle positions of the sorted gaps (equal when the count is odd)
    n_gaps = F.col("orders") - 1
    lo, hi = F.floor((n_gaps + 1) / 2), F.floor(n_gaps / 2) + 1
    span = F.datediff("last_order_date", "first_order_date")
    mean = span.cast("decimal(24,4)") / F.nullif(n_gaps, F.lit(0)).cast("decimal(13,0)")
    return cum.groupBy(*totals).agg(
        ((F.min(F.when(F.col("_cum") >= lo, F.col("gap"))) +
          F.min(F.when(F.col("_cum") >= hi, F.col("gap")))) / 2)
        .cast("double").alias("median_gap_days"),
        F.round(F.first(mean), 4).cast("decimal(18,4)").alias("mean_gap_days"))


def store_discount_share(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per store and order month: share of shipped gross value given as line discounts,
    and share of lines sold at a price that differs from the product's catalogue price.

    Lines are first combined per store, month, product and line price (map-side),
    and only that much smaller aggregate is joined to the products, so the
    best-selling product is never shuffled line by line.  Lines whose product is
    not in the catalogue do not count as promotional.
    """
    gross = F.col("quantity") * F.col("list_price")
    per_price = fact.groupBy("store_id", "month", "product_id", "list_price").agg(
        F.sum(gross).alias("_gross"),
        F.sum(gross * F.col("discount")).alias("_discount"),
        F.count(F.lit(1)).alias("_lines"))
    catalogue = products.select("product_id", F.col("list_price").alias("_catalogue"))
    joined = per_price.join(catalogue, "product_id", "left")
    promo = F.when(F.col("list_price") != F.col("_catalogue"), F.col("_lines")).otherwise(0)
    g = joined.groupBy("store_id", "month").agg(
        F.sum("_gross").alias("gross"),
        F.sum("_discount").alias("discount_given"),
        F.sum("_lines").alias("lines"),
        F.sum(promo).alias("promo_lines"))
    share = (F.col("discount_given").cast("decimal(28,4)") /
             F.nullif(F.col("gross"), F.lit(0)).cast("decimal(26,2)"))
    return g.select("store_id", "month", F.col("gross").cast(REVENUE).alias("gross"),
                    F.col("discount_given").cast(REVENUE).alias("discount_given"),
                    F.round(share, 4).cast(REVENUE).alias("discount_share"),
                    F.col("lines").cast("bigint").alias("lines"),
                    F.col("promo_lines").cast("bigint").alias("promo_lines"),
                    _ratio4("promo_lines", "lines").alias("promo_line_share"))


def product_reorder_rate(fact: DataFrame) -> DataFrame:
    """Per product: customers who bought it in a shipped order, how many bought it
    again in a later shipped order, and that share.

    Distinct (product, customer, order) triples come first; the fact is
    hash-partitioned on ``order_id``, so that step adds no shuffle.  Counting
    orders per (product, customer) shuffles on both keys, which spreads even the
    best-selling product over many tasks, and the per-product step is combined
    map-side.
    """
    buys = (fact.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
                .select("order_id", "product_id", "customer_id").distinct())
    per_customer = buys.groupBy("product_id", "customer_id").agg(
        F.count(F.lit(1)).alias("_orders"))
    g = per_customer.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.when(F.col("_orders") >= 2, 1).otherwise(0)).cast("bigint")
        .alias("repeat_customers"))
    return g.select("product_id", "customers", "repeat_customers",
                    _ratio4("repeat_customers", "customers").alias("reorder_rate"))


def sales_pivot(fact: DataFrame) -> DataFrame:
    """Orders, units and revenue by store, category and month, with every subtotal.

    A dimension that a row totals over is NULL and its ``all_`` flag is true.  An order has
    one store and one month but may have several categories.  So orders are counted once
    per category and once in all, and all subtotals are sums of these two small tables.
    """
    measures = [F.count_distinct("order_id").alias("orders"),
                F.sum("quantity").alias("units"), F.sum("net").cast(REVENUE).alias("revenue")]
    by_category = fact.groupBy("store_id", "category_id", "month").agg(*measures)
    over_all = fact.groupBy("store_id", "month").agg(*measures)

    def cube(df: DataFrame, keys: list[str]) -> DataFrame:
        sets = [["store_id", "month"], ["store_id"], ["month"], []]
        total = df.groupingSets(
            [[*map(F.col, [*kept, *keys])] for kept in sets], *map(F.col, ["store_id", "month", *keys])
        ).agg(F.grouping("store_id").cast("boolean").alias("all_stores"),
              F.grouping("month").cast("boolean").alias("all_months"),
              F.sum("orders").alias("orders"), F.sum("units").alias("units"),
              F.sum("revenue").cast(REVENUE).alias("revenue"))
        category = F.col("category_id") if keys else F.lit(None).cast("int")
        return total.select("store_id", category.alias("category_id"), "month", "all_stores",
                            F.lit(not keys).alias("all_categories"), "all_months", "orders",
                            "units", "revenue")
    return cube(by_category, ["category_id"]).unionByName(cube(over_all, []))


def stock_transfers(stocks: DataFrame, minimum: int = 5) -> DataFrame:
    """Which stores send which products to stores that have fewer than ``minimum``.

    A store gives what it has above ``minimum``.  The units of a product that stores can
    spare, laid end to end, are matched with the units that others lack, laid end to end:
    where the stretch of a giver overlaps that of a receiver, so many units move.
    """
    change = stocks.where(F.col("quantity") != minimum).select(
        "product_id", "store_id", (F.col("quantity").cast("long") - minimum).alias("above"))
    order = Window.partitionBy("product_id", F.col("above") > 0).orderBy("store_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = change.withColumn("end", F.sum(F.abs("above")).over(order)).withColumn(
        "start", F.col("end") - F.abs("above"))
    giver = placed.where("above > 0").select(
        "product_id", F.col("store_id").alias("from_store_id"), F.col("start").alias("a"),
        F.col("end").alias("b"))
    receiver = placed.where("above < 0").select(
        "product_id", F.col("store_id").alias("to_store_id"), "start", "end")
    return (giver.join(receiver, "product_id").where("a < end and start < b")
            .select("product_id", "from_store_id", "to_store_id",
                    (F.least("b", "end") - F.greatest("a", "start")).alias("quantity")))


def product_classes(fact: DataFrame, products: DataFrame, stocks: DataFrame, a: str = "0.80",
                    b: str = "0.95") -> DataFrame:
    """Class products A, B or C by the revenue of the products that earn more.

    A product is in class A while these have less than the part ``a`` of all revenue, in B
    up to the part ``b``.  ``stock_value`` is the stock held at the catalogue price.
    """
    earned = fact.groupBy("product_id").agg(F.sum("net").cast(REVENUE).alias("revenue"))
    held = stocks.groupBy("product_id").agg(F.sum("quantity").alias("stock_units"))
    rows = (products.select("product_id", "list_price").join(earned, "product_id", "left")
            .join(held, "product_id", "left")
            .withColumn("revenue", F.coalesce("revenue", F.lit(0).cast(REVENUE)))
            .withColumn("stock_units", F.coalesce("stock_units", F.lit(0))))
    rows = materialized(rows, "product-revenue")
    total = rows.agg(F.sum("revenue")).first()[0] or 0
    ranked = count_below(rows.withColumn("_less", -F.col("revenue")), "_less", "_ahead", weight="revenue")
    part = [F.col("_ahead") < F.lit(Decimal(share) * total) for share in (a, b)]
    return ranked.select(
        "product_id", "revenue",
        F.try_divide(F.col("_ahead").cast("double"), F.lit(float(total))).alias("ahead_share"),
        F.when(part[0], "A").when(part[1], "B").otherwise("C").alias("abc_class"), "stock_units",
        (F.col("stock_units") * try_money("list_price")).cast("decimal(38,2)").alias("stock_value"))


def table_changes(old: DataFrame, new: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """What differs between two tables with one row per ``key``, column by column.

    ``change`` is ``added`` or ``removed`` for a row that only one table has, else
    ``changed`` with the column's name and both values as text.  NULL equals NULL.
    """
    sides = [df.select(key, F.struct(*[F.col(c).cast("string").alias(c) for c in columns])
                       .alias(side)) for df, side in ((old, "old"), (new, "new"))]
    both = sides[0].join(sides[1], key, "full")

    def row(change: str, column: str | None = None):
        values = [(F.col(side)[column] if column else F.lit(None)).cast("string").alias(
            f"{side}_value") for side in ("old", "new")]
        return F.struct(F.lit(change).alias("change"),
                        F.lit(column).cast("string").alias("column_name"), *values)

    changed = F.filter(F.array(*[row("changed", c) for c in columns]),
                       lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    return both.select(key, F.inline(F.when(F.col("old").isNull(), F.array(row("added")))
                                     .when(F.col("new").isNull(), F.array(row("removed")))
                                     .otherwise(changed)))
