"""Report entry points: each reads the raw tables under ``base`` and returns one result.

Every function here has the signature ``(spark, base, **params)``, where ``base``
is the folder holding the raw Parquet tables.  The results are lazy DataFrames
built from the cleaning rules in :mod:`tillbook.plans.cleaning` and
:mod:`tillbook.plans.ledger`.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.dedup import duplicate_rows, surplus_by_key, tag_duplicates
from tillbook.operators.constraints import missing_values
from tillbook.plans import audits, cleaning, customers, history, ledger, retail
from tillbook.sources.raw import RETAIL_TABLES, read_raw


class Retail:
    """Lazy raw and clean retail tables under one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.base, name)

    def raws(self, names=RETAIL_TABLES) -> dict[str, DataFrame]:
        return {n: self.raw(n) for n in names}

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw("shop_orders"))

    @cached_property
    def lines(self) -> DataFrame:
        return cleaning.clean_order_items(self.raw("order_items"))

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw("products"))

    @cached_property
    def stocks(self) -> DataFrame:
        return cleaning.clean_stocks(self.raw("stocks"))

    @cached_property
    def fact(self) -> DataFrame:
        """Shipped lines without product attributes (no re-shuffle on product)."""
        return cleaning.shipped_lines(self.orders, self.lines)

    @cached_property
    def fact_with_products(self) -> DataFrame:
        """Shipped lines with the product's category and brand."""
        return cleaning.shipped_lines(self.orders, self.lines, self.dim("products"))

    def dim(self, name: str) -> DataFrame:
        """A table with one row per id: stores, staffs, categories, brands or products.

        Products are listed whatever their price; ``products`` has those with a valid one.
        """
        return cleaning.clean_keyed(self.raw(name), cleaning.KEYS[name])


def _ledger(spark: SparkSession, base: str) -> DataFrame:
    return ledger.clean_ledger(read_raw(spark, base, "ledger_raw"))


def _raw_ledger(spark: SparkSession, base: str) -> DataFrame:
    return read_raw(spark, base, "ledger_raw")


# -- clean tables ------------------------------------------------------------

def clean_orders(spark, base):
    return Retail(spark, base).orders


def clean_order_items(spark, base):
    return Retail(spark, base).lines


def clean_customers(spark, base):
    return cleaning.clean_customers(read_raw(spark, base, "customers"))


def clean_products(spark, base):
    return Retail(spark, base).products


def clean_stocks(spark, base):
    return Retail(spark, base).stocks


def sales_fact(spark, base):
    return Retail(spark, base).fact_with_products


# -- retail analyses -----------------------------------------------------------

def monthly_revenue(spark, base):
    return retail.monthly_revenue(Retail(spark, base).fact)


def store_revenue(spark, base):
    return retail.store_revenue(Retail(spark, base).fact)


def store_top_products(spark, base, n: int = 3):
    r = Retail(spark, base)
    return retail.store_top_products(r.fact, r.dim("products"), n)


def product_order_sequence(spark, base):
    r = Retail(spark, base)
    return retail.product_order_sequence(r.fact, r.dim("products"))


def order_amounts(spark, base):
    return retail.order_amounts(Retail(spark, base).fact)


def store_product_monthly(spark, base):
    return retail.store_product_monthly(Retail(spark, base).fact)


def staff_revenue_rank(spark, base):
    r = Retail(spark, base)
    return retail.staff_revenue_rank(r.fact, r.raw("staffs"))


def staff_order_counts(spark, base):
    r = Retail(spark, base)
    return retail.staff_order_counts(r.orders, r.raw("staffs"))


def staff_order_counts_all(spark, base):
    r = Retail(spark, base)
    return retail.staff_order_counts_all(r.orders, r.raw("staffs"))


def staff_running_revenue(spark, base):
    return retail.staff_running_revenue(Retail(spark, base).fact)


def low_stock(spark, base, store_id: int = 1, below: int = 10):
    r = Retail(spark, base)
    return retail.low_stock(r.stocks, r.dim("stores"), r.dim("products"), store_id, below)


def stock_catalog(spark, base):
    r = Retail(spark, base)
    return retail.stock_catalog(r.stocks, r.dim("stores"), r.dim("products"), r.dim("categories"))


def low_stock_by_category(spark, base, below: int = 5):
    return retail.low_stock_by_category(stock_catalog(spark, base), below)


def store_monthly_revenue_change(spark, base):
    return retail.store_monthly_revenue_change(Retail(spark, base).fact)


def category_brand_revenue(spark, base):
    r = Retail(spark, base)
    return retail.category_brand_revenue(r.fact_with_products, r.dim("categories"),
                                         r.dim("brands"))


def late_shipments_by_store(spark, base):
    return retail.late_shipments_by_store(Retail(spark, base).orders)


def unshipped_backlog(spark, base):
    return retail.unshipped_backlog(Retail(spark, base).orders)


def customer_lifetime_value(spark, base):
    return retail.customer_lifetime_value(Retail(spark, base).fact)


def top_customers_per_store(spark, base, n: int = 10):
    return retail.top_customers_per_store(Retail(spark, base).fact, n)


def staff_monthly_leaders(spark, base):
    return retail.staff_monthly_leaders(Retail(spark, base).fact)


def customer_cohort_retention(spark, base):
    return retail.customer_cohort_retention(Retail(spark, base).fact)


def stock_cover(spark, base, as_of: str = "2025-10-01"):
    r = Retail(spark, base)
    return retail.stock_cover(r.stocks, r.fact, as_of)


def product_pair_counts(spark, base, min_orders: int = 5):
    return retail.product_pair_counts(Retail(spark, base).fact, min_orders)


def revenue_reconciliation(spark, base):
    return retail.revenue_reconciliation(Retail(spark, base).fact)


# -- retail audits -------------------------------------------------------------

def table_profile(spark, base):
    r = Retail(spark, base)
    tables = r.raws()
    tables["ledger_raw"] = _raw_ledger(spark, base)
    return audits.table_profile(tables)


def primary_key_violations(spark, base):
    return audits.primary_key_violations(Retail(spark, base).raws())


def order_item_key_violations(spark, base):
    return audits.composite_key_violations(read_raw(spark, base, "order_items"),
                                           ["order_id", "item_id"])


def stock_key_violations(spark, base):
    return audits.composite_key_violations(read_raw(spark, base, "stocks"),
                                           ["store_id", "product_id"])


def order_item_duplicate_keys(spark, base):
    return surplus_by_key(read_raw(spark, base, "order_items"), ["order_id", "item_id"],
                          audits.LINE_SURPLUS_ORDER)


def phone_length_violations(spark, base):
    return audits.phone_length_violations(Retail(spark, base).raws(
        ["customers", "staffs", "stores"]))


def orphan_order_lines(spark, base):
    r = Retail(spark, base)
    return audits.orphan_order_lines(r.lines, r.raw("shop_orders"))


# -- ledger --------------------------------------------------------------------

def clean_ledger(spark, base):
    return _ledger(spark, base)


def ledger_parse_failures(spark, base):
    return ledger.parse_failures(_raw_ledger(spark, base))


def ledger_duplicate_rows(spark, base):
    return duplicate_rows(_raw_ledger(spark, base))


def ledger_duplicate_tags(spark, base):
    return tag_duplicates(_raw_ledger(spark, base))


def ledger_null_audit(spark, base):
    return missing_values(_raw_ledger(spark, base))


def ledger_null_blank_audit(spark, base):
    return missing_values(_raw_ledger(spark, base), blank_cols=["emp_name", "sale_date"])


def distinct_employee_names(spark, base):
    return ledger.distinct_names(_raw_ledger(spark, base))


def decimal_overflow_rejects(spark, base):
    return ledger.overflow_rejects(_raw_ledger(spark, base))


def monthly_sales(spark, base):
    return ledger.monthly_sales(_ledger(spark, base))


def trailing_sales(spark, base, days: int = 30, as_of: str = ledger.DEFAULT_AS_OF):
    return ledger.trailing_sales(_ledger(spark, base), days, as_of)


def period_sales(spark, base, start: str = ledger.DEFAULT_START, end: str = ledger.DEFAULT_END):
    return ledger.period_sales(_ledger(spark, base), start, end)


def employee_period_sales(spark, base, start: str = ledger.DEFAULT_START,
                          end: str = ledger.DEFAULT_END):
    return ledger.employee_period_sales(_ledger(spark, base), start, end)


def employee_totals(spark, base):
    return ledger.employee_totals(_ledger(spark, base))


def employee_max_sale(spark, base):
    return ledger.employee_max_sale(_ledger(spark, base))


def top_employees(spark, base, k: int = 3):
    return ledger.top_employees(_ledger(spark, base), k)


def average_sale(spark, base):
    return ledger.average_sale(_ledger(spark, base))


def above_average_employees(spark, base):
    return ledger.above_average_employees(_ledger(spark, base))


def above_average_employees_by_id(spark, base):
    return ledger.above_average_employees_by_id(_ledger(spark, base))


def employee_monthly_average(spark, base):
    return ledger.employee_monthly_average(_ledger(spark, base))


def month_top_employee(spark, base, month: str = ledger.DEFAULT_MONTH):
    return ledger.month_top_employee(_ledger(spark, base), month)


def month_top_employees_tied(spark, base, month: str = ledger.DEFAULT_MONTH):
    return ledger.month_top_employees_tied(_ledger(spark, base), month)


def monthly_leaders(spark, base):
    return ledger.monthly_leaders(_ledger(spark, base))


def employee_running_total(spark, base):
    return ledger.employee_running_total(_ledger(spark, base))


def employee_monthly_change(spark, base):
    return ledger.employee_monthly_change(_ledger(spark, base))


# -- hierarchy, identity, approximations and forecasts ---------------------------

def staff_hierarchy_revenue(spark, base):
    r = Retail(spark, base)
    return retail.staff_hierarchy_revenue(r.fact, r.raw("staffs"))


def customer_identity_clusters(spark, base):
    return retail.customer_identity_clusters(clean_customers(spark, base))


def ledger_name_variants(spark, base):
    return ledger.name_variants(_raw_ledger(spark, base))


def approx_distinct_customers(spark, base):
    return retail.approx_distinct_customers(Retail(spark, base).fact)


def approx_order_value_quantiles(spark, base):
    return retail.approx_order_value_quantiles(Retail(spark, base).fact)


def approx_top_products(spark, base, min_share: float = 0.01):
    return retail.top_products_by_share(Retail(spark, base).fact, min_share)


def store_revenue_forecast(spark, base, horizon: int = 3):
    return retail.store_revenue_forecast(Retail(spark, base).fact, horizon)


def ledger_employee_forecast(spark, base, horizon: int = 1):
    return ledger.employee_forecast(_ledger(spark, base), horizon)


def store_basket_size(spark, base):
    return retail.store_basket_size(Retail(spark, base).fact)


def inactive_staff_sales(spark, base):
    r = Retail(spark, base)
    return retail.inactive_staff_sales(r.fact, r.raw("staffs"))


def customer_repeat_interval(spark, base):
    return retail.customer_repeat_interval(Retail(spark, base).orders)


def store_discount_share(spark, base):
    r = Retail(spark, base)
    return retail.store_discount_share(r.fact, r.products)


def product_reorder_rate(spark, base):
    return retail.product_reorder_rate(Retail(spark, base).fact)


def customer_rfm_scores(spark, base):
    """Scores from 1 to 5 for how recently, how often and for how much customers bought."""
    return customers.rfm_scores(retail.customer_lifetime_value(Retail(spark, base).fact))


def stock_transfer_plan(spark, base, minimum: int = 5):
    """Stock moves between stores that bring products up to ``minimum``."""
    return retail.stock_transfers(Retail(spark, base).stocks, minimum)


def foreign_key_audit(spark, base):
    """Ids in the raw retail tables that the table they point to doesn't have."""
    return audits.foreign_key_audit(Retail(spark, base).raws())


def sales_pivot(spark, base):
    """Shipped sales by store, category and month, with every subtotal."""
    return retail.sales_pivot(Retail(spark, base).fact_with_products)


def customer_basket_affinity(spark, base):
    """The category each customer spends most on."""
    r = Retail(spark, base)
    return customers.basket_affinity(r.fact_with_products, r.dim("categories"))


def product_recommendations(spark, base, n: int = 5):
    """Products that each customer has not bought yet, best first."""
    return customers.recommended_products(Retail(spark, base).fact, n)


def product_abc_classes(spark, base):
    """Products classed by their part in shipped revenue, with the stock held."""
    r = Retail(spark, base)
    return retail.product_classes(r.fact, r.dim("products"), r.stocks)


def ledger_sale_outliers(spark, base, factor: int = 3):
    """Ledger sales far outside the employee's usual range."""
    return ledger.sale_outliers(_ledger(spark, base), factor)


def revenue_history(spark, base):
    """Each month's shipped revenue as it was known at the end of every later month."""
    r = Retail(spark, base)
    return history.revenue_history(r.raw("shop_orders"), r.raw("order_items"))


def customer_lapse_risk(spark, base, as_of: str = "2025-07-01", days: int = 90):
    """How likely each customer is to buy nothing in the ``days`` days from ``as_of`` on."""
    return customers.lapse_risk(Retail(spark, base).fact, as_of, days)
