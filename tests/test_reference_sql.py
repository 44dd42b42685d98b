"""Each report equals its reference SQL run in DuckDB over the same raw tables."""

from __future__ import annotations

import pytest

from tests.conftest import as_bag, duck_rows
from tillbook.plans import reference_sql, reports

# Report function -> reference SQL constant.
PAIRS = {name: getattr(reference_sql, name.upper())
         for name in [
             "clean_orders", "clean_order_items", "clean_products", "clean_stocks",
             "clean_customers", "monthly_revenue", "store_revenue", "store_top_products",
             "product_order_sequence", "order_amounts", "store_product_monthly",
             "staff_revenue_rank", "staff_order_counts", "staff_order_counts_all",
             "staff_running_revenue", "low_stock", "stock_catalog", "low_stock_by_category",
             "revenue_reconciliation", "store_monthly_revenue_change",
             "category_brand_revenue", "late_shipments_by_store", "unshipped_backlog",
             "customer_lifetime_value", "top_customers_per_store", "staff_monthly_leaders",
             "customer_cohort_retention", "stock_cover", "product_pair_counts",
             "orphan_order_lines", "primary_key_violations", "order_item_key_violations",
             "stock_key_violations", "order_item_duplicate_keys", "phone_length_violations",
             "ledger_parse_failures", "ledger_duplicate_rows", "ledger_duplicate_tags",
             "ledger_null_audit", "ledger_null_blank_audit", "distinct_employee_names",
             "decimal_overflow_rejects", "monthly_sales", "trailing_sales", "period_sales",
             "employee_period_sales", "employee_totals", "employee_max_sale", "top_employees",
             "average_sale", "above_average_employees", "above_average_employees_by_id",
             "employee_monthly_average", "month_top_employee", "month_top_employees_tied",
             "monthly_leaders", "employee_running_total", "employee_monthly_change",
             "staff_hierarchy_revenue", "store_basket_size", "inactive_staff_sales",
             "customer_repeat_interval", "store_discount_share",
             "product_reorder_rate", "sales_pivot", "customer_rfm_scores", "foreign_key_audit",
             "customer_basket_affinity", "product_abc_classes", "ledger_sale_outliers",
             "revenue_history",
         ]}
PAIRS["sales_fact"] = reference_sql.SALES_FACT


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_report_matches_reference_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    got = as_bag(getattr(reports, name)(spark, base).collect())
    want = as_bag(duck_rows(base, PAIRS[name]))
    assert got == want, (f"{name}: {sum((got - want).values())} unexpected rows, "
                         f"{sum((want - got).values())} missing; e.g. "
                         f"{list((got - want))[:2]} / {list((want - got))[:2]}")
