"""Jobs that carry new or repaired rows through several tables.

Such a job can stop between two of its writes.  It therefore first notes the versions of
its tables that it starts from.  Started again, it builds the same new versions from
those, so no row is added twice and none is lost.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.operators.constraints import breaks_not_null, enforce, not_null_violations
from tillbook.operators.dedup import split_by_keys
from tillbook.operators.retype import retype_datetime
from tillbook.plans import cleaning, customers, jobs, ledger, reports, retail
from tillbook.session import materialized
from tillbook.sources.raw import RAW_SCHEMAS, RETAIL_TABLES, read_text
from tillbook.sources.store import TableStore


def begin_run(store: TableStore, name: str, tables: list[str]) -> tuple[dict, Callable]:
    """Versions that the unfinished run ``name`` started from, and a call that ends it.

    If no run of that name is unfinished, one starts now.
    """
    run = next(f"{name}-{n}" for n in count() if not store.marker_exists(f"{name}-{n}-done"))
    now = store.spark.createDataFrame([(table, store.version(table)) for table in tables],
                                      "table_name string, version long")
    start = store.write_if_missing(now, f"runs/{run}")
    return dict(start.collect()), lambda: store.set_marker(f"{run}-done")


# -- import of text files ----------------------------------------------------------

def _imported(spark: SparkSession, base: str, name: str, store: TableStore) -> DataFrame:
    """Write one table's typed rows and its rejected records; returns their numbers."""
    schema, keys = RAW_SCHEMAS[name], cleaning.KEYS[name]
    text = read_text(spark, base, name)
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema}
    unreadable = [F.col(f.name).isNotNull() & typed[f.name].isNull() for f in schema
                  if not isinstance(f.dataType, T.StringType)]
    no_key = [breaks_not_null(key, schema[key].dataType.simpleString()) for key in keys]
    rejected = reduce(or_, unreadable + no_key, F.col("record").isNotNull())
    # the files are read once; both tables and the counts come from this copy
    read = materialized(text.select(
        F.struct(*text.columns).alias("text"), rejected.alias("rejected"),
        F.struct(*[column.alias(n) for n, column in typed.items()]).alias("typed")),
        f"text-{name}")
    store.write(read.where("rejected").select("text.*"), f"rejected_{name}")
    store.write(read.where("not rejected").select("typed.*"), f"imported_{name}",
                validate=lambda df: enforce(not_null_violations(df, keys), f"{name}: key is null"))
    nulls = sum((F.col("typed")[n].isNull().cast("bigint") for n in schema.names), F.lit(0))
    return read.agg(
        F.count("*").alias("rows_read"), F.count_if(~F.col("rejected")).alias("rows_loaded"),
        F.count_if("rejected").alias("rows_rejected"),
        F.coalesce(F.sum(F.when(~F.col("rejected"), nulls)), F.lit(0)).alias("null_values")
    ).select(F.lit(name).alias("table_name"), "*")


def import_text_tables(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Load the nine retail tables from delimited text files under ``base``.

    Every field is converted to its declared type.  A record is rejected, with its text,
    if a key column is missing or not a whole number of its type, if another field doesn't
    convert, or if it has too few or too many fields.  Writes ``imported_<table>`` and
    ``rejected_<table>``; returns the numbers of records read, loaded and rejected and of
    null values loaded, one row per table.
    """
    store = store or jobs.job_store(spark, "text_import", base)
    return reduce(DataFrame.unionByName, jobs.run_concurrently(
        [lambda n=name: _imported(spark, base, n, store) for name in RETAIL_TABLES]))


# -- ledger quarantine -------------------------------------------------------------

def repair_quarantine(store: TableStore) -> DataFrame:
    """Move the ledger's quarantined rows that can be read after all into the clean ledger.

    Readable sale dates of the staging copy become ISO text.  Returns all rows that were in
    quarantine with what was read from them; those not ``repaired`` stay there.
    """
    start, done = begin_run(store, "ledger-repair", ["ledger_clean", "ledger_quarantine"])
    store.write(ledger.with_iso_dates(store.read(jobs.LEDGER_STAGING)), jobs.LEDGER_STAGING)
    quarantine = store.read("ledger_quarantine", start["ledger_quarantine"])
    found = store.write(ledger.repairs(quarantine), "ledger_repairs")
    repaired = retype_datetime(ledger.with_iso_dates(found.where("repaired")), ["sale_date"])
    store.write(store.read("ledger_clean", start["ledger_clean"]).unionByName(repaired.select(
        "emp_id", "emp_name", F.col("sale_date").alias("sale_ts"), "amount")), "ledger_clean")
    store.write(found.where("not repaired").select(*quarantine.columns), "ledger_quarantine")
    done()
    return found


def ledger_quarantine_repair(spark: SparkSession, base: str,
                             store: TableStore | None = None) -> DataFrame:
    """Run the ledger job, then repair what it put in quarantine."""
    store = store or jobs.job_store(spark, "ledger_repair", base)
    jobs.ledger_ingest(spark, base, store)
    return repair_quarantine(store)


def ledger_employee_standardise(spark: SparkSession, base: str,
                                store: TableStore | None = None) -> DataFrame:
    """Run the ledger job, then write its clean rows with standardised employees.

    Sales whose employee stays unknown are also written to ``ledger_unknown_employees``.
    """
    store = store or jobs.job_store(spark, "ledger_standardise", base)
    rows = store.write(ledger.standardised(jobs.ledger_ingest(spark, base, store)),
                       "ledger_standardised")
    store.write(rows.where("emp_id is null"), "ledger_unknown_employees")
    return rows


# -- sales tables ------------------------------------------------------------------

MONTH_TOTALS = "month_totals"
MONTHLY_REVENUE = "monthly_revenue"


def month_totals(fact: DataFrame) -> DataFrame:
    """Per month: shipped lines, those with a value, and the sum of the values."""
    return fact.groupBy("month").agg(F.count("*").alias("lines"), F.count("net").alias("valued"),
                                     F.sum("net").cast(retail.REVENUE).alias("revenue"))


def _write_totals(store: TableStore, totals: DataFrame) -> DataFrame:
    totals = store.write(totals, MONTH_TOTALS)
    store.write(totals.select("month", "revenue"), MONTHLY_REVENUE)
    return totals


def build_sales(store: TableStore, orders: DataFrame, lines: DataFrame,
                products: DataFrame) -> None:
    """Write clean orders and lines, the sales fact and monthly revenue from raw rows."""
    clean_orders = store.write(cleaning.clean_orders(orders), jobs.CLEAN["shop_orders"])
    clean_lines = store.write(cleaning.clean_order_items(lines), jobs.CLEAN["order_items"])
    fact = jobs.write_fact(store, cleaning.shipped_lines(
        clean_orders, clean_lines, cleaning.clean_keyed(products, ["product_id"])))
    _write_totals(store, month_totals(fact))


def refresh_sales(store: TableStore, orders: DataFrame, lines: DataFrame, products: DataFrame,
                  batch_id: str) -> DataFrame:
    """Bring the tables of :func:`build_sales` up to date with newly loaded raw rows.

    Only the orders that the batch touches are joined anew.  What their lines add to a
    month, less what they added before, is added to the month's totals.  Applying a batch
    again changes nothing.

    Returns lines and revenue of every month before and after.
    """
    start, done = begin_run(store, f"refresh-{batch_id}", [jobs.FACT_TABLE, MONTH_TOTALS])
    touched = materialized(orders.select("order_id").union(lines.select("order_id"))
                           .where("order_id is not null").distinct(), "touched-orders")
    orders, lines = (split_by_keys(df, touched, "order_id")[0].join(touched, "order_id", "left_semi")
                     for df in (jobs.merge_orders(store, orders),
                                jobs.merge_order_items(store, lines, batch_id)))
    fact, same = split_by_keys(store.read(jobs.FACT_TABLE, start[jobs.FACT_TABLE]), touched, "order_id")
    fresh = materialized(cleaning.shipped_lines(
        orders, lines, cleaning.clean_keyed(products, ["product_id"])), "fresh-lines")
    jobs.write_fact(store, same.unionByName(fact.join(touched, "order_id", "left_anti"))
                    .unionByName(fresh))
    gone = month_totals(fact.join(touched, "order_id", "left_semi"))
    gone = gone.select("month", *[(-F.col(c)).alias(c) for c in gone.columns[1:]])
    before = store.read(MONTH_TOTALS, start[MONTH_TOTALS])
    sums = (before.unionByName(gone).unionByName(month_totals(fresh)).groupBy("month")
            .agg(*[F.sum(c).alias(c) for c in before.columns[1:]]).where("lines > 0"))
    after = _write_totals(store, sums.withColumn("revenue", F.when(
        F.col("valued") > 0, F.col("revenue")).cast(retail.REVENUE)))
    done()
    sides = [df.select("month", *[(F.col(c) if own == side else F.lit(None).cast(kind))
                                  .alias(f"{c}_{side}") for side in ("before", "after")
                                  for c, kind in (("lines", "long"), ("revenue", retail.REVENUE))])
             for own, df in (("before", before), ("after", after))]
    return sides[0].unionByName(sides[1]).groupBy("month").agg(
        F.coalesce(F.sum("lines_before"), F.lit(0)).alias("lines_before"),
        F.coalesce(F.sum("lines_after"), F.lit(0)).alias("lines_after"),
        *[F.sum(c).cast(retail.REVENUE).alias(c) for c in ("revenue_before", "revenue_after")])


def revenue_restatement_history(spark: SparkSession, base: str,
                                store: TableStore | None = None) -> DataFrame:
    """Write each month's revenue as it was known at the end of every later month."""
    store = store or jobs.job_store(spark, "revenue_history", base)
    return store.write(reports.revenue_history(spark, base), "revenue_history")


# -- exports and master data -------------------------------------------------------

def sales_pivot_export(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Write shipped sales by store, category and month, with every subtotal, as delimited text.

    The files are in the newest folder of ``sales_pivot_text``; the rows are returned, too.
    """
    store = store or jobs.job_store(spark, "sales_pivot", base)
    pivot = store.write(reports.sales_pivot(spark, base), "sales_pivot")
    store.write_text(pivot, "sales_pivot_text")
    return pivot


def customer_master_build(spark: SparkSession, base: str,
                          store: TableStore | None = None) -> DataFrame:
    """Write one master record per person and the master id of every customer id."""
    store = store or jobs.job_store(spark, "customer_master", base)
    known = materialized(reports.clean_customers(spark, base), "clean-customers")
    ids = store.write(customers.master_ids(retail.customer_identity_clusters(known)),
                      "customer_master_ids", validate=jobs.key_check(["customer_id"], "master ids"))
    records = customers.master_records(known, ids, reports.Retail(spark, base).fact)
    return store.write(records, "customer_master",
                       validate=jobs.key_check(["customer_id"], "customer_master"))
