"""Jobs that write tables: ingest, staging copy, backup and reload, merges, report runs.

Every table is written through :class:`tillbook.sources.store.TableStore`, which
stages a new version and swaps it in whole, after an optional validation.  Each
job can therefore be stopped at any point and started again: steps either
rewrite their table identically or, where a step must not be repeated (the
backup of a table that is about to be replaced), are guarded by a marker that
records the step as done for this run.  A run is identified by a fingerprint of
its input files, so a restart resumes the same run while new input starts a new
one.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.constraints import enforce, key_violations, missing_values
from tillbook.operators.dedup import duplicate_rows, latest_version, split_by_keys
from tillbook.plans import audits, cleaning, ledger, retail
from tillbook.sources.load import staging_copy
from tillbook.sources.raw import RETAIL_TABLES, read_raw
from tillbook.sources.store import TableStore

# Name of the clean and quarantine table written for each raw retail table.
CLEAN = {name: f"clean_{name}" for name in RETAIL_TABLES}
QUARANTINE = {name: f"quarantine_{name}" for name in RETAIL_TABLES}


def job_store(spark: SparkSession, job: str, base: str) -> TableStore:
    """Store for ``job`` over the inputs in ``base``, under the shared checkpoint folder."""
    digest = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return TableStore.in_checkpoint_dir(spark, f"{job}/{digest}")


def key_check(keys: list[str], what: str):
    """Validation callback: fail when ``keys`` is NULL or repeated in a staged table."""
    def check(df: DataFrame) -> None:
        enforce(key_violations(df.select(*keys), keys), f"key {what}({', '.join(keys)})")
    return check


def run_concurrently(tasks, workers: int = 4) -> list:
    """Run independent write steps as concurrent Spark jobs; returns their results.

    Spark schedules jobs submitted from several threads side by side, which
    keeps the cluster busy while each small table's job has little to do.
    Any step's error is raised.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def _count(df: DataFrame, label: str, metric: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit(label).alias("label"), F.lit(metric).alias("metric"), "value")


def _pivot_counts(parts: list[DataFrame], label: str, metrics: list[str]) -> DataFrame:
    rows = reduce(DataFrame.unionByName, parts)
    return rows.groupBy(F.col("label").alias(label)).agg(
        *[F.sum(F.when(F.col("metric") == m, F.col("value"))).cast("bigint").alias(m)
          for m in metrics])


# -- retail ------------------------------------------------------------------

def retail_split(name: str, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean rows and the quarantine of a raw retail table."""
    splits = {"products": cleaning.clean_products_split, "shop_orders": cleaning.clean_orders_split,
              "order_items": cleaning.clean_order_items_split}
    return splits[name](raw) if name in splits else cleaning.keyed_split(raw, cleaning.KEYS[name])


def retail_ingest(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Load the nine raw retail tables, write clean and quarantine tables.

    Returns one row per source table: rows read, written and quarantined.
    Also writes the phone length report.  Each clean table's key is validated
    on the staged data before it replaces the previous version.
    """
    store = store or job_store(spark, "retail", base)
    raw = {name: read_raw(spark, base, name) for name in RETAIL_TABLES}
    parts = []
    tasks = [lambda: store.write(audits.phone_length_violations(raw), "phone_length_report")]
    for name in RETAIL_TABLES:
        clean, quarantine = retail_split(name, raw[name])
        tasks.append(lambda q=quarantine, n=name: store.write(q, QUARANTINE[n]))
        tasks.append(lambda c=clean, n=name: store.write(
            c, CLEAN[n], validate=key_check(cleaning.KEYS[n], n)))
    run_concurrently(tasks)
    for name in RETAIL_TABLES:
        parts += [_count(raw[name], name, "rows_read"),
                  _count(store.read(CLEAN[name]), name, "rows_written"),
                  _count(store.read(QUARANTINE[name]), name, "rows_quarantined")]
    return _pivot_counts(parts, "table_name", ["rows_read", "rows_written", "rows_quarantined"])


def _write_clean(spark: SparkSession, base: str, name: str, store: TableStore | None) -> DataFrame:
    """Write the clean rows of one raw table, with a validated key, and its quarantine."""
    store = store or job_store(spark, f"clean_{name}", base)
    clean, quarantine = retail_split(name, read_raw(spark, base, name))
    store.write(quarantine, QUARANTINE[name])
    return store.write(clean, CLEAN[name], validate=key_check(cleaning.KEYS[name], name))


def clean_orders_table(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Write and return the clean orders: the latest version of each order."""
    return _write_clean(spark, base, "shop_orders", store)


def clean_order_items_table(spark: SparkSession, base: str,
                            store: TableStore | None = None) -> DataFrame:
    """Write and return the clean order lines: the latest version of each line."""
    return _write_clean(spark, base, "order_items", store)


def clean_customers_table(spark: SparkSession, base: str,
                          store: TableStore | None = None) -> DataFrame:
    """Write and return the clean customers."""
    return _write_clean(spark, base, "customers", store)


def clean_products_table(spark: SparkSession, base: str,
                         store: TableStore | None = None) -> DataFrame:
    """Write and return the clean products."""
    return _write_clean(spark, base, "products", store)


def clean_stocks_table(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Write and return the clean stock levels."""
    return _write_clean(spark, base, "stocks", store)


def clean_retail_tables(store: TableStore) -> dict[str, DataFrame]:
    """The clean retail tables written by :func:`retail_ingest`."""
    return {name: store.read(CLEAN[name]) for name in RETAIL_TABLES}


FACT_TABLE = "sales_fact"


def write_fact(store: TableStore, fact: DataFrame, name: str = FACT_TABLE) -> DataFrame:
    """Write the shipped-line fact, sorted by month within each file, and return it.

    Reports over a range of time can then skip the pages of other months.
    """
    return store.write(fact.select(*cleaning.FACT_COLUMNS), name, sort_by="month",
                       validate=key_check(["order_id", "item_id"], name))


def read_fact(store: TableStore, name: str = FACT_TABLE) -> DataFrame:
    """The written fact in fact column order."""
    return store.read(name).select(*cleaning.FACT_COLUMNS)


def sales_fact_build(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Write the shipped-line fact table from the raw tables and return it."""
    store = store or job_store(spark, "retail", base)
    fact = cleaning.shipped_lines(
        cleaning.clean_orders(read_raw(spark, base, "shop_orders")),
        cleaning.clean_order_items(read_raw(spark, base, "order_items")),
        cleaning.clean_keyed(read_raw(spark, base, "products"), ["product_id"]))
    return write_fact(store, fact)


def reload_table(store: TableStore, table: str, fresh: DataFrame, run_id: str,
                 backup: str | None = None, validate=None) -> DataFrame:
    """Back up ``table``, then replace it with ``fresh``.

    The backup is written (and recorded as done) before anything else happens, and is
    not written again when a stopped run is started again, so it always holds the
    contents from before this run.  A run that has come to its end is closed: the next
    one takes a new backup, also with the same ``run_id``.  The replacement is validated
    and published whole, so the table is never left partly written.
    """
    backup = backup or f"{table}_backup"
    run = next(f"reload-{table}-{run_id}-{n}" for n in count()
               if not store.marker_exists(f"reload-{table}-{run_id}-{n}-done"))
    if not store.marker_exists(f"{run}-backup"):
        if store.exists(table):
            store.snapshot(table, backup)
        else:
            store.create_like(fresh.schema, backup)
        store.set_marker(f"{run}-backup")
    reloaded = store.write(fresh, table, validate=validate)
    store.set_marker(f"{run}-done")
    return reloaded


def backup_and_reload(store: TableStore, fresh_orders: DataFrame, run_id: str,
                      table: str = CLEAN["shop_orders"],
                      backup: str = f"{CLEAN['shop_orders']}_backup") -> DataFrame:
    """Back up the clean orders table, then replace it with the clean ``fresh_orders``."""
    return reload_table(store, table, cleaning.clean_orders(fresh_orders), run_id, backup,
                        validate=key_check(["order_id"], table))


def merge_latest(store: TableStore, table: str, batch: DataFrame, keys: list[str],
                 version_col: str = "loaded_at") -> DataFrame:
    """Merge ``batch`` into ``table``: per key, the row with the latest version wins.

    ``batch`` must already have the table's columns and types.  Replaying the
    same batch gives the same table, and an older version arriving after a
    newer one changes nothing.  Rows whose first key the batch surely doesn't have are copied.
    """
    current = store.read(table)
    changed = batch.select(keys[0]).distinct()
    old, same = split_by_keys(current, changed, keys[0])
    merged = latest_version(old.unionByName(batch.select(*current.columns)), keys, version_col)
    return store.write(same.unionByName(merged), table, validate=key_check(keys, table))


def merge_orders(store: TableStore, batch: DataFrame,
                 table: str = CLEAN["shop_orders"]) -> DataFrame:
    """Merge raw order rows into the clean orders table (later load wins)."""
    rows = cleaning.typed_orders(batch.where(F.col("order_id").isNotNull()))
    return merge_latest(store, table, rows, ["order_id"])


def merge_order_items(store: TableStore, batch: DataFrame, batch_id: str,
                      table: str = CLEAN["order_items"],
                      quarantine: str = "quarantine_order_item_batches") -> DataFrame:
    """Merge raw order lines into the clean lines table (later load wins).

    Lines without a full key go to ``quarantine`` tagged with ``batch_id``;
    replaying a batch replaces its own quarantine rows instead of adding more.
    """
    has_key = F.col("order_id").isNotNull() & F.col("item_id").isNotNull()
    store.replace_rows(quarantine, batch.where(~has_key), "batch_id", batch_id)
    rows = cleaning.typed_order_lines(batch.where(has_key))
    return merge_latest(store, table, rows, ["order_id", "item_id"])


def version_history(shop_orders: DataFrame) -> DataFrame:
    """Every distinct load of each order with its validity interval."""
    from pyspark.sql import Window

    versions = cleaning.typed_orders(shop_orders.dropDuplicates(["order_id", "loaded_at"]))
    w = Window.partitionBy("order_id").orderBy("loaded_at")
    return versions.select(
        "order_id", "customer_id", "order_status", "order_date", "shipped_date", "store_id",
        "staff_id", F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(w).alias("valid_to")).withColumn(
        "is_current", F.col("valid_to").isNull())


def extend_history(store: TableStore, table: str, new_rows: DataFrame) -> DataFrame:
    """Add newly loaded order rows to the history table, closing superseded rows.

    Only orders present in ``new_rows`` are recomputed; the others are copied.
    """
    history = store.read(table)
    touched = new_rows.select("order_id").distinct()
    untouched = history.join(touched, "order_id", "left_anti")
    as_rows = (history.join(touched, "order_id", "left_semi")
               .select("order_id", "customer_id", "order_status", "order_date",
                       F.lit(None).cast("date").alias("required_date"), "shipped_date",
                       "store_id", "staff_id", F.col("valid_from").alias("loaded_at")))
    fresh = cleaning.typed_orders(new_rows)
    redone = version_history(as_rows.unionByName(fresh).withColumn(
        "order_date", F.col("order_date").cast("timestamp_ntz")).withColumn(
        "required_date", F.col("required_date").cast("timestamp_ntz")).withColumn(
        "shipped_date", F.col("shipped_date").cast("timestamp_ntz")))
    return store.write(untouched.unionByName(redone), table,
                       validate=key_check(["order_id", "valid_from"], table))


def order_version_history(spark: SparkSession, base: str,
                          store: TableStore | None = None) -> DataFrame:
    store = store or job_store(spark, "retail", base)
    return store.write(version_history(read_raw(spark, base, "shop_orders")), "order_history",
                       validate=key_check(["order_id", "valid_from"], "order_history"))


def retail_reports(tables: dict[str, DataFrame], fact: DataFrame | None = None
                   ) -> dict[str, DataFrame]:
    """The retail analyses with default parameters over clean tables.

    ``fact`` is the shipped-line fact if it has been written already; otherwise
    it is derived from the clean tables.
    """
    if fact is None:
        fact = cleaning.shipped_lines(tables["shop_orders"], tables["order_items"])
    orders, products, stocks = tables["shop_orders"], tables["products"], tables["stocks"]
    catalog = retail.stock_catalog(stocks, tables["stores"], products, tables["categories"])
    return {
        "monthly_revenue": retail.monthly_revenue(fact),
        "store_revenue": retail.store_revenue(fact),
        "store_top_products": retail.store_top_products(fact, products),
        "product_order_sequence": retail.product_order_sequence(fact, products),
        "order_amounts": retail.order_amounts(fact),
        "store_product_monthly": retail.store_product_monthly(fact),
        "staff_revenue_rank": retail.staff_revenue_rank(fact, tables["staffs"]),
        "staff_order_counts": retail.staff_order_counts(orders, tables["staffs"]),
        "staff_running_revenue": retail.staff_running_revenue(fact),
        "low_stock": retail.low_stock(stocks, tables["stores"], products),
        "stock_catalog": catalog,
        "low_stock_by_category": retail.low_stock_by_category(catalog),
    }


def _run_reports(store: TableStore, run_id: str, reports: dict[str, DataFrame]) -> DataFrame:
    run = TableStore(store.spark, f"{store.root}/runs/{run_id}")
    written = run_concurrently([lambda d=df, n=name: run.write_if_missing(d, n)
                                for name, df in reports.items()])
    parts = [_count(w, name, "row_count") for w, name in zip(written, reports)]
    return _pivot_counts(parts, "report", ["row_count"])


def retail_report_run(spark: SparkSession, base: str,
                      store: TableStore | None = None) -> DataFrame:
    """Ingest, then write every retail analysis as its own table; one row per report.

    The shipped-line fact is written once per run and every report reads it,
    so the join of lines and orders is not repeated per report.  Steps and
    reports already done for this run (same input files) are kept, so a
    restart only completes the missing ones.
    """
    store = store or job_store(spark, "retail", base)
    raw = {name: read_raw(spark, base, name) for name in RETAIL_TABLES}
    run_id = hashlib.sha1("".join(store.fingerprint(df) for df in raw.values())
                          .encode()).hexdigest()[:16]
    if not store.marker_exists(f"ingest-{run_id}"):
        retail_ingest(spark, base, store)
        store.set_marker(f"ingest-{run_id}")
    # a product counts whatever its price, so names and categories come from all of them
    tables = clean_retail_tables(store) | {
        "products": cleaning.clean_keyed(raw["products"], ["product_id"])}
    fact = cleaning.shipped_lines(tables["shop_orders"], tables["order_items"],
                                  tables["products"]).select(*cleaning.FACT_COLUMNS)
    if not store.marker_exists(f"fact-{run_id}"):
        write_fact(store, fact)
        store.set_marker(f"fact-{run_id}")
    fact = read_fact(store)
    return _run_reports(store, run_id, retail_reports(tables, fact))


# -- ledger ------------------------------------------------------------------

LEDGER_STAGING = "ledger_staging"


def ledger_staging_copy(spark: SparkSession, base: str,
                        store: TableStore | None = None) -> DataFrame:
    """Create an empty staging table shaped like the raw ledger, then append every raw row."""
    store = store or job_store(spark, "ledger", base)
    return staging_copy(store, read_raw(spark, base, "ledger_raw"), LEDGER_STAGING)


def ledger_ingest(spark: SparkSession, base: str, store: TableStore | None = None) -> DataFrame:
    """Stage, audit and clean the raw ledger; returns the clean ledger table.

    Writes the staging copy, the duplicate-row and distinct-name reports, the
    quarantine of unreadable or overflowing rows, the NULL-and-blank audit and
    the clean ledger.
    """
    store = store or job_store(spark, "ledger", base)
    staging = ledger_staging_copy(spark, base, store)
    clean, quarantine = ledger.clean_ledger_split(staging)
    run_concurrently([
        lambda: store.write(duplicate_rows(staging), "ledger_duplicates"),
        lambda: store.write(ledger.distinct_names(staging), "ledger_names"),
        lambda: store.write(quarantine, "ledger_quarantine"),
        lambda: store.write(missing_values(staging, blank_cols=["emp_name", "sale_date"]),
                            "ledger_null_blank_audit"),
        lambda: store.write(clean, "ledger_clean"),
    ])
    return store.read("ledger_clean")


def ledger_reports(clean: DataFrame) -> dict[str, DataFrame]:
    """The ledger analyses with default parameters over the clean ledger."""
    return {
        "monthly_sales": ledger.monthly_sales(clean),
        "trailing_sales": ledger.trailing_sales(clean),
        "period_sales": ledger.period_sales(clean),
        "employee_period_sales": ledger.employee_period_sales(clean),
        "employee_totals": ledger.employee_totals(clean),
        "employee_max_sale": ledger.employee_max_sale(clean),
        "top_employees": ledger.top_employees(clean),
        "average_sale": ledger.average_sale(clean),
        "above_average_employees": ledger.above_average_employees(clean),
        "above_average_employees_by_id": ledger.above_average_employees_by_id(clean),
        "employee_monthly_average": ledger.employee_monthly_average(clean),
        "month_top_employee": ledger.month_top_employee(clean),
        "month_top_employees_tied": ledger.month_top_employees_tied(clean),
        "monthly_leaders": ledger.monthly_leaders(clean),
        "employee_running_total": ledger.employee_running_total(clean),
        "employee_monthly_change": ledger.employee_monthly_change(clean),
    }


def ledger_report_run(spark: SparkSession, base: str,
                      store: TableStore | None = None) -> DataFrame:
    """Run the ledger job, then write every ledger analysis; one row per report."""
    store = store or job_store(spark, "ledger", base)
    run_id = store.fingerprint(read_raw(spark, base, "ledger_raw"))
    if not store.marker_exists(f"ingest-{run_id}"):
        ledger_ingest(spark, base, store)
        store.set_marker(f"ingest-{run_id}")
    return _run_reports(store, run_id, ledger_reports(store.read("ledger_clean")))
