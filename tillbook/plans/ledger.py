"""Salesperson ledger: cleaning and analyses.

The raw ledger (``emp_id, emp_name, sale_date, sale_amount``) has no key.  The
clean ledger keeps every parsable row (exact repeats included, since they are
reported, not deleted) with ``sale_ts`` parsed from month-first text and
``amount`` as decimal(10,2).  An employee is the exact (emp_id, emp_name) pair;
a month is ``yyyy-MM`` of ``sale_ts``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_of, parse_iso, parse_month_first
from tillbook.functions.money import money_overflows, try_money
from tillbook.operators.retype import update_column
from tillbook.operators.windows import (change_from_previous, join_groups, leaders_per_group,
                                        running_sum)

EMP = ["emp_id", "emp_name"]
TOTAL = "decimal(20,2)"

# Defaults of the time-bounded reports.
DEFAULT_AS_OF = "2025-07-01 00:00:00"
DEFAULT_START = "2024-06-01 00:00:00"
DEFAULT_END = "2024-08-31 23:59:59"
DEFAULT_MONTH = "2024-01"


def _ts(value: str):
    return F.lit(value).cast("timestamp_ntz")


def _parsed(raw: DataFrame) -> DataFrame:
    return raw.withColumn("_ts", parse_month_first("sale_date"))


def _rejected():
    return F.col("_ts").isNull() | money_overflows("sale_amount")


def clean_ledger_split(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean ledger rows, and the raw rows that cannot be cleaned.

    A row is quarantined when its sale time is missing or unreadable, or its
    amount does not fit decimal(10,2).
    """
    p = _parsed(raw)
    clean = p.where(~_rejected()).select(
        "emp_id", "emp_name", F.col("_ts").alias("sale_ts"),
        try_money("sale_amount").alias("amount"))
    quarantine = p.where(_rejected()).select(*raw.columns)
    return clean, quarantine


def clean_ledger(raw: DataFrame) -> DataFrame:
    return clean_ledger_split(raw)[0]


def repairs(quarantine: DataFrame) -> DataFrame:
    """Quarantined ledger rows with the values that can still be read from them.

    ``sale_ts`` also understands ISO text; ``amount`` is NULL where it doesn't fit.  A row
    is ``repaired`` if it has a sale time and its amount, if any, fits.
    """
    return (quarantine
            .withColumn("sale_ts", F.coalesce(parse_month_first("sale_date"), parse_iso("sale_date")))
            .withColumn("amount", try_money("sale_amount"))
            .withColumn("repaired", F.col("sale_ts").isNotNull() & ~money_overflows("sale_amount")))


def with_iso_dates(raw: DataFrame) -> DataFrame:
    """Raw ledger rows whose readable sale dates are ISO text; the others stay as they are."""
    read = F.coalesce(parse_month_first("sale_date"), parse_iso("sale_date"))
    return update_column(raw, "sale_date", F.coalesce(
        F.date_format(read, "yyyy-MM-dd HH:mm:ss"), "sale_date"))


def parse_failures(raw: DataFrame) -> DataFrame:
    """Raw rows whose sale time text is present but unreadable."""
    return (_parsed(raw).where(F.col("sale_date").isNotNull() & F.col("_ts").isNull())
            .select(*raw.columns))


def overflow_rejects(raw: DataFrame) -> DataFrame:
    """Raw rows whose amount does not fit decimal(10,2)."""
    return raw.where(money_overflows("sale_amount"))


def _with_month(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("month", month_of("sale_ts"))


def monthly_sales(ledger: DataFrame) -> DataFrame:
    return (_with_month(ledger).groupBy("month")
            .agg(F.sum("amount").cast(TOTAL).alias("total")))


def trailing_sales(ledger: DataFrame, days: int = 30, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Total from ``as_of`` minus ``days`` x 24 hours onwards (no upper bound)."""
    cutoff = _ts(as_of) - F.make_dt_interval(F.lit(days))
    return (ledger.where(F.col("sale_ts") >= cutoff)
            .agg(F.sum("amount").cast(TOTAL).alias("total")))


def period_sales(ledger: DataFrame, start: str = DEFAULT_START,
                 end: str = DEFAULT_END) -> DataFrame:
    """Total in the inclusive range [start, end]."""
    return (ledger.where(F.col("sale_ts").between(_ts(start), _ts(end)))
            .agg(F.sum("amount").cast(TOTAL).alias("total")))


def employee_period_sales(ledger: DataFrame, start: str = DEFAULT_START,
                          end: str = DEFAULT_END) -> DataFrame:
    return (ledger.where(F.col("sale_ts").between(_ts(start), _ts(end)))
            .groupBy(*EMP).agg(F.sum("amount").cast(TOTAL).alias("total")))


def employee_totals(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy(*EMP).agg(F.sum("amount").cast(TOTAL).alias("total"))


def employee_max_sale(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy(*EMP).agg(F.max("amount").alias("max_sale"))


def top_employees(ledger: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest totals; ties at the cut go to the smaller id, then name."""
    return (employee_totals(ledger)
            .orderBy(F.col("total").desc_nulls_last(), F.col("emp_id").asc_nulls_last(),
                     F.col("emp_name").asc_nulls_last())
            .limit(k))


def average_sale(ledger: DataFrame) -> DataFrame:
    """Mean of single sale amounts (not per employee), 6 places."""
    return ledger.agg(F.avg("amount").cast("decimal(14,6)").alias("avg_sale"))


def _above_mean(totals: DataFrame, baseline_totals: DataFrame) -> DataFrame:
    """Rows of ``totals`` whose total exceeds the exact mean of ``baseline_totals``.

    The comparison ``total * n > sum`` avoids rounding the mean.
    """
    stats = baseline_totals.agg(F.sum("total").alias("s"), F.count("total").alias("n"))
    s = stats.select("s").scalar()
    n = stats.select("n").scalar()
    return totals.where((F.col("total").cast("decimal(38,2)") * n.cast("decimal(20,0)")) > s)


def above_average_employees(ledger: DataFrame) -> DataFrame:
    """Employees (id and name) above the mean of per-employee totals."""
    totals = employee_totals(ledger)
    return _above_mean(totals, totals)


def above_average_employees_by_id(ledger: DataFrame) -> DataFrame:
    """Employees (id and name) above the mean of per-id totals."""
    by_id = ledger.groupBy("emp_id").agg(F.sum("amount").alias("total"))
    return _above_mean(employee_totals(ledger), by_id)


def employee_monthly_average(ledger: DataFrame) -> DataFrame:
    """Mean sale per employee name and month; different ids with one name merge."""
    return (_with_month(ledger).groupBy("emp_name", "month")
            .agg(F.avg("amount").cast("decimal(14,6)").alias("avg_sale")))


def _next_month(month: str) -> str:
    year, mon = int(month[:4]), int(month[5:7])
    nxt = _dt.date(year + (mon == 12), mon % 12 + 1, 1)
    return nxt.strftime("%Y-%m")


def _month_totals(ledger: DataFrame, month: str) -> DataFrame:
    """Per-employee totals of one month, filtering on the time range for pushdown."""
    start, end = _ts(f"{month}-01 00:00:00"), _ts(f"{_next_month(month)}-01 00:00:00")
    return (ledger.where((F.col("sale_ts") >= start) & (F.col("sale_ts") < end))
            .groupBy(*EMP).agg(F.sum("amount").cast(TOTAL).alias("total"))
            .where(F.col("total").isNotNull()))


def month_top_employee(ledger: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """The single best seller of ``month``; ties go to the smaller id, then name."""
    top = (_month_totals(ledger, month)
           .orderBy(F.col("total").desc(), F.col("emp_id").asc_nulls_last(),
                    F.col("emp_name").asc_nulls_last())
           .limit(1))
    return top.select("emp_id", "emp_name", F.lit(month).alias("month"), "total")


def month_top_employees_tied(ledger: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Everyone tied for the largest total of ``month``."""
    t = _month_totals(ledger, month).withColumn("month", F.lit(month))
    return leaders_per_group(t, ["month"], "total").select("emp_id", "emp_name", "month",
                                                           "total")


def _monthly_totals(ledger: DataFrame) -> DataFrame:
    return (_with_month(ledger).groupBy(*EMP, "month")
            .agg(F.sum("amount").cast(TOTAL).alias("total")))


def monthly_leaders(ledger: DataFrame) -> DataFrame:
    """Each month's best sellers, ties kept, with ranking 1."""
    return leaders_per_group(_monthly_totals(ledger), ["month"], "total",
                             rank_col="ranking").select(*EMP, "month", "total", "ranking")


def employee_running_total(ledger: DataFrame) -> DataFrame:
    """Cumulative monthly total per emp_id that never resets (names of one id share it)."""
    out = running_sum(_monthly_totals(ledger), ["emp_id"], ["month"], "total")
    return out.select(*EMP, "month", "total",
                      F.col("running_total").cast("decimal(30,2)").alias("running_total"))


def employee_monthly_change(ledger: DataFrame) -> DataFrame:
    """Change since the id's previous month with sales (0 before the first)."""
    out = change_from_previous(_monthly_totals(ledger), ["emp_id"],
                               [F.col("month"), F.col("emp_name").asc_nulls_first()],
                               "total", "prev_total", "change")
    return out.select(*EMP, "month", "total",
                      F.col("prev_total").cast(TOTAL).alias("prev_total"),
                      F.col("change").cast("decimal(21,2)").alias("change"))


def distinct_names(raw: DataFrame) -> DataFrame:
    return raw.select("emp_name").distinct()


def name_variants(raw: DataFrame) -> DataFrame:
    """Each distinct raw name spelling with its folded key, the spellings and ids sharing it."""
    from tillbook.functions.text import name_key

    names = raw.where(F.col("emp_name").isNotNull()).select("emp_name").distinct()
    keyed = names.withColumn("name_key", name_key("emp_name"))
    variants = keyed.groupBy("name_key").agg(F.count(F.lit(1)).alias("variants"))
    ids = (raw.where(F.col("emp_name").isNotNull() & F.col("emp_id").isNotNull())
           .select("emp_name", "emp_id").distinct()
           .join(keyed, "emp_name").select("name_key", "emp_id").distinct()
           .groupBy("name_key").agg(F.count(F.lit(1)).alias("ids")))
    return (keyed.join(variants, "name_key").join(ids, "name_key", "left")
            .select("emp_name", "name_key", "variants",
                    F.coalesce("ids", F.lit(0)).cast("bigint").alias("ids")))


def standardised(ledger: DataFrame) -> DataFrame:
    """The clean ledger with missing employee ids filled in and one spelling per id.

    A name stands for an id if more than 90% of the rows that have both carry that id, with
    case, blank and accent variants of the name taken together.  An id's spelling is its most
    frequent one, the smallest on a tie.  Rows whose id stays unknown keep their name.
    """
    from tillbook.functions.text import name_key

    keys = (ledger.where("emp_name is not null").select("emp_name").distinct()
            .withColumn("name_key", name_key("emp_name")).where("name_key <> ''"))
    spelled = (ledger.where("emp_id is not null and emp_name is not null")
               .groupBy("emp_id", "emp_name").agg(F.count("*").alias("n")).join(keys, "emp_name"))
    owners = (spelled.groupBy("name_key", "emp_id").agg(F.sum("n").alias("n"))
              .groupBy("name_key").agg(F.max_by("emp_id", "n").alias("owner"),
                                       F.max("n").alias("most"), F.sum("n").alias("total"))
              .where("10 * most > 9 * total"))
    found = ledger.where("emp_id is null").join(
        keys.join(owners, "name_key").select("emp_name", "owner"), "emp_name", "left").select(
        F.col("owner").alias("emp_id"), "emp_name", "sale_ts", "amount")
    spelling = spelled.groupBy("emp_id").agg(
        F.min_by("emp_name", F.struct(-F.col("n"), "emp_name")).alias("spelling"))
    rows = ledger.where("emp_id is not null").unionByName(found)
    name = F.when(F.col("emp_id").isNull(), F.col("emp_name")).otherwise(F.col("spelling"))
    return rows.join(spelling, "emp_id", "left").select(
        "emp_id", name.alias("emp_name"), "sale_ts", "amount")


def employee_forecast(ledger: DataFrame, horizon: int = 1) -> DataFrame:
    """Linear-trend forecast of each employee's sales for the month(s) after their last."""
    from tillbook.operators.forecast import linear_trend_forecast

    return linear_trend_forecast(_monthly_totals(ledger), EMP, "month", "total", horizon,
                                 out="total_forecast")


def sale_outliers(ledger: DataFrame, factor: int = 3) -> DataFrame:
    """Sales far outside the employee's usual range, with the employee's exact quartiles.

    A sale is listed if it lies more than ``factor`` times the distance between the
    quartiles beyond one of them.  Sales are first counted per amount, so an employee with
    very many sales is never sorted row by row.
    """
    sales = ledger.where("amount is not null")
    upto = Window.partitionBy(*EMP).orderBy("amount").rowsBetween(Window.unboundedPreceding, 0)
    counts = sales.groupBy(*EMP, "amount").agg(F.count("*").alias("_n"))
    counts = counts.withColumn("_upto", F.sum("_n").over(upto)).withColumn(
        "_all", F.sum("_n").over(Window.partitionBy(*EMP)))
    quartiles = counts.groupBy(*EMP).agg(*[
        F.min(F.when(4 * F.col("_upto") >= part * F.col("_all"), F.col("amount"))).alias(name)
        for part, name in ((1, "q1"), (3, "q3"))])
    beyond = factor * (F.col("q3") - F.col("q1"))
    return join_groups(sales, quartiles, EMP).where(
        (F.col("amount") < F.col("q1") - beyond) | (F.col("amount") > F.col("q3") + beyond)
    ).select(*EMP, "sale_ts", "amount", "q1", "q3")
