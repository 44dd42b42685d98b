"""Per-series linear-trend forecasts of monthly totals.

A series is a set of (key, month, value) rows where a missing month means a
total of zero.  Every key gets a least-squares line over all months from its
first one to the last month of the whole data set, extended past that month.
Zero months are accounted for in closed form: with ``u`` the month offset from
the last month, the sums of ``u`` and ``u**2`` follow from the number of months,
so only the sums of ``y`` and ``u*y`` over the rows present are aggregated.  No
calendar has to be joined to the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def month_index(col: str):
    """Months since year 0 of a ``yyyy-MM`` string."""
    return F.substring(col, 1, 4).cast("int") * 12 + F.substring(col, 6, 2).cast("int") - 1


def index_month(col):
    """Inverse of :func:`month_index`."""
    return F.format_string("%04d-%02d", (col / 12).cast("int"), (col % 12 + 1).cast("int"))


def linear_trend_forecast(series: DataFrame, keys: list[str], month: str, value: str,
                          horizon: int = 3, out: str = "forecast") -> DataFrame:
    """Forecast ``value`` for the ``horizon`` months after the data's last month.

    Output: keys, ``month`` of the forecast, ``out`` (double), ``trend`` (change
    per month) and ``active_months`` (months with a row).  A falling trend ends at
    zero, or at the key's lowest month if that is below zero.
    """
    s = series.where(F.col(month).isNotNull()).select(
        *keys, month_index(month).alias("_t"), F.col(value).cast("double").alias("_y"))
    end = s.agg(F.max("_t")).scalar()
    u = F.col("_t") - end
    fit = s.groupBy(*keys).agg(
        F.count("_y").alias("active_months"), (1 - F.min(u)).cast("double").alias("_n"),
        F.coalesce(F.sum("_y"), F.lit(0.0)).alias("_sy"),
        F.coalesce(F.sum(u * F.col("_y")), F.lit(0.0)).alias("_suy"),
        F.least(F.min("_y"), F.lit(0.0)).alias("_low"))
    n = F.col("_n")
    sum_u, sum_uu = -n * (n - 1) / 2, (n - 1) * n * (2 * n - 1) / 6
    # one month alone has no trend
    slope = (n * F.col("_suy") - sum_u * F.col("_sy")) / F.nullif(n * sum_uu - sum_u * sum_u,
                                                                  F.lit(0.0))
    fit = fit.withColumn("trend", F.coalesce(slope, F.lit(0.0)))
    level = (F.col("_sy") - F.col("trend") * sum_u) / n
    steps = fit.withColumn("_h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return steps.select(*keys, index_month(end + F.col("_h")).alias(month),
                        F.greatest(level + F.col("trend") * F.col("_h"), "_low").alias(out),
                        "trend", "active_months")
