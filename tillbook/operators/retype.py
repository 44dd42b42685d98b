"""Column updates and type changes, applied as new DataFrames.

Parquet tables are not updated in place; these return a new DataFrame that a
job writes as the table's next version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_column(df: DataFrame, col: str, expr: Column) -> DataFrame:
    """Set ``col`` to ``expr`` on every row, keeping the column's declared type."""
    return df.withColumn(col, expr.cast(df.schema[col].dataType))


def retype_decimal(df: DataFrame, cols: list[str], precision: int = 10,
                   scale: int = 2) -> DataFrame:
    """Convert ``cols`` to ``decimal(precision, scale)``, rounding half away from zero.

    A value that does not fit fails the job; see :func:`decimal_rejects` to find
    such rows first.
    """
    t = f"decimal({precision},{scale})"
    return df.withColumns({c: F.col(c).cast(t) for c in cols})


def decimal_rejects(df: DataFrame, col: str, precision: int = 10, scale: int = 2) -> DataFrame:
    """Rows whose non-NULL ``col`` does not fit ``decimal(precision, scale)``."""
    t = f"decimal({precision},{scale})"
    return df.where(F.col(col).isNotNull() & F.col(col).try_cast(t).isNull())


def retype_date(df: DataFrame, cols: list[str]) -> DataFrame:
    """Convert timestamps in ``cols`` to dates, dropping the time of day."""
    return df.withColumns({c: F.col(c).cast("date") for c in cols})


def retype_datetime(df: DataFrame, cols: list[str]) -> DataFrame:
    """Convert ISO ``yyyy-MM-dd HH:mm:ss`` text in ``cols`` to zone-less timestamps.

    Unreadable text fails the job.
    """
    return df.withColumns({c: F.to_timestamp_ntz(F.col(c)) for c in cols})
