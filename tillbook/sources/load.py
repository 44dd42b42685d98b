"""Bulk load of raw imports into the table store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.raw import RETAIL_TABLES, read_raw
from tillbook.sources.store import TableStore


def load_tables(spark: SparkSession, store: TableStore, base: str, names=RETAIL_TABLES,
                fmt: str = "parquet", prefix: str = "raw_") -> DataFrame:
    """Read each raw table under ``base`` with its declared schema and store it as-is.

    ``fmt`` is ``parquet`` or ``csv``.  Returns one row per table with the number
    of rows loaded.  Each table is replaced whole, so a rerun after a stop
    leaves the same tables.
    """
    counts = []
    for name in names:
        written = store.write(read_raw(spark, base, name, fmt), f"{prefix}{name}")
        counts.append(written.agg(F.count(F.lit(1)).alias("rows_loaded"))
                      .select(F.lit(name).alias("table_name"), "rows_loaded"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def staging_copy(store: TableStore, src: DataFrame, dst: str) -> DataFrame:
    """Create ``dst`` empty with ``src``'s columns and types, then append all of ``src``.

    Rerunning recreates the empty table first, so ``dst`` never holds two
    copies of a row.
    """
    store.create_like(src.schema, dst)
    return store.insert_into(dst, src)
