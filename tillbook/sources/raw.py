"""Declared schemas of the raw imports and readers that apply them.

Reading with a declared schema (instead of inferring one) pins every column
type, so a changed export fails loudly instead of silently changing results,
and lets the Parquet reader prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Column names and types of the raw tables as they arrive from import.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "brands": _struct(("brand_id", T.IntegerType()), ("brand_name", _S)),
    "categories": _struct(("category_id", T.IntegerType()), ("category_name", _S)),
    "stores": _struct(("store_id", T.IntegerType()), ("store_name", _S), ("phone", _S),
                      ("email", _S), ("street", _S), ("city", _S), ("state", _S),
                      ("zip_code", _S)),
    "staffs": _struct(("staff_id", T.IntegerType()), ("first_name", _S), ("last_name", _S),
                      ("email", _S), ("phone", _S), ("active", T.ByteType()),
                      ("store_id", T.IntegerType()), ("manager_id", T.IntegerType())),
    "customers": _struct(("customer_id", T.LongType()), ("first_name", _S), ("last_name", _S),
                         ("phone", _S), ("email", _S), ("street", _S), ("city", _S),
                         ("state", _S), ("zip_code", _S)),
    "products": _struct(("product_id", T.LongType()), ("product_name", _S),
                        ("brand_id", T.IntegerType()), ("category_id", T.IntegerType()),
                        ("model_year", T.ShortType()), ("list_price", T.DoubleType())),
    "stocks": _struct(("store_id", T.IntegerType()), ("product_id", T.LongType()),
                      ("quantity", T.IntegerType())),
    "shop_orders": _struct(("order_id", T.LongType()), ("customer_id", T.LongType()),
                           ("order_status", T.ByteType()), ("order_date", T.TimestampNTZType()),
                           ("required_date", T.TimestampNTZType()),
                           ("shipped_date", T.TimestampNTZType()), ("store_id", T.IntegerType()),
                           ("staff_id", T.IntegerType()), ("loaded_at", T.TimestampNTZType())),
    "order_items": _struct(("order_id", T.LongType()), ("item_id", T.IntegerType()),
                           ("product_id", T.LongType()), ("quantity", T.IntegerType()),
                           ("list_price", T.DoubleType()), ("discount", T.DoubleType()),
                           ("loaded_at", T.TimestampNTZType())),
    "ledger_raw": _struct(("emp_id", T.IntegerType()), ("emp_name", _S), ("sale_date", _S),
                          ("sale_amount", T.DoubleType())),
}

# Delimited text: a quote within quotes is doubled, so commas, quotes, line breaks and blanks
# around a text survive.  A missing value is \N or nothing at all, empty text is "".
TEXT_FORMAT = {"quote": '"', "escape": '"', "nullValue": "\\N", "emptyValue": "", "lineSep": "\n",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# A line that is empty or a record by itself: not only blanks, and every quote that opens is closed.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
WHOLE_LINE = rf"^(?:(?=[\x00-\x20]*+[^\x00-\x20]){_FIELD}(?:,{_FIELD})*+)?+\z"
# Text files of more bytes are split between tasks if all their lines are whole.
LARGE_FILE = 128 << 20

# The nine retail imports, in load order (dimensions first).
RETAIL_TABLES = ("brands", "categories", "stores", "staffs", "customers", "products",
                 "stocks", "shop_orders", "order_items")


def table_path(base: str, name: str) -> str:
    """Location of raw table ``name`` under ``base`` (one Parquet file or folder per table)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base: str, name: str, fmt: str = "parquet",
             options: dict[str, str] | None = None) -> DataFrame:
    """Read raw table ``name`` from ``base`` with its declared schema.

    ``fmt`` may be ``parquet`` (the default) or ``csv``; CSV files are read with
    a header row and empty fields as NULL.
    """
    reader = spark.read.schema(RAW_SCHEMAS[name])
    if fmt == "csv":
        opts = {"header": "true", "nullValue": "", "mode": "FAILFAST"}
        opts.update(options or {})
        return reader.options(**opts).csv(f"{base.rstrip('/')}/{name}.csv")
    return reader.options(**(options or {})).parquet(table_path(base, name))


def read_text(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Raw table ``name`` from delimited text with a header line, every field as text.

    The format is :data:`TEXT_FORMAT`; a backslash within a text is doubled.  ``record``
    has the whole text of a record that doesn't have the table's number of fields.

    Large files are looked through first, and those whose lines are all whole records are
    read by many tasks.  One with quoted line breaks or stray quotes is read by one task, so
    such a table should come in several files.
    """
    names = RAW_SCHEMAS[name].names
    schema = _struct(*[(n, _S) for n in [*names, "record"]])
    path, file = f"{base.rstrip('/')}/{name}.csv", F.col("_metadata.file_path")
    lines = spark.read.text(path, lineSep=TEXT_FORMAT["lineSep"])
    whole = lines.where(F.col("_metadata.file_size") > LARGE_FILE).groupBy(file.alias("file")).agg(
        F.bool_and(F.rlike("value", F.lit(WHOLE_LINE))).alias("whole")).where("whole")
    by_line = file.isin([row["file"] for row in whole.collect()])

    def records(multi_line: bool) -> DataFrame:
        return spark.read.schema(schema).options(
            **TEXT_FORMAT, header=True, multiLine=multi_line, mode="PERMISSIVE",
            columnNameOfCorruptRecord="record").csv(path)

    rows = records(True).where(~by_line).unionByName(records(False).where(by_line))
    return rows.select(*[F.replace(n, F.lit("\\\\"), F.lit("\\")).alias(n) for n in names], "record")


def read_tables(spark: SparkSession, base: str, names=RETAIL_TABLES) -> dict[str, DataFrame]:
    """Read several raw tables at once; returns name -> DataFrame (lazy)."""
    return {name: read_raw(spark, base, name) for name in names}
