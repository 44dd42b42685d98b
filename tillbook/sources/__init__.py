"""Reading raw imports and writing clean tables."""

from tillbook.sources.raw import RAW_SCHEMAS, RETAIL_TABLES, read_raw, read_tables

__all__ = ["RAW_SCHEMAS", "RETAIL_TABLES", "read_raw", "read_tables"]
