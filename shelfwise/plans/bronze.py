"""Bronze layer: the raw feeds typed, with load lineage, nothing removed.

Each ``type_*`` function maps one raw feed to its bronze columns in a single
projection. Values that do not fit become NULL without an error; rows are never
dropped, merged or repaired. The functions take DataFrames, so the same typing
serves Parquet feeds, positional CSV landing files and streamed files.

The ``TYPED_*_SQL`` constants state the same typing in DuckDB SQL over views
named like the raw feeds; tests compare the two.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.money import money
from shelfwise.functions.parsing import plain_decimal, whole_number, whole_quantity
from shelfwise.sources.lineage import INGESTED_AT, SOURCE_FILE, file_path_of, load_time

STORE_COLUMNS = ["store_id", "store_name", "city", "region", "store_type", "opened_date"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "price", "price_text"]
TRANSACTION_COLUMNS = [
    "transaction_id", "store_id", "product_id", "transaction_date", "quantity",
    "unit_price", "total_amount", "payment_method", "source_file", "landed_at",
]
INVENTORY_COLUMNS = [
    "store_id", "product_id", "snapshot_date", "stock_qty", "reorder_point",
    "last_restock_date", "source_file", "landed_at",
]
LINEAGE_COLUMNS = [INGESTED_AT, SOURCE_FILE]

# Column order of the raw landing files; by position these bind the names.
RAW_COLUMNS = {
    "stores": STORE_COLUMNS,
    "products": ["product_id", "product_name", "category", "unit_price"],
    "pos_transactions": TRANSACTION_COLUMNS,
    "inventory_snapshots": INVENTORY_COLUMNS,
}


def _try(c: str, t: str) -> Column:
    """Column ``c`` as type ``t``; NULL where the value does not fit."""
    return F.col(c).try_cast(t).alias(c)


def store_values() -> list[Column]:
    return [
        _try("store_id", "bigint"), _try("store_name", "string"), _try("city", "string"),
        _try("region", "string"), _try("store_type", "string"), _try("opened_date", "date"),
    ]


def product_values() -> list[Column]:
    text = F.col("unit_price").cast("string")
    return [
        whole_number(F.col("product_id").cast("string")).alias("product_id"),
        _try("product_name", "string"),
        _try("category", "string"),
        plain_decimal(text).alias("price"),
        text.alias("price_text"),
    ]


def transaction_values() -> list[Column]:
    return [
        _try("transaction_id", "bigint"),
        _try("store_id", "bigint"),
        _try("product_id", "bigint"),
        _try("transaction_date", "date"),
        whole_quantity(F.col("quantity").cast("string")).alias("quantity"),
        money("unit_price").alias("unit_price"),
        money("total_amount").alias("total_amount"),
        _try("payment_method", "string"),
        _try("source_file", "string"),
        _try("landed_at", "timestamp"),
    ]


def inventory_values() -> list[Column]:
    return [
        _try("store_id", "bigint"), _try("product_id", "bigint"), _try("snapshot_date", "date"),
        _try("stock_qty", "int"), _try("reorder_point", "int"),
        _try("last_restock_date", "date"), _try("source_file", "string"),
        _try("landed_at", "timestamp"),
    ]


def _lineage(source: Column, ingested_at: datetime | Column | None) -> list[Column]:
    return [load_time(ingested_at).alias(INGESTED_AT), source.cast("string").alias(SOURCE_FILE)]


def type_stores(raw: DataFrame, ingested_at: datetime | None = None,
                source: Column | None = None) -> DataFrame:
    """Bronze stores; ``_source_file`` names the file (or table) read."""
    src = source if source is not None else file_path_of(raw, "stores")
    return raw.select(*store_values(), *_lineage(src, ingested_at))


def type_products(raw: DataFrame, ingested_at: datetime | None = None,
                  source: Column | None = None) -> DataFrame:
    """Bronze products: one key type, a parsed price and the raw price text."""
    src = source if source is not None else file_path_of(raw, "products")
    return raw.select(*product_values(), *_lineage(src, ingested_at))


def type_transactions(raw: DataFrame, ingested_at: datetime | Column | None = None) -> DataFrame:
    """Bronze sale lines; quantity parsed from text, money as exact decimals."""
    return raw.select(*transaction_values(), *_lineage(F.col("source_file"), ingested_at))


def type_inventory(raw: DataFrame, ingested_at: datetime | Column | None = None) -> DataFrame:
    """Bronze stock snapshots; repeated and anomalous rows kept unchanged."""
    return raw.select(*inventory_values(), *_lineage(F.col("source_file"), ingested_at))


# DuckDB statements of the same typing, used as reference CTEs by tests.
TYPED_STORES_SQL = """
typed_stores AS (
  SELECT TRY_CAST(store_id AS BIGINT) AS store_id, store_name, city, region, store_type,
         TRY_CAST(opened_date AS DATE) AS opened_date
  FROM stores)"""

TYPED_PRODUCTS_SQL = r"""
typed_products AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(CAST(product_id AS VARCHAR),
                  '^[ \t\r\n]*([+-]?[0-9]+)[ \t\r\n]*$', 1), '') AS BIGINT) AS product_id,
         product_name, category,
         TRY_CAST(NULLIF(regexp_extract(unit_price,
                  '^[ \t\r\n]*(-?[0-9]+(\.[0-9]{0,2})?)[ \t\r\n]*$', 1), '') AS DECIMAL(18,2)) AS price,
         unit_price AS price_text
  FROM products)"""

TYPED_TRANSACTIONS_SQL = r"""
typed_transactions AS (
  SELECT transaction_id, store_id, product_id, transaction_date,
         CASE WHEN q = floor(q) THEN TRY_CAST(q AS INTEGER) END AS quantity,
         TRY_CAST(unit_price AS DECIMAL(18,2)) AS unit_price,
         TRY_CAST(total_amount AS DECIMAL(18,2)) AS total_amount,
         payment_method, source_file, landed_at, raw_quantity
  FROM (SELECT *, quantity AS raw_quantity, TRY_CAST(NULLIF(regexp_extract(quantity,
                  '^[ \t\r\n]*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))[ \t\r\n]*$', 1), '')
                  AS DECIMAL(38,9)) AS q
        FROM pos_transactions))"""

TYPED_INVENTORY_SQL = """
typed_inventory AS (
  SELECT store_id, product_id, snapshot_date, stock_qty, reorder_point, last_restock_date,
         source_file, landed_at
  FROM inventory_snapshots)"""
