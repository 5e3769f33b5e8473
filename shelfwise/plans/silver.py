"""Silver layer: the bronze tables cleaned.

- stores: flag a missing name, then fill it with ``Unknown``; every row stays.
- products: one row per product, unpriced products dropped, category text
  tidied, negative prices flagged but kept.
- transactions: one row per transaction id, a missing quantity filled from
  amount over price; orphans stay.
- inventory: backorder anomalies flagged; no row dropped.
- inventory (strict, opt-in): negative stock dropped, one snapshot per store,
  product and day.

Deduplication keeps the copy with the fewest NULLs and breaks ties on the
other columns, so the kept copy never depends on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import (
    flag_and_fill_missing,
    flag_later_than,
    flag_negative,
    impute_ratio,
    require_not_null,
    tidy_label,
)
from shelfwise.operators.dedup import ascending_nulls_last, keep_fullest_per_key
from shelfwise.plans.bronze import (
    INVENTORY_COLUMNS,
    LINEAGE_COLUMNS,
    PRODUCT_COLUMNS,
    TRANSACTION_COLUMNS,
    TYPED_INVENTORY_SQL,
    TYPED_PRODUCTS_SQL,
    TYPED_STORES_SQL,
    TYPED_TRANSACTIONS_SQL,
)

SNAPSHOT_KEY = ["store_id", "product_id", "snapshot_date"]


def silver_stores(bronze_stores: DataFrame) -> DataFrame:
    """Flag stores without a name, then name them ``Unknown``; no dedup."""
    out = flag_and_fill_missing(bronze_stores, "store_name", "is_name_missing", "Unknown")
    return out.select(
        "store_id", "store_name", "city", "region", "store_type", "opened_date",
        "is_name_missing", *LINEAGE_COLUMNS,
    )


def dedup_products(bronze_products: DataFrame) -> DataFrame:
    """One row per product id: fewest NULLs, then lowest price (NULLs last),
    then smallest name, category and price text in binary order."""
    return keep_fullest_per_key(
        bronze_products, ["product_id"], PRODUCT_COLUMNS,
        ascending_nulls_last(["price", "product_name", "category", "price_text"]),
    )


def silver_products(bronze_products: DataFrame) -> DataFrame:
    """Dedup, drop unpriced, tidy category, flag negative prices; in that order.

    Dropping NULL prices after deduplication matters: a product whose kept
    copy has no price is dropped even if another copy had one.
    """
    out = (
        bronze_products.transform(dedup_products)
        .transform(require_not_null, "price")
        .transform(tidy_label, "category")
        .transform(flag_negative, "price", "is_price_suspect")
    )
    return out.select(
        "product_id", "product_name", "category", "price", "is_price_suspect", *LINEAGE_COLUMNS
    )


def dedup_transactions(bronze_transactions: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """One row per transaction id: fewest NULLs, then earliest landing, then
    smallest landing file, then the business columns. Rows dealt by ``within``,
    columns that follow from the id, are not shuffled again."""
    rest = [c for c in TRANSACTION_COLUMNS if c not in ("transaction_id", "landed_at", "source_file")]
    return keep_fullest_per_key(
        bronze_transactions, [*within, "transaction_id"], TRANSACTION_COLUMNS,
        ascending_nulls_last(["landed_at", "source_file", *rest]),
    )


def silver_transactions(bronze_transactions: DataFrame) -> DataFrame:
    """Dedup by transaction id, then fill missing quantities from amount/price."""
    out = bronze_transactions.transform(dedup_transactions).transform(
        impute_ratio, "quantity", "total_amount", "unit_price"
    )
    return out.select(*TRANSACTION_COLUMNS, *LINEAGE_COLUMNS)


def silver_inventory(bronze_inventory: DataFrame) -> DataFrame:
    """Flag snapshots whose last restock falls after the snapshot date."""
    out = flag_later_than(bronze_inventory, "last_restock_date", "snapshot_date",
                          "is_backorder_anomaly")
    return out.select(*INVENTORY_COLUMNS, "is_backorder_anomaly", *LINEAGE_COLUMNS)


def inventory_strict(bronze_inventory: DataFrame) -> DataFrame:
    """Opt-in strict cleaning: non-negative stock, one row per store, product
    and day (fewest NULLs, then earliest landing and file), anomalies flagged."""
    kept = bronze_inventory.filter(F.col("stock_qty") >= 0)
    rest = [c for c in INVENTORY_COLUMNS if c not in (*SNAPSHOT_KEY, "landed_at", "source_file")]
    one = keep_fullest_per_key(
        kept, SNAPSHOT_KEY, INVENTORY_COLUMNS,
        ascending_nulls_last(["landed_at", "source_file", *rest]),
    )
    out = flag_later_than(one, "last_restock_date", "snapshot_date", "is_backorder_anomaly")
    return out.select(*INVENTORY_COLUMNS, "is_backorder_anomaly")


@dataclass(frozen=True)
class SilverTables:
    """The four cleaned tables that feed the gold layer."""

    stores: DataFrame
    products: DataFrame
    transactions: DataFrame
    inventory: DataFrame


# DuckDB statements of the silver rules, as reference CTEs for tests.
SILVER_STORES_SQL = """
silver_stores AS (
  SELECT store_id, coalesce(store_name, 'Unknown') AS store_name, city, region, store_type,
         opened_date, store_name IS NULL AS is_name_missing
  FROM typed_stores)"""

# Title case at spaces only, then trim spaces: DuckDB has no initcap.
SILVER_PRODUCTS_SQL = """
ranked_products AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
           (product_id IS NULL)::INT + (product_name IS NULL)::INT + (category IS NULL)::INT
           + (price IS NULL)::INT + (price_text IS NULL)::INT,
           price ASC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST,
           price_text ASC NULLS LAST) AS rn
  FROM typed_products),
silver_products AS (
  SELECT product_id, product_name,
         trim(array_to_string(list_transform(string_split(lower(category), ' '),
              lambda w: upper(w[1:1]) || w[2:]), ' '), ' ') AS category,
         price, price < 0 AS is_price_suspect
  FROM ranked_products WHERE rn = 1 AND price IS NOT NULL)"""

SILVER_TRANSACTIONS_SQL = """
ranked_transactions AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY
           (transaction_id IS NULL)::INT + (store_id IS NULL)::INT + (product_id IS NULL)::INT
           + (transaction_date IS NULL)::INT + (quantity IS NULL)::INT + (unit_price IS NULL)::INT
           + (total_amount IS NULL)::INT + (payment_method IS NULL)::INT
           + (source_file IS NULL)::INT + (landed_at IS NULL)::INT,
           landed_at ASC NULLS LAST, source_file ASC NULLS LAST, store_id ASC NULLS LAST,
           product_id ASC NULLS LAST, transaction_date ASC NULLS LAST, quantity ASC NULLS LAST,
           unit_price ASC NULLS LAST, total_amount ASC NULLS LAST,
           payment_method ASC NULLS LAST) AS rn
  FROM typed_transactions),
silver_transactions AS (
  SELECT transaction_id, store_id, product_id, transaction_date,
         coalesce(quantity, CASE WHEN unit_price <> 0 THEN TRY_CAST(
             sign(total_amount) * sign(unit_price)
             * ((2 * abs(CAST(total_amount * 100 AS HUGEINT)) + abs(CAST(unit_price * 100 AS HUGEINT)))
                // (2 * abs(CAST(unit_price * 100 AS HUGEINT)))) AS INTEGER) END) AS quantity,
         unit_price, total_amount, payment_method, source_file, landed_at
  FROM ranked_transactions WHERE rn = 1)"""

SILVER_INVENTORY_SQL = """
silver_inventory AS (
  SELECT *, last_restock_date > snapshot_date AS is_backorder_anomaly FROM typed_inventory)"""

INVENTORY_STRICT_SQL_CTE = """
ranked_strict AS (
  SELECT *, row_number() OVER (PARTITION BY store_id, product_id, snapshot_date ORDER BY
           (store_id IS NULL)::INT + (product_id IS NULL)::INT + (snapshot_date IS NULL)::INT
           + (stock_qty IS NULL)::INT + (reorder_point IS NULL)::INT
           + (last_restock_date IS NULL)::INT + (source_file IS NULL)::INT + (landed_at IS NULL)::INT,
           landed_at ASC NULLS LAST, source_file ASC NULLS LAST, stock_qty ASC NULLS LAST,
           reorder_point ASC NULLS LAST, last_restock_date ASC NULLS LAST) AS rn
  FROM typed_inventory WHERE stock_qty >= 0),
inventory_strict AS (
  SELECT store_id, product_id, snapshot_date, stock_qty, reorder_point, last_restock_date,
         source_file, landed_at, last_restock_date > snapshot_date AS is_backorder_anomaly
  FROM ranked_strict WHERE rn = 1)"""

SILVER_CTES_SQL = ",".join([
    TYPED_STORES_SQL, TYPED_PRODUCTS_SQL, TYPED_TRANSACTIONS_SQL, TYPED_INVENTORY_SQL,
    SILVER_STORES_SQL, SILVER_PRODUCTS_SQL, SILVER_TRANSACTIONS_SQL, SILVER_INVENTORY_SQL,
    INVENTORY_STRICT_SQL_CTE,
])

INVENTORY_STRICT_SQL = "WITH " + SILVER_CTES_SQL + "\nSELECT * FROM inventory_strict"
