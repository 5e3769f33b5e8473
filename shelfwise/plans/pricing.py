"""Opt-in price repair.

Default cleaning leaves currency-text prices (``Rp 12,345``) unparsed, so
those products drop out of the catalog and their sales out of revenue. Repair
recovers such prices and flipped signs; it is off by default because it
changes every affected total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parsing import plain_decimal, repaired_amount, whole_number
from shelfwise.plans.silver import SilverTables, silver_products
from shelfwise.plans.summary import store_daily_summary


def repair_prices(raw_products: DataFrame) -> DataFrame:
    """Every catalog row with its plain price, its repaired price and whether
    repair changed it (including where the plain price is NULL)."""
    text = F.col("unit_price").cast("string")
    rows = raw_products.select(
        whole_number(F.col("product_id").cast("string")).alias("product_id"),
        text.alias("price_text"),
        plain_decimal(text).alias("price"),
        repaired_amount(text).alias("repaired_price"),
    )
    return rows.withColumn(
        "was_repaired",
        F.col("repaired_price").isNotNull()
        & ~F.col("repaired_price").eqNullSafe(F.col("price")),
    )


def with_repaired_prices(bronze_products: DataFrame) -> DataFrame:
    """Bronze products whose NULL plain price is replaced by the repaired one."""
    return bronze_products.withColumn(
        "price", F.coalesce(F.col("price"), repaired_amount(F.col("price_text")))
    )


def store_daily_summary_repaired(silver: SilverTables, bronze_products: DataFrame) -> DataFrame:
    """The summary with repaired prices switched on: products priced in
    currency text count as known. Revenue still comes from sale amounts."""
    products = silver_products(with_repaired_prices(bronze_products))
    return store_daily_summary(SilverTables(silver.stores, products, silver.transactions, silver.inventory))


# DuckDB statement of the repair, for tests.
REPAIR_PRICES_SQL = r"""
SELECT product_id, price_text, price, repaired_price,
       coalesce(repaired_price IS NOT NULL AND repaired_price IS DISTINCT FROM price, false)
         AS was_repaired
FROM (SELECT product_id, price_text, price,
             CAST(abs(TRY_CAST(CASE WHEN regexp_full_match(rest, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                                    THEN rest END AS DECIMAL(38,9))) AS DECIMAL(18,2)) AS repaired_price
      FROM (SELECT *, regexp_replace(price_text, 'Rp|,|[ \t\r\n]', '', 'g') AS rest
            FROM typed_products))"""

REPAIRED_PRODUCTS_SQL = r"""
repaired_typed_products AS (
  SELECT product_id, product_name, category,
         coalesce(price, CAST(abs(TRY_CAST(CASE WHEN regexp_full_match(
                    regexp_replace(price_text, 'Rp|,|[ \t\r\n]', '', 'g'),
                    '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                  THEN regexp_replace(price_text, 'Rp|,|[ \t\r\n]', '', 'g') END
                  AS DECIMAL(38,9))) AS DECIMAL(18,2))) AS price,
         price_text
  FROM typed_products),
repaired_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
           (product_id IS NULL)::INT + (product_name IS NULL)::INT + (category IS NULL)::INT
           + (price IS NULL)::INT + (price_text IS NULL)::INT,
           price ASC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST,
           price_text ASC NULLS LAST) AS rn
  FROM repaired_typed_products),
repaired_products AS (
  SELECT product_id, price FROM repaired_ranked WHERE rn = 1 AND price IS NOT NULL)"""
