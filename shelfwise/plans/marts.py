"""Marts published from the store-day summary, one per consuming domain.

Both marts hold every summary row and are plain projections of it, so when
the summary is materialized once, both marts and all assertions read it
without recomputing the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.money import ratio_half_away

SALES_MART = "sales.mart_sales_performance"
INVENTORY_MART = "inventory.mart_inventory_status"

SALES_MART_COLUMNS = [
    "store_id", "store_name", "region", "store_type", "summary_date",
    "transaction_count", "total_units_sold", "total_revenue", "avg_revenue_per_transaction",
]
INVENTORY_MART_COLUMNS = [
    "store_id", "store_name", "region", "summary_date", "total_stock_qty",
    "low_stock_product_count", "backorder_anomaly_count", "needs_restock_attention",
]


def sales_performance(summary: DataFrame) -> DataFrame:
    """Every summary row with its sales measures and the average revenue per
    transaction, rounded half away from zero to cents; NULL without sales."""
    return summary.select(
        *SALES_MART_COLUMNS[:-1],
        ratio_half_away(F.col("total_revenue"), F.col("transaction_count"))
        .alias("avg_revenue_per_transaction"),
    )


def inventory_status(summary: DataFrame) -> DataFrame:
    """Every summary row with its stock measures and a restock-attention flag
    (any low-stock row that day). Days with sales but no snapshot show 0."""
    return summary.select(
        *INVENTORY_MART_COLUMNS[:-1],
        (F.col("low_stock_product_count") > 0).alias("needs_restock_attention"),
    )


def first_rows(mart: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest (store_id, summary_date), NULL store
    last, in that order. A top-k: Spark keeps ``n`` rows per partition and
    merges them, never sorting the whole mart."""
    return mart.orderBy(F.col("store_id").asc_nulls_last(),
                        F.col("summary_date").asc_nulls_last()).limit(n)


# DuckDB statements of the marts over a summary CTE, for tests. The average is
# computed in integer cents so both engines round the same half-cents.
SALES_MART_CTE_SQL = """
sales_performance_mart AS (
  SELECT store_id, store_name, region, store_type, summary_date, transaction_count,
         total_units_sold, total_revenue,
         CASE WHEN transaction_count <> 0 THEN CAST(
           sign(total_revenue) * ((2 * abs(CAST(total_revenue * 100 AS HUGEINT)) + transaction_count)
             // (2 * transaction_count)) AS DECIMAL(38,0)) / 100 END::DECIMAL(18,2)
           AS avg_revenue_per_transaction
  FROM store_daily_summary)"""

INVENTORY_MART_CTE_SQL = """
inventory_status_mart AS (
  SELECT store_id, store_name, region, summary_date, total_stock_qty, low_stock_product_count,
         backorder_anomaly_count, low_stock_product_count > 0 AS needs_restock_attention
  FROM store_daily_summary)"""

MART_PREVIEW_SQL = """
SELECT * FROM sales_performance_mart ORDER BY store_id ASC NULLS LAST, summary_date ASC NULLS LAST
LIMIT 20"""
