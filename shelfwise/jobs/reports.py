"""Report jobs: each reads the raw feeds of a folder and returns one report.

Each report is one lazy plan from the feeds, so Catalyst prunes every scan to
the columns the report uses. Only the daily product summaries are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.jobs import layers
from shelfwise.plans import demand as D
from shelfwise.plans import estimates as E
from shelfwise.plans import reports as R
from shelfwise.plans import sketches as H
from shelfwise.plans import stock as K
from shelfwise.plans.transfers import stock_transfer_plan as plan_transfers
from shelfwise.sources.tables import replace_table

PRODUCT_SKETCHES = "sales.daily_product_sketches"


def region_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales mart rolled up to region and day."""
    return R.region_daily_sales(layers.sales_mart(spark, folder))


def weekly_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly (Monday-start) sales per store from the sales mart."""
    return R.weekly_store_sales(layers.sales_mart(spark, folder))


def top_stores_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest-revenue stores of each region."""
    return R.top_stores_by_revenue(layers.sales_mart(spark, folder))


def store_revenue_rolling_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-day revenue and transactions per store-day."""
    return R.store_revenue_rolling_7d(layers.sales_mart(spark, folder))


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's revenue share by payment method."""
    return R.payment_method_mix(layers.silver(spark, folder).transactions)


def product_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales per known product across all stores."""
    silver = layers.silver(spark, folder)
    return R.product_daily_sales(silver.transactions, silver.products)


def category_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales per cleaned product category across all stores."""
    silver = layers.silver(spark, folder)
    return R.category_daily_sales(silver.transactions, silver.products)


def chain_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Chain-wide daily totals from the store-day summary."""
    return R.chain_daily_kpis(layers.summary(spark, folder))


def low_stock_items_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Restock list from each store's latest snapshot day."""
    return K.low_stock_items_latest(layers.bronze(spark, folder).inventory)


def low_stock_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive low-stock days per store and product."""
    return K.low_stock_streaks(layers.bronze(spark, folder).inventory)


def inventory_snapshot_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a carried store-product pair has no snapshot."""
    return K.inventory_snapshot_gaps(layers.bronze(spark, folder).inventory)


def sales_vs_stock_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily units sold next to end-of-day stock per store and product."""
    b = layers.bronze(spark, folder)
    return K.sales_vs_stock_daily(layers.clean(b).transactions, b.inventory)


def sales_of_uncarried_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products a store sold but never stocked."""
    b = layers.bronze(spark, folder)
    return K.sales_of_uncarried_products(layers.clean(b).transactions, b.inventory)


def approx_daily_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct transactions per store and day (within 5%)."""
    silver = layers.silver(spark, folder)
    return E.approx_daily_transactions(silver.transactions, silver.products)


def approx_distinct_products_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct products sold per store and month (within 5%)."""
    return E.approx_distinct_products_sold(layers.silver(spark, folder).transactions)


def approx_basket_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per-store line-amount percentiles with bounded rank error."""
    return E.approx_basket_value_quantiles(layers.silver(spark, folder).transactions)


def stock_cover_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days each store's stock of a product will last at its recent sales."""
    return K.stock_cover_days(layers.silver(spark, folder).transactions, layers.bronze(spark, folder).inventory)


def stockout_lost_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated units not sold because a product was out of stock."""
    return K.stockout_lost_sales(layers.silver(spark, folder).transactions, layers.bronze(spark, folder).inventory)


def stock_shrinkage(spark: SparkSession, folder: str) -> DataFrame:
    """Stock that vanished or appeared between counts without explanation."""
    silver = layers.silver(spark, folder)
    return K.stock_shrinkage(silver.transactions, silver.inventory)


def store_opening_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per store-day by the store's opening year and type."""
    return R.store_opening_cohorts(layers.sales_mart(spark, folder), layers.bronze(spark, folder).stores)


def sales_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by region, store type and week with all subtotals."""
    return R.sales_subtotals(layers.sales_mart(spark, folder))


def stock_transfer_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers that fill shortfalls from surplus within each region."""
    b = layers.bronze(spark, folder)
    return plan_transfers(b.inventory, b.stores)


def store_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's units over the last two weeks, forecast and actual."""
    return D.store_demand_forecast(layers.silver(spark, folder).transactions)


def store_sales_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which each store's sales kept their level."""
    return D.store_sales_shifts(layers.silver(spark, folder).transactions)


def approx_products_sold_28d(spark: SparkSession, folder: str) -> DataFrame:
    """Different products each store sold in four weeks, from daily summaries
    that are stored as ``sales.daily_product_sketches``."""
    replace_table(H.daily_product_sketches(layers.silver(spark, folder).transactions), PRODUCT_SKETCHES, keep_schema=False)
    return H.trailing_products(spark.table(PRODUCT_SKETCHES))
