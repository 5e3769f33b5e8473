"""Sales reports over the marts and the cleaned sale lines.

Mart-level reports read one row per store-day, so they are small whatever
the data size; line-level reports aggregate map-side before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.money import MONEY, WIDE_MONEY, ratio_half_away
from shelfwise.functions.text import normalized_label
from shelfwise.plans.summary import known


def _sum_big(c: str) -> F.Column:
    return F.sum(c).cast("bigint")


def region_daily_sales(sales_mart: DataFrame) -> DataFrame:
    """Per region and day: selling stores, transactions, units and revenue.

    A NULL region (stores missing from the store list) is its own group.
    """
    return sales_mart.groupBy("region", "summary_date").agg(
        F.count(F.when(F.col("transaction_count") > 0, 1)).cast("bigint").alias("selling_stores"),
        _sum_big("transaction_count").alias("transactions"),
        _sum_big("total_units_sold").alias("units"),
        F.sum("total_revenue").cast(WIDE_MONEY).alias("revenue"),
    )


def week_start(c: str) -> F.Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", F.col(c)).cast("date")


def weekly_store_sales(sales_mart: DataFrame) -> DataFrame:
    """Per store and ISO week (Monday start): sums, days with sales and the
    average revenue per transaction."""
    weekly = sales_mart.groupBy("store_id", week_start("summary_date").alias("week_start")).agg(
        _sum_big("transaction_count").alias("transactions"),
        _sum_big("total_units_sold").alias("units"),
        F.sum("total_revenue").cast(WIDE_MONEY).alias("revenue"),
        F.count(F.when(F.col("transaction_count") > 0, 1)).cast("bigint").alias("days_with_sales"),
    )
    return weekly.withColumn(
        "avg_revenue_per_transaction", ratio_half_away(F.col("revenue"), F.col("transactions"))
    )


def top_stores_by_revenue(sales_mart: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue stores of each region over the whole period.

    Ties go to the smaller store id, so ranks are 1, 2, 3 without gaps. The
    ``row_number() <= k`` filter becomes a per-partition group limit before
    the shuffle.
    """
    per_store = sales_mart.groupBy("region", "store_id").agg(
        F.max("store_name").alias("store_name"),
        F.sum("total_revenue").cast(WIDE_MONEY).alias("revenue"),
    )
    rank = F.row_number().over(
        Window.partitionBy("region").orderBy(F.col("revenue").desc(), F.col("store_id").asc_nulls_last())
    )
    return (
        per_store.withColumn("revenue_rank", rank)
        .filter(F.col("revenue_rank") <= k)
        .select("region", "revenue_rank", "store_id", "store_name", "revenue")
    )


def store_revenue_rolling_7d(sales_mart: DataFrame) -> DataFrame:
    """Trailing seven-day revenue and transactions for every store-day.

    A range frame over the day number: dates without a row add nothing, so a
    gap in the calendar shortens the window instead of reaching further back.
    """
    frame = (
        Window.partitionBy("store_id").orderBy(F.unix_date(F.col("summary_date"))).rangeBetween(-6, 0)
    )
    return sales_mart.select(
        "store_id", "summary_date",
        F.sum("total_revenue").over(frame).cast(WIDE_MONEY).alias("revenue_7d"),
        F.sum("transaction_count").over(frame).cast("bigint").alias("transactions_7d"),
        F.count(F.lit(1)).over(frame).cast("int").alias("days_present"),
    )


def payment_method_mix(transactions: DataFrame) -> DataFrame:
    """Each store's revenue split by payment method over the whole period.

    Methods are compared lower-cased without surrounding blanks; NULL is its
    own method. The share is NULL when the store's revenue is 0.
    """
    per_method = transactions.groupBy(
        "store_id", normalized_label("payment_method").alias("payment_method")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_amount").cast(WIDE_MONEY).alias("revenue"),
    )
    store_total = F.sum("revenue").over(Window.partitionBy("store_id"))
    return per_method.withColumn(
        "revenue_share",
        F.when(store_total != 0, F.col("revenue").cast("double") / store_total.cast("double")),
    )


def _line_measures() -> list[F.Column]:
    return [
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.sum("total_amount").cast(WIDE_MONEY).alias("revenue"),
    ]


def product_daily_sales(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Per known product and day, across all stores. Unknown products are left
    out after grouping, when a popular product is one row a day."""
    daily = transactions.groupBy("product_id", "transaction_date").agg(
        F.count_distinct("store_id").alias("selling_stores"), *_line_measures()
    )
    return known(daily, products)


def category_daily_sales(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Per cleaned category and day. Categories compare exactly, so spellings
    that differ by tabs or inner spaces stay apart; NULL is its own group."""
    lines = transactions.join(products.select("product_id", "category"), "product_id", "inner")
    return lines.groupBy("category", "transaction_date").agg(
        F.count_distinct("product_id").alias("products_sold"), *_line_measures()
    )


def chain_daily_kpis(summary: DataFrame) -> DataFrame:
    """Chain-wide daily totals from the store-day summary."""
    return summary.groupBy("summary_date").agg(
        F.count(F.lit(1)).alias("stores_reporting"),
        _sum_big("transaction_count").alias("transactions"),
        _sum_big("total_units_sold").alias("units"),
        F.sum("total_revenue").cast(WIDE_MONEY).alias("revenue"),
        _sum_big("total_stock_qty").alias("stock"),
        _sum_big("low_stock_product_count").alias("low_stock_rows"),
        _sum_big("backorder_anomaly_count").alias("anomaly_rows"),
        F.count(F.when(F.col("low_stock_product_count") > 0, 1)).cast("bigint")
        .alias("stores_needing_restock"),
    )


# DuckDB statements of the reports over the mart and silver CTEs, for tests.
REGION_DAILY_SALES_SQL = """
SELECT region, summary_date,
       CAST(count(*) FILTER (WHERE transaction_count > 0) AS BIGINT) AS selling_stores,
       CAST(sum(transaction_count) AS BIGINT) AS transactions,
       CAST(sum(total_units_sold) AS BIGINT) AS units,
       CAST(sum(total_revenue) AS DECIMAL(20,2)) AS revenue
FROM sales_performance_mart GROUP BY ALL"""

WEEKLY_STORE_SALES_SQL = """
SELECT *, CASE WHEN transactions <> 0 THEN CAST(
         sign(revenue) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + transactions)
           // (2 * transactions)) AS DECIMAL(38,0)) / 100 END::DECIMAL(18,2)
         AS avg_revenue_per_transaction
FROM (SELECT store_id, CAST(date_trunc('week', summary_date) AS DATE) AS week_start,
             CAST(sum(transaction_count) AS BIGINT) AS transactions,
             CAST(sum(total_units_sold) AS BIGINT) AS units,
             CAST(sum(total_revenue) AS DECIMAL(20,2)) AS revenue,
             CAST(count(*) FILTER (WHERE transaction_count > 0) AS BIGINT) AS days_with_sales
      FROM sales_performance_mart GROUP BY ALL)"""

TOP_STORES_BY_REVENUE_SQL = """
SELECT region, CAST(revenue_rank AS INTEGER) AS revenue_rank, store_id, store_name, revenue
FROM (SELECT *, row_number() OVER (PARTITION BY region ORDER BY revenue DESC,
                                   store_id ASC NULLS LAST) AS revenue_rank
      FROM (SELECT region, store_id, max(store_name) AS store_name,
                   CAST(sum(total_revenue) AS DECIMAL(20,2)) AS revenue
            FROM sales_performance_mart GROUP BY ALL))
WHERE revenue_rank <= 5"""

STORE_REVENUE_ROLLING_7D_SQL = """
SELECT store_id, summary_date,
       CAST(sum(total_revenue) OVER w AS DECIMAL(20,2)) AS revenue_7d,
       CAST(sum(transaction_count) OVER w AS BIGINT) AS transactions_7d,
       CAST(count(*) OVER w AS INTEGER) AS days_present
FROM sales_performance_mart
WINDOW w AS (PARTITION BY store_id ORDER BY summary_date
             RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""

PAYMENT_METHOD_MIX_SQL = r"""
SELECT store_id, payment_method, lines, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY store_id) <> 0 THEN
         CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY store_id) AS DOUBLE)
       END AS revenue_share
FROM (SELECT store_id,
             lower(regexp_replace(payment_method, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS payment_method,
             count(*) AS lines, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
      FROM silver_transactions GROUP BY ALL)"""

PRODUCT_DAILY_SALES_SQL = """
SELECT product_id, transaction_date, count(DISTINCT store_id) AS selling_stores,
       count(*) AS lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM silver_transactions WHERE product_id IN (SELECT product_id FROM silver_products)
GROUP BY ALL"""

CATEGORY_DAILY_SALES_SQL = """
SELECT p.category, t.transaction_date, count(DISTINCT t.product_id) AS products_sold,
       count(*) AS lines, CAST(coalesce(sum(t.quantity), 0) AS BIGINT) AS units,
       CAST(sum(t.total_amount) AS DECIMAL(20,2)) AS revenue
FROM silver_transactions t JOIN silver_products p ON t.product_id = p.product_id
GROUP BY ALL"""

CHAIN_DAILY_KPIS_SQL = """
SELECT summary_date, count(*) AS stores_reporting,
       CAST(sum(transaction_count) AS BIGINT) AS transactions,
       CAST(sum(total_units_sold) AS BIGINT) AS units,
       CAST(sum(total_revenue) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(total_stock_qty) AS BIGINT) AS stock,
       CAST(sum(low_stock_product_count) AS BIGINT) AS low_stock_rows,
       CAST(sum(backorder_anomaly_count) AS BIGINT) AS anomaly_rows,
       CAST(count(*) FILTER (WHERE low_stock_product_count > 0) AS BIGINT) AS stores_needing_restock
FROM store_daily_summary GROUP BY ALL"""


def store_opening_cohorts(sales_mart: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales per store-day by the stores' opening year and type, to compare new
    with mature stores. Unlisted stores form the cohort without year and type.
    """
    by_store = sales_mart.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("days"), F.sum("transaction_count").alias("sales"), F.sum("total_revenue").alias("paid"))
    cohort = stores.select("store_id", F.year("opened_date").alias("opening_year"), "store_type")
    totals = by_store.join(cohort, "store_id", "left").groupBy("opening_year", "store_type").agg(
        F.count("store_id").alias("stores"), F.sum("days").alias("store_days"),
        F.sum("sales").cast("bigint").alias("transactions"), F.sum("paid").cast("decimal(20,2)").alias("revenue"))
    days = F.col("store_days").cast("decimal(15,0)")
    return totals.select(
        "*", ratio_half_away(F.col("transactions").cast("decimal(18,0)"), days).alias("transactions_per_store_day"),
        ratio_half_away(F.col("revenue"), days).alias("revenue_per_store_day"))


def sales_subtotals(mart: DataFrame) -> DataFrame:
    """Sales by region, store type and week with all subtotals and the grand total.

    A row's all_regions, all_store_types and all_weeks tell which of the three it
    sums over; a NULL in a column that it doesn't sum over is a value of its own.
    Stores are counted where they sold something.
    """
    seller = F.when(F.col("transaction_count") > 0, F.col("store_id"))
    sold = mart.select("region", "store_type", week_start("summary_date").alias("week_start"), seller.alias("seller"),
                       "transaction_count", "total_units_sold", "total_revenue")
    transactions, revenue = F.sum("transaction_count"), F.sum("total_revenue")
    flags = {"all_regions": "region", "all_store_types": "store_type", "all_weeks": "week_start"}
    return sold.cube("region", "store_type", "week_start").agg(
        *[(F.grouping(column) == 1).alias(flag) for flag, column in flags.items()],
        F.count_distinct("seller").alias("selling_stores"), transactions.cast("bigint").alias("transactions"),
        F.sum("total_units_sold").cast("bigint").alias("units"), revenue.cast(WIDE_MONEY).alias("revenue"),
        ratio_half_away(revenue.cast(WIDE_MONEY), transactions.cast("decimal(18,0)")).alias("avg_revenue_per_transaction"))
