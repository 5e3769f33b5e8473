"""Stock reports over the daily snapshots.

The snapshot table is the largest after sale lines (stores x products x
days). Everything here aggregates to (store, product, day) or coarser with
map-side partial aggregation, and per-pair windows are partitioned by
(store, product), so even the largest store spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.money import MONEY, WIDE_MONEY, ratio_half_away
from shelfwise.operators.dedup import keep_first_per_key
from shelfwise.operators.runs import consecutive_day_runs, missing_days

PAIR = ["store_id", "product_id"]


def low_stock_items_latest(inventory: DataFrame) -> DataFrame:
    """Products at or below their reorder point on each store's latest day.

    The latest day per store is a small aggregate joined back to the
    snapshots (broadcast when small), so the snapshots are never shuffled by
    store, where the largest store would form one hot task.
    """
    latest = inventory.groupBy("store_id").agg(F.max("snapshot_date").alias("snapshot_date"))
    low = inventory.join(latest, ["store_id", "snapshot_date"], "inner").filter(
        F.col("stock_qty") <= F.col("reorder_point")
    )
    one = keep_first_per_key(low, PAIR, [F.col("stock_qty").asc(), F.col("reorder_point").desc()])
    return one.select(
        "store_id", "product_id", "snapshot_date", "stock_qty", "reorder_point",
        (F.col("reorder_point") - F.col("stock_qty")).alias("shortfall"),
    )


def low_stock_streaks(inventory: DataFrame) -> DataFrame:
    """Maximal runs of consecutive low-stock days per store and product.

    A day is low when any of its rows has ``stock_qty <= reorder_point``; a
    day without rows or not low ends the run.
    """
    is_low = F.col("stock_qty") <= F.col("reorder_point")
    low_days = (
        inventory.filter(F.col("snapshot_date").isNotNull() & is_low)
        .groupBy(*PAIR, "snapshot_date")
        .agg(F.min("stock_qty").alias("min_stock"))
    )
    runs = consecutive_day_runs(low_days, PAIR, "snapshot_date", {"min_stock": F.min})
    return runs.select(
        *PAIR, "start_date", "end_date", F.col("days").cast("int").alias("days"),
        F.col("min_stock").cast("int").alias("min_stock"),
    )


def inventory_snapshot_gaps(inventory: DataFrame) -> DataFrame:
    """Days of the period on which a carried store-product pair has no row.

    The period runs from the table's first to its last snapshot day. A pair
    is carried once it has any row. ``store_day_missing`` tells whether the
    store's whole count is missing that day rather than a single row.
    """
    present = inventory.filter(
        F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
        & F.col("snapshot_date").isNotNull()
    ).select(*PAIR, "snapshot_date")
    gaps = missing_days(present, PAIR, "snapshot_date").withColumnRenamed("missing_date", "day")
    store_days = inventory.filter(F.col("snapshot_date").isNotNull()).groupBy(
        "store_id", F.col("snapshot_date").alias("day")
    ).agg(F.lit(True).alias("__seen"))
    return gaps.join(store_days, ["store_id", "day"], "left").select(
        *PAIR, F.col("day").alias("missing_date"),
        F.col("__seen").isNull().alias("store_day_missing"),
    )


def sales_vs_stock_daily(transactions: DataFrame, inventory: DataFrame) -> DataFrame:
    """Units sold next to end-of-day stock per store, product and day.

    Both sides aggregate to the same grain first; the full outer join then
    matches one row per key from each side. Days merge NULL-safe so a key is
    never repeated.
    """
    ids = F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
    sales = transactions.filter(ids).groupBy(
        *PAIR, F.col("transaction_date").alias("business_date")
    ).agg(
        F.sum("quantity").alias("units_sold"),
        F.sum("total_amount").alias("revenue"),
    )
    stock = inventory.filter(ids).groupBy(*PAIR, F.col("snapshot_date").alias("sdate")).agg(
        F.sum("stock_qty").cast("bigint").alias("stock_qty")
    )
    cond = [
        sales.store_id == stock.store_id,
        sales.product_id == stock.product_id,
        sales.business_date.eqNullSafe(stock.sdate),
    ]
    joined = sales.join(stock, cond, "full")
    has_sales = sales.store_id.isNotNull()
    return joined.select(
        F.when(has_sales, sales.store_id).otherwise(stock.store_id).alias("store_id"),
        F.when(has_sales, sales.product_id).otherwise(stock.product_id).alias("product_id"),
        F.when(has_sales, sales.business_date).otherwise(stock.sdate).alias("business_date"),
        F.coalesce(sales.units_sold, F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(sales.revenue, F.lit(0)).cast(WIDE_MONEY).alias("revenue"),
        stock.stock_qty.alias("stock_qty"),
        stock.store_id.isNotNull().alias("has_snapshot"),
    )


def sales_of_uncarried_products(transactions: DataFrame, inventory: DataFrame) -> DataFrame:
    """Store-product pairs sold but never present in the store's snapshots."""
    sold = transactions.filter(
        F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
    ).groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total_amount").cast(MONEY).alias("revenue"),
        F.min("transaction_date").alias("first_sale_date"),
        F.max("transaction_date").alias("last_sale_date"),
    )
    carried = inventory.select(*PAIR).distinct()
    return sold.join(carried, PAIR, "left_anti")


# DuckDB statements over the typed and silver CTEs, for tests.
LOW_STOCK_ITEMS_LATEST_SQL = """
SELECT store_id, product_id, snapshot_date, stock_qty, reorder_point,
       reorder_point - stock_qty AS shortfall
FROM (SELECT i.*, row_number() OVER (PARTITION BY i.store_id, i.product_id
                                     ORDER BY i.stock_qty ASC, i.reorder_point DESC) AS rn
      FROM typed_inventory i
      JOIN (SELECT store_id, max(snapshot_date) AS d FROM typed_inventory GROUP BY ALL) l
        ON i.store_id = l.store_id AND i.snapshot_date = l.d
      WHERE i.stock_qty <= i.reorder_point)
WHERE rn = 1"""

LOW_STOCK_STREAKS_SQL = """
SELECT store_id, product_id, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
       CAST(max(snapshot_date) - min(snapshot_date) + 1 AS INTEGER) AS days,
       CAST(min(min_stock) AS INTEGER) AS min_stock
FROM (SELECT *, snapshot_date - CAST(row_number() OVER (PARTITION BY store_id, product_id
                                       ORDER BY snapshot_date) AS INTEGER) AS grp
      FROM (SELECT store_id, product_id, snapshot_date, min(stock_qty) AS min_stock
            FROM typed_inventory
            WHERE snapshot_date IS NOT NULL AND stock_qty <= reorder_point GROUP BY ALL))
GROUP BY store_id, product_id, grp"""

INVENTORY_SNAPSHOT_GAPS_SQL = """
SELECT p.store_id, p.product_id, CAST(g.d AS DATE) AS missing_date,
       NOT EXISTS (SELECT 1 FROM typed_inventory s
                   WHERE s.store_id = p.store_id AND s.snapshot_date = CAST(g.d AS DATE))
         AS store_day_missing
FROM (SELECT DISTINCT store_id, product_id FROM typed_inventory
      WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND snapshot_date IS NOT NULL) p,
     (SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY)) AS d
      FROM typed_inventory) g
WHERE NOT EXISTS (SELECT 1 FROM typed_inventory x WHERE x.store_id = p.store_id
                  AND x.product_id = p.product_id AND x.snapshot_date = CAST(g.d AS DATE))"""

SALES_VS_STOCK_DAILY_SQL = """
SELECT coalesce(s.store_id, k.store_id) AS store_id, coalesce(s.product_id, k.product_id) AS product_id,
       CASE WHEN s.store_id IS NOT NULL THEN s.d ELSE k.d END AS business_date,
       CAST(coalesce(s.units_sold, 0) AS BIGINT) AS units_sold,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(20,2)) AS revenue,
       k.stock_qty, k.store_id IS NOT NULL AS has_snapshot
FROM (SELECT store_id, product_id, transaction_date AS d, sum(quantity) AS units_sold,
             sum(total_amount) AS revenue
      FROM silver_transactions WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL) s
FULL OUTER JOIN
     (SELECT store_id, product_id, snapshot_date AS d, CAST(sum(stock_qty) AS BIGINT) AS stock_qty
      FROM typed_inventory WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL) k
  ON s.store_id = k.store_id AND s.product_id = k.product_id AND s.d IS NOT DISTINCT FROM k.d"""

SALES_OF_UNCARRIED_PRODUCTS_SQL = """
SELECT store_id, product_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue,
       min(transaction_date) AS first_sale_date, max(transaction_date) AS last_sale_date
FROM silver_transactions t
WHERE store_id IS NOT NULL AND product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM typed_inventory i
                  WHERE i.store_id = t.store_id AND i.product_id = t.product_id)
GROUP BY ALL"""


def units_per_day(transactions: DataFrame) -> DataFrame:
    """Units sold per store, product and day; NULL quantities are skipped."""
    return transactions.groupBy(*PAIR, F.col("transaction_date").alias("day")).agg(F.sum("quantity").alias("units"))


def stock_cover_days(transactions: DataFrame, inventory: DataFrame, days: int = 28, low: int = 7) -> DataFrame:
    """How long each store's latest stock of a product lasts at the rate of
    sale of the ``days`` days up to that count; low below ``low`` days.

    Of several counts on the latest day the smallest is taken; negative ones are
    errors and ignored. Without sales the cover is unknown and not low.
    """
    latest = (inventory.filter(F.col("snapshot_date").isNotNull() & (F.col("stock_qty") >= 0))
              .groupBy(*PAIR).agg(F.max(F.struct("snapshot_date", (-F.col("stock_qty")).alias("less"))).alias("last"))
              .select(*PAIR, F.col("last.snapshot_date").alias("stock_date"), (-F.col("last.less")).alias("stock_qty")))
    recent = (units_per_day(transactions).join(latest.select(*PAIR, "stock_date"), PAIR)
              .filter(F.col("day").between(F.date_sub("stock_date", days - 1), F.col("stock_date")))
              .groupBy(*PAIR).agg(F.sum("units").alias("sold")))
    sold, stock = F.coalesce("sold", F.lit(0)), F.col("stock_qty").cast("bigint")
    return latest.join(recent, PAIR, "left").select(
        *PAIR, "stock_date", "stock_qty", sold.cast("bigint").alias(f"units_{days}d"),
        F.when(sold > 0, ratio_half_away((stock * days).cast("decimal(20,0)"), sold.cast("decimal(18,0)")))
        .alias("cover_days"),
        ((sold > 0) & (stock * days < sold * low)).alias("is_low_cover"))


def stockout_lost_sales(transactions: DataFrame, inventory: DataFrame) -> DataFrame:
    """Units each store failed to sell of a product while it was out of stock:
    what its in-stock rate of sale would have given on those days, less what was
    sold on them all the same. NULL for a product never seen in stock.
    """
    counted = (inventory.filter(F.col("snapshot_date").isNotNull() & F.col("stock_qty").isNotNull())
               .groupBy(*PAIR, F.col("snapshot_date").alias("day")).agg((F.max("stock_qty") > 0).alias("in_stock")))
    units = F.coalesce("units", F.lit(0))
    pairs = (counted.join(units_per_day(transactions), [*PAIR, "day"], "left").groupBy(*PAIR).agg(
        F.count_if(~F.col("in_stock")).alias("out_days"), F.count_if("in_stock").alias("in_days"),
        F.sum(F.when(F.col("in_stock"), units).otherwise(0)).alias("units_in"),
        F.sum(F.when(F.col("in_stock"), 0).otherwise(units)).alias("units_out")).filter("out_days > 0"))
    missed = F.greatest(F.col("out_days") * F.col("units_in") - F.col("units_out") * F.col("in_days"), F.lit(0))
    return pairs.withColumn("lost_units", ratio_half_away(
        missed.cast("decimal(20,0)"), F.col("in_days").cast("decimal(18,0)")))


def stock_shrinkage(transactions: DataFrame, inventory: DataFrame) -> DataFrame:
    """Stock that vanished or appeared without explanation, per store and product.

    Each count is held against the one before it less the units sold since, unless
    goods may have arrived in between. Counts with a negative or missing quantity, no
    date or an impossible restock date are left out; of several on a day the smallest
    quantity and the latest restock date hold. Sales and counts are stacked by day,
    so running sums give the units sold between two counts without a range join.
    """
    usable = (~F.coalesce("is_backorder_anomaly", F.lit(False)) & F.col("snapshot_date").isNotNull()
              & (F.col("stock_qty") >= 0))
    counts = inventory.filter(usable).select(*PAIR, F.col("snapshot_date").alias("day"), "stock_qty", "last_restock_date")
    sales = (transactions.filter(F.col("transaction_date").isNotNull())
             .select(*PAIR, F.col("transaction_date").alias("day"), F.col("quantity").alias("units")))
    by_day = Window.partitionBy(*PAIR).orderBy("day")
    days = (counts.unionByName(sales, allowMissingColumns=True).groupBy(*PAIR, "day")
            .agg(F.min("stock_qty").alias("counted"), F.max("last_restock_date").alias("restocked"),
                 F.coalesce(F.sum("units"), F.lit(0)).alias("units"))
            .withColumn("sold_so_far", F.sum("units").over(by_day)).filter(F.col("counted").isNotNull()))
    compared = (days.withColumns({
        "day_before": F.lag("day").over(by_day), "sold": F.col("sold_so_far") - F.lag("sold_so_far").over(by_day),
        "counted_before": F.lag("counted").over(by_day)}).filter(F.col("restocked") <= F.col("day_before")))
    missing = F.col("counted_before") - F.col("sold") - F.col("counted")
    return compared.groupBy(*PAIR).agg(
        F.count("*").alias("comparisons"), F.sum("sold").alias("units_sold"),
        F.sum(F.greatest(missing, F.lit(0))).alias("missing_units"),
        F.sum(F.greatest(-missing, F.lit(0))).alias("surplus_units"))
