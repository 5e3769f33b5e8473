"""Stock transfers: surplus in some stores fills shortfalls in others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.dedup import keep_first_per_key

MARKET = ["region", "product_id"]


def latest_balance(inventory: DataFrame) -> DataFrame:
    """Stock less reorder point per store and product on each store's latest
    snapshot day: positive for a surplus, negative for a shortfall. Of several
    counts of a product the smallest is taken."""
    latest = inventory.groupBy("store_id").agg(F.max("snapshot_date").alias("snapshot_date"))
    counted = (inventory.join(latest, ["store_id", "snapshot_date"])
               .filter(F.col("product_id").isNotNull() & F.col("stock_qty").isNotNull() & F.col("reorder_point").isNotNull()))
    one = keep_first_per_key(counted, ["store_id", "product_id"], [F.asc("stock_qty"), F.desc("reorder_point")])
    return one.select("store_id", "product_id",
                      (F.col("stock_qty").cast("bigint") - F.col("reorder_point")).alias("balance")).filter("balance != 0")


def stock_transfer_plan(inventory: DataFrame, stores: DataFrame) -> DataFrame:
    """Who sends how many units of a product to whom within each region.

    Givers stand in order of falling surplus, takers in order of falling
    shortfall, equal ones by store_id; each taker is filled from the first giver
    that has units left. Laid end to end, the givers' surpluses and the takers'
    shortfalls each cover a stretch of units from 0 up; a transfer is a stretch
    that lies within one giver and one taker. So it is enough to sort all
    beginnings once, and no giver is compared with every taker. Stores that are
    not listed or have no region take no part.
    """
    places = stores.filter(F.col("region").isNotNull()).select("store_id", "region")
    gives, units = F.col("balance") > 0, F.abs("balance")
    given, taken = F.when(gives, units).otherwise(0), F.when(gives, 0).otherwise(units)
    before = (Window.partitionBy(*MARKET).orderBy(gives, F.desc(units), "store_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    market = Window.partitionBy(*MARKET)
    begins = latest_balance(inventory).join(places, "store_id").select(
        *MARKET, F.when(gives, F.col("store_id")).alias("giver"), F.when(~gives, F.col("store_id")).alias("taker"),
        F.coalesce(F.when(gives, F.sum(given).over(before)).otherwise(F.sum(taken).over(before)), F.lit(0)).alias("begin"),
        F.least(F.sum(given).over(market), F.sum(taken).over(market)).alias("moved"))
    along = Window.partitionBy(*MARKET).orderBy("begin", "giver", "taker")
    upto = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = begins.select(
        *MARKET, F.last("giver", ignorenulls=True).over(upto).alias("from_store_id"),
        F.last("taker", ignorenulls=True).over(upto).alias("to_store_id"),
        (F.least(F.coalesce(F.lead("begin").over(along), "moved"), "moved") - F.col("begin")).alias("units"))
    return stretches.filter("units > 0").select("product_id", "from_store_id", "to_store_id", "region", "units")
