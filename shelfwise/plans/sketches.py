"""Stored daily summaries of which products each store sold.

A summary is a HyperLogLog sketch of at most 16 KB. Sketches merge, so the number
of different products over any days and stores follows from the summaries
alone, with the same error of 0.8 % (one standard deviation).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_BITS = 14


def daily_product_sketches(transactions: DataFrame) -> DataFrame:
    """One sketch of the products sold per store and day; a NULL store is one of
    its own. Lines without date or product are left out."""
    sold = transactions.filter(F.col("transaction_date").isNotNull() & F.col("product_id").isNotNull())
    return sold.groupBy("store_id", "transaction_date").agg(
        F.hll_sketch_agg("product_id", SKETCH_BITS).alias("products"))


def distinct_products(sketches: Column | str = "products") -> Column:
    """How many different products a group of stored sketches covers; an
    aggregate, for any period and group of stores."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches)).cast("double")


def trailing_products(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Different products per store over the ``days`` days up to each day with sales."""
    period = (Window.partitionBy("store_id").orderBy(F.unix_date("transaction_date")).rangeBetween(1 - days, Window.currentRow))
    merged = sketches.withColumn("period", F.hll_union_agg("products").over(period))
    return merged.select("store_id", "transaction_date", F.hll_sketch_estimate("period").cast("double").alias("approx_products"))
