"""Plans for refreshing stored results from what is new.

Cleaned sale lines: the kept copy of a transaction is the minimum of a total
order over its copies, so the kept copy of stored and new copies together is
the minimum of the stored kept copy and the new copies. The stored table
keeps the copy's quantity as landed (before filling) to rank it again.

Store-day totals: every measure is a sum over the lines or snapshots of known
products. Rows that come, go or change therefore only add a difference to the
totals of their own days. The number of rows behind each total is kept with it:
a store-day ends when its last row goes, not when its sums reach 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.money import MONEY
from shelfwise.operators.cleaning import impute_ratio
from shelfwise.plans import silver as S
from shelfwise.plans.bronze import LINEAGE_COLUMNS, TRANSACTION_COLUMNS
from shelfwise.plans.summary import SALES_MEASURES, STOCK_MEASURES
from shelfwise.sources.blocks import BLOCK

KEY = ["store_id", "summary_date"]
RAW_QUANTITY = "_landed_quantity"
BEHIND = "_rows"
SALES, STOCK = [*SALES_MEASURES, BEHIND], [*STOCK_MEASURES, BEHIND]


def id_block(block_size: int) -> Column:
    """Range block of a transaction id; ids grow with the business date, so a
    day's new lines touch few blocks and a late copy touches one old block."""
    number = F.floor(F.col("transaction_id") / F.lit(block_size)).cast("string")
    return F.concat(F.lit("id"), F.coalesce(number, F.lit("none")))


def month_block(day: str = "summary_date") -> Column:
    return F.concat(F.lit("m"), F.coalesce(F.date_format(day, "yyyyMM"), F.lit("none")))


def as_landed(stored: DataFrame) -> DataFrame:
    """Stored cleaned lines turned back into bronze copies (quantity as landed)."""
    return stored.withColumn("quantity", F.col(RAW_QUANTITY)).select(*TRANSACTION_COLUMNS, *LINEAGE_COLUMNS)


def merge_transactions(stored: DataFrame | None, new_bronze: DataFrame, block_size: int) -> DataFrame:
    """The stored lines of some id blocks together with new copies: one cleaned
    line per transaction, with its block. Lines are dealt by block once, to choose
    among copies and to be written."""
    copies = new_bronze.select(*TRANSACTION_COLUMNS, *LINEAGE_COLUMNS)
    if stored is not None:
        copies = as_landed(stored).unionByName(copies)
    dealt = copies.withColumn(BLOCK, id_block(block_size)).repartition(BLOCK)
    kept = S.dedup_transactions(dealt, within=(BLOCK,)).withColumn(RAW_QUANTITY, F.col("quantity"))
    return kept.transform(impute_ratio, "quantity", "total_amount", "unit_price")


def signed_sales(lines: DataFrame, sign: int | Column = 1) -> DataFrame:
    """What each cleaned line adds to its store-day, or takes away with ``sign`` -1."""
    sign = F.lit(sign) if isinstance(sign, int) else sign
    return lines.select(
        "store_id", F.col("transaction_date").alias("summary_date"),
        (sign * F.col("transaction_id").isNotNull().cast("int")).cast("bigint").alias("transaction_count"),
        (sign * F.coalesce("quantity", F.lit(0))).cast("bigint").alias("total_units_sold"),
        (sign * F.coalesce("total_amount", F.lit(0).cast(MONEY))).cast(MONEY).alias("total_revenue"), sign.cast("bigint").alias(BEHIND))


def signed_stock(snapshots: DataFrame, sign: int | Column = 1) -> DataFrame:
    """What each cleaned snapshot row adds to its store-day."""
    sign = F.lit(sign) if isinstance(sign, int) else sign

    def one(condition: Column) -> Column:
        return (sign * F.coalesce(condition, F.lit(False)).cast("int")).cast("bigint")
    return snapshots.select(
        "store_id", F.col("snapshot_date").alias("summary_date"),
        (sign * F.coalesce("stock_qty", F.lit(0))).cast("bigint").alias("total_stock_qty"),
        one(F.col("stock_qty") <= F.col("reorder_point")).alias("low_stock_product_count"),
        one(F.col("is_backorder_anomaly")).alias("backorder_anomaly_count"), sign.cast("bigint").alias(BEHIND))


def total(parts: DataFrame, measures: list[str]) -> DataFrame:
    """Sums per store and day, each in its own type."""
    return parts.groupBy(*KEY).agg(*[F.sum(m).cast(parts.schema[m].dataType).alias(m) for m in measures])


def differences(parts: DataFrame, measures: list[str]) -> DataFrame:
    """The store-days whose totals change, with by how much."""
    changed = F.lit(False)
    for measure in measures:
        changed = changed | (F.col(measure) != 0)
    return total(parts, measures).filter(changed)


def of_changed_products(facts: DataFrame, changed: DataFrame) -> DataFrame:
    """The facts of products that became known (``sign`` 1) or unknown (-1)."""
    return facts.join(changed, "product_id")


def changed_products(before: DataFrame, after: DataFrame) -> DataFrame:
    """Products (product_id) that are in one of two catalogs only, with ``sign`` 1
    if it is the later one."""
    both = before.select("product_id", F.lit(-1).alias("sign")).union(after.select("product_id", F.lit(1)))
    return both.distinct().groupBy("product_id").agg(F.sum("sign").cast("int").alias("sign")).filter("sign != 0 and product_id is not null")
