"""Silver jobs: clean each feed and store it, reporting the row delta.

Silver writes may replace the stored schema. Each job reports the bronze row
count, the stored silver row count and their difference.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfwise.jobs import layers
from shelfwise.jobs.ingest import BRONZE_TABLES, refresh_bronze
from shelfwise.plans import silver as S
from shelfwise.sources.tables import replace_table, stored_rows

log = logging.getLogger(__name__)

SILVER = "silver"
SILVER_TABLES = {
    "stores": f"{SILVER}.stg_stores",
    "products": f"{SILVER}.stg_products",
    "transactions": f"{SILVER}.stg_transactions",
    "inventory": f"{SILVER}.stg_inventory",
}
STRICT_INVENTORY_TABLE = f"{SILVER}.stg_inventory_strict"
DELTA_SCHEMA = "table_name string, bronze_rows bigint, silver_rows bigint, removed_rows bigint"


@dataclass(frozen=True)
class RowDelta:
    table_name: str
    bronze_rows: int
    silver_rows: int

    def as_row(self) -> tuple:
        return (self.table_name, self.bronze_rows, self.silver_rows, self.bronze_rows - self.silver_rows)


def write_silver(cleaned: DataFrame, bronze: DataFrame, table: str) -> RowDelta:
    """Store ``cleaned`` as ``table`` (schema may change) and report the delta."""
    replace_table(cleaned, table, keep_schema=False)
    delta = RowDelta(table.rsplit(".", 1)[-1], bronze.count(), stored_rows(cleaned.sparkSession, table))
    log.info("silver %s: bronze %d rows, silver %d rows, removed %d", table, delta.bronze_rows,
             delta.silver_rows, delta.bronze_rows - delta.silver_rows)
    return delta


CLEANERS = {
    "stores": S.silver_stores,
    "products": S.silver_products,
    "transactions": S.silver_transactions,
    "inventory": S.silver_inventory,
}


def _clean_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    bronze = getattr(layers.bronze(spark, folder), feed)
    write_silver(CLEANERS[feed](bronze), bronze, SILVER_TABLES[feed])
    return spark.table(SILVER_TABLES[feed])


def silver_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the store list into ``silver.stg_stores``."""
    return _clean_feed(spark, folder, "stores")


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the product catalog into ``silver.stg_products``."""
    return _clean_feed(spark, folder, "products")


def silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sale lines into ``silver.stg_transactions``."""
    return _clean_feed(spark, folder, "transactions")


def silver_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Flag stock snapshots into ``silver.stg_inventory``."""
    return _clean_feed(spark, folder, "inventory")


def inventory_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly clean stock snapshots into ``silver.stg_inventory_strict``."""
    bronze = layers.bronze(spark, folder).inventory
    write_silver(S.inventory_strict(bronze), bronze, STRICT_INVENTORY_TABLE)
    return spark.table(STRICT_INVENTORY_TABLE)


def refresh_silver(spark: SparkSession) -> list[RowDelta]:
    """Rebuild the four silver tables from the stored bronze tables."""
    deltas = []
    for feed, table in SILVER_TABLES.items():
        bronze = spark.table(BRONZE_TABLES[feed])
        deltas.append(write_silver(CLEANERS[feed](bronze), bronze, table))
    return deltas


def stored_silver(spark: SparkSession) -> S.SilverTables:
    """The stored silver tables."""
    return S.SilverTables(*(spark.table(SILVER_TABLES[f])
                            for f in ("stores", "products", "transactions", "inventory")))


def silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Entry job of the silver layer: load bronze, rebuild silver from it and
    return the row counts before and after cleaning."""
    refresh_bronze(spark, folder)
    deltas = refresh_silver(spark)
    return spark.createDataFrame([d.as_row() for d in deltas], DELTA_SCHEMA)
