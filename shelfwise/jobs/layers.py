"""Assemble the layers from a data folder without storing anything.

Reading is lazy: each job below builds one Catalyst plan from the raw feeds to
its result, so only the columns and rows it needs are scanned.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans import bronze as B
from shelfwise.plans import silver as S
from shelfwise.plans.summary import store_daily_summary
from shelfwise.plans.marts import inventory_status, sales_performance
from shelfwise.sources.feeds import RawFeeds, read_feeds


@dataclass(frozen=True)
class BronzeTables:
    """The four raw feeds typed, with lineage."""

    stores: DataFrame
    products: DataFrame
    transactions: DataFrame
    inventory: DataFrame


def type_feeds(raw: RawFeeds, ingested_at: datetime | None = None) -> BronzeTables:
    return BronzeTables(
        stores=B.type_stores(raw.stores, ingested_at),
        products=B.type_products(raw.products, ingested_at),
        transactions=B.type_transactions(raw.transactions, ingested_at),
        inventory=B.type_inventory(raw.inventory, ingested_at),
    )


def bronze(spark: SparkSession, folder: str, ingested_at: datetime | None = None) -> BronzeTables:
    return type_feeds(read_feeds(spark, folder), ingested_at)


def clean(b: BronzeTables) -> S.SilverTables:
    return S.SilverTables(
        stores=S.silver_stores(b.stores),
        products=S.silver_products(b.products),
        transactions=S.silver_transactions(b.transactions),
        inventory=S.silver_inventory(b.inventory),
    )


def silver(spark: SparkSession, folder: str) -> S.SilverTables:
    return clean(bronze(spark, folder))


def summary(spark: SparkSession, folder: str) -> DataFrame:
    return store_daily_summary(silver(spark, folder))


def sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    return sales_performance(summary(spark, folder))


def inventory_mart(spark: SparkSession, folder: str) -> DataFrame:
    return inventory_status(summary(spark, folder))
