"""Readers of the four raw landing feeds.

The feeds arrive as one Parquet table each under a data folder:
``stores``, ``products``, ``pos_transactions`` and ``inventory_snapshots``. Beside them lie ``product_resends``, catalog rows sent
again later, and ``csv_landing_records``, the lines of CSV landing files.
Reading is lazy; Catalyst prunes columns and pushes filters into the scan of
whatever each downstream plan uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

STORES = "stores"
PRODUCTS = "products"
TRANSACTIONS = "pos_transactions"
INVENTORY = "inventory_snapshots"
RESENDS = "product_resends"
CSV_RECORDS = "csv_landing_records"

FEED_TABLES = (STORES, PRODUCTS, TRANSACTIONS, INVENTORY)


def feed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw feed as landed, with its original column names and types."""
    return spark.read.parquet(feed_path(folder, name))


@dataclass(frozen=True)
class RawFeeds:
    """The four raw feeds of one data folder."""

    stores: DataFrame
    products: DataFrame
    transactions: DataFrame
    inventory: DataFrame


def read_feeds(spark: SparkSession, folder: str) -> RawFeeds:
    return RawFeeds(
        stores=read_feed(spark, folder, STORES),
        products=read_feed(spark, folder, PRODUCTS),
        transactions=read_feed(spark, folder, TRANSACTIONS),
        inventory=read_feed(spark, folder, INVENTORY),
    )
