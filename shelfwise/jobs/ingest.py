"""Bronze loads: each raw feed typed, stamped with lineage and stored.

A load replaces its table's rows, refuses a schema that differs from the
stored table's (leaving it unchanged), then reconciles the input row count
with the count read back from the stored table. A mismatch is reported in
the result, not raised, so the refresh job can decide what to do.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.jobs.layers import type_feeds
from shelfwise.sources.csv import FEEDS, csv_columns, split_records, type_csv
from shelfwise.sources.feeds import read_feeds
from shelfwise.sources.tables import ensure_namespace, replace_table, stored_rows

log = logging.getLogger(__name__)

BRONZE = "bronze"
BRONZE_TABLES = {
    "stores": f"{BRONZE}.stores",
    "products": f"{BRONZE}.products",
    "transactions": f"{BRONZE}.transactions",
    "inventory": f"{BRONZE}.inventory",
}
RECONCILIATION_SCHEMA = "table_name string, source_rows bigint, stored_rows bigint, status string"


@dataclass(frozen=True)
class Reconciliation:
    table_name: str
    source_rows: int
    stored_rows: int

    @property
    def status(self) -> str:
        return "OK" if self.source_rows == self.stored_rows else "MISMATCH"

    def as_row(self) -> tuple:
        return (self.table_name, self.source_rows, self.stored_rows, self.status)


def load_bronze(raw: DataFrame, typed: DataFrame, table: str, label: str) -> Reconciliation:
    """Store ``typed`` as ``table`` and reconcile it with its raw input."""
    spark = typed.sparkSession
    replace_table(typed, table, keep_schema=True)
    report = Reconciliation(label, raw.count(), stored_rows(spark, table))
    level = logging.INFO if report.status == "OK" else logging.WARNING
    log.log(level, "bronze %s: source %d rows, stored %d rows, %s", table, report.source_rows,
             report.stored_rows, report.status)
    return report


def _ingest(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    raw = read_feeds(spark, folder)
    typed = type_feeds(raw, datetime.now(timezone.utc))
    source = {"stores": raw.stores, "products": raw.products,
              "transactions": raw.transactions, "inventory": raw.inventory}[feed]
    load_bronze(source, getattr(typed, feed), BRONZE_TABLES[feed], feed)
    return spark.table(BRONZE_TABLES[feed])


def bronze_ingest_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw store list into ``bronze.stores``."""
    return _ingest(spark, folder, "stores")


def bronze_ingest_products(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw product catalog into ``bronze.products``."""
    return _ingest(spark, folder, "products")


def bronze_ingest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw sale lines into ``bronze.transactions``."""
    return _ingest(spark, folder, "transactions")


def bronze_ingest_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw stock snapshots into ``bronze.inventory``."""
    return _ingest(spark, folder, "inventory")


def refresh_bronze(spark: SparkSession, folder: str,
                   ingested_at: datetime | None = None) -> list[Reconciliation]:
    """Load all four feeds with one shared load time; one report per feed."""
    ensure_namespace(spark, BRONZE)
    raw = read_feeds(spark, folder)
    typed = type_feeds(raw, ingested_at or datetime.now(timezone.utc))
    return [
        load_bronze(raw.stores, typed.stores, BRONZE_TABLES["stores"], "stores"),
        load_bronze(raw.products, typed.products, BRONZE_TABLES["products"], "products"),
        load_bronze(raw.transactions, typed.transactions, BRONZE_TABLES["transactions"], "transactions"),
        load_bronze(raw.inventory, typed.inventory, BRONZE_TABLES["inventory"], "inventory"),
    ]


def bronze_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Entry job of the bronze layer: one reconciliation row per feed."""
    reports = refresh_bronze(spark, folder)
    return spark.createDataFrame([r.as_row() for r in reports], RECONCILIATION_SCHEMA)


def load_csv_records(records: DataFrame, ingested_at: datetime | None = None) -> list[Reconciliation]:
    """Load CSV landing lines (feed, source_file, line_no, record) into one
    bronze table per feed, ``bronze.csv_<feed>``; one report per feed."""
    at = ingested_at or datetime.now(timezone.utc)
    lines = records.filter(F.col("line_no") > 1)
    reports = []
    for feed in FEEDS:
        own = lines.filter(F.col("feed") == feed)
        reports.append(load_bronze(own, type_csv(split_records(own, feed), feed, at), f"{BRONZE}.csv_{feed}", feed))
    return reports


def csv_landing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV landing files of all feeds; returns the rows of the four
    tables below each other, with NULL in the other feeds' columns."""
    load_csv_records(spark.read.parquet(f"{folder}/csv_landing_records.parquet"))
    rows = None
    for feed in FEEDS:
        own = spark.table(f"{BRONZE}.csv_{feed}").withColumn("feed", F.lit(feed))
        rows = own if rows is None else rows.unionByName(own, allowMissingColumns=True)
    return rows.select(*csv_columns())
