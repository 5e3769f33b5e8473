"""Audit jobs: data-quality reports over a folder's feeds and layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.jobs import layers
from shelfwise.plans import pricing as P
from shelfwise.plans import quality as Q
from shelfwise.plans.marts import sales_performance
from shelfwise.plans.silver import silver_products
from shelfwise.plans.summary import store_daily_summary
from shelfwise.sources.csv import rejected_values
from shelfwise.sources.feeds import CSV_RECORDS, PRODUCTS, TRANSACTIONS, read_feed


def referential_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Orphans on the four fact-to-dimension links after cleaning."""
    return Q.referential_integrity_check(layers.silver(spark, folder))


def orphan_product_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids used by the facts that the cleaned catalog lacks."""
    return Q.orphan_product_keys(layers.silver(spark, folder))


def orphan_root_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each orphaned product was removed by cleaning or never listed."""
    b = layers.bronze(spark, folder)
    return Q.orphan_root_cause(Q.orphan_product_keys(layers.clean(b)), b.products)


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sale lines whose product the cleaned catalog lacks."""
    silver = layers.silver(spark, folder)
    return Q.orphan_transactions(silver.transactions, silver.products)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Mart totals against kept and orphaned sale lines, in one row."""
    silver = layers.silver(spark, folder)
    mart = sales_performance(store_daily_summary(silver))
    return Q.revenue_reconciliation(silver.transactions, silver.products, mart)


def imputation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether quantities filled from amount over price are whole numbers."""
    return Q.imputation_audit(layers.bronze(spark, folder).transactions)


def null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sale lines whose quantity is missing or unreadable."""
    return Q.quantity_null_violations(read_feed(spark, folder, TRANSACTIONS))


def defect_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Defect counts of each typed raw feed."""
    b = layers.bronze(spark, folder)
    return Q.defect_profile(b.stores, b.products, b.transactions, b.inventory)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids on more than one raw line."""
    return Q.duplicate_keys(layers.bronze(spark, folder).transactions)


def catalog_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Products sent more than once with disagreeing values."""
    b = layers.bronze(spark, folder)
    return Q.catalog_conflicts(b.products, silver_products(b.products))


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file of sale lines: rows, re-deliveries, late lines."""
    return Q.landing_file_audit(layers.bronze(spark, folder).transactions)


def inventory_landing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed snapshot file: rows, stores, repeats, late rows."""
    return Q.inventory_landing_audit(layers.bronze(spark, folder).inventory)


def late_restatement_report(spark: SparkSession, folder: str) -> DataFrame:
    """How late-landing lines changed each store-day after its first load."""
    silver = layers.silver(spark, folder)
    return Q.late_restatement_report(silver.transactions, silver.products)


def priced_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sale lines repriced from the cleaned catalog, with gaps."""
    silver = layers.silver(spark, folder)
    return Q.priced_sales_lines(silver.transactions, silver.products)


def repair_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog prices recovered from currency text or flipped signs."""
    return P.repair_prices(read_feed(spark, folder, PRODUCTS))


def csv_rejected_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values in the CSV landing files that the typed load loses."""
    return rejected_values(read_feed(spark, folder, CSV_RECORDS))
