"""Gold jobs: the store-day summary, both marts, their checks and the full
refresh from raw feeds to published marts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfwise.jobs import layers
from shelfwise.jobs.clean import refresh_silver, stored_silver
from shelfwise.jobs.ingest import refresh_bronze
from shelfwise.plans import marts as M
from shelfwise.plans import pricing as P
from shelfwise.plans import quality as Q
from shelfwise.plans import silver as S
from shelfwise.plans import summary as G
from shelfwise.sources.tables import publish_view, replace_table

log = logging.getLogger(__name__)

SUMMARY_VIEW = "store_daily_summary"


class RefreshStopped(RuntimeError):
    """A refresh stopped before publishing; the stored marts are unchanged."""


def store_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The store-day summary, published as the session view ``store_daily_summary``."""
    return publish_view(layers.summary(spark, folder), SUMMARY_VIEW)


def sales_performance_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales mart and store it as ``sales.mart_sales_performance``."""
    replace_table(layers.sales_mart(spark, folder), M.SALES_MART, keep_schema=False)
    return spark.table(M.SALES_MART)


def inventory_status_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build the inventory mart and store it as ``inventory.mart_inventory_status``."""
    replace_table(layers.inventory_mart(spark, folder), M.INVENTORY_MART, keep_schema=False)
    return spark.table(M.INVENTORY_MART)


def mart_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first twenty sales-mart rows in key order."""
    return M.first_rows(layers.sales_mart(spark, folder))


def store_daily_summary_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The summary whose stock side reads strictly cleaned inventory."""
    b = layers.bronze(spark, folder)
    silver = layers.clean(b)
    strict = S.SilverTables(silver.stores, silver.products, silver.transactions,
                            S.inventory_strict(b.inventory))
    return G.store_daily_summary(strict)


def store_daily_summary_repaired(spark: SparkSession, folder: str) -> DataFrame:
    """The summary with currency-text prices repaired, so those products count."""
    b = layers.bronze(spark, folder)
    return P.store_daily_summary_repaired(layers.clean(b), b.products)


def store_daily_summary_unflagged(spark: SparkSession, folder: str) -> DataFrame:
    """The summary without suspect-price products or backorder anomalies."""
    return G.store_daily_summary_unflagged(layers.silver(spark, folder))


def assertions_for(summary: DataFrame, stores: DataFrame) -> DataFrame:
    return Q.gold_assertions(summary, M.sales_performance(summary), M.inventory_status(summary), stores)


def gold_assertions(spark: SparkSession, folder: str) -> DataFrame:
    """The ten published assertions on the summary and both marts."""
    silver = layers.silver(spark, folder)
    return assertions_for(G.store_daily_summary(silver), silver.stores)


def publish_checked_marts(spark: SparkSession, silver: S.SilverTables) -> DataFrame:
    """Build the summary once, check it, and only then replace both marts.

    The summary is checkpointed to the shared checkpoint folder, so both
    marts and all assertions read one materialized copy and a lost executor
    cannot force the joins to rerun. Raises ``RefreshStopped`` naming the
    failed checks, leaving the stored marts as they were.
    """
    summary = G.store_daily_summary(silver).checkpoint(eager=True)
    results = assertions_for(summary, silver.stores).checkpoint(eager=True)
    failed = [f"{r.model}.{r.check_name} ({r.failures})"
              for r in results.filter("NOT passed").collect()]
    if failed:
        raise RefreshStopped("assertions failed, marts not replaced: " + ", ".join(failed))
    replace_table(M.sales_performance(summary), M.SALES_MART, keep_schema=False)
    replace_table(M.inventory_status(summary), M.INVENTORY_MART, keep_schema=False)
    return results


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Raw feeds to checked, published marts.

    Loads bronze (stopping on any reconciliation mismatch), rebuilds silver,
    builds the summary once, checks the ten assertions and only then
    replaces the stored marts. Every step overwrites, so a rerun after a stop
    at any step gives the same tables. Returns this run's assertion rows.
    """
    reports = refresh_bronze(spark, folder)
    bad = [f"{r.table_name} ({r.source_rows} source, {r.stored_rows} stored)"
           for r in reports if r.status != "OK"]
    if bad:
        raise RefreshStopped("bronze reconciliation failed, marts not replaced: " + ", ".join(bad))
    refresh_silver(spark)
    return publish_checked_marts(spark, stored_silver(spark))
