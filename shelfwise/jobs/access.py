"""Access-controlled views: a region-restricted sales view and a masked
store directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.jobs.clean import SILVER_TABLES, silver_stores
from shelfwise.jobs.gold import sales_performance_mart
from shelfwise.plans.governance import publish_masked_directory, publish_region_view
from shelfwise.plans.marts import SALES_MART

REGION_VIEW = "sales.mart_sales_performance_by_region"
DIRECTORY_VIEW = "silver.store_directory_masked"


def region_restricted_sales(spark: SparkSession, folder: str, region_name: str = "Eastvale") -> DataFrame:
    """Publish the sales mart, then a view that shows only ``region_name``'s
    stores; each read of the view reflects the current mart."""
    sales_performance_mart(spark, folder)
    return publish_region_view(spark, SALES_MART, REGION_VIEW, region_name)


def masked_store_directory(spark: SparkSession, folder: str,
                           privileged_users: tuple[str, ...] = ()) -> DataFrame:
    """Publish the cleaned store list, then a directory view that masks store
    names, cities and opening dates for readers without the privilege."""
    silver_stores(spark, folder)
    return publish_masked_directory(spark, SILVER_TABLES["stores"], DIRECTORY_VIEW,
                                    list(privileged_users))
