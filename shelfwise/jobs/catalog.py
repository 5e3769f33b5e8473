"""Jobs over the product catalog as it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.money import MONEY
from shelfwise.jobs import incremental as INC
from shelfwise.jobs import layers
from shelfwise.plans import catalog as C
from shelfwise.plans import incremental as I
from shelfwise.plans.bronze import LINEAGE_COLUMNS, type_products
from shelfwise.plans.matching import match_products
from shelfwise.plans.silver import silver_products
from shelfwise.session import state_folder
from shelfwise.sources.blocks import BLOCK, block_names, read_blocks
from shelfwise.sources.csv import split_records, type_csv
from shelfwise.sources.feeds import CSV_RECORDS, PRODUCTS, RESENDS, RawFeeds, read_feed, read_feeds
from shelfwise.sources.runlog import last_run
from shelfwise.sources.tables import attach_stored, ensure_namespace, replace_table

PRODUCT_HISTORY = "silver.product_history"
CURRENT_PRODUCTS = "silver.current_products"
TOTALS = {"transactions": "transaction_count", "revenue": "total_revenue", "stock": "total_stock_qty"}


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the catalog's history and store it as ``silver.product_history``."""
    versions = C.catalog_versions(read_feed(spark, folder, PRODUCTS), read_feed(spark, folder, RESENDS))
    replace_table(C.product_history(versions), PRODUCT_HISTORY, keep_schema=False)
    return spark.table(PRODUCT_HISTORY)


def sales_priced_as_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale line against the catalog price in force on its day."""
    versions = C.catalog_versions(read_feed(spark, folder, PRODUCTS), read_feed(spark, folder, RESENDS))
    return C.sales_priced_as_of_day(layers.silver(spark, folder).transactions, C.product_history(versions))


def sales_response_to_price(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold per day in each period of unchanged catalog price."""
    versions = C.catalog_versions(read_feed(spark, folder, PRODUCTS), read_feed(spark, folder, RESENDS))
    return C.sales_response_to_price(layers.silver(spark, folder).transactions, C.product_history(versions))


def cross_chain_product_match(spark: SparkSession, folder: str) -> DataFrame:
    """The own product most like each product of the sister chain, whose catalog
    comes as CSV landing files."""
    own = silver_products(type_products(read_feed(spark, folder, PRODUCTS)))
    lines = read_feed(spark, folder, CSV_RECORDS).filter("feed = 'products' and line_no > 1")
    return match_products(silver_products(type_csv(split_records(lines, "products"), "products")), own)


def refresh_catalog(spark: SparkSession, root: str, raw: RawFeeds, raw_resends: DataFrame) -> DataFrame:
    """Bring the stored catalog and the store-day summary kept under ``root`` up to
    date with products that were sent again; returns every store-day whose totals
    differ from those of the first catalog.

    Only products that became known or unknown matter: their facts alone are added
    to the stored totals or taken away. Applying the same resends again finds no
    such product and writes nothing.
    """
    current = C.current_catalog_rows(raw.products, raw_resends).checkpoint(eager=True)
    if last_run(spark, root) == 0:
        INC.refresh_summary(spark, root, raw.transactions, raw.inventory, raw.stores, raw.products)
    INC.refresh_summary(spark, root, raw.transactions, raw.inventory, raw.stores, current)
    first, cleaned = (silver_products(type_products(rows)).drop(*LINEAGE_COLUMNS).checkpoint(eager=True)
                      for rows in (raw.products, current))
    ensure_namespace(spark, CURRENT_PRODUCTS.split(".")[0])
    if not attach_stored(spark, CURRENT_PRODUCTS) or not INC.same_rows(spark.table(CURRENT_PRODUCTS), cleaned):
        replace_table(cleaned, CURRENT_PRODUCTS, keep_schema=False)
    return changed_store_days(spark, root, I.changed_products(first, cleaned).checkpoint(eager=True))


def changed_store_days(spark: SparkSession, root: str, changed: DataFrame) -> DataFrame:
    """The store-days that ``changed`` products (product_id, sign) alter, with their
    stored totals as after and the totals without the change as before."""
    run = last_run(spark, root)

    def totals(parts: list[DataFrame]) -> DataFrame:
        empty = spark.createDataFrame([], "store_id bigint, summary_date date, transaction_count bigint, "
                                          "total_revenue decimal(18,2), total_stock_qty bigint")
        for part in parts:
            empty = empty.unionByName(part.select([c for c in part.columns if c in empty.columns]), allowMissingColumns=True)
        return empty.groupBy(*I.KEY).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(empty.schema[c].dataType).alias(name)
                                           for name, c in TOTALS.items()])

    sales, stock = INC.catalog_differences(spark, root, run, changed)
    moved = totals(sales + stock).filter("transactions != 0 or revenue != 0 or stock != 0").checkpoint(eager=True)
    months = block_names(moved.select(I.month_block().alias(BLOCK)))
    held = [read_blocks(spark, root, run, table, months) for table in (INC.SALES_DAYS, INC.STOCK_DAYS)]
    after = totals([part for part in held if part is not None]).select(
        F.col("store_id").alias("_store"), F.col("summary_date").alias("_day"), *[F.col(name).alias(f"{name}_now") for name in TOTALS])
    same_day = F.col("store_id").eqNullSafe(F.col("_store")) & F.col("summary_date").eqNullSafe(F.col("_day"))
    kinds = {"transactions": "bigint", "revenue": MONEY, "stock": "bigint"}
    columns = []
    for name, kind in kinds.items():
        now = F.coalesce(f"{name}_now", F.lit(0))
        columns += [(now - F.col(name)).cast(kind).alias(f"{name}_before"), now.cast(kind).alias(f"{name}_after")]
    return moved.join(after, same_day, "left").select(*I.KEY, *columns)


def catalog_resend_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the folder's catalog resends to the catalog stored as
    ``silver.current_products`` and to the summary kept for that folder."""
    root = state_folder(spark, "catalog_refresh", folder)
    return refresh_catalog(spark, root, read_feeds(spark, folder), read_feed(spark, folder, RESENDS))
