"""Incremental jobs: apply newly landed files instead of rebuilding.

Both jobs keep their state under one root folder in shared storage, in the
warehouse, as it is kept data and not scratch:

- ``applied/run=<n>``: the landing files run ``n`` applied;
- tables by block (see ``shelfwise.sources.blocks``): cleaned sale lines by
  range of transaction id, store-day totals by month.

A run reads the landed rows it is given, keeps the rows of files no finished
run has applied, and reads and writes only the blocks these fall in.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans import bronze as B
from shelfwise.plans import incremental as I
from shelfwise.plans import silver as S
from shelfwise.plans.summary import align_store_days, known
from shelfwise.session import state_folder
from shelfwise.sources.blocks import (
    BLOCK, block_names, list_blocks, listed_blocks, read_blocks, write_blocks,
)
from shelfwise.sources.feeds import read_feeds
from shelfwise.sources.runlog import LOG_SCHEMA, applied_log, last_run, record_run, unapplied
from shelfwise.sources.tables import publish_view

log = logging.getLogger(__name__)

SILVER_COLUMNS = [*B.TRANSACTION_COLUMNS, *B.LINEAGE_COLUMNS]
STORE_COLUMNS = ["store_id", "store_name", "region", "store_type"]
DEFAULT_BLOCK_SIZE = 1_000_000
LINES, SNAPSHOTS, SALES_DAYS, STOCK_DAYS, CATALOG, STORES = (
    "lines", "snapshots", "sales_days", "stock_days", "catalog", "stores")
WHOLE = "all"
MERGED_VIEW = "merged_transactions"
SUMMARY_VIEW = "stored_store_daily_summary"


def _files(rows: DataFrame, feed: str) -> DataFrame:
    return rows.select("source_file").distinct().select("source_file", F.lit(feed).alias("feed"))


# Cleaned sale lines, merged by transaction id.

def merge_lines(spark: SparkSession, root: str, previous: int, new: DataFrame,
                block_size: int) -> tuple[DataFrame | None, DataFrame, list[str]]:
    """Rebuild the id blocks that new bronze lines fall in, as a new part.

    Returns these blocks' lines as they were after run ``previous``, the list of
    the rebuilt blocks, and their names.
    """
    touched = block_names(new.select(I.id_block(block_size).alias(BLOCK)))
    before = read_blocks(spark, root, previous, LINES, touched)
    merged = I.merge_transactions(before, new, block_size)
    return before, write_blocks(merged, root, LINES, gather=False), touched


def stored_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The stored cleaned sale lines as of the last finished run."""
    lines = read_blocks(spark, root, last_run(spark, root), LINES)
    if lines is None:
        raise RuntimeError(f"no stored transactions under {root}")
    return lines.select(*SILVER_COLUMNS)


def upsert_transactions(spark: SparkSession, landed: DataFrame, root: str,
                        block_size: int = DEFAULT_BLOCK_SIZE,
                        ingested_at: datetime | None = None) -> DataFrame:
    """Merge the rows of not-yet-merged landing files into the stored table.

    Only the id blocks the new lines fall in are read and rebuilt. They count
    once the run log is written: a run stopped at any point changes nothing, and
    the next run merges its files again. Returns the stored table's cleaned
    columns.
    """
    previous = last_run(spark, root)
    new_raw = unapplied(landed, applied_log(spark, root), "transactions")
    files = _files(new_raw, "transactions").checkpoint(eager=True)
    if not files.isEmpty():
        new = B.type_transactions(new_raw, ingested_at or datetime.now(timezone.utc))
        _, written, touched = merge_lines(spark, root, previous, new, block_size)
        list_blocks(spark, root, previous + 1, previous, [written], {LINES: touched})
        record_run(spark, root, previous + 1, files)
        log.info("merge run %d applied %d files to %d blocks", previous + 1, files.count(), len(touched))
    return stored_transactions(spark, root)


def incremental_transactions_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every landing file of the folder's sale lines that no earlier run
    merged into the stored cleaned table kept for that folder, and show it as
    the session view ``merged_transactions``."""
    root = state_folder(spark, "transactions_upsert", folder)
    return publish_view(upsert_transactions(spark, read_feeds(spark, folder).transactions, root), MERGED_VIEW)


# Store-day summary, refreshed where its rows change.

def apply_rows(spark: SparkSession, root: str, run: int, previous: int, new_tx: DataFrame, new_inv: DataFrame,
               raw_stores: DataFrame, raw_products: DataFrame, at, block_size: int = DEFAULT_BLOCK_SIZE) -> None:
    """Bring the totals after run ``previous`` up to date with new raw rows and the
    given catalog and store list, as run ``run``.

    A store-day changes by its new, displaced and corrected lines, its new
    snapshots, and the stored facts of products that the catalog gained or lost;
    the latter are looked up only if there are such products. Redoing a run
    number gives the same state.
    """
    catalog = known_products(raw_products)
    stores = S.silver_stores(B.type_stores(raw_stores)).select(*STORE_COLUMNS)
    written, touched = [], {}

    before, lines, touched[LINES] = merge_lines(spark, root, previous, B.type_transactions(new_tx, at), block_size)
    written.append(lines)
    parts = [f"{root}/{LINES}/part={row.part}/{BLOCK}={row.block}" for row in lines.collect()]
    sales = [I.signed_sales(known(spark.read.parquet(*parts), catalog))] if parts else []
    if before is not None:
        sales.append(I.signed_sales(known(before, catalog), -1))

    snapshots = S.silver_inventory(B.type_inventory(new_inv, at))
    written.append(write_blocks(snapshots.withColumn(BLOCK, F.lit(f"run{run}")), root, SNAPSHOTS, gather=False))
    touched[SNAPSHOTS] = [f"run{run}"]
    stock = [I.signed_stock(known(snapshots, catalog))]

    held = read_blocks(spark, root, previous, CATALOG)
    changed = I.changed_products(catalog.limit(0) if held is None else held, catalog).checkpoint(eager=True)
    if not changed.isEmpty():
        replace_whole(catalog, root, CATALOG, written, touched)
        old_sales, old_stock = catalog_differences(spark, root, previous, changed)
        sales, stock = sales + old_sales, stock + old_stock
    held = read_blocks(spark, root, previous, STORES)
    if held is None or not same_rows(held, stores):
        replace_whole(stores, root, STORES, written, touched)

    for table, parts, measures in ((SALES_DAYS, sales, I.SALES), (STOCK_DAYS, stock, I.STOCK)):
        if parts:
            add_differences(spark, root, previous, table, parts, measures, written, touched)
    list_blocks(spark, root, run, previous, written, touched)


def known_products(raw_products: DataFrame) -> DataFrame:
    """The product ids of the cleaned catalog. They are checkpointed, as every join
    of a run reads them: a lost executor does not clean the catalog again."""
    return S.silver_products(B.type_products(raw_products)).select("product_id").distinct().checkpoint(eager=True)


def catalog_differences(spark: SparkSession, root: str, run: int, changed: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """What the stored sales and stock of ``changed`` products (product_id, sign)
    add to each store-day or take away from it."""
    lines, snapshots = (read_blocks(spark, root, run, table) for table in (LINES, SNAPSHOTS))
    sign = F.col("sign")
    return ([] if lines is None else [I.signed_sales(I.of_changed_products(lines, changed), sign)],
            [] if snapshots is None else [I.signed_stock(I.of_changed_products(snapshots, changed), sign)])


def add_differences(spark: SparkSession, root: str, previous: int, table: str, parts: list[DataFrame], measures: list[str],
                    written: list[DataFrame], touched: dict[str, list[str]]) -> None:
    """Add ``parts`` to the stored totals of the months they fall in."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    new = I.differences(rows, measures).checkpoint(eager=True)
    months = block_names(new.select(I.month_block().alias(BLOCK)))
    stored = read_blocks(spark, root, previous, table, months)
    both = new if stored is None else stored.unionByName(new)
    totals = I.total(both, measures).filter(F.col(I.BEHIND) != 0)
    written.append(write_blocks(totals.withColumn(BLOCK, I.month_block()), root, table))
    touched[table] = months


def same_rows(one: DataFrame, two: DataFrame) -> bool:
    return one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty()


def replace_whole(rows: DataFrame, root: str, table: str, written: list[DataFrame], touched: dict[str, list[str]]) -> None:
    """Store a small table as a single block."""
    written.append(write_blocks(rows.withColumn(BLOCK, F.lit(WHOLE)), root, table))
    touched[table] = [WHOLE]


def summary_as_of(spark: SparkSession, root: str, run: int) -> DataFrame:
    """The store-day summary after ``run``: the stored totals of sales and of stock
    side by side, with the store list's attributes."""
    stores = read_blocks(spark, root, run, STORES)
    if stores is None:
        if listed_blocks(spark, root, run).isEmpty():
            raise RuntimeError(f"no finished run under {root}")
        stores = spark.createDataFrame([], "store_id long, store_name string, region string, store_type string")
    sales, stock = (totals_as_of(spark, root, run, table, measures)
                    for table, measures in ((SALES_DAYS, I.SALES), (STOCK_DAYS, I.STOCK)))
    return align_store_days(sales.drop(I.BEHIND), stock.drop(I.BEHIND), stores)


def totals_as_of(spark: SparkSession, root: str, run: int, table: str, measures: list[str]) -> DataFrame:
    held = read_blocks(spark, root, run, table)
    if held is not None:
        return held.select(*I.KEY, *measures)
    kinds = ", ".join(f"{m} {'decimal(18,2)' if m == 'total_revenue' else 'bigint'}" for m in measures)
    return spark.createDataFrame([], f"store_id bigint, summary_date date, {kinds}")


def refresh_summary(spark: SparkSession, root: str, landed_transactions: DataFrame,
                    landed_inventory: DataFrame, raw_stores: DataFrame, raw_products: DataFrame,
                    ingested_at: datetime | None = None, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Apply not-yet-applied sale and snapshot files, and changes of the catalog and
    store list, to the stored summary; returns it.

    Recording the applied files commits the run, so a stopped run is redone from
    the same state.
    """
    at = ingested_at or datetime.now(timezone.utc)
    logged = applied_log(spark, root)
    previous = last_run(spark, root)
    new_tx = unapplied(landed_transactions, logged, "transactions")
    new_inv = unapplied(landed_inventory, logged, "inventory")
    files = _files(new_tx, "transactions").unionByName(_files(new_inv, "inventory")).checkpoint(eager=True)
    if previous == 0 or not files.isEmpty() or dimensions_changed(spark, root, previous, raw_stores, raw_products):
        apply_rows(spark, root, previous + 1, previous, new_tx, new_inv, raw_stores, raw_products, at, block_size)
        marker = spark.createDataFrame([(None, "dimensions")], LOG_SCHEMA)
        record_run(spark, root, previous + 1, files.unionByName(marker))
    return stored_summary(spark, root)


def dimensions_changed(spark: SparkSession, root: str, run: int, raw_stores: DataFrame, raw_products: DataFrame) -> bool:
    """Whether other products are known or store attributes differ since ``run``."""
    catalog, stores = read_blocks(spark, root, run, CATALOG), read_blocks(spark, root, run, STORES)
    products = known_products(raw_products)
    listed = S.silver_stores(B.type_stores(raw_stores)).select(*STORE_COLUMNS)
    return (not I.changed_products(products.limit(0) if catalog is None else catalog, products).isEmpty()
            or not same_rows(listed.limit(0) if stores is None else stores, listed))


def stored_summary(spark: SparkSession, root: str) -> DataFrame:
    """The stored summary as of the last finished run."""
    return summary_as_of(spark, root, last_run(spark, root))


def incremental_store_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every sale and snapshot file of the folder that no earlier run
    applied to the stored summary kept for that folder, and show it as the
    session view ``stored_store_daily_summary``."""
    root = state_folder(spark, "store_daily_summary", folder)
    raw = read_feeds(spark, folder)
    return publish_view(refresh_summary(spark, root, raw.transactions, raw.inventory, raw.stores, raw.products), SUMMARY_VIEW)
