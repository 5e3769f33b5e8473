"""Structured Streaming jobs over landed sale-line and snapshot files.

Files are taken oldest first, each file whole. The bronze streams append
through Spark's exactly-once file sink. The other jobs need per-file rules
(the earliest file wins, a watermark that moves file by file), so they run
their micro-batches through ``foreachBatch``: inside a batch the files are
ranked by arrival, and every write is keyed by the batch id, so a batch
replayed after a stop overwrites its own output. Results therefore do not
depend on how many files each micro-batch holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.rows import null_count
from shelfwise.jobs.incremental import DEFAULT_BLOCK_SIZE, apply_rows, summary_as_of
from shelfwise.operators.cleaning import impute_ratio
from shelfwise.operators.dedup import keep_first_per_key
from shelfwise.operators.integrity import matched_flag
from shelfwise.plans import bronze as B
from shelfwise.plans.incremental import id_block
from shelfwise.plans.silver import silver_products
from shelfwise.sources.blocks import BLOCK, block_names, last_listed_run
from shelfwise.sources.tables import ensure_namespace, table_exists, table_location
from shelfwise.streaming.files import earlier_batches, file_order, write_batch

LINE_COLUMNS = B.TRANSACTION_COLUMNS
BUSINESS = [c for c in LINE_COLUMNS if c not in ("transaction_id", "source_file", "landed_at")]


def _start(stream: DataFrame, checkpoint: str, handler, available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# Bronze appends.

def start_bronze_append(raw: DataFrame, feed: str, table: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Type each landed file as bronze and append it to ``table``, which is
    created if missing. ``_ingested_at`` is the commit time of the row's batch;
    the file sink's log makes every batch visible exactly once.

    ``table`` (namespace.name) belongs to the stream alone: the batch load
    replaces the files of its own table, and with them the sink's log.
    """
    spark = raw.sparkSession
    typer = {"transactions": B.type_transactions, "inventory": B.type_inventory}[feed]
    typed = typer(raw, F.current_timestamp())
    ensure_namespace(spark, table.rsplit(".", 1)[0])
    output = table_location(spark, table)
    if not table_exists(spark, table):
        spark.catalog.createTable(table, path=output, source="parquet", schema=typed.schema)
    writer = typed.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.outputMode("append").start(output)


# Deduplicated sale lines.

def _first_copies(lines: DataFrame) -> DataFrame:
    """Per transaction id the copy of the earliest file; within that file the
    copy with the fewest NULLs, remaining ties broken on the values."""
    order = [F.col("file_rank").asc(), null_count(*LINE_COLUMNS).asc(),
             *[F.col(c).asc_nulls_last() for c in BUSINESS]]
    return keep_first_per_key(lines, ["transaction_id"], order)


def new_lines(lines: DataFrame, batch_id: int, output: str, block_size: int) -> DataFrame:
    """The lines whose transaction id no earlier batch kept, with their id block.

    Kept lines lie in folders by id block, so a late line looks through the block
    of its own id and not through the ids between it and the newest.
    """
    lines = lines.withColumn(BLOCK, id_block(block_size))
    earlier = earlier_batches(lines.sparkSession, output, batch_id)
    if earlier is None:
        return lines
    seen = earlier.filter(F.col(BLOCK).isin(block_names(lines))).select("transaction_id")
    return lines.join(seen, "transaction_id", "left_anti")


def dedup_batch(batch: DataFrame, batch_id: int, output: str, block_size: int = DEFAULT_BLOCK_SIZE) -> None:
    """Emit the lines of one micro-batch whose id no earlier file held."""
    typed = batch.select(*B.transaction_values())
    lines = typed.join(file_order(typed).select("source_file", "file_rank"), "source_file")
    first = _first_copies(lines).select(*LINE_COLUMNS).persist()
    write_batch(new_lines(first, batch_id, output, block_size).repartition(BLOCK), output, batch_id, BLOCK)
    first.unpersist()


def start_dedup(raw: DataFrame, output: str, checkpoint: str,
                available_now: bool = True, block_size: int = DEFAULT_BLOCK_SIZE) -> StreamingQuery:
    """Deduplicate the sale-line stream by transaction id into ``output``."""
    return _start(raw, checkpoint, lambda df, bid: dedup_batch(df, bid, output, block_size), available_now)


def deduplicated_lines(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).drop("batch", BLOCK)


# Daily sales with a per-file watermark.

def daily_sales_batch(batch: DataFrame, batch_id: int, state: str, products: DataFrame,
                      lateness_days: int, block_size: int = DEFAULT_BLOCK_SIZE) -> None:
    """One micro-batch of the daily-sales stream.

    The watermark of a file is the latest business date among earlier files
    (earlier batches, then earlier files of this batch) minus
    ``lateness_days``; lines dated before it are dropped and counted per
    file. The rest are deduplicated against lines kept before, filled, and
    marked as counted when their product is in the catalog.
    """
    spark = batch.sparkSession
    typed = batch.select(*B.transaction_values())
    earlier_files = earlier_batches(spark, f"{state}/files", batch_id)
    prior_max = None if earlier_files is None else earlier_files.agg(F.max("max_date")).first()[0]
    files = file_order(typed).join(
        typed.groupBy("source_file").agg(F.max("transaction_date").alias("max_date")), "source_file")
    before = Window.orderBy("file_rank").rowsBetween(Window.unboundedPreceding, -1)
    latest_before = F.greatest(F.max("max_date").over(before), F.lit(prior_max).cast("date"))
    files = files.withColumn("watermark", F.date_sub(latest_before, lateness_days))
    lines = typed.join(files.select("source_file", "file_rank", "watermark"), "source_file")
    late = F.coalesce(F.col("transaction_date") < F.col("watermark"), F.lit(False))
    lines = lines.withColumn("late", late)
    file_log = lines.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.max("transaction_date").alias("max_date"),
        F.max("watermark").alias("watermark"),
        F.count(F.when(F.col("late"), 1)).alias("late_lines"),
    )
    kept = _first_copies(lines.filter(~F.col("late"))).select(*LINE_COLUMNS).persist()
    fresh = new_lines(kept, batch_id, f"{state}/lines", block_size)
    filled = impute_ratio(fresh, "quantity", "total_amount", "unit_price")
    counted = matched_flag(filled, products, "product_id", "counted")
    write_batch(counted.repartition(BLOCK), f"{state}/lines", batch_id, BLOCK)
    write_batch(file_log, f"{state}/files", batch_id)
    kept.unpersist()


def start_daily_sales(raw: DataFrame, raw_products: DataFrame, state: str, checkpoint: str,
                      lateness_days: int = 3, available_now: bool = True) -> StreamingQuery:
    """Stream daily sales per store, dropping lines more than
    ``lateness_days`` behind the latest earlier file."""
    products = silver_products(B.type_products(raw_products)).select("product_id")
    return _start(raw, checkpoint,
                  lambda df, bid: daily_sales_batch(df, bid, state, products, lateness_days),
                  available_now)


def daily_sales(spark: SparkSession, state: str) -> DataFrame:
    """Per store and day over the counted lines kept so far."""
    lines = spark.read.parquet(f"{state}/lines").filter(F.col("counted"))
    return lines.groupBy("store_id", "transaction_date").agg(
        F.count("transaction_id").alias("transaction_count"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_units_sold"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(18,2)").alias("total_revenue"),
    )


def late_lines_per_file(spark: SparkSession, state: str) -> DataFrame:
    """Lines dropped as late, per landing file, with the watermark applied."""
    return spark.read.parquet(f"{state}/files").drop("batch")


# Store-day summary kept current from both feeds.

def union_feeds(transactions: DataFrame, inventory: DataFrame) -> DataFrame:
    """Both landed feeds as one stream, each row tagged with its feed."""
    return transactions.withColumn("feed", F.lit("transactions")).unionByName(
        inventory.withColumn("feed", F.lit("inventory")), allowMissingColumns=True)


def summary_batch(batch: DataFrame, batch_id: int, state: str, raw_stores: DataFrame,
                  raw_products: DataFrame) -> None:
    """Apply one micro-batch of both feeds to the stored summary, as the run after
    that of the batch before; a replay of the batch replaces its run."""
    spark = batch.sparkSession
    rows = batch.persist()
    tx = rows.filter(F.col("feed") == "transactions").select(*B.RAW_COLUMNS["pos_transactions"])
    inv = rows.filter(F.col("feed") == "inventory").select(*B.RAW_COLUMNS["inventory_snapshots"])
    apply_rows(spark, state, batch_id + 1, last_listed_run(spark, state, batch_id), tx, inv, raw_stores, raw_products,
               F.current_timestamp())
    rows.unpersist()


def start_store_daily_summary(transactions: DataFrame, inventory: DataFrame, raw_stores: DataFrame,
                              raw_products: DataFrame, state: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Keep the store-day summary under ``state`` current from both streams."""
    return _start(union_feeds(transactions, inventory), checkpoint,
                  lambda df, bid: summary_batch(df, bid, state, raw_stores, raw_products),
                  available_now)


def current_summary(spark: SparkSession, state: str) -> DataFrame:
    """The summary after the last finished batch."""
    return summary_as_of(spark, state, last_listed_run(spark, state))
