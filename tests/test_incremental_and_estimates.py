"""Incremental runs against the batch results, and estimates against exact
counts and ranks."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from shelfwise.jobs import incremental as INC
from shelfwise.jobs import layers, reports
from shelfwise.sources.feeds import read_feeds

from frames import assert_same_rows


def _waves(raw):
    months = sorted(r[0] for r in raw.transactions.select(
        F.date_format("landed_at", "yyyy-MM")).distinct().collect())
    return months


def test_incremental_runs_in_any_order_equal_the_batch_results(spark, small):
    raw = read_feeds(spark, small)
    root = tempfile.mkdtemp(prefix="incremental-")
    summary = upserted = None
    for month in reversed(_waves(raw)):
        tx = raw.transactions.filter(F.date_format("landed_at", "yyyy-MM") >= month)
        inv = raw.inventory.filter(F.date_format("landed_at", "yyyy-MM") >= month)
        summary = INC.refresh_summary(spark, os.path.join(root, "s"), tx, inv, raw.stores, raw.products)
        upserted = INC.upsert_transactions(spark, tx, os.path.join(root, "u"), block_size=2000)
    assert_same_rows(summary.toPandas(), layers.summary(spark, small).toPandas())
    batch = layers.silver(spark, small).transactions.drop("_ingested_at")
    assert_same_rows(upserted.drop("_ingested_at").toPandas(), batch.toPandas())
    again = INC.refresh_summary(spark, os.path.join(root, "s"), raw.transactions, raw.inventory,
                                raw.stores, raw.products)
    assert_same_rows(again.toPandas(), layers.summary(spark, small).toPandas())


def test_distinct_estimates_within_five_percent(spark, small):
    silver = layers.silver(spark, small)
    est = reports.approx_daily_transactions(spark, small)
    exact = silver.transactions.join(silver.products.select("product_id"), "product_id", "left_semi") \
        .groupBy("store_id", "transaction_date").agg(F.count_distinct("transaction_id").alias("n"))
    joined = est.join(exact, ["store_id", "transaction_date"], "full")
    assert joined.filter(F.col("n").isNull() | F.col("approx_transactions").isNull()).count() == 0
    assert joined.filter(F.abs(F.col("approx_transactions") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def test_quantiles_are_actual_values_within_rank_bounds(spark, small):
    quantiles = {r.store_id: r for r in reports.approx_basket_value_quantiles(spark, small).collect()}
    lines = layers.silver(spark, small).transactions.filter(F.col("total_amount").isNotNull())
    by_store = {}
    for r in lines.select("store_id", "total_amount").collect():
        by_store.setdefault(r.store_id, []).append(r.total_amount)
    for store, values in by_store.items():
        values.sort()
        n = len(values)
        row = quantiles[store]
        assert row.lines == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in values
            rank = sum(1 for x in values if x <= v)
            assert (q - 0.01) * n <= rank <= (q + 0.01) * n + 1
