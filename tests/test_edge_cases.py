"""The hand-made feeds of ``edge_feeds`` against their worked-out results."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.jobs import clean, gold, layers
from shelfwise.jobs.gold import RefreshStopped
from shelfwise.plans import quality as Q
from shelfwise.plans.marts import SALES_MART, inventory_status, sales_performance

from edge_feeds import EXPECTED_SUMMARY, write_feeds


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return write_feeds(spark, str(tmp_path_factory.mktemp("edge")))


def _dec(v):
    return None if v is None else Decimal(v)


def test_summary_and_marts_match_worked_example(spark, edge):
    summary = layers.summary(spark, edge)
    sales = sales_performance(summary).orderBy("store_id", "summary_date").collect()
    stock = inventory_status(summary).orderBy("store_id", "summary_date").collect()
    assert len(sales) == len(EXPECTED_SUMMARY)
    for s, k, e in zip(sales, stock, EXPECTED_SUMMARY):
        store, name, day, n, units, revenue, qty, low, anomalies, avg, restock = e
        assert (s.store_id, s.store_name, s.summary_date) == (store, name, day)
        assert (s.transaction_count, s.total_units_sold, s.total_revenue) == (n, units, Decimal(revenue))
        assert s.avg_revenue_per_transaction == _dec(avg)
        assert (k.total_stock_qty, k.low_stock_product_count, k.backorder_anomaly_count) == (qty, low, anomalies)
        assert k.needs_restock_attention is restock


def test_silver_counts_and_cleaned_values(spark, edge):
    b = layers.bronze(spark, edge)
    s = layers.clean(b)
    counts = [(t.count(), u.count()) for t, u in [(b.stores, s.stores), (b.products, s.products),
                                                  (b.transactions, s.transactions),
                                                  (b.inventory, s.inventory)]]
    assert counts == [(3, 3), (5, 3), (8, 7), (4, 4)]
    products = {r.product_id: r for r in s.products.collect()}
    assert {p: r.category for p, r in products.items()} == {10: "Hot Drinks", 11: "Home Care", 13: "Sweets"}
    assert [p for p, r in products.items() if r.is_price_suspect] == [11]
    lines = {r.transaction_id: r for r in s.transactions.collect()}
    assert lines[1].quantity == 2 and lines[1].source_file.endswith("20240102/pos_0.csv")
    assert lines[2].quantity == 3
    stores = {r.store_id: r for r in s.stores.collect()}
    assert stores[2].store_name == "Unknown" and stores[2].is_name_missing
    flags = {(r.store_id, r.product_id): r.is_backorder_anomaly for r in s.inventory.collect()}
    assert flags == {(1, 10): False, (1, 11): True, (1, 12): False, (2, 10): None}


def test_orphans_and_assertions(spark, edge):
    silver = layers.silver(spark, edge)
    rows = {(r.child, r.parent): (r.orphan_rows, r.null_key_rows, r.orphan_keys)
            for r in Q.referential_integrity_check(silver).collect()}
    assert rows == {("transactions", "products"): (2, 0, 1), ("transactions", "stores"): (1, 0, 1),
                    ("inventory", "products"): (1, 0, 1), ("inventory", "stores"): (0, 0, 0)}
    checks = gold.gold_assertions(spark, edge).collect()
    failed = [(r.model, r.check_name, r.failures) for r in checks if not r.passed]
    assert len(checks) == 10
    assert failed == [("store_daily_summary", "relationship_store_id", 1)]


def test_full_refresh_stops_and_keeps_previous_marts(spark, edge, small):
    gold.full_refresh(spark, small)
    before = spark.table(SALES_MART).count()
    with pytest.raises(RefreshStopped, match="relationship_store_id"):
        gold.full_refresh(spark, edge)
    spark.catalog.refreshTable(SALES_MART)
    assert spark.table(SALES_MART).count() == before


def test_silver_refresh_reports_removed_rows(spark, edge):
    got = {r.table_name: (r.bronze_rows, r.silver_rows, r.removed_rows)
           for r in clean.silver_refresh(spark, edge).collect()}
    assert got == {"stg_stores": (3, 3, 0), "stg_products": (5, 3, 2),
                   "stg_transactions": (8, 7, 1), "stg_inventory": (4, 4, 0)}


def test_unflagged_summary_drops_suspect_products_and_anomalies(spark, edge):
    rows = gold.store_daily_summary_unflagged(spark, edge).orderBy("store_id", "summary_date").collect()
    store1 = [r for r in rows if r.store_id == 1][0]
    assert (store1.transaction_count, store1.total_revenue) == (1, Decimal("5.00"))
    assert (store1.total_stock_qty, store1.low_stock_product_count) == (20, 1)
    assert "backorder_anomaly_count" not in gold.store_daily_summary_unflagged(spark, edge).columns


def test_repaired_summary_counts_currency_priced_products(spark, edge):
    rows = gold.store_daily_summary_repaired(spark, edge).filter(F.col("store_id") == 3).collect()
    assert [(r.transaction_count, r.total_revenue) for r in rows] == [(1, Decimal("1200.00"))]
