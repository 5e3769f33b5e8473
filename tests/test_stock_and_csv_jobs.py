"""Stock cover, lost sales, opening cohorts and CSV loads against results
worked out by hand, and merges that stop halfway. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.jobs import incremental as INC
from shelfwise.jobs import ingest, layers
from shelfwise.plans.reports import store_opening_cohorts
from shelfwise.plans.stock import stock_cover_days, stockout_lost_sales
from shelfwise.sources.feeds import read_feeds

from frames import assert_same_rows

LINES = "store_id long, product_id long, transaction_date date, quantity int"
COUNTS = "store_id long, product_id long, snapshot_date date, stock_qty int"


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def test_stock_cover_takes_the_latest_smallest_count_and_the_last_28_days(spark):
    sales = spark.createDataFrame([
        (1, 1, day(2), 100), (1, 1, day(3), 20), (1, 1, day(30), 8), (1, 1, day(31), 50), (1, 1, day(30), None),
        (1, 2, day(30), 4), (1, 3, None, 5)], LINES)
    stock = spark.createDataFrame([
        (1, 1, day(30), 9), (1, 1, day(30), 6), (1, 1, day(30), -5), (1, 1, day(29), 1), (1, 1, None, 2),
        (1, 1, day(31), None), (1, 2, day(30), 1), (1, 3, day(30), 0), (1, 4, day(30), -1)], COUNTS)
    assert sorted(map(tuple, stock_cover_days(sales, stock).collect())) == [
        (1, 1, day(30), 6, 28, Decimal("6.00"), True),
        (1, 2, day(30), 1, 4, Decimal("7.00"), False),
        (1, 3, day(30), 0, 0, None, False)]


def test_lost_sales_follow_the_in_stock_rate(spark):
    sales = spark.createDataFrame([
        (1, 1, day(0), 5), (1, 1, day(1), 5), (1, 1, day(3), 1), (1, 1, day(9), 99), (1, 3, day(0), 7)], LINES)
    stock = spark.createDataFrame([
        (1, 1, day(0), 3), (1, 1, day(0), 0), (1, 1, day(1), 1), (1, 1, day(2), 1), (1, 1, day(3), 0),
        (1, 1, day(4), -2), (1, 1, day(4), -2), (1, 1, day(5), None), (1, 2, day(0), 4), (1, 3, day(0), 0)], COUNTS)
    assert sorted(map(tuple, stockout_lost_sales(sales, stock).collect())) == [
        (1, 1, 2, 3, 10, 1, Decimal("5.67")), (1, 3, 1, 0, 0, 7, None)]


def test_cohorts_keep_unlisted_stores(spark):
    mart = spark.createDataFrame([
        (1, 3, "10.00"), (1, 0, "0.01"), (2, 2, "5.00"), (9, 1, "1.00"), (None, 1, "2.00")],
        "store_id long, transaction_count long, total_revenue string").withColumn(
        "total_revenue", F.col("total_revenue").cast("decimal(20,2)"))
    stores = spark.createDataFrame([(1, day(0), "Mall"), (2, day(5), "Mall"), (3, day(5), "Kiosk")],
                                   "store_id long, opened_date date, store_type string")
    found = {r.opening_year: tuple(r)[1:] for r in store_opening_cohorts(mart, stores).collect()}
    assert found == {
        2024: ("Mall", 2, 3, 5, Decimal("15.01"), Decimal("1.67"), Decimal("5.00")),
        None: (None, 1, 2, 2, Decimal("3.00"), Decimal("1.00"), Decimal("1.50"))}


def test_csv_lines_bind_by_position_and_bad_cells_become_null(spark):
    records = [
        ("products", 1, "id,NAME,kind,cost"), ("products", 2, '7.0,"Tea, ""green""",a\\b,12.5'),
        ("products", 3, '8,,"",Rp 12.5,extra'), ("products", 4, "x"), ("products", 5, "x"),
        ("stores", 1, "h"), ("stores", 2, "1, Shop ,C,R,T,2024-02-30"),
        ("transactions", 2, "1,2,3,2024-02-29,2.0,-1.25,1.234,cash"), ("inventory", 2, "1,2,2024-01-01,2.5,+3,01/02/2024")]
    frame = spark.createDataFrame([(f, f"{f}.csv", n, r) for f, n, r in records],
                                  "feed string, source_file string, line_no int, record string")
    reports = ingest.load_csv_records(frame)
    assert [(r.table_name, r.stored_rows, r.status) for r in reports] == [
        ("stores", 1, "OK"), ("products", 4, "OK"), ("transactions", 1, "OK"), ("inventory", 1, "OK")]

    def rows(feed):
        return [tuple(r) for r in spark.table(f"bronze.csv_{feed}").drop("_ingested_at", "_source_file")
                .orderBy(F.col("product_id" if feed == "products" else "store_id").asc_nulls_last()).collect()]
    assert rows("products") == [
        (7, 'Tea, "green"', "a\\b", Decimal("12.50"), "12.5"), (8, None, None, None, "Rp 12.5"),
        (None,) * 5, (None,) * 5]
    assert rows("stores") == [(1, " Shop ", "C", "R", "T", None)]
    assert rows("transactions") == [(1, 2, 3, dt.date(2024, 2, 29), 2, Decimal("-1.25"), None, "cash")]
    assert rows("inventory") == [(1, 2, dt.date(2024, 1, 1), None, 3, None)]


def test_a_merge_stopped_before_its_log_entry_loses_nothing(spark, small, monkeypatch):
    landed = read_feeds(spark, small).transactions
    root = os.path.join(tempfile.mkdtemp(prefix="merge-"), "lines")
    middle = landed.agg(F.expr("percentile_approx(landed_at, 0.5)")).first()[0]
    first = INC.upsert_transactions(spark, landed.filter(F.col("landed_at") <= middle), root, block_size=2000)
    before = first.toPandas()

    def stop(*args):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(INC, "record_run", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            INC.upsert_transactions(spark, landed, root, block_size=2000)
    assert_same_rows(INC.stored_transactions(spark, root).select(*first.columns).toPandas(), before)
    merged = INC.upsert_transactions(spark, landed, root, block_size=2000).drop("_ingested_at")
    assert_same_rows(merged.toPandas(), layers.silver(spark, small).transactions.drop("_ingested_at").toPandas())
