"""Stored-table safety and the shape of the main plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.jobs import layers, reports
from shelfwise.operators.dedup import keep_first_per_key
from shelfwise.sources.tables import SchemaMismatchError, attach_stored, replace_table


def test_bronze_write_refuses_other_schema_and_keeps_rows(spark):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    replace_table(first, "checks.kept", keep_schema=True)
    other = spark.createDataFrame([(1, 2.0)], "k bigint, v double")
    with pytest.raises(SchemaMismatchError):
        replace_table(other, "checks.kept", keep_schema=True)
    assert sorted(r.k for r in spark.table("checks.kept").collect()) == [1, 2]


def test_stored_table_is_reattached_after_the_catalog_forgets_it(spark):
    replace_table(spark.createDataFrame([(1,)], "k bigint"), "checks.again", keep_schema=True)
    spark.sql("DROP TABLE checks.again")
    with pytest.raises(SchemaMismatchError):
        replace_table(spark.createDataFrame([("x",)], "k string"), "checks.again", keep_schema=True)
    replace_table(spark.createDataFrame([(3,), (4,)], "k bigint"), "checks.again", keep_schema=True)
    assert sorted(r.k for r in spark.table("checks.again").collect()) == [3, 4]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_plan_stays_in_the_jvm_without_cartesian_products(spark, small):
    plan = _plan(layers.summary(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_stock_report_reads_only_the_columns_it_needs(spark, small):
    plan = _plan(reports.low_stock_items_latest(spark, small))
    scans = [line for line in plan.splitlines() if "inventory_snapshots" in line]
    assert scans and all("landed_at" not in s and "last_restock_date" not in s for s in scans)


def test_filters_reach_the_scan_only_where_they_keep_results(spark, small):
    plan = _plan(layers.summary(spark, small))
    stock = [line for line in plan.splitlines() if "FileScan" in line and "inventory_snapshots" in line]
    lines = [line for line in plan.splitlines() if "FileScan" in line and "pos_transactions" in line]
    assert stock and all("PushedFilters: [IsNotNull(product_id)]" in s for s in stock)
    # A filter on sale lines must not pass below deduplication: it would
    # change which copy of a transaction is kept.
    assert lines and all("PushedFilters: []" in s for s in lines)


def test_summary_is_the_same_under_other_partition_counts(spark, small):
    base = {tuple(r) for r in layers.summary(spark, small).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = {tuple(r) for r in layers.summary(spark, small).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_cleaning_invariants(spark, small):
    silver = layers.silver(spark, small)
    tx = silver.transactions
    assert tx.groupBy("transaction_id").count().filter("count > 1").count() == 0
    known = tx.join(silver.products.select("product_id"), "product_id", "left_semi")
    orphan = tx.join(silver.products.select("product_id"), "product_id", "left_anti")
    assert known.count() + orphan.count() == tx.count()
    mart = layers.sales_mart(spark, small)
    assert mart.agg(F.sum("total_revenue")).first()[0] == known.agg(F.sum("total_amount")).first()[0]


def test_a_reader_keeps_its_rows_while_the_table_is_loaded_again(spark):
    replace_table(spark.range(5), "checks.shared", keep_schema=True)
    before = spark.table("checks.shared")
    assert before.count() == 5
    replace_table(spark.range(7), "checks.shared", keep_schema=True)
    assert before.selectExpr("sum(id)").first()[0] == 10
    assert spark.table("checks.shared").count() == 7
    spark.sql("DROP TABLE checks.shared")
    assert attach_stored(spark, "checks.shared") and spark.table("checks.shared").count() == 7


def test_copies_are_sorted_after_the_shuffle_only(spark, tmp_path):
    spark.range(10).selectExpr("id % 4 AS k", "id AS v").write.parquet(str(tmp_path / "rows"))
    kept = keep_first_per_key(spark.read.parquet(str(tmp_path / "rows")), ["k"], [F.col("v").desc()])
    assert sorted(map(tuple, kept.collect())) == [(0, 8), (1, 9), (2, 6), (3, 7)]
    plan = kept._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" not in plan
