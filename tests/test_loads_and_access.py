"""Bronze loads keep every row with one load time and the file read; the
store directory view masks sensitive columns for readers without the
privilege."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfwise.jobs import access, ingest
from shelfwise.plans.governance import publish_masked_directory
from shelfwise.sources.feeds import read_feeds


def test_bronze_loads_keep_rows_and_stamp_one_load(spark, small):
    raw = read_feeds(spark, small)
    stores = ingest.bronze_ingest_stores(spark, small)
    assert stores.count() == raw.stores.count()
    assert stores.select("_ingested_at").distinct().count() == 1
    assert stores.filter(~F.col("_source_file").endswith("stores.parquet")).count() == 0
    lines = ingest.bronze_ingest_transactions(spark, small)
    assert lines.count() == raw.transactions.count()
    assert lines.filter(F.col("_source_file") != F.col("source_file")).count() == 0
    report = {r.table_name: r for r in ingest.bronze_refresh(spark, small).collect()}
    assert all(r.status == "OK" and r.source_rows == r.stored_rows for r in report.values())


def test_directory_masks_unless_reader_is_privileged(spark, small):
    masked = access.masked_store_directory(spark, small).filter("store_id = 1").first()
    plain = read_feeds(spark, small).stores.filter("store_id = 1").first()
    assert masked.store_name != plain.store_name
    assert len(masked.store_name) == len(plain.store_name)
    assert set(masked.store_name) <= set("Xxn*")
    assert masked.opened_date.month == 1 and masked.opened_date.day == 1
    me = spark.sql("SELECT current_user()").first()[0]
    view = publish_masked_directory(spark, "silver.stg_stores", "silver.directory_open", [me])
    assert view.filter("store_id = 1").first().store_name == plain.store_name


def test_directory_masks_names_in_scripts_without_case(spark):
    names = ["上海店", "مخزن", "Kiosk 7"]
    spark.createDataFrame([(k, n, n, "West", "kiosk", None, False) for k, n in enumerate(names)], (
        "store_id long, store_name string, city string, region string, store_type string, opened_date date, "
        "is_name_missing boolean")).write.mode("overwrite").saveAsTable("caseless_stores")
    for row in publish_masked_directory(spark, "caseless_stores", "caseless_directory", []).collect():
        assert row.store_name == row.city and len(row.city) == len(names[row.store_id])
        assert set(row.city) <= set("Xxn*")
