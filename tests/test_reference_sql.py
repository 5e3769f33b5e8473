"""Every query with a DuckDB statement, compared with it on the smallest
folder and on the hand-made edge feeds."""

from __future__ import annotations

import pytest

from shelfwise.jobs import access, audits, clean, gold, ingest, reports
from shelfwise.plans import reference_queries as RQ

from conftest import duck_over
from edge_feeds import write_feeds
from frames import assert_same_rows

CASES = [
    ("bronze_refresh", ingest.bronze_refresh, RQ.BRONZE_REFRESH),
    ("silver_refresh", clean.silver_refresh, RQ.SILVER_REFRESH),
    ("inventory_strict", clean.inventory_strict, RQ.INVENTORY_STRICT),
    ("store_daily_summary", gold.store_daily_summary, RQ.STORE_DAILY_SUMMARY),
    ("sales_performance_mart", gold.sales_performance_mart, RQ.SALES_PERFORMANCE_MART),
    ("inventory_status_mart", gold.inventory_status_mart, RQ.INVENTORY_STATUS_MART),
    ("mart_preview", gold.mart_preview, RQ.MART_PREVIEW),
    ("store_daily_summary_strict", gold.store_daily_summary_strict, RQ.STORE_DAILY_SUMMARY_STRICT),
    ("store_daily_summary_repaired", gold.store_daily_summary_repaired, RQ.STORE_DAILY_SUMMARY_REPAIRED),
    ("store_daily_summary_unflagged", gold.store_daily_summary_unflagged,
     RQ.STORE_DAILY_SUMMARY_UNFLAGGED),
    ("gold_assertions", gold.gold_assertions, RQ.GOLD_ASSERTIONS),
    ("region_daily_sales", reports.region_daily_sales, RQ.REGION_DAILY_SALES),
    ("weekly_store_sales", reports.weekly_store_sales, RQ.WEEKLY_STORE_SALES),
    ("top_stores_by_revenue", reports.top_stores_by_revenue, RQ.TOP_STORES_BY_REVENUE),
    ("store_revenue_rolling_7d", reports.store_revenue_rolling_7d, RQ.STORE_REVENUE_ROLLING_7D),
    ("payment_method_mix", reports.payment_method_mix, RQ.PAYMENT_METHOD_MIX),
    ("product_daily_sales", reports.product_daily_sales, RQ.PRODUCT_DAILY_SALES),
    ("category_daily_sales", reports.category_daily_sales, RQ.CATEGORY_DAILY_SALES),
    ("chain_daily_kpis", reports.chain_daily_kpis, RQ.CHAIN_DAILY_KPIS),
    ("low_stock_items_latest", reports.low_stock_items_latest, RQ.LOW_STOCK_ITEMS_LATEST),
    ("low_stock_streaks", reports.low_stock_streaks, RQ.LOW_STOCK_STREAKS),
    ("inventory_snapshot_gaps", reports.inventory_snapshot_gaps, RQ.INVENTORY_SNAPSHOT_GAPS),
    ("sales_vs_stock_daily", reports.sales_vs_stock_daily, RQ.SALES_VS_STOCK_DAILY),
    ("sales_of_uncarried_products", reports.sales_of_uncarried_products,
     RQ.SALES_OF_UNCARRIED_PRODUCTS),
    ("referential_integrity_check", audits.referential_integrity_check,
     RQ.REFERENTIAL_INTEGRITY_CHECK),
    ("orphan_product_keys", audits.orphan_product_keys, RQ.ORPHAN_PRODUCT_KEYS),
    ("orphan_root_cause", audits.orphan_root_cause, RQ.ORPHAN_ROOT_CAUSE),
    ("orphan_transactions", audits.orphan_transactions, RQ.ORPHAN_TRANSACTIONS),
    ("revenue_reconciliation", audits.revenue_reconciliation, RQ.REVENUE_RECONCILIATION),
    ("imputation_audit", audits.imputation_audit, RQ.IMPUTATION_AUDIT),
    ("null_violations", audits.null_violations, RQ.NULL_VIOLATIONS),
    ("defect_profile", audits.defect_profile, RQ.DEFECT_PROFILE),
    ("duplicate_keys", audits.duplicate_keys, RQ.DUPLICATE_KEYS),
    ("catalog_conflicts", audits.catalog_conflicts, RQ.CATALOG_CONFLICTS),
    ("landing_file_audit", audits.landing_file_audit, RQ.LANDING_FILE_AUDIT),
    ("inventory_landing_audit", audits.inventory_landing_audit, RQ.INVENTORY_LANDING_AUDIT),
    ("late_restatement_report", audits.late_restatement_report, RQ.LATE_RESTATEMENT_REPORT),
    ("priced_sales_lines", audits.priced_sales_lines, RQ.PRICED_SALES_LINES),
    ("repair_prices", audits.repair_prices, RQ.REPAIR_PRICES),
    ("region_restricted_sales", access.region_restricted_sales, RQ.REGION_RESTRICTED_SALES),
]


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return write_feeds(spark, str(tmp_path_factory.mktemp("edge-sql")))


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_smallest_folder(spark, small, name, job, sql):
    assert_same_rows(job(spark, small).toPandas(), duck_over(small).sql(sql).df())


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_edge_feeds(spark, edge, name, job, sql):
    if name == "region_restricted_sales":
        got = access.region_restricted_sales(spark, edge, "West")
        sql = sql.replace("'Eastvale'", "'West'")
    else:
        got = job(spark, edge)
    assert_same_rows(got.toPandas(), duck_over(edge).sql(sql).df())


def test_region_view_follows_the_current_mart(spark, small, edge):
    view = access.region_restricted_sales(spark, small, "West")
    assert view.count() == 0
    gold.sales_performance_mart(spark, edge)
    rows = spark.table(access.REGION_VIEW).collect()
    assert {r.store_id for r in rows} == {2} and len(rows) == 2
