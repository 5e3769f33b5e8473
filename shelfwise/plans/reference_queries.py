"""Whole DuckDB statements of the queries, composed from the reference CTEs
that sit beside each plan. Each runs over views named like the raw feeds
(``stores``, ``products``, ``pos_transactions``, ``inventory_snapshots``)
and states what the Spark plan of the same name returns; tests compare the
two."""

from __future__ import annotations

from shelfwise.plans import marts as M
from shelfwise.plans import pricing as P
from shelfwise.plans import quality as Q
from shelfwise.plans import reports as R
from shelfwise.plans import stock as K
from shelfwise.plans import summary as G
from shelfwise.plans.silver import INVENTORY_STRICT_SQL, SILVER_CTES_SQL

GOLD_CTES_SQL = ",".join([SILVER_CTES_SQL, G.SUMMARY_CTE_SQL, M.SALES_MART_CTE_SQL,
                          M.INVENTORY_MART_CTE_SQL])


def _gold(select: str) -> str:
    return "WITH " + GOLD_CTES_SQL + "\n" + select


def _silver(select: str) -> str:
    return "WITH " + SILVER_CTES_SQL + "\n" + select


STORE_DAILY_SUMMARY = _gold("SELECT * FROM store_daily_summary")
SALES_PERFORMANCE_MART = _gold("SELECT * FROM sales_performance_mart")
INVENTORY_STATUS_MART = _gold("SELECT * FROM inventory_status_mart")
MART_PREVIEW = _gold(M.MART_PREVIEW_SQL)
STORE_DAILY_SUMMARY_STRICT = ("WITH " + SILVER_CTES_SQL + "," + G.STRICT_SUMMARY_CTE_SQL
                              + "\nSELECT * FROM store_daily_summary_strict")
STORE_DAILY_SUMMARY_REPAIRED = (
    "WITH " + SILVER_CTES_SQL + "," + P.REPAIRED_PRODUCTS_SQL + ","
    + G.SUMMARY_CTE_TEMPLATE.format(name="store_daily_summary_repaired",
                                    products="repaired_products", inventory="silver_inventory")
    + "\nSELECT * FROM store_daily_summary_repaired")
STORE_DAILY_SUMMARY_UNFLAGGED = ("WITH " + SILVER_CTES_SQL + "," + G.UNFLAGGED_SUMMARY_CTE_SQL
                                 + "\nSELECT * FROM store_daily_summary_unflagged")
GOLD_ASSERTIONS = _gold(Q.GOLD_ASSERTIONS_RESULT_SQL)
REGION_DAILY_SALES = _gold(R.REGION_DAILY_SALES_SQL)
WEEKLY_STORE_SALES = _gold(R.WEEKLY_STORE_SALES_SQL)
TOP_STORES_BY_REVENUE = _gold(R.TOP_STORES_BY_REVENUE_SQL)
STORE_REVENUE_ROLLING_7D = _gold(R.STORE_REVENUE_ROLLING_7D_SQL)
PAYMENT_METHOD_MIX = _silver(R.PAYMENT_METHOD_MIX_SQL)
PRODUCT_DAILY_SALES = _silver(R.PRODUCT_DAILY_SALES_SQL)
CATEGORY_DAILY_SALES = _silver(R.CATEGORY_DAILY_SALES_SQL)
CHAIN_DAILY_KPIS = _gold(R.CHAIN_DAILY_KPIS_SQL)
LOW_STOCK_ITEMS_LATEST = _silver(K.LOW_STOCK_ITEMS_LATEST_SQL)
LOW_STOCK_STREAKS = _silver(K.LOW_STOCK_STREAKS_SQL)
INVENTORY_SNAPSHOT_GAPS = _silver(K.INVENTORY_SNAPSHOT_GAPS_SQL)
SALES_VS_STOCK_DAILY = _silver(K.SALES_VS_STOCK_DAILY_SQL)
SALES_OF_UNCARRIED_PRODUCTS = _silver(K.SALES_OF_UNCARRIED_PRODUCTS_SQL)
REFERENTIAL_INTEGRITY_CHECK = _silver(Q.REFERENTIAL_INTEGRITY_CHECK_SQL)
ORPHAN_PRODUCT_KEYS = _silver(Q.ORPHAN_PRODUCT_KEYS_SQL)
ORPHAN_ROOT_CAUSE = _silver(Q.ORPHAN_ROOT_CAUSE_SQL)
ORPHAN_TRANSACTIONS = _silver(Q.ORPHAN_TRANSACTIONS_SQL)
REVENUE_RECONCILIATION = _gold(Q.REVENUE_RECONCILIATION_SQL)
IMPUTATION_AUDIT = _silver(Q.IMPUTATION_AUDIT_SQL)
NULL_VIOLATIONS = _silver(Q.NULL_VIOLATIONS_SQL)
DEFECT_PROFILE = _silver(Q.DEFECT_PROFILE_RESULT_SQL)
DUPLICATE_KEYS = _silver(Q.DUPLICATE_KEYS_SQL)
CATALOG_CONFLICTS = _silver(Q.CATALOG_CONFLICTS_SQL)
LANDING_FILE_AUDIT = _silver(Q.LANDING_FILE_AUDIT_SQL)
INVENTORY_LANDING_AUDIT = _silver(Q.INVENTORY_LANDING_AUDIT_SQL)
LATE_RESTATEMENT_REPORT = _silver(Q.LATE_RESTATEMENT_REPORT_SQL)
PRICED_SALES_LINES = _silver(Q.PRICED_SALES_LINES_SQL)
REPAIR_PRICES = _silver(P.REPAIR_PRICES_SQL)
INVENTORY_STRICT = INVENTORY_STRICT_SQL
REGION_RESTRICTED_SALES = _gold("SELECT * FROM sales_performance_mart WHERE region = 'Eastvale'")
BRONZE_REFRESH = _silver("""
SELECT 'stores' AS table_name, count(*) AS source_rows, count(*) AS stored_rows, 'OK' AS status
FROM typed_stores
UNION ALL SELECT 'products', count(*), count(*), 'OK' FROM typed_products
UNION ALL SELECT 'transactions', count(*), count(*), 'OK' FROM typed_transactions
UNION ALL SELECT 'inventory', count(*), count(*), 'OK' FROM typed_inventory""")
SILVER_REFRESH = _silver("""
SELECT 'stg_stores' AS table_name, (SELECT count(*) FROM typed_stores) AS bronze_rows,
       (SELECT count(*) FROM silver_stores) AS silver_rows,
       (SELECT count(*) FROM typed_stores) - (SELECT count(*) FROM silver_stores) AS removed_rows
UNION ALL SELECT 'stg_products', (SELECT count(*) FROM typed_products),
       (SELECT count(*) FROM silver_products),
       (SELECT count(*) FROM typed_products) - (SELECT count(*) FROM silver_products)
UNION ALL SELECT 'stg_transactions', (SELECT count(*) FROM typed_transactions),
       (SELECT count(*) FROM silver_transactions),
       (SELECT count(*) FROM typed_transactions) - (SELECT count(*) FROM silver_transactions)
UNION ALL SELECT 'stg_inventory', (SELECT count(*) FROM typed_inventory),
       (SELECT count(*) FROM silver_inventory),
       (SELECT count(*) FROM typed_inventory) - (SELECT count(*) FROM silver_inventory)""")
FULL_REFRESH = GOLD_ASSERTIONS
