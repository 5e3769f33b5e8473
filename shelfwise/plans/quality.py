"""Data-quality reports on the raw, silver and gold tables.

Checks return DataFrames; an empty or all-passing result means the data is
clean. Wide counts over a fact are single aggregations with conditional
counts, so each report scans its input once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.money import MONEY, WIDE_MONEY
from shelfwise.functions.rows import utc_date
from shelfwise.operators.dedup import keep_first_per_key
from shelfwise.operators.integrity import (
    assertion,
    count_not_null_failures,
    count_relationship_failures,
    count_unique_failures,
    matched_flag,
    orphan_audit,
    orphan_key_counts,
)
from shelfwise.plans.bronze import TRANSACTION_COLUMNS, transaction_values
from shelfwise.plans.silver import SilverTables, dedup_transactions
from shelfwise.plans.summary import known, unknown


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def summary_assertions(summary: DataFrame, stores: DataFrame) -> list[DataFrame]:
    """The four assertions on a store-day summary, each a frame of one row."""
    return [
        assertion(count_unique_failures(summary, ["store_id", "summary_date"]),
                  "store_daily_summary", "unique_store_id_summary_date"),
        assertion(count_not_null_failures(summary, "store_id"), "store_daily_summary", "not_null_store_id"),
        assertion(count_relationship_failures(summary, stores, "store_id"),
                  "store_daily_summary", "relationship_store_id"),
        assertion(count_not_null_failures(summary, "summary_date"),
                  "store_daily_summary", "not_null_summary_date"),
    ]


def gold_assertions(summary: DataFrame, sales_mart: DataFrame, inventory_mart: DataFrame,
                    stores: DataFrame) -> DataFrame:
    """The ten published assertions, one row each with its failure count.

    NULL store ids pass relationship checks and count in the not-null ones;
    the unique check counts repeated (store_id, summary_date) combinations.
    """
    checks = summary_assertions(summary, stores)
    for model, mart in (("sales_performance_mart", sales_mart), ("inventory_status_mart", inventory_mart)):
        checks += [
            assertion(count_not_null_failures(mart, "store_id"), model, "not_null_store_id"),
            assertion(count_relationship_failures(mart, summary, "store_id"), model, "relationship_store_id"),
            assertion(count_not_null_failures(mart, "summary_date"), model, "not_null_summary_date"),
        ]
    return _union(checks)


def referential_integrity_check(silver: SilverTables) -> DataFrame:
    """Orphans on the four fact-to-dimension links after cleaning."""
    links = [
        (silver.transactions, "transactions", silver.products, "products", "product_id"),
        (silver.transactions, "transactions", silver.stores, "stores", "store_id"),
        (silver.inventory, "inventory", silver.products, "products", "product_id"),
        (silver.inventory, "inventory", silver.stores, "stores", "store_id"),
    ]
    return _union([orphan_audit(c, p, k, cn, pn) for c, cn, p, pn, k in links])


def orphan_product_keys(silver: SilverTables) -> DataFrame:
    """Product ids used by sales or stock that the cleaned catalog lacks."""
    return _union([
        orphan_key_counts(fact, silver.products, "product_id").select(
            F.lit(name).alias("fact"), "product_id", "orphan_rows")
        for name, fact in (("transactions", silver.transactions), ("inventory", silver.inventory))
    ])


def orphan_root_cause(orphans: DataFrame, bronze_products: DataFrame) -> DataFrame:
    """Whether cleaning removed an orphan's catalog row or it never existed."""
    ever = bronze_products.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    flagged = matched_flag(orphans.filter(F.col("product_id").isNotNull()), ever, "product_id", "__was")
    return flagged.select(
        "fact", "product_id",
        F.when(F.col("__was"), "removed_in_cleaning").otherwise("never_in_catalog").alias("cause"),
        "orphan_rows",
    )


def orphan_transactions(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Cleaned sale lines the summary leaves out, with the reason."""
    cols = [c for c in TRANSACTION_COLUMNS if c not in ("source_file", "landed_at")]
    return unknown(transactions, products).select(
        *cols,
        F.when(F.col("product_id").isNull(), "null_product").otherwise("unknown_product").alias("reason"),
    )


def revenue_reconciliation(transactions: DataFrame, products: DataFrame,
                           sales_mart: DataFrame) -> DataFrame:
    """One row proving mart totals equal the kept sale lines, and kept plus
    orphaned lines equal all lines.

    Lines and mart rows are stacked and reduced by one global aggregate, so
    there is no join between the two sides.
    """
    lines = matched_flag(transactions.select("product_id", "total_amount"), products, "product_id")
    stacked = lines.select(
        F.lit(True).alias("__line"), F.col("__matched"), "total_amount",
        F.lit(None).cast("bigint").alias("transaction_count"),
        F.lit(None).cast(MONEY).alias("total_revenue"),
    ).unionByName(sales_mart.select(
        F.lit(False).alias("__line"), F.lit(False).alias("__matched"),
        F.lit(None).cast(MONEY).alias("total_amount"), "transaction_count", "total_revenue",
    ))
    line, kept = F.col("__line"), F.col("__line") & F.col("__matched")
    orphan = F.col("__line") & ~F.col("__matched")

    def revenue(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("total_amount"))), F.lit(0)).cast(WIDE_MONEY)

    totals = stacked.agg(
        F.count(F.when(line, 1)).alias("input_lines"),
        F.count(F.when(kept, 1)).alias("kept_lines"),
        F.count(F.when(orphan, 1)).alias("orphan_lines"),
        F.coalesce(F.sum("transaction_count"), F.lit(0)).cast("bigint").alias("mart_transactions"),
        revenue(line).alias("input_revenue"),
        revenue(kept).alias("kept_revenue"),
        revenue(orphan).alias("orphan_revenue"),
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast(WIDE_MONEY).alias("mart_revenue"),
    )
    return totals.withColumn(
        "balanced",
        (F.col("kept_lines") == F.col("mart_transactions"))
        & (F.col("kept_revenue") == F.col("mart_revenue"))
        & (F.col("kept_lines") + F.col("orphan_lines") == F.col("input_lines"))
        & (F.col("kept_revenue") + F.col("orphan_revenue") == F.col("input_revenue")),
    )


def imputation_audit(bronze_transactions: DataFrame, tolerance: float = 0.0001) -> DataFrame:
    """Whether quantities filled from amount over price are whole numbers.

    Looks at deduplicated lines whose quantity is missing: those with an
    amount and a non-zero price are filled, the rest cannot be.
    """
    missing = dedup_transactions(bronze_transactions).filter(F.col("quantity").isNull())
    ratio = F.try_divide(F.col("total_amount"), F.col("unit_price"))
    deviation = F.abs(ratio - F.round(ratio, 0)).cast("double")
    filled = (F.col("total_amount").isNotNull() & F.col("unit_price").isNotNull()
              & (F.col("unit_price") != 0))
    return missing.agg(
        F.count(F.when(filled, 1)).alias("filled_rows"),
        F.count(F.when(~filled, 1)).alias("unfillable_rows"),
        F.count(F.when(filled & (deviation > tolerance), 1)).alias("non_whole_rows"),
        F.max(F.when(filled, deviation)).alias("max_deviation"),
    )


def quantity_null_violations(raw_transactions: DataFrame) -> DataFrame:
    """Raw sale lines whose quantity types to NULL, with the raw text."""
    typed = raw_transactions.select(
        *transaction_values(), F.col("quantity").cast("string").alias("raw_quantity")
    )
    return typed.filter(F.col("quantity").isNull()).select(
        "transaction_id", "store_id", "product_id", "transaction_date", "raw_quantity",
        "unit_price", "total_amount", "payment_method", "source_file", "landed_at",
    )


def _long(one_row: DataFrame, feed: str) -> DataFrame:
    """A one-row frame of named counts as (feed, measure, measure_value) rows."""
    measures = one_row.columns
    return one_row.select(*[F.col(c).cast("bigint").alias(c) for c in measures]).unpivot(
        [], measures, "measure", "measure_value"
    ).select(F.lit(feed).alias("feed"), "measure", "measure_value")


def _repeated(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Rows beyond the first per key (NULL equal to NULL), as a one-row frame."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias(name))


def _nulls(c: str) -> F.Column:
    return F.count(F.when(F.col(c).isNull(), 1)).alias(f"null_{c}")


def defect_profile(stores: DataFrame, products: DataFrame, transactions: DataFrame,
                   inventory: DataFrame) -> DataFrame:
    """Defects of each typed raw feed: rows, repeated keys, NULLs, negative
    values and date anomalies; all 21 measures, zeros included."""
    rows = F.count(F.lit(1)).alias("rows")

    def count_if(cond, name):
        return F.count(F.when(cond, 1)).alias(name)

    parts = [
        _long(stores.agg(rows, _nulls("store_name")), "stores"),
        _long(_repeated(stores, ["store_id"], "repeated_store_id"), "stores"),
        _long(products.agg(
            rows, _nulls("product_id"), F.count(F.when(F.col("price").isNull(), 1)).alias("null_price"),
            count_if(F.col("price") < 0, "negative_price"), count_if(F.col("price") == 0, "zero_price"),
            count_if(F.col("price_text").contains("Rp"), "currency_text")), "products"),
        _long(_repeated(products, ["product_id"], "repeated_product_id"), "products"),
        _long(transactions.agg(
            rows, _nulls("store_id"), _nulls("product_id"), _nulls("quantity"),
            count_if(F.col("unit_price") == 0, "zero_unit_price")), "transactions"),
        _long(_repeated(transactions, ["transaction_id"], "repeated_transaction_id"), "transactions"),
        _long(inventory.agg(
            rows, count_if(F.col("stock_qty") < 0, "negative_stock"),
            count_if(F.col("last_restock_date") > F.col("snapshot_date"), "restock_after_snapshot"),
            _nulls("last_restock_date")), "inventory"),
        _long(_repeated(inventory, ["store_id", "product_id", "snapshot_date"],
                        "repeated_snapshot_key"), "inventory"),
    ]
    return _union(parts)


def duplicate_keys(bronze_transactions: DataFrame) -> DataFrame:
    """Transaction ids on two or more raw lines, with how many copies, in how
    many files, and whether the copies disagree (NULL equal to NULL).

    One shuffle by transaction id; the copies of an id are few, so the
    distinct count of their business values stays small per key.
    """
    business = [c for c in TRANSACTION_COLUMNS
                if c not in ("transaction_id", "source_file", "landed_at")]
    content = F.struct(*[F.col(c) for c in business])
    grouped = bronze_transactions.filter(F.col("transaction_id").isNotNull()).groupBy(
        "transaction_id"
    ).agg(
        F.count(F.lit(1)).alias("copies"),
        F.size(F.collect_set("source_file")).cast("bigint").alias("files"),
        F.size(F.collect_set(content)).alias("__variants"),
    )
    return grouped.filter(F.col("copies") > 1).select(
        "transaction_id", "copies", "files", (F.col("__variants") > 1).alias("differing")
    )


def catalog_conflicts(bronze_products: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Products sent more than once with disagreeing name, category or price
    text, and the price of the copy cleaning kept."""
    variants = bronze_products.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct("product_name", "category", "price_text")).alias("variants"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ).filter(F.col("variants") > 1)
    kept = silver_products.select("product_id", F.col("price").alias("kept_price"))
    return variants.join(kept, "product_id", "left").select(
        "product_id", "copies", "variants", "min_price", "max_price", "kept_price"
    )


def _late(business_date: str) -> F.Column:
    """More than one day before the UTC date of ``landed_at``."""
    return F.datediff(utc_date("landed_at"), F.col(business_date)) > 1


def landing_file_audit(bronze_transactions: DataFrame) -> DataFrame:
    """Per landing file of sale lines: rows, distinct and re-delivered
    transactions, unreadable quantities, business-date range, late lines.

    Re-delivery is found with one shuffle by transaction id (each id's set of
    files is small) and then a small count per file.
    """
    stats = bronze_transactions.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("quantity").isNull(), 1)).alias("null_quantity"),
        F.min("transaction_date").alias("min_business_date"),
        F.max("transaction_date").alias("max_business_date"),
        F.count(F.when(_late("transaction_date"), 1)).alias("late_rows"),
    )
    files_per_id = bronze_transactions.filter(F.col("transaction_id").isNotNull()).groupBy(
        "transaction_id"
    ).agg(F.collect_set("source_file").alias("files"))
    per_file = files_per_id.select(
        F.explode("files").alias("source_file"), (F.size("files") > 1).alias("elsewhere")
    ).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("distinct_transactions"),
        F.count(F.when(F.col("elsewhere"), 1)).alias("repeated_elsewhere"),
    )
    out = stats.join(per_file, "source_file", "left")
    return out.select(
        "source_file", "landed_at", "row_count",
        F.coalesce("distinct_transactions", F.lit(0)).cast("bigint").alias("distinct_transactions"),
        F.coalesce("repeated_elsewhere", F.lit(0)).cast("bigint").alias("repeated_elsewhere"),
        "null_quantity", "min_business_date", "max_business_date", "late_rows",
    )


def inventory_landing_audit(bronze_inventory: DataFrame) -> DataFrame:
    """Per landed snapshot file: rows, stores counted, date range, rows
    repeated within the file and rows that arrived late."""
    cols = [c for c in bronze_inventory.columns if not c.startswith("_")]
    stats = bronze_inventory.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("store_id").alias("store_count"),
        F.min("snapshot_date").alias("min_snapshot_date"),
        F.max("snapshot_date").alias("max_snapshot_date"),
        F.count(F.when(_late("snapshot_date"), 1)).alias("late_rows"),
    )
    # Nearly every row is different: they are compared after the shuffle only, as a
    # partial count would hold every row of an input split in memory.
    different = keep_first_per_key(bronze_inventory.select(*cols), cols, [F.col("source_file")])
    counts = different.groupBy("source_file").agg(F.count(F.lit(1)).alias("different_rows"))
    return stats.join(counts, "source_file", "left").select(
        "source_file", "landed_at", "row_count", "store_count", "min_snapshot_date",
        "max_snapshot_date",
        F.coalesce(F.col("row_count") - F.col("different_rows"), F.lit(0)).alias("repeated_rows"), "late_rows",
    )


def late_restatement_report(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Per store-day with late lines: sales as first loaded next morning and
    as finally restated, and the revenue change.

    A line is on time when the UTC date of its landing is at most one day
    after its business date; silver lines are unique by id, so counts are
    distinct transactions.
    """
    on_time = F.coalesce(F.datediff(utc_date("landed_at"), F.col("transaction_date")) <= 1, F.lit(False))
    days = known(transactions, products).groupBy("store_id", "transaction_date").agg(
        F.count(F.when(on_time, F.col("transaction_id"))).alias("on_time_transactions"),
        F.coalesce(F.sum(F.when(on_time, F.col("total_amount"))), F.lit(0)).cast(MONEY)
        .alias("on_time_revenue"),
        F.count("transaction_id").alias("final_transactions"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY).alias("final_revenue"),
        F.count(F.when(~on_time, 1)).alias("late_lines"),
    )
    return days.filter(F.col("late_lines") > 0).withColumn(
        "revenue_change", (F.col("final_revenue") - F.col("on_time_revenue")).cast(MONEY)
    )


def priced_sales_lines(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Known sale lines repriced from the catalog, with the gaps."""
    catalog = products.select("product_id", F.col("price").alias("catalog_price"))
    lines = transactions.join(catalog, "product_id", "inner")
    repriced = F.round(F.col("quantity") * F.col("catalog_price"), 2).cast(MONEY)
    return lines.select(
        "transaction_id", "store_id", "product_id", "quantity", "unit_price", "catalog_price",
        "total_amount", repriced.alias("repriced_amount"),
    ).select(
        "*", (F.col("total_amount") - F.col("repriced_amount")).cast(MONEY).alias("amount_gap"),
        (F.col("unit_price") != F.col("catalog_price")).alias("price_differs"),
    )


# DuckDB statements of the reports over the typed, silver and gold CTEs, for tests.
GOLD_ASSERTIONS_SQL = """
SELECT 'store_daily_summary' AS model, 'unique_store_id_summary_date' AS check_name,
       (SELECT count(*) FROM (SELECT store_id, summary_date FROM store_daily_summary
                              GROUP BY ALL HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'store_daily_summary', 'not_null_store_id',
       (SELECT count(*) FROM store_daily_summary WHERE store_id IS NULL)
UNION ALL SELECT 'store_daily_summary', 'relationship_store_id',
       (SELECT count(*) FROM store_daily_summary WHERE store_id IS NOT NULL
          AND store_id NOT IN (SELECT store_id FROM silver_stores WHERE store_id IS NOT NULL))
UNION ALL SELECT 'store_daily_summary', 'not_null_summary_date',
       (SELECT count(*) FROM store_daily_summary WHERE summary_date IS NULL)
UNION ALL SELECT 'sales_performance_mart', 'not_null_store_id',
       (SELECT count(*) FROM sales_performance_mart WHERE store_id IS NULL)
UNION ALL SELECT 'sales_performance_mart', 'relationship_store_id',
       (SELECT count(*) FROM sales_performance_mart WHERE store_id IS NOT NULL
          AND store_id NOT IN (SELECT store_id FROM store_daily_summary WHERE store_id IS NOT NULL))
UNION ALL SELECT 'sales_performance_mart', 'not_null_summary_date',
       (SELECT count(*) FROM sales_performance_mart WHERE summary_date IS NULL)
UNION ALL SELECT 'inventory_status_mart', 'not_null_store_id',
       (SELECT count(*) FROM inventory_status_mart WHERE store_id IS NULL)
UNION ALL SELECT 'inventory_status_mart', 'relationship_store_id',
       (SELECT count(*) FROM inventory_status_mart WHERE store_id IS NOT NULL
          AND store_id NOT IN (SELECT store_id FROM store_daily_summary WHERE store_id IS NOT NULL))
UNION ALL SELECT 'inventory_status_mart', 'not_null_summary_date',
       (SELECT count(*) FROM inventory_status_mart WHERE summary_date IS NULL)"""

GOLD_ASSERTIONS_RESULT_SQL = """
SELECT model, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM ({checks})""".format(checks=GOLD_ASSERTIONS_SQL)

_ORPHAN_AUDIT_TEMPLATE = """
SELECT '{child}' AS child, '{parent}' AS parent, '{key}' AS key_column,
       count(*) AS child_rows,
       count(*) FILTER (WHERE NOT coalesce(m, false)) AS orphan_rows,
       count(*) FILTER (WHERE {key} IS NULL) AS null_key_rows,
       count(DISTINCT {key}) FILTER (WHERE NOT coalesce(m, false)) AS orphan_keys,
       CASE WHEN count(*) > 0 THEN
         CAST(count(*) FILTER (WHERE NOT coalesce(m, false)) AS DOUBLE) / count(*) END AS orphan_rate
FROM (SELECT c.{key}, p.m FROM {child_table} c
      LEFT JOIN (SELECT DISTINCT {key}, true AS m FROM {parent_table} WHERE {key} IS NOT NULL) p
        ON c.{key} = p.{key})"""

REFERENTIAL_INTEGRITY_CHECK_SQL = "\nUNION ALL\n".join(
    _ORPHAN_AUDIT_TEMPLATE.format(child=c, parent=p, key=k, child_table=ct, parent_table=pt)
    for c, ct, p, pt, k in [
        ("transactions", "silver_transactions", "products", "silver_products", "product_id"),
        ("transactions", "silver_transactions", "stores", "silver_stores", "store_id"),
        ("inventory", "silver_inventory", "products", "silver_products", "product_id"),
        ("inventory", "silver_inventory", "stores", "silver_stores", "store_id"),
    ]
)

ORPHAN_PRODUCT_KEYS_SQL = """
SELECT 'transactions' AS fact, product_id, count(*) AS orphan_rows FROM silver_transactions t
WHERE NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.product_id = t.product_id) GROUP BY ALL
UNION ALL
SELECT 'inventory' AS fact, product_id, count(*) AS orphan_rows FROM silver_inventory i
WHERE NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.product_id = i.product_id) GROUP BY ALL"""

ORPHAN_ROOT_CAUSE_SQL = """
SELECT fact, product_id,
       CASE WHEN product_id IN (SELECT product_id FROM typed_products WHERE product_id IS NOT NULL)
            THEN 'removed_in_cleaning' ELSE 'never_in_catalog' END AS cause, orphan_rows
FROM ({orphans}) WHERE product_id IS NOT NULL""".format(orphans=ORPHAN_PRODUCT_KEYS_SQL)

ORPHAN_TRANSACTIONS_SQL = """
SELECT transaction_id, store_id, product_id, transaction_date, quantity, unit_price, total_amount,
       payment_method,
       CASE WHEN product_id IS NULL THEN 'null_product' ELSE 'unknown_product' END AS reason
FROM silver_transactions t
WHERE NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.product_id = t.product_id)"""

REVENUE_RECONCILIATION_SQL = """
SELECT *, kept_lines = mart_transactions AND kept_revenue = mart_revenue
          AND kept_lines + orphan_lines = input_lines
          AND kept_revenue + orphan_revenue = input_revenue AS balanced
FROM (SELECT count(*) AS input_lines,
             count(*) FILTER (WHERE k) AS kept_lines,
             count(*) FILTER (WHERE NOT k) AS orphan_lines,
             (SELECT CAST(coalesce(sum(transaction_count), 0) AS BIGINT)
                FROM sales_performance_mart) AS mart_transactions,
             CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS input_revenue,
             CAST(coalesce(sum(total_amount) FILTER (WHERE k), 0) AS DECIMAL(20,2)) AS kept_revenue,
             CAST(coalesce(sum(total_amount) FILTER (WHERE NOT k), 0) AS DECIMAL(20,2)) AS orphan_revenue,
             (SELECT CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(20,2))
                FROM sales_performance_mart) AS mart_revenue
      FROM (SELECT total_amount,
                   product_id IN (SELECT product_id FROM silver_products WHERE product_id IS NOT NULL)
                   IS TRUE AS k
            FROM silver_transactions))"""

IMPUTATION_AUDIT_SQL = """
SELECT count(*) FILTER (WHERE f) AS filled_rows,
       count(*) FILTER (WHERE NOT f) AS unfillable_rows,
       count(*) FILTER (WHERE f AND dev > 0.0001) AS non_whole_rows,
       max(dev) FILTER (WHERE f) AS max_deviation
FROM (SELECT total_amount IS NOT NULL AND unit_price IS NOT NULL AND unit_price <> 0 AS f,
             CASE WHEN unit_price <> 0 THEN
               abs(CAST(total_amount AS DOUBLE) / CAST(unit_price AS DOUBLE)
                   - round(CAST(total_amount AS DOUBLE) / CAST(unit_price AS DOUBLE))) END AS dev
      FROM ranked_transactions WHERE rn = 1 AND quantity IS NULL)"""

NULL_VIOLATIONS_SQL = """
SELECT transaction_id, store_id, product_id, transaction_date, raw_quantity, unit_price,
       total_amount, payment_method, source_file, landed_at
FROM typed_transactions WHERE quantity IS NULL"""

DEFECT_PROFILE_SQL = """
SELECT 'stores' AS feed, 'rows' AS measure, count(*) AS measure_value FROM typed_stores
UNION ALL SELECT 'stores', 'null_store_name', count(*) FILTER (WHERE store_name IS NULL) FROM typed_stores
UNION ALL SELECT 'stores', 'repeated_store_id', coalesce(sum(n - 1), 0)
  FROM (SELECT count(*) AS n FROM typed_stores GROUP BY store_id)
UNION ALL SELECT 'products', 'rows', count(*) FROM typed_products
UNION ALL SELECT 'products', 'repeated_product_id', coalesce(sum(n - 1), 0)
  FROM (SELECT count(*) AS n FROM typed_products GROUP BY product_id)
UNION ALL SELECT 'products', 'null_product_id', count(*) FILTER (WHERE product_id IS NULL) FROM typed_products
UNION ALL SELECT 'products', 'null_price', count(*) FILTER (WHERE price IS NULL) FROM typed_products
UNION ALL SELECT 'products', 'negative_price', count(*) FILTER (WHERE price < 0) FROM typed_products
UNION ALL SELECT 'products', 'zero_price', count(*) FILTER (WHERE price = 0) FROM typed_products
UNION ALL SELECT 'products', 'currency_text', count(*) FILTER (WHERE contains(price_text, 'Rp'))
  FROM typed_products
UNION ALL SELECT 'transactions', 'rows', count(*) FROM typed_transactions
UNION ALL SELECT 'transactions', 'repeated_transaction_id', coalesce(sum(n - 1), 0)
  FROM (SELECT count(*) AS n FROM typed_transactions GROUP BY transaction_id)
UNION ALL SELECT 'transactions', 'null_store_id', count(*) FILTER (WHERE store_id IS NULL)
  FROM typed_transactions
UNION ALL SELECT 'transactions', 'null_product_id', count(*) FILTER (WHERE product_id IS NULL)
  FROM typed_transactions
UNION ALL SELECT 'transactions', 'null_quantity', count(*) FILTER (WHERE quantity IS NULL)
  FROM typed_transactions
UNION ALL SELECT 'transactions', 'zero_unit_price', count(*) FILTER (WHERE unit_price = 0)
  FROM typed_transactions
UNION ALL SELECT 'inventory', 'rows', count(*) FROM typed_inventory
UNION ALL SELECT 'inventory', 'repeated_snapshot_key', coalesce(sum(n - 1), 0)
  FROM (SELECT count(*) AS n FROM typed_inventory GROUP BY store_id, product_id, snapshot_date)
UNION ALL SELECT 'inventory', 'negative_stock', count(*) FILTER (WHERE stock_qty < 0) FROM typed_inventory
UNION ALL SELECT 'inventory', 'restock_after_snapshot',
  count(*) FILTER (WHERE last_restock_date > snapshot_date) FROM typed_inventory
UNION ALL SELECT 'inventory', 'null_last_restock_date',
  count(*) FILTER (WHERE last_restock_date IS NULL) FROM typed_inventory"""

DEFECT_PROFILE_RESULT_SQL = """
SELECT feed, measure, CAST(measure_value AS BIGINT) AS measure_value
FROM ({profile})""".format(profile=DEFECT_PROFILE_SQL)

DUPLICATE_KEYS_SQL = """
SELECT transaction_id, count(*) AS copies, count(DISTINCT source_file) AS files,
       count(DISTINCT (store_id, product_id, transaction_date, quantity, unit_price, total_amount,
                       payment_method)) > 1 AS differing
FROM typed_transactions WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1"""

CATALOG_CONFLICTS_SQL = """
SELECT v.product_id, copies, variants, min_price, max_price, p.price AS kept_price
FROM (SELECT product_id, count(*) AS copies,
             count(DISTINCT (product_name, category, price_text)) AS variants,
             min(price) AS min_price, max(price) AS max_price
      FROM typed_products WHERE product_id IS NOT NULL GROUP BY ALL) v
LEFT JOIN silver_products p ON v.product_id = p.product_id
WHERE variants > 1"""

LANDING_FILE_AUDIT_SQL = """
SELECT s.source_file, landed_at, row_count,
       CAST(coalesce(d.distinct_transactions, 0) AS BIGINT) AS distinct_transactions,
       CAST(coalesce(d.repeated_elsewhere, 0) AS BIGINT) AS repeated_elsewhere,
       null_quantity, min_business_date, max_business_date, late_rows
FROM (SELECT source_file, max(landed_at) AS landed_at, count(*) AS row_count,
             count(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
             min(transaction_date) AS min_business_date, max(transaction_date) AS max_business_date,
             count(*) FILTER (WHERE CAST(timezone('UTC', landed_at) AS DATE) - transaction_date > 1)
               AS late_rows
      FROM typed_transactions GROUP BY ALL) s
LEFT JOIN (SELECT source_file, count(*) AS distinct_transactions,
                  count(*) FILTER (WHERE nfiles > 1) AS repeated_elsewhere
           FROM (SELECT DISTINCT transaction_id, source_file,
                        count(DISTINCT source_file) OVER (PARTITION BY transaction_id) AS nfiles
                 FROM typed_transactions WHERE transaction_id IS NOT NULL)
           GROUP BY ALL) d ON s.source_file = d.source_file"""

INVENTORY_LANDING_AUDIT_SQL = """
SELECT s.source_file, landed_at, row_count, store_count, min_snapshot_date, max_snapshot_date,
       CAST(coalesce(r.repeated_rows, 0) AS BIGINT) AS repeated_rows, late_rows
FROM (SELECT source_file, max(landed_at) AS landed_at, count(*) AS row_count,
             count(DISTINCT store_id) AS store_count,
             min(snapshot_date) AS min_snapshot_date, max(snapshot_date) AS max_snapshot_date,
             count(*) FILTER (WHERE CAST(timezone('UTC', landed_at) AS DATE) - snapshot_date > 1)
               AS late_rows
      FROM typed_inventory GROUP BY ALL) s
LEFT JOIN (SELECT source_file, sum(n - 1) AS repeated_rows
           FROM (SELECT source_file, count(*) AS n FROM typed_inventory
                 GROUP BY store_id, product_id, snapshot_date, stock_qty, reorder_point,
                          last_restock_date, source_file, landed_at)
           GROUP BY ALL) r ON s.source_file = r.source_file"""

LATE_RESTATEMENT_REPORT_SQL = """
SELECT *, CAST(final_revenue - on_time_revenue AS DECIMAL(18,2)) AS revenue_change
FROM (SELECT store_id, transaction_date,
             count(DISTINCT transaction_id) FILTER (WHERE ot) AS on_time_transactions,
             CAST(coalesce(sum(total_amount) FILTER (WHERE ot), 0) AS DECIMAL(18,2)) AS on_time_revenue,
             count(DISTINCT transaction_id) AS final_transactions,
             CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS final_revenue,
             count(*) FILTER (WHERE NOT ot) AS late_lines
      FROM (SELECT *, coalesce(CAST(timezone('UTC', landed_at) AS DATE) - transaction_date <= 1,
                               false) AS ot
            FROM silver_transactions
            WHERE product_id IN (SELECT product_id FROM silver_products))
      GROUP BY ALL)
WHERE late_lines > 0"""

PRICED_SALES_LINES_SQL = """
SELECT transaction_id, store_id, t.product_id, quantity, unit_price, p.price AS catalog_price,
       total_amount, CAST(quantity * p.price AS DECIMAL(18,2)) AS repriced_amount,
       CAST(total_amount - CAST(quantity * p.price AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS amount_gap,
       unit_price <> p.price AS price_differs
FROM silver_transactions t JOIN silver_products p ON t.product_id = p.product_id"""
