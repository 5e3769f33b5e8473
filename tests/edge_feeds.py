"""A tiny hand-made set of the four raw feeds with worked-out results.

Every row is invented for the tests: a store without a name, a store whose
only sale is an orphan, a catalog resend with untidy text, a negative price,
a price written as currency text, sale-line copies that differ, a missing
quantity, a half-cent average, a sale by an unlisted store, and snapshots at
both comparison boundaries with a backorder anomaly and a missing restock
date.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

D = dt.date
T = dt.datetime

STORES = [
    (1, "North Shop", "Alder", "East", "flagship", D(2020, 1, 15)),
    (2, None, "Birch", "West", "kiosk", D(2021, 6, 1)),
    (3, "Quiet Shop", "Cedar", "West", "regular", D(2022, 3, 10)),
]
STORES_SCHEMA = ("store_id bigint, store_name string, city string, region string, "
                 "store_type string, opened_date date")

PRODUCTS = [
    ("10", "Tea", " hot DRINKS ", "2.5"),
    ("10", "Tea", " hot DRINKS ", "2.5"),
    ("11", "Soap", "home care", "-4.0"),
    ("12", "Lamp", "Home Care", "Rp 1,200"),
    ("13", "Mint", "Sweets", "0.01"),
]
PRODUCTS_SCHEMA = "product_id string, product_name string, category string, unit_price string"

A = "landing/pos/20240102/pos_0.csv"
B = "landing/pos/20240103/pos_0.csv"
AT_A = T(2024, 1, 2, 1, 0, tzinfo=dt.timezone.utc)
AT_B = T(2024, 1, 3, 1, 0, tzinfo=dt.timezone.utc)
TRANSACTIONS = [
    (1, 1, 10, D(2024, 1, 1), "2.0", 2.5, 5.0, "cash", A, AT_A),
    (1, 1, 10, D(2024, 1, 1), None, 2.5, 5.0, "cash", B, AT_B),
    (2, 1, 11, D(2024, 1, 1), None, 4.0, 12.0, "debit", A, AT_A),
    (3, 1, 12, D(2024, 1, 1), "1.0", 1200.0, 1200.0, "cash", A, AT_A),
    (4, 2, 10, D(2024, 1, 2), "1.0", 2.5, 2.5, "qris", B, AT_B),
    (5, 2, 13, D(2024, 1, 2), "1.0", 0.01, 0.01, "cash", B, AT_B),
    (6, 9, 10, D(2024, 1, 2), "1.0", 2.5, 2.5, "cash", B, AT_B),
    (7, 3, 12, D(2024, 1, 2), "1.0", 1200.0, 1200.0, "debit", B, AT_B),
]
TRANSACTIONS_SCHEMA = ("transaction_id bigint, store_id bigint, product_id bigint, "
                       "transaction_date date, quantity string, unit_price double, "
                       "total_amount double, payment_method string, source_file string, "
                       "landed_at timestamp")

S = "landing/inventory/20240102/snapshot_0.csv"
INVENTORY = [
    (1, 10, D(2024, 1, 1), 20, 20, D(2024, 1, 1), S, AT_A),
    (1, 11, D(2024, 1, 1), -5, 10, D(2024, 1, 3), S, AT_A),
    (1, 12, D(2024, 1, 1), 50, 10, D(2023, 12, 30), S, AT_A),
    (2, 10, D(2024, 1, 1), 100, 15, None, S, AT_A),
]
INVENTORY_SCHEMA = ("store_id bigint, product_id bigint, snapshot_date date, stock_qty int, "
                    "reorder_point int, last_restock_date date, source_file string, "
                    "landed_at timestamp")

# (store, name, date, transactions, units, revenue, stock, low, anomalies, average, restock)
EXPECTED_SUMMARY = [
    (1, "North Shop", D(2024, 1, 1), 2, 5, "17.00", 15, 2, 1, "8.50", True),
    (2, "Unknown", D(2024, 1, 1), 0, 0, "0.00", 100, 0, 0, None, False),
    (2, "Unknown", D(2024, 1, 2), 2, 2, "2.51", 0, 0, 0, "1.26", False),
    (9, None, D(2024, 1, 2), 1, 1, "2.50", 0, 0, 0, "2.50", False),
]


def write_feeds(spark: SparkSession, folder: str) -> str:
    """Write the four feeds as Parquet tables under ``folder``."""
    for name, rows, schema in [
        ("stores", STORES, STORES_SCHEMA),
        ("products", PRODUCTS, PRODUCTS_SCHEMA),
        ("pos_transactions", TRANSACTIONS, TRANSACTIONS_SCHEMA),
        ("inventory_snapshots", INVENTORY, INVENTORY_SCHEMA),
    ]:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
