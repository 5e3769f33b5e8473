"""The sister chain's feeds, cleaned by the same rules as our own.

They come as CSV lines numbered by ``record_id``, without landing times, so the
earliest line takes the place of the earliest landing where copies tie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import flag_later_than, impute_ratio
from shelfwise.operators.dedup import keep_first_per_key, keep_fullest_per_key
from shelfwise.plans.silver import SilverTables, silver_products, silver_stores
from shelfwise.sources.csv import FEEDS

RECORD = "record_id"
#: Without these values a line belongs to no store-day.
REQUIRED = {"transactions": ["transaction_id", "store_id", "transaction_date"], "inventory": ["store_id", "snapshot_date"]}


def lacking(feed: str) -> Column:
    """The required columns of a line that are NULL, as text; empty if none is."""
    return F.concat_ws(", ", *[F.when(F.col(name).isNull(), name) for name in REQUIRED[feed]])


def lines_set_aside(typed: dict[str, DataFrame]) -> DataFrame:
    """Sale lines and stock counts that no store-day can take, each with its reason."""
    sales, stock = (typed[feed].select(F.lit(feed).alias("feed"), RECORD, F.concat(F.lit("no "), lacking(feed)).alias("reason"))
                    .filter(lacking(feed) != "") for feed in REQUIRED)
    return sales.union(stock)


def clean_sister_feeds(typed: dict[str, DataFrame]) -> SilverTables:
    """Cleaned tables from typed lines of the four feeds. Lines that are set aside
    take no part; repeated stock counts all stay."""
    sales, stock = (typed[feed].dropna(subset=REQUIRED[feed]) for feed in REQUIRED)
    return SilverTables(
        stores=silver_stores(keep_first_per_key(typed["stores"], ["store_id"], [F.col(RECORD).asc()])),
        products=silver_products(typed["products"]),
        transactions=impute_ratio(keep_fullest_per_key(sales, ["transaction_id"], list(FEEDS["transactions"]), [F.col(RECORD).asc()]),
                                  "quantity", "total_amount", "unit_price"),
        inventory=flag_later_than(stock, "last_restock_date", "snapshot_date", "is_backorder_anomaly"),
    )
