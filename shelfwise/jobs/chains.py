"""One store-day summary of both chains."""

from __future__ import annotations

from dataclasses import fields
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.jobs import layers
from shelfwise.plans.chains import RECORD, clean_sister_feeds, lines_set_aside
from shelfwise.plans.quality import summary_assertions
from shelfwise.plans.silver import SilverTables
from shelfwise.plans.summary import store_daily_summary
from shelfwise.sources.csv import FEEDS, split_records, type_csv
from shelfwise.sources.feeds import CSV_RECORDS, read_feed
from shelfwise.sources.tables import replace_table

SET_ASIDE = "bronze.sister_set_aside"
SUMMARY = "sales.two_chain_daily_summary"
CHECKS = "sales.two_chain_assertions"


def stored_table(rows: DataFrame, name: str) -> DataFrame:
    replace_table(rows, name, keep_schema=False)
    return rows.sparkSession.table(name)


def refresh_sister_chain(records: DataFrame) -> SilverTables:
    """Store the typed and cleaned tables of the sister chain's CSV lines, and those
    lines that are set aside; returns the cleaned tables."""
    at, lines = datetime.now(timezone.utc), records.filter("line_no > 1")
    typed = {feed: stored_table(type_csv(split_records(lines.filter(F.col("feed") == feed), feed, (RECORD,)), feed, at, (RECORD,)),
                                f"bronze.sister_{feed}") for feed in FEEDS}
    stored_table(lines_set_aside(typed), SET_ASIDE)
    cleaned = clean_sister_feeds(typed)
    return SilverTables(**{f.name: stored_table(getattr(cleaned, f.name), f"silver.sister_{f.name}") for f in fields(cleaned)})


def two_chain_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize both chains by store and day in ``sales.two_chain_daily_summary``.

    Each chain is cleaned and joined by itself, so equal ids never meet. The
    assertions on each chain's summary go to ``sales.two_chain_assertions``. Every
    table is replaced, so a rerun gives the same rows.
    """
    own = layers.silver(spark, folder)
    chains = {"own": own, "sister": refresh_sister_chain(read_feed(spark, folder, CSV_RECORDS))}
    both = stored_table(reduce(DataFrame.unionByName, [
        store_daily_summary(silver).select(F.lit(chain).alias("chain"), "*") for chain, silver in chains.items()]), SUMMARY)
    stored_table(reduce(DataFrame.union, [
        check.select(F.lit(chain).alias("chain"), "*") for chain, silver in chains.items()
        for check in summary_assertions(both.filter(F.col("chain") == chain), silver.stores)]), CHECKS)
    return both
