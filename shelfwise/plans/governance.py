"""Row filters and column masks published as views.

A stored view re-reads its source table on every query, so readers always
see the current mart; the filter or mask lives in the view, not in copies of
the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.tables import ensure_namespace, quote_name


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_region_view(spark: SparkSession, mart: str, view: str, region_name: str) -> DataFrame:
    """Create or replace a view of ``mart`` that shows one region's rows.

    The region compares exactly (case and blanks matter); rows of stores
    missing from the store list have no region and are never shown.
    """
    if "." in view:
        ensure_namespace(spark, view.rsplit(".", 1)[0])
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_name(view)} AS "
        f"SELECT * FROM {quote_name(mart)} WHERE region = {sql_string(region_name)}"
    )
    return spark.table(view)


def publish_masked_directory(spark: SparkSession, stores_table: str, view: str,
                             privileged_users: list[str]) -> DataFrame:
    """Create or replace a store directory view that masks sensitive columns
    for every reader whose ``current_user()`` is not privileged.

    Masking keeps the length of the text (upper-case letters become ``X``,
    lower-case ``x``, digits ``n``, everything else ``*``, so that scripts
    without case are hidden too) and cuts the opening date to its year.
    """
    if "." in view:
        ensure_namespace(spark, view.rsplit(".", 1)[0])
    users = ", ".join(sql_string(u) for u in privileged_users) or "NULL"
    allowed = f"current_user() IN ({users})"
    cols = {
        "store_name": f"CASE WHEN {allowed} THEN store_name ELSE mask(store_name, 'X', 'x', 'n', '*') END",
        "city": f"CASE WHEN {allowed} THEN city ELSE mask(city, 'X', 'x', 'n', '*') END",
        "opened_date": f"CASE WHEN {allowed} THEN opened_date ELSE trunc(opened_date, 'year') END",
    }
    select = ", ".join([
        "store_id", f"{cols['store_name']} AS store_name", f"{cols['city']} AS city", "region",
        "store_type", f"{cols['opened_date']} AS opened_date", "is_name_missing",
    ])
    spark.sql(f"CREATE OR REPLACE VIEW {quote_name(view)} AS SELECT {select} FROM {quote_name(stores_table)}")
    return spark.table(view)
