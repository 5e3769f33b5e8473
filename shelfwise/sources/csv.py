"""CSV landing lines, bound to columns by position.

Landing CSV files carry a header, but its names vary, so fields bind to the
feed's columns by their place. Every field is first split off as text and then
typed; what does not fit its type becomes NULL and never stops a load.
"""

from __future__ import annotations

import re
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.money import MONEY
from shelfwise.sources.lineage import INGESTED_AT, SOURCE_FILE, load_time

FEEDS = {
    "stores": {"store_id": "bigint", "store_name": "string", "city": "string", "region": "string",
               "store_type": "string", "opened_date": "date"},
    "products": {"product_id": "bigint", "product_name": "string", "category": "string", "price": MONEY},
    "transactions": {"transaction_id": "bigint", "store_id": "bigint", "product_id": "bigint",
                     "transaction_date": "date", "quantity": "int", "unit_price": MONEY,
                     "total_amount": MONEY, "payment_method": "string"},
    "inventory": {"store_id": "bigint", "product_id": "bigint", "snapshot_date": "date", "stock_qty": "int",
                  "reorder_point": "int", "last_restock_date": "date"},
}
#: A doubled quote inside quotes is one quote; a backslash is plain text.
OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
FORMS = {
    "bigint": r"^([+-]?[0-9]+)(\.0+)?\z",
    "int": r"^([+-]?[0-9]+)(\.0+)?\z",
    MONEY: r"^([+-]?[0-9]+(\.[0-9]{1,2})?)\z",
    "date": r"^([0-9]{4}-[0-9]{2}-[0-9]{2})\z",
}

#: A field in quotes, up to the line's end if they are never closed, or a plain one.
FIELD = re.compile(r'(?:^|,)(?:"([^"]*(?:""[^"]*)*)(?:"(?=,|\Z)|\Z)|([^,]*))')


def fields_of(record: str) -> list[str]:
    """All fields of a line, however many and however long."""
    return [found[1].replace('""', '"') if found[1] is not None else found[2] for found in FIELD.finditer(record)]


@F.arrow_udf(T.ArrayType(T.StringType()))
def every_field(records: pa.Array) -> pa.Array:
    """The fields of each line as written, surplus ones included."""
    return pa.array([fields_of(record) if record is not None else None for record in records.to_pylist()], pa.list_(pa.string()))


def rejected_values(records: DataFrame) -> DataFrame:
    """Every value of CSV landing lines (record_id, feed, source_file, line_no,
    record) that the typed load loses: record_id, field_no from 1, source_file,
    line_no, column_name, raw_text and problem.

    ``unreadable`` text does not fit its column, ``missing`` fields lie behind the
    line's end and ``surplus`` ones behind the feed's last column. An empty field
    within the line is no problem. Header lines are left out.
    """
    lines = records.filter(F.col("line_no") > 1).withColumn("fields", every_field("record"))
    surplus = F.lit("surplus")

    def problems(columns: dict[str, str]) -> Column:
        known = []
        for k, (name, kind) in enumerate(columns.items()):
            text = F.nullif(F.get("fields", F.lit(k)), F.lit(""))
            problem = F.when(F.size("fields") <= k, "missing").when(text.isNotNull() & typed_text(text, kind).isNull(), "unreadable")
            known.append(F.struct(F.lit(k + 1).alias("field_no"), F.lit(name).alias("column_name"), text.alias("raw_text"),
                                  problem.alias("problem")))
        behind = F.slice("fields", len(columns) + 1, F.greatest(F.size("fields") - len(columns), F.lit(0)))
        return F.concat(F.array(*known), F.transform(behind, lambda text, k: F.struct(
            (k + len(columns) + 1).alias("field_no"), F.lit(None).cast("string").alias("column_name"),
            F.nullif(text, F.lit("")).alias("raw_text"), surplus.alias("problem"))))

    found = F.coalesce(*[F.when(F.col("feed") == feed, problems(columns)) for feed, columns in FEEDS.items()])
    return (lines.select("record_id", "source_file", "line_no", F.inline(found)).filter(F.col("problem").isNotNull())
            .select("record_id", "field_no", "source_file", "line_no", "column_name", "raw_text", "problem"))


def split_records(records: DataFrame, feed: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The fields of each line (record, source_file) as text; empty and missing
    ones are NULL, surplus ones are left out. ``keep`` names further columns of the
    lines to carry along."""
    schema = ", ".join(f"{name} string" for name in FEEDS[feed])
    fields = records.select("source_file", *keep, F.from_csv("record", schema, OPTIONS).alias("f"))
    return fields.select(*[F.nullif(F.col("f")[name], F.lit("")).alias(name) for name in FEEDS[feed]], "source_file", *keep)


def typed_field(name: str, kind: str) -> Column:
    """A text field as ``kind``; NULL unless written in that type's plain form."""
    return typed_text(F.col(name), kind).alias(name)


def typed_text(text: Column, kind: str) -> Column:
    """Text as ``kind``; NULL unless written in that type's plain form."""
    if kind == "string":
        return text
    return F.when(text.rlike(FORMS[kind]), F.regexp_extract(text, FORMS[kind], 1)).try_cast(kind)


def type_csv(fields: DataFrame, feed: str, ingested_at: datetime | None = None,
             keep: tuple[str, ...] = ()) -> DataFrame:
    """Text fields as the feed's typed columns with lineage and the columns named in
    ``keep``. Products keep the price as written in ``price_text``."""
    columns = [typed_field(name, kind) for name, kind in FEEDS[feed].items()]
    if feed == "products":
        columns.append(F.col("price").alias("price_text"))
    return fields.select(*columns, load_time(ingested_at).alias(INGESTED_AT), F.col("source_file").alias(SOURCE_FILE), *keep)


def csv_columns() -> list[str]:
    """The columns of all feeds together, each once."""
    return ["feed", "transaction_id", "store_id", "product_id", "store_name", "city", "region", "store_type",
            "opened_date", "product_name", "category", "price", "price_text", "transaction_date", "quantity",
            "unit_price", "total_amount", "payment_method", "snapshot_date", "stock_qty", "reorder_point",
            "last_restock_date", INGESTED_AT, SOURCE_FILE]
