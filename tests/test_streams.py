"""Streams over four small landing files with results worked out by hand.

The rows are made up for the tests: lines delivered again with other values,
two files that arrive at the same time, and lines behind the watermark.
"""

from __future__ import annotations

import datetime as dt

import pytest

from shelfwise.session import fresh_shared_folder
from shelfwise.streaming import jobs as S
from shelfwise.streaming.files import landed_files

from edge_feeds import PRODUCTS, PRODUCTS_SCHEMA, TRANSACTIONS_SCHEMA


def line(number: int, day: int, amount: float, file: str, arrival: int) -> tuple:
    return (number, 1, 10, dt.date(2024, 1, day), "1.0", 2.5, amount, "cash", file,
            dt.datetime(2024, 1, arrival, 1, tzinfo=dt.timezone.utc))


FILES = [
    [line(1, 10, 2.5, "a", 11), line(2, 10, 3.5, "a", 11)],
    [line(1, 10, 9.0, "b", 12), line(3, 11, 4.0, "b", 12)],
    [line(3, 11, 7.0, "c", 12), line(4, 5, 1.0, "c", 12)],
    [line(5, 8, 6.0, "d", 13), line(6, 7, 8.0, "d", 13)],
]
# Files that land before each run of the stream, and files per micro-batch.
RUNS = {"one file a batch": ([4], 1), "one batch": ([4], None), "restarted": ([2, 2], None)}


@pytest.fixture(params=RUNS.values(), ids=RUNS.keys())
def landings(request, spark):
    """A folder for the run and its streams, one per restart."""
    run = fresh_shared_folder(spark, "stream-test")
    steps, per_batch = request.param

    def streams():
        files = iter(FILES)
        for count in steps:
            for _ in range(count):
                rows = spark.createDataFrame(next(files), TRANSACTIONS_SCHEMA).coalesce(1)
                rows.write.mode("append").parquet(f"{run}/landing")
            yield landed_files(spark, f"{run}/landing", rows.schema, per_batch)
    return run, streams()


def test_the_earliest_file_wins(spark, landings):
    run, streams = landings
    for stream in streams:
        S.start_dedup(stream, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    got = {r.transaction_id: float(r.total_amount) for r in S.deduplicated_lines(spark, f"{run}/out").collect()}
    assert got == {1: 2.5, 2: 3.5, 3: 4.0, 4: 1.0, 5: 6.0, 6: 8.0}
    assert S.deduplicated_lines(spark, f"{run}/out").count() == 6


def test_daily_sales_leave_out_late_lines(spark, landings):
    run, streams = landings
    products = spark.createDataFrame(PRODUCTS, PRODUCTS_SCHEMA)
    for stream in streams:
        S.start_daily_sales(stream, products, f"{run}/state", f"{run}/checkpoint").awaitTermination()
    got = {(r.transaction_date.day, r.transaction_count, float(r.total_revenue))
           for r in S.daily_sales(spark, f"{run}/state").collect()}
    assert got == {(10, 2, 6.0), (11, 1, 4.0), (8, 1, 6.0)}
    late = {r.source_file: r.late_lines for r in S.late_lines_per_file(spark, f"{run}/state").collect()}
    assert late == {"a": 0, "b": 0, "c": 1, "d": 1}


def test_bronze_rows_are_appended_once_to_a_table(spark, landings):
    run, streams = landings
    table = f"bronze.streamed_{run[-12:]}"
    for stream in streams:
        for _ in range(2):
            S.start_bronze_append(stream, "transactions", table, f"{run}/checkpoint").awaitTermination()
    spark.catalog.refreshTable(table)
    got = sorted((r.transaction_id, r.source_file) for r in spark.table(table).collect())
    assert got == sorted((row[0], row[8]) for file in FILES for row in file)
