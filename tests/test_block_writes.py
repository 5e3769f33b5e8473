"""How many times lines are dealt out, and how many files blocks are written to."""

from __future__ import annotations

import glob

import pytest

from shelfwise.plans import bronze as B
from shelfwise.plans import incremental as I
from shelfwise.plans.quality import inventory_landing_audit
from shelfwise.jobs import incremental as INC
from shelfwise.sources.feeds import read_feeds
from shelfwise.streaming.jobs import dedup_batch


@pytest.fixture
def whole_shuffles(spark):
    """Small partitions stay apart, as those of large tables do."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_merged_lines_are_shuffled_once(spark, small):
    lines = B.type_transactions(read_feeds(spark, small).transactions)
    plan = I.merge_transactions(None, lines, 1000)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_snapshots_of_a_run_are_not_gathered_in_one_task(spark, small, tmp_path, whole_shuffles):
    raw = read_feeds(spark, small)
    INC.refresh_summary(spark, str(tmp_path), raw.transactions, raw.inventory.repartition(6), raw.stores, raw.products)
    assert len(glob.glob(f"{tmp_path}/snapshots/part=*/block=run1/*.parquet")) > 1


def test_stream_writes_one_file_for_each_block(spark, small, tmp_path, whole_shuffles):
    dedup_batch(read_feeds(spark, small).transactions, 0, str(tmp_path), block_size=2000)
    blocks = glob.glob(f"{tmp_path}/batch=0/block=*")
    assert len(blocks) > 1
    assert len(glob.glob(f"{tmp_path}/batch=0/block=*/*.parquet")) == len(blocks)


def test_snapshots_are_not_compared_before_the_shuffle(spark, small):
    plan = inventory_landing_audit(B.type_inventory(read_feeds(spark, small).inventory))._jdf.queryExecution().executedPlan().toString()
    steps = [line for line in plan.splitlines() if "Aggregate(keys=" in line]
    assert steps and not any("reorder_point" in line.split("functions=")[0] for line in steps)


def test_repeated_snapshots_are_counted_within_their_file(spark):
    # Made-up snapshots: one repeated twice with a missing value, one sent again in another file.
    rows = [(1, None, "a"), (1, None, "a"), (1, None, "a"), (2, 5, "a"), (2, 5, "b")]
    columns = "store_id long, stock_qty int, source_file string, snapshot_date date, landed_at timestamp"
    found = inventory_landing_audit(spark.createDataFrame([(*row, None, None) for row in rows], columns)).collect()
    assert {row.source_file: (row.row_count, row.repeated_rows) for row in found} == {"a": (4, 2), "b": (1, 0)}
