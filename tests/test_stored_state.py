"""Stored state kept by block: what runs read and write, catalog changes, and
restarts of the summary stream. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.jobs import catalog, incremental as INC, layers
from shelfwise.sources.blocks import listed_blocks, read_blocks, superseded_parts
from shelfwise.sources.feeds import  read_feeds
from shelfwise.streaming import jobs as S
from shelfwise.streaming.files import landed_files

import edge_feeds as E
from frames import assert_same_rows


def blocks(spark, root, run, table):
    return {r.block: r.part for r in listed_blocks(spark, root, run).collect() if r.table_name == table}


def late_line(spark, small):
    """A line of an early day that lands last, in a file of its own."""
    lines = read_feeds(spark, small).transactions
    early = lines.agg(F.min("transaction_id")).first()[0]
    return lines.filter(F.col("transaction_id") == early).limit(1).withColumns(
        {"source_file": F.lit("late"), "landed_at": F.lit(dt.datetime(2026, 1, 1)), "total_amount": F.lit(12345.0)})


def test_a_late_file_reads_and_writes_its_own_blocks_alone(spark, small, monkeypatch):
    raw = read_feeds(spark, small)
    root = tempfile.mkdtemp(prefix="blocks-")
    INC.refresh_summary(spark, root, raw.transactions, raw.inventory, raw.stores, raw.products, block_size=500)
    lines, months = blocks(spark, root, 1, INC.LINES), blocks(spark, root, 1, INC.SALES_DAYS)
    assert len(lines) > 5 and len(months) >= 3
    read = []
    monkeypatch.setattr(INC, "read_blocks", lambda s, r, run, table, names=None: read.append((table, names)) or read_blocks(s, r, run, table, names))
    new = raw.transactions.unionByName(late_line(spark, small))
    summary = INC.refresh_summary(spark, root, new, raw.inventory, raw.stores, raw.products, block_size=500).toPandas()
    during = [entry for entry in read if entry[0] in (INC.LINES, INC.SNAPSHOTS)]
    changed = {b for b, part in blocks(spark, root, 2, INC.LINES).items() if lines.get(b) != part}
    assert len(changed) == 1 and during == [(INC.LINES, sorted(changed))]
    assert {b for b, part in blocks(spark, root, 2, INC.SALES_DAYS).items() if months.get(b) != part} <= {"m202509"}
    path = tempfile.mkdtemp(prefix="with-late-")
    for name, rows in (("stores", raw.stores), ("products", raw.products), ("pos_transactions", new), ("inventory_snapshots", raw.inventory)):
        rows.write.parquet(os.path.join(path, f"{name}.parquet"))
    assert_same_rows(summary, layers.summary(spark, path).toPandas())
    for part in superseded_parts(spark, root, INC.LINES):
        assert os.path.isdir(part)


def test_merged_lines_read_blocks_by_literal_path(spark, small):
    root = tempfile.mkdtemp(prefix="merge-")
    lines = read_feeds(spark, small).transactions
    INC.upsert_transactions(spark, lines, root, block_size=500)
    held = blocks(spark, root, 1, INC.LINES)
    name = sorted(held)[0]
    files = read_blocks(spark, root, 1, INC.LINES, [name]).inputFiles()
    assert files and all(f"/part={held[name]}/block={name}/" in path for path in files)
    merged = INC.upsert_transactions(spark, lines.unionByName(late_line(spark, small)), root, block_size=500)
    assert merged.count() == merged.select("transaction_id").distinct().count()
    assert len(set(blocks(spark, root, 2, INC.LINES).values()) - set(held.values())) == 1


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return read_feeds(spark, E.write_feeds(spark, str(tmp_path_factory.mktemp("edge"))))


def resends(spark, rows):
    return spark.createDataFrame([(*row, "f", dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc)) for *row, d in rows],
                                 E.PRODUCTS_SCHEMA + ", source_file string, sent_at timestamp")


def test_a_summary_stream_goes_on_after_a_restart(spark, small, tmp_path, monkeypatch):
    raw = read_feeds(spark, small)
    middle = raw.transactions.agg(F.expr("percentile_approx(landed_at, 0.6)")).first()[0]
    folders = {name: str(tmp_path / name) for name in ("pos", "stock")}

    def run():
        streams = [landed_files(spark, folders[n], t.schema) for n, t in (("pos", raw.transactions), ("stock", raw.inventory))]
        S.start_store_daily_summary(*streams, raw.stores, raw.products, str(tmp_path / "state"), str(tmp_path / "cp")).awaitTermination()

    def land(condition):
        for name, rows in (("pos", raw.transactions), ("stock", raw.inventory)):
            rows.filter(condition).write.mode("append").parquet(folders[name])
    land(F.col("landed_at") <= middle)
    run()
    land(F.col("landed_at") > middle)

    def stop(*args):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(INC, "list_blocks", stop)
        with pytest.raises(Exception, match="stopped"):
            run()
    run()
    assert_same_rows(S.current_summary(spark, str(tmp_path / "state")).toPandas(), layers.summary(spark, small).toPandas())


def test_a_late_line_of_the_stream_looks_through_one_block(spark, small, tmp_path):
    lines = read_feeds(spark, small).transactions
    output = str(tmp_path / "lines")
    S.dedup_batch(lines, 0, output, block_size=500)
    late = late_line(spark, small)
    typed = late.select(*S.B.transaction_values())
    plan = S.new_lines(typed, 1, output, 500)._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*block#", plan)
    S.dedup_batch(late, 1, output, block_size=500)
    kept = S.deduplicated_lines(spark, output)
    assert kept.count() == lines.select("transaction_id").distinct().count() and kept.filter("source_file = 'late'").isEmpty()
