"""The sister chain's CSV lines summarized beside our own feeds. The lines are
made up for the test."""

from __future__ import annotations

import datetime as dt
import os

from shelfwise.jobs import chains, layers
from shelfwise.sources.feeds import FEED_TABLES

LINES = {
    "stores": ["id,name", "1,First,Here,East,Mall,2020-01-01", "1,Second,Here,West,Mall,2020-01-01", "2,,There,West,Kiosk,"],
    "products": ["id,name", "7,Tea,drinks,2.50", "8,Soap,home,free"],
    "transactions": [
        "id", "1,1,7,2024-05-01,2,2.50,5.00,cash", "1,1,7,2024-05-01,9,2.50,22.50,cash",  # a copy as full: the first stays
        "2,1,7,2024-05-01,,2.50,7.50,card", "3,1,8,2024-05-01,1,1.00,1.00,cash",          # quantity 3; product without a price
        ",1,7,2024-05-01,1,2.50,2.50,cash", "4,,7,2024-13-01,1,2.50,2.50,cash", "5,9,7,2024-05-02,1,2.50,2.50,cash"],
    "inventory": ["id", "1,7,2024-05-01,4,5,2024-05-03", "1,7,2024-05-01,4,5,2024-05-03", "2,7,2024-05-01,9,5,", "2,7,,9,5,"],
}


def test_both_chains_share_one_summary(spark, small, tmp_path):
    for name in FEED_TABLES:
        os.symlink(f"{small}/{name}.parquet", tmp_path / f"{name}.parquet")
    rows = [(n * 100 + k, feed, f"{feed}.csv", k, line) for n, (feed, lines) in enumerate(LINES.items()) for k, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "record_id long, feed string, source_file string, line_no int, record string").write.parquet(
        str(tmp_path / "csv_landing_records.parquet"))
    first = chains.two_chain_refresh(spark, str(tmp_path)).collect()
    may = dt.date(2024, 5, 1)
    assert sorted(([*r[1:9], *r[9:]] for r in first if r.chain == "sister"), key=lambda r: r[0]) == [
        [1, "First", "East", "Mall", may, 2, 5, 12.5, 8, 2, 2], [2, "Unknown", "West", "Kiosk", may, 0, 0, 0, 9, 0, 0],
        [9, None, None, None, dt.date(2024, 5, 2), 1, 1, 2.5, 0, 0, 0]]
    assert sorted(str(tuple(r[1:])) for r in first if r.chain == "own") == sorted(str(tuple(r)) for r in layers.summary(spark, small).collect())
    assert {(r.record_id, r.reason) for r in spark.table(chains.SET_ASIDE).collect()} == {
        (206, "no transaction_id"), (207, "no store_id, transaction_date"), (305, "no snapshot_date")}
    checks = {(r.chain, r.check_name): r.failures for r in spark.table(chains.CHECKS).collect()}
    assert len(checks) == 8 and checks["sister", "relationship_store_id"] == 1 and checks["sister", "unique_store_id_summary_date"] == 0
    assert sorted(map(str, chains.two_chain_refresh(spark, str(tmp_path)).collect())) == sorted(map(str, first))
