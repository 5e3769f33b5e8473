"""Transfers, the catalog over time, demand and rejected CSV values against
worked results and plain loops. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.jobs import catalog as catalog_jobs
from shelfwise.jobs import layers, reports
from shelfwise.plans import catalog, demand, sketches
from shelfwise.plans.reports import sales_subtotals
from shelfwise.plans.transfers import stock_transfer_plan
from shelfwise.sources.csv import fields_of, rejected_values

PRODUCT = "product_id string, product_name string, category string, unit_price string"
LINE = ("transaction_id long, store_id long, product_id long, transaction_date date, quantity int, "
        "unit_price decimal(18,2)")
COUNT = "store_id long, product_id long, snapshot_date date, stock_qty int, reorder_point int"
UTC = dt.timezone.utc


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def sent(n: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 1, 1, hour, tzinfo=UTC) + dt.timedelta(days=n)


def test_transfers_equal_filling_takers_one_by_one(spark):
    rng = random.Random(6)
    stores = [(s, rng.choice(["East", "West", "west", None])) for s in range(1, 60)]
    stock = [(s, p, day(9), rng.randint(-5, 30), 12) for s in range(1, 62) for p in (1, 2, 3) if rng.random() < 0.9]
    old = [(s, 1, day(8), 500, 1) for s in range(1, 30)] + [(s, 9, None, 500, 1) for s in range(1, 30)]
    odd = [(1, 4, day(9), 9, 3), (1, 4, day(9), 9, 5), (1, 4, day(9), 50, 1), (2, 4, day(9), None, 4), (2, 4, day(9), 1, None),
           (stores[0][0], 5, day(9), 7, 7)]
    found = stock_transfer_plan(spark.createDataFrame(stock + old + odd, COUNT),
                                spark.createDataFrame(stores, "store_id long, region string"))
    region, market = dict(stores), defaultdict(lambda: ([], []))
    for s, p, balance in [(s, p, q - r) for s, p, _, q, r in stock] + [(1, 4, 4)]:
        if region.get(s) and balance:
            market[region[s], p][balance < 0].append([-abs(balance), s])
    expected = []
    for (place, product), (givers, takers) in market.items():
        givers.sort(), takers.sort()
        for taker in takers:
            while taker[0] < 0 and givers:
                units = min(-taker[0], -givers[0][0])
                expected.append((product, givers[0][1], taker[1], place, units))
                taker[0] += units
                givers[0][0] += units
                if givers[0][0] == 0:
                    givers.pop(0)
    assert len(expected) > 50
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.fixture(scope="module")
def versions(spark):
    first = [("1", "Tea", " hot DRINKS", "2.50"), ("1", None, "x", "1.00"), ("2", "Soap", "home", "4"), ("3", "Mint", "sweets", None),
             ("x", "No id", "a", "1"), ("5", "Rice", "food", "9.00")]
    resent = [("1", "Tea", "hot drinks", "2.5", sent(3)), ("1", "Tea", "hot drinks", "3.00", sent(5)), ("1", "Tea", "hot drinks", "2.50", sent(9)),
              ("1", "Tea", "hot drinks", "2.75", sent(5)), ("3", "Mint", "sweets", None, sent(5)), ("4", "New", "food", "-7", sent(5)),
              ("4", "New", "food", "7", sent(5, 20)), (" 5 ", "Rice", "food", "Rp 9", sent(9)), (None, "lost", "a", "1", sent(9))]
    return catalog.catalog_versions(spark.createDataFrame(first, PRODUCT), spark.createDataFrame(resent, PRODUCT + ", sent_at timestamp"))


def test_history_joins_equal_versions_and_keeps_returning_values_apart(versions):
    def at(value):
        return value and value.replace(tzinfo=None)
    found = sorted(catalog.product_history(versions).collect(), key=lambda r: (r.product_id, r.valid_from or dt.datetime.min))
    assert [(r.product_id, r.product_name, r.category, r.price and str(r.price), r.valid_from, r.valid_to, r.is_current) for r in found] == [
        (1, "Tea", "Hot Drinks", "2.50", None, at(sent(5)), False), (1, "Tea", "Hot Drinks", "2.75", at(sent(5)), at(sent(9)), False),
        (1, "Tea", "Hot Drinks", "2.50", at(sent(9)), None, True), (2, "Soap", "Home", "4.00", None, None, True),
        (3, "Mint", "Sweets", None, None, None, True), (4, "New", "Food", "-7.00", at(sent(5)), at(sent(5, 20)), False),
        (4, "New", "Food", "7.00", at(sent(5, 20)), None, True), (5, "Rice", "Food", "9.00", None, at(sent(9)), False),
        (5, "Rice", "Food", None, at(sent(9)), None, True)]


def test_lines_meet_the_price_of_their_day(spark, versions):
    lines = spark.createDataFrame([(n, 1, p, d, q, Decimal(c) if c else None) for n, (p, d, q, c) in enumerate([
        (1, day(5), 2, "2.50"), (1, day(6), 2, "2.50"), (1, day(6), 2, "2.75"), (1, day(6), 1, "9.99"), (1, day(10), 1, "2.75"),
        (1, None, 1, "2.50"), (3, day(1), 1, "1.00"), (4, day(5), 1, "7.00"), (4, day(6), None, "-7.00"), (2, day(0), 3, None),
        (77, day(0), 3, "1.00"), (None, day(0), 1, "1.00"), (5, day(30), 1, "9.00")])], LINE)
    found = catalog.sales_priced_as_of_day(lines, catalog.product_history(versions))
    assert [(r.transaction_id, r.catalog_price and str(r.catalog_price), r.version_from and r.version_from.day, r.price_status,
             r.revenue_gap if r.revenue_gap is None else str(r.revenue_gap)) for r in found.orderBy("transaction_id").collect()] == [
        (0, "2.50", None, "current", "0.00"), (1, "2.75", 6, "outdated", "0.50"), (2, "2.75", 6, "current", "0.00"),
        (3, "2.75", 6, "other", "-7.24"), (4, "2.50", 10, "outdated", "-0.25"), (5, None, None, "unpriced", None),
        (6, None, None, "unpriced", None), (7, None, None, "unpriced", None), (8, "7.00", 6, "outdated", None),
        (9, "4.00", None, "other", None), (12, None, 10, "unpriced", None)]


def test_history_is_stored_and_rebuilt_alike(spark, small):
    first = sorted(map(str, catalog_jobs.product_history(spark, small).collect()))
    assert sorted(map(str, catalog_jobs.product_history(spark, small).collect())) == first
    current = spark.table(catalog_jobs.PRODUCT_HISTORY).filter("is_current")
    assert current.count() == current.select("product_id").distinct().count() > 0


def test_forecasts_use_the_past_alone_and_beat_last_week(spark, small):
    lines = layers.silver(spark, small).transactions.select("store_id", "transaction_date", "quantity")
    rows = demand.store_demand_forecast(lines).collect()
    units = {(r.store_id, r.business_date): r.units for r in demand.daily_units(lines).collect()}
    last = max(d for _, d in units)
    start = last - dt.timedelta(days=13)
    stores = {s for s, d in units if d < start}
    assert {(r.store_id, r.business_date) for r in rows} == {(s, start + dt.timedelta(days=k)) for s in stores for k in range(14)}
    assert all(r.actual_units == units.get((r.store_id, r.business_date), 0) and r.forecast_units >= 0 for r in rows)
    plain = sum(abs(r.actual_units - units.get((r.store_id, r.business_date - dt.timedelta(days=7 if (r.business_date - start).days < 7 else 14)), 0))
                for r in rows)
    assert sum(abs(r.actual_units - r.forecast_units) for r in rows) <= plain
    changed = lines.withColumn("quantity", F.when(F.col("transaction_date") < F.lit(start), F.col("quantity")).otherwise(50))
    again = {(r.store_id, r.business_date): r.forecast_units for r in demand.store_demand_forecast(changed).collect()}
    assert again == {(r.store_id, r.business_date): r.forecast_units for r in rows}


def test_a_weekly_rhythm_is_repeated_and_new_stores_have_no_forecast(spark):
    lines = [(1, day(n), [3, 0, 7, 1, 1, 9, 2][n % 7]) for n in range(70)] + [(2, day(60), 5), (3, day(54), 4), (None, day(3), 1), (1, None, 9)]
    found = demand.store_demand_forecast(spark.createDataFrame(lines, "store_id long, transaction_date date, quantity int")).collect()
    assert {r.store_id for r in found} == {1, 3}
    assert all(r.forecast_units == pytest.approx(r.actual_units) for r in found if r.store_id == 1)
    empty = spark.createDataFrame([], "store_id long, transaction_date date, quantity int")
    assert demand.store_demand_forecast(empty).count() == 0
    assert demand.store_sales_shifts(empty).count() == 0


def test_periods_have_the_lowest_cost_of_all_splits():
    rng = np.random.default_rng(5)
    for case in range(30):
        values = rng.integers(0, 4, 12) + np.where(np.arange(12) >= rng.integers(0, 12), 6.0 * (case % 3), 0)
        penalty = [0.0, 2.0, 30.0][case % 3 - 1]
        choices = []
        for count in range(4):
            for cuts in itertools.combinations(range(1, 12), count):
                edges = [0, *cuts, 12]
                parts = [values[a:b] for a, b in zip(edges, edges[1:])]
                if min(map(len, parts)) >= 3:
                    cost = sum(((p - p.mean()) ** 2).sum() + penalty for p in parts)
                    choices.append((round(cost, 6), len(parts), edges[:-1]))
        assert demand.split_periods(values.astype(float), 3, penalty) == min(choices)[2]


def test_a_planted_shift_is_found_and_steady_stores_are_left_alone(spark):
    rng = random.Random(1)
    rhythm = [20, 0, 30, 10, 10, 40, 20]
    lines = [(1, day(n), rhythm[n % 7] + rng.randint(0, 4) + (25 if n >= 40 else 0)) for n in range(84)]
    lines += [(2, day(n), rhythm[n % 7] + rng.randint(0, 4)) for n in range(84)] + [(3, day(n), 5) for n in range(84)]
    found = demand.store_sales_shifts(spark.createDataFrame(lines, "store_id long, transaction_date date, quantity int"))
    rows = sorted(found.collect(), key=lambda r: (r.store_id, r.start_date))
    assert [(r.store_id, r.start_date, r.end_date) for r in rows] == [
        (1, day(0), day(39)), (1, day(40), day(83)), (2, day(0), day(83)), (3, day(0), day(83))]
    assert rows[0].change is None and rows[1].change == pytest.approx(rows[1].avg_units - rows[0].avg_units) and rows[1].change > 20


def test_stored_sketches_answer_any_period(spark, small):
    trailing = reports.approx_products_sold_28d(spark, small).collect()
    sold = defaultdict(set)
    for r in layers.silver(spark, small).transactions.filter("product_id is not null").select("store_id", "transaction_date", "product_id").collect():
        sold[r.store_id, r.transaction_date].add(r.product_id)
    keys = {k for k in sold if k[1] is not None}
    assert {(r.store_id, r.transaction_date) for r in trailing} == keys and len(trailing) == len(keys)
    for r in trailing:
        exact = set().union(*[sold.get((r.store_id, r.transaction_date - dt.timedelta(days=k)), set()) for k in range(28)])
        assert abs(r.approx_products - len(exact)) <= 0.05 * len(exact)
    whole = spark.table(reports.PRODUCT_SKETCHES).agg(sketches.distinct_products()).first()[0]
    exact = set().union(*[products for key, products in sold.items() if key in keys])
    assert abs(whole - len(exact)) <= 0.05 * len(exact)


def test_subtotals_tell_a_missing_region_from_a_sum(spark):
    mart = [("A", "x", 1, day(0), 2, 5, "10.00"), ("A", "x", 2, day(1), 0, 0, "0.00"), ("A", "y", 1, day(7), 1, 1, "0.05"),
            (None, None, None, day(0), 3, 1, "1.00"), (None, "x", 3, None, 0, 0, "0.00")]
    rows = spark.createDataFrame(mart, "region string, store_type string, store_id long, summary_date date, transaction_count long, "
                                       "total_units_sold long, total_revenue string").withColumn("total_revenue", F.col("total_revenue").cast("decimal(18,2)"))
    expected = []
    for flags in itertools.product([False, True], repeat=3):
        groups = defaultdict(list)
        for region, kind, store, date, n, units, revenue in mart:
            week = date and date - dt.timedelta(days=date.weekday())
            groups[tuple(None if flag else v for flag, v in zip(flags, (region, kind, week)))].append((store, n, units, Decimal(revenue)))
        for key, own in groups.items():
            n, revenue = sum(r[1] for r in own), sum(r[3] for r in own)
            average = (revenue / n).quantize(Decimal("0.01"), "ROUND_HALF_UP") if n else None
            expected.append((*key, *flags, len({r[0] for r in own if r[1] and r[0]}), n, sum(r[2] for r in own), revenue, average))
    assert sorted(map(repr, map(tuple, sales_subtotals(rows).collect()))) == sorted(map(repr, expected))
    assert sales_subtotals(rows.limit(0)).count() == 0


def test_fields_are_split_whatever_their_length():
    assert fields_of("") == [""] and fields_of(",") == ["", ""]
    assert fields_of('a,"b, ""c""",\\,"",x"y') == ["a", 'b, "c"', "\\", "", 'x"y']
    assert fields_of('1,"open, to the end') == ["1", "open, to the end"]
    long = '"' + 'x""' * 200_000 + '"'
    assert fields_of(f"{long},{long}") == ['x"' * 200_000] * 2
    assert len(fields_of("," * 100_000)) == 100_001


def test_rejected_values_name_position_and_text(spark):
    records = [
        ("products", 1, "id,NAME"), ("products", 2, '7.0,"Tea, ""green""",,Rp 12,,"a,b"'), ("products", 3, "x y"), ("stores", 2, "1,,,,,2024-02-30"),
        ("stores", 3, "2,,,,,"), ("transactions", 2, '1,2,3,2024-02-29,2.0,"1,000.00",1.234,cash'), ("inventory", 5, "1,2,2024-01-01,, ,2024-01-01")]
    frame = spark.createDataFrame([(n, f, f"{f}.csv", k, r) for n, (f, k, r) in enumerate(records)],
                                  "record_id long, feed string, source_file string, line_no int, record string")
    assert sorted(map(tuple, rejected_values(frame).collect()), key=lambda r: r[:2]) == [
        (1, 4, "products.csv", 2, "price", "Rp 12", "unreadable"), (1, 5, "products.csv", 2, None, None, "surplus"),
        (1, 6, "products.csv", 2, None, "a,b", "surplus"), (2, 1, "products.csv", 3, "product_id", "x y", "unreadable"),
        (2, 2, "products.csv", 3, "product_name", None, "missing"), (2, 3, "products.csv", 3, "category", None, "missing"),
        (2, 4, "products.csv", 3, "price", None, "missing"), (3, 6, "stores.csv", 2, "opened_date", "2024-02-30", "unreadable"),
        (5, 6, "transactions.csv", 2, "unit_price", "1,000.00", "unreadable"), (5, 7, "transactions.csv", 2, "total_amount", "1.234", "unreadable"),
        (6, 5, "inventory.csv", 5, "reorder_point", " ", "unreadable")]
