"""Stock shrinkage and the response of sales to prices against plain day-by-day
loops. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from shelfwise.plans.catalog import sales_response_to_price
from shelfwise.plans.stock import stock_shrinkage

SALE = "store_id long, product_id long, transaction_date date, quantity int"
COUNT = ("store_id long, product_id long, snapshot_date date, stock_qty int, last_restock_date date, "
         "is_backorder_anomaly boolean")
HISTORY = "product_id long, price decimal(18,2), valid_from timestamp"


def day(n: int | None) -> dt.date | None:
    return None if n is None else dt.date(2024, 3, 1) + dt.timedelta(days=n)


def sent(n: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2024, 3, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def test_shrinkage_of_one_product_worked_by_hand(spark):
    counts = [(1, 1, day(0), 20, day(-3), False),
              (1, 1, day(2), 12, day(-3), False),   # 5 sold since: 3 missing
              (1, 1, day(3), 99, day(3), True),     # impossible restock date: left out
              (1, 1, day(4), -1, day(-3), False), (1, 1, None, 5, day(-3), False), (1, 1, day(4), None, day(-3), None),
              (1, 1, day(5), 14, day(-3), None), (1, 1, day(5), 13, day(1), None),  # 1 sold since: 2 too many
              (1, 1, day(6), 50, day(6), False),    # delivered since
              (1, 1, day(8), 50, None, False),      # not known whether delivered
              (1, 2, day(1), 4, day(0), False)]     # nothing to compare with
    sales = [(1, 1, day(0), 7), (1, 1, day(1), 3), (1, 1, day(2), 2), (1, 1, day(2), None), (1, 1, day(4), 1),
             (1, 1, None, 40), (2, 1, day(1), 9), (1, 3, day(1), 9)]
    found = stock_shrinkage(spark.createDataFrame(sales, SALE), spark.createDataFrame(counts, COUNT))
    assert [tuple(r) for r in found.collect()] == [(1, 1, 2, 6, 3, 2)]


def test_shrinkage_equals_a_walk_over_all_counts(spark):
    rng = random.Random(4)
    some = lambda low, high, gaps=0.1: None if rng.random() < gaps else rng.randint(low, high)
    counts = [(rng.randint(1, 3), rng.randint(1, 4), day(some(0, 25)), some(-2, 40), day(some(-5, 20)), rng.choice([True, False, False, None]))
              for _ in range(400)]
    sales = [(rng.randint(1, 3), rng.randint(1, 5), day(some(-3, 28)), some(1, 4)) for _ in range(400)]
    held = defaultdict(dict)
    for store, product, on, quantity, restocked, impossible in counts:
        if on and quantity is not None and quantity >= 0 and not impossible:
            least, latest = held[store, product].get(on, (quantity, None))
            held[store, product][on] = (min(least, quantity), max(filter(None, (latest, restocked)), default=None))
    expected = []
    for pair, by_day in held.items():
        days, gaps, units = sorted(by_day), [], 0
        for before, now in zip(days, days[1:]):
            if by_day[now][1] and by_day[now][1] <= before:
                sold = sum(q or 0 for s, p, on, q in sales if (s, p) == pair and on and before < on <= now)
                gaps.append(by_day[before][0] - sold - by_day[now][0])
                units += sold
        if gaps:
            expected.append((*pair, len(gaps), units, sum(g for g in gaps if g > 0), -sum(g for g in gaps if g < 0)))
    found = stock_shrinkage(spark.createDataFrame(sales, SALE), spark.createDataFrame(counts, COUNT))
    assert len(expected) > 8
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_price_response_worked_by_hand(spark):
    history = [(1, Decimal("2.00"), None), (1, Decimal("3.00"), sent(3)), (1, Decimal("4.00"), sent(3, 20)),
               (1, Decimal("4.00"), sent(5)), (1, Decimal("1.00"), sent(9)),  # takes effect after the last day
               (2, None, None), (2, Decimal("-5.00"), sent(1)), (3, Decimal("7.00"), sent(6)), (3, Decimal("7.00"), sent(-9))]
    sales = [(1, 1, day(0), 4), (2, 1, day(3), 4), (1, 1, day(4), 3), (1, 1, day(9), None), (1, 1, None, 50),
             (1, 2, day(1), 6), (1, 8, day(5), 1), (1, None, day(5), 1)]
    found = sales_response_to_price(spark.createDataFrame(sales, SALE), spark.createDataFrame(history, HISTORY))
    rows = [(r.product_id, r.start_date, r.end_date, r.days, r.price and str(r.price), r.units, r.units_per_day, r.price_change,
             r.units_change) for r in found.orderBy("product_id", "start_date").collect()]
    assert rows == [
        (1, day(0), day(3), 4, "2.00", 8, 2.0, None, None), (1, day(4), day(9), 6, "4.00", 3, 0.5, 1.0, -0.75),
        (2, day(0), day(1), 2, None, 6, 3.0, None, None), (2, day(2), day(9), 8, "-5.00", 0, 0.0, None, -1.0),
        (3, day(0), day(9), 10, "7.00", 0, 0.0, None, None)]


def test_price_response_equals_a_walk_over_all_days(spark):
    rng = random.Random(9)
    history = [(p, rng.choice([None, Decimal("1.00"), Decimal("2.00"), Decimal("-1.00")]), at)
               for p in range(12) for at in [None] * (p % 3 > 0) + [sent(n, rng.choice([1, 23])) for n in rng.sample(range(-4, 40), 9)]]
    sales = [(1, rng.randint(0, 13), day(rng.randint(0, 30)), rng.choice([None, 1, 2, 5])) for _ in range(500)]
    first, last = min(on for _, _, on, _ in sales), max(on for _, _, on, _ in sales)
    expected = {}
    for product in range(12):
        versions = sorted(((at.date() + dt.timedelta(days=1) if at else dt.date.min, at.timestamp() if at else 0, price)
                           for p, price, at in history if p == product), key=lambda v: v[:2])
        run = None
        for n in range((last - first).days + 1):
            on = first + dt.timedelta(days=n)
            begun = [price for start, _, price in versions if start <= on]
            if not begun:
                continue
            if run is None or expected[run][0] != begun[-1]:
                run = (product, on)
                expected[run] = [begun[-1], 0, 0]
            expected[run][1] += 1
            expected[run][2] += sum(q or 0 for _, p, d, q in sales if (p, d) == (product, on))
    found = sales_response_to_price(spark.createDataFrame(sales, SALE), spark.createDataFrame(history, HISTORY)).collect()
    assert len(expected) > 40
    assert {(r.product_id, r.start_date): [r.price, r.days, r.units] for r in found} == expected


@pytest.mark.parametrize("sales", [[], [(1, 1, None, 3)]])
def test_without_dated_rows_there_is_nothing_to_report(spark, sales):
    lines = spark.createDataFrame(sales, SALE)
    assert stock_shrinkage(lines, spark.createDataFrame([], COUNT)).count() == 0
    assert sales_response_to_price(lines, spark.createDataFrame([(1, Decimal("2.00"), None)], HISTORY)).count() == 0
