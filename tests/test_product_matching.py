"""Products of two chains matched by name, against a comparison of every pair.
All names are made up for the tests."""

from __future__ import annotations

import random
import re
from decimal import Decimal

from shelfwise.plans.matching import match_products

PRODUCT = "product_id long, product_name string, price decimal(18,2)"


def words(name: str | None) -> set[str]:
    return {w.lower() for w in re.findall(r"[^\W_]+", name or "")}


def best(product: tuple, ours: list[tuple]) -> tuple:
    """The match of one product by trying all of ours."""
    own, found = words(product[1]), []
    for number, name, price in ours:
        either = own | words(name)
        if number is not None and either and 2 * len(own & words(name)) >= len(either):
            found.append((-len(own & words(name)) / len(either), abs(price - product[2]), number, name, price))
    if not found:
        return (*product, None, None, None, None)
    likeness, _, number, name, price = min(found)
    return (*product, number, name, price, -likeness)


def test_matches_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(12)
    stock = ["green", "TEA", "Tea", "mint", "500g", "1", "kg", "rice", "soap", "Öl", "ÖL", "茶", "pack", "pack", "pack"]

    def catalog(first: int, count: int) -> list[tuple]:
        return [(first + n, rng.choice([" ", "-", ", "]).join(rng.choices(stock, k=rng.randint(1, 6))), Decimal(rng.randint(-2, 9)) / 2)
                for n in range(count)]

    ours = catalog(1, 150) + [(900, None, Decimal(1)), (901, "!!", Decimal(1)), (None, "green tea", Decimal(1)), (902, "", Decimal(2))]
    theirs = catalog(1, 150) + [(700, None, Decimal(1)), (701, "?", Decimal(1)), (702, "quite unlike", Decimal(1)), (703, "", Decimal(2))]
    found = match_products(spark.createDataFrame([*theirs, (None, "tea", Decimal(1))], PRODUCT), spark.createDataFrame(ours, PRODUCT))
    rows = {r.sister_product_id: tuple(r) for r in found.collect()}
    assert found.count() == len(theirs)
    assert rows == {product[0]: best(product, ours) for product in theirs}
    assert sum(r[3] is not None for r in rows.values()) > 100


def test_equal_names_go_to_the_nearest_price_then_the_smallest_id(spark):
    ours = [(5, "Green Tea", Decimal(2)), (4, "tea, green", Decimal(4)), (3, "GREEN-TEA", Decimal(4)), (9, "green tea bags", Decimal(3))]
    theirs = [(1, "green tea", Decimal(3)), (2, "green tea", Decimal("2.9")), (3, "green tea", Decimal(99))]
    found = match_products(spark.createDataFrame(theirs, PRODUCT), spark.createDataFrame(ours, PRODUCT))
    assert {r.sister_product_id: (r.product_id, r.similarity) for r in found.collect()} == {1: (3, 1.0), 2: (5, 1.0), 3: (3, 1.0)}


def test_an_empty_catalog_matches_nothing(spark):
    some, none = spark.createDataFrame([(1, "tea", Decimal(3))], PRODUCT), spark.createDataFrame([], PRODUCT)
    assert [tuple(r) for r in match_products(some, none).collect()] == [(1, "tea", Decimal("3.00"), None, None, None, None)]
    assert match_products(none, some).count() == 0
