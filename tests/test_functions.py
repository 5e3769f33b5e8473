"""Parsing and text rules on hand-picked values, including malformed ones."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import (
    normalized_label,
    plain_decimal,
    repaired_amount,
    space_initcap,
    trim_spaces,
    whole_number,
    whole_quantity,
)


def _apply(spark, fn, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_whole_number_reads_integer_text_only(spark):
    got = _apply(spark, whole_number, [" 42 ", "7", "-3", "4.0", "x", "", None, "99999999999999999999"])
    assert got == [42, 7, -3, None, None, None, None, None]


def test_plain_decimal_accepts_two_decimals_at_most(spark):
    got = _apply(spark, plain_decimal, ["12.5", "-3", " 0.00 ", "Rp 1,200", "1.234", "1e3", "12,345", None])
    assert got == [Decimal("12.50"), Decimal("-3.00"), Decimal("0.00"), None, None, None, None, None]


def test_whole_quantity_keeps_whole_values(spark):
    got = _apply(spark, whole_quantity, ["2.0", "2", " 3 ", "2.5", "two", None, "-1.0", "0.0"])
    assert got == [2, 2, 3, None, None, None, -1, 0]


def test_repaired_amount_strips_currency_and_sign(spark):
    got = _apply(spark, repaired_amount, ["Rp 1,200", "-4.0", "Rp", "12,345.678", None, "rp 5", "10"])
    assert got == [Decimal("1200.00"), Decimal("4.00"), None, Decimal("12345.68"), None, None,
                   Decimal("10.00")]


@pytest.mark.parametrize("raw,tidy", [
    (" hot DRINKS ", "Hot Drinks"),
    ("hOME-care", "Home-care"),
    ("\tsnacks", "\tsnacks"),
    ("fresh  produce", "Fresh  Produce"),
    ("dairy ", "Dairy "),
])
def test_category_title_case_at_spaces_then_trim_spaces(spark, raw, tidy):
    got = _apply(spark, lambda c: trim_spaces(space_initcap(c)), [raw])
    assert got == [tidy]


def test_normalized_label_ignores_case_and_outer_blanks(spark):
    got = _apply(spark, normalized_label, [" CASH ", "qr_code", "\tE_Wallet", None])
    assert got == ["cash", "qr_code", "e_wallet", None]
