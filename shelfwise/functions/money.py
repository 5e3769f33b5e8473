"""Exact money arithmetic.

Amounts are ``decimal(18,2)``; sums over many rows widen to ``decimal(20,2)``.
Decimal arithmetic keeps half-cent averages exact, where doubles would make
them depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
WIDE_MONEY = "decimal(20,2)"


def money(c: Column | str) -> Column:
    """A number as an exact 2-decimal amount; NULL when it does not fit."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast(MONEY)


def ratio_half_away(numerator: Column, denominator: Column, scale: int = 2,
                    result_type: str = MONEY) -> Column:
    """``numerator / denominator`` rounded half away from zero.

    NULL when the denominator is 0 or NULL. ``round`` on a decimal rounds half
    away from zero (``bround`` would round half to even).
    """
    return F.round(F.try_divide(numerator, denominator), scale).try_cast(result_type)
