"""Text-to-value parsing that never raises.

Spark runs in ANSI mode by default, where a bad ``cast`` fails the job. Every
parser here first checks the text's shape with a regular expression and then
uses ``try_cast``, so a cell that does not fit becomes NULL, as a bronze load
requires.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blanks allowed around a number: space, tab, carriage return, line feed.
BLANKS = "[ \\t\\r\\n]*"

WHOLE_NUMBER_PATTERN = f"^{BLANKS}([+-]?[0-9]+){BLANKS}$"
# Optional minus sign, digits, optional point, at most two decimals.
PLAIN_DECIMAL_PATTERN = f"^{BLANKS}(-?[0-9]+(\\.[0-9]{{0,2}})?){BLANKS}$"
# Any plain decimal number, used to read quantities before checking wholeness.
NUMBER_PATTERN = f"^{BLANKS}([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)){BLANKS}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _captured(c: Column, pattern: str) -> Column:
    """The first group of ``pattern`` when the whole text matches, else NULL."""
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1))


def whole_number(c: Column | str) -> Column:
    """Text such as ``' 42 '`` read as a bigint; anything else gives NULL."""
    return _captured(_col(c), WHOLE_NUMBER_PATTERN).try_cast("bigint")


def plain_decimal(c: Column | str, scale_type: str = "decimal(18,2)") -> Column:
    """Text such as ``'-12345.6'`` read as an exact 2-decimal amount.

    Currency symbols, thousands separators, exponents and more than two
    decimals are not plain amounts and give NULL.
    """
    text = _captured(_col(c), PLAIN_DECIMAL_PATTERN)
    return text.try_cast(scale_type)


def whole_quantity(c: Column | str) -> Column:
    """Quantity text read as a number; whole values give an int.

    ``'2.0'`` and ``'2'`` both give 2; ``'2.5'``, unreadable text and NULL
    give NULL.
    """
    value = _captured(_col(c), NUMBER_PATTERN).try_cast("decimal(38,9)")
    return F.when(value == F.floor(value), value.try_cast("int"))


def repaired_amount(c: Column | str) -> Column:
    """Recover a price written as currency text or with a flipped sign.

    Removes every ``Rp`` (exact case), comma and blank, reads the rest as a
    decimal number and takes its absolute value at two decimals. NULL when the
    text is NULL, or the rest is empty or not a number.
    """
    rest = F.regexp_replace(_col(c), "Rp|,|[ \\t\\r\\n]", "")
    number = F.when(rest.rlike("^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$"), rest)
    return F.abs(number.try_cast("decimal(38,9)")).try_cast("decimal(18,2)")
