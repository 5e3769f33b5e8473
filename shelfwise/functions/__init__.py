"""Column expressions shared by the operators; all JVM-side built-ins."""

from shelfwise.functions.money import MONEY, WIDE_MONEY, money, ratio_half_away
from shelfwise.functions.parsing import (
    plain_decimal,
    repaired_amount,
    whole_number,
    whole_quantity,
)
from shelfwise.functions.rows import null_count, utc_date
from shelfwise.functions.text import normalized_label, space_initcap, trim_spaces

__all__ = [
    "MONEY",
    "WIDE_MONEY",
    "money",
    "ratio_half_away",
    "plain_decimal",
    "repaired_amount",
    "whole_number",
    "whole_quantity",
    "null_count",
    "utc_date",
    "normalized_label",
    "space_initcap",
    "trim_spaces",
]
