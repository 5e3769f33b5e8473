"""Cleaning operators: impute when other columns prove a value, flag when the
row is still useful, otherwise drop.

Each operator is ``DataFrame -> DataFrame`` with column names as parameters,
so chains read as ``df.transform(op, ...)``. None of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import space_initcap, trim_spaces


def require_not_null(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` is NULL."""
    return df.filter(F.col(column).isNotNull())


def tidy_label(df: DataFrame, column: str) -> DataFrame:
    """Title-case ``column`` at spaces, then trim surrounding spaces.

    ``' hot DRINKS '`` becomes ``'Hot Drinks'``; tabs, non-breaking spaces and
    doubled inner spaces stay, so such spellings remain distinct.
    """
    return df.withColumn(column, trim_spaces(space_initcap(column)))


def flag_negative(df: DataFrame, column: str, flag: str) -> DataFrame:
    """``flag`` is ``column < 0``; zero is not negative and the value is kept."""
    return df.withColumn(flag, F.col(column) < 0)


def impute_ratio(df: DataFrame, target: str, numerator: str, denominator: str) -> DataFrame:
    """Fill a NULL ``target`` with ``numerator / denominator`` rounded half away
    from zero to a whole number; stays NULL for a zero or NULL divisor. The
    target keeps its integral type and no flag is added."""
    filled = F.round(F.try_divide(F.col(numerator), F.col(denominator)), 0)
    target_type = df.schema[target].dataType.simpleString()
    return df.withColumn(target, F.coalesce(F.col(target), filled.try_cast(target_type)))


def flag_and_fill_missing(df: DataFrame, column: str, flag: str, placeholder: str) -> DataFrame:
    """Set ``flag`` where ``column`` is NULL, then fill it with ``placeholder``.

    The flag is computed before the fill; blank text is not missing.
    """
    return df.withColumn(flag, F.col(column).isNull()).withColumn(
        column, F.coalesce(F.col(column), F.lit(placeholder))
    )


def flag_later_than(df: DataFrame, later: str, earlier: str, flag: str) -> DataFrame:
    """``flag`` is ``later > earlier``; NULL when either side is NULL."""
    return df.withColumn(flag, F.col(later) > F.col(earlier))


def exclude_flagged(df: DataFrame, *flags: str) -> DataFrame:
    """Leave out rows where any of ``flags`` is true; a NULL flag keeps the row."""
    keep = F.lit(True)
    for flag in flags:
        keep = keep & ~F.coalesce(F.col(flag), F.lit(False))
    return df.filter(keep)
