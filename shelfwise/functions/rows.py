"""Row-level helper expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_count(*cols: str) -> Column:
    """Number of NULL values among ``cols`` in the row, as an int."""
    return sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))


def utc_date(c: Column | str) -> Column:
    """The calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.to_date(F.to_utc_timestamp(c, F.current_timezone()))
