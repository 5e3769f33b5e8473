"""Calendar operators: runs of consecutive days and missing days.

Runs use the gaps-and-islands rule: within one key, ``day - row_number()``
is constant across consecutive days, so each run is one group of a plain
aggregate. The window is partitioned by the full key, never by a coarse
column, so no single task holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_day_runs(days: DataFrame, keys: list[str], day: str,
                         measures: dict[str, Callable[[str], Column]] | None = None) -> DataFrame:
    """Maximal runs of consecutive calendar days per key.

    ``days`` holds at most one row per key and day. Returns the key columns,
    ``start_date``, ``end_date``, ``days`` and each measure aggregated over
    the run with its function (e.g. ``{"min_stock": F.min}``).
    """
    order = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(day)))
    islands = days.withColumn("__island", F.date_sub(F.col(day), order))
    aggs = [F.min(day).alias("start_date"), F.max(day).alias("end_date")]
    aggs += [fn(name).alias(name) for name, fn in (measures or {}).items()]
    runs = islands.groupBy(*keys, "__island").agg(*aggs).drop("__island")
    return runs.withColumn("days", F.datediff("end_date", "start_date") + 1)


def day_bounds(df: DataFrame, day: str) -> tuple:
    """The first and last day of ``df`` (two scalars, one small job)."""
    row = df.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
    return row["lo"], row["hi"]


def missing_days(present: DataFrame, keys: list[str], day: str) -> DataFrame:
    """Days of the table's period on which a key that occurs at all has no row.

    The days of each key are collected once, at most as many as the period
    has, and taken out of the period's calendar.
    """
    lo, hi = day_bounds(present, day)
    if lo is None:
        return present.select(*keys, F.col(day).alias("missing_date")).limit(0)
    seen = present.groupBy(*keys).agg(F.collect_set(day).alias("__days"))
    calendar = F.sequence(F.lit(lo), F.lit(hi))
    return seen.select(*keys, F.explode(F.array_except(calendar, "__days")).alias("missing_date"))
