"""Keep one row per key, chosen by an explicit, repeatable order.

``dropDuplicates`` keeps an arbitrary copy. Here the copy is the one that has
none before it in the order of its key, so the result does not depend on
partitioning. Rows are sorted after the shuffle only. A limit on ``row_number``
would sort every input split as well, and a split of well compressed files takes
gigabytes in memory, to save the few rows that are copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.rows import null_count

_FIRST = "__first"
_NULLS = "__nulls"


def keep_first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys`` (NULL key parts group together): the first by ``order``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    first = F.lag(F.lit(True)).over(window).isNull()
    return df.withColumn(_FIRST, first).filter(F.col(_FIRST)).drop(_FIRST)


def keep_fullest_per_key(df: DataFrame, keys: list[str], counted: list[str],
                         tie_breaks: list[Column]) -> DataFrame:
    """One row per key: the copy with the fewest NULLs among ``counted``.

    Ties go to ``tie_breaks`` in order.
    """
    ranked = df.withColumn(_NULLS, null_count(*counted))
    return keep_first_per_key(ranked, keys, [F.col(_NULLS).asc(), *tie_breaks]).drop(_NULLS)


def ascending_nulls_last(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]
