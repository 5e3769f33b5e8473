"""Key integrity checks: orphans, NULLs, repeated keys, relationships.

Every check returns a DataFrame (violations or counts) instead of printing,
so checks compose into reports and a run can stop on them. Parents are
reduced to their distinct keys before any join, so a repeated parent key can
never multiply child rows, and the parent side is small enough for Spark to
broadcast when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose ``key`` equals no parent key; NULL keys are orphans."""
    return child.join(parent.select(key).distinct(), key, "left_anti")


def matched_flag(child: DataFrame, parent: DataFrame, key: str, flag: str = "__matched") -> DataFrame:
    """``child`` with a boolean column telling whether its key has a parent."""
    keys = parent.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return child.join(keys, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def orphan_audit(child: DataFrame, parent: DataFrame, key: str,
                 child_name: str, parent_name: str) -> DataFrame:
    """One row: child rows, orphan rows, NULL-key orphans, distinct orphaned
    keys and the orphan rate of one child-to-parent link."""
    flagged = matched_flag(child.select(key), parent, key)
    orphan = ~F.col("__matched")
    return flagged.agg(
        F.count(F.lit(1)).alias("child_rows"),
        F.count(F.when(orphan, 1)).cast("bigint").alias("orphan_rows"),
        F.count(F.when(F.col(key).isNull(), 1)).cast("bigint").alias("null_key_rows"),
        F.count_distinct(F.when(orphan, F.col(key))).alias("orphan_keys"),
    ).select(
        F.lit(child_name).alias("child"), F.lit(parent_name).alias("parent"),
        F.lit(key).alias("key_column"), "child_rows", "orphan_rows", "null_key_rows",
        "orphan_keys",
        F.when(F.col("child_rows") > 0, F.col("orphan_rows") / F.col("child_rows"))
        .cast("double").alias("orphan_rate"),
    )


def orphan_key_counts(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Each distinct orphaned key value (NULL included) with its row count.

    Rows are counted by key before the join, so a frequent key is one row there."""
    counts = child.groupBy(key).agg(F.count(F.lit(1)).alias("orphan_rows"))
    return orphan_rows(counts, parent, key).select(key, "orphan_rows")


def null_violations(df: DataFrame, column: str | Column) -> DataFrame:
    """The rows behind a not-null failure of ``column``."""
    c = F.col(column) if isinstance(column, str) else column
    return df.filter(c.isNull())


def duplicate_key_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values occurring more than once (NULL equal to NULL), with counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def count_not_null_failures(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.count(F.when(F.col(column).isNull(), 1)).cast("bigint").alias("failures"))


def count_unique_failures(df: DataFrame, keys: list[str]) -> DataFrame:
    return duplicate_key_counts(df.select(*keys), keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("failures")
    )


def count_relationship_failures(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Rows whose non-NULL ``key`` is absent from ``parent``; NULL passes."""
    return orphan_rows(child.select(key).filter(F.col(key).isNotNull()), parent, key).agg(
        F.count(F.lit(1)).cast("bigint").alias("failures")
    )


def assertion(failures: DataFrame, model: str, check_name: str) -> DataFrame:
    """Label a one-row failure count as an assertion result."""
    return failures.select(
        F.lit(model).alias("model"), F.lit(check_name).alias("check_name"),
        F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )
