"""A log of the landing files each incremental run has applied.

Each run writes its files to ``<root>/applied/run=<n>``; a run counts as done
once that folder is committed, which is the last step of a run. A run that
stopped before it keeps no log entry, so the next run takes the same files
again under the same run number and overwrites whatever the stopped run had
written: no file is lost and none is applied twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "source_file string, feed string"


def applied_log(spark: SparkSession, root: str) -> DataFrame:
    """All applied files with their run number; empty before the first run."""
    try:
        return spark.read.parquet(f"{root}/applied")
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA + ", run int")


def last_run(spark: SparkSession, root: str) -> int:
    """Number of the last finished run, 0 before the first (one small scalar)."""
    value = applied_log(spark, root).agg(F.max("run")).first()[0]
    return int(value or 0)


def unapplied(landed: DataFrame, log: DataFrame, feed: str) -> DataFrame:
    """Rows of ``landed`` whose landing file no finished run has applied."""
    done = log.filter(F.col("feed") == feed).select("source_file").distinct()
    return landed.join(done, "source_file", "left_anti")


def record_run(spark: SparkSession, root: str, run: int, files: DataFrame) -> None:
    """Commit run ``run``: store its (source_file, feed) rows."""
    files.select("source_file", "feed").distinct().coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{root}/applied/run={run}")

