"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwise.session import fresh_shared_folder


def stored(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written once to a new folder below ``spark.checkpoint.dir`` and
    read back: its steps are not repeated, and a lost executor costs nothing."""
    path = fresh_shared_folder(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stored_by(frame: DataFrame, key: str, label: str, buckets: int | None = None) -> DataFrame:
    """``stored``, in buckets by ``key``: grouping or joining by it reads the rows from
    where they lie and does not shuffle them. Meant for a key that each partition of
    ``frame`` has few values of, as every partition writes a file for each bucket."""
    spark, path = frame.sparkSession, fresh_shared_folder(frame.sparkSession, label)
    name = path.rsplit("/", 1)[-1].replace("-", "_")
    buckets = buckets or max(1, frame.rdd.getNumPartitions())
    frame.write.bucketBy(buckets, key).option("path", path).saveAsTable(name)
    found = spark.table(name)
    # Only the catalog's entry goes: the files were written to a path and stay.
    spark.sql(f"DROP TABLE {name}")
    return found
