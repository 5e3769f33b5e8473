"""Streams of landed feed files, and what each micro-batch knows about them.

The file source picks up new files oldest first and records each in its
checkpoint's offset log before the batch runs, so after a stop the same files
are replayed under the same batch id and none is taken twice. Writers keyed
by the batch id (``batch=<id>`` folders written with overwrite) make the
replay of an unfinished batch replace its own partial output.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def landed_files(spark: SparkSession, path: str, schema: StructType,
                 files_per_batch: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A stream of the raw rows of files landing under ``path``."""
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(path)


def file_order(batch: DataFrame) -> DataFrame:
    """The landing files of one micro-batch in arrival order.

    One row per ``source_file`` with its arrival time (the latest if rows
    disagree) and ``file_rank``, 1 for the earliest; ties go to the smaller
    file name. A micro-batch holds a bounded number of files, so this frame
    is small.
    """
    files = batch.groupBy("source_file").agg(F.max("landed_at").alias("file_landed_at"))
    order = Window.orderBy(F.col("file_landed_at").asc_nulls_last(), F.col("source_file"))
    return files.withColumn("file_rank", F.row_number().over(order))


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def earlier_batches(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """Output of the batches before ``batch_id`` (a replayed batch never sees
    its own earlier, partial output)."""
    try:
        stored = spark.read.parquet(root)
    except AnalysisException:
        return None
    return stored.filter(F.col("batch") < batch_id).drop("batch")


def write_batch(df: DataFrame, root: str, batch_id: int, *partitions: str) -> None:
    """Write one micro-batch's output; a replay of the batch overwrites it."""
    df.write.mode("overwrite").partitionBy(*partitions).parquet(batch_folder(root, batch_id))
