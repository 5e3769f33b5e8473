"""Stored tables kept by block, so that a run reads and writes only what it touches.

A table's rows lie in blocks, each a folder in the part that last rebuilt it:

- ``<root>/<table>/part=<id>/block=<name>``: the rows;
- ``<root>/blocks/run=<n>``: which part holds each block after run ``n``.

A run writes new parts beside the stored ones and its list of blocks last. Until
then readers see the run before, and a stopped run leaves nothing behind but
folders that no list names. Redoing a run replaces its list. Parts are never
removed here; ``superseded_parts`` names those that can be.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK = "block"
LIST_SCHEMA = "table_name string, block string, part string"


def last_listed_run(spark: SparkSession, root: str, upto: int | None = None) -> int:
    """The last run, or the last up to ``upto``, with a list of blocks; 0 if none."""
    try:
        runs = spark.read.parquet(f"{root}/blocks").select("run")
    except AnalysisException:
        return 0
    if upto is not None:
        runs = runs.filter(F.col("run") <= upto)
    return int(runs.agg(F.max("run")).first()[0] or 0)


def listed_blocks(spark: SparkSession, root: str, run: int) -> DataFrame:
    """table_name, block and part of every block after ``run``; none for run 0."""
    if run == 0:
        return spark.createDataFrame([], LIST_SCHEMA)
    return spark.read.schema(LIST_SCHEMA).parquet(f"{root}/blocks/run={run}")


def read_blocks(spark: SparkSession, root: str, run: int, table: str, names: list[str] | None = None) -> DataFrame | None:
    """The rows of a table after ``run``, of the named blocks alone if ``names``
    is given: other folders are not even listed. None if no such block is held."""
    held = listed_blocks(spark, root, run).filter(F.col("table_name") == table)
    if names is not None:
        held = held.filter(F.col(BLOCK).isin(names))
    paths = [f"{root}/{table}/part={row.part}/{BLOCK}={row.block}" for row in held.collect()]
    return spark.read.parquet(*paths) if paths else None


def write_blocks(rows: DataFrame, root: str, table: str, gather: bool = True) -> DataFrame:
    """Write rows with a ``block`` column as a new part; returns its list of blocks.

    The rows of a block are brought together first. Without ``gather`` they are written
    from where they lie: for rows dealt by block already, or a single large block."""
    part = uuid.uuid4().hex
    path = f"{root}/{table}/part={part}"
    (rows.repartition(BLOCK) if gather else rows).write.partitionBy(BLOCK).parquet(path)
    spark = rows.sparkSession
    try:
        written = spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], LIST_SCHEMA)
    return written.select(F.lit(table).alias("table_name"), F.col(BLOCK).cast("string").alias(BLOCK), F.lit(part).alias("part")).distinct()


def list_blocks(spark: SparkSession, root: str, run: int, previous: int, written: list[DataFrame],
                touched: dict[str, list[str]]) -> None:
    """Finish ``run``: its list is that of run ``previous`` with the ``touched``
    blocks of each table replaced by those ``written``."""
    stale = F.lit(False)
    for table, names in touched.items():
        stale = stale | ((F.col("table_name") == table) & F.col(BLOCK).isin(names))
    kept = listed_blocks(spark, root, previous).filter(~stale)
    reduce(DataFrame.union, written, kept).coalesce(1).write.mode("overwrite").parquet(f"{root}/blocks/run={run}")


def block_names(rows: DataFrame) -> list[str]:
    """The blocks that rows fall in: a few names, as blocks are large."""
    return sorted(row[0] for row in rows.select(BLOCK).distinct().collect())


def superseded_parts(spark: SparkSession, root: str, table: str) -> list[str]:
    """Folders of parts that held blocks in an earlier run and hold none now."""
    run = last_listed_run(spark, root)
    if run == 0:
        return []
    ever = spark.read.parquet(f"{root}/blocks").filter((F.col("table_name") == table) & (F.col("run") < run)).select("part")
    now = listed_blocks(spark, root, run).select("part")
    return sorted(f"{root}/{table}/part={row.part}" for row in ever.distinct().join(now, "part", "left_anti").collect())
