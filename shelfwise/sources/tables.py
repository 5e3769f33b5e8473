"""Stored tables, namespaces and views in the session catalog.

Tables are written with ``saveAsTable`` into the warehouse the cluster
configures (``spark.sql.warehouse.dir``), as Parquet unless told otherwise.
A Parquet overwrite would silently replace a table's schema, so
``replace_table`` compares schemas first and refuses a different one.

Every load is a new folder at the table's location, and the table then points to
it. Who reads the table meanwhile keeps the files of the load before. Former loads
are never removed here.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


LOAD = "load-"


class SchemaMismatchError(RuntimeError):
    """A load's schema differs from the stored table's; nothing was written."""


def quote_name(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_name(namespace)}")


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_location(spark: SparkSession, name: str) -> str:
    """Where table ``name`` keeps its files: a folder under its namespace's
    location (the warehouse the cluster configures)."""
    if "." in name:
        namespace, table = name.rsplit(".", 1)
        base = spark.catalog.getDatabase(namespace).locationUri
    else:
        table = name
        base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{table}"


def attach_stored(spark: SparkSession, name: str, fmt: str = "parquet") -> bool:
    """Register files a table left at its location in an earlier session.

    The session catalog may forget a table (a new driver, an in-memory
    catalog) while its files stay in the warehouse; attaching them lets the
    schema check and the rerun see the stored table. Returns whether the
    table is known afterwards.
    """
    if table_exists(spark, name):
        return True
    path = table_location(spark, name)
    try:
        files = spark.read.format(fmt).option("recursiveFileLookup", "true").load(path).inputFiles()
    except AnalysisException:
        return False
    loads = [part for file in files for part in file.split("/") if part.startswith(LOAD)]
    spark.catalog.createTable(name, path=f"{path}/{max(loads)}" if loads else path, source=fmt)
    return True


def point_to(spark: SparkSession, name: str, path: str, fmt: str) -> None:
    """Let table ``name`` show the files under ``path``."""
    if table_exists(spark, name) and _shape(spark.table(name).schema) == _shape(spark.read.format(fmt).load(path).schema):
        spark.sql(f"ALTER TABLE {quote_name(name)} SET LOCATION '{path}'")
    else:
        # The tables are external: dropping one leaves its files.
        spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")
        spark.catalog.createTable(name, path=path, source=fmt)
    spark.catalog.refreshTable(name)


def check_same_schema(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Raise ``SchemaMismatchError`` if ``name`` exists with other columns or types."""
    if table_exists(spark, name):
        stored = spark.table(name).schema
        if _shape(stored) != _shape(df.schema):
            raise SchemaMismatchError(
                f"{name}: stored schema {stored.simpleString()} differs from load "
                f"schema {df.schema.simpleString()}; the table was left unchanged"
            )


def replace_table(df: DataFrame, name: str, *, keep_schema: bool = True,
                  fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace the rows of table ``name`` with ``df``.

    ``keep_schema=True`` refuses a load whose schema differs from the stored
    table's (bronze); ``False`` lets the write replace the schema (silver).
    The namespace of ``name`` is created if missing. The loads lie at a fixed
    location, so a rerun in a new session finds the last one.
    """
    spark = df.sparkSession
    if "." in name:
        ensure_namespace(spark, name.rsplit(".", 1)[0])
    attach_stored(spark, name, fmt)
    if keep_schema:
        check_same_schema(spark, df, name)
    path = f"{table_location(spark, name)}/{LOAD}{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    df.write.format(fmt).partitionBy(*partition_by or []).save(path)
    point_to(spark, name, path, fmt)
    if partition_by:
        spark.catalog.recoverPartitions(name)


def stored_rows(spark: SparkSession, name: str) -> int:
    """Row count read back from a stored table (a small report, not data)."""
    spark.catalog.refreshTable(name)
    return spark.table(name).count()


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` as a session view ``name``; returns the view's DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)

