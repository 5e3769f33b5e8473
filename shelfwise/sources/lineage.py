"""Load lineage: when a row was loaded and from where."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INGESTED_AT = "_ingested_at"
SOURCE_FILE = "_source_file"


def load_time(at: datetime | Column | None = None) -> Column:
    """One load time for every row of a load, fixed when the plan is built.

    A literal rather than ``current_timestamp()``: the same plan evaluated
    twice (write, then count) still gives one value. A stream passes
    ``current_timestamp()``, which is fixed per micro-batch.
    """
    if isinstance(at, Column):
        return at
    at = at or datetime.now(timezone.utc)
    return F.lit(at).cast("timestamp")


def file_path_of(df: DataFrame, fallback: str) -> Column:
    """The path of the file each row was read from, or ``fallback``.

    File sources expose the hidden ``_metadata.file_path`` column; a
    DataFrame built another way names its table instead.
    """
    try:
        path = df.metadataColumn("_metadata").getField("file_path")
        df.select(path)
        return path
    except (AnalysisException, AttributeError):
        return F.lit(fallback)


def with_lineage(df: DataFrame, source: Column, ingested_at: datetime | None = None) -> DataFrame:
    """Append ``_ingested_at`` and ``_source_file`` to every row."""
    return df.withColumns({INGESTED_AT: load_time(ingested_at), SOURCE_FILE: source.cast("string")})
