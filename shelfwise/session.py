"""Spark session settings and the shared work folder.

``build_session`` is for command-line runs and tests; on a cluster the
session comes from the platform and only ``shared_folder`` is used, which
reads ``spark.checkpoint.dir`` from the session.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shelfwise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The configured value is used, not the per-application subfolder Spark
    makes for ``checkpoint()``, so state kept here outlives one driver.
    Raises when it is unset: jobs that keep state must write to storage every
    executor and a restarted driver can reach.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return folder.rstrip("/")


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return "/".join([checkpoint_folder(spark), *parts])


def fresh_shared_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    return shared_folder(spark, f"{label}-{uuid.uuid4().hex[:12]}")


def state_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder in the warehouse for the state of ``job`` fed from
    ``source``; the same job on the same source resumes."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return "/".join([spark.conf.get("spark.sql.warehouse.dir").rstrip("/"), "shelfwise-state", job, digest])
