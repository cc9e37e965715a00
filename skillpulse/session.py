"""Session settings the jobs rely on, and the shared work folder.

The jobs assume UTC for every date taken from a timestamp and adaptive execution for
runtime join and partition choices. Intermediate tables go under the cluster's
``spark.checkpoint.dir``, the folder every executor can read, never a machine-local one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings applied by build_session; jobs also work under any session that has them.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "skillpulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """Whether ``DataFrame.checkpoint()`` has a folder to write to in this session."""
    return bool(spark.sparkContext.getCheckpointDir())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``, else the SQL warehouse folder.

    Both name storage every executor reaches on a cluster; nothing here falls back to a
    machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/skillpulse/{purpose}-{uuid.uuid4().hex[:12]}"
