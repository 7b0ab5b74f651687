"""Spark session helpers and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "shiftboard", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs in this package.

    Adaptive execution stays on so shuffle partitions are coalesced and skewed
    joins are split at run time; the web UI is off for batch runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if master and master.startswith("local"):
        # Local mode runs every task inside the driver JVM.
        conf["spark.driver.memory"] = "8g"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Folders chosen for local-mode sessions that name no shared folder, per application.
_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share for staged tables and checkpoints.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session, where
    every task runs on this machine, may fall back to a fresh folder of its
    own when the setting is absent.  Reliable checkpoints are written there.
    """
    sc = spark.sparkContext
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = _LOCAL_FALLBACK.get(sc.applicationId)
        if value is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(f"{CHECKPOINT_CONF} must name a folder shared by the cluster")
            value = tempfile.mkdtemp(prefix="shiftboard-")
            _LOCAL_FALLBACK[sc.applicationId] = value
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, one per run."""
    path = f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=False)
    return path
