"""Session settings and the shared working folder.

Jobs that must cut lineage or keep streaming state write under the folder the
cluster names in ``spark.checkpoint.dir``; this module reads that setting from the
session and hands out a fresh sub-folder per run, so two runs never share state.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Re-plan shuffles at run time: merge small partitions, split skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Scan splits that keep a task's input well inside executor memory.
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Keyed streaming state on local disk (RocksDB), checkpointed as change logs,
    # so billions of running keys neither fill the heap nor rewrite whole snapshots.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "streamtables",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Timestamps are handled in UTC, AQE re-plans shuffles at run time, and
    streaming state lives in RocksDB so large keyed aggregates spill to disk.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Spark's own default root for streaming checkpoints,
    ``spark.sql.streaming.checkpointLocation``, is used when that is unset.
    Raises when the session names neither: a machine-local default would
    break on a cluster, so the caller must configure it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/{name}-{stamp}-{uuid.uuid4().hex[:10]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
