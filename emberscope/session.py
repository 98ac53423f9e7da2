"""Session settings that the jobs rely on.

The jobs are written for adaptive query execution: joins against lookups
start as shuffle joins and are turned into broadcast joins at run time only
when the measured side is below ``spark.sql.adaptive.autoBroadcastJoinThreshold``,
and skewed join partitions are split by the skew-join rule.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings applied when this module builds the session. A cluster deployment
# passes its own values through spark-submit; these are the ones the jobs
# assume (adaptive execution on, skew splitting on, no time zone effects).
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming de-duplication state lives in RocksDB (disk-backed), not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "emberscope",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(JOB_CONF)
    if driver_memory:
        conf["spark.driver.memory"] = driver_memory
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder "
                           "for checkpoints and written tables")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Register the configured checkpoint folder with the context.

    The configured ``spark.checkpoint.dir`` always wins. ``fallback`` is used
    only when nothing is configured, as in unit tests on one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or fallback
    if not root:
        return checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one run's scratch output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def job_output_dir(spark: SparkSession, name: str) -> str:
    """A stable folder under the shared checkpoint root for a job's published tables."""
    return os.path.join(checkpoint_root(spark), name)
