"""Spark session settings and the shared work folder.

Jobs that must write intermediate tables (keyed loads, snapshots, streaming
state) write them below the cluster's shared checkpoint folder, read from the
session's ``spark.checkpoint.dir``.  Only a local-mode session with no such
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every cargolake session should carry: adaptive execution for
# runtime re-planning and skew splitting, UTC for timestamps, Arrow for the
# few pandas-backed steps, and checkpointed rows dropped once nothing uses them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Settings for a large cluster reading tens of terabytes of orders.  The
# order-id shuffle of the deduplication moves every order row once, so it
# starts with many partitions and lets adaptive execution coalesce them to
# about 256 MB each (and split skewed ones); Parquet scans are cut into
# 512 MB splits.  Broadcasts are decided by the row bounds in
# ``cargolake.operators.broadcast`` and, for aggregates, by adaptive
# execution's measured sizes under 64 MB.
LARGE_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(1024 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(512 * 1024 * 1024),
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(
    app_name: str = "cargolake",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
    large_cluster: bool = False,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``large_cluster`` adds ``LARGE_CLUSTER_CONF`` (partition sizing for tens
    of terabytes); ``shuffle_partitions`` and ``extra_conf`` override both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if large_cluster:
        conf.update(LARGE_CLUSTER_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for its state"
        )
    root = tempfile.mkdtemp(prefix="cargolake-checkpoints-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root}/cargolake/{purpose}-{uuid.uuid4().hex[:12]}"
    if spark.sparkContext.master.startswith("local[") and path.startswith(("/", "file:")):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
