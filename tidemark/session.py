"""Session construction and the shared working folder.

Jobs that write intermediate tables, sinks or streaming checkpoints put them
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), never
under a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every tidemark session wants: UTC event time, the last value of a
# repeated JSON member, adaptive execution
# with skew-join splitting and partition coalescing, Arrow for pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Streaming state on local disk, its changes checkpointed to the shared folder.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Settings for a large cluster: start with many shuffle partitions and let
# adaptive execution coalesce them to ~256 MB each (batch), split skewed join
# and aggregation partitions, read files in 256 MB splits, and keep streaming
# state in RocksDB (spilled to local disk, checkpointed to the shared folder).
# A stream fixes its partition count (one state store each) at its first
# checkpoint, so the initial count is kept moderate; batch jobs reading
# ~100 TB raise it per job (e.g. to 20000) and let adaptive execution coalesce.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.files.maxPartitionBytes": "256m",
    **STATE_STORE,
}


def build_session(
    app_name: str = "tidemark",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict | None = None,
    cluster: bool = False,
) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied
    (``cluster`` adds ``CLUSTER_CONF``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if cluster:
        settings.update(CLUSTER_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the cluster names none: a job must not fall back to a
    machine-local folder that other executors cannot see.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), "tidemark", *parts])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, run-unique path under the shared checkpoint folder."""
    return work_path(spark, *parts, uuid.uuid4().hex)
