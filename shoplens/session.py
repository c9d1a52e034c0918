"""Spark session helpers and the shared work folder.

Jobs that write folders (exports, merges, streams) put them under the
cluster's shared checkpoint folder, read from ``spark.checkpoint.dir``.  A
default is set only when the session has none, which is the case in local
tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (seen order ids, running totals) can outgrow executor
    # memory; RocksDB keeps it on local disk and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = "local[*]", app_name: str = "shoplens",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on and UTC time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


TARGET_PARTITION_BYTES = 200 * 1024 * 1024
"""Shuffle partition size to aim for: large enough to amortise task start-up,
small enough that aggregation and sort buffers fit without heavy spilling."""


def cluster_conf(input_bytes: int, executors: int, cores_per_executor: int) -> dict[str, str]:
    """Settings for a run over ``input_bytes`` of compressed Parquet on a cluster.

    The initial shuffle partition count covers the input at about 200 MB per
    partition (at least two waves of tasks); adaptive execution then merges
    small partitions and splits skewed ones at run time.
    """
    slots = max(1, executors * cores_per_executor)
    partitions = max(2 * slots, -(-input_bytes // TARGET_PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES // 2),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(TARGET_PARTITION_BYTES),
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, a fresh local folder is created and set as
    the checkpoint folder, so ``DataFrame.checkpoint()`` works too.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="shoplens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A path that does not exist yet, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/shoplens/{purpose}-{uuid.uuid4().hex[:12]}"
