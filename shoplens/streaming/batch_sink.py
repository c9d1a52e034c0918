"""An append-only micro-batch sink that is safe to replay.

``foreachBatch`` may run a batch again after a failure or restart.  Each
batch is written to its own fresh folder ``batch=<id>-<attempt>``; Spark's
``_SUCCESS`` file marks it committed, and a batch that already has a
committed folder is skipped.  Nothing is ever deleted: readers take one
committed folder per batch id.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_BATCH = re.compile(r"^batch=(\d+)-[0-9a-f]+$")


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return jvm, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def committed_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """Batch id -> one committed folder of it."""
    jvm, fs, path = _fs(spark, root)
    if not fs.exists(path):
        return {}
    found: dict[int, str] = {}
    for status in fs.listStatus(path):
        match = _BATCH.match(status.getPath().getName())
        if match and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.setdefault(int(match.group(1)), status.getPath().toString())
    return found


def _is_committed(spark: SparkSession, batch_id: int, root: str) -> bool:
    jvm, fs, path = _fs(spark, root)
    return bool(fs.globStatus(jvm.org.apache.hadoop.fs.Path(path, f"batch={batch_id}-*/_SUCCESS")))


def _new_folder(batch_id: int, root: str) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}-{uuid.uuid4().hex[:12]}"


def append_batch(df: DataFrame, batch_id: int, root: str) -> None:
    """Write one micro-batch unless that batch is already committed."""
    if not _is_committed(df.sparkSession, batch_id, root):
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.parquet(_new_folder(batch_id, root))


def append_text(lines: DataFrame, batch_id: int, root: str) -> None:
    """Write one micro-batch of text lines unless that batch is already committed."""
    if not _is_committed(lines.sparkSession, batch_id, root):
        lines.write.text(_new_folder(batch_id, root))


def read_text(spark: SparkSession, root: str) -> DataFrame:
    """The text lines of all committed batches."""
    folders = list(committed_batches(spark, root).values())
    return spark.read.text(folders) if folders else spark.createDataFrame([], "value string")


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All committed batches, one folder per batch id, with a ``batch_id`` column."""
    folders = [path for _, path in sorted(committed_batches(spark, root).items())]
    if not folders:
        empty = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
        return spark.createDataFrame([], empty)
    return spark.read.parquet(*folders)


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """For running aggregates: each key's value from the latest batch that updated it."""
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = (updates.groupBy(*keys)
              .agg(F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id")).alias("_v")))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
