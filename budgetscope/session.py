"""Spark session helpers and shared storage locations."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Session settings the analysis relies on: UTC timestamps and adaptive
# execution, which coalesces small shuffles, splits skewed join partitions
# and turns joins with a small measured side into broadcast joins.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "budgetscope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def bound_batches(spark: SparkSession, rows: int = 2000) -> None:
    """From now on, send at most this many rows at once to Python workers.

    Their memory grows with the texts of one batch, which Spark limits by rows
    alone.  A lower limit of the session stays.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, rows)


# Bytes that one task reads from files or from a shuffle, and the number of parts
# that a shuffle is dealt to before small ones are joined up to that size.
PARTITION_BYTES = 16 * 1024 * 1024
SHUFFLE_PARTS = 200


def _bytes(size: str) -> int:
    """A size as Spark's settings give it, such as ``64MB``, ``16m`` or ``1048576b``."""
    number, unit = re.fullmatch(r"(\d+)\s*([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def bound_partitions(spark: SparkSession) -> None:
    """From now on, split large tables among more tasks instead of larger ones.

    Aggregates keep their groups in memory, several times the size of what their
    task reads.  By default that grows with the input up to 128 MB a task.  Lower
    limits of the session stay.
    """
    for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        if _bytes(spark.conf.get(key)) > PARTITION_BYTES:
            spark.conf.set(key, f"{PARTITION_BYTES}b")
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    parts = spark.conf.get(key, None) or spark.conf.get("spark.sql.shuffle.partitions")
    if int(parts) < SHUFFLE_PARTS:
        spark.conf.set(key, SHUFFLE_PARTS)
    # Small parts of cached tables are joined too; each later step would start a task for every one.
    spark.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", True)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Reliable checkpoints and intermediate tables go there, because it is
    storage every executor and the driver can reach and that outlives the
    loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), *parts])


def fresh_shared_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder."""
    return shared_path(spark, f"{name}-{uuid.uuid4().hex}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; errors of the storage are raised."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)
