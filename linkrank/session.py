"""Session helpers: a tuned session builder and the shared work folder.

Jobs that cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``.  On a cluster that folder must be shared
storage (HDFS, an object store); the library never invents a machine-local one
there.  Only a local-mode session without a checkpoint folder gets a fresh
temporary one, since local mode runs on one machine anyway.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "linkrank",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and skew handling on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Let Spark delete checkpoint files of frames that are no longer referenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None when none is set."""
    return spark.sparkContext.getCheckpointDir()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a temporary one only in local mode."""
    current = checkpoint_dir(spark)
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return checkpoint_dir(spark)
    if not _is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder on shared storage; "
            "iterative jobs cut lineage and write intermediate tables there"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="linkrank-checkpoints-"))
    return checkpoint_dir(spark)


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder for one job run."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, the unit all co-partitioned layouts use."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
