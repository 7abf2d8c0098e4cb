"""Spark session settings and the shared work folder used by writing jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast choice,
# partition coalescing and skew-join splitting), no web UI, no default
# 200-partition shuffle on small inputs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def local_session(
    cores: int = 8,
    shuffle_partitions: int | None = None,
    time_zone: str | None = None,
    driver_memory: str = "8g",
    app_name: str = "tidemesh",
) -> SparkSession:
    """Build a local-mode session with the settings the jobs expect.

    On a cluster, build the session with the cluster's own launcher and apply
    ``RECOMMENDED_CONF``; ``spark.checkpoint.dir`` must then name a shared
    folder (see :func:`work_root`).
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    # Small inputs still spread over every core after a shuffle: adaptive
    # coalescing keeps partitions of at least this size, not the 1 MB default.
    builder = builder.config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64KB")
    if time_zone:
        builder = builder.config("spark.sql.session.timeZone", time_zone)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and the tables that jobs write.

    It is the session's checkpoint folder (``spark.checkpoint.dir``).  When
    that is unset and Spark runs in local mode, a fresh temporary folder is
    made and set as the checkpoint folder; on a cluster an unset folder is an
    error, because a machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared "
                "by all executors (for example on HDFS or object storage)"
            )
        configured = tempfile.mkdtemp(prefix="tidemesh-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder path under :func:`work_root` that no earlier run has used."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
