"""Writers for the loaded tables: full replacement, per-partition replacement, append.

Replacing a Parquet folder that the same plan still reads would delete its
input half-way, so every replacing write first checks that the target is
not among the plan's input files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _norm(path: str) -> str:
    p = path
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
    return p.rstrip("/")


def refuse_self_overwrite(df: DataFrame, path: str) -> None:
    """Raise if ``df`` reads any file under ``path``."""
    target = _norm(path) + "/"
    for f in df.inputFiles():
        if _norm(f).startswith(target):
            raise ValueError(f"refusing to overwrite {path}: the plan reads from it")


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    only_written_partitions: bool = False,
) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there.

    With ``only_written_partitions`` only the partitions present in ``df``
    are replaced (dynamic partition overwrite), so a rerun for some meshes
    or years leaves the others untouched.
    """
    refuse_self_overwrite(df, path)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if only_written_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path``; earlier rows stay."""
    df.write.mode("append").parquet(path)


def read_back(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def file_bytes(spark: SparkSession, path: str) -> DataFrame:
    """One row: total bytes of the data files under ``path`` and the row count.

    File sizes come from the scan's hidden ``_metadata`` column, one size per
    distinct file, so the sum is computed by the executors.
    """
    df = spark.read.parquet(path)
    files = df.select("_metadata.file_path", "_metadata.file_size")
    per_file = files.groupBy("file_path").agg(
        F.max("file_size").alias("size"), F.count("*").alias("rows")
    )
    return per_file.agg(F.sum("size").alias("n_bytes"), F.sum("rows").alias("n_rows"))


def write_time_clustered(
    df: DataFrame,
    path: str,
    only_written_partitions: bool = False,
    time_col: str = "time_utc",
    partition_cols: tuple[str, ...] = ("year", "month"),
) -> None:
    """Write ``df`` in folders by its ``partition_cols``, rows sorted by time.

    Range partitioning on time gives each task a contiguous span, so each
    folder gets few files whose time ranges barely overlap, and the
    timestamps are stored as microsecond instants, whose min/max statistics
    Parquet readers use to skip row groups.
    """
    # mesh and node break ties, so one crowded hour can still be split
    # across range partitions
    clustered = df.repartitionByRange(time_col, "mesh_id", "node_id").sortWithinPartitions(
        time_col, "mesh_id", "node_id"
    )
    _write_folders(clustered, path, partition_cols, only_written_partitions)


def replace_time_folders(
    clustered: DataFrame, path: str, time_col: str = "time_utc", partition_cols: tuple[str, ...] = ("year", "month")
) -> None:
    """Replace the folders at ``path`` that a table of :func:`write_time_clustered` holds.

    Its files already keep to few folders each, so they are sorted where they are read.
    """
    ordered = clustered.sortWithinPartitions(*partition_cols, time_col, "mesh_id", "node_id")
    _write_folders(ordered, path, partition_cols, only_written_partitions=True)


def _write_folders(df: DataFrame, path: str, partition_cols: tuple[str, ...], only_written_partitions: bool) -> None:
    refuse_self_overwrite(df, path)
    spark = df.sparkSession
    key = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(key)
    spark.conf.set(key, "TIMESTAMP_MICROS")
    try:
        writer = df.write.mode("overwrite").partitionBy(*partition_cols)
        if only_written_partitions:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(path)
    finally:
        spark.conf.set(key, before)


def hadoop_path(spark: SparkSession, path: str):
    """The path and the file system it lies on (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())
