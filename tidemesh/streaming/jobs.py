"""Streaming jobs: the current hindcast table, monthly wave maps and the live timing summary.

All read Parquet files as they land in a folder, with a fixed schema, and
keep their progress in a checkpoint folder, so a restart after a stop
resumes after the last committed batch: nothing is lost and nothing is
applied twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemesh.operators import hindcast as hc
from tidemesh.operators.quantiles import group_medians
from tidemesh.plans.common import CURRENT_HINDCAST_CTE, VALID_NODES_CTE, sql_isnan, valid_nodes
from tidemesh.plans.hindcast import TABLE_SCHEMA, merge_deliveries, with_time_folders
from tidemesh.session import new_folder, work_root
from tidemesh.sources import sinks
from tidemesh.sources.tables import SCHEMAS, table_path

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("range_name", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("n_nodes", T.IntegerType()),
        T.StructField("n_runs", T.LongType()),
        T.StructField("median_ms", T.DoubleType()),
        T.StructField("avg_ms", T.DoubleType()),
        T.StructField("last_run_at", T.TimestampType()),
    ]
)
SUMMARY_COLUMNS = SUMMARY_SCHEMA.fieldNames()

# Size of the files that one batch takes.
BATCH_BYTES = 1 << 30

# Side of a wave map's cells in degrees.
MAP_CELL = 0.25
MAP_KEY = ["mesh_id", "cell_x", "cell_y", "year", "month"]
WAVE_MAPS = T.StructType(
    [
        T.StructField("mesh_id", T.LongType()),
        *[T.StructField(name, T.IntegerType()) for name in MAP_KEY[1:]],
        T.StructField("n_values", T.LongType()),
        T.StructField("mean_hs", T.DoubleType()),
        T.StructField("max_hs", T.DoubleType()),
    ]
)

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_source(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts.

    File stream sources watch a folder or a glob pattern; a single file is
    turned into a pattern matching only itself.
    """
    if sinks.is_file(spark, path):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def read_stream(spark: SparkSession, source: str, table: str, files_per_batch: int | None) -> DataFrame:
    """Rows of the files at ``source``, by ``files_per_batch`` or else by BATCH_BYTES at a time.

    Every batch renews what it touches of the history, so many small files share one.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(stream_source(spark, source))


def run_hindcast_upsert_stream(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> None:
    """Upsert every delivered batch into the current hindcast table, then stop.

    Each micro-batch is merged by :func:`tidemesh.plans.hindcast.merge_deliveries`
    into the year partitions it touches, through a staging folder named by
    the batch id: a batch replayed after a failure reuses its finished
    staging output, and merging is idempotent (latest delivery wins), so a
    replay never changes the result.  Late corrections for old hours merge
    like any other row; no watermark drops them.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        staging = os.path.join(checkpoint_dir, "staging", f"batch={batch_id}")
        merge_deliveries(spark, batch, table_dir, staging_dir=staging)

    stream = read_stream(spark, source, "hindcast_values", files_per_batch)
    query = (
        stream.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", os.path.join(checkpoint_dir, "progress"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def hindcast_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current hindcast table from the delivery stream; return it."""
    table_dir = new_folder(spark, "hindcast_stream_table")
    checkpoint_dir = new_folder(spark, "hindcast_stream_checkpoint")
    run_hindcast_upsert_stream(spark, table_path(data_dir, "hindcast_values"), table_dir, checkpoint_dir)
    return spark.read.schema(TABLE_SCHEMA).parquet(table_dir).select(*hc.COLUMNS)


def run_wave_map_stream(
    spark: SparkSession,
    source: str,
    nodes: DataFrame,
    maps_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> None:
    """Keep monthly wave-height maps current with every delivered batch, then stop.

    ``nodes``: mesh_id, node_id, lon, lat of the valid nodes.  Greatest values cannot be
    taken back from a sum, so the job keeps the current value of every node and hour, in
    folders by month, and each batch renews the maps of the months it touches from them.
    A correction thus replaces the old value wherever it counted, however late it comes,
    and the maps do not depend on how rows are batched.  A batch that is replayed after a
    stop merges to the same values and writes the same maps.
    """
    work_root(spark)
    cells = nodes.select(
        "mesh_id", "node_id",
        *[F.floor(F.col(c) / MAP_CELL).cast("int").alias(f"cell_{axis}") for c, axis in (("lon", "x"), ("lat", "y"))],
    ).checkpoint()
    current_dir = os.path.join(checkpoint_dir, "current")

    def renew(batch: DataFrame, batch_id: int) -> None:
        # At most one row per calendar month of the hourly axis.
        months = [tuple(r) for r in with_time_folders(batch.select("time_utc")).select("year", "month").distinct().collect()]
        if not months:
            return
        merge_deliveries(spark, batch, current_dir, staging_dir=os.path.join(checkpoint_dir, "staging", f"batch={batch_id}"))
        touched = (F.col("year") * 100 + F.col("month")).isin([100 * y + m for y, m in months])
        values = spark.read.schema(TABLE_SCHEMA).parquet(current_dir).where(touched).where(hc.finite(F.col("hs")))
        maps = values.join(cells, ["mesh_id", "node_id"]).groupBy(*MAP_KEY).agg(
            F.count("*").alias("n_values"), F.avg("hs").alias("mean_hs"), F.max("hs").alias("max_hs")
        )
        # A row without values stands for every month, so that one left empty is replaced too.
        marks = spark.createDataFrame(months, "year int, month int").withColumn("n_values", F.lit(0).cast("bigint"))
        # One task writes a month, so that folders do not get a small file from every task.
        renewed = maps.unionByName(marks, allowMissingColumns=True).repartition("year", "month")
        sinks.replace_table(renewed, maps_dir, ["year", "month"], only_written_partitions=True)

    stream = read_stream(spark, source, "hindcast_values", files_per_batch)
    query = (
        stream.writeStream.foreachBatch(renew)
        .option("checkpointLocation", os.path.join(checkpoint_dir, "progress"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_wave_maps(spark: SparkSession, maps_dir: str) -> DataFrame:
    """The maps as :func:`run_wave_map_stream` left them, one row per mesh, cell and month with a value."""
    return spark.read.schema(WAVE_MAPS).parquet(maps_dir).where("n_values > 0").select(*WAVE_MAPS.fieldNames())


def wave_map_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly wave-height maps on a quarter-degree grid, kept from the delivery stream."""
    maps_dir, checkpoint_dir = new_folder(spark, "wave_maps"), new_folder(spark, "wave_maps_checkpoint")
    nodes = valid_nodes(spark, data_dir)
    run_wave_map_stream(spark, table_path(data_dir, "hindcast_values"), nodes, maps_dir, checkpoint_dir)
    return read_wave_maps(spark, maps_dir)


WAVE_MAP_STREAM_SQL = f"""
WITH {VALID_NODES_CTE}, {CURRENT_HINDCAST_CTE}
SELECT mesh_id, CAST(floor(lon / 0.25) AS INTEGER) AS cell_x, CAST(floor(lat / 0.25) AS INTEGER) AS cell_y,
       CAST(year(time_utc AT TIME ZONE 'UTC') AS INTEGER) AS year, CAST(month(time_utc AT TIME ZONE 'UTC') AS INTEGER) AS month,
       count(*) AS n_values, avg(hs) AS mean_hs, max(hs) AS max_hs
FROM current_values JOIN valid_nodes USING (mesh_id, node_id)
WHERE hs IS NOT NULL AND NOT {sql_isnan('hs')} AND abs(hs) < 'inf'::DOUBLE
GROUP BY ALL
"""


def run_bench_summary_stream(
    spark: SparkSession,
    source: str,
    summary_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> None:
    """Keep the per-range, per-method timing summary current as runs arrive.

    Repeated runs are dropped by run_id across batches (the state store
    keeps the run ids seen, spread over its partitions by run_id).  Each
    batch's new runs are written to a run table under the checkpoint folder,
    in a folder named by the batch id, so a batch replayed after a failure
    replaces its own files and is never counted twice.  The summary is then
    recomputed from that table with :func:`group_medians`, whose exact
    medians never hold a whole group's values in one task (a streaming
    aggregation would keep every value of a group in one state row), and
    replaces the previous summary.
    """
    runs_dir = os.path.join(checkpoint_dir, "runs")

    def publish(new_runs: DataFrame, batch_id: int) -> None:
        new_runs.write.mode("overwrite").parquet(os.path.join(runs_dir, f"batch={batch_id}"))
        seen = spark.read.schema(SCHEMAS["bench_runs"]).parquet(runs_dir)
        summary = group_medians(
            seen,
            ["range_name", "method", "n_nodes"],
            "exec_ms",
            median_alias="median_ms",
            count_alias="n_runs",
            aggs=(F.avg("exec_ms").alias("avg_ms"), F.max("run_at").alias("last_run_at")),
        )
        summary.select(*SUMMARY_COLUMNS).write.mode("overwrite").parquet(summary_dir)

    # The run ids seen live in the state store; a RocksDB store keeps them
    # on local disk instead of the JVM heap.  The provider is recorded in
    # the checkpoint, so the session setting is put back once the query has
    # run.
    chosen = spark.conf.get(STATE_STORE_KEY, None)
    if not chosen:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)

    runs = read_stream(spark, source, "bench_runs", files_per_batch).dropDuplicates(["run_id"])
    try:
        query = (
            runs.writeStream.outputMode("append")
            .foreachBatch(publish)
            .option("checkpointLocation", os.path.join(checkpoint_dir, "progress"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        if not chosen:
            spark.conf.unset(STATE_STORE_KEY)


def bench_stream_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the timing-summary stream over the runs table; return the summary."""
    summary_dir = new_folder(spark, "bench_summary")
    checkpoint_dir = new_folder(spark, "bench_summary_checkpoint")
    run_bench_summary_stream(spark, table_path(data_dir, "bench_runs"), summary_dir, checkpoint_dir)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(summary_dir)


BENCH_STREAM_SUMMARY_SQL = """
WITH r AS (SELECT * FROM bench_runs QUALIFY row_number() OVER (PARTITION BY run_id) = 1)
SELECT range_name, method, n_nodes, count(exec_ms) AS n_runs,
       quantile_cont(exec_ms, 0.5) AS median_ms, avg(exec_ms) AS avg_ms, max(run_at) AS last_run_at
FROM r GROUP BY range_name, method, n_nodes
"""
