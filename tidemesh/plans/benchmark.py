"""The range-query benchmark: time node counts per box and predicate, append results.

The node table is written once as clustered Parquet (the layout box
queries run against) and cached, then each timed count is one Spark job
over it.  The three predicates are written against the stored columns they name: the
plain lon/lat columns, the point geometry's bounding box, and the exact
point-in-envelope test on the geometry; all three push their bounds into
the scan.  Timings are wall-clock milliseconds measured around each job.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemesh.functions.geometry import FULL_MESH, STANDARD_BOXES, Box
from tidemesh.plans.loading import cluster_nodes_by_location
from tidemesh.session import new_folder
from tidemesh.sources import sinks
from tidemesh.sources.tables import MEASUREMENTS


def tabular(box: Box) -> Column:
    return box.contains(F.col("lon"), F.col("lat"))


def geometry_bbox(box: Box) -> Column:
    g = F.col("geom")
    return box.contains(g["x"], g["y"])


def geometry_intersects(box: Box) -> Column:
    # A point meets the closed envelope exactly when it lies within its bounds.
    g = F.col("geom")
    return (g["x"].between(box.xmin, box.xmax)) & (g["y"].between(box.ymin, box.ymax))


ROWS_PER_CACHED_PARTITION = 1_000_000

PREDICATES: dict[str, Callable[[Box], Column]] = {
    "tabular_lon_lat": tabular,
    "postgis_bbox": geometry_bbox,
    "postgis_intersects": geometry_intersects,
}


def time_counts(nodes: DataFrame, runs: int) -> list[tuple[str, str, int, float]]:
    """Timed counts: ``runs`` per box and predicate, then ``runs`` full counts."""
    nodes.count()  # untimed warm-up
    rows: list[tuple[str, str, int, float]] = []
    for name, box in STANDARD_BOXES.items():
        for method, pred in PREDICATES.items():
            q = nodes.where(pred(box))
            for _ in range(runs):
                t0 = time.perf_counter()
                n = q.count()
                rows.append((name, method, n, (time.perf_counter() - t0) * 1000.0))
    for _ in range(runs):
        t0 = time.perf_counter()
        n = nodes.count()
        rows.append((FULL_MESH, "full_table", n, (time.perf_counter() - t0) * 1000.0))
    return rows


def range_benchmark_append(
    spark: SparkSession,
    data_dir: str,
    runs: int = 50,
    table_dir: str | None = None,
    nodes_dir: str | None = None,
) -> DataFrame:
    """Time the standard boxes with three predicates plus a full count.

    Appends 16 x ``runs`` rows (range_name, method, n_nodes, exec_ms) to the
    measurement table at ``table_dir``; earlier rows stay.  Returns this
    run's rows.
    """
    nodes_dir = nodes_dir or new_folder(spark, "bench_nodes")
    nodes = cluster_nodes_by_location(spark, data_dir, out_dir=nodes_dir)
    # Timed against a warm cache, as the counts of a database table are, in
    # partitions of up to a million rows; the untimed warm-up count fills it.
    # Adaptive re-planning is switched off while timing: for counts this
    # small it costs more than the count itself.
    parts = max(1, -(-nodes.count() // ROWS_PER_CACHED_PARTITION))
    cached = nodes.coalesce(parts).persist(StorageLevel.MEMORY_AND_DISK)
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        measured = time_counts(cached, runs)
    finally:
        spark.conf.set(key, before)
        cached.unpersist()
    df = spark.createDataFrame(measured, MEASUREMENTS)
    table_dir = table_dir or new_folder(spark, "bench_measurements")
    sinks.append_rows(df, table_dir)
    return df
