"""The model's hourly UTC time axis, generated on the executors.

The axis comes from constants, not from the delivered time file: the file is
only checked for a variable named exactly ``TIME``.  Ids are positions
(``time_id = 1`` for the first step), computed from ``spark.range`` so the
axis is built in parallel with no global numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemesh.operators.hindcast import AXIS_START_MS, AXIS_STEP_MS, AXIS_STEPS

TIME_VARIABLE = "TIME"


def time_axis(spark: SparkSession, num_partitions: int | None = None) -> DataFrame:
    """time_id (1-based) and time_utc, the instant start + (time_id - 1) hours."""
    ids = spark.range(1, AXIS_STEPS + 1, numPartitions=num_partitions)
    ms = F.lit(AXIS_START_MS) + (F.col("id") - 1) * F.lit(AXIS_STEP_MS)
    return ids.select(F.col("id").cast("int").alias("time_id"), F.timestamp_millis(ms).alias("time_utc"))


def require_time_variable(catalog: DataFrame, mesh_id: int = 1) -> None:
    """Raise unless the catalogued mesh names the exact variable TIME.

    Looks up a single catalogue row; nothing else reaches the Spark driver.
    """
    row = (
        catalog.where(F.col("mesh_id") == mesh_id)
        .agg(
            F.count("*").alias("n"),
            F.max(F.coalesce(F.array_contains("time_variables", TIME_VARIABLE), F.lit(False))).alias("ok"),
        )
        .first()
    )
    if row is None or row["n"] == 0:
        raise LookupError(f"mesh {mesh_id} is not in the mesh catalogue")
    if not row["ok"]:
        raise KeyError(f"{TIME_VARIABLE} variable missing from the time file of mesh {mesh_id}")
