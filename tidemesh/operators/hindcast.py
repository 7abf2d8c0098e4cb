"""Hindcast deliveries: current values per (mesh, node, hour) and their summaries.

The current row of a key is the delivered row with the greatest
``ingested_at``; ties go to the greatest ``source_file``, then the greatest
``hs``, ``tp`` and ``dp`` with null lowest and NaN highest.  That order is
exactly Spark's ordering of ``struct(ingested_at, source_file, hs, tp, dp)``,
so the winner is one ``max`` per key: a hash aggregation that combines
map-side, needs no sort, ignores row order and is unmoved by exact repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemesh.functions.scalars import MICROS_PER_HOUR

KEY = ["mesh_id", "node_id", "time_utc"]
PAYLOAD = ["ingested_at", "source_file", "hs", "tp", "dp"]
COLUMNS = ["mesh_id", "node_id", "time_utc", "hs", "tp", "dp", "source_file", "ingested_at"]

# The model's hourly axis: epoch milliseconds of the first and last step
# (1970-01-01 00:00:00 and 2022-12-31 22:00:00 UTC) and the step.
AXIS_START_MS = 0
AXIS_END_MS = 1_672_524_000_000
AXIS_STEP_MS = 3_600_000
AXIS_STEPS = (AXIS_END_MS - AXIS_START_MS) // AXIS_STEP_MS + 1


def current_values(deliveries: DataFrame) -> DataFrame:
    """One current row per (mesh_id, node_id, time_utc).

    The partial ``max`` runs in every map task before the shuffle, so copies
    of a row, or many versions of one key, collapse where they are read and
    a hot key never sends its rows to a single task.  (A struct buffer makes
    this a sort-based aggregation; it spills instead of failing.)
    """
    best = deliveries.groupBy(*KEY).agg(F.max(F.struct(*PAYLOAD)).alias("w"))
    return best.select(*KEY, *[F.col(f"w.{c}").alias(c) for c in ("hs", "tp", "dp", "source_file", "ingested_at")])


def usable_hs(hs: Column) -> Column:
    """hs when present and not NaN, else null."""
    return F.when(hs.isNotNull() & ~F.isnan(hs), hs)


def finite(value: Column) -> Column:
    """True for numbers: not null, infinite or NaN (which Spark orders above infinity)."""
    return F.coalesce(F.abs(value) < F.lit(float("inf")), F.lit(False))


def key_versions(deliveries: DataFrame) -> DataFrame:
    """Keys delivered with two or more distinct rows, with their arrival span."""
    # Copies collapse map-side in the distinct before any per-key shuffle.
    distinct_rows = deliveries.select(*COLUMNS).distinct()
    per_key = distinct_rows.groupBy(*KEY).agg(
        F.count("*").alias("n_versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return per_key.where(F.col("n_versions") > 1)


def time_id(ts: Column) -> Column:
    """1-based id of the axis step equal to ``ts``; null off the hourly axis."""
    micros = F.unix_micros(ts)
    start = F.lit(AXIS_START_MS * 1000)
    on_hour = F.pmod(micros - start, F.lit(MICROS_PER_HOUR)) == 0
    idx = F.floor((micros - start) / F.lit(MICROS_PER_HOUR)) + 1
    return F.when(on_hour & (idx >= 1) & (idx <= AXIS_STEPS), idx.cast("int"))


def node_hs_stats(current: DataFrame) -> DataFrame:
    """Per node: hours, usable hs count, mean, max and the earliest hour of the max."""
    hs = usable_hs(F.col("hs"))
    # greatest hs first, then the earliest time: negate the time inside the struct
    peak = F.max(F.struct(hs.alias("hs"), (-F.unix_micros("time_utc")).alias("neg_t")))
    agg = current.groupBy("mesh_id", "node_id").agg(
        F.count("*").alias("n_hours"),
        F.count(hs).alias("n_hs"),
        F.avg(hs).alias("mean_hs"),
        peak.alias("peak"),
    )
    return agg.select(
        "mesh_id",
        "node_id",
        "n_hours",
        "n_hs",
        "mean_hs",
        F.col("peak.hs").alias("max_hs"),
        F.when(F.col("n_hs") > 0, F.timestamp_micros(-F.col("peak.neg_t"))).alias("time_of_max"),
    )
