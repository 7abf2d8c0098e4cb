"""Hindcast values: merging deliveries, extractions, per-node and per-box summaries.

Every query works on the *current* values: one row per (mesh, node, hour),
the latest delivery winning (:func:`tidemesh.operators.hindcast.current_values`).
Filters on the key columns (mesh, node, time range) are applied before the
current-value aggregation, which is valid because the winner is chosen per
key, and lets time and mesh bounds reach the Parquet scan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tidemesh.functions.geometry import DEFAULT_BOX, Box
from tidemesh.functions.scalars import MICROS_PER_HOUR, utc_instant, utc_month, utc_year
from tidemesh.operators import hindcast as hc
from tidemesh.operators import nodes as node_ops
from tidemesh.plans.common import CURRENT_HINDCAST_CTE, VALID_NODES_CTE, sql_isnan, staged_nodes
from tidemesh.plans.range_queries import box_join
from tidemesh.session import new_folder, work_root
from tidemesh.sources import sinks
from tidemesh.sources.tables import SCHEMAS, read_table

_D = DEFAULT_BOX
KEY = hc.KEY
# Unknown nodes that are sent to every task; more are joined by an exchange.
SENT_NODES = 500_000


def _usable_sql(c: str) -> str:
    """DuckDB expression: the value when present and not NaN, else null."""
    return f"CASE WHEN {c} IS NOT NULL AND NOT {sql_isnan(c)} THEN {c} END"


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hindcast_values")


# --------------------------------------------------------------------------
# Merging deliveries into the current-value table
# --------------------------------------------------------------------------


def unknown_node_rows(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Delivered rows whose (mesh_id, node_id) is not a staged node.

    The unknown nodes are found first, among the distinct ones.  They are few as a rule
    and then go to every task, so that the deliveries are not exchanged.
    """
    work_root(rows.sparkSession)
    named = rows.select("mesh_id", "node_id").distinct()
    unknown = named.join(node_ops.known_node_keys(nodes), ["mesh_id", "node_id"], "left_anti")
    unknown = unknown.select(F.col("mesh_id").alias("unknown_mesh"), F.col("node_id").alias("unknown_node")).checkpoint()
    if unknown.count() <= SENT_NODES:
        unknown = F.broadcast(unknown)
    same = F.col("mesh_id").eqNullSafe(F.col("unknown_mesh")) & F.col("node_id").eqNullSafe(F.col("unknown_node"))
    return rows.join(unknown, same, "left_semi")


def with_time_folders(df: DataFrame) -> DataFrame:
    """Add the UTC ``year`` and ``month`` of ``time_utc``, the folder keys of the table."""
    return df.withColumn("year", utc_year(F.col("time_utc"))).withColumn("month", utc_month(F.col("time_utc")))


def merge_deliveries(
    spark: SparkSession, new_rows: DataFrame, table_dir: str, staging_dir: str | None = None
) -> None:
    """Merge delivered rows into the current-value table at ``table_dir``.

    The table is kept in folders by UTC year and month.  Only the months the
    delivery touches are read, merged (latest delivery wins per key) and
    replaced, so a delivery of new hours or a correction of one period
    rewrites those months, not the years around them.  The merged months
    are first written to a staging folder so the replace never reads the
    folder it overwrites; a table that does not exist yet is written at
    once.  Merging the same or older rows again leaves the table unchanged.  A ``staging_dir`` that already holds a finished merge
    (a replayed batch) is reused instead of recomputed, so a stop between
    the two writes loses nothing.
    """
    if staging_dir is not None and sinks.path_exists(spark, staging_dir + "/_SUCCESS"):
        sinks.replace_time_folders(spark.read.schema(TABLE_SCHEMA).parquet(staging_dir), table_dir)
        return
    if not sinks.path_exists(spark, table_dir):
        if not new_rows.isEmpty():
            sinks.write_time_clustered(with_time_folders(hc.current_values(new_rows)), table_dir)
        return
    new_rows = with_time_folders(new_rows.select(*hc.COLUMNS))
    month_key = F.col("year") * 100 + F.col("month")
    # At most one value per calendar month of the hourly axis.
    months = sorted(r[0] for r in new_rows.select(month_key).distinct().collect())
    if not months:
        return
    # The filter names only folder columns, so it prunes folders.
    existing = spark.read.schema(TABLE_SCHEMA).parquet(table_dir).where(month_key.isin(months))
    combined = existing.select(*hc.COLUMNS, "year", "month").unionByName(new_rows)
    merged = with_time_folders(hc.current_values(combined))
    staging = staging_dir or new_folder(spark, "hindcast_merge_staging")
    sinks.write_time_clustered(merged, staging)
    sinks.replace_time_folders(spark.read.schema(TABLE_SCHEMA).parquet(staging), table_dir)


TABLE_SCHEMA = T.StructType(
    list(SCHEMAS["hindcast_values"].fields)
    + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
)


def hindcast_upsert(
    spark: SparkSession, data_dir: str, table_dir: str | None = None, report_dir: str | None = None
) -> DataFrame:
    """Merge all deliveries into the current-value table and return it.

    Rows naming a node unknown to their mesh are kept and written to a
    report folder.
    """
    rows = deliveries(spark, data_dir)
    report_dir = report_dir or new_folder(spark, "hindcast_unknown_nodes")
    sinks.replace_table(unknown_node_rows(rows, staged_nodes(spark, data_dir)), report_dir)
    table_dir = table_dir or new_folder(spark, "hindcast_current")
    merge_deliveries(spark, rows, table_dir)
    return spark.read.schema(TABLE_SCHEMA).parquet(table_dir).select(*hc.COLUMNS)


HINDCAST_UPSERT_SQL = f"""
WITH {CURRENT_HINDCAST_CTE}
SELECT * FROM current_values
"""


# --------------------------------------------------------------------------
# Extractions
# --------------------------------------------------------------------------


def hindcast_box_extract(
    spark: SparkSession,
    data_dir: str,
    mesh_id: int | None = None,
    xmin: float = _D.xmin,
    ymin: float = _D.ymin,
    xmax: float = _D.xmax,
    ymax: float = _D.ymax,
    t0: str = "1990-01-01T00:00:00",
    t1: str = "2000-01-01T00:00:00",
) -> DataFrame:
    """Current values at valid nodes inside a box over ``t0 <= time_utc < t1``.

    The node set is found first (box filter pushed into the node scan); the
    time bounds and mesh id are pushed into the hindcast scan, and only rows
    of nodes in the box enter the current-value aggregation.
    """
    nodes = staged_nodes(spark, data_dir)
    rows = deliveries(spark, data_dir).where(
        (F.col("time_utc") >= utc_instant(t0)) & (F.col("time_utc") < utc_instant(t1))
    )
    if mesh_id is not None:
        nodes = nodes.where(F.col("mesh_id") == mesh_id)
        rows = rows.where(F.col("mesh_id") == mesh_id)
    in_box = node_ops.valid_nodes_in_box(nodes, Box(xmin, ymin, xmax, ymax))
    rows = rows.join(in_box.select("mesh_id", "node_id"), ["mesh_id", "node_id"], "left_semi")
    current = hc.current_values(rows)
    return current.join(in_box, ["mesh_id", "node_id"]).select(
        "mesh_id", "node_id", "lon", "lat", "time_utc", "hs", "tp", "dp"
    )


HINDCAST_BOX_EXTRACT_SQL = f"""
WITH {VALID_NODES_CTE}, {CURRENT_HINDCAST_CTE}
SELECT c.mesh_id, c.node_id, v.lon, v.lat, c.time_utc, c.hs, c.tp, c.dp
FROM current_values c JOIN valid_nodes v USING (mesh_id, node_id)
WHERE v.lon BETWEEN 113.650220e0 AND 114.659994e0 AND v.lat BETWEEN 22.030046e0 AND 22.699814e0
  AND c.time_utc >= TIMESTAMPTZ '1990-01-01 00:00:00+00' AND c.time_utc < TIMESTAMPTZ '2000-01-01 00:00:00+00'
"""


def hindcast_box_series(
    spark: SparkSession,
    data_dir: str,
    mesh_id: int | None = None,
    xmin: float = _D.xmin,
    ymin: float = _D.ymin,
    xmax: float = _D.xmax,
    ymax: float = _D.ymax,
    t0: str = "1990-01-01T00:00:00",
    t1: str = "2000-01-01T00:00:00",
) -> DataFrame:
    """Hourly summary of current hs over the valid nodes inside a box.

    One row per (mesh_id, time_utc) with a current value of a node in the
    box over ``t0 <= time_utc < t1``: n_nodes with a row, n_values with
    usable hs, their mean and max.  Built on the box extraction, so the box
    and time bounds are pushed into the scans.
    """
    extract = hindcast_box_extract(spark, data_dir, mesh_id, xmin, ymin, xmax, ymax, t0, t1)
    hs = hc.usable_hs(F.col("hs"))
    return extract.groupBy("mesh_id", "time_utc").agg(
        F.count("*").alias("n_nodes"),
        F.count(hs).alias("n_values"),
        F.avg(hs).alias("mean_hs"),
        F.max(hs).alias("max_hs"),
    )


HINDCAST_BOX_SERIES_SQL = f"""
WITH {VALID_NODES_CTE}, {CURRENT_HINDCAST_CTE},
e AS (
    SELECT c.mesh_id, c.time_utc, {_usable_sql('c.hs')} AS uhs
    FROM current_values c JOIN valid_nodes v USING (mesh_id, node_id)
    WHERE v.lon BETWEEN 113.650220e0 AND 114.659994e0 AND v.lat BETWEEN 22.030046e0 AND 22.699814e0
      AND c.time_utc >= TIMESTAMPTZ '1990-01-01 00:00:00+00' AND c.time_utc < TIMESTAMPTZ '2000-01-01 00:00:00+00'
)
SELECT mesh_id, time_utc, count(*) AS n_nodes, count(uhs) AS n_values, avg(uhs) AS mean_hs, max(uhs) AS max_hs
FROM e GROUP BY mesh_id, time_utc
"""


def hindcast_node_series(
    spark: SparkSession, data_dir: str, mesh_id: int = 1, node_id: int | None = None
) -> DataFrame:
    """Current time series (time_utc, hs, tp, dp) at one node, ordered by time.

    The default node is the smallest node_id with a delivered row in the
    mesh; it is looked up as a single value, so the series filter reaches
    the scan as literals.
    """
    rows = deliveries(spark, data_dir).where(F.col("mesh_id") == mesh_id)
    if node_id is None:
        node_id = rows.agg(F.min("node_id")).first()[0]
        if node_id is None:
            return hc.current_values(rows.where(F.lit(False))).select("time_utc", "hs", "tp", "dp")
    rows = rows.where(F.col("node_id") == node_id)
    return hc.current_values(rows).select("time_utc", "hs", "tp", "dp").orderBy("time_utc")


HINDCAST_NODE_SERIES_SQL = f"""
WITH {CURRENT_HINDCAST_CTE}
SELECT time_utc, hs, tp, dp FROM current_values
WHERE mesh_id = 1 AND node_id = (SELECT min(node_id) FROM hindcast_values WHERE mesh_id = 1)
ORDER BY time_utc
"""


def hindcast_node_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node: hours, usable hs count, mean and max hs, earliest hour of the max."""
    return hc.node_hs_stats(hc.current_values(deliveries(spark, data_dir)))




HINDCAST_NODE_STATS_SQL = f"""
WITH {CURRENT_HINDCAST_CTE},
u AS (SELECT *, {_usable_sql('hs')} AS uhs FROM current_values),
s AS (
    SELECT mesh_id, node_id, count(*) AS n_hours, count(uhs) AS n_hs, avg(uhs) AS mean_hs,
           max(uhs) AS max_hs
    FROM u GROUP BY mesh_id, node_id
)
SELECT s.*, (SELECT min(u.time_utc) FROM u WHERE u.mesh_id = s.mesh_id AND u.node_id = s.node_id
             AND u.uhs = s.max_hs) AS time_of_max
FROM s
"""


def hindcast_storms(
    spark: SparkSession, data_dir: str, threshold: float = 1.5, gap_hours: int = 48
) -> DataFrame:
    """Storms per node: start, end, number of high values, peak hs and its first hour.

    High values (current hs of at least ``threshold`` metres) belong to one
    storm while successive ones are at most ``gap_hours`` apart, whatever lies
    between them.  Only high values reach the per-node ordering.
    """
    current = hc.current_values(deliveries(spark, data_dir))
    high = current.where(hc.finite(F.col("hs")) & (F.col("hs") >= threshold))
    micros = F.unix_micros("time_utc")
    order = Window.partitionBy("mesh_id", "node_id").orderBy("time_utc")
    apart = micros - F.lag(micros).over(order) > gap_hours * MICROS_PER_HOUR
    storms = (
        high.select("mesh_id", "node_id", "time_utc", "hs", F.coalesce(apart, F.lit(False)).cast("int").alias("fresh"))
        .withColumn("storm", F.sum("fresh").over(order))
        .groupBy("mesh_id", "node_id", "storm")
        .agg(
            F.min("time_utc").alias("start_utc"),
            F.max("time_utc").alias("end_utc"),
            F.count("*").alias("n_values"),
            F.max(F.struct("hs", (-micros).alias("before"))).alias("peak"),
        )
    )
    return storms.select(
        "mesh_id",
        "node_id",
        "start_utc",
        "end_utc",
        "n_values",
        F.col("peak.hs").alias("peak_hs"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_utc"),
    )


_FINITE_HS_SQL = f"hs IS NOT NULL AND NOT {sql_isnan('hs')} AND abs(hs) <> CAST('infinity' AS DOUBLE)"

HINDCAST_STORMS_SQL = f"""
WITH {CURRENT_HINDCAST_CTE},
high AS (SELECT mesh_id, node_id, time_utc, hs FROM current_values WHERE {_FINITE_HS_SQL} AND hs >= 1.5),
marked AS (
    SELECT *, time_utc - lag(time_utc) OVER (PARTITION BY mesh_id, node_id ORDER BY time_utc)
              > INTERVAL 48 HOURS AS fresh
    FROM high
),
numbered AS (
    SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY mesh_id, node_id ORDER BY time_utc) AS storm
    FROM marked
)
SELECT mesh_id, node_id, min(time_utc) AS start_utc, max(time_utc) AS end_utc, count(*) AS n_values,
       max(hs) AS peak_hs, first(time_utc ORDER BY hs DESC, time_utc) AS peak_utc
FROM numbered GROUP BY mesh_id, node_id, storm
"""


def hindcast_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wave heights that each node meets once in 10, 50 and 100 years on average.

    A Gumbel distribution is fitted by moments to the node's yearly maxima of
    current hs; a node with a single year has no levels.
    """
    current = hc.current_values(deliveries(spark, data_dir)).where(hc.finite(F.col("hs")))
    yearly = current.groupBy("mesh_id", "node_id", utc_year(F.col("time_utc")).alias("year")).agg(
        F.max("hs").alias("top")
    )
    fitted = yearly.groupBy("mesh_id", "node_id").agg(
        F.count("*").alias("n_years"),
        F.avg("top").alias("mean_max"),
        (F.stddev_samp("top") * (math.sqrt(6) / math.pi)).alias("scale"),
    )
    euler = 0.5772156649
    levels = [
        F.when(F.col("n_years") > 1, F.col("mean_max") - F.col("scale") * (euler + math.log(-math.log(1 - 1 / years))))
        .alias(f"rl_{years}")
        for years in (10, 50, 100)
    ]
    return fitted.select("mesh_id", "node_id", "n_years", "mean_max", *levels)


HINDCAST_RETURN_LEVELS_SQL = f"""
WITH {CURRENT_HINDCAST_CTE},
yearly AS (
    SELECT mesh_id, node_id, year(time_utc) AS y, max(hs) AS top
    FROM current_values WHERE {_FINITE_HS_SQL} GROUP BY ALL
),
fitted AS (
    SELECT mesh_id, node_id, count(*) AS n_years, avg(top) AS m, stddev_samp(top) * sqrt(6) / pi() AS b
    FROM yearly GROUP BY ALL
)
SELECT mesh_id, node_id, n_years, m AS mean_max,
       m - 0.5772156649 * b - b * ln(-ln(1 - 1 / 10.0)) AS rl_10,
       m - 0.5772156649 * b - b * ln(-ln(1 - 1 / 50.0)) AS rl_50,
       m - 0.5772156649 * b - b * ln(-ln(1 - 1 / 100.0)) AS rl_100
FROM fitted
"""


def hindcast_approx_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of current hs per mesh.

    ``percentile_approx`` keeps a mergeable quantile summary per mesh, so a
    mesh holding most of the rows is combined map-side; its rank error is at
    most n / accuracy.  The count is exact.
    """
    current = hc.current_values(deliveries(spark, data_dir))
    hs = hc.usable_hs(F.col("hs"))
    agg = current.where(hs.isNotNull()).groupBy("mesh_id").agg(
        F.count("*").alias("n_hs"),
        F.percentile_approx(F.col("hs"), [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        "mesh_id",
        "n_hs",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def hindcast_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query box: nodes with a current row, usable hs count, mean and max hs.

    The boxes are matched to nodes first, so only deliveries for nodes in some
    box are merged.  Their current values are reduced to one row per node
    (count, sum, max of usable hs) before they meet the boxes again.
    """
    boxes = read_table(spark, data_dir, "query_boxes").select("box_id", "mesh_id")
    pairs = box_join(spark, data_dir).join(boxes, "box_id").select("box_id", "mesh_id", "node_id")
    rows = deliveries(spark, data_dir).select(*KEY, *hc.PAYLOAD)
    matched = pairs.select("mesh_id", "node_id").distinct()
    current = hc.current_values(rows.join(matched, ["mesh_id", "node_id"], "left_semi"))
    hs = hc.usable_hs(F.col("hs"))
    per_node = current.groupBy("mesh_id", "node_id").agg(
        F.count(hs).alias("n"), F.sum(hs).alias("s"), F.max(hs).alias("m")
    )
    joined = pairs.join(per_node, ["mesh_id", "node_id"])
    agg = joined.groupBy("box_id").agg(
        F.count("*").alias("n_nodes"),
        F.sum("n").alias("n_values"),
        F.sum("s").alias("s"),
        F.max("m").alias("max_hs"),
    )
    return agg.select(
        "box_id",
        "n_nodes",
        F.col("n_values").cast("long").alias("n_values"),
        F.when(F.col("n_values") > 0, F.col("s") / F.col("n_values")).alias("mean_hs"),
        "max_hs",
    )


HINDCAST_BOX_SUMMARY_SQL = f"""
WITH {VALID_NODES_CTE}, {CURRENT_HINDCAST_CTE},
pairs AS (
    SELECT b.box_id, v.mesh_id, v.node_id FROM query_boxes b JOIN valid_nodes v
      ON v.mesh_id = b.mesh_id AND v.lon BETWEEN b.xmin AND b.xmax AND v.lat BETWEEN b.ymin AND b.ymax
),
u AS (SELECT mesh_id, node_id, {_usable_sql('hs')} AS uhs FROM current_values)
SELECT p.box_id, count(DISTINCT p.node_id) AS n_nodes, count(u.uhs) AS n_values,
       avg(u.uhs) AS mean_hs, max(u.uhs) AS max_hs
FROM pairs p JOIN u ON u.mesh_id = p.mesh_id AND u.node_id = p.node_id
GROUP BY p.box_id
"""


def hindcast_monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean current hs per node and UTC calendar month across all years."""
    current = hc.current_values(deliveries(spark, data_dir))
    hs = hc.usable_hs(F.col("hs"))
    return current.groupBy("mesh_id", "node_id", utc_month(F.col("time_utc")).alias("month")).agg(
        F.count(hs).alias("n_values"), F.avg(hs).alias("mean_hs")
    )


HINDCAST_MONTHLY_CLIMATOLOGY_SQL = f"""
WITH {CURRENT_HINDCAST_CTE}
SELECT mesh_id, node_id, CAST(month(timezone('UTC', time_utc)) AS INTEGER) AS month,
       count({_usable_sql('hs')}) AS n_values, avg({_usable_sql('hs')}) AS mean_hs
FROM current_values GROUP BY ALL
"""


def hindcast_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mesh and UTC year of the current values: how complete the hindcast is.

    n_nodes and n_hours are the distinct nodes and hours with a current row,
    n_hours_hs the hours where at least one node has a usable hs, n_rows
    and n_hs the current rows and those with usable hs, hs_share their
    ratio.  A year with fewer hours or nodes than its neighbours, or a low
    share, marks a gap in the delivered data.  Distinct nodes and hours are
    counted as groupings (one row per mesh, year and node or hour, combined
    map-side), so no task holds a set of distinct values per group.
    """
    current = hc.current_values(deliveries(spark, data_dir)).withColumn("year", utc_year(F.col("time_utc")))
    hs = hc.usable_hs(F.col("hs"))
    by_node = (
        current.groupBy("mesh_id", "year", "node_id")
        .agg(F.count("*").alias("r"), F.count(hs).alias("h"))
        .groupBy("mesh_id", "year")
        .agg(
            F.count("node_id").alias("n_nodes"),
            F.sum("r").alias("n_rows"),
            F.sum("h").alias("n_hs"),
        )
    )
    by_hour = (
        current.groupBy("mesh_id", "year", "time_utc")
        .agg(F.count(hs).alias("h"))
        .groupBy(F.col("mesh_id").alias("m"), F.col("year").alias("y"))
        .agg(
            F.count("time_utc").alias("n_hours"),
            F.count(F.when((F.col("h") > 0) & F.col("time_utc").isNotNull(), 1)).alias("n_hours_hs"),
        )
    )
    joined = by_node.join(
        by_hour, by_node["mesh_id"].eqNullSafe(by_hour["m"]) & by_node["year"].eqNullSafe(by_hour["y"])
    )
    return joined.select(
        "mesh_id",
        "year",
        "n_nodes",
        "n_hours",
        "n_hours_hs",
        "n_rows",
        "n_hs",
        (F.col("n_hs") / F.col("n_rows")).alias("hs_share"),
    )


HINDCAST_YEAR_SUMMARY_SQL = f"""
WITH {CURRENT_HINDCAST_CTE},
u AS (SELECT mesh_id, node_id, time_utc, CAST(year(timezone('UTC', time_utc)) AS INTEGER) AS year,
             {_usable_sql('hs')} AS uhs FROM current_values)
SELECT mesh_id, year, count(DISTINCT node_id) AS n_nodes, count(DISTINCT time_utc) AS n_hours,
       count(DISTINCT CASE WHEN uhs IS NOT NULL THEN time_utc END) AS n_hours_hs,
       count(*) AS n_rows, count(uhs) AS n_hs, count(uhs) / count(*) AS hs_share
FROM u GROUP BY mesh_id, year
"""


def cluster_hindcast_by_time(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the current values in folders by UTC year and month, sorted by time.

    A time-range query then reads only its years' and months' folders
    (partition pruning) and, within them, skips row groups by the time
    statistics kept as microsecond instants.
    """
    current = with_time_folders(hc.current_values(deliveries(spark, data_dir)))
    out_dir = out_dir or new_folder(spark, "hindcast_by_year")
    sinks.write_time_clustered(current, out_dir)
    return spark.read.schema(TABLE_SCHEMA).parquet(out_dir).select(*hc.COLUMNS, "year")


CLUSTER_HINDCAST_BY_TIME_SQL = f"""
WITH {CURRENT_HINDCAST_CTE}
SELECT *, CAST(year(timezone('UTC', time_utc)) AS INTEGER) AS year FROM current_values
"""


def hindcast_time_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Axis id of every current value; null off the hourly axis.

    The id is arithmetic on the epoch microseconds, so no join with the
    time table is needed.
    """
    current = hc.current_values(deliveries(spark, data_dir))
    return current.select("mesh_id", "node_id", "time_utc", hc.time_id(F.col("time_utc")).alias("time_id"))


def values_off_axis(time_ids: DataFrame) -> DataFrame:
    """Current values without a time id (not on the hourly axis)."""
    return time_ids.where(F.col("time_id").isNull())


HINDCAST_TIME_IDS_SQL = f"""
WITH {CURRENT_HINDCAST_CTE},
e AS (SELECT mesh_id, node_id, time_utc, epoch_us(time_utc) AS us FROM current_values)
SELECT mesh_id, node_id, time_utc,
       CASE WHEN us % 3600000000 = 0 AND us >= 0 AND us <= 1672524000000000
            THEN CAST(us // 3600000000 + 1 AS INTEGER) END AS time_id
FROM e
"""


def hindcast_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: rows, keys, exact repeats, meshes, hours and arrival span.

    Every step is a combining aggregation - per distinct row, per (file,
    key), per (file, mesh), per file - so copies collapse map-side and a
    file holding a large share of all rows is summed from partial counts,
    never gathered in one task; the mesh count is a grouping, not an
    expanded distinct count.
    """
    rows = deliveries(spark, data_dir)
    per_row = rows.groupBy(*hc.COLUMNS).agg(F.count("*").alias("c"))
    per_key = per_row.groupBy("source_file", *KEY).agg(
        F.sum("c").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.min("ingested_at").alias("first_in"),
        F.max("ingested_at").alias("last_in"),
    )
    per_mesh = per_key.groupBy("source_file", "mesh_id").agg(
        F.sum("rows").alias("rows"),
        F.count("*").alias("keys"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.min("time_utc").alias("first_time"),
        F.max("time_utc").alias("last_time"),
        F.min("first_in").alias("first_in"),
        F.max("last_in").alias("last_in"),
    )
    per_file = per_mesh.groupBy("source_file").agg(
        F.sum("rows").alias("n_rows"),
        F.sum("keys").alias("n_keys"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count("*").alias("n_meshes"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.min("first_in").alias("first_ingested_at"),
        F.max("last_in").alias("last_ingested_at"),
    )
    return per_file.select(
        "source_file",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_keys").cast("long").alias("n_keys"),
        (F.col("n_rows") - F.col("distinct_rows")).cast("long").alias("n_repeats"),
        "n_meshes",
        "first_time",
        "last_time",
        "first_ingested_at",
        "last_ingested_at",
    )


HINDCAST_DELIVERY_AUDIT_SQL = """
WITH d AS (SELECT source_file, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM hindcast_values) GROUP BY 1)
SELECT h.source_file, count(*) AS n_rows,
       count(DISTINCT (h.mesh_id, h.node_id, h.time_utc)) AS n_keys,
       count(*) - any_value(d.n_distinct) AS n_repeats,
       count(DISTINCT h.mesh_id) AS n_meshes,
       min(h.time_utc) AS first_time, max(h.time_utc) AS last_time,
       min(h.ingested_at) AS first_ingested_at, max(h.ingested_at) AS last_ingested_at
FROM hindcast_values h JOIN d USING (source_file)
GROUP BY h.source_file
"""
