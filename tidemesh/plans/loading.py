"""Conversion and load jobs: raw arrays to staged rows, staged rows to tables.

Each job that writes takes an optional output folder; by default it writes
to a fresh folder under the session's shared work folder
(:func:`tidemesh.session.work_root`) and returns the table read back, so
what the caller sees is what was stored.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemesh.functions import cells
from tidemesh.functions.scalars import double_text, parse_utc_text, pretty_size, utc_text
from tidemesh.operators import faces as face_ops
from tidemesh.operators import nodes as node_ops
from tidemesh.plans.common import (
    LOADED_FACES_CTE,
    VALID_NODES_CTE,
    sql_isnan,
    staged_nodes,
)
from tidemesh.session import new_folder, work_root
from tidemesh.sources import chunks as chunk_ops
from tidemesh.sources import mesh_files, sinks
from tidemesh.sources.tables import LOADED_FACES, LOADED_NODES, SCHEMAS, TIME_AXIS, read_table
from tidemesh.sources.timeaxis import require_time_variable, time_axis

# --------------------------------------------------------------------------
# Raw arrays to staged rows
# --------------------------------------------------------------------------


def convert_node_arrays(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, report_dir: str | None = None
) -> DataFrame:
    """Convert coordinate chunks into positional node rows and write them.

    Meshes failing the variable or length checks are rejected whole and
    written to ``<report_dir>/rejected`` with their reasons; each converted
    mesh's lon/lat extent goes to ``<report_dir>/extents``.  The node table
    is partitioned by mesh_id and only the converted meshes' partitions are
    replaced, so a rerun after a stop converts each mesh once and leaves
    others alone.
    """
    chunks = read_table(spark, data_dir, "coord_chunks")
    report_dir = report_dir or new_folder(spark, "node_conversion_report")
    sinks.replace_table(chunk_ops.rejected_coord_meshes(chunks), f"{report_dir}/rejected")
    out_dir = out_dir or new_folder(spark, "staged_nodes")
    rows = chunk_ops.nodes_from_chunks(chunks)
    sinks.replace_table(rows, out_dir, partition_by=["mesh_id"], only_written_partitions=True)
    table = spark.read.schema(SCHEMAS["mesh_nodes"]).parquet(out_dir).select(
        "mesh_id", "node_id", "lon", "lat"
    )
    sinks.replace_table(mesh_extent_of(table), f"{report_dir}/extents")
    return table


CONVERT_NODE_ARRAYS_SQL = """
WITH chunks AS (SELECT DISTINCT mesh_id, chunk_offset, node_lon, node_lat FROM coord_chunks),
bad AS (
    SELECT DISTINCT mesh_id FROM coord_chunks
    WHERE node_lat IS NULL OR len(node_lon) <> len(node_lat)
       OR NOT list_contains(variables, 'node_LON') OR NOT list_contains(variables, 'node_LAT')
),
good AS (SELECT * FROM chunks WHERE mesh_id NOT IN (SELECT mesh_id FROM bad)),
rows_ AS (
    SELECT mesh_id, chunk_offset, unnest(range(len(node_lon))) AS k, node_lon, node_lat FROM good
)
SELECT mesh_id, CAST(chunk_offset + k + 1 AS INTEGER) AS node_id,
       node_lon[k + 1] AS lon, node_lat[k + 1] AS lat
FROM rows_
"""


def node_conversion_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meshes the node conversion rejects, with the reasons found."""
    return chunk_ops.rejected_coord_meshes(read_table(spark, data_dir, "coord_chunks"))


def convert_face_arrays(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, report_dir: str | None = None
) -> DataFrame:
    """Convert connectivity chunks into numbered triangles and write them.

    Meshes with a face row lacking three usable values are rejected whole
    and written to ``report_dir`` with their number of unusable rows;
    partitions of the converted meshes are replaced.
    """
    chunks = read_table(spark, data_dir, "face_chunks")
    report_dir = report_dir or new_folder(spark, "face_conversion_rejects")
    sinks.replace_table(chunk_ops.rejected_face_meshes(chunks), report_dir)
    out_dir = out_dir or new_folder(spark, "staged_faces")
    rows = chunk_ops.triangles_from_chunks(chunks)
    sinks.replace_table(rows, out_dir, partition_by=["mesh_id"], only_written_partitions=True)
    return spark.read.schema(SCHEMAS["mesh_faces"]).parquet(out_dir).select(
        "mesh_id", "face_id", "node_a", "node_b", "node_c"
    )


CONVERT_FACE_ARRAYS_SQL = f"""
WITH chunks AS (SELECT DISTINCT mesh_id, chunk_offset, face_nodes FROM face_chunks),
rows_ AS (
    SELECT mesh_id, chunk_offset, unnest(face_nodes) AS f, unnest(range(len(face_nodes))) AS k
    FROM chunks
),
bad AS (
    SELECT DISTINCT mesh_id FROM rows_
    WHERE len(f) < 3 OR len(list_filter(f[1:3], lambda v: v IS NULL OR {sql_isnan('v')})) > 0
)
SELECT mesh_id, CAST(chunk_offset + k + 1 AS INTEGER) AS face_id,
       CAST(trunc(f[1]) AS INTEGER) AS node_a, CAST(trunc(f[2]) AS INTEGER) AS node_b,
       CAST(trunc(f[3]) AS INTEGER) AS node_c
FROM rows_ WHERE mesh_id NOT IN (SELECT mesh_id FROM bad)
"""


def mesh_file_nodes(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Positional node rows of the delivered binary mesh files.

    A file that is damaged, lacks a variable or has arrays of different
    lengths gives no rows; it is listed with the reason in ``report_dir``.
    Every file is decoded once: nodes and rejects are read from what was written.
    """
    decoded = new_folder(spark, "mesh_file_nodes")
    mesh_files.file_nodes(read_table(spark, data_dir, "mesh_files")).write.parquet(decoded)
    rows = spark.read.parquet(decoded)
    rejected = rows.where("problem is not null").select("file_id", "mesh_id", "problem")
    sinks.replace_table(rejected, report_dir or new_folder(spark, "mesh_file_rejects"))
    return rows.where("problem is null").select("file_id", "mesh_id", "node_id", "lon", "lat")


def mesh_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate and face arrays of the readable delivered mesh files, as chunk rows.

    Files that :func:`mesh_file_nodes` would report as unreadable are left out.
    """
    files = read_table(spark, data_dir, "mesh_files").where("content is not null")
    return mesh_files.decoded_chunks(files, mesh_files.readable_npz)


def face_conversion_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meshes the face conversion rejects, with their number of unusable rows."""
    return chunk_ops.rejected_face_meshes(read_table(spark, data_dir, "face_chunks"))


def pending_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meshes with raw coordinate chunks but no staged node row yet.

    The conversion jobs take this list as their work queue: a mesh once
    staged is never listed again, so a run after a stop converts only what
    remains.
    """
    chunks = read_table(spark, data_dir, "coord_chunks")
    staged = read_table(spark, data_dir, "mesh_nodes").select("mesh_id").distinct()
    catalog = read_table(spark, data_dir, "mesh_catalog").select("mesh_id", "mesh_name", "delivered_at")
    per_mesh = chunks.groupBy("mesh_id").agg(F.count_distinct("chunk_offset").alias("n_chunks"))
    pending = per_mesh.join(staged, "mesh_id", "left_anti").join(catalog, "mesh_id", "left")
    return pending.select("mesh_id", "mesh_name", "delivered_at", "n_chunks").orderBy(
        F.col("delivered_at").asc_nulls_last(), "mesh_id"
    )


PENDING_CONVERSIONS_SQL = """
SELECT c.mesh_id, m.mesh_name, m.delivered_at, count(DISTINCT c.chunk_offset) AS n_chunks
FROM coord_chunks c LEFT JOIN mesh_catalog m USING (mesh_id)
WHERE c.mesh_id NOT IN (SELECT mesh_id FROM mesh_nodes)
GROUP BY c.mesh_id, m.mesh_name, m.delivered_at
ORDER BY m.delivered_at NULLS LAST, c.mesh_id
"""


# --------------------------------------------------------------------------
# Time axis
# --------------------------------------------------------------------------


def export_time_axis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Generate the hourly axis and write it as the time table.

    Refuses (raises, writes nothing) unless mesh 1's time file names TIME.
    """
    require_time_variable(read_table(spark, data_dir, "mesh_catalog"), mesh_id=1)
    out_dir = out_dir or new_folder(spark, "times")
    sinks.replace_table(time_axis(spark), out_dir)
    return sinks.read_back(spark, out_dir, TIME_AXIS)


EXPORT_TIME_AXIS_SQL = """
SELECT CAST(i + 1 AS INTEGER) AS time_id, make_timestamptz(i * 3600000000) AS time_utc
FROM range(464591) t(i)
"""


def time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of steps, first and last instant of the hourly axis."""
    require_time_variable(read_table(spark, data_dir, "mesh_catalog"), mesh_id=1)
    return time_axis(spark).agg(
        F.count("*").alias("n_steps"),
        F.min_by("time_utc", "time_id").alias("first_utc"),
        F.max_by("time_utc", "time_id").alias("last_utc"),
    )


TIME_SPAN_SQL = """
SELECT CAST(464591 AS BIGINT) AS n_steps, make_timestamptz(0) AS first_utc,
       make_timestamptz(1672524000000000) AS last_utc
"""


def load_time_axis(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Format the axis as UTC text, read it back as instants, check and write it.

    The text is built from the UTC calendar date and seconds of day, and read
    back with an explicit UTC zone, so no step depends on the session time
    zone or its daylight-saving gaps.  Raises if an instant is null or
    repeats.
    """
    require_time_variable(read_table(spark, data_dir, "mesh_catalog"), mesh_id=1)
    text = time_axis(spark).select("time_id", utc_text(F.col("time_utc")).alias("time_text"))
    loaded = text.select("time_id", "time_text", parse_utc_text(F.col("time_text")).alias("time_utc"))
    out_dir = out_dir or new_folder(spark, "times_loaded")
    replace_time_table(loaded, out_dir)
    return spark.read.parquet(out_dir).select("time_id", "time_text", "time_utc")


def require_distinct_times(times: DataFrame) -> None:
    """Raise if an instant is null or repeats."""
    bad = (
        times.groupBy("time_utc")
        .agg(F.count("*").alias("n"))
        .where(F.col("time_utc").isNull() | (F.col("n") > 1))
        .limit(1)
        .count()
    )
    if bad:
        raise ValueError("time_utc is null or repeats in the delivered time table")


def replace_time_table(times: DataFrame, out_dir: str) -> None:
    """Replace the time table, unless an instant is null or repeats: then raise and keep the old one."""
    require_distinct_times(times)
    sinks.replace_table(times, out_dir)


LOAD_TIME_AXIS_SQL = """
SELECT CAST(i + 1 AS INTEGER) AS time_id,
       strftime(make_timestamp(i * 3600000000), '%Y-%m-%d %H:%M:%S') || '+00' AS time_text,
       make_timestamptz(i * 3600000000) AS time_utc
FROM range(464591) t(i)
"""


# --------------------------------------------------------------------------
# Node and face tables
# --------------------------------------------------------------------------


def load_nodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    """Load valid staged nodes as the node table (full refresh).

    Rejected rows ('null', 'nan', 'key_conflict') go to the quarantine
    table.  Both tables are replaced as a whole, so loading twice leaves the
    same state.
    """
    staged = staged_nodes(spark, data_dir)
    out_dir = out_dir or new_folder(spark, "nodes")
    quarantine_dir = quarantine_dir or new_folder(spark, "nodes_quarantine")
    sinks.replace_table(node_ops.node_quarantine(staged), quarantine_dir)
    sinks.replace_table(node_ops.loaded_nodes(staged), out_dir)
    return sinks.read_back(spark, out_dir, LOADED_NODES)


LOAD_NODES_SQL = f"""
WITH {VALID_NODES_CTE}
SELECT mesh_id, node_id, lon, lat, {{'x': lon, 'y': lat, 'srid': 4326}} AS geom FROM valid_nodes
"""


def node_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct staged node rows the node load rejects, with the reason.

    'null' or 'nan' for a missing or NaN coordinate; 'key_conflict' for the
    usable rows of a key re-exported with other coordinates.
    """
    return node_ops.node_quarantine(staged_nodes(spark, data_dir))


NODE_QUARANTINE_SQL = f"""
WITH d AS (SELECT DISTINCT mesh_id, node_id, lon, lat FROM mesh_nodes),
bad AS (
    SELECT *, CASE WHEN lon IS NULL OR lat IS NULL THEN 'null' ELSE 'nan' END AS reason FROM d
    WHERE lon IS NULL OR lat IS NULL OR {sql_isnan('lon')} OR {sql_isnan('lat')}
),
ok AS (SELECT * FROM d EXCEPT SELECT mesh_id, node_id, lon, lat FROM bad),
conflicted AS (SELECT mesh_id, node_id FROM ok GROUP BY ALL HAVING count(*) > 1)
SELECT * FROM bad
UNION ALL
SELECT ok.*, 'key_conflict' FROM ok JOIN conflicted USING (mesh_id, node_id)
"""


def load_faces(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, dropped_dir: str | None = None
) -> DataFrame:
    """Build every staged triangle's ring and bounds from the loaded nodes.

    Faces with an unknown vertex are dropped from the table and written to
    the ``dropped`` report with the face ids whose vertices conflict.  The
    face table is replaced as a whole.
    """
    faces = read_table(spark, data_dir, "mesh_faces")
    valid = node_ops.valid_nodes(staged_nodes(spark, data_dir))
    sinks.replace_table(face_ops.dropped_faces(faces, valid), dropped_dir or new_folder(spark, "faces_dropped"))
    out_dir = out_dir or new_folder(spark, "faces")
    sinks.replace_table(face_ops.loaded_faces(faces, valid), out_dir)
    return sinks.read_back(spark, out_dir, LOADED_FACES)


LOAD_FACES_SQL = f"""
WITH {VALID_NODES_CTE}, {LOADED_FACES_CTE}
SELECT mesh_id, face_id, node_a, node_b, node_c,
       [{{'x': ax, 'y': ay}}, {{'x': bx, 'y': by_}}, {{'x': cx, 'y': cy}}, {{'x': ax, 'y': ay}}] AS ring,
       xmin, ymin, xmax, ymax, 4326 AS srid
FROM loaded_faces
"""


def load_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the three loaded tables: nodes, mesh_faces, times."""
    staged = staged_nodes(spark, data_dir)
    valid = node_ops.valid_nodes(staged)
    faces = face_ops.loaded_faces(read_table(spark, data_dir, "mesh_faces"), valid)
    parts = [
        valid.agg(F.count("*").alias("n")).select(F.lit("nodes").alias("tbl"), "n"),
        faces.agg(F.count("*").alias("n")).select(F.lit("mesh_faces").alias("tbl"), "n"),
        time_axis(spark).agg(F.count("*").alias("n")).select(F.lit("times").alias("tbl"), "n"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


LOAD_TABLE_COUNTS_SQL = f"""
WITH {VALID_NODES_CTE}, {LOADED_FACES_CTE}
SELECT 'nodes' AS tbl, count(*) AS n FROM valid_nodes
UNION ALL SELECT 'mesh_faces', count(*) FROM loaded_faces
UNION ALL SELECT 'times', CAST(464591 AS BIGINT)
"""


def table_footprint(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored size of the loaded node table in readable units, with its rows.

    The table is written by the node load; its size is the sum of its data
    file sizes.  There are no index files, so both sizes agree.
    """
    out_dir = out_dir or new_folder(spark, "nodes_footprint")
    sinks.replace_table(node_ops.loaded_nodes(staged_nodes(spark, data_dir)), out_dir)
    sizes = sinks.file_bytes(spark, out_dir)
    return sizes.select(
        pretty_size(F.col("n_bytes")).alias("table_heap"),
        pretty_size(F.col("n_bytes")).alias("table_plus_indexes"),
        F.col("n_rows").cast("long").alias("n_rows"),
    )


def nodes_csv_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage valid nodes through headered CSV and bulk-load them back.

    The load reads columns by position with a fixed schema and fails on the
    first malformed row instead of skipping it or reading nulls.  Doubles are
    written in round-tripping notation, so values come back unchanged.
    """
    out_dir = out_dir or new_folder(spark, "nodes_csv")
    valid = node_ops.valid_nodes(staged_nodes(spark, data_dir))
    valid.write.mode("overwrite").option("header", True).csv(out_dir)
    schema = T.StructType(
        [
            T.StructField("mesh_id", T.LongType()),
            T.StructField("node_id", T.IntegerType()),
            T.StructField("lon", T.DoubleType()),
            T.StructField("lat", T.DoubleType()),
        ]
    )
    return read_node_csv(spark, out_dir, schema)


def read_node_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headered CSV; raises at once if any row does not fit the schema.

    Spark converts only the columns a query selects, so a bad value elsewhere
    would pass.  One pass over all columns looks for it before returning.
    """
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .csv(path)
    )
    rows.agg(F.bit_xor(F.xxhash64(*rows.columns))).collect()
    return rows


NODES_CSV_ROUNDTRIP_SQL = f"""
WITH {VALID_NODES_CTE}
SELECT mesh_id, node_id, lon, lat FROM valid_nodes
"""


def _by_location(
    rows: DataFrame, x: Column, y: Column, key: str, rows_per_file: int, min_files: int | None
) -> DataFrame:
    """Rows in compact lon/lat ranges, file by file and row group by row group."""
    spark = rows.sparkSession
    work_root(spark)
    rows = rows.withColumn("_z", cells.morton_key(x, y)).checkpoint()
    files = max(min_files or spark.sparkContext.defaultParallelism, -(-rows.count() // rows_per_file))
    order = ["_z", "mesh_id", key]
    return rows.repartitionByRange(files, *order).sortWithinPartitions(*order).drop("_z")


def nodes_by_location(nodes: DataFrame, rows_per_file: int = 250_000, min_files: int | None = None) -> DataFrame:
    """Loaded nodes arranged for writing by the Z-order key of their position."""
    return _by_location(nodes, F.col("lon"), F.col("lat"), "node_id", rows_per_file, min_files)


def faces_by_location(faces: DataFrame, rows_per_file: int = 250_000, min_files: int | None = None) -> DataFrame:
    """Loaded faces arranged for writing by the Z-order key of their bounding box's centre."""
    centre_x, centre_y = (F.expr(f"({c}min + {c}max) / 2") for c in "xy")
    return _by_location(faces, centre_x, centre_y, "face_id", rows_per_file, min_files)


def cluster_nodes_by_location(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_file: int = 250_000,
    min_files: int | None = None,
) -> DataFrame:
    """Rewrite the loaded node table clustered by a Z-order key on lon/lat.

    Range partitioning on the key gives each file a compact lon/lat range and
    sorting within files does the same for row groups, so the min/max
    statistics Parquet keeps per file and row group let a small box skip
    most of the table.  The write goes to a new folder, never the one read.
    """
    nodes = node_ops.loaded_nodes(staged_nodes(spark, data_dir))
    out_dir = out_dir or new_folder(spark, "nodes_clustered")
    sinks.replace_table(nodes_by_location(nodes, rows_per_file, min_files), out_dir)
    return sinks.read_back(spark, out_dir, LOADED_NODES)


CLUSTER_NODES_BY_LOCATION_SQL = LOAD_NODES_SQL


def cluster_faces_by_location(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_file: int = 250_000,
    min_files: int | None = None,
) -> DataFrame:
    """Rewrite the loaded face table clustered by the Z-order key of each
    face's bounding-box centre, so per-file bounds statistics let a box
    query on faces skip most files.  Rows are unchanged."""
    faces = face_ops.loaded_faces(
        read_table(spark, data_dir, "mesh_faces"), node_ops.valid_nodes(staged_nodes(spark, data_dir))
    )
    out_dir = out_dir or new_folder(spark, "faces_clustered")
    sinks.replace_table(faces_by_location(faces, rows_per_file, min_files), out_dir)
    return sinks.read_back(spark, out_dir, LOADED_FACES)


CLUSTER_FACES_BY_LOCATION_SQL = LOAD_FACES_SQL


def export_nodes_geojson(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export valid nodes as GeoJSON point features, one feature per text line.

    Each line is ``{"type":"Feature","geometry":{"type":"Point",
    "coordinates":[lon,lat]},"properties":{"mesh_id":..,"node_id":..}}``;
    map viewers read such files as a layer.  Returns the lines as written.
    """
    nodes = node_ops.valid_nodes(staged_nodes(spark, data_dir))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(
            F.lit("Point").alias("type"), F.array("lon", "lat").alias("coordinates")
        ).alias("geometry"),
        F.struct("mesh_id", "node_id").alias("properties"),
    )
    out_dir = out_dir or new_folder(spark, "nodes_geojson")
    nodes.select(F.to_json(feature).alias("value")).write.mode("overwrite").text(out_dir)
    return spark.read.text(out_dir).select(F.col("value").alias("feature"))


def export_faces_wkt(
    spark: SparkSession, data_dir: str, mesh_id: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Export loaded faces as POLYGON well-known text, one line per face.

    Numbers use the shortest text that reads back as the same double.  The
    export is written as text files (replacing an earlier export) and the
    rows are returned as mesh_id, face_id, wkt.
    """
    faces = read_table(spark, data_dir, "mesh_faces")
    nodes = staged_nodes(spark, data_dir)
    if mesh_id is not None:
        faces = faces.where(F.col("mesh_id") == mesh_id)
        nodes = nodes.where(F.col("mesh_id") == mesh_id)
    loaded = face_ops.loaded_faces(faces, node_ops.valid_nodes(nodes))
    pts = F.transform(
        F.col("ring"), lambda p: F.concat(double_text(p["x"]), F.lit(" "), double_text(p["y"]))
    )
    wkt = loaded.select(
        "mesh_id",
        "face_id",
        F.concat(F.lit("POLYGON(("), F.array_join(pts, ","), F.lit("))")).alias("wkt"),
    )
    out_dir = out_dir or new_folder(spark, "faces_wkt")
    wkt.write.mode("overwrite").option("header", True).option("sep", "\t").csv(out_dir)
    return (
        spark.read.schema("mesh_id long, face_id int, wkt string")
        .option("header", True)
        .option("sep", "\t")
        .option("mode", "FAILFAST")
        .csv(out_dir)
    )


EXPORT_FACES_WKT_SQL = f"""
WITH {VALID_NODES_CTE}, {LOADED_FACES_CTE}
SELECT mesh_id, face_id,
       'POLYGON((' || CAST(ax AS VARCHAR) || ' ' || CAST(ay AS VARCHAR) || ','
                   || CAST(bx AS VARCHAR) || ' ' || CAST(by_ AS VARCHAR) || ','
                   || CAST(cx AS VARCHAR) || ' ' || CAST(cy AS VARCHAR) || ','
                   || CAST(ax AS VARCHAR) || ' ' || CAST(ay AS VARCHAR) || '))' AS wkt
FROM loaded_faces
"""


# --------------------------------------------------------------------------
# Extents
# --------------------------------------------------------------------------


def _extent_text(lon_min: pd.Series, lon_max: pd.Series, lat_min: pd.Series, lat_max: pd.Series) -> pd.Series:
    out = []
    for a, b, c, d in zip(lon_min, lon_max, lat_min, lat_max):
        if any(v is None or pd.isna(v) for v in (a, b, c, d)):
            out.append(None)
        else:
            out.append(f"lon [{a:.4f}, {b:.4f}], lat [{c:.4f}, {d:.4f}]")
    return pd.Series(out, dtype=object)


extent_text = F.pandas_udf(_extent_text, T.StringType())


def mesh_extent_of(rows: DataFrame) -> DataFrame:
    """Per mesh: rows and lon/lat extent, nulls and NaN skipped per column.

    The text uses round-half-even on the exact double, as C's printf does;
    it runs once per mesh on the aggregated rows.
    """
    lon = F.when(~F.isnan("lon"), F.col("lon"))
    lat = F.when(~F.isnan("lat"), F.col("lat"))
    agg = rows.groupBy("mesh_id").agg(
        F.count("*").alias("n_rows"),
        F.min(lon).alias("lon_min"),
        F.max(lon).alias("lon_max"),
        F.min(lat).alias("lat_min"),
        F.max(lat).alias("lat_max"),
    )
    return agg.withColumn("summary", extent_text("lon_min", "lon_max", "lat_min", "lat_max"))


def mesh_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mesh lon/lat extent of its staged nodes, as numbers and one line of text."""
    return mesh_extent_of(staged_nodes(spark, data_dir))


MESH_EXTENT_SQL = f"""
WITH e AS (
    SELECT mesh_id, count(*) AS n_rows,
           min(lon) FILTER (WHERE NOT {sql_isnan('lon')}) AS lon_min,
           max(lon) FILTER (WHERE NOT {sql_isnan('lon')}) AS lon_max,
           min(lat) FILTER (WHERE NOT {sql_isnan('lat')}) AS lat_min,
           max(lat) FILTER (WHERE NOT {sql_isnan('lat')}) AS lat_max
    FROM mesh_nodes GROUP BY mesh_id
)
SELECT *, printf('lon [%.4f, %.4f], lat [%.4f, %.4f]', lon_min, lon_max, lat_min, lat_max) AS summary
FROM e
"""
