"""Integrity checks: each returns the violating rows, empty when the data is clean.

Parquet has no key or foreign-key constraints, so every rule of the loaded
tables is a distributed query: key checks are combining aggregations,
reference checks are anti joins against the distinct known keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemesh.functions.geometry import WGS84, ring_problem
from tidemesh.operators import faces as face_ops
from tidemesh.operators import hindcast as hindcast_ops
from tidemesh.operators import nodes as node_ops
from tidemesh.plans.common import sql_isnan
from tidemesh.sources import chunks as chunk_ops
from tidemesh.sources.tables import read_table


def check_node_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node keys (mesh_id, node_id) in more than one row: n_rows, n_distinct pairs."""
    return node_ops.node_key_conflicts(read_table(spark, data_dir, "mesh_nodes"))


CHECK_NODE_KEYS_SQL = """
SELECT mesh_id, node_id, count(*) AS n_rows, count(DISTINCT (lon, lat)) AS n_distinct
FROM mesh_nodes GROUP BY mesh_id, node_id HAVING count(*) > 1
"""


def check_face_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Face keys (mesh_id, face_id) in more than one row: n_rows, n_distinct triples."""
    return face_ops.face_key_conflicts(read_table(spark, data_dir, "mesh_faces"))


CHECK_FACE_KEYS_SQL = """
SELECT mesh_id, face_id, count(*) AS n_rows, count(DISTINCT (node_a, node_b, node_c)) AS n_distinct
FROM mesh_faces GROUP BY mesh_id, face_id HAVING count(*) > 1
"""


def check_node_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged node rows with a null or NaN coordinate, reason 'null' or 'nan'."""
    return node_ops.bad_coordinates(read_table(spark, data_dir, "mesh_nodes"))


CHECK_NODE_COORDINATES_SQL = f"""
SELECT mesh_id, node_id, lon, lat,
       CASE WHEN lon IS NULL OR lat IS NULL THEN 'null' ELSE 'nan' END AS reason
FROM mesh_nodes
WHERE lon IS NULL OR lat IS NULL OR {sql_isnan('lon')} OR {sql_isnan('lat')}
"""


def check_face_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Face vertices naming a node unknown to the face's own mesh."""
    nodes = read_table(spark, data_dir, "mesh_nodes")
    faces = read_table(spark, data_dir, "mesh_faces")
    return face_ops.unknown_vertices(faces, node_ops.known_node_keys(nodes))


CHECK_FACE_REFERENCES_SQL = """
WITH v AS (
    SELECT mesh_id, face_id, 'node_a' AS vertex, node_a AS node_id FROM mesh_faces
    UNION SELECT mesh_id, face_id, 'node_b', node_b FROM mesh_faces
    UNION SELECT mesh_id, face_id, 'node_c', node_c FROM mesh_faces
)
SELECT DISTINCT v.mesh_id, v.face_id, v.vertex, v.node_id FROM v
WHERE NOT EXISTS (SELECT 1 FROM mesh_nodes n WHERE n.mesh_id = v.mesh_id AND n.node_id = v.node_id)
"""


def check_mesh_srid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meshes whose declared SRID is null or not 4326."""
    cat = read_table(spark, data_dir, "mesh_catalog")
    return cat.where(F.col("srid").isNull() | (F.col("srid") != WGS84)).select(
        "mesh_id", "mesh_name", "srid"
    )


CHECK_MESH_SRID_SQL = """
SELECT mesh_id, mesh_name, srid FROM mesh_catalog WHERE srid IS NULL OR srid <> 4326
"""


def check_time_variable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meshes whose time file does not name the exact variable 'TIME'."""
    cat = read_table(spark, data_dir, "mesh_catalog")
    has_time = F.coalesce(F.array_contains("time_variables", "TIME"), F.lit(False))
    return cat.where(~has_time).select("mesh_id", "mesh_name", "time_variables")


CHECK_TIME_VARIABLE_SQL = """
SELECT mesh_id, mesh_name, time_variables FROM mesh_catalog
WHERE NOT coalesce(list_contains(time_variables, 'TIME'), false)
"""


def check_required_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """(mesh_id, file_name, variable) for required variables a delivered file lacks."""
    return chunk_ops.missing_variables(read_table(spark, data_dir, "coord_chunks"))


CHECK_REQUIRED_VARIABLES_SQL = """
WITH req(variable) AS (VALUES ('node_LON'), ('node_LAT'), ('SCHISM_hgrid_face_nodes'))
SELECT DISTINCT c.mesh_id, c.file_name, r.variable
FROM coord_chunks c, req r
WHERE NOT list_contains(c.variables, r.variable)
   OR (r.variable = 'node_LAT' AND c.node_lat IS NULL)
"""


def check_array_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate chunks whose lon and lat arrays differ in length."""
    return chunk_ops.length_mismatches(read_table(spark, data_dir, "coord_chunks"))


CHECK_ARRAY_LENGTHS_SQL = """
SELECT chunk_id, mesh_id, chunk_offset, len(node_lon) AS n_lon, len(node_lat) AS n_lat
FROM coord_chunks WHERE node_lat IS NOT NULL AND len(node_lon) <> len(node_lat)
"""


def check_face_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw face rows whose first three values are not usable 1-based positions."""
    return chunk_ops.unusable_face_rows(read_table(spark, data_dir, "face_chunks"))


CHECK_FACE_VALUES_SQL = f"""
WITH chunks AS (SELECT DISTINCT mesh_id, chunk_offset, face_nodes FROM face_chunks),
rows_ AS (
    SELECT mesh_id, chunk_offset, unnest(face_nodes) AS face_nodes,
           unnest(range(len(face_nodes))) AS k
    FROM chunks
)
SELECT mesh_id, CAST(chunk_offset + k + 1 AS INTEGER) AS face_id, face_nodes
FROM rows_
WHERE len(face_nodes) < 3
   OR len(list_filter(face_nodes[1:3], lambda v: v IS NULL OR {sql_isnan('v')} OR v < 1 OR v <> floor(v))) > 0
"""


def check_hindcast_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hindcast keys still holding two or more distinct rows after exact repeats."""
    return hindcast_ops.key_versions(read_table(spark, data_dir, "hindcast_values"))


CHECK_HINDCAST_KEYS_SQL = """
WITH d AS (SELECT DISTINCT * FROM hindcast_values)
SELECT mesh_id, node_id, time_utc, count(*) AS n_versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM d GROUP BY mesh_id, node_id, time_utc HAVING count(*) > 1
"""


def check_hindcast_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hindcast (mesh_id, node_id) unknown to the staged nodes, with their row count.

    Counts are taken first (a combining aggregation), so the anti join sees
    one row per key rather than every hourly value.
    """
    hv = read_table(spark, data_dir, "hindcast_values")
    known = node_ops.known_node_keys(read_table(spark, data_dir, "mesh_nodes"))
    counts = hv.groupBy("mesh_id", "node_id").agg(F.count("*").alias("n_rows"))
    return counts.join(known, ["mesh_id", "node_id"], "left_anti")


CHECK_HINDCAST_REFERENCES_SQL = """
SELECT h.mesh_id, h.node_id, count(*) AS n_rows FROM hindcast_values h
WHERE NOT EXISTS (SELECT 1 FROM mesh_nodes n WHERE n.mesh_id = h.mesh_id AND n.node_id = h.node_id)
GROUP BY h.mesh_id, h.node_id
"""


def check_area_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query areas whose ring cannot form a polygon, with the first failing reason."""
    areas = read_table(spark, data_dir, "query_areas")
    return areas.select("area_id", ring_problem(F.col("ring")).alias("reason")).where(
        F.col("reason").isNotNull()
    )


CHECK_AREA_RINGS_SQL = """
SELECT area_id, reason FROM (
    SELECT area_id, CASE
        WHEN ring IS NULL THEN 'null'
        WHEN len(ring) < 4 THEN 'too_few_points'
        WHEN len(list_filter(ring, lambda p: p IS NULL OR p.x IS NULL OR p.y IS NULL)) > 0 THEN 'null_point'
        WHEN ring[1].x <> ring[len(ring)].x OR ring[1].y <> ring[len(ring)].y THEN 'open'
    END AS reason
    FROM query_areas
) WHERE reason IS NOT NULL
"""
