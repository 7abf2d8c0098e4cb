"""Shared inputs of the query plans and the SQL fragments their checks reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemesh.operators import faces as face_ops
from tidemesh.operators import hindcast as hindcast_ops
from tidemesh.operators import nodes as node_ops
from tidemesh.sources.releases import read_released
from tidemesh.sources.tables import LOADED_FACES, LOADED_NODES, read_table


def staged_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mesh_nodes")


def valid_nodes(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Valid nodes of every mesh: mesh_id, node_id, lon, lat.

    With ``tables_dir`` they come from the node table that the last rebuild released
    there, without checking staged rows again.
    """
    if tables_dir is not None:
        return read_released(spark, tables_dir, "nodes", LOADED_NODES).select("mesh_id", "node_id", "lon", "lat")
    return node_ops.valid_nodes(staged_nodes(spark, data_dir))


def loaded_faces(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Faces as the face load keeps them, with ring and bounds; from released tables if given."""
    if tables_dir is not None:
        return read_released(spark, tables_dir, "faces", LOADED_FACES)
    return face_ops.loaded_faces(
        read_table(spark, data_dir, "mesh_faces"), valid_nodes(spark, data_dir)
    )


def current_hindcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current hindcast value per (mesh_id, node_id, time_utc)."""
    return hindcast_ops.current_values(read_table(spark, data_dir, "hindcast_values"))


def mesh_filter(df: DataFrame, mesh_id: int | None) -> DataFrame:
    return df if mesh_id is None else df.where(df["mesh_id"] == mesh_id)




def sql_isnan(column: str) -> str:
    """DuckDB test for NaN that does not rely on Parquet column statistics.

    DuckDB may fold ``isnan`` on a Parquet column to false from min/max
    statistics that leave NaN out, so the text form is tested instead.
    """
    return f"(CAST({column} AS VARCHAR) ILIKE '%nan%')"


# DuckDB SQL for the valid nodes, used by the SQL statements that check
# the plans: distinct usable rows, keys with exactly one (lon, lat) pair.
VALID_NODES_CTE = f"""
usable_rows AS (
    SELECT DISTINCT mesh_id, node_id, lon, lat FROM mesh_nodes
    WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT {sql_isnan('lon')} AND NOT {sql_isnan('lat')}
),
valid_nodes AS (
    SELECT mesh_id, node_id, min(lon) AS lon, min(lat) AS lat
    FROM usable_rows GROUP BY mesh_id, node_id HAVING count(*) = 1
)"""

# DuckDB SQL for the loaded faces: single-triple faces whose three vertices
# are valid nodes, with their bounds.  Needs VALID_NODES_CTE before it.
LOADED_FACES_CTE = """
face_rows AS (SELECT DISTINCT mesh_id, face_id, node_a, node_b, node_c FROM mesh_faces),
single_faces AS (
    SELECT mesh_id, face_id, min(node_a) AS node_a, min(node_b) AS node_b, min(node_c) AS node_c
    FROM face_rows GROUP BY mesh_id, face_id HAVING count(*) = 1
),
face_vertex_rows AS (
    SELECT mesh_id, face_id, node_a, node_b, node_c,
           unnest([node_a, node_b, node_c]) AS node_id, unnest([1, 2, 3]) AS k
    FROM single_faces
),
face_vertex_points AS (
    SELECT f.*, v.lon, v.lat FROM face_vertex_rows f JOIN valid_nodes v USING (mesh_id, node_id)
),
loaded_faces AS (
    SELECT mesh_id, face_id, node_a, node_b, node_c,
           max(lon) FILTER (WHERE k = 1) AS ax, max(lat) FILTER (WHERE k = 1) AS ay,
           max(lon) FILTER (WHERE k = 2) AS bx, max(lat) FILTER (WHERE k = 2) AS by_,
           max(lon) FILTER (WHERE k = 3) AS cx, max(lat) FILTER (WHERE k = 3) AS cy,
           min(lon) AS xmin, min(lat) AS ymin, max(lon) AS xmax, max(lat) AS ymax
    FROM face_vertex_points
    GROUP BY mesh_id, face_id, node_a, node_b, node_c
    HAVING count(*) = 3
)"""

# DuckDB SQL for the current hindcast values (greatest ingested_at, then
# source_file, hs, tp, dp; nulls lowest, NaN highest).
CURRENT_HINDCAST_CTE = """
hv_rows AS (SELECT DISTINCT * FROM hindcast_values),
hv_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY mesh_id, node_id, time_utc
        ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST,
                 hs DESC NULLS LAST, tp DESC NULLS LAST, dp DESC NULLS LAST) AS rn
    FROM hv_rows
),
current_values AS (
    SELECT mesh_id, node_id, time_utc, hs, tp, dp, source_file, ingested_at
    FROM hv_ranked WHERE rn = 1
)"""
