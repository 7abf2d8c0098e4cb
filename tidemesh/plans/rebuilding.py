"""Convert what was delivered and rebuild the mesh tables in one run.

``convert_pending_meshes`` turns raw arrays into staged rows, mesh by mesh, and keeps a
ledger of what it decided for which delivery.  ``rebuild_mesh_tables`` loads all staged
rows and replaces the node, face and time tables together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemesh.functions.geometry import DEFAULT_BOX
from tidemesh.operators import faces as face_ops
from tidemesh.operators import nodes as node_ops
from tidemesh.plans import loading
from tidemesh.plans.common import LOADED_FACES_CTE, VALID_NODES_CTE, sql_isnan, staged_nodes
from tidemesh.session import new_folder, work_root
from tidemesh.sources import chunks as chunk_ops
from tidemesh.sources import sinks
from tidemesh.sources.releases import Release, last_release, read_released
from tidemesh.sources.tables import SCHEMAS, read_table
from tidemesh.sources.timeaxis import require_time_variable, time_axis

REPORT = ["mesh_id", "mesh_name", "status", "reason", "n_nodes", "n_faces", "lon_min", "lon_max", "lat_min", "lat_max"]
_DELIVERY = ["mesh_id", "delivery"]


def delivery_marks(coords: DataFrame, faces: DataFrame) -> DataFrame:
    """A mark of each mesh's delivered chunks: mesh_id, delivery.

    It changes when a chunk is added, missing or different, not when one is repeated.
    """

    def marks(chunks: DataFrame, *columns: str) -> DataFrame:
        content = F.xxhash64(F.lit(columns[-1]), "chunk_offset", *columns, *[F.col(c).isNull() for c in columns])
        return chunks.select("mesh_id", content.alias("mark"))

    both = marks(coords, "variables", "node_lon", "node_lat").unionByName(marks(faces, "face_nodes")).distinct()
    return both.groupBy("mesh_id").agg(
        F.concat_ws("-", F.count("*"), F.hex(F.bit_xor("mark"))).alias("delivery")
    )


def conversion_verdicts(coords: DataFrame, faces: DataFrame) -> DataFrame:
    """Per mesh with coordinate chunks: mesh_id and why it is rejected ('nodes', 'faces' or null)."""

    def usable(chunks: DataFrame, array: str, rejected: DataFrame, name: str) -> DataFrame:
        filled = chunks.where(F.size(array) > 0).select("mesh_id").distinct()
        return filled.join(rejected, "mesh_id", "left_anti").withColumn(name, F.lit(True))

    nodes = usable(coords, "node_lon", chunk_ops.rejected_coord_meshes(coords), "nodes")
    triangles = usable(faces, "face_nodes", chunk_ops.rejected_face_meshes(faces), "faces")
    reason = F.when(F.col("nodes").isNull(), "nodes").when(F.col("faces").isNull(), "faces")
    meshes = coords.select("mesh_id").distinct().join(nodes, "mesh_id", "left").join(triangles, "mesh_id", "left")
    return meshes.select("mesh_id", reason.alias("reason"))


def _stage(rows: DataFrame, accepted: DataFrame, path: str) -> DataFrame:
    """Write the rows of the accepted deliveries, each into its own folder; returns those rows as stored."""
    spark = rows.sparkSession
    rows = rows.join(accepted, "mesh_id")
    # Large meshes are spread over several tasks, small ones share a task.
    balanced = rows.hint("rebalance", "mesh_id")
    sinks.replace_table(balanced, path, partition_by=_DELIVERY, only_written_partitions=True)
    return spark.read.schema(rows.schema).parquet(path).join(accepted, _DELIVERY, "left_semi")


def _present(column: str) -> Column:
    return F.when(~F.isnan(column), F.col(column))


def convert_pending_meshes(spark: SparkSession, data_dir: str, stage_dir: str | None = None) -> DataFrame:
    """Convert every delivered mesh without staged rows, or reject it whole; one report line each.

    Rows go to folders named by mesh and delivery; the ledger, replaced by one commit,
    says which delivery of a mesh counts and what became of it.  A mesh whose delivery is
    in the ledger is not converted again.  After a stop, a rerun writes the same folders
    anew.  When a late chunk spoils a mesh, its new line says so, and its earlier rows are
    no longer part of :func:`converted_rows`.  Columns: mesh_id, mesh_name, status
    ('converted' or 'rejected'), reason ('nodes', 'faces' or null), n_nodes, n_faces and
    the lon/lat extent, nulls and NaN left out.
    """
    work_root(spark)
    stage_dir = stage_dir or new_folder(spark, "converted_meshes")
    coords, faces = (read_table(spark, data_dir, name) for name in ("coord_chunks", "face_chunks"))
    pending = loading.pending_conversions(spark, data_dir).select("mesh_id", "mesh_name")
    wanted = pending.join(delivery_marks(coords, faces), "mesh_id").checkpoint()
    known = None
    todo = wanted.select(*_DELIVERY)
    if last_release(spark, stage_dir):
        known = read_released(spark, stage_dir, "ledger").drop("mesh_name").join(wanted, _DELIVERY)
        todo = todo.join(known, _DELIVERY, "left_anti")
    todo = todo.checkpoint()

    coords, faces = (chunks.join(todo, "mesh_id", "left_semi") for chunks in (coords, faces))
    verdicts = conversion_verdicts(coords, faces).join(todo, "mesh_id").checkpoint()
    accepted = verdicts.where("reason is null").select(*_DELIVERY)
    nodes = _stage(chunk_ops.nodes_from_chunks(coords), accepted, f"{stage_dir}/nodes")
    triangles = _stage(chunk_ops.triangles_from_chunks(faces), accepted, f"{stage_dir}/faces")
    extents = nodes.groupBy("mesh_id").agg(
        F.count("*").alias("n_nodes"),
        *[f(_present(c)).alias(f"{c}_{end}") for c in ("lon", "lat") for f, end in ((F.min, "min"), (F.max, "max"))],
    )
    counts = triangles.groupBy("mesh_id").agg(F.count("*").alias("n_faces"))
    lines = verdicts.join(extents, "mesh_id", "left").join(counts, "mesh_id", "left").join(pending, "mesh_id").select(
        "delivery", "mesh_id", "mesh_name", F.when(F.col("reason").isNull(), "converted").otherwise("rejected").alias("status"),
        "reason", F.coalesce("n_nodes", F.lit(0)).alias("n_nodes"), F.coalesce("n_faces", F.lit(0)).alias("n_faces"), *REPORT[6:],
    )
    release = Release(spark, stage_dir)
    ledger = release.write("ledger", lines if known is None else known.select(lines.columns).unionByName(lines))
    release.commit()
    return ledger.select(*REPORT)


def converted_rows(spark: SparkSession, stage_dir: str) -> tuple[DataFrame, DataFrame]:
    """Staged node and face rows of the meshes that the ledger calls converted."""
    accepted = read_released(spark, stage_dir, "ledger").where("status = 'converted'").select(*_DELIVERY)

    def rows(name: str, table: str) -> DataFrame:
        schema = T.StructType([*SCHEMAS[table].fields, T.StructField("delivery", T.StringType())])
        if not sinks.path_exists(spark, f"{stage_dir}/{name}"):
            return spark.createDataFrame([], SCHEMAS[table])
        stored = spark.read.schema(schema).parquet(f"{stage_dir}/{name}")
        return stored.join(accepted, _DELIVERY, "left_semi").select(*SCHEMAS[table].fieldNames())

    return rows("nodes", "mesh_nodes"), rows("faces", "mesh_faces")


_CONVERTED_CTE = f"""
node_rows AS ({loading.CONVERT_NODE_ARRAYS_SQL}), face_array_rows AS ({loading.CONVERT_FACE_ARRAYS_SQL}),
pending AS (SELECT DISTINCT mesh_id FROM coord_chunks WHERE mesh_id NOT IN (SELECT mesh_id FROM main.mesh_nodes)),
verdicts AS (
    SELECT mesh_id, CASE WHEN mesh_id NOT IN (SELECT mesh_id FROM node_rows) THEN 'nodes'
                         WHEN mesh_id NOT IN (SELECT mesh_id FROM face_array_rows) THEN 'faces' END AS reason
    FROM pending
),
new_nodes AS (SELECT * FROM node_rows WHERE mesh_id IN (SELECT mesh_id FROM verdicts WHERE reason IS NULL)),
new_faces AS (SELECT * FROM face_array_rows WHERE mesh_id IN (SELECT mesh_id FROM verdicts WHERE reason IS NULL))"""

CONVERT_PENDING_MESHES_SQL = f"""
WITH {_CONVERTED_CTE},
n AS (
    SELECT mesh_id, count(*) AS n_nodes,
           min(lon) FILTER (NOT {sql_isnan('lon')}) AS lon_min, max(lon) FILTER (NOT {sql_isnan('lon')}) AS lon_max,
           min(lat) FILTER (NOT {sql_isnan('lat')}) AS lat_min, max(lat) FILTER (NOT {sql_isnan('lat')}) AS lat_max
    FROM new_nodes GROUP BY mesh_id
),
f AS (SELECT mesh_id, count(*) AS n_faces FROM new_faces GROUP BY mesh_id)
SELECT v.mesh_id, c.mesh_name, CASE WHEN reason IS NULL THEN 'converted' ELSE 'rejected' END AS status, reason,
       coalesce(n_nodes, 0) AS n_nodes, coalesce(n_faces, 0) AS n_faces, lon_min, lon_max, lat_min, lat_max
FROM verdicts v LEFT JOIN mesh_catalog c USING (mesh_id) LEFT JOIN n USING (mesh_id) LEFT JOIN f USING (mesh_id)
"""


def rebuild_mesh_tables(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None, stage_dir: str | None = None
) -> DataFrame:
    """Convert pending deliveries, check everything and replace all mesh tables together.

    The tables ``nodes``, ``faces`` and ``times``, the rejected node rows
    (``nodes_quarantine``), the faces left out (``faces_dropped``) and the row counts
    (``row_counts``) make up one release under ``tables_dir``: either all are replaced or,
    when a check fails or the job stops, none.  Nodes and faces are laid out by location,
    so that box queries skip most files.  Returns what each mesh now holds: mesh_id,
    source ('converted' or 'staged'), n_nodes, n_faces and n_region (nodes in the standard
    region box).  Running again on the same input gives the same tables.
    """
    require_time_variable(read_table(spark, data_dir, "mesh_catalog"), mesh_id=1)
    times = time_axis(spark)
    loading.require_distinct_times(times)
    stage_dir = stage_dir or new_folder(spark, "converted_meshes")
    report = convert_pending_meshes(spark, data_dir, stage_dir)
    more_nodes, more_faces = converted_rows(spark, stage_dir)
    nodes = staged_nodes(spark, data_dir).unionByName(more_nodes)
    faces = read_table(spark, data_dir, "mesh_faces").unionByName(more_faces)

    release = Release(spark, tables_dir or new_folder(spark, "mesh_tables"))
    release.write("nodes_quarantine", node_ops.node_quarantine(nodes))
    valid = release.write("nodes", loading.nodes_by_location(node_ops.loaded_nodes(nodes)))
    release.write("faces_dropped", face_ops.dropped_faces(faces, valid))
    loaded = release.write("faces", loading.faces_by_location(face_ops.loaded_faces(faces, valid.drop("geom"))))
    stored = {"nodes": valid, "mesh_faces": loaded, "times": release.write("times", times)}
    counts = [rows.agg(F.lit(name).alias("tbl"), F.count("*").alias("n")) for name, rows in stored.items()]
    release.write("row_counts", counts[0].unionByName(counts[1]).unionByName(counts[2]))

    region = DEFAULT_BOX.contains(F.col("lon"), F.col("lat"))
    per_mesh = valid.groupBy("mesh_id").agg(F.count("*").alias("n_nodes"), F.count_if(region).alias("n_region"))
    meshes = nodes.select("mesh_id").unionByName(faces.select("mesh_id")).distinct()
    converted = report.where("status = 'converted'").select("mesh_id", F.lit("converted").alias("source"))
    held = meshes.join(converted, "mesh_id", "left").join(per_mesh, "mesh_id", "left").join(
        loaded.groupBy("mesh_id").agg(F.count("*").alias("n_faces")), "mesh_id", "left")
    summary = release.write("meshes", held.select(
        "mesh_id", F.coalesce("source", F.lit("staged")).alias("source"),
        *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_nodes", "n_faces", "n_region")],
    ))
    release.commit()
    return summary


REBUILD_MESH_TABLES_SQL = f"""
WITH {_CONVERTED_CTE},
mesh_nodes AS (SELECT mesh_id, node_id, lon, lat FROM main.mesh_nodes UNION ALL FROM new_nodes),
mesh_faces AS (SELECT mesh_id, face_id, node_a, node_b, node_c FROM main.mesh_faces UNION ALL FROM new_faces),
{VALID_NODES_CTE}, {LOADED_FACES_CTE},
meshes AS (SELECT mesh_id FROM mesh_nodes UNION SELECT mesh_id FROM mesh_faces)
SELECT mesh_id, CASE WHEN mesh_id IN (SELECT mesh_id FROM new_nodes) THEN 'converted' ELSE 'staged' END AS source,
       (SELECT count(*) FROM valid_nodes v WHERE v.mesh_id = m.mesh_id) AS n_nodes,
       (SELECT count(*) FROM loaded_faces f WHERE f.mesh_id = m.mesh_id) AS n_faces,
       (SELECT count(*) FROM valid_nodes v WHERE v.mesh_id = m.mesh_id AND v.lon BETWEEN 113.650220e0 AND 114.659994e0
          AND v.lat BETWEEN 22.030046e0 AND 22.699814e0) AS n_region
FROM meshes m
"""
