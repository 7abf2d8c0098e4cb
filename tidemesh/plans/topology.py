"""Mesh quality queries: edges, boundary, orphans, degenerate faces, pieces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemesh.functions.geometry import DEFAULT_BOX, Box, triangle_meets_box
from tidemesh.operators import components, outlines
from tidemesh.operators import faces as face_ops
from tidemesh.operators import nodes as node_ops
from tidemesh.plans.common import LOADED_FACES_CTE, VALID_NODES_CTE, loaded_faces, mesh_filter, staged_nodes
from tidemesh.session import work_root
from tidemesh.sources.tables import read_table

_D = DEFAULT_BOX


def _valid_and_faces(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    valid = node_ops.valid_nodes(staged_nodes(spark, data_dir))
    faces = face_ops.loaded_faces(read_table(spark, data_dir, "mesh_faces"), valid)
    return valid, faces


def mesh_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique undirected edges of the loaded triangles with their face counts."""
    _, faces = _valid_and_faces(spark, data_dir)
    return face_ops.edge_counts(faces).select("mesh_id", "node_lo", "node_hi", "n_faces")


_FACE_EDGES_CTE = """
face_edges AS (
    SELECT DISTINCT mesh_id, face_id, least(p, q) AS node_lo, greatest(p, q) AS node_hi FROM (
        SELECT mesh_id, face_id, node_a AS p, node_b AS q FROM loaded_faces
        UNION ALL SELECT mesh_id, face_id, node_b, node_c FROM loaded_faces
        UNION ALL SELECT mesh_id, face_id, node_c, node_a FROM loaded_faces
    ) WHERE p <> q
)"""

MESH_EDGES_SQL = f"""
WITH {VALID_NODES_CTE}, {LOADED_FACES_CTE}, {_FACE_EDGES_CTE}
SELECT mesh_id, node_lo, node_hi, count(*) AS n_faces FROM face_edges GROUP BY ALL
"""


def mesh_boundary_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges used by exactly one loaded face: coastline, open boundary, holes."""
    _, faces = _valid_and_faces(spark, data_dir)
    return (
        face_ops.edge_counts(faces)
        .where(F.col("n_faces") == 1)
        .select("mesh_id", "node_lo", "node_hi", "face_id")
    )


MESH_BOUNDARY_EDGES_SQL = f"""
WITH {VALID_NODES_CTE}, {LOADED_FACES_CTE}, {_FACE_EDGES_CTE}
SELECT mesh_id, node_lo, node_hi, min(face_id) AS face_id FROM face_edges
GROUP BY ALL HAVING count(*) = 1
"""


def mesh_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed outline polygons of each mesh: outer border, islands and holes.

    One row per outline: mesh_id, its least edge (node_lo, node_hi), its nodes in order,
    their points and its length.  See :mod:`tidemesh.operators.outlines`.
    """
    valid, faces = _valid_and_faces(spark, data_dir)
    return outlines.outline_rings(faces, valid)


def orphan_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid nodes that no loaded face uses."""
    valid, faces = _valid_and_faces(spark, data_dir)
    used = face_ops.node_face_incidence(faces).select("mesh_id", "node_id")
    return valid.join(used, ["mesh_id", "node_id"], "left_anti")


_USED_NODES_CTE = """
used_nodes AS (
    SELECT mesh_id, node_a AS node_id FROM loaded_faces
    UNION SELECT mesh_id, node_b FROM loaded_faces
    UNION SELECT mesh_id, node_c FROM loaded_faces
)"""

ORPHAN_NODES_SQL = f"""
WITH {VALID_NODES_CTE}, {LOADED_FACES_CTE}, {_USED_NODES_CTE}
SELECT v.mesh_id, v.node_id, v.lon, v.lat FROM valid_nodes v
ANTI JOIN used_nodes u ON u.mesh_id = v.mesh_id AND u.node_id = v.node_id
"""


def degenerate_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded faces with a repeated vertex or zero planar area, with the reason."""
    _, faces = _valid_and_faces(spark, data_dir)
    return face_ops.degenerate(faces)


DEGENERATE_FACES_SQL = f"""
WITH {VALID_NODES_CTE}, {LOADED_FACES_CTE}
SELECT mesh_id, face_id, reason FROM (
    SELECT mesh_id, face_id, CASE
        WHEN node_a = node_b OR node_b = node_c OR node_a = node_c THEN 'repeated_vertex'
        WHEN (bx - ax) * (cy - ay) - (cx - ax) * (by_ - ay) = 0 THEN 'zero_area'
    END AS reason FROM loaded_faces
) WHERE reason IS NOT NULL
"""


def node_valence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded faces and distinct edge neighbours of every valid node (0 when none)."""
    valid, faces = _valid_and_faces(spark, data_dir)
    n_faces = (
        face_ops.node_face_incidence(faces)
        .groupBy("mesh_id", "node_id")
        .agg(F.count("*").alias("n_faces"))
    )
    edges = face_ops.edge_counts(faces).select("mesh_id", "node_lo", "node_hi")
    ends = edges.select("mesh_id", F.col("node_lo").alias("node_id")).unionByName(
        edges.select("mesh_id", F.col("node_hi").alias("node_id"))
    )
    n_nb = ends.groupBy("mesh_id", "node_id").agg(F.count("*").alias("n_neighbours"))
    return (
        valid.select("mesh_id", "node_id")
        .join(n_faces, ["mesh_id", "node_id"], "left")
        .join(n_nb, ["mesh_id", "node_id"], "left")
        .select(
            "mesh_id",
            "node_id",
            F.coalesce("n_faces", F.lit(0)).alias("n_faces"),
            F.coalesce("n_neighbours", F.lit(0)).alias("n_neighbours"),
        )
    )


NODE_VALENCE_SQL = f"""
WITH {VALID_NODES_CTE}, {LOADED_FACES_CTE}, {_FACE_EDGES_CTE},
inc AS (
    SELECT DISTINCT mesh_id, face_id, node_id FROM (
        SELECT mesh_id, face_id, node_a AS node_id FROM loaded_faces
        UNION ALL SELECT mesh_id, face_id, node_b FROM loaded_faces
        UNION ALL SELECT mesh_id, face_id, node_c FROM loaded_faces)
),
nf AS (SELECT mesh_id, node_id, count(*) AS n FROM inc GROUP BY ALL),
edges AS (SELECT DISTINCT mesh_id, node_lo, node_hi FROM face_edges),
nn AS (
    SELECT mesh_id, node_id, count(*) AS n FROM (
        SELECT mesh_id, node_lo AS node_id FROM edges UNION ALL SELECT mesh_id, node_hi FROM edges)
    GROUP BY ALL
)
SELECT v.mesh_id, v.node_id, coalesce(nf.n, 0) AS n_faces, coalesce(nn.n, 0) AS n_neighbours
FROM valid_nodes v
LEFT JOIN nf ON nf.mesh_id = v.mesh_id AND nf.node_id = v.node_id
LEFT JOIN nn ON nn.mesh_id = v.mesh_id AND nn.node_id = v.node_id
"""


def mesh_components_of(valid: DataFrame, faces: DataFrame) -> DataFrame:
    """Component label (least node id of the piece) of every valid node."""
    edges = face_ops.edge_counts(faces).select(
        "mesh_id", F.col("node_lo").alias("src"), F.col("node_hi").alias("dst")
    )
    labels = components.component_labels(edges)
    return (
        valid.select("mesh_id", "node_id")
        .join(labels, ["mesh_id", "node_id"], "left")
        .select("mesh_id", "node_id", F.coalesce("component", "node_id").alias("component"))
    )


def mesh_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected pieces of each mesh: every valid node with its piece's least node id."""
    valid, faces = _valid_and_faces(spark, data_dir)
    return mesh_components_of(valid, faces)


def mesh_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quality line per mesh: staged and loaded counts, boundary, pieces, orphans."""
    staged = staged_nodes(spark, data_dir)
    raw_faces = read_table(spark, data_dir, "mesh_faces")
    # Valid nodes and loaded faces feed every count below and the component
    # labelling; they are written once to the shared checkpoint folder.
    work_root(spark)
    valid = node_ops.valid_nodes(staged).checkpoint()
    faces = face_ops.loaded_faces(raw_faces, valid).checkpoint()
    edges = face_ops.edge_counts(faces)
    comps = mesh_components_of(valid, faces)
    used = face_ops.node_face_incidence(faces).select("mesh_id", "node_id")

    def per_mesh(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("mesh_id").agg(F.count("*").alias(name))

    parts = [
        per_mesh(staged, "n_staged_nodes"),
        per_mesh(valid, "n_nodes"),
        per_mesh(raw_faces, "n_staged_faces"),
        per_mesh(faces, "n_faces"),
        per_mesh(edges.where(F.col("n_faces") == 1), "n_boundary_edges"),
        comps.groupBy("mesh_id").agg(F.count_distinct("component").alias("n_components")),
        per_mesh(valid.join(used, ["mesh_id", "node_id"], "left_anti"), "n_orphans"),
    ]
    meshes = staged.select("mesh_id").union(raw_faces.select("mesh_id")).distinct()
    out = meshes
    names = []
    for p in parts:
        out = out.join(p, "mesh_id", "left")
        names.append(p.columns[1])
    return out.select("mesh_id", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names])


def _bounds_meet(box: Box) -> Column:
    """A face's stored bounds and a box overlap or touch."""
    return (
        (F.col("xmin") <= box.xmax)
        & (F.col("xmax") >= box.xmin)
        & (F.col("ymin") <= box.ymax)
        & (F.col("ymax") >= box.ymin)
    )


def faces_in_box(
    spark: SparkSession,
    data_dir: str,
    x1: float = _D.xmin,
    y1: float = _D.ymin,
    x2: float = _D.xmax,
    y2: float = _D.ymax,
    mesh_id: int | None = None,
    tables_dir: str | None = None,
) -> DataFrame:
    """Loaded faces whose bounding box overlaps the envelope (touching counts)."""
    box = Box.from_corners(x1, y1, x2, y2)
    faces = mesh_filter(loaded_faces(spark, data_dir, tables_dir), mesh_id)
    return faces.where(_bounds_meet(box)).select("mesh_id", "face_id")


FACES_IN_BOX_SQL = f"""
WITH {VALID_NODES_CTE}, {LOADED_FACES_CTE}
SELECT mesh_id, face_id FROM loaded_faces
WHERE xmin <= 114.659994e0 AND xmax >= 113.650220e0 AND ymin <= 22.699814e0 AND ymax >= 22.030046e0
"""


def faces_intersecting_box(
    spark: SparkSession,
    data_dir: str,
    x1: float = _D.xmin,
    y1: float = _D.ymin,
    x2: float = _D.xmax,
    y2: float = _D.ymax,
    mesh_id: int | None = None,
    tables_dir: str | None = None,
) -> DataFrame:
    """Loaded faces whose closed triangle shares a point with the closed envelope."""
    box = Box.from_corners(x1, y1, x2, y2)
    faces = mesh_filter(loaded_faces(spark, data_dir, tables_dir), mesh_id)
    # The stored bounds let a scan of the loaded table skip files.
    v = face_ops.ring_vertices(faces.where(_bounds_meet(box)))
    c = {k: F.col(k) for k in ("ax", "ay", "bx", "by", "cx", "cy")}
    return v.where(
        triangle_meets_box(c["ax"], c["ay"], c["bx"], c["by"], c["cx"], c["cy"], box)
    ).select("mesh_id", "face_id")


FACES_INTERSECTING_BOX_SQL = f"""
WITH {VALID_NODES_CTE}, {LOADED_FACES_CTE}
SELECT mesh_id, face_id FROM loaded_faces
WHERE xmin <= 114.659994e0 AND xmax >= 113.650220e0 AND ymin <= 22.699814e0 AND ymax >= 22.030046e0
  AND NOT (greatest(((ay - by_) * ax + (bx - ax) * ay), ((ay - by_) * bx + (bx - ax) * by_), ((ay - by_) * cx + (bx - ax) * cy)) < least(((ay - by_) * 113.650220e0 + (bx - ax) * 22.030046e0), ((ay - by_) * 113.650220e0 + (bx - ax) * 22.699814e0), ((ay - by_) * 114.659994e0 + (bx - ax) * 22.030046e0), ((ay - by_) * 114.659994e0 + (bx - ax) * 22.699814e0)) OR greatest(((ay - by_) * 113.650220e0 + (bx - ax) * 22.030046e0), ((ay - by_) * 113.650220e0 + (bx - ax) * 22.699814e0), ((ay - by_) * 114.659994e0 + (bx - ax) * 22.030046e0), ((ay - by_) * 114.659994e0 + (bx - ax) * 22.699814e0)) < least(((ay - by_) * ax + (bx - ax) * ay), ((ay - by_) * bx + (bx - ax) * by_), ((ay - by_) * cx + (bx - ax) * cy)))
  AND NOT (greatest(((by_ - cy) * ax + (cx - bx) * ay), ((by_ - cy) * bx + (cx - bx) * by_), ((by_ - cy) * cx + (cx - bx) * cy)) < least(((by_ - cy) * 113.650220e0 + (cx - bx) * 22.030046e0), ((by_ - cy) * 113.650220e0 + (cx - bx) * 22.699814e0), ((by_ - cy) * 114.659994e0 + (cx - bx) * 22.030046e0), ((by_ - cy) * 114.659994e0 + (cx - bx) * 22.699814e0)) OR greatest(((by_ - cy) * 113.650220e0 + (cx - bx) * 22.030046e0), ((by_ - cy) * 113.650220e0 + (cx - bx) * 22.699814e0), ((by_ - cy) * 114.659994e0 + (cx - bx) * 22.030046e0), ((by_ - cy) * 114.659994e0 + (cx - bx) * 22.699814e0)) < least(((by_ - cy) * ax + (cx - bx) * ay), ((by_ - cy) * bx + (cx - bx) * by_), ((by_ - cy) * cx + (cx - bx) * cy)))
  AND NOT (greatest(((cy - ay) * ax + (ax - cx) * ay), ((cy - ay) * bx + (ax - cx) * by_), ((cy - ay) * cx + (ax - cx) * cy)) < least(((cy - ay) * 113.650220e0 + (ax - cx) * 22.030046e0), ((cy - ay) * 113.650220e0 + (ax - cx) * 22.699814e0), ((cy - ay) * 114.659994e0 + (ax - cx) * 22.030046e0), ((cy - ay) * 114.659994e0 + (ax - cx) * 22.699814e0)) OR greatest(((cy - ay) * 113.650220e0 + (ax - cx) * 22.030046e0), ((cy - ay) * 113.650220e0 + (ax - cx) * 22.699814e0), ((cy - ay) * 114.659994e0 + (ax - cx) * 22.030046e0), ((cy - ay) * 114.659994e0 + (ax - cx) * 22.699814e0)) < least(((cy - ay) * ax + (ax - cx) * ay), ((cy - ay) * bx + (ax - cx) * by_), ((cy - ay) * cx + (ax - cx) * cy)))
"""
