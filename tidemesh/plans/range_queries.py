"""Box queries over mesh nodes: the single box, the standard boxes, many boxes.

The single-box plans compare stored doubles with literals, so the bounds
reach the Parquet scan as pushed filters.  Given the folder of rebuilt tables
(``tables_dir``), a query reads the loaded node table, whose files are laid out by
location, instead of checking staged rows again.  Many boxes are answered in one
pass by the grid-cell equi-join of :mod:`tidemesh.operators.spatial`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemesh.functions.geometry import (
    DEFAULT_BOX,
    FULL_MESH,
    STANDARD_BOXES,
    WGS84,
    Box,
    envelope_ring,
)
from tidemesh.operators import nodes as node_ops
from tidemesh.operators import spatial
from tidemesh.plans.common import VALID_NODES_CTE, mesh_filter, staged_nodes, valid_nodes
from tidemesh.sources.tables import read_table

_D = DEFAULT_BOX


def nodes_in_box(
    spark: SparkSession,
    data_dir: str,
    xmin: float = _D.xmin,
    ymin: float = _D.ymin,
    xmax: float = _D.xmax,
    ymax: float = _D.ymax,
    mesh_id: int | None = None,
    tables_dir: str | None = None,
) -> DataFrame:
    """Every valid node inside a closed lon/lat box: mesh_id, node_id, lon, lat.

    Reversed bounds match nothing; a zero-area box matches the nodes exactly
    on its point.
    """
    if tables_dir is not None:
        loaded = mesh_filter(valid_nodes(spark, data_dir, tables_dir), mesh_id)
        return loaded.where(Box(xmin, ymin, xmax, ymax).contains(F.col("lon"), F.col("lat")))
    nodes = mesh_filter(staged_nodes(spark, data_dir), mesh_id)
    return node_ops.valid_nodes_in_box(nodes, Box(xmin, ymin, xmax, ymax))


NODES_IN_BOX_SQL = f"""
WITH {VALID_NODES_CTE}
SELECT mesh_id, node_id, lon, lat FROM valid_nodes
WHERE lon BETWEEN 113.650220e0 AND 114.659994e0 AND lat BETWEEN 22.030046e0 AND 22.699814e0
"""


def box_count(
    spark: SparkSession,
    data_dir: str,
    xmin: float = _D.xmin,
    ymin: float = _D.ymin,
    xmax: float = _D.xmax,
    ymax: float = _D.ymax,
    tables_dir: str | None = None,
) -> DataFrame:
    """Per mesh with a valid node: n = its valid nodes inside the box (0 allowed)."""
    box = Box(xmin, ymin, xmax, ymax)
    return valid_nodes(spark, data_dir, tables_dir).groupBy("mesh_id").agg(
        F.count_if(box.contains(F.col("lon"), F.col("lat"))).alias("n")
    )


BOX_COUNT_SQL = f"""
WITH {VALID_NODES_CTE}
SELECT mesh_id, count(*) FILTER (WHERE lon BETWEEN 113.650220e0 AND 114.659994e0
                                   AND lat BETWEEN 22.030046e0 AND 22.699814e0) AS n
FROM valid_nodes GROUP BY mesh_id
"""


def range_counts(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Valid nodes per mesh in each standard box and in the whole mesh.

    One scan and one aggregation compute all six counts as conditional
    counts; the counts are then unpivoted into (mesh_id, rng, n) rows.
    """
    counts = [
        F.count_if(box.contains(F.col("lon"), F.col("lat"))).alias(name)
        for name, box in STANDARD_BOXES.items()
    ] + [F.count("*").alias(FULL_MESH)]
    wide = valid_nodes(spark, data_dir, tables_dir).groupBy("mesh_id").agg(*counts)
    names = list(STANDARD_BOXES) + [FULL_MESH]
    long = wide.unpivot("mesh_id", names, "rng", "n")
    return long.orderBy("rng", "mesh_id")


RANGE_COUNTS_SQL = f"""
WITH {VALID_NODES_CTE},
boxes(rng, xmin, ymin, xmax, ymax) AS (VALUES
    ('A_tiny', 114.10e0, 22.25e0, 114.25e0, 22.35e0),
    ('B_small', 113.90e0, 22.15e0, 114.40e0, 22.50e0),
    ('C_hk_region', 113.650220e0, 22.030046e0, 114.659994e0, 22.699814e0),
    ('D_medium_GBA', 112.5e0, 21.5e0, 115.5e0, 23.5e0),
    ('E_large_coastal', 110.0e0, 18.0e0, 120.0e0, 26.0e0)),
meshes AS (SELECT DISTINCT mesh_id FROM valid_nodes)
SELECT m.mesh_id, b.rng,
       (SELECT count(*) FROM valid_nodes v WHERE v.mesh_id = m.mesh_id
          AND v.lon BETWEEN b.xmin AND b.xmax AND v.lat BETWEEN b.ymin AND b.ymax) AS n
FROM meshes m, boxes b
UNION ALL
SELECT mesh_id, 'F_full_mesh', count(*) FROM valid_nodes GROUP BY mesh_id
ORDER BY 2, 1
"""


def node_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mesh: staged rows (repeats included) and valid nodes (may be 0)."""
    staged = staged_nodes(spark, data_dir)
    rows = staged.groupBy("mesh_id").agg(F.count("*").alias("n_rows"))
    valid = node_ops.valid_nodes(staged).groupBy("mesh_id").agg(F.count("*").alias("n_valid"))
    return rows.join(valid, "mesh_id", "left").select(
        "mesh_id", "n_rows", F.coalesce("n_valid", F.lit(0)).alias("n_valid")
    )


NODE_COUNTS_SQL = f"""
WITH {VALID_NODES_CTE},
staged AS (SELECT mesh_id, count(*) AS n_rows FROM mesh_nodes GROUP BY mesh_id),
valid AS (SELECT mesh_id, count(*) AS n_valid FROM valid_nodes GROUP BY mesh_id)
SELECT s.mesh_id, s.n_rows, coalesce(v.n_valid, 0) AS n_valid
FROM staged s LEFT JOIN valid v USING (mesh_id)
"""


def named_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five standard boxes (box ids 1 to 5) as typed, named boxes."""
    boxes = read_table(spark, data_dir, "query_boxes")
    return boxes.where(F.col("box_id").between(1, 5)).select(
        "range_name", "xmin", "ymin", "xmax", "ymax"
    )


NAMED_BOXES_SQL = """
SELECT range_name, xmin, ymin, xmax, ymax FROM query_boxes WHERE box_id BETWEEN 1 AND 5
"""


def nodes_bbox_overlap(
    spark: SparkSession,
    data_dir: str,
    x1: float = _D.xmin,
    y1: float = _D.ymin,
    x2: float = _D.xmax,
    y2: float = _D.ymax,
    mesh_id: int | None = None,
) -> DataFrame:
    """Valid nodes whose point bounding box overlaps the envelope of two corners."""
    nodes = mesh_filter(staged_nodes(spark, data_dir), mesh_id)
    return node_ops.valid_nodes_in_box(nodes, Box.from_corners(x1, y1, x2, y2))


NODES_BBOX_OVERLAP_SQL = NODES_IN_BOX_SQL


def nodes_intersect_envelope(
    spark: SparkSession,
    data_dir: str,
    x1: float = _D.xmin,
    y1: float = _D.ymin,
    x2: float = _D.xmax,
    y2: float = _D.ymax,
    mesh_id: int | None = None,
) -> DataFrame:
    """Valid nodes whose point lies in the envelope, boundary included.

    For a point the exact intersection and the bounding-box overlap are the
    same closed comparisons, so both plans push the same filters down.
    """
    return nodes_bbox_overlap(spark, data_dir, x1, y1, x2, y2, mesh_id)


NODES_INTERSECT_ENVELOPE_SQL = NODES_IN_BOX_SQL


def nodes_bbox_overlap_float32(
    spark: SparkSession,
    data_dir: str,
    x1: float = _D.xmin,
    y1: float = _D.ymin,
    x2: float = _D.xmax,
    y2: float = _D.ymax,
    mesh_id: int | None = None,
) -> DataFrame:
    """Bounding-box overlap with the envelope widened to single precision.

    The bounds are rounded outward to 32-bit floats and stepped once more,
    then compared strictly, as a spatial index holding float boxes does.
    The widened bounds are literals, so the filter is still pushed down.
    """
    lo_x, lo_y, hi_x, hi_y = Box.from_corners(x1, y1, x2, y2).widened_float32()
    nodes = mesh_filter(staged_nodes(spark, data_dir), mesh_id)
    rows = node_ops.usable_rows(nodes.select("mesh_id", "node_id", "lon", "lat"))
    lon, lat = F.col("lon"), F.col("lat")
    inside = rows.where(
        (lon > F.lit(lo_x)) & (lon < F.lit(hi_x)) & (lat > F.lit(lo_y)) & (lat < F.lit(hi_y))
    ).select("mesh_id", "node_id")
    return node_ops.valid_nodes(rows.join(inside, ["mesh_id", "node_id"], "left_semi"))


def _f32_bounds_sql() -> str:
    lo_x, lo_y, hi_x, hi_y = DEFAULT_BOX.widened_float32()
    return f"""
WITH {VALID_NODES_CTE}
SELECT mesh_id, node_id, lon, lat FROM valid_nodes
WHERE lon > {lo_x!r}e0 AND lon < {hi_x!r}e0 AND lat > {lo_y!r}e0 AND lat < {hi_y!r}e0
"""


NODES_BBOX_OVERLAP_FLOAT32_SQL = _f32_bounds_sql()


def query_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_boxes")


def box_join(
    spark: SparkSession, data_dir: str, max_cells: int = 16, salt: int = 1, tables_dir: str | None = None
) -> DataFrame:
    """Every query box matched to the valid nodes of its own mesh inside it.

    Boxes with a null or reversed bound match nothing.  All boxes are
    answered in one pass: a grid-cell equi-join on (mesh_id, level, cell)
    followed by the exact closed-box test.
    """
    boxes = query_boxes(spark, data_dir).select("box_id", "mesh_id", "xmin", "ymin", "xmax", "ymax")
    pairs = spatial.points_in_rects(
        boxes, valid_nodes(spark, data_dir, tables_dir), on=["mesh_id"], max_cells=max_cells, salt=salt
    )
    return pairs.select("box_id", "node_id", "lon", "lat")


BOX_JOIN_SQL = f"""
WITH {VALID_NODES_CTE}
SELECT b.box_id, v.node_id, v.lon, v.lat
FROM query_boxes b JOIN valid_nodes v
  ON v.mesh_id = b.mesh_id AND v.lon BETWEEN b.xmin AND b.xmax AND v.lat BETWEEN b.ymin AND b.ymax
"""


def box_counts(spark: SparkSession, data_dir: str, tables_dir: str | None = None) -> DataFrame:
    """Valid nodes of its own mesh inside each query box; 0 when none match."""
    boxes = query_boxes(spark, data_dir)
    matched = box_join(spark, data_dir, tables_dir=tables_dir).groupBy("box_id").agg(F.count("*").alias("n"))
    return boxes.join(matched, "box_id", "left").select(
        "box_id", "mesh_id", "range_name", F.coalesce("n", F.lit(0)).alias("n")
    )


BOX_COUNTS_SQL = f"""
WITH {VALID_NODES_CTE}
SELECT b.box_id, b.mesh_id, b.range_name,
       (SELECT count(*) FROM valid_nodes v WHERE v.mesh_id = b.mesh_id
          AND v.lon BETWEEN b.xmin AND b.xmax AND v.lat BETWEEN b.ymin AND b.ymax) AS n
FROM query_boxes b
"""


def box_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rectangle polygon of every query box whose four bounds are present."""
    b = query_boxes(spark, data_dir)
    x0, y0, x1, y1 = F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax")
    return b.where(x0.isNotNull() & y0.isNotNull() & x1.isNotNull() & y1.isNotNull()).select(
        "box_id",
        "xmin",
        "ymin",
        "xmax",
        "ymax",
        envelope_ring(x0, y0, x1, y1).alias("ring"),
        F.lit(WGS84).alias("srid"),
    )


BOX_ENVELOPES_SQL = """
SELECT box_id, xmin, ymin, xmax, ymax,
       [{'x': xmin, 'y': ymin}, {'x': xmin, 'y': ymax}, {'x': xmax, 'y': ymax},
        {'x': xmax, 'y': ymin}, {'x': xmin, 'y': ymin}] AS ring,
       4326 AS srid
FROM query_boxes
WHERE xmin IS NOT NULL AND ymin IS NOT NULL AND xmax IS NOT NULL AND ymax IS NOT NULL
"""
