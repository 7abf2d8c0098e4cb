"""Polygon, distance and nearest-node queries, and locating stations in triangles.

All of them pair a query shape with mesh objects of the same mesh through
the grid-cell equi-join (:mod:`tidemesh.operators.spatial`) and then apply
the exact test: even-odd point in polygon, haversine distance, or closed
point in triangle.  No plan compares every node with every shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemesh.functions import cells
from tidemesh.functions.geometry import (
    WGS84,
    distance_window,
    wrapped_lon,
    haversine_km,
    point_in_ring,
    ring_bounds,
    ring_problem,
    triangle_contains,
    orient,
)
from tidemesh.operators import faces as face_ops
from tidemesh.operators import hindcast as hindcast_ops
from tidemesh.operators import nodes as node_ops
from tidemesh.operators import spatial
from tidemesh.plans.common import (
    CURRENT_HINDCAST_CTE,
    LOADED_FACES_CTE,
    VALID_NODES_CTE,
    current_hindcast,
    staged_nodes,
)
from tidemesh.functions.scalars import utc_instant
from tidemesh.session import work_root
from tidemesh.sources.tables import read_table


def polygons_of(areas: DataFrame) -> DataFrame:
    """Areas with a valid closed ring, with bounds and SRID 4326."""
    valid = areas.where(ring_problem(F.col("ring")).isNull())
    xmin, ymin, xmax, ymax = ring_bounds(F.col("ring"))
    return valid.select(
        "area_id",
        "mesh_id",
        "area_name",
        "ring",
        xmin.alias("xmin"),
        ymin.alias("ymin"),
        xmax.alias("xmax"),
        ymax.alias("ymax"),
        F.lit(WGS84).alias("srid"),
    )


def area_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polygon with bounds for every query area whose ring is valid and closed."""
    return polygons_of(read_table(spark, data_dir, "query_areas")).drop("mesh_id")


AREA_POLYGONS_SQL = """
SELECT area_id, area_name, ring,
       list_min(list_transform(ring, lambda p: p.x)) AS xmin,
       list_min(list_transform(ring, lambda p: p.y)) AS ymin,
       list_max(list_transform(ring, lambda p: p.x)) AS xmax,
       list_max(list_transform(ring, lambda p: p.y)) AS ymax,
       4326 AS srid
FROM query_areas
WHERE ring IS NOT NULL AND len(ring) >= 4
  AND len(list_filter(ring, lambda p: p IS NULL OR p.x IS NULL OR p.y IS NULL)) = 0
  AND ring[1].x = ring[len(ring)].x AND ring[1].y = ring[len(ring)].y
"""


def nodes_in_polygon(spark: SparkSession, data_dir: str, max_cells: int = 16) -> DataFrame:
    """(area_id, node_id) for valid nodes inside or on each valid area polygon."""
    polys = polygons_of(read_table(spark, data_dir, "query_areas")).select(
        "area_id", "mesh_id", "ring", "xmin", "ymin", "xmax", "ymax"
    )
    nodes = node_ops.valid_nodes(staged_nodes(spark, data_dir))
    pairs = spatial.points_in_rects(polys, nodes, on=["mesh_id"], max_cells=max_cells)
    return pairs.where(point_in_ring(F.col("lon"), F.col("lat"), F.col("ring"))).select(
        "area_id", "node_id"
    )


NODES_IN_POLYGON_SQL = f"""
WITH {VALID_NODES_CTE},
polys AS (
    SELECT area_id, mesh_id, ring,
           list_min(list_transform(ring, lambda p: p.x)) AS xmin,
           list_min(list_transform(ring, lambda p: p.y)) AS ymin,
           list_max(list_transform(ring, lambda p: p.x)) AS xmax,
           list_max(list_transform(ring, lambda p: p.y)) AS ymax
    FROM query_areas
    WHERE ring IS NOT NULL AND len(ring) >= 4
      AND len(list_filter(ring, lambda p: p IS NULL OR p.x IS NULL OR p.y IS NULL)) = 0
      AND ring[1].x = ring[len(ring)].x AND ring[1].y = ring[len(ring)].y
),
pairs AS (
    SELECT p.area_id, p.ring, v.node_id, v.lon AS px, v.lat AS py
    FROM polys p JOIN valid_nodes v ON v.mesh_id = p.mesh_id
     AND v.lon BETWEEN p.xmin AND p.xmax AND v.lat BETWEEN p.ymin AND p.ymax
),
tests AS (
    SELECT area_id, node_id,
        list_transform(range(1, len(ring)), lambda i: {{
            'cross': ((ring[i].y > py) <> (ring[i + 1].y > py))
                 AND (px < (ring[i + 1].x - ring[i].x) * (py - ring[i].y) / (ring[i + 1].y - ring[i].y) + ring[i].x),
            'edge': ((ring[i + 1].x - ring[i].x) * (py - ring[i].y) - (ring[i + 1].y - ring[i].y) * (px - ring[i].x) = 0)
                 AND px BETWEEN least(ring[i].x, ring[i + 1].x) AND greatest(ring[i].x, ring[i + 1].x)
                 AND py BETWEEN least(ring[i].y, ring[i + 1].y) AND greatest(ring[i].y, ring[i + 1].y)
        }}) AS t
    FROM pairs
)
SELECT area_id, node_id FROM tests
WHERE len(list_filter(t, lambda e: e.cross)) % 2 = 1 OR len(list_filter(t, lambda e: e.edge)) > 0
"""


def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = read_table(spark, data_dir, "query_points")
    return pts.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())


def _distance(slon: str = "s_lon", slat: str = "s_lat") -> Column:
    return haversine_km(F.col(slon), F.col(slat), F.col("lon"), F.col("lat"))


def nodes_within_radius(
    stations: DataFrame, nodes: DataFrame, radius_col: str = "radius_km", max_cells: int = 16
) -> DataFrame:
    """(point_id, node_id, distance_km) for nodes within each station's radius.

    ``stations``: point_id, mesh_id, s_lon, s_lat and ``radius_col``.  A
    conservative lon/lat window around each station feeds the cell join;
    the haversine distance decides.
    """
    spans, y0, y1 = distance_window(F.col("s_lon"), F.col("s_lat"), F.col(radius_col))
    rects = stations.select(
        "point_id",
        "mesh_id",
        "s_lon",
        "s_lat",
        F.col(radius_col).alias("_r"),
        F.inline(spans),
        y0.alias("ymin"),
        y1.alias("ymax"),
    )
    wrapped = nodes.withColumn("_lon", wrapped_lon(F.col("lon")))
    pairs = spatial.points_in_rects(rects, wrapped, point_xy=("_lon", "lat"), on=["mesh_id"], max_cells=max_cells)
    with_d = pairs.withColumn("distance_km", _distance())
    return with_d.where(F.col("distance_km") <= F.col("_r")).select(
        "point_id", "mesh_id", "node_id", "distance_km"
    )


def nodes_within_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid nodes of the station's mesh within its search radius, with the distance."""
    st = _stations(spark, data_dir).where(F.col("radius_km").isNotNull())
    st = st.select("point_id", "mesh_id", F.col("lon").alias("s_lon"), F.col("lat").alias("s_lat"), "radius_km")
    nodes = node_ops.valid_nodes(staged_nodes(spark, data_dir))
    return nodes_within_radius(st, nodes).select("point_id", "node_id", "distance_km")


_HAVERSINE_SQL = (
    "2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(v.lat) - radians(q.lat)) / 2), 2)"
    " + cos(radians(q.lat)) * cos(radians(v.lat)) * pow(sin((radians(v.lon) - radians(q.lon)) / 2), 2))))"
)

NODES_WITHIN_DISTANCE_SQL = f"""
WITH {VALID_NODES_CTE},
d AS (
    SELECT q.point_id, v.node_id, {_HAVERSINE_SQL} AS distance_km, q.radius_km
    FROM query_points q JOIN valid_nodes v ON v.mesh_id = q.mesh_id
    WHERE q.lon IS NOT NULL AND q.lat IS NOT NULL AND q.radius_km IS NOT NULL
)
SELECT point_id, node_id, distance_km FROM d WHERE distance_km <= radius_km
"""

# Levels probed for a station's first candidate block: every third level
# (cells 8x apart in size) keeps the per-cell count table small; a coarser
# pick only adds candidates, never loses one.
_LEVELS = list(range(0, cells.MAX_LEVEL + 1, 3))


def _block_cells(lon: Column, lat: Column, level: Column) -> Column:
    cx = cells.cell_index(lon, -180.0, level)
    cy = cells.cell_index(lat, -90.0, level)
    return F.array(*[cells.cell_key(cx + dx, cy + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])


# Hash buckets of node_id that share the ranking of one station's candidates.
TOPK_BUCKETS = 32


def k_best(cand: DataFrame, k: int) -> DataFrame:
    """The k candidates of each point_id with the least (distance_km, node_id), ranked 1..k.

    Ranking runs in two steps: within each (point_id, node bucket) only the
    k best survive, then the survivors of all buckets are ranked.  The k
    best overall always survive their buckets, so the result is exact, and
    a station with a dense neighbourhood is ranked by up to
    ``TOPK_BUCKETS`` tasks instead of one.
    """
    bucket = F.pmod(F.xxhash64("node_id"), F.lit(TOPK_BUCKETS))
    in_bucket = Window.partitionBy("point_id", "_bucket").orderBy("distance_km", "node_id")
    survivors = (
        cand.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(in_bucket))
        .where(F.col("_r") <= k)
        .drop("_bucket", "_r")
    )
    order = Window.partitionBy("point_id").orderBy("distance_km", "node_id")
    return survivors.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def k_nearest(stations: DataFrame, nodes: DataFrame, k: int, max_cells: int = 16) -> DataFrame:
    """Exact k nearest nodes of each station: point_id, rank, node_id, distance_km.

    ``stations``: point_id, mesh_id, s_lon, s_lat.  ``nodes``: mesh_id,
    node_id, lon, lat.  Ties break toward the smaller node_id.

    1. Per station, the finest grid level whose 3x3 block of cells around
       the station holds at least k nodes (from per-cell node counts).
    2. The k-th smallest distance among that block's nodes bounds the true
       k-th distance from above (level 0's block is the whole globe, so a
       mesh with fewer than k nodes gives all of them).
    3. A radius search with that bound finds every node that can be among
       the k nearest; a rank by (distance, node_id) keeps k.

    Both rankings go through :func:`k_best`, so no station's candidates
    are ranked in a single task.
    """
    levels = F.array(*[F.lit(lv) for lv in _LEVELS])
    around = F.explode(_block_cells(F.col("s_lon"), F.col("s_lat"), F.col("level"))).alias("cell")
    st_blocks = stations.select(
        "point_id", "mesh_id", F.explode(levels).alias("level"), "s_lon", "s_lat"
    ).select("point_id", "mesh_id", "level", around)
    # Nine cells per station and level; while they are few, nodes are kept or left where they are read.
    block_bytes = (stations.agg(F.sum(spatial.row_bytes(stations))).first()[0] or 0) * 9
    keys = ["mesh_id", "level", "cell"]
    wanted = spatial.sent_if_small(st_blocks.select(*keys).distinct(), block_bytes * len(_LEVELS))
    node_cells = nodes.select("mesh_id", "node_id", "lon", "lat", F.explode(levels).alias("level"))
    node_cells = node_cells.withColumn("cell", cells.point_cell(F.col("lon"), F.col("lat"), F.col("level")))
    counts = node_cells.join(wanted, keys, "left_semi").groupBy(*keys).agg(F.count("*").alias("n"))
    per_level = st_blocks.join(counts, keys).groupBy("point_id", "level").agg(F.sum("n").alias("n"))
    chosen = per_level.where(F.col("n") >= k).groupBy("point_id").agg(F.max("level").alias("level"))
    st = stations.join(chosen, "point_id", "left").withColumn("level", F.coalesce("level", F.lit(0)))

    block = st.select("point_id", "mesh_id", "s_lon", "s_lat", "level", around)
    cand = spatial.sent_if_small(block, block_bytes).join(node_cells, keys).withColumn("distance_km", _distance())
    bound = (
        k_best(cand, k)
        .groupBy("point_id")
        .agg(F.max("distance_km").alias("bound_km"), F.count("*").alias("n_cand"))
    )
    # Fewer than k candidates: the mesh holds fewer than k nodes; search it all.
    searched = stations.join(bound, "point_id").withColumn(
        "bound_km", F.when(F.col("n_cand") >= k, F.col("bound_km")).otherwise(F.lit(1e9))
    )
    near = nodes_within_radius(searched, nodes, radius_col="bound_km", max_cells=max_cells)
    return k_best(near, k).select(
        "point_id", F.col("rank").cast("int").alias("rank"), "node_id", "distance_km"
    )


def nearest_nodes(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k (default 3) valid nodes of its own mesh nearest to each station."""
    st = _stations(spark, data_dir).select(
        "point_id", "mesh_id", F.col("lon").alias("s_lon"), F.col("lat").alias("s_lat")
    )
    nodes = node_ops.valid_nodes(staged_nodes(spark, data_dir))
    return k_nearest(st, nodes, k)


NEAREST_NODES_SQL = f"""
WITH {VALID_NODES_CTE},
d AS (
    SELECT q.point_id, v.node_id, {_HAVERSINE_SQL} AS distance_km
    FROM query_points q JOIN valid_nodes v ON v.mesh_id = q.mesh_id
    WHERE q.lon IS NOT NULL AND q.lat IS NOT NULL
),
r AS (SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY distance_km, node_id) AS rank FROM d)
SELECT point_id, CAST(rank AS INTEGER) AS rank, node_id, distance_km FROM r WHERE rank <= 3
"""


def faces_at_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loaded triangle of a station's own mesh that holds it, edges included.

    Returns the face's columns with its corners ``ax`` to ``cy``, and the station's
    point_id, lon and lat.
    """
    valid = node_ops.valid_nodes(staged_nodes(spark, data_dir))
    faces = face_ops.ring_vertices(
        face_ops.loaded_faces(read_table(spark, data_dir, "mesh_faces"), valid)
    ).drop("ring", "srid")
    st = _stations(spark, data_dir).select("point_id", "mesh_id", "lon", "lat")
    pairs = spatial.rects_around_points(faces, st, on=["mesh_id"])
    return pairs.where(
        triangle_contains(F.col("lon"), F.col("lat"), *[F.col(c) for c in ("ax", "ay", "bx", "by", "cx", "cy")])
    )


def point_in_face(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded triangle of its own mesh holding each station.

    n_faces counts every closed triangle containing the station (two or more
    on shared edges and vertices); face_id is the least, null when none.
    """
    st = _stations(spark, data_dir)
    hits = faces_at_stations(spark, data_dir)
    per_station = hits.groupBy("point_id").agg(
        F.min("face_id").alias("face_id"), F.count("*").alias("n_faces")
    )
    return st.select("point_id").join(per_station, "point_id", "left").select(
        "point_id", "face_id", F.coalesce("n_faces", F.lit(0)).alias("n_faces")
    )


POINT_IN_FACE_SQL = f"""
WITH {VALID_NODES_CTE}, {LOADED_FACES_CTE},
st AS (SELECT point_id, mesh_id, lon AS px, lat AS py FROM query_points
       WHERE lon IS NOT NULL AND lat IS NOT NULL),
cand AS (
    SELECT s.point_id, f.face_id,
           (f.bx - f.ax) * (s.py - f.ay) - (f.by_ - f.ay) * (s.px - f.ax) AS d1,
           (f.cx - f.bx) * (s.py - f.by_) - (f.cy - f.by_) * (s.px - f.bx) AS d2,
           (f.ax - f.cx) * (s.py - f.cy) - (f.ay - f.cy) * (s.px - f.cx) AS d3
    FROM st s JOIN loaded_faces f ON f.mesh_id = s.mesh_id
     AND s.px BETWEEN f.xmin AND f.xmax AND s.py BETWEEN f.ymin AND f.ymax
),
hits AS (
    SELECT point_id, face_id FROM cand
    WHERE NOT ((d1 < 0 OR d2 < 0 OR d3 < 0) AND (d1 > 0 OR d2 > 0 OR d3 > 0))
)
SELECT s.point_id, min(h.face_id) AS face_id, count(h.face_id) AS n_faces
FROM st s LEFT JOIN hits h USING (point_id) GROUP BY s.point_id
"""


def station_series(
    spark: SparkSession, data_dir: str, t0: str | None = None, t1: str | None = None
) -> DataFrame:
    """Current wave series at each station from its nearest node that has values.

    Candidate nodes are valid nodes of the station's mesh with at least one
    current value; the nearest (ties to the smaller node_id) supplies the
    series, optionally limited to ``t0 <= time_utc < t1`` (ISO instants,
    UTC when no offset is given).
    """
    current = current_hindcast(spark, data_dir)
    valid = node_ops.valid_nodes(staged_nodes(spark, data_dir))
    with_values = valid.join(current.select("mesh_id", "node_id").distinct(), ["mesh_id", "node_id"], "left_semi")
    st = _stations(spark, data_dir).select(
        "point_id", "mesh_id", F.col("lon").alias("s_lon"), F.col("lat").alias("s_lat")
    )
    nearest = k_nearest(st, with_values, 1).select("point_id", "node_id", "distance_km")
    nearest = nearest.join(st.select("point_id", "mesh_id"), "point_id")
    series = current
    if t0 is not None:
        series = series.where(F.col("time_utc") >= utc_instant(t0))
    if t1 is not None:
        series = series.where(F.col("time_utc") < utc_instant(t1))
    return nearest.join(series, ["mesh_id", "node_id"]).select(
        "point_id", "node_id", "distance_km", "time_utc", "hs", "tp", "dp"
    )


STATION_SERIES_SQL = f"""
WITH {VALID_NODES_CTE}, {CURRENT_HINDCAST_CTE},
with_values AS (
    SELECT v.* FROM valid_nodes v
    WHERE EXISTS (SELECT 1 FROM current_values c WHERE c.mesh_id = v.mesh_id AND c.node_id = v.node_id)
),
d AS (
    SELECT q.point_id, q.mesh_id, v.node_id, {_HAVERSINE_SQL} AS distance_km
    FROM query_points q JOIN with_values v ON v.mesh_id = q.mesh_id
    WHERE q.lon IS NOT NULL AND q.lat IS NOT NULL
),
best AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance_km, node_id) = 1)
SELECT b.point_id, b.node_id, b.distance_km, c.time_utc, c.hs, c.tp, c.dp
FROM best b JOIN current_values c ON c.mesh_id = b.mesh_id AND c.node_id = b.node_id
"""


#: Borders between the 16 direction sectors; the first is centred on north.
SECTOR_BORDERS = [11.25 + 22.5 * k for k in range(16)]


def wave_rose(series: DataFrame) -> DataFrame:
    """How often waves of each height class come from each of 16 directions.

    ``series``: point_id, hs, dp.  Returns point_id, sector, hs_class, n_values and
    share for every combination that occurs.  ``sector`` k is centred on k * 22.5
    degrees and holds its lower border; ``hs_class`` c holds heights from c / 2 up to
    (c + 1) / 2.  Values with a null, infinite or NaN height or direction do not count.
    Heights beyond any integer class share the class null.
    """
    direction = F.pmod("dp", F.lit(360.0))
    # Comparing with exact borders keeps a direction just below one out of the next sector.
    passed = F.size(F.filter(F.array(*map(F.lit, SECTOR_BORDERS)), lambda border: border <= direction))
    counts = (
        series.where(hindcast_ops.finite(F.col("hs")) & hindcast_ops.finite(F.col("dp")))
        .groupBy("point_id", (passed % 16).alias("sector"), F.floor(F.col("hs") * 2).try_cast("int").alias("hs_class"))
        .agg(F.count("*").alias("n_values"))
    )
    # One row per sector and class is left of each station.
    total = F.sum("n_values").over(Window.partitionBy("point_id"))
    return counts.withColumn("share", F.col("n_values") / total)


def station_wave_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wave rose of each station, from the series of its nearest node with values."""
    return wave_rose(station_series(spark, data_dir))


STATION_WAVE_ROSE_SQL = f"""
WITH series AS ({STATION_SERIES_SQL}),
classed AS (
    SELECT point_id, CAST(floor(((dp % 360 + 360) % 360 + 11.25) / 22.5) AS INTEGER) % 16 AS sector,
           CAST(floor(hs / 0.5) AS INTEGER) AS hs_class
    FROM series WHERE isfinite(hs) AND isfinite(dp)
)
SELECT point_id, sector, hs_class, count(*) AS n_values,
       count(*) / sum(count(*)) OVER (PARTITION BY point_id) AS share
FROM classed GROUP BY point_id, sector, hs_class
"""


def corner_weights(hits: DataFrame) -> DataFrame:
    """Linear weights of a triangle's corners at a point in it: point_id, mesh_id, node_id, weight.

    ``hits``: rows of :func:`faces_at_stations`.  Of several triangles the one with the
    least face_id counts; they agree on shared edges.  Triangles without area are left out.
    """
    px, py, ax, ay, bx, by, cx, cy = [F.col(c) for c in ("lon", "lat", "ax", "ay", "bx", "by", "cx", "cy")]
    area = orient(ax, ay, bx, by, cx, cy)
    corners = {
        "node_a": orient(bx, by, cx, cy, px, py) / area,
        "node_b": orient(cx, cy, ax, ay, px, py) / area,
        "node_c": orient(ax, ay, bx, by, px, py) / area,
    }
    weights = F.array(
        *[F.struct(F.col(node).alias("node_id"), weight.alias("weight")) for node, weight in corners.items()]
    )
    one = hits.where(area != 0).groupBy("point_id", "mesh_id").agg(F.min_by(weights, "face_id").alias("corners"))
    return one.select("point_id", "mesh_id", F.inline("corners")).where("weight > 0")


def station_waves(
    spark: SparkSession, data_dir: str, t0: str | None = None, t1: str | None = None
) -> DataFrame:
    """Wave height at each station, interpolated between the corners of its triangle.

    One row per station and hour with a usable height at some corner: point_id,
    time_utc, hs and wet_share.  Corners without a usable height (dry, or not
    delivered) are left out and the others' weights scaled up; ``wet_share`` is the
    weight that had values, 1 where nothing was missing.  Stations outside the mesh
    have no rows.  ``t0 <= time_utc < t1`` limits the hours.
    """
    # Read twice below: to pick the corners' deliveries, then to weigh their current values.
    work_root(spark)
    corners = corner_weights(faces_at_stations(spark, data_dir)).checkpoint()
    size = corners.agg(F.sum(spatial.row_bytes(corners))).first()[0] or 0
    rows = read_table(spark, data_dir, "hindcast_values")
    if t0 is not None:
        rows = rows.where(F.col("time_utc") >= utc_instant(t0))
    if t1 is not None:
        rows = rows.where(F.col("time_utc") < utc_instant(t1))
    nodes = spatial.sent_if_small(corners.select("mesh_id", "node_id").distinct(), size)
    current = hindcast_ops.current_values(rows.join(nodes, ["mesh_id", "node_id"], "left_semi"))
    return (
        current.where(hindcast_ops.finite(F.col("hs")))
        .join(spatial.sent_if_small(corners, size), ["mesh_id", "node_id"])
        .groupBy("point_id", "time_utc")
        .agg(F.sum(F.col("weight") * F.col("hs")).alias("weighted"), F.sum("weight").alias("wet_share"))
        .select("point_id", "time_utc", (F.col("weighted") / F.col("wet_share")).alias("hs"), "wet_share")
    )


STATION_WAVES_SQL = f"""
WITH {VALID_NODES_CTE}, {LOADED_FACES_CTE}, {CURRENT_HINDCAST_CTE},
cand AS (
    SELECT s.point_id, f.*,
           (f.bx - f.ax) * (f.cy - f.ay) - (f.by_ - f.ay) * (f.cx - f.ax) AS area,
           (f.cx - f.bx) * (s.lat - f.by_) - (f.cy - f.by_) * (s.lon - f.bx) AS da,
           (f.ax - f.cx) * (s.lat - f.cy) - (f.ay - f.cy) * (s.lon - f.cx) AS db,
           (f.bx - f.ax) * (s.lat - f.ay) - (f.by_ - f.ay) * (s.lon - f.ax) AS dc
    FROM query_points s JOIN loaded_faces f ON f.mesh_id = s.mesh_id
     AND s.lon BETWEEN f.xmin AND f.xmax AND s.lat BETWEEN f.ymin AND f.ymax
),
best AS (
    SELECT DISTINCT * FROM cand
    WHERE area <> 0 AND NOT ((da < 0 OR db < 0 OR dc < 0) AND (da > 0 OR db > 0 OR dc > 0))
    QUALIFY dense_rank() OVER (PARTITION BY point_id, mesh_id ORDER BY face_id) = 1
),
corners AS (
    SELECT point_id, mesh_id, unnest([node_a, node_b, node_c]) AS node_id,
           unnest([da / area, db / area, dc / area]) AS weight
    FROM best
)
SELECT k.point_id, c.time_utc, sum(k.weight * c.hs) / sum(k.weight) AS hs, sum(k.weight) AS wet_share
FROM corners k JOIN current_values c USING (mesh_id, node_id)
WHERE k.weight > 0 AND c.hs IS NOT NULL AND isfinite(c.hs)
GROUP BY k.point_id, c.time_utc
"""
