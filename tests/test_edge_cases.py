"""Hand-made edge cases on a four-node square mesh and tiny timing tables.

Base mesh: nodes 1 (114, 22), 2 (115, 22), 3 (115, 23), 4 (114, 23);
faces 1 = (1, 2, 3) and 2 = (1, 3, 4).
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tidemesh.functions.geometry import Box, polygon_from_line, xy
from tidemesh.functions.scalars import pretty_size
from tidemesh.plans import checks, loading, range_queries, shapes, topology

UTC = dt.timezone.utc
NODES = [(1, 1, 114.0, 22.0), (1, 2, 115.0, 22.0), (1, 3, 115.0, 23.0), (1, 4, 114.0, 23.0)]
FACES = [(1, 1, 1, 2, 3), (1, 2, 1, 3, 4)]


def ids(df, col="node_id"):
    return sorted(r[col] for r in df.collect())


@pytest.fixture
def square(tmp_tables):
    return tmp_tables(mesh_nodes=NODES, mesh_faces=FACES)


def test_closed_edges_match_all_three_predicates(spark, square):
    args = (114.0, 22.0, 115.0, 23.0)
    assert ids(range_queries.nodes_in_box(spark, square, *args)) == [1, 2, 3, 4]
    assert ids(range_queries.nodes_bbox_overlap(spark, square, *args)) == [1, 2, 3, 4]
    assert ids(range_queries.nodes_intersect_envelope(spark, square, *args)) == [1, 2, 3, 4]


def test_zero_area_box_returns_the_node_on_its_point(spark, square):
    assert ids(range_queries.nodes_in_box(spark, square, 114.0, 22.0, 114.0, 22.0)) == [1]


def test_empty_box_counts_zero(spark, square):
    assert ids(range_queries.nodes_in_box(spark, square, 0.0, 0.0, 1.0, 1.0)) == []
    rows = range_queries.box_count(spark, square, 0.0, 0.0, 1.0, 1.0).collect()
    assert [(r.mesh_id, r.n) for r in rows] == [(1, 0)]


def test_reversed_bounds_match_nothing_but_corners_normalise(spark, square):
    assert ids(range_queries.nodes_in_box(spark, square, 115.0, 22.0, 114.0, 23.0)) == []
    assert ids(range_queries.nodes_bbox_overlap(spark, square, 115.0, 22.0, 114.0, 23.0)) == [1, 2, 3, 4]


def test_float32_fringe_node_matches_only_the_widened_envelope(spark, tmp_tables):
    folder = tmp_tables(mesh_nodes=[(1, 1, 113.650215, 22.3)])
    assert ids(range_queries.nodes_in_box(spark, folder)) == []
    assert ids(range_queries.nodes_bbox_overlap_float32(spark, folder)) == [1]


def test_bounds_overlap_only_face(spark, square):
    box = (114.0, 22.8, 114.1, 22.9)
    assert ids(topology.faces_in_box(spark, square, *box), "face_id") == [1, 2]
    assert ids(topology.faces_intersecting_box(spark, square, *box), "face_id") == [2]


def test_unknown_vertex_dropped_by_load_and_reported(spark, tmp_tables):
    folder = tmp_tables(mesh_nodes=NODES, mesh_faces=FACES + [(1, 3, 1, 2, 99)])
    assert ids(loading.load_faces(spark, folder), "face_id") == [1, 2]
    rows = checks.check_face_references(spark, folder).collect()
    assert [(r.face_id, r.vertex, r.node_id) for r in rows] == [(3, "node_c", 99)]


def _chunks(face_rows):
    # Made-up delivery: one raw mesh file with a single face chunk.
    return [(10, 7, "mesh7.mat", 0, face_rows)]


def test_quadrilateral_keeps_first_three_vertices(spark, tmp_tables):
    folder = tmp_tables(face_chunks=_chunks([[1.0, 2.0, 3.0, 4.0], [1.0, 3.0, 4.0, math.nan]]))
    rows = loading.convert_face_arrays(spark, folder).orderBy("face_id").collect()
    assert [(r.face_id, r.node_a, r.node_b, r.node_c) for r in rows] == [(1, 1, 2, 3), (2, 1, 3, 4)]


def test_nan_vertex_rejects_the_mesh(spark, tmp_tables):
    folder = tmp_tables(face_chunks=_chunks([[1.0, math.nan, 3.0, math.nan], [1.0, 2.0, 3.0, math.nan]]))
    assert loading.convert_face_arrays(spark, folder).count() == 0
    bad = checks.check_face_values(spark, folder).collect()
    assert [r.face_id for r in bad] == [1]


def test_open_ring_raises(spark):
    ring = F.array(xy(F.lit(114.0), F.lit(22.0)), xy(F.lit(115.0), F.lit(22.0)),
                   xy(F.lit(115.0), F.lit(23.0)), xy(F.lit(114.0), F.lit(23.0)))
    with pytest.raises(Exception, match="invalid polygon ring"):
        spark.range(1).select(polygon_from_line(ring).alias("p")).collect()


def test_unequal_arrays_and_missing_variable(spark, tmp_tables):
    # Made-up delivery: three lons but two lats, and a file without node_LAT.
    coords = [
        (1, 5, "m5.mat", ["node_LON", "node_LAT", "SCHISM_hgrid_face_nodes"], 0, [1.0, 2.0, 3.0], [1.0, 2.0]),
        (2, 6, "m6.mat", ["node_LON", "SCHISM_hgrid_face_nodes"], 0, [1.0], None),
    ]
    folder = tmp_tables(coord_chunks=coords)
    lengths = checks.check_array_lengths(spark, folder).collect()
    assert [(r.chunk_id, r.n_lon, r.n_lat) for r in lengths] == [(1, 3, 2)]
    missing = checks.check_required_variables(spark, folder).collect()
    assert [(r.mesh_id, r.variable) for r in missing] == [(6, "node_LAT")]
    assert loading.convert_node_arrays(spark, folder).count() == 0


def test_bad_node_rows_are_reported_and_quarantined(spark, tmp_tables):
    rows = NODES + [(1, 5, math.nan, 22.5), (1, 6, 114.5, None), (1, 2, 115.5, 22.0), (1, 1, 114.0, 22.0)]
    folder = tmp_tables(mesh_nodes=rows)
    keys = {(r.node_id, r.n_rows, r.n_distinct) for r in checks.check_node_keys(spark, folder).collect()}
    assert keys == {(1, 2, 1), (2, 2, 2)}
    coords = {(r.node_id, r.reason) for r in checks.check_node_coordinates(spark, folder).collect()}
    assert coords == {(5, "nan"), (6, "null")}
    assert ids(loading.load_nodes(spark, folder)) == [1, 3, 4]


def test_repeated_timestamp_and_srid_checks(spark, tmp_tables):
    t = dt.datetime(2023, 1, 1, tzinfo=UTC)
    folder = tmp_tables(
        mesh_catalog=[
            (1, "main", 4326, ["TIME"], "a/node_infos.mat", t),
            (2, "old", 0, ["time"], "b/node_infos.mat", t),
            (3, "new", None, [], "c/node_infos.mat", t),
        ]
    )
    assert ids(checks.check_mesh_srid(spark, folder), "mesh_id") == [2, 3]
    assert ids(checks.check_time_variable(spark, folder), "mesh_id") == [2, 3]


def _runs(rows):
    base = dt.datetime(2025, 1, 1, tzinfo=UTC)
    return [
        (i, 1, "cfg", rng, method, n, ms, base + dt.timedelta(seconds=i))
        for i, (rng, method, n, ms) in enumerate(rows)
    ]


@pytest.mark.parametrize("zone", ["Asia/Hong_Kong", "America/New_York"])
def test_time_text_does_not_depend_on_session_zone(spark, tmp_tables, zone):
    t = dt.datetime(2023, 1, 1, tzinfo=UTC)
    folder = tmp_tables(mesh_catalog=[(1, "main", 4326, ["TIME"], "a/node_infos.mat", t)])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        loaded = loading.load_time_axis(spark, folder)
        first = loaded.where("time_id = 1").select("time_text").first()[0]
        assert first == "1970-01-01 00:00:00+00"
        axis = loading.export_time_axis(spark, folder)
        joined = loaded.join(axis.withColumnRenamed("time_utc", "t0"), "time_id")
        assert joined.where("time_utc <> t0").count() == 0
        assert loaded.select("time_text").distinct().count() == 464591
        span = loading.time_span(spark, folder).first()
        assert span.n_steps == 464591
        assert span.last_utc.astimezone(UTC) == dt.datetime(2022, 12, 31, 22, tzinfo=UTC)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_time_axis_refuses_without_time_variable(spark, tmp_tables):
    t = dt.datetime(2023, 1, 1, tzinfo=UTC)
    folder = tmp_tables(mesh_catalog=[(1, "main", 4326, ["time"], "a/node_infos.mat", t)])
    with pytest.raises(KeyError):
        loading.export_time_axis(spark, folder)


def test_pretty_size_units(spark):
    values = [0, 10239, 10240, 10485247, 10485248, 3 * 1024 * 1024]
    (row,) = spark.range(1).select(*[pretty_size(F.lit(v)).alias(f"v{i}") for i, v in enumerate(values)]).collect()
    assert list(row) == ["0 bytes", "10239 bytes", "10 kB", "10239 kB", "10 MB", "3072 kB"]


def test_point_in_face_on_shared_edge_and_outside(spark, tmp_tables):
    points = [(1, 1, "on diagonal", 114.5, 22.5, 1.0), (2, 1, "inside", 114.9, 22.1, 1.0),
              (3, 1, "outside", 120.0, 22.5, 1.0), (4, 1, "vertex", 114.0, 22.0, 1.0)]
    folder = tmp_tables(mesh_nodes=NODES, mesh_faces=FACES, query_points=points)
    got = {r.point_id: (r.face_id, r.n_faces) for r in shapes.point_in_face(spark, folder).collect()}
    assert got == {1: (1, 2), 2: (1, 1), 3: (None, 0), 4: (1, 2)}


def test_polygon_boundary_and_hole_free_even_odd(spark, tmp_tables):
    ring = [(114.0, 22.0), (115.0, 22.0), (115.0, 23.0), (114.0, 22.0)]
    areas = [(1, 1, "triangle", [{"x": x, "y": y} for x, y in ring])]
    folder = tmp_tables(mesh_nodes=NODES, query_areas=areas)
    got = ids(shapes.nodes_in_polygon(spark, folder))
    assert got == [1, 2, 3]


def test_nearest_nodes_fewer_than_k_and_ties(spark, tmp_tables):
    points = [(1, 1, "centre", 114.5, 22.5, None), (2, 2, "empty mesh", 114.5, 22.5, None)]
    folder = tmp_tables(mesh_nodes=NODES[:2] + [(2, 1, 114.5, 22.5)], query_points=points)
    rows = shapes.nearest_nodes(spark, folder).orderBy("point_id", "rank").collect()
    assert [(r.point_id, r.rank, r.node_id) for r in rows] == [(1, 1, 1), (1, 2, 2), (2, 1, 1)]
    assert rows[2].distance_km == 0.0


def test_box_helpers():
    b = Box.from_corners(2.0, 3.0, 1.0, 0.0)
    assert (b.xmin, b.ymin, b.xmax, b.ymax) == (1.0, 0.0, 2.0, 3.0)
    lo_x, lo_y, hi_x, hi_y = Box(113.65022, 22.030046, 114.659994, 22.699814).widened_float32()
    assert lo_x < 113.65022 and hi_x > 114.659994
    assert 113.65022 - lo_x < 2e-5 and hi_y - 22.699814 < 2e-5
