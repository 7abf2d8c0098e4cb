"""Coordinates at and beyond the usual limits: the 180 degree line, huge boxes, corners on edges."""

from __future__ import annotations

import random
import struct
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemesh.functions.geometry import Box, triangle_meets_box
from tidemesh.functions.scalars import double_text
from tidemesh.operators.spatial import points_in_rects
from tidemesh.plans.loading import read_node_csv, replace_time_table
from tidemesh.plans.shapes import nodes_within_radius


def test_radius_search_crosses_the_180_degree_line(spark):
    lons = [180.05, -179.95, 179.9, 190.1, 190.5, -169.9, 0.0]
    nodes = spark.createDataFrame([(1, k, x, 10.0) for k, x in enumerate(lons)], "mesh_id int, node_id int, lon double, lat double")
    stations = spark.createDataFrame(
        [(1, 1, 179.99, 10.0, 20.0), (2, 1, 190.25, 10.0, 40.0), (3, 1, -179.99, 10.0, 20.0)],
        "point_id int, mesh_id int, s_lon double, s_lat double, radius_km double",
    )
    got = sorted((r.point_id, r.node_id) for r in nodes_within_radius(stations, nodes).collect())
    assert got == [(1, 0), (1, 1), (1, 2), (2, 3), (2, 4), (2, 5), (3, 0), (3, 1), (3, 2)]


def test_boxes_wider_than_the_globe(spark):
    inf = float("inf")
    points = spark.createDataFrame([(k, x, x / 3) for k, x in enumerate([-500.0, -180.0, 0.0, 190.0, 1e6])], "id int, lon double, lat double")
    boxes = spark.createDataFrame(
        [(1, -inf, -inf, inf, inf), (2, -1e7, -1e7, 1e7, 1e7), (3, 189.0, 0.0, 1e6, inf), (4, -501.0, -170.0, -499.0, -160.0)],
        "box int, xmin double, ymin double, xmax double, ymax double",
    )
    got = sorted((r.box, r.id) for r in points_in_rects(boxes, points).collect())
    assert got == [(b, k) for b in (1, 2) for k in range(5)] + [(3, 3), (3, 4), (4, 0)]


def test_box_corner_on_a_triangle_edge_touches(spark):
    # The corner is the middle of each edge; exact fractions leave out the edges that rounding moved.
    rng, box = random.Random(1), Box(114.0 + 1 / 3, 22.0 + 1 / 7, 115.0, 23.0)
    rows = []
    for _ in range(2000):
        dx, dy = rng.randint(1, 999) / 1024, rng.randint(1, 999) / 1024
        a, b = (box.xmin - dx, box.ymin + dy), (box.xmin + dx, box.ymin - dy)
        x, y = Fraction(box.xmin), Fraction(box.ymin)
        (ax, ay), (bx, by) = [(Fraction(u), Fraction(v)) for u, v in (a, b)]
        if (bx - ax) * (y - ay) == (by - ay) * (x - ax):
            rows.append((*a, *b, box.xmin - 1, box.ymin - 1))
    assert len(rows) > 500
    points = spark.createDataFrame(rows, "ax double, ay double, bx double, by double, cx double, cy double")
    assert points.where(~triangle_meets_box(*[F.col(c) for c in points.columns], box)).count() == 0


def test_printed_doubles_read_back(spark):
    rng = random.Random(2)
    values = [rng.uniform(-0.001, 0.001) for _ in range(500)] + [0.0, 1e-300, 1.5e7, -1e7, 123456789.25, 1e22, 114.2]
    got = spark.createDataFrame([(v,) for v in values], "v double").select(double_text(F.col("v"))).collect()
    assert all("E" not in r[0] and struct.pack("d", float(r[0])) == struct.pack("d", v) for r, v in zip(got, values, strict=True))


def test_bad_csv_value_fails_even_when_its_column_is_unused(spark, tmp_path):
    (tmp_path / "nodes.csv").write_text("mesh_id,lon\n1,2.5\n2,deep\n")
    schema = T.StructType([T.StructField("mesh_id", T.LongType()), T.StructField("lon", T.DoubleType())])
    with pytest.raises(Exception, match="MALFORMED"):
        read_node_csv(spark, str(tmp_path), schema).select("mesh_id")


def test_bad_time_table_keeps_the_old_one(spark, tmp_path):
    path = str(tmp_path / "times")
    times = spark.range(3).select(F.timestamp_seconds("id").alias("time_utc"))
    replace_time_table(times, path)
    with pytest.raises(ValueError, match="repeats"):
        replace_time_table(times.union(times), path)
    assert spark.read.parquet(path).count() == 3
