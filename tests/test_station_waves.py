"""Waves at stations: exact on a linear field, defined at dry corners, and their roses."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemesh.plans import shapes

HOUR = dt.datetime(2001, 1, 1, tzinfo=dt.timezone.utc)
NODES = {1: (0.0, 0.0), 2: (4.0, 0.0), 3: (0.0, 4.0), 4: (4.0, 4.0)}


def height(lon, lat):
    return 1.0 + 0.5 * lon + 0.25 * lat


@pytest.fixture
def waves(spark, tmp_tables):
    def run(stations, dry=()):
        heights = {n: float("nan") if n in dry else height(*xy) for n, xy in NODES.items()}
        folder = tmp_tables(
            mesh_nodes=[{"mesh_id": 1, "node_id": n, "lon": x, "lat": y} for n, (x, y) in NODES.items()],
            mesh_faces=[
                {"mesh_id": 1, "face_id": k, "node_a": a, "node_b": b, "node_c": c}
                for k, (a, b, c) in enumerate([(1, 2, 3), (4, 3, 2), (1, 1, 2)])
            ],
            hindcast_values=[
                {"mesh_id": 1, "node_id": n, "time_utc": HOUR, "hs": h, "ingested_at": HOUR, "source_file": "f"}
                for n, h in heights.items()
            ],
            query_points=[{"point_id": k, "mesh_id": 1, "lon": x, "lat": y} for k, (x, y) in enumerate(stations)],
        )
        return {r.point_id: (r.hs, r.wet_share) for r in shapes.station_waves(spark, folder).collect()}

    return run


def test_linear_field_is_met_exactly(waves):
    stations = [(1.0, 1.0), (3.0, 3.5), (2.0, 2.0), (4.0, 0.0), (2.0, 0.0), (9.0, 9.0)]
    got = waves(stations)
    assert sorted(got) == [0, 1, 2, 3, 4]
    for k, (hs, wet) in got.items():
        assert hs == pytest.approx(height(*stations[k])) and wet == pytest.approx(1)


def test_dry_corners_leave_the_others_their_ratio(waves):
    got = waves([(1.0, 1.0), (0.0, 0.0)], dry={1})
    assert list(got) == [0]
    assert got[0] == pytest.approx(((height(4, 0) + height(0, 4)) / 2, 0.5))


def test_rose_borders_and_shares(spark):
    below = 11.249999999999998
    rows = [
        (1, 0.5, 350.0), (1, 0.49, 360.0), (1, 0.5, below), (1, 0.99, 11.25), (1, 1.0, -10.0),
        (2, float("nan"), 1.0), (2, 1.0, None), (2, float("inf"), 1.0), (3, 0.0, 348.75), (3, 0.0, 348.7),
    ]
    rose = shapes.wave_rose(spark.createDataFrame(rows, "point_id bigint, hs double, dp double"))
    got = {(r.point_id, r.sector, r.hs_class): (r.n_values, r.share) for r in rose.collect()}
    assert got == {
        (1, 0, 1): (2, 0.4), (1, 0, 0): (1, 0.2), (1, 1, 1): (1, 0.2), (1, 0, 2): (1, 0.2),
        (3, 0, 0): (1, 0.5), (3, 15, 0): (1, 0.5),
    }
    assert rose.groupBy("point_id").agg(F.sum("share").alias("s")).where("abs(s - 1) > 1e-12").isEmpty()
