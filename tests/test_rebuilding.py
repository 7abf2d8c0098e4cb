"""Conversion ledger and table releases: reruns, stops, late bad chunks and failed checks."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.conftest import assert_same_rows, sorted_rows, write_tables
from tidemesh.plans import range_queries, rebuilding, topology
from tidemesh.sources.releases import Release, last_release, read_released

NAN = float("nan")
VARS = ["node_LON", "node_LAT", "SCHISM_hgrid_face_nodes"]
DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def coords(chunk, mesh, offset, lon, lat, names=VARS):
    return (chunk, mesh, f"m{mesh}", names, offset, lon, lat)


def triangles(chunk, mesh, *faces):
    return (chunk, mesh, f"m{mesh}", 0, [[*map(float, f), NAN] for f in faces])


def delivered(**changes):
    """Mesh 1 is staged; 2 is whole, 3 lacks a latitude, 4 has a broken face, 5 has no faces."""
    tables = {
        "mesh_catalog": [(1, "one", 4326, ["TIME"], "f", DAY), (2, "two", 4326, ["TIME"], "f", DAY)],
        "mesh_nodes": [(1, 1, 114.0, 22.2), (1, 2, 114.1, 22.2), (1, 3, 114.0, 22.3), (1, 4, NAN, 22.3)],
        "mesh_faces": [(1, 1, 1, 2, 3), (1, 2, 1, 2, 4), (9, 1, 1, 2, 3)],
        "coord_chunks": [
            coords(1, 2, 0, [114.2, 114.3], [22.2, 22.2]),
            coords(2, 2, 2, [114.2, NAN], [22.3, 22.9]),
            coords(3, 2, 2, [114.2, NAN], [22.3, 22.9]),
            coords(4, 3, 0, [1.0, 2.0], [1.0]),
            coords(5, 4, 0, [1.0], [1.0]),
            coords(6, 5, 0, [1.0], [1.0]),
            coords(7, 1, 0, [7.0], [7.0]),
        ],
        "face_chunks": [triangles(1, 2, (1, 2, 3)), triangles(2, 3, (1, 1, 1)), triangles(3, 4, (1, NAN, 1))],
    }
    return tables | changes


def report(rows):
    return {r.mesh_id: (r.status, r.reason, r.n_nodes, r.n_faces) for r in rows.collect()}


FIRST = {2: ("converted", None, 4, 1), 3: ("rejected", "nodes", 0, 0), 4: ("rejected", "faces", 0, 0), 5: ("rejected", "faces", 0, 0)}


def staged(spark, stage):
    return [sorted_rows(rows.collect()) for rows in rebuilding.converted_rows(spark, stage)]


def test_conversion_reports_and_reruns(spark, tmp_path, monkeypatch):
    data, stage = str(tmp_path / "data"), str(tmp_path / "stage")
    write_tables(spark, data, delivered())
    got = rebuilding.convert_pending_meshes(spark, data, stage)
    assert report(got) == FIRST
    two = got.where("mesh_id = 2").first()
    assert (two.mesh_name, two.lon_min, two.lon_max, two.lat_min, two.lat_max) == ("two", 114.2, 114.3, 22.2, 22.9)
    before = staged(spark, stage)
    assert [len(rows) for rows in before] == [4, 1]
    # Nothing new: the rows are not written again.
    files = sorted(os.listdir(f"{stage}/nodes/mesh_id=2/{os.listdir(f'{stage}/nodes/mesh_id=2')[0]}"))
    assert report(rebuilding.convert_pending_meshes(spark, data, stage)) == FIRST
    assert files == sorted(os.listdir(f"{stage}/nodes/mesh_id=2/{os.listdir(f'{stage}/nodes/mesh_id=2')[0]}"))
    assert staged(spark, stage) == before


def test_late_bad_chunk_withdraws_a_mesh_and_a_mended_one_returns_it(spark, tmp_path):
    data, stage = str(tmp_path / "data"), str(tmp_path / "stage")
    write_tables(spark, data, delivered())
    rebuilding.convert_pending_meshes(spark, data, stage)
    before = staged(spark, stage)
    late = [*delivered()["coord_chunks"], coords(9, 2, 4, [1.0], None)]
    write_tables(spark, data, {"coord_chunks": late})
    assert report(rebuilding.convert_pending_meshes(spark, data, stage))[2] == ("rejected", "nodes", 0, 0)
    assert staged(spark, stage) == [[], []]
    write_tables(spark, data, {"coord_chunks": delivered()["coord_chunks"]})
    assert report(rebuilding.convert_pending_meshes(spark, data, stage)) == FIRST
    assert staged(spark, stage) == before


def test_stop_while_converting_is_made_good(spark, tmp_path, monkeypatch):
    data, stage = str(tmp_path / "data"), str(tmp_path / "stage")
    write_tables(spark, data, delivered())
    with monkeypatch.context() as m:
        m.setattr(Release, "commit", lambda self: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            rebuilding.convert_pending_meshes(spark, data, stage)
    assert last_release(spark, stage) is None
    assert report(rebuilding.convert_pending_meshes(spark, data, stage)) == FIRST
    assert [len(rows) for rows in staged(spark, stage)] == [4, 1]


def test_rebuild_replaces_all_tables_or_none(spark, tmp_path, monkeypatch):
    data, tables, stage = (str(tmp_path / n) for n in ("data", "tables", "stage"))
    write_tables(spark, data, delivered())
    got = {tuple(r) for r in rebuilding.rebuild_mesh_tables(spark, data, tables, stage).collect()}
    assert got == {(1, "staged", 3, 1, 3), (2, "converted", 3, 1, 3), (9, "staged", 0, 0, 0)}
    counts = {r.tbl: r.n for r in read_released(spark, tables, "row_counts").collect()}
    assert counts == {"nodes": 6, "mesh_faces": 2, "times": 464591}
    reasons = {(r.mesh_id, r.face_id): r.reason for r in read_released(spark, tables, "faces_dropped").collect()}
    assert reasons == {(1, 2): "unknown_vertex", (9, 1): "unknown_vertex"}
    assert {r.reason for r in read_released(spark, tables, "nodes_quarantine").collect()} == {"nan"}
    nodes = sorted_rows(read_released(spark, tables, "nodes").collect())

    # A stop between the writes of the next rebuild leaves the old tables in force.
    write_tables(spark, data, {"mesh_nodes": [(1, 1, 50.0, 5.0)]})
    write = Release.write
    with monkeypatch.context() as m:
        m.setattr(Release, "write", lambda self, name, rows: 1 / 0 if name == "faces" else write(self, name, rows))
        with pytest.raises(ZeroDivisionError):
            rebuilding.rebuild_mesh_tables(spark, data, tables, stage)
    assert sorted_rows(read_released(spark, tables, "nodes").collect()) == nodes
    # So does a failed check.
    write_tables(spark, data, {"mesh_catalog": [(1, "one", 4326, ["time"], "f", DAY)]})
    with pytest.raises(KeyError):
        rebuilding.rebuild_mesh_tables(spark, data, tables, stage)
    assert sorted_rows(read_released(spark, tables, "nodes").collect()) == nodes


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_reports_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(rebuilding.convert_pending_meshes(spark, data), data, rebuilding.CONVERT_PENDING_MESHES_SQL)
    assert_same_rows(rebuilding.rebuild_mesh_tables(spark, data), data, rebuilding.REBUILD_MESH_TABLES_SQL)


@pytest.fixture(scope="module")
def released(spark, sf_small, tmp_path_factory):
    tables = str(tmp_path_factory.mktemp("tables"))
    rebuilding.rebuild_mesh_tables(spark, sf_small, tables)
    return tables


@pytest.mark.parametrize(
    "query",
    [
        range_queries.nodes_in_box,
        range_queries.box_count,
        range_queries.range_counts,
        range_queries.box_counts,
        topology.faces_in_box,
        topology.faces_intersecting_box,
    ],
)
def test_queries_read_released_tables(spark, sf_small, released, query):
    """Same rows as from staged data, except for the meshes that the rebuild converted."""
    def rows(df):
        staged = {r[0] for r in spark.read.parquet(f"{sf_small}/mesh_nodes.parquet").select("mesh_id").distinct().collect()}
        return sorted_rows(r for r in df.collect() if r.mesh_id in staged)

    assert rows(query(spark, sf_small, tables_dir=released)) == rows(query(spark, sf_small))


def test_a_box_over_released_nodes_is_one_pruned_scan(spark, sf_small, released):
    box = range_queries.nodes_in_box(spark, sf_small, 114.10, 22.25, 114.25, 22.35, tables_dir=released)
    plan = box._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Exchange" not in plan and "GreaterThanOrEqual(lon,114.1" in plan
