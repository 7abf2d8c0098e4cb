"""Nodes from delivered binary mesh files, damaged ones among them."""

from __future__ import annotations

import io
import math

import numpy as np

from tidemesh.plans import loading
from tidemesh.session import new_folder


def archive(**arrays) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def test_mesh_file_nodes_rejects_whole_files(spark, tmp_tables):
    # Made-up files; the damaged ones are deliberate.
    faces = np.array([[1.0, 2.0, 3.0, np.nan]])
    lon = np.array([[113.1], [np.nan], [113.3]], np.float32)
    lat = np.array([22.1, 22.2, 22.3])
    good = archive(node_LON=lon, node_LAT=lat, SCHISM_hgrid_face_nodes=faces)
    contents = [
        good,
        good,
        good[:-40],
        None,
        b"",
        archive(node_LON=lon, node_LAT=lat[:2], SCHISM_hgrid_face_nodes=faces),
        archive(node_LON=lon, node_lat=lat, SCHISM_hgrid_face_nodes=faces),
        archive(node_LON=lon, node_LAT=lat),
    ]
    folder = tmp_tables(mesh_files=[(i, 7, "same name", c) for i, c in enumerate(contents)])
    report = new_folder(spark, "rejects")
    rows = loading.mesh_file_nodes(spark, folder, report).orderBy("file_id", "node_id").collect()
    assert [(r.file_id, r.mesh_id, r.node_id) for r in rows] == [(f, 7, n) for f in (0, 1) for n in (1, 2, 3)]
    assert rows[0].lon == float(np.float32(113.1)) and math.isnan(rows[1].lon) and rows[2].lat == 22.3
    problems = {r.file_id: r.problem for r in spark.read.parquet(report).collect()}
    assert sorted(problems) == [2, 3, 4, 5, 6, 7]
    assert problems[5] == "3 longitudes, 2 latitudes" and problems[6] == "lacks node_LAT"

    scan = loading.mesh_file_scan(spark, folder).where("kind = 'coords'").collect()
    assert sorted(r.file_id for r in scan) == [0, 1, 5, 6, 7]


def test_a_member_marked_as_encrypted_stops_no_other_file(spark, tmp_tables):
    # A made-up file with one changed byte: the flag that marks archive members as encrypted.
    lon = np.array([113.1])
    good = archive(node_LON=lon, node_LAT=lon, SCHISM_hgrid_face_nodes=np.array([[1.0, 1.0, 1.0, np.nan]]))
    entry = good.index(b"PK\x01\x02")
    marked = good[: entry + 8] + b"\x01" + good[entry + 9 :]
    folder = tmp_tables(mesh_files=[(0, 7, "marked", marked), (1, 7, "good", good)])
    assert [r.file_id for r in loading.mesh_file_nodes(spark, folder).collect()] == [1]
