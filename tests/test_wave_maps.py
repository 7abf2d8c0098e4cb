"""Wave maps from a stream: corrections, batching and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.conftest import assert_same_rows, sorted_rows
from tidemesh.sources import sinks
from tidemesh.sources.tables import SCHEMAS
from tidemesh.streaming import jobs

INF, NAN = float("inf"), float("nan")


def at(month, day=1, year=2001):
    return dt.datetime(year, month, day, tzinfo=dt.timezone.utc)


def value(node, time, hs, arrived, mesh=1):
    return (mesh, node, time, hs, 5.0, 90.0, "f", at(arrived, year=2023))


# Nodes 1 and 2 share a cell, 3 lies west of 0 degrees, 9 is not a valid node.
NODES = [(1, 1, 114.0, 22.0), (1, 2, 114.2, 22.2), (1, 3, -0.1, -0.1)]
ROWS = [
    value(1, at(1), 1.0, 1), value(2, at(1), 3.0, 1), value(1, at(1, 2), 2.0, 1), value(2, at(1), 3.0, 1),
    value(3, at(2), 4.0, 1), value(9, at(2), 9.0, 1), value(1, at(3), INF, 1), value(1, at(4), None, 1),
    value(2, at(1), 2.5, 2),  # takes back the greatest value
    value(3, at(2), NAN, 3),  # leaves February empty
    value(1, at(1, 2), 7.0, 1), value(1, at(1, 2), 2.0, 4),  # a greater value, then a later lesser one
    value(1, at(4), 0.5, 5),
]
WANT = [(1, 456, 88, 2001, 1, 3, (1.0 + 2.5 + 2.0) / 3, 2.5), (1, 456, 88, 2001, 4, 1, 0.5, 0.5)]


def deliver(spark, folder, rows, size, first=0):
    for k in range(0, len(rows), size):
        part = spark.createDataFrame(rows[k : k + size], SCHEMAS["hindcast_values"]).coalesce(1)
        part.write.mode("append").parquet(folder)


@pytest.mark.parametrize("size,files,backwards", [(13, 1, False), (5, 1, False), (4, 2, True)])
def test_maps_do_not_depend_on_batches(spark, tmp_path, size, files, backwards):
    source, maps, progress = (str(tmp_path / n) for n in ("in", "maps", "progress"))
    deliver(spark, source, ROWS[::-1] if backwards else ROWS, size)
    nodes = spark.createDataFrame(NODES, SCHEMAS["mesh_nodes"])
    jobs.run_wave_map_stream(spark, source, nodes, maps, progress, files)
    assert sorted_rows(jobs.read_wave_maps(spark, maps).collect()) == sorted_rows(WANT)


def test_small_deliveries_share_a_batch_and_a_month_one_file(spark, tmp_path):
    source, maps, progress = (str(tmp_path / n) for n in ("in", "maps", "progress"))
    nodes = spark.createDataFrame([(m, 1, 114.0 + m, 22.0) for m in range(40)], SCHEMAS["mesh_nodes"])
    deliver(spark, source, [value(1, at(1), 1.0, 1, mesh=m) for m in range(40)], 10)
    jobs.run_wave_map_stream(spark, source, nodes, maps, progress)
    assert [n for n in os.listdir(f"{progress}/progress/commits") if n.isdigit()] == ["0"]
    assert len([n for n in os.listdir(f"{maps}/year=2001/month=1") if n.endswith(".parquet")]) == 1
    assert jobs.read_wave_maps(spark, maps).count() == 40


def test_a_stop_between_merge_and_maps_is_made_good(spark, tmp_path, monkeypatch):
    source, maps, progress = (str(tmp_path / n) for n in ("in", "maps", "progress"))
    nodes = spark.createDataFrame(NODES, SCHEMAS["mesh_nodes"])
    deliver(spark, source, ROWS[:8], 8)
    jobs.run_wave_map_stream(spark, source, nodes, maps, progress)
    deliver(spark, source, ROWS[8:], 8)
    with monkeypatch.context() as m:
        m.setattr(sinks, "replace_table", lambda *a, **k: 1 / 0)
        with pytest.raises(Exception, match="division"):
            jobs.run_wave_map_stream(spark, source, nodes, maps, progress)
    assert os.path.exists(f"{progress}/current")
    jobs.run_wave_map_stream(spark, source, nodes, maps, progress)
    assert sorted_rows(jobs.read_wave_maps(spark, maps).collect()) == sorted_rows(WANT)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_maps_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(jobs.wave_map_stream(spark, data), data, jobs.WAVE_MAP_STREAM_SQL)
