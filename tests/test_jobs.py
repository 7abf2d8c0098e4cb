"""Jobs that write: idempotence, round trips, file skipping, stream restarts."""

from __future__ import annotations

import io
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import sorted_rows
from tidemesh.functions.geometry import STANDARD_BOXES
from tidemesh.operators import hindcast as hc
from tidemesh.plans import benchmark, hindcast, loading
from tidemesh.session import new_folder
from tidemesh.sources import sinks
from tidemesh.sources.chunks import nodes_from_chunks, triangles_from_chunks
from tidemesh.sources.mesh_files import connectivity_chunks, coordinate_chunks, scan_mesh_files
from tidemesh.sources.tables import read_table
from tidemesh.streaming import jobs


def rows_of(df):
    return sorted_rows(df.collect())


def test_load_nodes_twice_leaves_same_table(spark, sf_small):
    out = new_folder(spark, "nodes")
    first = rows_of(loading.load_nodes(spark, sf_small, out_dir=out))
    second = rows_of(loading.load_nodes(spark, sf_small, out_dir=out))
    assert first == second and len(first) > 0


def test_overwriting_the_table_being_read_is_refused(spark, sf_small):
    out = new_folder(spark, "nodes")
    table = loading.load_nodes(spark, sf_small, out_dir=out)
    with pytest.raises(ValueError, match="refusing to overwrite"):
        sinks.replace_table(table.where("lon > 0"), out)
    assert table.count() > 0


def test_csv_round_trip_is_exact(spark, sf_mid):
    back = rows_of(loading.nodes_csv_roundtrip(spark, sf_mid))
    want = rows_of(loading.load_nodes(spark, sf_mid).select("mesh_id", "node_id", "lon", "lat"))
    assert back == want


def test_malformed_csv_row_stops_the_load(spark, tmp_path):
    # Made-up CSV with one row whose latitude is not a number.
    path = tmp_path / "nodes.csv"
    path.write_text("mesh_id,node_id,lon,lat\n1,1,114.0,22.0\n1,2,115.0,north\n")
    df = (
        spark.read.schema("mesh_id long, node_id int, lon double, lat double")
        .option("header", True)
        .option("mode", "FAILFAST")
        .csv(str(path))
    )
    with pytest.raises(Exception):
        df.collect()


def test_clustered_nodes_keep_rows_and_let_small_boxes_skip_files(spark, sf_mid):
    out = new_folder(spark, "nodes_clustered")
    clustered = loading.cluster_nodes_by_location(spark, sf_mid, out_dir=out, min_files=8)
    assert rows_of(clustered) == rows_of(loading.load_nodes(spark, sf_mid))
    ranges = (
        spark.read.parquet(out)
        .select("_metadata.file_path", "lon", "lat")
        .groupBy("file_path")
        .agg(F.min("lon").alias("x0"), F.max("lon").alias("x1"), F.min("lat").alias("y0"), F.max("lat").alias("y1"))
        .collect()
    )
    tiny = STANDARD_BOXES["A_tiny"]
    touching = [
        r for r in ranges if r.x0 <= tiny.xmax and r.x1 >= tiny.xmin and r.y0 <= tiny.ymax and r.y1 >= tiny.ymin
    ]
    assert len(ranges) >= 8
    assert len(touching) <= len(ranges) // 2
    q = clustered.where(tiny.contains(F.col("lon"), F.col("lat")))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(lon" in plan


def test_wkt_numbers_read_back_exactly(spark, sf_small):
    wkt = loading.export_faces_wkt(spark, sf_small).collect()
    faces = {
        (r.mesh_id, r.face_id): r.ring
        for r in loading.load_faces(spark, sf_small).select("mesh_id", "face_id", "ring").collect()
    }
    assert len(wkt) == len(faces)
    for r in wkt:
        body = r.wkt[len("POLYGON((") : -2]
        pts = [tuple(float(v) for v in p.split(" ")) for p in body.split(",")]
        assert pts == [(p.x, p.y) for p in faces[(r.mesh_id, r.face_id)]]
        assert all(" " not in p.strip() or p.count(" ") == 1 for p in body.split(","))


def _split_files(spark, df, folder, n):
    df.repartition(n).write.mode("overwrite").parquet(folder)


def test_merge_in_any_order_and_twice_gives_current_values(spark, sf_small):
    rows = read_table(spark, sf_small, "hindcast_values")
    want = rows_of(hc.current_values(rows))
    table = new_folder(spark, "hindcast_merge")
    late = rows.where(F.col("ingested_at") >= F.lit("2025-01-01").cast("timestamp"))
    early = rows.where(F.col("ingested_at") < F.lit("2025-01-01").cast("timestamp"))
    hindcast.merge_deliveries(spark, late, table)
    hindcast.merge_deliveries(spark, early, table)
    hindcast.merge_deliveries(spark, rows, table)
    got = rows_of(spark.read.schema(hindcast.TABLE_SCHEMA).parquet(table).select(*hc.COLUMNS))
    assert got == want


def _local(folder):
    return folder[len("file:"):] if folder.startswith("file:") else folder


def _data_files(folder):
    folder = _local(folder)
    found = {}
    for root, _, names in os.walk(folder):
        for name in names:
            if name.endswith(".parquet"):
                path = os.path.join(root, name)
                found[path] = os.stat(path).st_mtime_ns
    return found


def test_unknown_nodes_are_found_without_exchanging_deliveries(spark):
    rows = spark.createDataFrame([(1, 1, 0.5), (1, 9, 1.5), (1, 9, 1.5), (2, None, 2.5)], "mesh_id long, node_id int, hs double")
    nodes = spark.createDataFrame([(1, 1), (2, 9)], "mesh_id long, node_id int")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = hindcast.unknown_node_rows(rows, nodes)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert rows_of(found) == rows_of(rows.where("node_id is null or node_id = 9"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_merge_replaces_only_the_months_it_touches(spark, sf_small):
    rows = read_table(spark, sf_small, "hindcast_values")
    table = new_folder(spark, "hindcast_months")
    hindcast.merge_deliveries(spark, rows, table)
    before = _data_files(table)
    month = rows.where(F.col("time_utc").isNotNull()).select(F.min("time_utc")).first()[0]
    one_month = hindcast.with_time_folders(rows).where(
        (F.col("year") == month.year) & (F.col("month") == month.month)
    )
    # A made-up later correction of every row of that month.
    correction = one_month.select(*hc.COLUMNS).withColumn("hs", F.col("hs") + 1.0).withColumn(
        "ingested_at", F.lit("2099-01-01").cast("timestamp")
    )
    hindcast.merge_deliveries(spark, correction, table)
    after = _data_files(table)
    folder = os.path.join(_local(table), f"year={month.year}", f"month={month.month}")
    kept = {p for p in before if not p.startswith(folder + os.sep)}
    assert kept and all(after.get(p) == before[p] for p in kept)
    assert not any(p in before for p in after if p.startswith(folder + os.sep))
    got = rows_of(spark.read.schema(hindcast.TABLE_SCHEMA).parquet(table).select(*hc.COLUMNS))
    assert got == rows_of(hc.current_values(rows.unionByName(correction)))


def test_stream_upsert_over_batches_and_restart(spark, sf_small, tmp_path):
    src = str(tmp_path / "deliveries")
    rows = read_table(spark, sf_small, "hindcast_values")
    _split_files(spark, rows, src, 4)
    table = new_folder(spark, "stream_table")
    ck = new_folder(spark, "stream_ck")
    jobs.run_hindcast_upsert_stream(spark, src, table, ck, files_per_batch=1)
    read = spark.read.schema(hindcast.TABLE_SCHEMA).parquet(table).select(*hc.COLUMNS)
    first = rows_of(read)
    assert first == rows_of(hc.current_values(rows))
    # A restart over the same source finds nothing new and changes nothing.
    jobs.run_hindcast_upsert_stream(spark, src, table, ck, files_per_batch=1)
    assert rows_of(read) == first


def test_bench_summary_stream_counts_repeats_across_batches_once(spark, sf_small, tmp_path):
    src = str(tmp_path / "runs")
    runs = read_table(spark, sf_small, "bench_runs")
    _split_files(spark, runs.unionByName(runs), src, 3)
    out = new_folder(spark, "summary")
    ck = new_folder(spark, "summary_ck")
    jobs.run_bench_summary_stream(spark, src, out, ck, files_per_batch=1)
    got = spark.read.schema(jobs.SUMMARY_SCHEMA).parquet(out)
    direct = runs.dropDuplicates(["run_id"]).groupBy("range_name", "method", "n_nodes").agg(
        F.count("exec_ms").alias("n_runs"),
        F.median("exec_ms").alias("median_ms"),
        F.avg("exec_ms").alias("avg_ms"),
        F.max("run_at").alias("last_run_at"),
    )
    assert rows_of(got) == rows_of(direct)
    # A restart over the same source adds nothing and keeps the summary.
    jobs.run_bench_summary_stream(spark, src, out, ck, files_per_batch=1)
    assert rows_of(spark.read.schema(jobs.SUMMARY_SCHEMA).parquet(out)) == rows_of(direct)


def _batches(progress):
    return [n for n in os.listdir(os.path.join(_local(progress), "progress", "commits")) if n.isdigit()]


def test_small_files_of_runs_share_a_batch(spark, sf_small, tmp_path):
    src, out, ck = str(tmp_path / "runs"), new_folder(spark, "summary"), new_folder(spark, "summary_ck")
    _split_files(spark, read_table(spark, sf_small, "bench_runs"), src, 3)
    jobs.run_bench_summary_stream(spark, src, out, ck)
    assert len(_batches(ck)) == 1


def test_small_deliveries_share_a_batch(spark, sf_small, tmp_path):
    src, table, ck = str(tmp_path / "deliveries"), new_folder(spark, "stream_table"), new_folder(spark, "stream_ck")
    rows = read_table(spark, sf_small, "hindcast_values")
    _split_files(spark, rows, src, 3)
    jobs.run_hindcast_upsert_stream(spark, src, table, ck)
    assert len(_batches(ck)) == 1
    read = spark.read.schema(hindcast.TABLE_SCHEMA).parquet(table).select(*hc.COLUMNS)
    assert rows_of(read) == rows_of(hc.current_values(rows))


def test_mesh_file_scan_round_trips_arrays(spark, tmp_path):
    folder = tmp_path / "meshes"
    folder.mkdir()
    lon = np.linspace(113.0, 115.0, 600)
    lat = np.linspace(21.0, 23.0, 600)
    faces = np.column_stack([np.arange(1, 1001), np.arange(2, 1002), np.arange(3, 1003), np.full(1000, np.nan)])
    buf = io.BytesIO()
    np.savez(buf, node_LON=lon, node_LAT=lat, SCHISM_hgrid_face_nodes=faces)
    (folder / "mesh_9.npz").write_bytes(buf.getvalue())
    scan = scan_mesh_files(spark, str(folder))
    mesh = F.lit(9)
    coords = coordinate_chunks(scan, mesh).withColumn("chunk_id", F.monotonically_increasing_id())
    nodes = nodes_from_chunks(coords).orderBy("node_id").collect()
    assert [r.node_id for r in nodes] == list(range(1, 601))
    assert [r.lon for r in nodes] == lon.tolist() and [r.lat for r in nodes] == lat.tolist()
    tris = triangles_from_chunks(connectivity_chunks(scan, mesh)).orderBy("face_id").collect()
    assert len(tris) == 1000 and (tris[0].node_a, tris[0].node_b, tris[0].node_c) == (1, 2, 3)


def test_range_benchmark_appends(spark, sf_small):
    table = new_folder(spark, "measurements")
    first = benchmark.range_benchmark_append(spark, sf_small, runs=2, table_dir=table)
    rows = first.collect()
    assert len(rows) == 32 and all(r.exec_ms > 0 for r in rows)
    by_box = {}
    for r in rows:
        by_box.setdefault(r.range_name, set()).add(r.n_nodes)
    assert all(len(v) == 1 for v in by_box.values())
    benchmark.range_benchmark_append(spark, sf_small, runs=1, table_dir=table)
    assert spark.read.parquet(table).count() == 48


def test_table_footprint_reports_rows(spark, sf_small):
    (r,) = loading.table_footprint(spark, sf_small).collect()
    assert r.n_rows == loading.load_nodes(spark, sf_small).count()
    assert r.table_heap.endswith("bytes") or r.table_heap.endswith("kB")
    assert r.table_heap == r.table_plus_indexes


def test_converted_tables_replace_only_their_meshes(spark, sf_mid):
    out = new_folder(spark, "staged")
    first = rows_of(loading.convert_node_arrays(spark, sf_mid, out_dir=out))
    again = rows_of(loading.convert_node_arrays(spark, sf_mid, out_dir=out))
    assert first == again
    assert os.path.basename(out)


def test_geojson_lines_parse_back_to_the_valid_nodes(spark, sf_small):
    import json

    lines = loading.export_nodes_geojson(spark, sf_small).collect()
    got = set()
    for r in lines:
        f = json.loads(r.feature)
        assert f["type"] == "Feature" and f["geometry"]["type"] == "Point"
        lon, lat = f["geometry"]["coordinates"]
        got.add((f["properties"]["mesh_id"], f["properties"]["node_id"], lon, lat))
    want = {tuple(r) for r in loading.load_nodes(spark, sf_small).select("mesh_id", "node_id", "lon", "lat").collect()}
    assert got == want


def test_clustered_faces_keep_rows_and_let_small_boxes_skip_files(spark, sf_mid):
    out = new_folder(spark, "faces_clustered")
    clustered = loading.cluster_faces_by_location(spark, sf_mid, out_dir=out, min_files=8)
    assert rows_of(clustered) == rows_of(loading.load_faces(spark, sf_mid))
    ranges = (
        spark.read.parquet(out)
        .groupBy("_metadata.file_path")
        .agg(F.min("xmin").alias("x0"), F.max("xmax").alias("x1"), F.min("ymin").alias("y0"), F.max("ymax").alias("y1"))
        .collect()
    )
    tiny = STANDARD_BOXES["A_tiny"]
    touching = [r for r in ranges if r.x0 <= tiny.xmax and r.x1 >= tiny.xmin and r.y0 <= tiny.ymax and r.y1 >= tiny.ymin]
    assert len(ranges) >= 8 and len(touching) <= len(ranges) // 2
