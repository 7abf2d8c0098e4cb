"""Physical plans: bounds reach the Parquet scan, hot paths stay in the JVM."""

from __future__ import annotations

import pytest

from tidemesh.plans import checks, hindcast, range_queries, shapes, topology


@pytest.fixture(autouse=True)
def full_scan_descriptions(spark):
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "100000")
    yield
    spark.conf.set(key, before)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "plan",
    [
        range_queries.nodes_in_box,
        range_queries.nodes_bbox_overlap,
        range_queries.nodes_intersect_envelope,
        range_queries.nodes_bbox_overlap_float32,
    ],
)
def test_box_bounds_are_pushed_into_the_scan(spark, sf_small, plan):
    text = plan_text(plan(spark, sf_small))
    assert "PushedFilters: [" in text
    assert "(lon,113.65" in text and "(lat,22." in text


def test_time_range_and_box_are_pushed_for_extraction(spark, sf_small):
    text = plan_text(hindcast.hindcast_box_extract(spark, sf_small, mesh_id=1))
    assert "GreaterThanOrEqual(time_utc" in text and "LessThan(time_utc" in text
    assert "EqualTo(mesh_id,1)" in text


def test_node_series_filters_reach_the_scan(spark, sf_small):
    text = plan_text(hindcast.hindcast_node_series(spark, sf_small))
    assert "EqualTo(node_id," in text and "EqualTo(mesh_id,1)" in text


@pytest.mark.parametrize(
    "plan",
    [
        range_queries.box_join,
        shapes.nodes_in_polygon,
        shapes.nearest_nodes,
        shapes.point_in_face,
        topology.mesh_edges,
        topology.faces_intersecting_box,
        hindcast.hindcast_node_stats,
        checks.check_face_values,
    ],
)
def test_no_python_in_the_plan(spark, sf_small, plan):
    text = plan_text(plan(spark, sf_small))
    assert "EvalPython" not in text and "MapInPandas" not in text and "PythonUDF" not in text


def test_current_values_use_one_shuffle_by_key(spark, sf_small):
    text = plan_text(hindcast.hindcast_time_ids(spark, sf_small))
    assert text.count("Exchange hashpartitioning(mesh_id") == 1
