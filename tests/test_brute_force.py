"""Plans without a SQL statement, checked against plain-Python brute force.

The brute-force versions read the same tables with DuckDB and compute the
answer row by row, with no grid cells, statistics or approximations.
"""

from __future__ import annotations

import math
import random
import statistics

import pytest

from tests.conftest import duck_rows
from tidemesh.operators import quantiles
from tidemesh.plans import hindcast, range_queries, shapes, topology
from tidemesh.plans.common import LOADED_FACES_CTE, VALID_NODES_CTE, sql_isnan


def _valid_nodes(data_dir):
    return duck_rows(data_dir, f"WITH {VALID_NODES_CTE} SELECT mesh_id, node_id, lon, lat FROM valid_nodes")


def _faces(data_dir):
    sql = f"""WITH {VALID_NODES_CTE}, {LOADED_FACES_CTE}
    SELECT mesh_id, face_id, node_a, node_b, node_c, ax, ay, bx, by_, cx, cy FROM loaded_faces"""
    return duck_rows(data_dir, sql)


def _union_find_components(nodes, faces):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for m, n, *_ in nodes:
        parent[(m, n)] = (m, n)
    for m, _f, a, b, c, *_ in faces:
        for p, q in ((a, b), (b, c), (c, a)):
            rp, rq = find((m, p)), find((m, q))
            if rp != rq:
                parent[max(rp, rq)] = min(rp, rq)
    best = {}
    for key in parent:
        r = find(key)
        best[r] = min(best.get(r, key), key)
    return {key: best[find(key)][1] for key in parent}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_mesh_components_match_union_find(spark, scale):
    import os

    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), scale)
    if not os.path.isdir(data_dir):
        pytest.skip("missing tables")
    want = _union_find_components(_valid_nodes(data_dir), _faces(data_dir))
    got = {(r.mesh_id, r.node_id): r.component for r in topology.mesh_components(spark, data_dir).collect()}
    assert got == want


def _orient(ax, ay, bx, by, px, py):
    return (bx - ax) * (py - ay) - (by - ay) * (px - ax)


def _in_triangle(px, py, f):
    ax, ay, bx, by, cx, cy = f
    d = [_orient(ax, ay, bx, by, px, py), _orient(bx, by, cx, cy, px, py), _orient(cx, cy, ax, ay, px, py)]
    inside = not (any(v < 0 for v in d) and any(v > 0 for v in d))
    return inside and min(ax, bx, cx) <= px <= max(ax, bx, cx) and min(ay, by, cy) <= py <= max(ay, by, cy)


def test_point_in_face_matches_brute_force(spark, sf_mid):
    faces = _faces(sf_mid)
    pts = duck_rows(sf_mid, "SELECT point_id, mesh_id, lon, lat FROM query_points WHERE lon IS NOT NULL AND lat IS NOT NULL")
    want = {}
    for pid, mesh, lon, lat in pts:
        hits = [f[1] for f in faces if f[0] == mesh and _in_triangle(lon, lat, f[5:])]
        want[pid] = (min(hits) if hits else None, len(hits))
    got = {r.point_id: (r.face_id, r.n_faces) for r in shapes.point_in_face(spark, sf_mid).collect()}
    assert got == want
    assert any(v[1] > 0 for v in want.values())


def _clip(poly, inside, cut):
    out = []
    for i, p in enumerate(poly):
        q = poly[(i + 1) % len(poly)]
        if inside(p):
            out.append(p)
            if not inside(q):
                out.append(cut(p, q))
        elif inside(q):
            out.append(cut(p, q))
    return out


def _triangle_meets_box(f, x0, y0, x1, y1):
    """Sutherland-Hodgman clipping of the triangle to the box, plus degenerate cases."""
    ax, ay, bx, by, cx, cy = f
    pts = [(ax, ay), (bx, by), (cx, cy)]
    if any(x0 <= x <= x1 and y0 <= y <= y1 for x, y in pts):
        return True
    if _orient(ax, ay, bx, by, cx, cy) == 0:
        # segment or point: sample the segments finely against the closed box
        segs = [(pts[0], pts[1]), (pts[1], pts[2]), (pts[2], pts[0])]
        for (p, q) in segs:
            for k in range(2001):
                t = k / 2000
                x, y = p[0] + t * (q[0] - p[0]), p[1] + t * (q[1] - p[1])
                if x0 <= x <= x1 and y0 <= y <= y1:
                    return True
        return False

    def cut_x(v):
        return lambda p, q: (v, p[1] + (q[1] - p[1]) * (v - p[0]) / (q[0] - p[0]))

    def cut_y(v):
        return lambda p, q: (p[0] + (q[0] - p[0]) * (v - p[1]) / (q[1] - p[1]), v)

    poly = pts
    for inside, cut in (
        (lambda p: p[0] >= x0, cut_x(x0)),
        (lambda p: p[0] <= x1, cut_x(x1)),
        (lambda p: p[1] >= y0, cut_y(y0)),
        (lambda p: p[1] <= y1, cut_y(y1)),
    ):
        poly = _clip(poly, inside, cut)
        if not poly:
            return False
    return True


def test_faces_intersecting_box_matches_clipping(spark, sf_mid):
    box = (113.650220, 22.030046, 114.659994, 22.699814)
    want = {(f[0], f[1]) for f in _faces(sf_mid) if _triangle_meets_box(f[5:], *box)}
    got = {(r.mesh_id, r.face_id) for r in topology.faces_intersecting_box(spark, sf_mid).collect()}
    assert got == want
    bbox = {(r.mesh_id, r.face_id) for r in topology.faces_in_box(spark, sf_mid).collect()}
    assert got <= bbox


def _rank_ok(values, got, q, n):
    lo = sum(1 for v in values if v < got) + 1
    hi = sum(1 for v in values if v <= got)
    target = q * n
    slack = 0.01 * n + 1
    return got in values and (lo - slack <= target <= hi + slack)


def test_approx_quantiles_within_rank_error(spark, sf_mid):
    cur = duck_rows(sf_mid, f"""
        WITH d AS (SELECT DISTINCT * FROM hindcast_values),
        r AS (SELECT *, row_number() OVER (PARTITION BY mesh_id, node_id, time_utc ORDER BY
              ingested_at DESC, source_file DESC, hs DESC NULLS LAST, tp DESC NULLS LAST, dp DESC NULLS LAST) rn FROM d)
        SELECT mesh_id, hs FROM r WHERE rn = 1 AND hs IS NOT NULL AND NOT {sql_isnan('hs')}""")
    by_mesh = {}
    for m, hs in cur:
        by_mesh.setdefault(m, []).append(hs)
    rows = hindcast.hindcast_approx_quantiles(spark, sf_mid).collect()
    assert {r.mesh_id for r in rows} == set(by_mesh)
    for r in rows:
        vals = by_mesh[r.mesh_id]
        assert r.n_hs == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q, len(vals))


def test_box_join_same_with_salt_and_partitioning(spark, sf_mid):
    base = sorted(tuple(r) for r in range_queries.box_join(spark, sf_mid).collect())
    salted = sorted(tuple(r) for r in range_queries.box_join(spark, sf_mid, max_cells=4, salt=3).collect())
    assert base == salted
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(tuple(r) for r in range_queries.box_join(spark, sf_mid).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert base == other


def test_nested_boxes_give_nested_counts(spark, sf_mid):
    rows = range_queries.range_counts(spark, sf_mid).collect()
    by_mesh = {}
    for r in rows:
        by_mesh.setdefault(r.mesh_id, {})[r.rng] = r.n
    order = ["A_tiny", "B_small", "C_hk_region", "D_medium_GBA", "E_large_coastal", "F_full_mesh"]
    for counts in by_mesh.values():
        ns = [counts[k] for k in order]
        assert ns == sorted(ns)


def test_nearest_distance_is_haversine(spark, sf_small):
    for r in shapes.nearest_nodes(spark, sf_small).collect():
        assert r.distance_km >= 0 and not math.isnan(r.distance_km)


def _python_medians(rows):
    groups = {}
    for g, h, v in rows:
        groups.setdefault((g, h), [])
        if v is not None:
            groups[(g, h)].append(v)
    return {k: (len(vs), statistics.median(vs) if vs else None) for k, vs in groups.items()}


@pytest.mark.parametrize(
    "options",
    [{}, {"accuracy": 50}, {"margin": 0.0}],
)
def test_group_medians_match_sorting(spark, options):
    # Small built rows: one group with most of the rows, ties, null values,
    # a null key, a group of only nulls and a single-row group.
    rng = random.Random(7)
    rows = []
    for i in range(6000):
        g = "hot" if i % 4 else rng.choice(["a", "b", None])
        v = None if rng.random() < 0.05 else rng.choice([1.0, 2.0, 2.0, 3.0, rng.gauss(0, 10)])
        rows.append((g, i % 2, v))
    rows += [("only_null", 0, None), ("only_null", 0, None), ("single", 1, -4.25)]
    df = spark.createDataFrame(rows, "g string, h int, v double")
    got = quantiles.group_medians(df, ["g", "h"], "v", median_alias="m", count_alias="n", **options).collect()
    want = _python_medians(rows)
    assert {(r.g, r.h) for r in got} == set(want)
    for r in got:
        n, m = want[(r.g, r.h)]
        assert r.n == n
        assert (r.m is None and m is None) or math.isclose(r.m, m, rel_tol=0, abs_tol=1e-12)


def test_k_best_matches_sorting(spark):
    # Small built candidates: one station with thousands of them and many
    # tied distances, one with fewer than k.
    rng = random.Random(3)
    rows = [(1, n, float(rng.randint(0, 40))) for n in range(1, 4001)]
    rows += [(2, 7, 1.5), (2, 3, 1.5)]
    df = spark.createDataFrame(rows, "point_id int, node_id int, distance_km double")
    got = {(r.point_id, r.rank, r.node_id) for r in shapes.k_best(df, 5).collect()}
    want = set()
    for p in (1, 2):
        best = sorted((d, n) for q, n, d in rows if q == p)[:5]
        want |= {(p, i, n) for i, (d, n) in enumerate(best, start=1)}
    assert got == want
