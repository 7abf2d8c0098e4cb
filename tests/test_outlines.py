"""Mesh outlines against a walk by hand, on small and odd meshes and a very long ring."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from tidemesh.operators import outlines
from tidemesh.plans.topology import mesh_outlines

# A 4 x 4 grid of squares without the middle four: an outer border and a hole.
GRID = [
    (5 * y + x + 1, 5 * y + x + 2, 5 * y + x + 6, 5 * y + x + 7)
    for y in range(4) for x in range(4) if not (1 <= x <= 2 and 1 <= y <= 2)
]


def grid_faces():
    return [t for a, b, c, d in GRID for t in ((a, b, d), (a, d, c))]


def walks_by_hand(triples):
    """Outlines of one mesh as node lists, following the pairs edge by edge."""
    sides = Counter()
    for t in {tuple(sorted(t)) for t in triples if len(set(t)) == 3}:
        sides.update([(t[0], t[1]), (t[1], t[2]), (t[0], t[2])])
    left = {e for e, n in sides.items() if n % 2}
    others = defaultdict(list)
    for a, b in sorted(left):
        others[a].append(b)
        others[b].append(a)
    found = []
    while left:
        lo, hi = min(left)
        walk = [lo, hi]
        left.remove((lo, hi))
        while True:
            near = sorted(others[walk[-1]])
            step = near[near.index(walk[-2]) ^ 1]
            edge = tuple(sorted((walk[-1], step)))
            if edge not in left:
                break
            left.remove(edge)
            walk.append(step)
        found.append(walk)
    return found


def test_outlines_match_a_walk_by_hand(spark, tmp_tables):
    meshes = {
        1: grid_faces(),
        # Two triangles that touch in one node, one of them delivered with its nodes in another order too.
        2: [(1, 2, 3), (3, 4, 5), (5, 3, 4)],
        # Three triangles on one side, and a face that repeats a node.
        3: [(1, 2, 3), (1, 2, 4), (1, 2, 5), (2, 2, 6)],
        # A closed surface has no outline.
        4: [(1, 2, 3), (1, 2, 4), (1, 3, 4), (2, 3, 4)],
    }
    nodes = [(m, n, 110 + 0.1 * (n % 5), 20 + 0.1 * (n // 5) + 0.01 * m) for m in meshes for n in range(1, 26)]
    faces = [(m, k, *t) for m, triples in meshes.items() for k, t in enumerate(triples, 1)]
    folder = tmp_tables(mesh_nodes=nodes, mesh_faces=faces)
    got = {(r.mesh_id, r.node_lo, r.node_hi): r for r in mesh_outlines(spark, folder).collect()}
    want = {(m, w[0], w[1]): w for m, triples in meshes.items() for w in walks_by_hand(triples)}
    assert {k: r.nodes for k, r in got.items()} == want
    assert {k[0] for k in want} == {1, 2, 3} and len([k for k in want if k[0] == 1]) == 2
    at = {(m, n): (x, y) for m, n, x, y in nodes}
    for (mesh, *_), r in got.items():
        points = [at[mesh, n] for n in r.nodes]
        assert [(p.x, p.y) for p in r.ring] == points and r.nodes[0] == r.nodes[-1]
        length = 0.0
        for (x, y), (u, v) in zip(points, points[1:]):
            half = math.sin(math.radians(v - y) / 2) ** 2
            half += math.cos(math.radians(y)) * math.cos(math.radians(v)) * math.sin(math.radians(u - x) / 2) ** 2
            length += 2 * 6371.0 * math.asin(math.sqrt(half))
        assert r.length_km == pytest.approx(length)


def test_a_long_ring_takes_few_rounds(spark, monkeypatch):
    """A ring of 20,000 edges in scattered id order is put in order by doubling steps."""
    n = 20_000
    name = [(k * 7919) % n for k in range(n)]
    rows = [(1, min(a, b), max(a, b)) for a, b in zip(name, name[1:] + name[:1])]
    edges = spark.createDataFrame(rows, "mesh_id bigint, node_lo int, node_hi int")
    rounds = []
    frame = type(edges)
    kept = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *a: rounds.append(1) or kept(self, *a))
    got = outlines.ordered_edges(outlines.next_edges(edges)).collect()
    assert len(rounds) <= math.ceil(math.log2(n)) + 3
    walk = [r.from_node for r in sorted(got, key=lambda r: (r.away > 0, -r.away))]
    place = name.index(0)
    ring = name[place:] + name[:place]
    assert walk == (ring if ring[1] < ring[-1] else [0, *ring[:0:-1]])


def test_no_faces_give_no_outlines(spark, tmp_tables):
    folder = tmp_tables(mesh_nodes=[(1, 1, 1.0, 1.0)], mesh_faces=[])
    assert mesh_outlines(spark, folder).count() == 0
