"""Closed outlines of triangle meshes: outer borders, islands and holes of any length.

An outline edge belongs to an odd number of triangles.  At every node such edges are
joined in pairs, which turns them into closed walks.  A walk is put in order without
following it edge by edge: every directed edge looks a doubling number of steps ahead
and remembers the least edge it has seen and how far away that is.  When all edges of a
walk have seen the same one, their distances to it are their places, after a number of
joins that grows with the logarithm of the longest outline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemesh.functions.geometry import haversine_km, xy
from tidemesh.operators.faces import VERTICES
from tidemesh.session import work_root

_EDGE = ["mesh_id", "from_node", "to_node"]


def outline_edges(faces: DataFrame) -> DataFrame:
    """Sides of an odd number of distinct triangles: mesh_id, node_lo, node_hi.

    Faces that repeat a vertex are left out; faces with the same three nodes count once.
    """
    a, b, c = (F.col(v) for v in VERTICES)
    proper = faces.where((a != b) & (b != c) & (a != c))
    nodes = F.array_sort(F.array(a, b, c))
    triples = proper.select("mesh_id", *[nodes[k].alias(v) for k, v in enumerate(VERTICES)]).distinct()
    sides = F.inline(F.array(*[
        F.struct(F.col(p).alias("node_lo"), F.col(q).alias("node_hi"))
        for p, q in (("node_a", "node_b"), ("node_b", "node_c"), ("node_a", "node_c"))
    ]))
    counts = triples.select("mesh_id", sides).groupBy("mesh_id", "node_lo", "node_hi").count()
    return counts.where("count % 2 = 1").drop("count")


def next_edges(edges: DataFrame) -> DataFrame:
    """Both directions of every outline edge with the edge that follows it.

    Returns mesh_id, from_node, to_node, next_node: the walk goes on from to_node to
    next_node.  A node's edges, ordered by their other node, are joined first with
    second, third with fourth and so on; a node always has an even number of them.
    """
    ends = edges.select("mesh_id", F.inline(F.array(
        F.struct(F.col("node_lo").alias("node"), F.col("node_hi").alias("other")),
        F.struct(F.col("node_hi").alias("node"), F.col("node_lo").alias("other")),
    )))
    # A window per node: it holds the outline edges that meet there, not a whole mesh.
    order = Window.partitionBy("mesh_id", "node").orderBy("other")
    place = F.row_number().over(order)
    partner = F.when(place % 2 == 1, F.lead("other").over(order)).otherwise(F.lag("other").over(order))
    return ends.select(
        "mesh_id", F.col("other").alias("from_node"), F.col("node").alias("to_node"), partner.alias("next_node")
    )


def ordered_edges(following: DataFrame) -> DataFrame:
    """Outline edges with their distance from the outline's beginning.

    Returns mesh_id, node_lo, node_hi, from_node, away.  ``node_lo`` and ``node_hi`` are
    the outline's least edge, with which it begins; ``away`` counts the steps from an
    edge on to that one.  Of a walk's two directions only the one along node_lo,
    node_hi is returned.
    """
    work_root(following.sparkSession)
    own = F.struct(
        F.least("from_node", "to_node").alias("lo"), F.greatest("from_node", "to_node").alias("hi"),
        (F.col("from_node") > F.col("to_node")).alias("back"),
    )
    edges = following.select(
        *_EDGE, F.col("to_node").alias("ahead_from"), F.col("next_node").alias("ahead_to"), own.alias("least"), F.lit(0).cast("bigint").alias("away")
    ).checkpoint()
    steps = 1
    while True:
        ahead = edges.select(
            "mesh_id", F.col("from_node").alias("ahead_from"), F.col("to_node").alias("ahead_to"),
            F.col("ahead_from").alias("further_from"), F.col("ahead_to").alias("further_to"),
            F.col("least").alias("ahead_least"), F.col("away").alias("ahead_away"),
        )
        nearer = F.col("ahead_least") < F.col("least")
        joined = edges.join(ahead, ["mesh_id", "ahead_from", "ahead_to"]).select(
            *_EDGE, F.col("further_from").alias("ahead_from"), F.col("further_to").alias("ahead_to"),
            F.least("least", "ahead_least").alias("least"),
            F.when(nearer, F.col("ahead_away") + steps).otherwise(F.col("away")).alias("away"),
            (F.col("least") != F.col("ahead_least")).alias("differs"),
        ).checkpoint()
        edges, steps = joined.drop("differs"), 2 * steps
        if joined.where("differs").isEmpty():
            break
    return edges.where("not least.back").select(
        "mesh_id", F.col("least.lo").alias("node_lo"), F.col("least.hi").alias("node_hi"), "from_node", "away"
    )


def outline_rings(faces: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every closed outline: mesh_id, node_lo, node_hi, nodes, ring, length_km.

    ``faces``: loaded faces; ``nodes``: mesh_id, node_id, lon, lat.  ``nodes`` of the
    result begins node_lo, node_hi and ends with node_lo; ``ring`` holds their points.
    """
    ordered = ordered_edges(next_edges(outline_edges(faces)))
    points = ordered.join(nodes.withColumnRenamed("node_id", "from_node"), ["mesh_id", "from_node"])
    # One row holds a whole outline, so one task has to put it together.
    later = F.struct(F.col("away") > 0, -F.col("away"), "from_node", "lon", "lat")
    walk = F.array_sort(F.collect_list(later))
    rings = points.groupBy("mesh_id", "node_lo", "node_hi").agg(walk.alias("walk"))
    rings = rings.withColumn("walk", F.concat("walk", F.slice("walk", 1, 1)))
    legs = F.zip_with(
        F.slice("walk", F.lit(1), F.size("walk") - 1), F.slice("walk", F.lit(2), F.size("walk") - 1),
        lambda p, q: haversine_km(p["lon"], p["lat"], q["lon"], q["lat"]),
    )
    return rings.select(
        "mesh_id", "node_lo", "node_hi",
        F.transform("walk", lambda p: p["from_node"]).alias("nodes"),
        F.transform("walk", lambda p: xy(p["lon"], p["lat"])).alias("ring"),
        F.aggregate(legs, F.lit(0.0), lambda total, km: total + km).alias("length_km"),
    )
