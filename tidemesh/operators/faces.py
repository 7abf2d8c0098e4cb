"""Staged triangles: key checks, the loaded face table and mesh topology."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemesh.functions.geometry import WGS84, xy

KEY = ["mesh_id", "face_id"]
VERTICES = ["node_a", "node_b", "node_c"]


def single_triple_faces(faces: DataFrame) -> DataFrame:
    """Distinct faces; a face id with more than one vertex triple is dropped."""
    # One triple exactly when each vertex column has equal least and greatest
    # values; scalar min/max keep this a hash aggregation.
    agg = faces.groupBy(*KEY).agg(
        *[F.min(v).alias(v) for v in VERTICES], *[F.max(v).alias(f"{v}_hi") for v in VERTICES]
    )
    same = F.lit(True)
    for v in VERTICES:
        same = same & (F.col(v) == F.col(f"{v}_hi"))
    return agg.where(same).select(*KEY, *VERTICES)


def face_key_conflicts(faces: DataFrame) -> DataFrame:
    """Face keys occurring in more than one row, with rows and distinct triples."""
    per_triple = faces.groupBy(*KEY, *VERTICES).agg(F.count("*").alias("c"))
    per_key = per_triple.groupBy(*KEY).agg(
        F.sum("c").alias("n_rows"), F.count("*").alias("n_distinct")
    )
    return per_key.where(F.col("n_rows") > 1)


def face_vertices(faces: DataFrame) -> DataFrame:
    """One row per (face, vertex): mesh_id, face_id, vertex name, node_id."""
    return faces.select(
        *KEY,
        F.inline(
            F.array(
                *[F.struct(F.lit(v).alias("vertex"), F.col(v).alias("node_id")) for v in VERTICES]
            )
        ),
    )


def unknown_vertices(faces: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Distinct (mesh_id, face_id, vertex, node_id) naming an unknown node."""
    return (
        face_vertices(faces)
        .distinct()
        .join(known_keys, ["mesh_id", "node_id"], "left_anti")
        .select(*KEY, "vertex", "node_id")
    )


def attach_vertices(faces: DataFrame, nodes: DataFrame) -> DataFrame:
    """Inner-join each face to its three vertex positions (a, b, c).

    A face with any vertex missing from ``nodes`` drops out, as a load with
    foreign keys would refuse it.  Each join is an equi-join on
    (mesh_id, node_id); the optimizer picks broadcast or sort-merge by size.
    """
    out = faces
    for v, tag in zip(VERTICES, "abc"):
        side = nodes.select(
            "mesh_id",
            F.col("node_id").alias(v),
            F.col("lon").alias(f"{tag}x"),
            F.col("lat").alias(f"{tag}y"),
        )
        out = out.join(side, ["mesh_id", v], "inner")
    return out


def build_rings(with_vertices: DataFrame) -> DataFrame:
    """Closed ring a, b, c, a with bounds and SRID for joined faces."""
    ax, ay, bx, by, cx, cy = [F.col(c) for c in ("ax", "ay", "bx", "by", "cx", "cy")]
    return with_vertices.select(
        *KEY,
        *VERTICES,
        F.array(xy(ax, ay), xy(bx, by), xy(cx, cy), xy(ax, ay)).alias("ring"),
        F.least(ax, bx, cx).alias("xmin"),
        F.least(ay, by, cy).alias("ymin"),
        F.greatest(ax, bx, cx).alias("xmax"),
        F.greatest(ay, by, cy).alias("ymax"),
        F.lit(WGS84).alias("srid"),
    )


def loaded_faces(faces: DataFrame, nodes_valid: DataFrame) -> DataFrame:
    """The face table: single-triple faces whose vertices are all valid nodes."""
    return build_rings(attach_vertices(single_triple_faces(faces), nodes_valid))


def dropped_faces(faces: DataFrame, nodes_valid: DataFrame) -> DataFrame:
    """Staged faces that the face table leaves out: mesh_id, face_id, reason.

    'unknown_vertex' for a node that is not valid, 'conflicting_vertices' for a face id
    delivered with different vertices.
    """
    unknown = (
        face_vertices(single_triple_faces(faces))
        .join(nodes_valid.select("mesh_id", "node_id"), ["mesh_id", "node_id"], "left_anti")
        .select(*KEY, F.lit("unknown_vertex").alias("reason"))
    )
    conflicting = (
        face_key_conflicts(faces)
        .where(F.col("n_distinct") > 1)
        .select(*KEY, F.lit("conflicting_vertices").alias("reason"))
    )
    return unknown.unionByName(conflicting).distinct()


def ring_vertices(loaded: DataFrame) -> DataFrame:
    """Vertex coordinates a, b, c unpacked from a loaded face's ring."""
    r = F.col("ring")
    return loaded.select(
        "*",
        r[0]["x"].alias("ax"),
        r[0]["y"].alias("ay"),
        r[1]["x"].alias("bx"),
        r[1]["y"].alias("by"),
        r[2]["x"].alias("cx"),
        r[2]["y"].alias("cy"),
    )


def face_edges(loaded: DataFrame) -> DataFrame:
    """Distinct undirected edges of each face: mesh_id, face_id, node_lo, node_hi.

    Self-loops (a repeated vertex) are skipped, and an edge appearing twice
    in one face counts once; both happen inside the row, without a shuffle.
    """
    a, b, c = F.col("node_a"), F.col("node_b"), F.col("node_c")

    def edge(p, q):
        return F.struct(F.least(p, q).alias("node_lo"), F.greatest(p, q).alias("node_hi"))

    edges = F.array_distinct(F.array(edge(a, b), edge(b, c), edge(c, a)))
    proper = F.filter(edges, lambda e: e["node_lo"] != e["node_hi"])
    return loaded.select(*KEY, F.inline(proper))


def edge_counts(loaded: DataFrame) -> DataFrame:
    """mesh_id, node_lo, node_hi, n_faces and the least face_id per edge."""
    return face_edges(loaded).groupBy("mesh_id", "node_lo", "node_hi").agg(
        F.count("*").alias("n_faces"), F.min("face_id").alias("face_id")
    )


def node_face_incidence(loaded: DataFrame) -> DataFrame:
    """Distinct (mesh_id, node_id, face_id) incidences."""
    return loaded.select(
        "mesh_id", "face_id", F.explode(F.array_distinct(F.array(*VERTICES))).alias("node_id")
    )


def degenerate(loaded: DataFrame) -> DataFrame:
    """Faces with a repeated vertex, or else with zero planar area."""
    a, b, c = F.col("node_a"), F.col("node_b"), F.col("node_c")
    v = ring_vertices(loaded)
    area2 = (F.col("bx") - F.col("ax")) * (F.col("cy") - F.col("ay")) - (
        F.col("cx") - F.col("ax")
    ) * (F.col("by") - F.col("ay"))
    reason = F.when((a == b) | (b == c) | (a == c), F.lit("repeated_vertex")).when(
        area2 == 0, F.lit("zero_area")
    )
    return v.select(*KEY, reason.alias("reason")).where(F.col("reason").isNotNull())
