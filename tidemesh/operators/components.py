"""Connected pieces of a graph by alternating star contraction.

Edges always point from the larger id to the smaller.  One round makes two
moves.  The *large star* ties every neighbour above a node to the least id the
node knows; the *small star* does the same with the neighbours below it.  Both
keep the pieces as they are and halve long paths, so the edges settle into one
star around each piece's least id after a number of rounds that grows with the
logarithm of the piece, whatever order its ids run in.  Each round's edges are
checkpointed to the shared checkpoint folder, which cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemesh.session import work_root


def _state(edges: DataFrame) -> tuple:
    """Number and combined hash of the edges: equal exactly when nothing moved."""
    return tuple(
        edges.agg(F.count("*"), F.bit_xor(F.xxhash64(*edges.columns))).first()
    )


def connected_labels(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Least node id of each node's connected piece.

    ``edges``: the columns of ``within``, then src and dst, undirected.
    Pieces never reach across different ``within`` values.  Returns the
    ``within`` columns, node and component for every node on an edge between
    two different nodes; edges with a null end are left out.
    """
    work_root(edges.sparkSession)
    keys = list(within)
    edges = (
        edges.where("src <> dst")
        .select(*keys, F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct()
        .checkpoint()
    )
    before, now = None, _state(edges)
    while now != before:
        both = edges.unionByName(edges.select(*keys, F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy(*keys, "u").agg(F.min("v").alias("m"))
        least = least.withColumn("m", F.least("u", "m"))
        large = (
            both.where("v > u")
            .join(least, [*keys, "u"])
            .select(*keys, F.col("v").alias("u"), F.col("m").alias("v"))
            .distinct()
        )
        least = large.groupBy(*keys, "u").agg(F.min("v").alias("m"))
        lower = large.join(least, [*keys, "u"]).where("v > m").select(*keys, F.col("v").alias("u"), "m")
        edges = (
            lower.unionByName(least).distinct().withColumnRenamed("m", "v").checkpoint()
        )
        before, now = now, _state(edges)
    roots = edges.select(*keys, F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(
        *keys, F.col("u").alias("node"), F.col("v").alias("component")
    ).unionByName(roots)


def component_labels(edges: DataFrame) -> DataFrame:
    """Pieces of each mesh: mesh_id, node_id, component for every node on an edge.

    ``edges``: mesh_id, src, dst (undirected).
    """
    return connected_labels(edges, ["mesh_id"]).withColumnRenamed("node", "node_id")
