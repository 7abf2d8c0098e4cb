"""Staged node rows: usability, key checks and the loaded node table.

A staged row is *usable* when lon and lat are present and not NaN.  A node
key (mesh_id, node_id) is *valid* when its usable rows all carry one
(lon, lat) pair; keys re-exported with other coordinates are rejected whole.
Validity is decided by one hash aggregation per key holding the least and
greatest lon and lat, which combines map-side, so a hot mesh or repeated
block never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemesh.functions.geometry import WGS84, Box, make_point

KEY = ["mesh_id", "node_id"]


def usable(lon: Column, lat: Column) -> Column:
    return lon.isNotNull() & lat.isNotNull() & ~F.isnan(lon) & ~F.isnan(lat)


def usable_rows(nodes: DataFrame) -> DataFrame:
    return nodes.where(usable(F.col("lon"), F.col("lat")))


def _single_pair_keys(rows: DataFrame) -> DataFrame:
    # All usable rows of a key carry one (lon, lat) pair exactly when lon and
    # lat each have equal least and greatest values; scalar min/max keep the
    # aggregation buffer fixed-width, so it runs as a hash aggregation.
    pairs = rows.groupBy(*KEY).agg(
        F.min("lon").alias("lon"),
        F.max("lon").alias("lon_hi"),
        F.min("lat").alias("lat"),
        F.max("lat").alias("lat_hi"),
    )
    return pairs.where((F.col("lon") == F.col("lon_hi")) & (F.col("lat") == F.col("lat_hi"))).select(
        *KEY, "lon", "lat"
    )


def valid_nodes(nodes: DataFrame) -> DataFrame:
    """One row per valid node key: mesh_id, node_id, lon, lat."""
    return _single_pair_keys(usable_rows(nodes.select(*KEY, "lon", "lat")))


def valid_nodes_in_box(nodes: DataFrame, box: Box) -> DataFrame:
    """Valid nodes inside a closed box, reading only what the box needs.

    The box test is pushed into the scan to find candidate keys; only the
    rows of those keys are then checked for conflicting coordinates, so a
    small box aggregates a small set (the candidate side is broadcast at
    runtime when it is small).
    """
    rows = usable_rows(nodes.select(*KEY, "lon", "lat"))
    inside = rows.where(box.contains(F.col("lon"), F.col("lat"))).select(*KEY)
    return _single_pair_keys(rows.join(inside, KEY, "left_semi"))


def loaded_nodes(nodes: DataFrame) -> DataFrame:
    """The node table: valid nodes with their point geometry (SRID 4326)."""
    return valid_nodes(nodes).withColumn("geom", make_point(F.col("lon"), F.col("lat"), WGS84))


def node_quarantine(nodes: DataFrame) -> DataFrame:
    """Distinct staged rows the node load rejects, with the reason.

    'null' for a missing coordinate, 'nan' for a NaN one, 'key_conflict' for
    usable rows of a key that has more than one (lon, lat) pair.
    """
    rows = nodes.select(*KEY, "lon", "lat").distinct()
    bad = rows.where(~usable(F.col("lon"), F.col("lat"))).withColumn(
        "reason",
        F.when(F.col("lon").isNull() | F.col("lat").isNull(), F.lit("null")).otherwise(F.lit("nan")),
    )
    ok = usable_rows(rows)
    conflicted = (
        ok.groupBy(*KEY).agg(F.count("*").alias("n_pairs")).where(F.col("n_pairs") > 1).select(*KEY)
    )
    conflicts = ok.join(conflicted, KEY, "left_semi").withColumn("reason", F.lit("key_conflict"))
    return bad.unionByName(conflicts)


def node_key_conflicts(nodes: DataFrame) -> DataFrame:
    """Keys occurring in more than one row, with rows and distinct pairs.

    Counted in two combining aggregations - per (key, lon, lat), then per key
    - instead of a distinct count, so there is no per-key set to hold and
    copies collapse map-side.  Grouping treats null as null and NaN as NaN.
    """
    per_pair = nodes.groupBy(*KEY, "lon", "lat").agg(F.count("*").alias("c"))
    per_key = per_pair.groupBy(*KEY).agg(
        F.sum("c").alias("n_rows"), F.count("*").alias("n_distinct")
    )
    return per_key.where(F.col("n_rows") > 1)


def bad_coordinates(nodes: DataFrame) -> DataFrame:
    """Every staged row whose lon or lat is null or NaN, with 'null' or 'nan'."""
    lon, lat = F.col("lon"), F.col("lat")
    return nodes.where(~usable(lon, lat)).select(
        *KEY,
        "lon",
        "lat",
        F.when(lon.isNull() | lat.isNull(), F.lit("null")).otherwise(F.lit("nan")).alias("reason"),
    )


def known_node_keys(nodes: DataFrame) -> DataFrame:
    """Distinct (mesh_id, node_id) of staged nodes, whatever their coordinates."""
    return nodes.select(*KEY).distinct()
