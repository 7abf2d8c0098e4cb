"""Raw mesh arrays delivered in chunks: checks and conversion to table rows.

A coordinate chunk holds elements ``chunk_offset .. chunk_offset + k`` of a
mesh's lon and lat arrays; a face chunk holds rows of the connectivity
matrix.  Positions become 1-based ids (``chunk_offset + k + 1``), so ids
stay positional however the chunks are spread over tasks, and no global
numbering (``row_number``, ``monotonically_increasing_id``) is needed.
Mesh-level rejections are one small aggregation per mesh that is joined
back (broadcast at runtime when small), never a window over a whole mesh.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Variable names a mesh file must hold, exact and case-sensitive.
LON_VAR = "node_LON"
LAT_VAR = "node_LAT"
FACES_VAR = "SCHISM_hgrid_face_nodes"
REQUIRED_VARIABLES = [LON_VAR, LAT_VAR, FACES_VAR]


def distinct_coord_chunks(chunks: DataFrame) -> DataFrame:
    """One chunk per (mesh_id, chunk_offset, arrays): re-deliveries count once."""
    return chunks.dropDuplicates(["mesh_id", "chunk_offset", "node_lon", "node_lat"])


def distinct_face_chunks(chunks: DataFrame) -> DataFrame:
    return chunks.dropDuplicates(["mesh_id", "chunk_offset", "face_nodes"])


def length_mismatches(chunks: DataFrame) -> DataFrame:
    """Chunks whose lon and lat arrays differ in length (null lat excluded)."""
    return chunks.where(
        F.col("node_lat").isNotNull() & (F.size("node_lon") != F.size("node_lat"))
    ).select(
        "chunk_id",
        "mesh_id",
        "chunk_offset",
        F.size("node_lon").alias("n_lon"),
        F.size("node_lat").alias("n_lat"),
    )


def missing_variables(chunks: DataFrame) -> DataFrame:
    """(mesh_id, file_name, variable) for required names a chunk of the file lacks.

    ``node_LAT`` is also reported when a chunk of the file has no lat array.
    """
    required = F.array(*[F.lit(v) for v in REQUIRED_VARIABLES])
    missing = F.array_except(required, F.coalesce(F.col("variables"), F.array().cast("array<string>")))
    missing = F.when(
        F.col("node_lat").isNull(), F.array_union(missing, F.array(F.lit(LAT_VAR)))
    ).otherwise(missing)
    return chunks.select("mesh_id", "file_name", F.explode(missing).alias("variable")).distinct()


def _coord_chunk_problem() -> Column:
    vars_ = F.coalesce(F.col("variables"), F.array().cast("array<string>"))
    return (
        F.when(~F.array_contains(vars_, LON_VAR), F.lit("missing node_LON"))
        .when(~F.array_contains(vars_, LAT_VAR), F.lit("missing node_LAT"))
        .when(F.col("node_lat").isNull(), F.lit("null node_lat"))
        .when(F.size("node_lon") != F.size("node_lat"), F.lit("lon/lat length mismatch"))
    )


def rejected_coord_meshes(chunks: DataFrame) -> DataFrame:
    """Meshes whose coordinate chunks fail the variable or length checks: mesh_id, reason."""
    flagged = chunks.select("mesh_id", _coord_chunk_problem().alias("problem"))
    # The set per mesh holds at most the four problem labels above.
    return (
        flagged.where(F.col("problem").isNotNull())
        .groupBy("mesh_id")
        .agg(F.array_join(F.array_sort(F.collect_set("problem")), "; ").alias("reason"))
    )


def nodes_from_chunks(chunks: DataFrame) -> DataFrame:
    """Positional node rows of every mesh that passes the checks.

    mesh_id, node_id = chunk_offset + k + 1, lon and lat = element k; NaN kept.
    """
    good = distinct_coord_chunks(chunks).join(rejected_coord_meshes(chunks), "mesh_id", "left_anti")
    exploded = good.select(
        "mesh_id",
        "chunk_offset",
        F.posexplode(F.arrays_zip(F.col("node_lon").alias("lon"), F.col("node_lat").alias("lat"))),
    )
    return exploded.select(
        "mesh_id",
        (F.col("chunk_offset") + F.col("pos") + 1).cast("int").alias("node_id"),
        F.col("col.lon").alias("lon"),
        F.col("col.lat").alias("lat"),
    )


def _face_row_unusable(row: Column, strict: bool) -> Column:
    """A face row whose first three values cannot be node positions.

    Always: fewer than three values, or a null or NaN among the first three.
    ``strict`` adds values below 1 and values that are not whole numbers.
    """
    firsts = F.slice(row, 1, 3)
    bad = F.exists(firsts, lambda v: v.isNull() | F.isnan(v))
    if strict:
        bad = bad | F.exists(firsts, lambda v: (v < 1) | (v != F.floor(v)))
    return (F.size(row) < 3) | bad


def face_rows(chunks: DataFrame) -> DataFrame:
    """Every face row of the distinct chunks: mesh_id, face_id, face_nodes."""
    exploded = distinct_face_chunks(chunks).select(
        "mesh_id", "chunk_offset", F.posexplode("face_nodes").alias("pos", "face_nodes")
    )
    return exploded.select(
        "mesh_id",
        (F.col("chunk_offset") + F.col("pos") + 1).cast("int").alias("face_id"),
        "face_nodes",
    )


def unusable_face_rows(chunks: DataFrame) -> DataFrame:
    """Face rows that are not three usable 1-based whole node positions."""
    return face_rows(chunks).where(_face_row_unusable(F.col("face_nodes"), strict=True))


def rejected_face_meshes(chunks: DataFrame) -> DataFrame:
    """Meshes with a face row lacking three usable values: mesh_id, n_bad_rows."""
    rows = face_rows(chunks).where(_face_row_unusable(F.col("face_nodes"), strict=False))
    return rows.groupBy("mesh_id").agg(F.count("*").alias("n_bad_rows"))


def triangles_from_chunks(chunks: DataFrame) -> DataFrame:
    """Numbered triangles of every mesh without unusable face rows.

    The first three values truncate toward zero to int ids; a fourth value
    (a quadrilateral's last vertex) is ignored.
    """
    rows = face_rows(chunks).join(rejected_face_meshes(chunks), "mesh_id", "left_anti")
    fn = F.col("face_nodes")
    return rows.select(
        "mesh_id",
        "face_id",
        F.element_at(fn, 1).cast("int").alias("node_a"),
        F.element_at(fn, 2).cast("int").alias("node_b"),
        F.element_at(fn, 3).cast("int").alias("node_c"),
    )
