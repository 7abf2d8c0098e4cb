"""Range joins between rectangles and points, as equi-joins on grid cells.

Catalyst plans a join on ``lon BETWEEN xmin AND xmax`` as a nested loop.
Here every rectangle is exploded into the few cells that cover it at its own
level and every point into one cell per level in use, and the two meet on
``(mesh_id, level, cell)``.  Candidate pairs then pass an exact test chosen
by the caller.

The sides are measured first.  One that fits ``BROADCAST_BYTES`` is sent to
every task, so the other side is neither copied per level on disk nor
shuffled.  Larger ones are shuffled on the cell; adaptive execution then
splits a hot cell across tasks (skew join), and ``salt`` spreads one further
by hashing points into buckets and repeating rectangles per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemesh.functions import cells
from tidemesh.session import work_root

#: Greatest size of a join side that is sent to every task.
BROADCAST_BYTES = 32 << 20


def row_bytes(df: DataFrame) -> Column:
    """Size of each row in memory, a little above the true one."""

    def size(value: Column, kind: T.DataType) -> Column | int:
        if isinstance(kind, T.ArrayType):
            return 32 + F.coalesce(F.size(value), F.lit(0)) * 48
        if isinstance(kind, (T.StringType, T.BinaryType)):
            return 16 + F.coalesce(F.octet_length(value), F.lit(0))
        return 16

    return sum((size(df[f.name], f.dataType) for f in df.schema), F.lit(32)).cast("long")


def sent_if_small(df: DataFrame, size: int) -> DataFrame:
    """The table marked for a broadcast join if its measured ``size`` allows it."""
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def usable_rect(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """All four bounds present, not NaN and not reversed."""
    bounds = [xmin, ymin, xmax, ymax]
    present = F.lit(True)
    for b in bounds:
        present = present & b.isNotNull() & ~F.isnan(b)
    return present & (xmin <= xmax) & (ymin <= ymax)


def rect_point_candidates(
    rects: DataFrame,
    points: DataFrame,
    *,
    rect_bounds: tuple[str, str, str, str] = ("xmin", "ymin", "xmax", "ymax"),
    point_xy: tuple[str, str] = ("lon", "lat"),
    on: list[str] | None = None,
    max_cells: int = 16,
    salt: int = 1,
) -> DataFrame:
    """Pairs (rect row, point row) whose cells meet; exact test left to the caller.

    ``rects`` must hold usable rectangles only (see :func:`usable_rect`).
    ``on`` are extra equality keys such as ``mesh_id`` that both sides carry.
    The columns of both inputs are kept; they must not share names other
    than ``on``.
    """
    on = list(on or [])
    x0, y0, x1, y1 = [F.col(c) for c in rect_bounds]
    px, py = F.col(point_xy[0]), F.col(point_xy[1])

    # The rectangle side is materialised once in the shared checkpoint folder:
    # it is measured there and the join reads it again, instead of
    # recomputing whatever plan produced the rectangles.
    work_root(rects.sparkSession)
    leveled = rects.withColumn("_level", cells.rect_level(x0, y0, x1, y1, max_cells)).checkpoint()
    covered = cells.rect_cells(x0, y0, x1, y1, F.col("_level"))
    # One row per level in use, at most MAX_LEVEL + 1.
    measured = leveled.groupBy("_level").agg(F.sum(F.size(covered) * row_bytes(leveled))).collect()
    levels = sorted(r[0] for r in measured) or [cells.MAX_LEVEL]
    rect_side = leveled.withColumn("_cell", F.explode(covered))
    point_side = points.withColumn("_level", F.explode(F.array(*[F.lit(lv) for lv in levels])))
    point_side = point_side.withColumn("_cell", cells.point_cell(px, py, F.col("_level")))
    keys = on + ["_level", "_cell"]
    size = sum(r[1] for r in measured)
    if salt > 1 and size > BROADCAST_BYTES:
        point_side = point_side.withColumn("_salt", F.pmod(F.xxhash64(px, py), F.lit(salt)))
        rect_side = rect_side.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
        keys.append("_salt")
    joined = sent_if_small(rect_side, size).join(point_side, keys, "inner")
    return joined.drop("_level", "_cell", "_salt")


def points_in_rects(
    rects: DataFrame,
    points: DataFrame,
    *,
    rect_bounds: tuple[str, str, str, str] = ("xmin", "ymin", "xmax", "ymax"),
    point_xy: tuple[str, str] = ("lon", "lat"),
    on: list[str] | None = None,
    max_cells: int = 16,
    salt: int = 1,
) -> DataFrame:
    """Pairs with the point inside the closed rectangle."""
    x0, y0, x1, y1 = [F.col(c) for c in rect_bounds]
    px, py = F.col(point_xy[0]), F.col(point_xy[1])
    usable = rects.where(usable_rect(x0, y0, x1, y1))
    cand = rect_point_candidates(
        usable,
        points,
        rect_bounds=rect_bounds,
        point_xy=point_xy,
        on=on,
        max_cells=max_cells,
        salt=salt,
    )
    return cand.where((px >= x0) & (px <= x1) & (py >= y0) & (py <= y1))


def rects_around_points(
    rects: DataFrame,
    points: DataFrame,
    *,
    rect_bounds: tuple[str, str, str, str] = ("xmin", "ymin", "xmax", "ymax"),
    point_xy: tuple[str, str] = ("lon", "lat"),
    on: list[str] | None = None,
) -> DataFrame:
    """The pairs of :func:`points_in_rects`, for many rectangles and few points.

    The points go to every task and the rectangles stay where they are, so a
    large rectangle side is read once.  Points too many for that take the
    general way.
    """
    on = list(on or [])
    levels = cells.MAX_LEVEL + 1
    size = (points.agg(F.sum(row_bytes(points))).first()[0] or 0) * levels
    if size > BROADCAST_BYTES:
        return points_in_rects(rects, points, rect_bounds=rect_bounds, point_xy=point_xy, on=on)
    x0, y0, x1, y1 = [F.col(c) for c in rect_bounds]
    px, py = F.col(point_xy[0]), F.col(point_xy[1])
    level = F.col("_level")
    # Wide cells: a rectangle covers up to four, and few points share one.
    rect_side = (
        rects.where(usable_rect(x0, y0, x1, y1))
        .withColumn("_level", cells.rect_level(x0, y0, x1, y1, 4))
        .withColumn("_cell", F.explode(cells.rect_cells(x0, y0, x1, y1, level)))
    )
    point_side = points.withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(levels - 1)))).withColumn(
        "_cell", cells.point_cell(px, py, level)
    )
    met = rect_side.join(F.broadcast(point_side), on + ["_level", "_cell"])
    return met.where((px >= x0) & (px <= x1) & (py >= y0) & (py <= y1)).drop("_level", "_cell")
