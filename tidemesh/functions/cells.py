"""Multi-level lon/lat grid cells: the equi-join key behind every range join.

Level ``l`` cuts the plane into squares of ``CELL0 / 2**l`` degrees anchored
at (-180, -90).  A rectangle picks the finest level at which it covers at
most ``max_cells`` cells and is exploded into those cells; a point gets one
cell per level that some rectangle uses.  Joining on (level, cell) then
pairs each rectangle with exactly the points of its cells - each pair once,
because a rectangle lives on one level and a point has one cell per level -
and an exact predicate removes the corner cases.  Cell indices come from
the same monotone expression on both sides, so a point inside a rectangle
always lands in one of the rectangle's cells.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CELL0 = 512.0  # level 0: one cell covers the whole globe
MAX_LEVEL = 24  # about 3e-5 degrees, a few metres
_ROW_SPAN = 1 << 26  # cells per row at MAX_LEVEL stay below this


def cell_size(level: Column) -> Column:
    return F.lit(CELL0) * F.pow(F.lit(2.0), -level.cast("double"))


def cell_index(v: Column, origin: float, level: Column) -> Column:
    """Index of the cell that holds ``v``; values off the grid count to its edge cells."""
    held = F.least(F.greatest(v, F.lit(origin)), F.lit(origin + CELL0 - CELL0 / 2**MAX_LEVEL))
    return F.floor((held - F.lit(origin)) / cell_size(level))


def cell_key(cx: Column, cy: Column) -> Column:
    return cx * F.lit(_ROW_SPAN) + cy


def point_cell(lon: Column, lat: Column, level: Column) -> Column:
    """Cell key of a point at ``level``."""
    return cell_key(cell_index(lon, -180.0, level), cell_index(lat, -90.0, level))


def rect_level(xmin: Column, ymin: Column, xmax: Column, ymax: Column, max_cells: int) -> Column:
    """A level at which the rectangle covers at most about ``max_cells`` cells.

    With ``c = max(sqrt(max_cells) - 2, 0.5)`` the level is the finest whose
    cell is at least ``extent / c`` wide, so each side spans at most
    ``c + 2`` cells.  Any level gives the same join result; the level only
    sets how many cells a rectangle is cut into.  A point-sized rectangle
    takes the finest level.
    """
    c = max(max_cells**0.5 - 2.0, 0.5)
    # Points beyond the grid share its edge cells, so no wider extent is needed;
    # the cap also keeps infinite bounds out of the logarithm.
    extent = F.least(F.greatest(xmax - xmin, ymax - ymin), F.lit(CELL0))
    raw = F.floor(F.log2(F.lit(CELL0 * c) / extent))
    level = F.least(F.greatest(raw, F.lit(0)), F.lit(MAX_LEVEL))
    return F.when(extent <= 0, F.lit(MAX_LEVEL)).otherwise(level).cast("int")


def rect_cells(xmin: Column, ymin: Column, xmax: Column, ymax: Column, level: Column) -> Column:
    """Array of the cell keys a rectangle covers at ``level``."""
    xs = F.sequence(cell_index(xmin, -180.0, level), cell_index(xmax, -180.0, level))
    ys = F.sequence(cell_index(ymin, -90.0, level), cell_index(ymax, -90.0, level))
    return F.flatten(F.transform(xs, lambda cx: F.transform(ys, lambda cy: cell_key(cx, cy))))


def morton_key(lon: Column, lat: Column, bits: int = 16) -> Column:
    """Z-order key interleaving ``bits`` bits of quantised lon and lat.

    Sorting by it keeps nearby points in the same file and row group, so
    per-file min/max statistics on lon and lat become selective.
    """
    scale = float(1 << bits)
    qx = F.least(F.greatest(F.floor((lon + 180.0) / 360.0 * scale), F.lit(0)), F.lit(scale - 1)).cast("long")
    qy = F.least(F.greatest(F.floor((lat + 90.0) / 180.0 * scale), F.lit(0)), F.lit(scale - 1)).cast("long")
    return F.shiftleft(_spread_bits(qx), 1).bitwiseOR(_spread_bits(qy))


def _spread_bits(v: Column) -> Column:
    # Classic bit spreading: moves bit i of a 16-bit value to bit 2i.
    v = F.shiftleft(v, 8).bitwiseOR(v).bitwiseAND(F.lit(0x00FF00FF))
    v = F.shiftleft(v, 4).bitwiseOR(v).bitwiseAND(F.lit(0x0F0F0F0F))
    v = F.shiftleft(v, 2).bitwiseOR(v).bitwiseAND(F.lit(0x33333333))
    v = F.shiftleft(v, 1).bitwiseOR(v).bitwiseAND(F.lit(0x55555555))
    return v
