"""Geometry as plain Spark structs, built and tested with Column expressions.

A point is ``struct<x, y, srid>``; a polygon is a ring
``array<struct<x, y>>`` with its bounds ``xmin, ymin, xmax, ymax`` stored
beside it.  Coordinates are planar lon/lat degrees (x = lon, y = lat).  All
predicates are built from comparisons and arithmetic, so they stay inside
whole-stage code generation and, when compared with literals, are pushed
down to the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WGS84 = 4326


@dataclass(frozen=True)
class Box:
    """A closed lon/lat rectangle in envelope order (xmin, ymin, xmax, ymax)."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float

    @classmethod
    def from_corners(cls, x1: float, y1: float, x2: float, y2: float) -> "Box":
        """The rectangle spanned by two corners given in any order."""
        return cls(min(x1, x2), min(y1, y2), max(x1, x2), max(y1, y2))

    def contains(self, x: Column, y: Column) -> Column:
        """Closed test against literal bounds; pushed down to Parquet."""
        return (
            (x >= F.lit(self.xmin))
            & (x <= F.lit(self.xmax))
            & (y >= F.lit(self.ymin))
            & (y <= F.lit(self.ymax))
        )

    def widened_float32(self) -> tuple[float, float, float, float]:
        """Open bounds of the box rounded outward to single precision.

        A spatial index that stores single-precision boxes rounds each bound
        outward to a 32-bit float and then compares with one more step of
        slack, so ``prev(down(xmin)) < x < next(up(xmax))``.
        """
        return (
            _next32(_down32(self.xmin), -np.inf),
            _next32(_down32(self.ymin), -np.inf),
            _next32(_up32(self.xmax), np.inf),
            _next32(_up32(self.ymax), np.inf),
        )


# The five standard boxes of the range benchmark, in envelope order
# (xmin, ymin, xmax, ymax).
STANDARD_BOXES: dict[str, Box] = {
    "A_tiny": Box(114.10, 22.25, 114.25, 22.35),
    "B_small": Box(113.90, 22.15, 114.40, 22.50),
    "C_hk_region": Box(113.650220, 22.030046, 114.659994, 22.699814),
    "D_medium_GBA": Box(112.5, 21.5, 115.5, 23.5),
    "E_large_coastal": Box(110.0, 18.0, 120.0, 26.0),
}
FULL_MESH = "F_full_mesh"
DEFAULT_BOX = STANDARD_BOXES["C_hk_region"]


def _down32(v: float) -> np.float32:
    f = np.float32(v)
    if float(f) > v:
        f = np.nextafter(f, np.float32(-np.inf))
    return f


def _up32(v: float) -> np.float32:
    f = np.float32(v)
    if float(f) < v:
        f = np.nextafter(f, np.float32(np.inf))
    return f


def _next32(f: np.float32, direction: float) -> float:
    return float(np.nextafter(f, np.float32(direction)))


def xy(x: Column, y: Column) -> Column:
    """A ring vertex ``struct<x, y>``."""
    return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))


def make_point(x: Column, y: Column, srid: int = WGS84) -> Column:
    """Point geometry; null when either coordinate is null."""
    return F.when(x.isNull() | y.isNull(), F.lit(None)).otherwise(
        F.struct(x.alias("x"), y.alias("y"), F.lit(srid).cast("int").alias("srid"))
    )


def set_srid(geom: Column, srid: int) -> Column:
    """The geometry labelled with ``srid``; coordinates are unchanged."""
    return geom.withField("srid", F.lit(srid).cast("int"))


def make_line(*points: Column) -> Column:
    """Line through the given ``struct<x, y>`` points, in order."""
    return F.array(*points)


def envelope_ring(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """Closed five-point ring of a rectangle, clockwise from (xmin, ymin)."""
    return F.array(
        xy(xmin, ymin), xy(xmin, ymax), xy(xmax, ymax), xy(xmax, ymin), xy(xmin, ymin)
    )


def ring_bounds(ring: Column) -> tuple[Column, Column, Column, Column]:
    """Least and greatest x and y over a ring."""
    xs = F.transform(ring, lambda p: p["x"])
    ys = F.transform(ring, lambda p: p["y"])
    return F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)


def ring_problem(ring: Column) -> Column:
    """Why a ring cannot form a polygon, or null when it can.

    Reasons in order: ``null``, ``too_few_points`` (fewer than 4),
    ``null_point`` (a point, x or y is null), ``open`` (last != first).
    """
    has_null = F.exists(ring, lambda p: p.isNull() | p["x"].isNull() | p["y"].isNull())
    first = F.element_at(ring, 1)
    last = F.element_at(ring, -1)
    is_open = (first["x"] != last["x"]) | (first["y"] != last["y"])
    return (
        F.when(ring.isNull(), F.lit("null"))
        .when(F.size(ring) < 4, F.lit("too_few_points"))
        .when(has_null, F.lit("null_point"))
        .when(is_open, F.lit("open"))
    )


def polygon_from_line(ring: Column) -> Column:
    """Polygon struct from a closed ring; raises on an open or short ring."""
    problem = ring_problem(ring)
    xmin, ymin, xmax, ymax = ring_bounds(ring)
    return F.when(
        problem.isNotNull(), F.raise_error(F.concat(F.lit("invalid polygon ring: "), problem))
    ).otherwise(
        F.struct(
            ring.alias("ring"),
            xmin.alias("xmin"),
            ymin.alias("ymin"),
            xmax.alias("xmax"),
            ymax.alias("ymax"),
            F.lit(WGS84).alias("srid"),
        )
    )


def orient(ax: Column, ay: Column, bx: Column, by: Column, px: Column, py: Column) -> Column:
    """Twice the signed area of (a, b, p); 0 when collinear."""
    return (bx - ax) * (py - ay) - (by - ay) * (px - ax)


def point_in_ring(px: Column, py: Column, ring: Column) -> Column:
    """Point inside a closed ring (even-odd rule) or on its boundary.

    Counts the ring edges a rightward ray from the point crosses (odd means
    inside) and separately looks for an edge the point lies on.  Both are
    scalar lambdas over the edge indices, with no per-edge struct built.
    """
    edges = F.sequence(F.lit(1), F.size(ring) - 1)

    def ends(i: Column):
        p = F.element_at(ring, i)
        q = F.element_at(ring, i + 1)
        return p["x"], p["y"], q["x"], q["y"]

    def crosses(i: Column) -> Column:
        x1, y1, x2, y2 = ends(i)
        return ((y1 > py) != (y2 > py)) & (px < (x2 - x1) * (py - y1) / (y2 - y1) + x1)

    def on_edge(i: Column) -> Column:
        x1, y1, x2, y2 = ends(i)
        return (
            (orient(x1, y1, x2, y2, px, py) == 0)
            & (px >= F.least(x1, x2))
            & (px <= F.greatest(x1, x2))
            & (py >= F.least(y1, y2))
            & (py <= F.greatest(y1, y2))
        )

    n_crossings = F.size(F.filter(edges, crosses))
    return (F.pmod(n_crossings, F.lit(2)) == 1) | F.exists(edges, on_edge)


def triangle_contains(
    px: Column, py: Column, ax: Column, ay: Column, bx: Column, by: Column, cx: Column, cy: Column
) -> Column:
    """Point in the closed triangle abc, edges and vertices included.

    The bounds test makes a zero-area triangle contain only the points of its
    segment; otherwise the three orientations must not have both signs.
    """
    d1 = orient(ax, ay, bx, by, px, py)
    d2 = orient(bx, by, cx, cy, px, py)
    d3 = orient(cx, cy, ax, ay, px, py)
    has_neg = (d1 < 0) | (d2 < 0) | (d3 < 0)
    has_pos = (d1 > 0) | (d2 > 0) | (d3 > 0)
    in_bounds = (
        (px >= F.least(ax, bx, cx))
        & (px <= F.greatest(ax, bx, cx))
        & (py >= F.least(ay, by, cy))
        & (py <= F.greatest(ay, by, cy))
    )
    return in_bounds & ~(has_neg & has_pos)


def triangle_meets_box(
    ax: Column,
    ay: Column,
    bx: Column,
    by: Column,
    cx: Column,
    cy: Column,
    box: Box,
) -> Column:
    """Closed triangle and closed literal box share at least one point.

    Both shapes are convex, so they are disjoint exactly when a box side (the
    bounds test) or a triangle edge separates them: all box corners lie strictly
    on one side of the edge and the third vertex does not.  Sides come from
    ``orient``, whose small differences keep a corner on an edge at zero.  A
    degenerate triangle is its segment or point; a zero-length edge never
    separates.
    """
    overlap = (
        (F.least(ax, bx, cx) <= box.xmax)
        & (F.greatest(ax, bx, cx) >= box.xmin)
        & (F.least(ay, by, cy) <= box.ymax)
        & (F.greatest(ay, by, cy) >= box.ymin)
    )
    corners = [(box.xmin, box.ymin), (box.xmin, box.ymax), (box.xmax, box.ymin), (box.xmax, box.ymax)]

    def separated_by(px: Column, py: Column, qx: Column, qy: Column, rx: Column, ry: Column) -> Column:
        third = orient(px, py, qx, qy, rx, ry)
        sides = [orient(px, py, qx, qy, F.lit(x), F.lit(y)) for x, y in corners]
        return ((third <= 0) & (F.least(*sides) > 0)) | ((third >= 0) & (F.greatest(*sides) < 0))

    return (
        overlap
        & ~separated_by(ax, ay, bx, by, cx, cy)
        & ~separated_by(bx, by, cx, cy, ax, ay)
        & ~separated_by(cx, cy, ax, ay, bx, by)
    )


EARTH_RADIUS_KM = 6371.0


def haversine_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371.0 km, inputs in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def wrapped_lon(lon: Column) -> Column:
    """Longitude within -180..180; values already there stay exactly as they are."""
    return F.when(lon.between(-180.0, 180.0), lon).otherwise(F.pmod(lon + 180.0, F.lit(360.0)) - 180.0)


def distance_window(lon: Column, lat: Column, radius_km: Column) -> tuple[Column, Column, Column]:
    """Lon/lat rectangles that hold every point within ``radius_km``.

    Returns an array of longitude ranges (``xmin``, ``xmax``) and the common
    latitude bounds.  Ranges are for wrapped longitudes (see
    :func:`wrapped_lon`): one that crosses the 180 degree line comes in two.
    The latitude reach is the angular radius; the longitude reach is
    ``asin(sin(theta) / cos(lat))``, or the whole circle near a pole.  A small
    relative margin keeps the window conservative under rounding.
    """
    theta = radius_km / F.lit(EARTH_RADIUS_KM)
    margin = F.lit(1.0 + 1e-9)
    dlat = F.degrees(theta) * margin + F.lit(1e-9)
    lat_r = F.radians(lat)
    polar = (F.abs(lat_r) + theta) >= F.lit(np.pi / 2 - 1e-9)
    dlon_core = F.degrees(F.asin(F.least(F.lit(1.0), F.sin(F.least(theta, F.lit(np.pi / 2))) / F.cos(lat_r))))
    dlon = dlon_core * margin + F.lit(1e-9)
    west, east = wrapped_lon(lon) - dlon, wrapped_lon(lon) + dlon

    def span(xmin: Column | float, xmax: Column | float) -> Column:
        return F.struct(F.lit(xmin).alias("xmin"), F.lit(xmax).alias("xmax"))

    spans = (
        F.when(polar, F.array(span(-180.0, 180.0)))
        .when(east > 180, F.array(span(west, 180.0), span(-180.0, east - 360)))
        .when(west < -180, F.array(span(west + 360, 180.0), span(-180.0, east)))
        .otherwise(F.array(span(west, east)))
    )
    return spans, F.greatest(lat - dlat, F.lit(-90.0)), F.least(lat + dlat, F.lit(90.0))
