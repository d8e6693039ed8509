"""Geometry as nested arrays: polygons -> rings -> vertices -> (lon, lat).

Outlines are ``array<array<array<array<double>>>>`` columns. Parsing, checks,
web-map cells and point-in-outline tests are built from Spark's higher-order
array functions, so they run in the JVM next to the scan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from terrapulse.sources.schemas import GEOMETRY

_NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_VERTEX = rf"{_NUM}\s+{_NUM}"
_RING = rf"\(\s*{_VERTEX}(?:\s*,\s*{_VERTEX})*+\s*\)"
_POLYGON = rf"\(\s*{_RING}(?:\s*,\s*{_RING})*+\s*\)"
# Whole-text patterns of the two accepted WKT forms (keywords in any case).
# Repeats are possessive: outlines of any length match without recursion.
WKT_POLYGON = rf"(?i)^\s*POLYGON\s*{_POLYGON}\s*$"
WKT_MULTIPOLYGON = rf"(?i)^\s*MULTIPOLYGON\s*\(\s*{_POLYGON}(?:\s*,\s*{_POLYGON})*+\s*\)\s*$"


def _strip(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _polygon_from_text(poly: Column) -> Column:
    rings = F.split(poly, r"\)\s*,\s*\(")
    return F.transform(
        rings,
        lambda ring: F.transform(
            F.split(_strip(F.regexp_replace(ring, r"[()]", "")), r"\s*,\s*"),
            lambda vertex: F.transform(
                F.split(_strip(vertex), r"\s+"), lambda n: n.try_cast("double")
            ),
        ),
    )


def wkt_to_geometry(text: Column) -> Column:
    """Read WKT POLYGON or MULTIPOLYGON text (vertices 'lon lat') into
    polygons of rings of [lon, lat]. A POLYGON becomes a one-polygon list;
    EMPTY, other geometry types and malformed text give null."""
    body = F.regexp_replace(text, r"(?i)^\s*(MULTI)?POLYGON\s*", "")
    as_polygon = F.array(_polygon_from_text(body))
    as_multi = F.transform(F.split(body, r"\)\s*\)\s*,\s*\(\s*\("), _polygon_from_text)
    return (
        F.when(text.rlike(WKT_POLYGON), as_polygon)
        .when(text.rlike(WKT_MULTIPOLYGON), as_multi)
        .otherwise(F.lit(None).cast(GEOMETRY))
    )


def vertices(geometry: Column) -> Column:
    """All vertices of all rings, closing vertices included."""
    return F.flatten(F.flatten(geometry))


def vertex_count(geometry: Column) -> Column:
    return F.size(vertices(geometry))


def rings_closed(geometry: Column) -> Column:
    """True when every ring has at least 4 vertices and ends where it starts."""
    return F.forall(
        F.flatten(geometry),
        lambda ring: (F.size(ring) >= 4) & (F.get(ring, 0) == F.get(ring, F.size(ring) - 1)),
    )


def outline_problem(geometry: Column) -> Column:
    """Why an outline is unusable, or null when it is valid: missing, no
    polygon, a polygon without rings, a ring with fewer than 4 vertices or not
    closed, a vertex that is not two numbers, or a coordinate out of range."""
    rings = F.flatten(geometry)
    verts = vertices(geometry)
    return (
        F.when(geometry.isNull(), F.lit("missing geometry"))
        .when(F.size(geometry) == 0, F.lit("no polygon"))
        .when(F.exists(geometry, lambda p: p.isNull() | (F.size(p) == 0)), F.lit("polygon without ring"))
        .when(F.exists(geometry, lambda p: F.exists(p, lambda r: r.isNull())), F.lit("ring with fewer than 4 vertices"))
        .when(
            F.exists(geometry, lambda p: F.exists(p, lambda r: F.exists(r, lambda v: v.isNull()))),
            F.lit("vertex is not two numbers"),
        )
        .when(
            F.exists(verts, lambda v: (F.size(v) != 2) | F.exists(v, lambda n: n.isNull() | F.isnan(n))),
            F.lit("vertex is not two numbers"),
        )
        .when(F.exists(rings, lambda r: F.size(r) < 4), F.lit("ring with fewer than 4 vertices"))
        .when(
            F.exists(rings, lambda r: F.get(r, 0) != F.get(r, F.size(r) - 1)),
            F.lit("ring not closed"),
        )
        .when(
            F.exists(
                verts,
                lambda v: (F.abs(F.get(v, 0)) > 180) | (F.abs(F.get(v, 1)) > 90),
            ),
            F.lit("coordinate out of range"),
        )
    )


def bbox(geometry: Column) -> tuple[Column, Column, Column, Column]:
    """(min lon, min lat, max lon, max lat) of an outline."""
    verts = vertices(geometry)
    lons = F.transform(verts, lambda v: F.get(v, 0))
    lats = F.transform(verts, lambda v: F.get(v, 1))
    return F.array_min(lons), F.array_min(lats), F.array_max(lons), F.array_max(lats)


def _ring_edges(ring: Column) -> Column:
    return F.sequence(F.lit(0), F.greatest(F.size(ring) - 2, F.lit(0)))


def _on_edge(ring: Column, x: Column, y: Column) -> Column:
    def edge_hit(i: Column) -> Column:
        a, b = F.get(ring, i), F.get(ring, i + 1)
        ax, ay, bx, by = F.get(a, 0), F.get(a, 1), F.get(b, 0), F.get(b, 1)
        cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        return (
            (cross == 0)
            & x.between(F.least(ax, bx), F.greatest(ax, bx))
            & y.between(F.least(ay, by), F.greatest(ay, by))
        )

    return (F.size(ring) >= 2) & F.exists(_ring_edges(ring), edge_hit)


def _crosses_odd(ring: Column, x: Column, y: Column) -> Column:
    def crossing(i: Column) -> Column:
        a, b = F.get(ring, i), F.get(ring, i + 1)
        ax, ay, bx, by = F.get(a, 0), F.get(a, 1), F.get(b, 0), F.get(b, 1)
        straddles = (ay > y) != (by > y)
        x_cut = F.try_divide((bx - ax) * (y - ay), by - ay) + ax
        return straddles & (x < x_cut)

    hits = F.size(F.filter(_ring_edges(ring), crossing))
    return (F.size(ring) >= 2) & (hits % 2 == 1)


def contains_point(geometry: Column, lon: Column, lat: Column) -> Column:
    """True when (lon, lat) is inside an odd number of the rings of one of the
    polygons (even-odd rule, plane coordinates), or lies on any edge or vertex."""
    on_boundary = F.exists(F.flatten(geometry), lambda r: _on_edge(r, lon, lat))
    inside = F.exists(
        geometry,
        lambda poly: F.size(F.filter(poly, lambda r: _crosses_odd(r, lon, lat))) % 2 == 1,
    )
    return on_boundary | inside


MERCATOR_MAX_LAT = 85.0511


def mercator_cell(lat: Column, lon: Column, zoom: int, cell_px: int) -> tuple[Column, Column]:
    """Square web-map cell of a point: the world is 256 * 2**zoom pixels wide,
    latitude is clamped to +-85.0511 degrees, and cells are cell_px wide."""
    width = 256.0 * (2**zoom)
    x = (lon + F.lit(180.0)) / F.lit(360.0) * F.lit(width)
    p = F.radians(F.least(F.greatest(lat, F.lit(-MERCATOR_MAX_LAT)), F.lit(MERCATOR_MAX_LAT)))
    y = (F.lit(1.0) - F.log(F.tan(p) + F.lit(1.0) / F.cos(p)) / F.lit(math.pi)) / F.lit(2.0) * F.lit(width)
    return F.floor(x / F.lit(float(cell_px))), F.floor(y / F.lit(float(cell_px)))
