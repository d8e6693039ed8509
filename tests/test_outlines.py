"""Shared areas and thinned outlines against plain versions."""

import math

import numpy as np
import pytest

from terrapulse.operators.outlines import shared_area, vertex_weights
from terrapulse.plans import outlines
from terrapulse.plans.survey import wkt_outlines
from terrapulse.sources import tables
from terrapulse.sources.schemas import GEOMETRY


def _edges(*rings):
    return np.array([(*a, *b) for ring in rings for a, b in zip(ring, [*ring[1:], ring[0]]) if a[0] != b[0]], float)


def _box(x, y, width, height):
    return [(x, y), (x + width, y), (x + width, y + height), (x, y + height)]


def _inside(edges, x, y):
    """Whether each point has an odd number of edges below it."""
    x1, y1, x2, y2 = edges.T[:, :, None, None]
    below = ((x1 <= x) != (x2 <= x)) & (y1 + (x - x1) * (y2 - y1) / (x2 - x1) < y)
    return below.sum(axis=0) % 2 == 1


def test_shared_area_of_boxes_with_holes():
    outer, hole = _box(0, 0, 4, 4), _box(1, 1, 2, 2)
    assert shared_area(_edges(outer), _edges(_box(3, 3, 5, 5)), -10, 10) == pytest.approx(1)
    assert shared_area(_edges(outer, hole), _edges(_box(0, 0, 2, 4)), -10, 10) == pytest.approx(6)
    assert shared_area(_edges(outer, hole), _edges(outer), 0, 2) == pytest.approx(6)
    assert shared_area(_edges(outer), _edges(_box(4, 0, 2, 2)), -10, 10) == 0
    bow = [(0, 0), (2, 2), (2, 0), (0, 2)]
    assert shared_area(_edges(bow), _edges(bow), -10, 10) == pytest.approx(2)


def test_shared_area_of_random_rings_equals_counting_points():
    random = np.random.default_rng(5)
    x, y = np.meshgrid(*[(np.arange(1000) + 0.5) / 1000] * 2)
    for size in (3, 5, 12):
        first, second = (_edges(random.random((size, 2)).tolist(), random.random((3, 2)).tolist()) for _ in range(2))
        counted = (_inside(first, x, y) & _inside(second, x, y)).mean()
        parts = [shared_area(first, second, a, b) for a, b in ((0, 0.3), (0.3, 1))]
        assert sum(parts) == pytest.approx(counted, abs=2e-3)
        assert sum(parts) == pytest.approx(shared_area(second, first, 0, 1), abs=1e-12)


def _wkt(ring):
    return f"POLYGON (({', '.join(f'{x} {y}' for x, y in [*ring, ring[0]])}))"


def _features(spark, *shapes):
    rows = [(i, [[[list(map(float, v)) for v in [*ring, ring[0]]] for ring in polygon] for polygon in shape]) for i, shape in enumerate(shapes, 1)]
    shape = GEOMETRY if isinstance(GEOMETRY, str) else GEOMETRY.simpleString()
    empty = (f"CAST(NULL AS {t}) AS {c}" for c, t in (
        ("admin", "string"), ("adm0_a3", "string"), ("name", "string"), ("name_fr", "string"), ("region_sub", "string"), ("latitude", "double"), ("longitude", "double")
    ))
    return spark.createDataFrame(rows, f"feature_id long, geometry {shape}").selectExpr("*", *empty)


def test_values_are_weighted_by_shared_area(spark):
    boundaries = _features(spark, [[_box(0, 0, 4, 1)]], [[_box(10, 0, 1, 1)]], [[_box(3, 0, 2, 1)], [_box(6, 0, 1, 1)]])
    rows = [
        ("ED_LITR_W_LIT", 10.0, _wkt(_box(-1, 0, 2, 1))), ("ED_LITR_W_LIT", 30.0, _wkt(_box(-1, 0, 2, 1))),
        ("ED_LITR_W_LIT", 0.0, _wkt(_box(-1, 0, 2, 1))), ("ED_LITR_W_LIT", 40.0, _wkt(_box(1, 0, 3, 2))),
        ("ED_LITR_W_LIT", None, _wkt(_box(0, 0, 9, 9))), ("OTHER", 5.0, _wkt(_box(0, 0, 9, 9))),
        ("ED_LITR_W_LIT", 5.0, "POLYGON EMPTY"), ("ED_LITR_W_LIT", 5.0, None), ("ED_LITR_M_LIT", 7.0, _wkt(_box(1, 0, 3, 2))),
    ]
    halves = [(i, v, _wkt(_box(x, 0, w, 2))) for i, v in (("ED_LITR_W_LIT", 40.0), ("ED_LITR_M_LIT", 7.0)) for x, w in ((1, 0.7), (1.7, 2.3))]
    for given in (rows, [r for r in rows if "4 2" not in (r[2] or "")] + halves):
        survey = spark.createDataFrame(given, "indicator_id string, value double, coordinates string")
        found = {(r[0], r[1]): (r[2], r[3]) for r in outlines.survey_on_boundaries(survey, boundaries, width=0.8).collect()}
        assert found == {
            (1, "ED_LITR_W_LIT"): pytest.approx((35.0, 1.0)), (1, "ED_LITR_M_LIT"): pytest.approx((7.0, 0.75)),
            (3, "ED_LITR_W_LIT"): pytest.approx((40.0, 1 / 3)), (3, "ED_LITR_M_LIT"): pytest.approx((7.0, 1 / 3)),
        }


def test_survey_areas_on_given_outlines(spark, odd_dir):
    """All pairs of outlines, each compared whole."""
    survey, boundaries = tables.survey_values(spark, odd_dir), tables.admin_boundaries(spark, odd_dir)

    def polygons(geometry):
        return [_edges(*(ring[:-1] for ring in polygon)) for polygon in geometry]

    areas = {r["coordinates"]: polygons(r["geometry"]) for r in wkt_outlines(survey).where("valid").collect()}
    values = {}
    for r in survey.where("coordinates IS NOT NULL AND value <> 0").collect():
        if r["coordinates"] in areas and r["indicator_id"] in outlines.LISTED_INDICATORS:
            values.setdefault(r["indicator_id"], {}).setdefault(r["coordinates"], []).append(r["value"])
    expected = {}
    for feature in outlines.usable_outlines(boundaries).collect():
        own = polygons(feature["geometry"])
        whole = sum(shared_area(p, p, -180, 180) for p in own)
        shares = {c: sum(shared_area(a, b, -180, 180) for a in area for b in own) for c, area in areas.items()}
        for indicator, held in values.items():
            total = sum(shares[c] for c in held)
            if total > outlines.LEAST_SHARED:
                value = sum(shares[c] * sum(v) / len(v) for c, v in held.items()) / total
                expected[feature["feature_id"], indicator] = pytest.approx((value, total / whole))
    found = {(r[0], r[1]): (r[2], r[3]) for r in outlines.survey_on_boundaries(survey, boundaries).collect()}
    assert found == expected and found


def _plain_line(points, tolerance):
    """The points that stay between the two ends of a line."""
    if len(points) < 3:
        return []
    (ax, ay), (bx, by) = sorted((points[0], points[-1]))

    def off(p):
        length = (bx - ax) ** 2 + (by - ay) ** 2
        t = min(1, max(0, ((p[0] - ax) * (bx - ax) + (p[1] - ay) * (by - ay)) / length)) if length else 0
        return math.hypot(p[0] - ax - t * (bx - ax), p[1] - ay - t * (by - ay))

    at = min(range(1, len(points) - 1), key=lambda i: (-off(points[i]), points[i]))
    if off(points[at]) <= tolerance:
        return []
    return [*_plain_line(points[:at + 1], tolerance), points[at], *_plain_line(points[at:], tolerance)]


def test_weights_thin_lines_like_a_plain_search():
    random = np.random.default_rng(3)
    for size in (3, 9, 60):
        ring = random.random((size, 2)).round(1 if size == 9 else 6)
        fixed = random.random(size) < 0.2
        fixed[0] = True
        weights = vertex_weights(ring, fixed)
        back = vertex_weights(ring[::-1], fixed[::-1])
        assert size == 9 or (weights == back[::-1]).all()
        ends = [*np.flatnonzero(fixed), size]
        points = [tuple(v) for v in ring.tolist()]
        for tolerance in (0.0, 0.1, 0.3):
            kept = [p for a, b in zip(ends, ends[1:]) for p in (points[a], *_plain_line([*points, points[0]][a:b + 1], tolerance))]
            assert kept == [p for p, w in zip(points, weights) if w > tolerance]
    assert np.isinf(vertex_weights(np.array([[1.0, 1], [0, 0], [0, 5], [1, 2]]), np.zeros(4, bool))).tolist() == [False, True, True, False]


def test_neighbours_keep_the_same_border(spark):
    # Two regions share a wiggly border, one of them turned; a speck lies apart.
    border = [(5 + 0.3 * math.sin(9 * y), y) for y in np.linspace(0, 10, 80)]
    west, east = [(0, 0), *border, (0, 10)], [(9, 10), *border[::-1], (9, 0)]
    speck = _box(20, 20, 1e-3, 1e-3)
    found = outlines.light_outlines(_features(spark, [[west]], [[east]], [[speck], [_box(30, 0, 5, 5), speck]]), zooms=(2, 9)).collect()
    lines = {(r["feature_id"], r["zoom"]): [tuple(v) for v in r["geometry"][0][0]] for r in found}
    for zoom in (2, 9):
        on_border = [[v for v in lines[i, zoom] if v in border] for i in (1, 2)]
        assert set(on_border[0]) == set(on_border[1]) and {border[0], border[-1]} < set(on_border[0])
    assert len(lines[1, 2]) < 30 < len(lines[1, 9])
    third = {r["zoom"]: r["geometry"] for r in found if r["feature_id"] == 3}
    assert third[2] == third[9] == [[[[30.0, 0.0], [35.0, 0.0], [35.0, 5.0], [30.0, 5.0], [30.0, 0.0]]]]


def test_given_outlines_stay_closed_and_joined(spark, sf0001):
    boundaries = tables.admin_boundaries(spark, sf0001)
    found = outlines.run_light_outlines(spark, sf0001).collect()
    assert len(found) == 3 * outlines.usable_outlines(boundaries).count()
    whole = {r["feature_id"]: {tuple(v) for p in r["geometry"] for ring in p for v in ring} for r in boundaries.collect()}
    for r in found:
        rings = [[tuple(v) for v in ring] for polygon in r["geometry"] for ring in polygon]
        assert all(ring[0] == ring[-1] and len(set(ring)) >= 3 and set(ring) <= whole[r["feature_id"]] for ring in rings)
        assert r["n_vertices"] == sum(map(len, rings))
