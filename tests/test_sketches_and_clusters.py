"""Approximate queries against exact answers, and greedy clusters against a
plain re-implementation."""

import math

import duckdb
import pytest

from terrapulse.plans import conflict as C

CURRENT = """SELECT * FROM read_parquet('{d}/conflict_events.parquet')
             QUALIFY row_number() OVER (PARTITION BY data_id ORDER BY upload_ts DESC) = 1"""


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_approx_distinct_within_bounds(spark, folder, request):
    d = request.getfixturevalue(folder)
    got = {(r.country, r.year): r.n_events_approx for r in C.run_approx_distinct_events(spark, d).collect()}
    exact = dict(
        ((c, y), n)
        for c, y, n in duckdb.sql(
            f"SELECT country, year, count(DISTINCT data_id) FROM read_parquet('{d}/conflict_events.parquet') GROUP BY ALL"
        ).fetchall()
    )
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n, k
        else:
            assert abs(got[k] - n) <= 0.05 * n, k


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_quantiles_within_rank_error(spark, folder, request):
    d = request.getfixturevalue(folder)
    got = {r.country: r for r in C.run_fatality_quantiles(spark, d).collect()}
    values = {}
    for c, f in duckdb.sql(f"SELECT country, fatalities FROM ({CURRENT.format(d=d)}) WHERE fatalities IS NOT NULL").fetchall():
        values.setdefault(c, []).append(f)
    assert set(got) == set(values)
    for c, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[c]
        assert row.n_events == n
        assert row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            if n < 100:
                assert v == vs[target - 1], (c, q)
            else:
                slack = math.ceil(0.01 * n)
                lo, hi = max(1, target - slack), min(n, target + slack)
                assert vs[lo - 1] <= v <= vs[hi - 1], (c, q)


def _plain_greedy(points, radius):
    centres, members = [], []
    for x, y, n in points:
        for i, (cx, cy) in enumerate(centres):
            if (cx - x) ** 2 + (cy - y) ** 2 <= radius * radius:
                members[i] += n
                break
        else:
            centres.append((x, y))
            members.append(n)
    return sorted(zip(centres, members))


@pytest.mark.parametrize("zoom,radius", [(6, 80.0), (8, 60.0)])
def test_greedy_clusters_match_one_plain_pass(spark, sf001, zoom, radius):
    got = C.run_greedy_marker_clusters(spark, sf001, zoom, radius).collect()
    width = 256.0 * 2**zoom
    rows = duckdb.sql(f"SELECT data_id, latitude, longitude FROM ({CURRENT.format(d=sf001)}) "
                      "WHERE latitude IS NOT NULL AND longitude IS NOT NULL").fetchall()
    pixels = {}
    for data_id, lat, lon in rows:
        x = (lon + 180.0) / 360.0 * width
        p = math.radians(min(max(lat, -85.0511), 85.0511))
        y = (1.0 - math.log(math.tan(p) + 1.0 / math.cos(p)) / math.pi) / 2.0 * width
        key = (math.floor(x), math.floor(y))
        first, n = pixels.get(key, (data_id, 0))
        pixels[key] = (min(first, data_id), n + 1)
    in_order = sorted((first, px + 0.5, py + 0.5, n) for (px, py), (first, n) in pixels.items())
    expected = _plain_greedy([point[1:] for point in in_order], radius)
    assert sorted(((r.centre_x, r.centre_y), r.n_events) for r in got) == expected
    assert sum(r.n_events for r in got) == len(rows)


def test_sketches_merge_like_one_pass(spark, sf001):
    ev = C.tables.conflict_events(spark, sf001)
    a, b = ev.randomSplit([0.6, 0.4], seed=1)
    merged = C.merge_event_sketches(C.distinct_event_sketches(a), C.distinct_event_sketches(b))
    twice = C.merge_event_sketches(merged, C.distinct_event_sketches(b))
    whole = {(r.country, r.year): r.n_events_approx for r in C.approx_distinct_events(ev).collect()}
    for sketches in (merged, twice):
        got = {(r.country, r.year): r.n_events_approx for r in C.estimate_distinct_events(sketches).collect()}
        assert got == whole
