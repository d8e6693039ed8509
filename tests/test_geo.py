"""Geometry: WKT parsing, outline checks, value classes, cells and
point-in-outline matching against a brute-force version."""

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from terrapulse.functions import geometry as G
from terrapulse.operators.geo import class_breaks, cluster_points
from terrapulse.plans import crossdomain as X
from terrapulse.sources.boundaries import check_outlines
from terrapulse.sources.schemas import ADMIN_BOUNDARIES


def test_wkt_forms(spark):
    texts = [
        ("POLYGON ((0 0, 1 0, 1 1, 0 0))",),
        ("polygon((0 0,1 0,1 1,0 0),(0.2 0.2, 0.3 0.2, 0.3 0.3, 0.2 0.2))",),
        ("MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5)))",),
        ("POLYGON EMPTY",),
        ("POINT (1 2)",),
        ("POLYGON ((0 0, 1 0, 1",),
        (None,),
    ]
    df = spark.createDataFrame(texts, "t string")
    got = [r.g for r in df.select(G.wkt_to_geometry(F.col("t")).alias("g")).collect()]
    assert got[0] == [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]]
    assert len(got[1]) == 1 and len(got[1][0]) == 2
    assert got[2] == [
        [[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]],
        [[[5.0, 5.0], [6.0, 5.0], [6.0, 6.0], [5.0, 5.0]]],
    ]
    assert got[3:] == [None, None, None, None]


def test_contains_point_holes_edges_and_parts(spark):
    # a 4 x 4 square with a 2 x 2 hole, plus a second part far away
    wkt = (
        "MULTIPOLYGON (((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 3 1, 3 3, 1 3, 1 1)),"
        " ((10 10, 11 10, 11 11, 10 11, 10 10)))"
    )
    points = [
        (0.5, 0.5, True),  # between the outer ring and the hole
        (2.0, 2.0, False),  # inside the hole
        (4.0, 2.0, True),  # on the outer edge
        (1.0, 2.0, True),  # on the edge of the hole
        (3.0, 3.0, True),  # on a vertex of the hole
        (0.0, 0.0, True),  # on an outer vertex
        (10.5, 10.5, True),  # inside the second part
        (5.0, 2.0, False),  # outside, level with both rings
        (-1.0, 4.0, False),  # outside, level with the top edge
    ]
    df = spark.createDataFrame([(x, y, wkt) for x, y, _ in points], "x double, y double, t string")
    got = [
        r.inside
        for r in df.select(
            G.contains_point(G.wkt_to_geometry(F.col("t")), F.col("x"), F.col("y")).alias("inside")
        ).collect()
    ]
    assert got == [expected for _, _, expected in points]


def test_outline_checks(spark):
    square = [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]]
    rows = [
        (1, "A", "AAA", "ok", None, None, 0.5, 0.5, square),
        (2, "A", "AAA", "open ring", None, None, 0.5, 0.5, [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0]]]]),
        (3, "A", "AAA", "short ring", None, None, 0.5, 0.5, [[[[0.0, 0.0], [1.0, 0.0], [0.0, 0.0]]]]),
        (4, "A", "AAA", "no polygon", None, None, 0.5, 0.5, []),
        (5, "A", "AAA", "bad latitude", None, None, 0.5, 0.5, [[[[0.0, 0.0], [1.0, 95.0], [1.0, 1.0], [0.0, 0.0]]]]),
        (6, "A", "AAA", "missing", None, None, 0.5, 0.5, None),
        (7, "A", "AAA", "empty polygon", None, None, 0.5, 0.5, [[]]),
    ]
    df = spark.createDataFrame(rows, ADMIN_BOUNDARIES)
    got = {r.feature_id: (r.problem, r.n_vertices) for r in check_outlines(df).collect()}
    assert got[1] == (None, 4)
    assert all(got[i][0] is not None for i in range(2, 8))


def test_class_breaks_hand_case(spark):
    df = spark.createDataFrame([(3.0,), (20.0,), (47.0,), (100.0,), (None,)], "value double")
    got = sorted(
        (r.value, r["class"], r.class_lo, r.class_hi) for r in class_breaks(df, "value").collect() if r.value is not None
    )
    assert got == [(3.0, 1, 0.0, 20.0), (20.0, 2, 20.0, 40.0), (47.0, 3, 40.0, 60.0), (100.0, 5, 80.0, 100.0)]
    nulls = [r for r in class_breaks(df, "value").collect() if r.value is None]
    assert nulls[0]["class"] is None


def test_class_breaks_constant_and_empty(spark):
    const = spark.createDataFrame([(7.0,), (7.0,), (None,)], "value double")
    got = [(r["class"], r.class_lo, r.class_hi) for r in class_breaks(const, "value").collect() if r.value is not None]
    assert got == [(1, 7.0, 7.0), (1, 7.0, 7.0)]
    empty = spark.createDataFrame([(None,)], "value double")
    assert class_breaks(empty, "value").collect()[0]["class"] is None


def test_cluster_cells_hand_case(spark):
    pts = spark.createDataFrame(
        [(14.0, 0.0, 1), (15.0, 1.0, 2), (14.0, 100.0, None)], "latitude double, longitude double, fatalities long"
    )
    got = sorted((r.n_events, r.fatalities) for r in cluster_points(pts, 0).collect())
    assert got == [(1, 0), (2, 3)]


def _brute_contains(geometry, lon, lat):
    """Even-odd rule per polygon plus boundary points, vectorised over points."""
    inside = np.zeros(len(lon), dtype=bool)
    on_edge = np.zeros(len(lon), dtype=bool)
    for poly in geometry:
        count = np.zeros(len(lon), dtype=int)
        for ring in poly:
            r = np.asarray(ring, dtype=float)
            crossings = np.zeros(len(lon), dtype=int)
            for (ax, ay), (bx, by) in zip(r[:-1], r[1:]):
                straddle = (ay > lat) != (by > lat)
                with np.errstate(divide="ignore", invalid="ignore"):
                    xcut = (bx - ax) * (lat - ay) / (by - ay) + ax
                crossings += straddle & (lon < xcut)
                cross = (bx - ax) * (lat - ay) - (by - ay) * (lon - ax)
                on_edge |= (
                    (cross == 0)
                    & (lon >= min(ax, bx)) & (lon <= max(ax, bx))
                    & (lat >= min(ay, by)) & (lat <= max(ay, by))
                )
            count += crossings % 2 == 1
        inside |= count % 2 == 1
    return inside | on_edge


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_events_in_outlines_matches_brute_force(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    got = {(r.data_id, r.feature_id) for r in X.run_events_in_outlines(spark, data_dir).collect()}
    con = duckdb.connect()
    events = con.sql(
        f"""SELECT data_id, latitude, longitude FROM read_parquet('{data_dir}/conflict_events.parquet')
            QUALIFY row_number() OVER (PARTITION BY data_id ORDER BY upload_ts DESC) = 1"""
    ).fetchall()
    events = [e for e in events if e[1] is not None and e[2] is not None]
    outlines = spark.read.parquet(f"{data_dir}/admin_boundaries.parquet")
    valid = check_outlines(outlines).where(F.col("problem").isNull()).select("feature_id", "geometry").collect()
    ids = np.array([e[0] for e in events])
    lat = np.array([e[1] for e in events])
    lon = np.array([e[2] for e in events])
    hit = {}
    for f in valid:
        mask = _brute_contains(f.geometry, lon, lat)
        for i in np.nonzero(mask)[0]:
            hit.setdefault(int(ids[i]), []).append(f.feature_id)
    expected = set()
    for i in ids:
        fs = hit.get(int(i))
        if fs:
            expected.update((int(i), f) for f in fs)
        else:
            expected.add((int(i), None))
    assert got == expected


def test_outline_event_agreement_counts(spark, sf001):
    got = {r.feature_id: r for r in X.run_outline_event_agreement(spark, sf001).collect()}
    pairs = X.run_events_in_outlines(spark, sf001).where(F.col("feature_id").isNotNull())
    located = {r.feature_id: r["count"] for r in pairs.groupBy("feature_id").count().collect()}
    named = dict(
        duckdb.sql(
            f"""WITH c AS (SELECT * FROM read_parquet('{sf001}/conflict_events.parquet')
                QUALIFY row_number() OVER (PARTITION BY data_id ORDER BY upload_ts DESC) = 1)
                SELECT b.feature_id, count(*) FROM c JOIN read_parquet('{sf001}/admin_boundaries.parquet') b
                ON c.country = b.admin AND c.admin1 = b.name GROUP BY 1"""
        ).fetchall()
    )
    for fid, row in got.items():
        assert row.located_events == located.get(fid, 0)
        assert row.named_events == named.get(fid, 0)
        assert row.agreeing_events <= min(row.located_events, row.named_events)
