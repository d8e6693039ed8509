"""Geographic spread of events: a hand-worked case on small rows built here
(names are made up for the test), and the query against its SQL statement on
the given tables."""

import datetime as dt

from terrapulse.plans import conflict as C
from terrapulse.sources.schemas import CONFLICT_EVENTS
from tests.oracle import assert_same_as_sql


def _events(spark, rows):
    base = {f.name: None for f in CONFLICT_EVENTS.fields}
    out = []
    for i, r in enumerate(rows):
        row = dict(base, data_id=i, upload_ts=dt.datetime(2020, 1, 1), country="A", year=2020, **r)
        out.append(tuple(row[f.name] for f in CONFLICT_EVENTS.fields))
    return spark.createDataFrame(out, CONFLICT_EVENTS)


def test_hand_worked_spread(spark):
    ev = _events(
        spark,
        [
            dict(admin1="North", admin2="Hills", location="Town", fatalities=0),
            dict(admin1="North", admin2="Hills", location="Town", fatalities=3),
            # the same place name in another second-level region is another place
            dict(admin1="North", admin2="Plain", location="Town", fatalities=None),
            # the same second-level name in another first-level region is another area
            dict(admin1="South", admin2="Hills", location="Well", fatalities=0),
            # a missing place name counts the event but no place
            dict(admin1="South", admin2="Hills", location=None, fatalities=5),
        ],
    )
    r = C.conflict_spread(ev).collect()
    assert len(r) == 1
    r = r[0]
    assert (r.country, r.year, r.n_events) == ("A", 2020, 5)
    assert (r.admin1_areas, r.admin2_areas, r.locations, r.deadly_locations) == (2, 3, 3, 1)


def test_against_sql(spark, sf001):
    assert_same_as_sql(C.run_conflict_spread(spark, sf001), sf001, C.CONFLICT_SPREAD_SQL)


def test_odd_rows_against_sql(spark, odd_dir):
    assert_same_as_sql(C.run_conflict_spread(spark, odd_dir), odd_dir, C.CONFLICT_SPREAD_SQL)
