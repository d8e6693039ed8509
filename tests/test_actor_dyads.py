"""Pairs of actors facing each other: a hand-worked case on small rows built
here (actor and country names are made up for the test), and the query
against its SQL statement on the given tables."""

import datetime as dt

from terrapulse.plans import conflict as C
from terrapulse.sources.schemas import CONFLICT_EVENTS
from tests.oracle import assert_same_as_sql


def _events(spark, rows):
    base = {f.name: None for f in CONFLICT_EVENTS.fields}
    out = []
    for r in rows:
        row = {**base, "upload_ts": dt.datetime(2020, 1, 1), **r}
        out.append(tuple(row[f.name] for f in CONFLICT_EVENTS.fields))
    return spark.createDataFrame(out, CONFLICT_EVENTS)


def test_hand_worked_dyads(spark):
    ev = _events(
        spark,
        [
            # the same pair delivered with the sides swapped, in two countries
            dict(data_id=1, actor1="Militia", actor2="Army", country="P", year=2011, fatalities=2),
            dict(data_id=2, actor1="Army", actor2="Militia", country="Q", year=2014, fatalities=None),
            # a copy of event 2 and a revision of event 1 moving it to 2012
            dict(data_id=2, actor1="Army", actor2="Militia", country="Q", year=2014, fatalities=None),
            dict(data_id=1, actor1="Militia", actor2="Army", country="P", year=2012, fatalities=3,
                 upload_ts=dt.datetime(2021, 1, 1)),
            # one-sided events, whichever side names the actor
            dict(data_id=3, actor1="Army", actor2=None, country="P", year=2013, fatalities=1),
            dict(data_id=4, actor1=None, actor2="Army", country="P", year=2015, fatalities=0),
            # no actor at all: left out
            dict(data_id=5, actor1=None, actor2=None, country="P", year=2015, fatalities=9),
        ],
    )
    got = {(r.actor_a, r.actor_b): tuple(r)[2:] for r in C.actor_dyads(ev).collect()}
    assert got == {
        ("Army", "Militia"): (2, 3, 2012, 2014, 2),
        ("Army", None): (2, 1, 2013, 2015, 1),
    }


def test_against_sql(spark, sf001):
    assert_same_as_sql(C.run_actor_dyads(spark, sf001), sf001, C.ACTOR_DYADS_SQL)


def test_odd_rows_against_sql(spark, odd_dir):
    assert_same_as_sql(C.run_actor_dyads(spark, odd_dir), odd_dir, C.ACTOR_DYADS_SQL)
