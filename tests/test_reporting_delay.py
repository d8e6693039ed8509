"""Days from an event to its first delivery: a hand-worked case on small rows
built here (ids, countries and dates are made up for the test), and the
query against its SQL statement on the given tables."""

import datetime as dt

from terrapulse.plans import conflict as C
from terrapulse.sources.schemas import CONFLICT_EVENTS
from tests.oracle import assert_same_as_sql


def _deliveries(spark, rows):
    base = {f.name: None for f in CONFLICT_EVENTS.fields}
    out = [tuple(dict(base, year=2020, **r)[f.name] for f in CONFLICT_EVENTS.fields) for r in rows]
    return spark.createDataFrame(out, CONFLICT_EVENTS)


def test_hand_worked_delays(spark):
    t = dt.datetime
    ev = _deliveries(
        spark,
        [
            # revised: the later version moves the date a day on; the first
            # upload still counts, so the delay is 5 Jan - 2 Jan = 3 days
            dict(data_id=1, country="A", event_date="01/01/2020", upload_ts=t(2020, 1, 5, 10)),
            dict(data_id=1, country="A", event_date="2 January 2020", upload_ts=t(2020, 2, 1)),
            dict(data_id=1, country="A", event_date="2 January 2020", upload_ts=t(2020, 2, 1)),
            # 46 days late
            dict(data_id=2, country="A", event_date="15/01/2020", upload_ts=t(2020, 3, 1, 23, 59)),
            # unreadable date: left out
            dict(data_id=3, country="A", event_date="sometime", upload_ts=t(2020, 1, 1)),
            # delivered before the day it is dated
            dict(data_id=4, country="A", event_date="10/02/2020", upload_ts=t(2020, 2, 1)),
            # first delivered under another country, revised to A: counted in A
            dict(data_id=5, country="B", event_date="08/01/2020", upload_ts=t(2020, 1, 10)),
            dict(data_id=5, country="A", event_date="08/01/2020", upload_ts=t(2020, 1, 20)),
        ],
    )
    rows = C.reporting_delay(ev).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.country, r.year, r.n_events) == ("A", 2020, 4)
    assert r.mean_delay_days == (3 + 46 - 9 + 2) / 4
    assert (r.max_delay_days, r.within_7_days, r.within_30_days, r.early_events) == (46, 2, 2, 1)


def test_against_sql(spark, sf001):
    assert_same_as_sql(C.run_reporting_delay(spark, sf001), sf001, C.REPORTING_DELAY_SQL)


def test_odd_rows_against_sql(spark, odd_dir):
    assert_same_as_sql(C.run_reporting_delay(spark, odd_dir), odd_dir, C.REPORTING_DELAY_SQL)
