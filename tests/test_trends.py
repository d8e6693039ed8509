"""Hot spots, restated totals, schooling under conflict and forecasts."""

import datetime as dt
import math

import pytest

from terrapulse.plans import trends
from terrapulse.sources import tables
from tests.oracle import assert_same_as_sql

SQL_CASES = [
    (trends.run_conflict_hotspots, trends.CONFLICT_HOTSPOTS_SQL),
    (trends.run_fatalities_as_known, trends.FATALITIES_AS_KNOWN_SQL),
    (trends.run_schooling_change_under_conflict, trends.SCHOOLING_CHANGE_UNDER_CONFLICT_SQL),
]


@pytest.mark.parametrize("run,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, sf001, odd_dir, run, sql):
    assert_same_as_sql(run(spark, sf001), sf001, sql)
    assert_same_as_sql(run(spark, odd_dir), odd_dir, sql)


def test_forecasts_beat_the_plain_mean_and_ignore_later_events(spark, sf001):
    events = tables.conflict_events(spark, sf001)
    rows = trends.fatality_forecast(events).collect()
    assert len(rows) == 13 * len({(r.country, r.admin1) for r in rows})
    judged = [r for r in rows if r.actual is not None]
    assert len(judged) * 13 == len(rows) * 12

    def error(column):
        return sum((math.log1p(r[column]) - math.log1p(r.actual)) ** 2 for r in judged)

    assert error("forecast") <= error("baseline")
    earlier = {(r.country, r.admin1, r.month): r for r in trends.fatality_forecast(events, dt.date(2018, 1, 1)).collect()}
    shared = [r for r in rows if (r.country, r.admin1, r.month) in earlier]
    assert shared and all(
        (r.baseline, r.forecast) == tuple(earlier[r.country, r.admin1, r.month][c] for c in ("baseline", "forecast")) for r in shared
    )
