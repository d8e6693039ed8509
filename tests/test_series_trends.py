"""Per-country trends of the national indicators: a hand-worked case on small
rows built here (countries, codes and values are made up for the test), and
the query against its SQL statement on the given tables."""

import datetime as dt

import pytest

from terrapulse.plans import series as S
from terrapulse.sources.schemas import INDICATOR_SERIES
from tests.oracle import assert_same_as_sql


def _series(spark, rows):
    base = {f.name: None for f in INDICATOR_SERIES.fields}
    out = []
    for country, code, year, value in rows:
        row = {**base, "country_label": country, "indicator": code, "period": dt.date(year, 1, 1), "value": value}
        out.append(tuple(row[f.name] for f in INDICATOR_SERIES.fields))
    return spark.createDataFrame(out, INDICATOR_SERIES)


def test_hand_worked_trends(spark):
    df = _series(
        spark,
        [
            ("A", "x", 2000, 1.0),
            ("A", "x", 2001, 3.0),
            ("A", "x", 2001, 3.0),  # an exact repeat counts once
            ("A", "x", 2002, 5.0),
            ("A", "x", 2003, None),  # no value: not a point
            ("B", "x", 2010, 7.0),  # one year: no slope
        ],
    )
    got = {r.country_label: r for r in S.series_trends(df).collect()}
    a = got["A"]
    assert (a.n_years, a.first_year, a.last_year, a.mean_value) == (3, 2000, 2002, 3.0)
    assert a.slope_per_year == pytest.approx(2.0)
    assert a.fitted_change == pytest.approx(4.0)
    b = got["B"]
    assert (b.n_years, b.mean_value, b.slope_per_year, b.fitted_change) == (1, 7.0, None, None)


def test_against_sql(spark, sf001):
    assert_same_as_sql(S.run_series_trends(spark, sf001), sf001, S.SERIES_TRENDS_SQL)


def test_odd_rows_against_sql(spark, odd_dir):
    assert_same_as_sql(S.run_series_trends(spark, odd_dir), odd_dir, S.SERIES_TRENDS_SQL)
