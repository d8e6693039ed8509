"""Regional inequality of the survey indicators: a hand-worked case on small
rows built here (countries, regions and values are made up for the test),
and the query against its SQL statement on the given tables."""

import pytest

from terrapulse.plans import survey as SV
from terrapulse.sources.schemas import SURVEY_VALUES
from tests.oracle import assert_same_as_sql

LIT = "ED_LITR_W_LIT"


def _survey(spark, rows):
    base = {f.name: None for f in SURVEY_VALUES.fields}
    out = []
    for i, (country, year, category, region, value) in enumerate(rows):
        row = {
            **base,
            "data_id": i,
            "survey_id": f"{country}{year}",
            "survey_year": year,
            "indicator_id": LIT,
            "indicator": "Women who are literate",
            "country_name": country,
            "country_code": country[:2],
            "characteristic_category": category,
            "region_label": region,
            "value": value,
        }
        out.append(tuple(row[f.name] for f in SURVEY_VALUES.fields))
    return spark.createDataFrame(out, SURVEY_VALUES)


def test_hand_worked_inequality(spark):
    df = _survey(
        spark,
        [
            ("A", 2010, "Total", "Total", 99.0),  # the country total is not a region
            ("A", 2010, "Region", "..North", 20.0),
            ("A", 2010, "Region", "North", 40.0),  # same region once the dots go: mean 30
            ("A", 2010, "Region", "South", 0.0),  # zero is not a usable value
            ("A", 2010, "Region", "South", 60.0),
            ("A", 2010, "Region", "East", 60.0),  # ties South at the top: East comes first
            ("A", 2010, "Region", "West", None),  # no usable value: not counted
            ("B", 2012, "Region", "Up", -1.0),
            ("B", 2012, "Region", "Down", 1.0),  # mean 0: no coefficient of variation
        ],
    )
    got = {r.country_name: r for r in SV.regional_inequality(df).collect()}
    a = got["A"]
    assert (a.n_regions, a.lowest_value, a.lowest_region, a.highest_value, a.highest_region, a.spread) == (
        3, 30.0, "North", 60.0, "East", 30.0,
    )
    mean = 50.0
    sd = ((20.0**2 + 10.0**2 + 10.0**2) / 3) ** 0.5
    assert a.variation == pytest.approx(sd / mean)
    b = got["B"]
    assert (b.n_regions, b.lowest_region, b.highest_region, b.spread, b.variation) == (2, "Up", "Down", 2.0, None)


def test_against_sql(spark, sf001):
    assert_same_as_sql(SV.run_regional_inequality(spark, sf001), sf001, SV.REGIONAL_INEQUALITY_SQL)


def test_odd_rows_against_sql(spark, odd_dir):
    assert_same_as_sql(SV.run_regional_inequality(spark, odd_dir), odd_dir, SV.REGIONAL_INEQUALITY_SQL)
