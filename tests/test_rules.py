"""Hand-worked cases of the missing-value, ranking, rounding, text and date
rules, on small rows built here (names and values are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from terrapulse.functions.dates import parse_day_first
from terrapulse.functions.numeric import round_half_even
from terrapulse.functions.text import clean_header, location_key
from terrapulse.operators.aggregates import count_distinct_keys, max_nonzero, mean_nonzero
from terrapulse.operators.filters import filter_ranges
from terrapulse.operators.joins import country_codes
from terrapulse.operators.ranking import top_with_ties
from terrapulse.plans import conflict as C
from terrapulse.plans import risk as R
from terrapulse.plans import series as S
from terrapulse.plans import survey as SV
from terrapulse.sources.schemas import (
    ADMIN_BOUNDARIES,
    CONFLICT_EVENTS,
    INDICATOR_SERIES,
    RISK_CELLS,
    SURVEY_VALUES,
    VULNERABILITY_LINES,
)
from terrapulse.sources.vulnerability import parse_vulnerability_lines


def test_nonzero_mean_and_max(spark):
    df = spark.createDataFrame(
        [("a", 10.0), ("a", 0.0), ("a", None), ("a", 20.0), ("b", 0.0), ("b", None), ("c", -3.0), ("c", 0.0)],
        "g string, v double",
    )
    got = {r.g: (r.m, r.x) for r in df.groupBy("g").agg(mean_nonzero(F.col("v")).alias("m"), max_nonzero(F.col("v")).alias("x")).collect()}
    assert got["a"] == (15.0, 20.0)
    assert got["b"] == (None, None)
    assert got["c"] == (-3.0, -3.0)


def test_count_distinct_counts_missing_once(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k long")
    assert df.agg(count_distinct_keys(F.col("k")).alias("n")).first().n == 3


@pytest.mark.parametrize("n", [2, 3])
def test_top_with_ties(spark, n):
    df = spark.createDataFrame([(9.0,), (7.0,), (7.0,), (3.0,), (None,)], "v double")
    assert sorted((r.v, r["rank"]) for r in top_with_ties(df, "v", n).collect()) == [(7.0, 2), (7.0, 2), (9.0, 1)]


def test_top_with_ties_keeps_a_huge_tie(spark):
    df = spark.range(5000).select(F.when(F.col("id") < 4000, F.lit(0.0)).otherwise(F.col("id") * 1.0).alias("v"))
    got = top_with_ties(df, "v", 1001)
    assert got.count() == 1000 + 4000
    assert got.where(F.col("v") == 0).agg(F.max("rank")).first()[0] == 1001


def test_open_range_drops_missing(spark):
    df = spark.createDataFrame([(0,), (5,), (None,)], "f long")
    assert sorted(r.f for r in filter_ranges(df, {"f": (None, None)}).collect()) == [0, 5]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("30 June 2018", dt.date(2018, 6, 30)),
        ("30-Jun-2018", dt.date(2018, 6, 30)),
        ("01/02/2018", dt.date(2018, 2, 1)),
        ("5  Mar. 2014", dt.date(2014, 3, 5)),
        ("5 march 2014", dt.date(2014, 3, 5)),
        ("31/02/2018", None),
        ("29/02/2016", dt.date(2016, 2, 29)),
        ("29/02/2015", None),
        ("30-Jun-99", None),
        ("30-Jun-18", None),
        ("2018-06-30", None),
        ("0/01/2018", None),
        ("12/13/2018", None),
        ("30 Junee 2018", None),
        ("junk", None),
        (None, None),
    ],
)
def test_day_first_dates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_day_first(F.col("t")).alias("d")).first().d == expected


def test_location_key_and_rounding(spark):
    # Region labels made up for the test.
    df = spark.createDataFrame([("TD", "..Kanem"), ("TD", "N.Est"), ("TD", None)], "c string, l string")
    assert [r.k for r in df.select(location_key(F.col("c"), F.col("l")).alias("k")).collect()] == [
        "TD-Kanem",
        "TD-N.Est",
        "TD-NA",
    ]
    nums = spark.createDataFrame([(2.675,), (2.665,), (0.125,)], "v double")
    assert [r.r for r in nums.select(round_half_even(F.col("v"), 2).alias("r")).collect()] == [2.68, 2.66, 0.12]


def test_clean_header(spark):
    df = spark.createDataFrame([("% of population",), ("Roads & services",), ("Data confidence (*)",), ("LACK OF COPING CAPACITY",)], "t string")
    assert [r.h for r in df.select(clean_header(F.col("t")).alias("h")).collect()] == [
        "percent_of_population",
        "roads_services",
        "data_confidence",
        "lack_of_coping_capacity",
    ]


def test_country_codes_whole_name(spark):
    lookup = spark.createDataFrame([("Niger", "NER", "NI"), ("Nigeria", "NGA", "NG"), ("Tchad", "TCD", None)], "name string, iso3 string, survey_code string")
    df = spark.createDataFrame([(" niger ",), ("Nigeria",), ("Chad",), ("Niger",)], "country_name string")
    got = {r.country_name: r.iso3 for r in country_codes(df, "country_name", lookup).collect()}
    assert got == {" niger ": "NER", "Nigeria": "NGA", "Chad": None, "Niger": "NER"}


def _events(spark, rows):
    base = {f.name: None for f in CONFLICT_EVENTS.fields}
    out = []
    for i, r in enumerate(rows):
        row = dict(base, data_id=i, upload_ts=dt.datetime(2020, 1, 1), country="A", admin1="x", **r)
        out.append(tuple(row[f.name] for f in CONFLICT_EVENTS.fields))
    return spark.createDataFrame(out, CONFLICT_EVENTS)


def test_fatality_trend_pairs(spark):
    ev = _events(spark, [dict(year=2010, event_type="x", fatalities=None), dict(year=2011, event_type="y", fatalities=4)])
    got = {(r.year, r.event_type): r.fatalities for r in C.fatality_trend(ev).collect()}
    assert got == {(2010, "x"): 0, (2010, "y"): None, (2011, "x"): None, (2011, "y"): 4}


def test_revisions_replace_earlier_versions(spark):
    ev = _events(
        spark,
        [dict(year=2010, event_type="x", fatalities=3), dict(year=2010, event_type="x", fatalities=5)],
    ).withColumn("data_id", F.lit(7).cast("long"))
    ev = ev.withColumn("upload_ts", F.when(F.col("fatalities") == 5, F.lit(dt.datetime(2021, 1, 1))).otherwise(F.col("upload_ts")))
    assert [(r.total_fatalities, r.n_events) for r in C.conflict_headlines(ev).collect()] == [(5, 1)]
    hist = C.event_revision_history(ev).first()
    assert (hist.n_rows, hist.n_versions, hist.first_fatalities, hist.last_fatalities, hist.changed) == (2, 2, 3, 5, True)


def _survey(spark, rows):
    base = {f.name: None for f in SURVEY_VALUES.fields}
    out = [tuple(dict(base, **r)[f.name] for f in SURVEY_VALUES.fields) for r in rows]
    return spark.createDataFrame(out, SURVEY_VALUES)


def test_survey_map_keeps_first_row_with_outline(spark):
    sq = "POLYGON ((0 0, 1 0, 1 1, 0 0))"
    df = _survey(
        spark,
        [
            dict(data_id=1, indicator_id="ED_LITR_W_LIT", country_name="A", region_label="..R", value=5.0),
            dict(data_id=2, indicator_id="ED_LITR_W_LIT", country_name="A", region_label="R", value=0.0, coordinates=sq),
            dict(data_id=3, indicator_id="ED_LITR_W_LIT", country_name="A", region_label="R", value=9.0, coordinates=sq),
        ],
    )
    rows = SV.prepare_survey_map(df).collect()
    assert len(rows) == 1 and rows[0].ED_LITR_W_LIT == 0.0 and rows[0].region_label == "R"


def _series(spark, rows):
    base = {f.name: None for f in INDICATOR_SERIES.fields}
    out = [tuple(dict(base, **r)[f.name] for f in INDICATOR_SERIES.fields) for r in rows]
    return spark.createDataFrame(out, INDICATOR_SERIES)


def test_out_of_school_country_and_all(spark):
    p = dt.date(2015, 1, 1)
    df = _series(
        spark,
        [
            dict(topic="out_of_school_primary", indicator="SE.PRM.UNER.FE.ZS", country_label="A", period=p, value=0.0),
            dict(topic="out_of_school_primary", indicator="SE.PRM.UNER.FE.ZS", country_label="B", period=p, value=30.0),
            dict(topic="out_of_school_primary", indicator="SE.PRM.UNER.FE.ZS", country_label="B", period=p, value=30.0),
        ],
    )
    assert [(r.female, r.male) for r in S.out_of_school_by_sex(df, "A").collect()] == [(0.0, None)]
    assert [(r.female, r.male) for r in S.out_of_school_by_sex(df).collect()] == [(30.0, None)]


def test_repeated_cell_with_different_values_fails(spark):
    p = dt.date(2015, 1, 1)
    df = _series(
        spark,
        [
            dict(topic="out_of_school_primary", indicator="SE.PRM.UNER.FE.ZS", country_label="A", period=p, value=1.0),
            dict(topic="out_of_school_primary", indicator="SE.PRM.UNER.FE.ZS", country_label="A", period=p, value=2.0),
        ],
    )
    with pytest.raises(Exception):
        S.out_of_school_by_sex(df).collect()
    with pytest.raises(Exception):
        S.prepare_series(df).collect()


def test_enrolment_label_outside_range_is_kept(spark):
    df = _series(
        spark,
        [
            dict(topic="school_enrol_funnel", indicator_label="School enrollment, primary (% gross)", country_label="A",
                 period=dt.date(2012, 1, 1), value=80.0),
            dict(topic="school_enrol_funnel", indicator_label="School enrollment, tertiary (% gross)", country_label="A",
                 period=dt.date(2005, 1, 1), value=5.0),
        ],
    )
    got = {r.level: r.value for r in S.enrolment_funnel(df, years=(2010, 2018)).collect()}
    assert got == {"Primary": 80.0, "Tertiary": None}


def test_pupil_teacher_status(spark):
    rows = []
    for label, v in [("Pupil-teacher ratio, primary", 20.5), ("Pupil-teacher ratio, lower secondary", 40.004),
                     ("Pupil-teacher ratio, upper secondary", 40.3)]:
        rows.append(dict(topic="pupil_teacher_ratio", indicator_label=label, country_label="A",
                         period=dt.date(2015, 1, 1), value=v))
    got = {r.indicator_label: (r.value, r.status) for r in S.pupil_teacher_ratios(_series(spark, rows), years=(2010, 2018)).collect()}
    assert got == {
        "Pupil-teacher ratio, primary": (20.0, "warning"),
        "Pupil-teacher ratio, lower secondary": (40.0, "warning"),
        "Pupil-teacher ratio, upper secondary": (40.0, "danger"),
    }


def test_risk_map_name_join(spark):
    sq = [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]]
    # Region and workbook names are made up for the test.
    outlines = spark.createDataFrame(
        [(1, "Mali", "MLI", "Centre", None, None, 1.0, 1.0, sq), (2, "Chad", "TCD", "Centre", None, None, 1.0, 1.0, sq),
         (3, "Mali", "MLI", "Nowhere", None, None, 1.0, 1.0, sq)],
        ADMIN_BOUNDARIES,
    )
    cells = []
    header = ["COUNTRY", "ISO3", "ADMIN1", "RISK"]
    for c, h in enumerate(header, start=1):
        cells.append(("w.xlsx", "Scores (a-z)", 1, c, f"{c}1", "s", h))
    for c in range(4, 5):
        cells.append(("w.xlsx", "Scores (a-z)", 2, c, "", "s", "(0-10)"))
    for r, (country, iso, name, risk) in enumerate([("Mali", "MLI", "Centre", "5.5"), ("Chad", "TCD", "Centre", "x")], start=3):
        for c, v in enumerate([country, iso, name, risk], start=1):
            cells.append(("w.xlsx", "Scores (a-z)", r, c, f"{c}{r}", "s", v))
    cells = spark.createDataFrame(cells, RISK_CELLS)
    by_name = R.prepare_risk_map(outlines, cells)
    assert by_name.count() == 5
    same = R.prepare_risk_map(outlines, cells, same_country=True)
    got = sorted((r.feature_id, r.risk) for r in same.collect())
    assert got == [(1, 5.5), (2, None), (3, None)]


def test_vulnerability_decimal_comma(spark):
    header = ";".join(["COUNTRY", "ISO3"] + [f"F{i}" for i in range(3, 38)])
    # Country lines made up for the test; the last one is missing trailing fields.
    line2 = ";".join(["Niger", "NER", "3,70E-05", "", "-1,5"] + ["1,0"] * 32)
    line3 = "Nigeria;NGA;2,5"
    lines = spark.createDataFrame([(1, header), (2, line2), (3, line3)], VULNERABILITY_LINES)
    got = {(r.line_no, r.field_no): (r.header, r.value) for r in parse_vulnerability_lines(lines).collect()}
    assert got[(2, 3)] == ("F3", 0.000037)
    assert got[(2, 4)] == ("F4", None)
    assert got[(2, 5)] == ("F5", -1.5)
    assert got[(3, 3)] == ("F3", 2.5)
    assert got[(3, 37)] == ("F37", None)
    assert len(got) == 2 * 35


def test_number_in_order_matches_row_number(spark):
    from pyspark.sql import Window

    from terrapulse.operators.ranking import number_in_order

    df = spark.range(5000).select(
        (F.col("id") % 3).cast("string").alias("g"), F.sha2(F.col("id").cast("string"), 256).alias("v")
    )
    got = {(r.g, r.v): r.position for r in number_in_order(df, "g", "v").collect()}
    w = Window.partitionBy("g").orderBy("v")
    expected = {(r.g, r.v): r.p for r in df.withColumn("p", F.row_number().over(w)).collect()}
    assert got == expected
