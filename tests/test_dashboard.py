"""Queries over the prepared tables give the same answers as over the raw
tables."""

import pytest

from terrapulse.cli import main
from terrapulse.plans import conflict, crossdomain, risk, series, survey
from terrapulse.plans.dashboard import PreparedTables
from terrapulse.plans.prepare import refresh_dashboard_tables
from terrapulse.sources import tables


@pytest.fixture(scope="module")
def prepared(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("prepared"))
    refresh_dashboard_tables(spark, sf001, folder).collect()
    return PreparedTables(spark, folder)


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize(
    "query",
    [
        conflict.fatality_trend,
        conflict.conflict_headlines,
        conflict.monthly_event_counts,
        conflict.fatality_rolling_12m,
        conflict.deadliest_events,
        conflict.event_points,
        conflict.events_by_actor,
        conflict.civilian_share_by_year,
    ],
    ids=lambda q: q.__name__,
)
def test_conflict_queries_on_stored_current_events(spark, sf001, prepared, query):
    raw = tables.conflict_events(spark, sf001)
    assert _rows(query(prepared.current_events())) == _rows(query(raw))


def test_cross_domain_on_stored_current_events(spark, sf001, prepared):
    raw = tables.conflict_events(spark, sf001)
    b = tables.admin_boundaries(spark, sf001)
    assert _rows(crossdomain.events_in_outlines(prepared.current_events(), b)) == _rows(
        crossdomain.events_in_outlines(raw, b)
    )


def test_maps_and_series_from_prepared_tables(spark, sf001, prepared):
    assert _rows(prepared.survey_choropleth()) == _rows(survey.run_survey_choropleth(spark, sf001))
    assert _rows(prepared.risk_choropleth()) == _rows(risk.run_risk_choropleth(spark, sf001))
    assert _rows(series.gender_parity_by_level(prepared.series())) == _rows(
        series.run_gender_parity_by_level(spark, sf001)
    )
    assert _rows(survey.vulnerable_regions(prepared.survey())) == _rows(survey.run_vulnerable_regions(spark, sf001))


def test_command_line_answers_from_prepared_tables(spark, sf001, prepared, tmp_path):
    root = prepared.folder.rsplit("/", 1)[0]
    for name, setting in (("fatality_trend", 'country="Mali"'), ("vulnerable_regions", "n=4"), ("enrolment_funnel", "years=[2012, 2015]")):
        for source, folder in (("--prepared", root), ("--data", sf001)):
            assert main(["run", name, source, folder, "--set", setting, "--out", str(tmp_path / name / source)], spark) == 0
        answers = [_rows(spark.read.parquet(str(tmp_path / name / source))) for source in ("--prepared", "--data")]
        assert answers[0] == answers[1] != []
    plan = prepared.answer("fatality_trend")._jdf.queryExecution().optimizedPlan().toString()
    assert "row_number()" not in plan
    with pytest.raises(SystemExit):
        main(["run", "reporting_delay", "--prepared", root], spark)
