"""Conflict queries against plain-SQL statements of their results."""

import pytest

from terrapulse.plans import conflict as C
from tests.oracle import assert_same_as_sql

SQL_CASES = [
    ("parse_event_dates", C.run_parse_event_dates, C.PARSE_EVENT_DATES_SQL),
    ("event_revision_history", C.run_event_revision_history, C.EVENT_REVISION_HISTORY_SQL),
    ("conflict_headlines", C.run_conflict_headlines, C.CONFLICT_HEADLINES_SQL),
    ("headlines_by_country", C.run_headlines_by_country, C.HEADLINES_BY_COUNTRY_SQL),
    ("fatality_trend", C.run_fatality_trend, C.FATALITY_TREND_SQL),
    ("fatality_trend_all_countries", C.run_fatality_trend_all_countries, C.FATALITY_TREND_ALL_COUNTRIES_SQL),
    ("fatality_distribution", C.run_fatality_distribution, C.FATALITY_DISTRIBUTION_SQL),
    ("year_over_year_fatalities", C.run_year_over_year_fatalities, C.YEAR_OVER_YEAR_FATALITIES_SQL),
    ("fatalities_by_admin_year", C.run_fatalities_by_admin_year, C.FATALITIES_BY_ADMIN_YEAR_SQL),
    ("civilian_share_by_year", C.run_civilian_share_by_year, C.CIVILIAN_SHARE_BY_YEAR_SQL),
    ("monthly_event_counts", C.run_monthly_event_counts, C.MONTHLY_EVENT_COUNTS_SQL),
    ("fatality_rolling_12m", C.run_fatality_rolling_12m, C.FATALITY_ROLLING_12M_SQL),
    ("category_levels", C.run_category_levels, C.CATEGORY_LEVELS_SQL),
    ("events_by_actor", C.run_events_by_actor, C.EVENTS_BY_ACTOR_SQL),
    ("event_points", C.run_event_points, C.EVENT_POINTS_SQL),
    ("deadliest_events", C.run_deadliest_events, C.DEADLIEST_EVENTS_SQL),
    ("deadliest_locations", C.run_deadliest_locations, C.DEADLIEST_LOCATIONS_SQL),
    ("event_clusters", C.run_event_clusters, C.EVENT_CLUSTERS_SQL),
    ("fatality_trend_by_canonical_type", C.run_fatality_trend_by_canonical_type, C.FATALITY_TREND_BY_CANONICAL_TYPE_SQL),
    ("source_outlets", C.run_source_outlets, C.SOURCE_OUTLETS_SQL),
]


@pytest.mark.parametrize("name,run,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql(spark, sf001, name, run, sql):
    assert_same_as_sql(run(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,run,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, run, sql):
    assert_same_as_sql(run(spark, odd_dir), odd_dir, sql)


def test_trends_leave_out_events_without_a_type(spark, sf0001):
    from pyspark.sql import functions as F

    from terrapulse.sources import tables

    events = tables.conflict_events(spark, sf0001)
    typeless = events.withColumn("event_type", F.when(F.col("data_id") % 5 > 0, F.col("event_type")))
    for trend in (C.fatality_trend, C.fatality_trend_all_countries):
        kept = {tuple(r) for r in trend(events.where("data_id % 5 > 0")).collect()}
        found = {tuple(r) for r in trend(typeless).collect()}
        # Years that hold typeless events only are still paired with every type.
        assert kept <= found and all(r[-1] is None for r in found - kept)
