"""Survey queries against plain-SQL statements of their results."""

import pytest

from terrapulse.plans import survey as S
from tests.oracle import assert_same_as_sql

SQL_CASES = [
    ("prepare_survey", S.run_prepare_survey, S.PREPARE_SURVEY_SQL),
    ("prepare_survey_map", S.run_prepare_survey_map, S.PREPARE_SURVEY_MAP_SQL),
    ("country_codes", S.run_country_codes, S.COUNTRY_CODES_SQL),
    ("wkt_outlines", S.run_wkt_outlines, S.WKT_OUTLINES_SQL),
    ("vulnerable_regions", S.run_vulnerable_regions, S.VULNERABLE_REGIONS_SQL),
    ("vulnerable_regions_fixed10", S.run_vulnerable_regions_fixed10, S.VULNERABLE_REGIONS_FIXED10_SQL),
    ("vulnerable_regions_all", S.run_vulnerable_regions_all, S.VULNERABLE_REGIONS_ALL_SQL),
    ("indicator_gauges", S.run_indicator_gauges, S.INDICATOR_GAUGES_SQL),
    ("indicator_peaks", S.run_indicator_peaks, S.INDICATOR_PEAKS_SQL),
    ("country_profiles", S.run_country_profiles, S.COUNTRY_PROFILES_SQL),
    ("parity_by_location", S.run_parity_by_location, S.PARITY_BY_LOCATION_SQL),
    ("parity_vs_literacy", S.run_parity_vs_literacy, S.PARITY_VS_LITERACY_SQL),
    ("literacy_gender_gap", S.run_literacy_gender_gap, S.LITERACY_GENDER_GAP_SQL),
    ("wealth_profile", S.run_wealth_profile, S.WEALTH_PROFILE_SQL),
    ("survey_coverage", S.run_survey_coverage, S.SURVEY_COVERAGE_SQL),
    ("indicator_hierarchy", S.run_indicator_hierarchy, S.INDICATOR_HIERARCHY_SQL),
    ("survey_choropleth", S.run_survey_choropleth, S.SURVEY_CHOROPLETH_SQL),
    ("survey_trend_by_year", S.run_survey_trend_by_year, S.SURVEY_TREND_BY_YEAR_SQL),
]


@pytest.mark.parametrize("name,run,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql(spark, sf001, name, run, sql):
    assert_same_as_sql(run(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,run,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, run, sql):
    assert_same_as_sql(run(spark, odd_dir), odd_dir, sql)
