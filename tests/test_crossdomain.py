"""Queries across events, surveys, outlines and risk."""

import pytest

from terrapulse.plans import crossdomain as X
from tests.oracle import assert_same_as_sql

SQL_CASES = [
    ("conflict_vs_risk", X.run_conflict_vs_risk, X.CONFLICT_VS_RISK_SQL),
    ("survey_conflict_by_region", X.run_survey_conflict_by_region, X.SURVEY_CONFLICT_BY_REGION_SQL),
    ("filter_domains", X.run_filter_domains, X.FILTER_DOMAINS_SQL),
    ("admin_name_reconciliation", X.run_admin_name_reconciliation, X.ADMIN_NAME_RECONCILIATION_SQL),
    ("risk_vs_survey", X.run_risk_vs_survey, X.RISK_VS_SURVEY_SQL),
]


@pytest.mark.parametrize("name,run,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql(spark, sf001, name, run, sql):
    assert_same_as_sql(run(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,run,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, run, sql):
    assert_same_as_sql(run(spark, odd_dir), odd_dir, sql)
