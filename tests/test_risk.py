"""Risk and vulnerability queries against plain-SQL statements."""

import pytest

from terrapulse.plans import risk as R
from tests.oracle import assert_same_as_sql

SQL_CASES = [
    ("ingest_risk_workbooks", R.run_ingest_risk_workbooks, R.INGEST_RISK_WORKBOOKS_SQL),
    ("prepare_risk_map", R.run_prepare_risk_map, R.PREPARE_RISK_MAP_SQL),
    ("risk_choropleth", R.run_risk_choropleth, R.RISK_CHOROPLETH_SQL),
    ("risk_ranking", R.run_risk_ranking, R.RISK_RANKING_SQL),
    ("risk_release_spread", R.run_risk_release_spread, R.RISK_RELEASE_SPREAD_SQL),
    ("parse_vulnerability_file", R.run_parse_vulnerability_file, R.PARSE_VULNERABILITY_FILE_SQL),
    ("vulnerability_ranking", R.run_vulnerability_ranking, R.VULNERABILITY_RANKING_SQL),
]


@pytest.mark.parametrize("name,run,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql(spark, sf001, name, run, sql):
    assert_same_as_sql(run(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,run,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, run, sql):
    assert_same_as_sql(run(spark, odd_dir), odd_dir, sql)
