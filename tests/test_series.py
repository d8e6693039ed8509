"""Series queries against plain-SQL statements of their results."""

import pytest

from terrapulse.plans import series as S
from tests.oracle import assert_same_as_sql

SQL_CASES = [
    ("prepare_series", S.run_prepare_series, S.PREPARE_SERIES_SQL),
    ("out_of_school_by_sex", S.run_out_of_school_by_sex, S.OUT_OF_SCHOOL_BY_SEX_SQL),
    ("primary_completion_by_sex", S.run_primary_completion_by_sex, S.PRIMARY_COMPLETION_BY_SEX_SQL),
    ("secondary_completion_by_sex", S.run_secondary_completion_by_sex, S.SECONDARY_COMPLETION_BY_SEX_SQL),
    ("gender_parity_by_level", S.run_gender_parity_by_level, S.GENDER_PARITY_BY_LEVEL_SQL),
    ("enrolment_funnel", S.run_enrolment_funnel, S.ENROLMENT_FUNNEL_SQL),
    ("pupil_teacher_ratios", S.run_pupil_teacher_ratios, S.PUPIL_TEACHER_RATIOS_SQL),
    ("series_latest_values", S.run_series_latest_values, S.SERIES_LATEST_VALUES_SQL),
    ("series_coverage", S.run_series_coverage, S.SERIES_COVERAGE_SQL),
    ("series_gender_gap", S.run_series_gender_gap, S.SERIES_GENDER_GAP_SQL),
    ("sahel_series_means", S.run_sahel_series_means, S.SAHEL_SERIES_MEANS_SQL),
]


@pytest.mark.parametrize("name,run,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql(spark, sf001, name, run, sql):
    assert_same_as_sql(run(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,run,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, run, sql):
    assert_same_as_sql(run(spark, odd_dir), odd_dir, sql)
