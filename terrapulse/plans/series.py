"""National education time-series queries.

Series rows are long: one annual value of one indicator for one country.
Deliveries repeat rows exactly; queries that average over rows count each
distinct row once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.constants import (
    ENROLMENT_LEVELS,
    ENROLMENT_TOPIC,
    GENDER_PARITY_LEVELS,
    GENDER_PARITY_TOPIC,
    OUT_OF_SCHOOL,
    PRIMARY_COMPLETION,
    PUPIL_TEACHER_DANGER_ABOVE,
    PUPIL_TEACHER_STAGES,
    PUPIL_TEACHER_TOPIC,
    PUPIL_TEACHER_WARNING_ABOVE,
    SAHEL_ISO3,
    SECONDARY_COMPLETION,
    SERIES_FIRST_YEAR,
    ENROLMENT_INDICATORS,
    GENDER_PARITY_INDICATORS,
    PUPIL_TEACHER_INDICATORS,
)
from terrapulse.functions.numeric import recode, round_half_even, threshold_band
from terrapulse.functions.sqltext import nonzero as sql_nonzero
from terrapulse.operators.aggregates import nonzero
from terrapulse.operators.dedup import distinct_rows
from terrapulse.operators.filters import filter_optional, year_bounds
from terrapulse.sources import tables

SERIES_COLUMNS = ("topic", "country", "country_label", "period", "indicator", "indicator_label", "value")


def _conflict_error(what: str):
    return F.raise_error(F.lit(f"two different values for one {what}"))


# --- preparation ------------------------------------------------------------------------


def prepare_series(series: DataFrame) -> DataFrame:
    """Typed series rows: exact repeats dropped, and a failure when two
    distinct rows share topic, country, period and label.

    One aggregate per cell does both: the cell's smallest and largest whole
    row are equal exactly when the cell holds one distinct row."""
    key = ["topic", "country_label", "period", "indicator_label"]
    rest = [c for c in series.columns if c not in key]
    row = F.struct(*[F.col(c) for c in rest])
    cells = series.groupBy(*key).agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    checked = cells.select(
        *key,
        F.when(F.col("lo") != F.col("hi"), _conflict_error("topic, country, period and label"))
        .otherwise(F.col("lo"))
        .alias("row"),
    )
    return checked.select(*[F.col(c) if c in key else F.col("row")[c].alias(c) for c in SERIES_COLUMNS])


PREPARE_SERIES_SQL = """
SELECT DISTINCT topic, country, country_label, period, indicator, indicator_label, value FROM indicator_series
"""


# --- sex-split series --------------------------------------------------------------------


def sex_split_series(
    series: DataFrame, topic: str, female: str, male: str, country: str | None = None, by_country: bool = False
) -> DataFrame:
    """Female and male values of one pair of series per period.

    With a country: its stored values (zeros and nulls kept), one row per
    period in which it has either series. Without: the mean over countries of
    values neither null nor 0. ``by_country`` gives every country's stored
    values at once, with ``country_label``. Exact repeats count once; two
    different values for one country, period and series fail the query."""
    picked = series.where((F.col("topic") == F.lit(topic)) & F.col("indicator").isin(female, male))
    picked = filter_optional(picked, "country_label", country)
    v = F.col("value")
    # One hash aggregate per cell: two different values (a missing value
    # counting as a value) show as min != max, or as a mix of missing and present.
    cells = picked.groupBy("country_label", "period", "indicator").agg(
        F.min(v).alias("lo"), F.max(v).alias("hi"), F.count(v).alias("n_set"), F.count(F.lit(1)).alias("n")
    )
    conflict = (F.col("lo") != F.col("hi")) | ((F.col("n_set") > 0) & (F.col("n_set") < F.col("n")))
    cells = cells.select(
        "country_label",
        "period",
        "indicator",
        F.when(conflict, _conflict_error("country, period and series")).otherwise(F.col("hi")).alias("value"),
    )

    def pick(code: str):
        return F.when(F.col("indicator") == F.lit(code), F.col("value"))

    if country is not None or by_country:
        aggs = [F.max(pick(female)).alias("female"), F.max(pick(male)).alias("male")]
    else:
        aggs = [F.avg(nonzero(pick(female))).alias("female"), F.avg(nonzero(pick(male))).alias("male")]
    return cells.groupBy(*(["country_label"] if by_country else []), "period").agg(*aggs)


def _sex_split_sql(topic: str, female: str, male: str) -> str:
    return f"""
WITH c AS (SELECT DISTINCT country_label, period, indicator, value FROM indicator_series
           WHERE topic = '{topic}' AND indicator IN ('{female}', '{male}'))
SELECT period,
  avg(CASE WHEN indicator = '{female}' THEN {sql_nonzero('value')} END) AS female,
  avg(CASE WHEN indicator = '{male}' THEN {sql_nonzero('value')} END) AS male
FROM c GROUP BY period
"""


def out_of_school_by_sex(series: DataFrame, country: str | None = None) -> DataFrame:
    """Out-of-school rates of primary-age girls and boys per year."""
    return sex_split_series(series, *OUT_OF_SCHOOL, country=country)


def primary_completion_by_sex(series: DataFrame, country: str | None = None) -> DataFrame:
    """Primary completion rates of girls and boys per year."""
    return sex_split_series(series, *PRIMARY_COMPLETION, country=country)


def secondary_completion_by_sex(series: DataFrame, country: str | None = None) -> DataFrame:
    """Lower secondary completion rates of girls and boys per year."""
    return sex_split_series(series, *SECONDARY_COMPLETION, country=country)


OUT_OF_SCHOOL_BY_SEX_SQL = _sex_split_sql(*OUT_OF_SCHOOL)
PRIMARY_COMPLETION_BY_SEX_SQL = _sex_split_sql(*PRIMARY_COMPLETION)
SECONDARY_COMPLETION_BY_SEX_SQL = _sex_split_sql(*SECONDARY_COMPLETION)


# --- pooled means by level -------------------------------------------------------------


def _pooled_by_label(series: DataFrame, topic: str, country: str | None, years, by: tuple[str, ...]) -> DataFrame:
    """Per label of ``topic`` among country-kept rows: the non-zero mean over
    distinct rows whose period year is in range, all countries pooled.

    The year test sits inside the aggregate, so a label with no row in range
    still gets a row (with a null mean); the date bounds are literals, so the
    topic and country predicates reach the scan."""
    lo, hi = year_bounds(years, SERIES_FIRST_YEAR)
    kept = distinct_rows(filter_optional(series.where(F.col("topic") == F.lit(topic)), "country_label", country))
    in_range = F.col("period").between(F.lit(dt.date(lo, 1, 1)), F.lit(dt.date(hi, 12, 31)))
    return kept.groupBy(*by, "indicator_label").agg(F.avg(F.when(in_range, nonzero(F.col("value")))).alias("m"))


def _levels(series, topic, mapping, country, years, by) -> DataFrame:
    pooled = _pooled_by_label(series, topic, country, years, by)
    return pooled.select(
        *by,
        "indicator_label",
        recode(F.col("indicator_label"), list(mapping)).alias("level"),
        round_half_even(F.col("m"), 2).alias("value"),
    )


def gender_parity_by_level(
    series: DataFrame, country: str | None = None, years=None, by: tuple[str, ...] = ()
) -> DataFrame:
    """Gender parity index of gross enrolment by school level, pooled over
    countries and the year range (default 2010 to this year), to two places;
    separately for each value of the columns ``by``."""
    return _levels(series, GENDER_PARITY_TOPIC, GENDER_PARITY_LEVELS, country, years, by)


def enrolment_funnel(
    series: DataFrame, country: str | None = None, years=None, by: tuple[str, ...] = ()
) -> DataFrame:
    """Gross enrolment by school level, pooled over countries and the year
    range (default 2010 to this year), to two places; separately for each
    value of the columns ``by``."""
    return _levels(series, ENROLMENT_TOPIC, ENROLMENT_LEVELS, country, years, by)


def _levels_sql(topic: str, mapping) -> str:
    cases = " ".join(f"WHEN '{label}' THEN '{level}'" for label, level in mapping)
    return f"""
WITH d AS (SELECT DISTINCT * FROM indicator_series WHERE topic = '{topic}')
SELECT indicator_label, CASE indicator_label {cases} END AS level,
  round_even(avg(CASE WHEN year(period) BETWEEN {SERIES_FIRST_YEAR} AND year(current_date)
                      THEN {sql_nonzero('value')} END) * 100, 0) / 100 AS value
FROM d GROUP BY indicator_label
"""


GENDER_PARITY_BY_LEVEL_SQL = _levels_sql(GENDER_PARITY_TOPIC, GENDER_PARITY_LEVELS)
ENROLMENT_FUNNEL_SQL = _levels_sql(ENROLMENT_TOPIC, ENROLMENT_LEVELS)


def pupil_teacher_ratios(
    series: DataFrame, country: str | None = None, years=None, by: tuple[str, ...] = ()
) -> DataFrame:
    """Pupil-teacher ratio for primary, lower and upper secondary: the pooled
    non-zero mean rounded to whole pupils, with a status from the mean at two
    places ('danger' above 40, 'warning' above 20, else 'primary');
    separately for each value of the columns ``by``."""
    pooled = _pooled_by_label(
        series.where(F.col("indicator_label").isin(list(PUPIL_TEACHER_STAGES))), PUPIL_TEACHER_TOPIC, country, years, by
    )
    status = threshold_band(
        round_half_even(F.col("m"), 2),
        [(PUPIL_TEACHER_DANGER_ABOVE, "danger"), (PUPIL_TEACHER_WARNING_ABOVE, "warning")],
        "primary",
    )
    return pooled.select(*by, "indicator_label", round_half_even(F.col("m"), 0).alias("value"), status.alias("status"))


PUPIL_TEACHER_RATIOS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM indicator_series WHERE topic = '{PUPIL_TEACHER_TOPIC}'
           AND indicator_label IN ({", ".join(f"'{s}'" for s in PUPIL_TEACHER_STAGES)})),
m AS (SELECT indicator_label, avg(CASE WHEN year(period) BETWEEN {SERIES_FIRST_YEAR} AND year(current_date)
                                  THEN {sql_nonzero('value')} END) AS m FROM d GROUP BY indicator_label)
SELECT indicator_label, round_even(m, 0) AS value,
  CASE WHEN round_even(m * 100, 0) / 100 > {PUPIL_TEACHER_DANGER_ABOVE} THEN 'danger'
       WHEN round_even(m * 100, 0) / 100 > {PUPIL_TEACHER_WARNING_ABOVE} THEN 'warning'
       WHEN m IS NOT NULL THEN 'primary' END AS status
FROM m
"""


# --- coverage and latest values ------------------------------------------------------------


def series_latest_values(series: DataFrame) -> DataFrame:
    """For every country and indicator with a value: the latest period with a
    value, that value (zero allowed), the label and the number of years."""
    present = series.where(F.col("value").isNotNull())
    return present.groupBy("country_label", "indicator").agg(
        F.max_by("indicator_label", "period").alias("indicator_label"),
        F.max("period").alias("latest_period"),
        F.max_by("value", "period").alias("latest_value"),
        F.count_distinct("period").alias("n_years"),
    ).select("country_label", "indicator", "indicator_label", "latest_period", "latest_value", "n_years")


SERIES_LATEST_VALUES_SQL = """
WITH p AS (SELECT DISTINCT country_label, indicator, indicator_label, period, value
           FROM indicator_series WHERE value IS NOT NULL)
SELECT country_label, indicator, arg_max(indicator_label, period) AS indicator_label,
       max(period) AS latest_period, arg_max(value, period) AS latest_value, count(DISTINCT period) AS n_years
FROM p GROUP BY country_label, indicator
"""


def series_trends(series: DataFrame) -> DataFrame:
    """Per country and indicator with a value in at least one year: the
    number of years with data, first and last such year, the mean value, the
    least-squares slope of value on year (per year; null with one year) and
    the change that slope gives from the first year to the last.

    Exact repeats count once (one partial aggregate on the year and value
    before the shuffle); a year holding two different values keeps both as
    points of the fit."""
    points = (
        series.where(F.col("value").isNotNull())
        .select("country_label", "indicator", F.year("period").alias("year"), "value")
        .distinct()
    )
    return (
        points.groupBy("country_label", "indicator")
        .agg(
            F.count_distinct("year").alias("n_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.avg("value").alias("mean_value"),
            F.regr_slope(F.col("value"), F.col("year").cast("double")).alias("slope_per_year"),
        )
        .withColumn("fitted_change", F.col("slope_per_year") * (F.col("last_year") - F.col("first_year")))
    )


SERIES_TRENDS_SQL = """
WITH p AS (SELECT DISTINCT country_label, indicator, CAST(year(period) AS INTEGER) AS year, value
           FROM indicator_series WHERE value IS NOT NULL)
SELECT country_label, indicator, count(DISTINCT year) AS n_years, min(year) AS first_year, max(year) AS last_year,
       avg(value) AS mean_value, regr_slope(value, CAST(year AS DOUBLE)) AS slope_per_year,
       regr_slope(value, CAST(year AS DOUBLE)) * (max(year) - min(year)) AS fitted_change
FROM p GROUP BY country_label, indicator
"""


def series_coverage(series: DataFrame) -> DataFrame:
    """How complete each indicator is: distinct rows, missing values,
    countries and first and last year with data."""
    d = distinct_rows(series)
    has = F.col("value").isNotNull()
    year = F.year("period")
    return d.groupBy("topic", "indicator", "indicator_label").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~has).alias("n_missing"),
        F.count_distinct(F.when(has, F.col("country_label"))).alias("n_countries"),
        F.min(F.when(has, year)).alias("first_year"),
        F.max(F.when(has, year)).alias("last_year"),
    )


SERIES_COVERAGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM indicator_series)
SELECT topic, indicator, indicator_label, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_missing,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN country_label END) AS n_countries,
       CAST(min(CASE WHEN value IS NOT NULL THEN year(period) END) AS INTEGER) AS first_year,
       CAST(max(CASE WHEN value IS NOT NULL THEN year(period) END) AS INTEGER) AS last_year
FROM d GROUP BY ALL
"""


GENDER_GAP_MEASURES = (
    ("out_of_school", OUT_OF_SCHOOL[1], OUT_OF_SCHOOL[2]),
    ("primary_completion", PRIMARY_COMPLETION[1], PRIMARY_COMPLETION[2]),
    ("lower_secondary_completion", SECONDARY_COMPLETION[1], SECONDARY_COMPLETION[2]),
)


def series_gender_gap(series: DataFrame) -> DataFrame:
    """Female minus male value per country, year and sex-split measure."""
    measure = None
    for name, fe, ma in GENDER_GAP_MEASURES:
        cond = F.col("indicator").isin(fe, ma)
        measure = F.when(cond, F.lit(name)) if measure is None else measure.when(cond, F.lit(name))
    females = [fe for _, fe, _ in GENDER_GAP_MEASURES]
    males = [ma for _, _, ma in GENDER_GAP_MEASURES]
    picked = series.where(F.col("indicator").isin(females + males)).withColumn("measure", measure)
    return (
        picked.groupBy("country_label", "period", "measure")
        .agg(
            F.max(F.when(F.col("indicator").isin(females), F.col("value"))).alias("female"),
            F.max(F.when(F.col("indicator").isin(males), F.col("value"))).alias("male"),
        )
        .withColumn("gap", F.col("female") - F.col("male"))
    )


SERIES_GENDER_GAP_SQL = f"""
WITH p AS (SELECT country_label, period, indicator, value,
  CASE {" ".join(f"WHEN indicator IN ('{fe}', '{ma}') THEN '{n}'" for n, fe, ma in GENDER_GAP_MEASURES)} END AS measure
  FROM indicator_series
  WHERE indicator IN ({", ".join(f"'{fe}', '{ma}'" for _, fe, ma in GENDER_GAP_MEASURES)})),
g AS (SELECT country_label, period, measure,
  max(CASE WHEN indicator IN ({", ".join(f"'{fe}'" for _, fe, _ in GENDER_GAP_MEASURES)}) THEN value END) AS female,
  max(CASE WHEN indicator IN ({", ".join(f"'{ma}'" for _, _, ma in GENDER_GAP_MEASURES)}) THEN value END) AS male
  FROM p GROUP BY ALL)
SELECT country_label, period, measure, female, male, female - male AS gap FROM g
"""

QUERIED_INDICATORS = (
    OUT_OF_SCHOOL[1:]
    + PRIMARY_COMPLETION[1:]
    + SECONDARY_COMPLETION[1:]
    + GENDER_PARITY_INDICATORS
    + ENROLMENT_INDICATORS
    + PUPIL_TEACHER_INDICATORS
)


def sahel_series_means(series: DataFrame) -> DataFrame:
    """Per queried indicator and year: the non-zero mean over the five listed
    Sahel countries, the mean over all countries, and how many listed
    countries contributed."""
    d = distinct_rows(series.where(F.col("indicator").isin(list(QUERIED_INDICATORS))))
    v = nonzero(F.col("value"))
    listed = F.col("country").isin(list(SAHEL_ISO3))
    return d.groupBy("indicator", "period").agg(
        F.avg(F.when(listed, v)).alias("sahel_mean"),
        F.avg(v).alias("all_mean"),
        F.count_distinct(F.when(listed & v.isNotNull(), F.col("country"))).alias("sahel_countries"),
    )


SAHEL_SERIES_MEANS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM indicator_series WHERE indicator IN ({", ".join(f"'{i}'" for i in QUERIED_INDICATORS)}))
SELECT indicator, period,
  avg(CASE WHEN country IN ({", ".join(f"'{c}'" for c in SAHEL_ISO3)}) THEN {sql_nonzero('value')} END) AS sahel_mean,
  avg({sql_nonzero('value')}) AS all_mean,
  count(DISTINCT CASE WHEN country IN ({", ".join(f"'{c}'" for c in SAHEL_ISO3)})
                       AND {sql_nonzero('value')} IS NOT NULL THEN country END) AS sahel_countries
FROM d GROUP BY indicator, period
"""


# --- runners -------------------------------------------------------------------------------


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.indicator_series(spark, data_dir)


def run_prepare_series(spark, data_dir):
    return prepare_series(_series(spark, data_dir))


def run_out_of_school_by_sex(spark, data_dir, country=None):
    return out_of_school_by_sex(_series(spark, data_dir), country)


def run_primary_completion_by_sex(spark, data_dir, country=None):
    return primary_completion_by_sex(_series(spark, data_dir), country)


def run_secondary_completion_by_sex(spark, data_dir, country=None):
    return secondary_completion_by_sex(_series(spark, data_dir), country)


def run_gender_parity_by_level(spark, data_dir, country=None, years=None):
    return gender_parity_by_level(_series(spark, data_dir), country, years)


def run_enrolment_funnel(spark, data_dir, country=None, years=None):
    return enrolment_funnel(_series(spark, data_dir), country, years)


def run_pupil_teacher_ratios(spark, data_dir, country=None, years=None):
    return pupil_teacher_ratios(_series(spark, data_dir), country, years)


def run_series_latest_values(spark, data_dir):
    return series_latest_values(_series(spark, data_dir))


def run_series_coverage(spark, data_dir):
    return series_coverage(_series(spark, data_dir))


def run_series_gender_gap(spark, data_dir):
    return series_gender_gap(_series(spark, data_dir))


def run_sahel_series_means(spark, data_dir):
    return sahel_series_means(_series(spark, data_dir))


def run_series_trends(spark, data_dir):
    return series_trends(_series(spark, data_dir))
