"""Household-survey indicator queries and the survey preparation steps.

Survey rows are long: one estimate of one indicator for a country total or a
region. The central aggregate is the non-zero mean (zeros and missing values
skipped, the group kept with a null when nothing is left).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapulse.constants import (
    DEFAULT_INDICATOR_LABEL,
    LISTED_INDICATORS,
    MEN_LITERACY,
    PRIMARY_ATTENDANCE,
    PRIMARY_PARITY,
    SECONDARY_ATTENDANCE,
    SECONDARY_PARITY,
    WEALTH_QUINTILES,
    WOMEN_LITERACY,
)
from terrapulse.functions import geometry as G
from terrapulse.functions.numeric import round_half_even
from terrapulse.functions.sqltext import location_key as sql_location
from terrapulse.functions.sqltext import nonzero as sql_nonzero
from terrapulse.functions.sqltext import wkt_geometry
from terrapulse.functions.text import location_key, one_decimal_label, strip_leading_dots
from terrapulse.operators.aggregates import max_nonzero, mean_nonzero, nonzero, sum_or_zero
from terrapulse.operators.dedup import first_per_key
from terrapulse.operators.filters import filter_in, filter_optional
from terrapulse.operators.geo import class_breaks
from terrapulse.operators.joins import country_codes as attach_country_codes
from terrapulse.sources import tables

_LISTED_SQL = ", ".join(f"'{i}'" for i in LISTED_INDICATORS)
_LOC_SQL = sql_location("country_code", "region_label")


def _with_location(survey: DataFrame) -> DataFrame:
    return survey.withColumn("location", location_key(F.col("country_code"), F.col("region_label")))


def _mean_of(indicator_id: str):
    """Non-zero mean of one indicator's values inside a grouped aggregate."""
    return F.avg(F.when(F.col("indicator_id") == F.lit(indicator_id), nonzero(F.col("value"))))


# --- preparation ------------------------------------------------------------------


def prepare_survey(survey: DataFrame, names: DataFrame) -> DataFrame:
    """Clean survey rows: leading dots leave the region label, the location
    key is built from the cleaned label, and the ISO3 code comes from the
    spelling lookup (a whole-name match, so Niger never takes Nigeria's code).
    Every input row is kept, repeats included."""
    cleaned = survey.withColumn("region_label", strip_leading_dots(F.col("region_label"))).withColumn(
        "location", location_key(F.col("country_code"), F.col("region_label"))
    )
    out = attach_country_codes(cleaned, "country_name", names, "iso3")
    return out.select(*survey.columns, "location", "iso3")


PREPARE_SURVEY_SQL = f"""
SELECT s.data_id, s.survey_id, s.survey_year, s.indicator_id, s.indicator, s.country_name, s.country_code,
       s.characteristic_category, regexp_replace(s.region_label, '^\\.+', '') AS region_label, s.value,
       s.coordinates, {sql_location('s.country_code', 's.region_label')} AS location, n.iso3
FROM survey_values s
LEFT JOIN (SELECT lower(trim(name)) AS k, min(iso3) AS iso3 FROM country_names GROUP BY 1) n
  ON lower(trim(s.country_name)) = n.k
"""


def prepare_survey_map(survey: DataFrame) -> DataFrame:
    """The wide regional map table.

    Among rows with an outline, the row with the smallest data_id is kept per
    (indicator, cleaned region label, country); then one row per distinct
    (country, region label, outline text) holds one column per listed
    indicator with its kept value (zeros stay). The outline is parsed after
    the pivot, once per output row."""
    kept = first_per_key(
        survey.where(F.col("coordinates").isNotNull()).withColumn(
            "region_label", strip_leading_dots(F.col("region_label"))
        ),
        ["indicator_id", "region_label", "country_name"],
        [F.col("data_id").asc()],
    )
    ids = ["country_name", "region_label", "coordinates"]
    wide = kept.groupBy(*ids).agg(
        *[F.max(F.when(F.col("indicator_id") == F.lit(i), F.col("value"))).alias(i) for i in LISTED_INDICATORS]
    )
    return wide.select(*ids, G.wkt_to_geometry(F.col("coordinates")).alias("geometry"), *LISTED_INDICATORS)


PREPARE_SURVEY_MAP_SQL = f"""
WITH k AS (
  SELECT country_name, regexp_replace(region_label, '^\\.+', '') AS region_label, coordinates, indicator_id, value
  FROM survey_values WHERE coordinates IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY indicator_id, regexp_replace(region_label, '^\\.+', ''), country_name
                             ORDER BY data_id) = 1)
SELECT country_name, region_label, coordinates, {wkt_geometry('coordinates')} AS geometry,
  {", ".join(f"max(CASE WHEN indicator_id = '{i}' THEN value END) AS {i}" for i in LISTED_INDICATORS)}
FROM k GROUP BY country_name, region_label, coordinates
"""


def country_codes(survey: DataFrame, names: DataFrame) -> DataFrame:
    """Every survey country name with its ISO3 code (null when no spelling
    matches) and its row count."""
    counted = (
        survey.where(F.col("country_name").isNotNull())
        .groupBy("country_name")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return attach_country_codes(counted, "country_name", names, "iso3").select("country_name", "iso3", "n_rows")


COUNTRY_CODES_SQL = """
SELECT s.country_name, n.iso3, count(*) AS n_rows
FROM survey_values s
LEFT JOIN (SELECT lower(trim(name)) AS k, min(iso3) AS iso3 FROM country_names GROUP BY 1) n
  ON lower(trim(s.country_name)) = n.k
WHERE s.country_name IS NOT NULL GROUP BY s.country_name, n.iso3
"""


def wkt_outlines(survey: DataFrame) -> DataFrame:
    """Every distinct outline text parsed into polygons, with polygon and
    vertex counts, a validity flag and the number of rows carrying it."""
    texts = (
        survey.where(F.col("coordinates").isNotNull())
        .groupBy("coordinates")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("geometry", G.wkt_to_geometry(F.col("coordinates")))
    )
    geom = F.col("geometry")
    return texts.select(
        "coordinates",
        "geometry",
        F.when(geom.isNotNull(), F.size(geom)).alias("n_polygons"),
        F.when(geom.isNotNull(), G.vertex_count(geom)).alias("n_vertices"),
        (geom.isNotNull() & F.coalesce(G.rings_closed(geom), F.lit(False))).alias("valid"),
        "n_rows",
    )


WKT_OUTLINES_SQL = f"""
WITH t AS (SELECT coordinates, count(*) AS n_rows FROM survey_values WHERE coordinates IS NOT NULL GROUP BY 1),
g AS (SELECT coordinates, {wkt_geometry('coordinates')} AS geometry, n_rows FROM t)
SELECT coordinates, geometry, CAST(len(geometry) AS INTEGER) AS n_polygons,
       CAST(len(flatten(flatten(geometry))) AS INTEGER) AS n_vertices,
       coalesce(geometry IS NOT NULL AND list_bool_and(list_transform(flatten(geometry),
         lambda r: len(r) >= 4 AND r[1] = r[len(r)])), false) AS valid,
       n_rows
FROM g
"""


# --- rankings -----------------------------------------------------------------------


def region_means(survey: DataFrame, country: str | None = None) -> DataFrame:
    """Non-zero mean per (location, indicator, indicator_id) of the listed
    indicators, optionally within one country."""
    kept = filter_in(filter_optional(survey, "country_name", country), "indicator_id", LISTED_INDICATORS)
    return _with_location(kept).groupBy("location", "indicator", "indicator_id").agg(
        mean_nonzero(F.col("value")).alias("value")
    )


def vulnerable_regions(
    survey: DataFrame, indicator: str = DEFAULT_INDICATOR_LABEL, country: str | None = None, n: int = 10
) -> DataFrame:
    """The n regions with the lowest non-zero mean of one listed indicator
    (chosen by label), ties at the cut kept, lowest first. The label filter is
    on a grouping key, so it is applied before the aggregation."""
    means = region_means(survey, country).where(
        (F.col("indicator") == F.lit(indicator)) & F.col("value").isNotNull()
    )
    # Means are ranked where they are computed: matching them by value against
    # a second computation could miss rows, as sums of doubles depend on order.
    ranked = means.withColumn("rank", F.rank().over(Window.orderBy("value"))).where(F.col("rank") <= n)
    return ranked.select("location", "indicator_id", "value").orderBy("value")


def _vulnerable_sql(descending: bool) -> str:
    return f"""
WITH g AS (SELECT {_LOC_SQL} AS location, indicator, indicator_id, avg({sql_nonzero('value')}) AS value
           FROM survey_values WHERE indicator_id IN ({_LISTED_SQL}) GROUP BY ALL),
r AS (SELECT *, rank() OVER (ORDER BY value) AS r FROM g
      WHERE indicator = '{DEFAULT_INDICATOR_LABEL}' AND value IS NOT NULL)
SELECT location, indicator_id, value FROM r WHERE r <= 10 ORDER BY value {'DESC' if descending else ''}
"""


VULNERABLE_REGIONS_SQL = _vulnerable_sql(False)


def vulnerable_regions_fixed10(
    survey: DataFrame, indicator: str = DEFAULT_INDICATOR_LABEL, country: str | None = None
) -> DataFrame:
    """The ten lowest regions (ties kept), shown highest first."""
    return vulnerable_regions(survey, indicator, country, 10).orderBy(F.col("value").desc())


VULNERABLE_REGIONS_FIXED10_SQL = _vulnerable_sql(True)


def vulnerable_regions_all(survey: DataFrame, n: int = 10) -> DataFrame:
    """The lowest-n ranking for every listed indicator label and every
    country choice (each country, plus 'ALL') in one job.

    Grouping sets compute the per-country and the all-country means in one
    scan and one shuffle; the rank window is partitioned by (scope, label),
    so each partition holds only the regions of one ranking."""
    kept = _with_location(filter_in(survey, "indicator_id", LISTED_INDICATORS))
    means = kept.groupingSets(
        [["country_name", "location", "indicator", "indicator_id"], ["location", "indicator", "indicator_id"]],
        "country_name",
        "location",
        "indicator",
        "indicator_id",
    ).agg(mean_nonzero(F.col("value")).alias("value"), F.grouping("country_name").alias("__all"))
    scoped = means.where(F.col("value").isNotNull() & ((F.col("__all") == 1) | F.col("country_name").isNotNull()))
    scoped = scoped.withColumn("scope", F.when(F.col("__all") == 1, F.lit("ALL")).otherwise(F.col("country_name")))
    w = Window.partitionBy("scope", "indicator").orderBy("value")
    ranked = scoped.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= n)
    return ranked.select("scope", "indicator", "location", "indicator_id", "value", "rank")


VULNERABLE_REGIONS_ALL_SQL = f"""
WITH s AS (SELECT *, {_LOC_SQL} AS location FROM survey_values WHERE indicator_id IN ({_LISTED_SQL})),
g AS (SELECT country_name AS scope, location, indicator, indicator_id, avg({sql_nonzero('value')}) AS value
      FROM s WHERE country_name IS NOT NULL GROUP BY ALL
      UNION ALL
      SELECT 'ALL', location, indicator, indicator_id, avg({sql_nonzero('value')}) FROM s GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY scope, indicator ORDER BY value) AS INTEGER) AS rank
      FROM g WHERE value IS NOT NULL)
SELECT scope, indicator, location, indicator_id, value, rank FROM r WHERE rank <= 10
"""


# --- summaries ----------------------------------------------------------------------

GAUGE_INDICATORS = (WOMEN_LITERACY, MEN_LITERACY, SECONDARY_ATTENDANCE, PRIMARY_ATTENDANCE)


def indicator_gauges(survey: DataFrame, country: str | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Non-zero means over all rows (not over regional means) of women's and
    men's literacy and secondary and primary attendance, to two places;
    separately for each value of the columns ``by``."""
    kept = filter_in(filter_optional(survey, "country_name", country), "indicator_id", GAUGE_INDICATORS)
    return kept.groupBy(*by, "indicator_id", "indicator").agg(
        round_half_even(mean_nonzero(F.col("value")), 2).alias("value")
    )


INDICATOR_GAUGES_SQL = f"""
SELECT indicator_id, indicator, round_even(avg({sql_nonzero('value')}) * 100, 0) / 100 AS value
FROM survey_values WHERE indicator_id IN ({", ".join(f"'{i}'" for i in GAUGE_INDICATORS)})
GROUP BY indicator_id, indicator
"""


def indicator_peaks(survey: DataFrame, country: str | None = None) -> DataFrame:
    """The largest non-zero value of every indicator id, listed or not."""
    return (
        filter_optional(survey, "country_name", country)
        .groupBy("indicator_id")
        .agg(max_nonzero(F.col("value")).alias("max_value"))
    )


INDICATOR_PEAKS_SQL = f"""
SELECT indicator_id, max({sql_nonzero('value')}) AS max_value FROM survey_values GROUP BY indicator_id
"""


def country_profiles(survey: DataFrame) -> DataFrame:
    """Per country, the non-zero mean of each listed indicator (no country
    filter: the profile always compares all countries)."""
    return (
        filter_in(survey, "indicator_id", LISTED_INDICATORS)
        .groupBy("country_name", "indicator", "indicator_id")
        .agg(mean_nonzero(F.col("value")).alias("value"))
    )


COUNTRY_PROFILES_SQL = f"""
SELECT country_name, indicator, indicator_id, avg({sql_nonzero('value')}) AS value
FROM survey_values WHERE indicator_id IN ({_LISTED_SQL}) GROUP BY ALL
"""


def parity_by_location(survey: DataFrame, country: str | None = None) -> DataFrame:
    """Per region, the non-zero mean primary and secondary attendance parity
    indices; every region with any row is listed."""
    return (
        _with_location(filter_optional(survey, "country_name", country))
        .groupBy("country_name", "location")
        .agg(_mean_of(PRIMARY_PARITY).alias("primary_parity"), _mean_of(SECONDARY_PARITY).alias("secondary_parity"))
    )


def _parity_sql(extra: str) -> str:
    return f"""
SELECT country_name, location,
  avg(CASE WHEN indicator_id = '{PRIMARY_PARITY}' THEN {sql_nonzero('value')} END) AS primary_parity,
  avg(CASE WHEN indicator_id = '{SECONDARY_PARITY}' THEN {sql_nonzero('value')} END) AS secondary_parity{extra}
FROM (SELECT *, {_LOC_SQL} AS location FROM survey_values) s GROUP BY country_name, location
"""


PARITY_BY_LOCATION_SQL = _parity_sql("")


def parity_and_literacy(survey: DataFrame, size_by: str = WOMEN_LITERACY) -> DataFrame:
    """Per region, primary and secondary parity and the chosen literacy rate;
    ``has_data`` says whether any of them or the other literacy rate is known."""
    if size_by not in (WOMEN_LITERACY, MEN_LITERACY):
        raise ValueError(f"size_by must be {WOMEN_LITERACY} or {MEN_LITERACY}")
    known = F.coalesce(*(_mean_of(i) for i in (PRIMARY_PARITY, SECONDARY_PARITY, WOMEN_LITERACY, MEN_LITERACY)))
    return (
        _with_location(survey)
        .groupBy("country_name", "location")
        .agg(
            _mean_of(PRIMARY_PARITY).alias("primary_parity"),
            _mean_of(SECONDARY_PARITY).alias("secondary_parity"),
            _mean_of(size_by).alias("literacy"),
            known.isNotNull().alias("has_data"),
        )
    )


def parity_vs_literacy(survey: DataFrame, country: str | None = None, size_by: str = WOMEN_LITERACY) -> DataFrame:
    """Per region, primary and secondary parity next to the chosen literacy
    rate. Empty when no region has a value for either parity index or either
    literacy rate; the guard is a scalar subquery over the same aggregate."""
    per_region = parity_and_literacy(filter_optional(survey, "country_name", country), size_by)
    any_data = per_region.agg(F.coalesce(F.max("has_data"), F.lit(False))).scalar()
    return per_region.where(any_data).drop("has_data")


PARITY_VS_LITERACY_SQL = f"""
WITH p AS ({_parity_sql(f''',
  avg(CASE WHEN indicator_id = '{WOMEN_LITERACY}' THEN {sql_nonzero('value')} END) AS literacy,
  avg(CASE WHEN indicator_id = '{MEN_LITERACY}' THEN {sql_nonzero('value')} END) AS men''')})
SELECT country_name, location, primary_parity, secondary_parity, literacy FROM p
WHERE EXISTS (SELECT 1 FROM p WHERE coalesce(primary_parity, secondary_parity, literacy, men) IS NOT NULL)
"""


def literacy_gender_gap(survey: DataFrame, country: str | None = None) -> DataFrame:
    """Per region with a literacy row: women's and men's non-zero mean
    literacy and the gap (men - women)."""
    kept = filter_in(filter_optional(survey, "country_name", country), "indicator_id", [WOMEN_LITERACY, MEN_LITERACY])
    return (
        _with_location(kept)
        .groupBy("country_name", "location")
        .agg(_mean_of(WOMEN_LITERACY).alias("women"), _mean_of(MEN_LITERACY).alias("men"))
        .withColumn("gap", F.col("men") - F.col("women"))
    )


LITERACY_GENDER_GAP_SQL = f"""
WITH g AS (SELECT country_name, {_LOC_SQL} AS location,
  avg(CASE WHEN indicator_id = '{WOMEN_LITERACY}' THEN {sql_nonzero('value')} END) AS women,
  avg(CASE WHEN indicator_id = '{MEN_LITERACY}' THEN {sql_nonzero('value')} END) AS men
  FROM survey_values WHERE indicator_id IN ('{WOMEN_LITERACY}', '{MEN_LITERACY}') GROUP BY ALL)
SELECT country_name, location, women, men, men - women AS gap FROM g
"""


def wealth_profile(survey: DataFrame, country: str | None = None) -> DataFrame:
    """Per region with a wealth row: the non-zero mean share of population in
    each wealth quintile, lowest to highest."""
    ids = [i for _, i in WEALTH_QUINTILES]
    kept = filter_in(filter_optional(survey, "country_name", country), "indicator_id", ids)
    return (
        _with_location(kept)
        .groupBy("country_name", "location")
        .agg(*[_mean_of(i).alias(name) for name, i in WEALTH_QUINTILES])
    )


WEALTH_PROFILE_SQL = f"""
SELECT country_name, {_LOC_SQL} AS location,
  {", ".join(f"avg(CASE WHEN indicator_id = '{i}' THEN {sql_nonzero('value')} END) AS {name}" for name, i in WEALTH_QUINTILES)}
FROM survey_values WHERE indicator_id IN ({", ".join(f"'{i}'" for _, i in WEALTH_QUINTILES)}) GROUP BY ALL
"""


def survey_coverage(survey: DataFrame) -> DataFrame:
    """Per country and listed indicator: rows, usable rows (neither null nor
    0), distinct regions and surveys with usable values, and the latest
    survey year with a usable value."""
    usable = nonzero(F.col("value")).isNotNull()
    region = strip_leading_dots(F.col("region_label"))
    return (
        filter_in(survey, "indicator_id", LISTED_INDICATORS)
        .groupBy("country_name", "indicator_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(usable).alias("n_usable"),
            F.count_distinct(F.when(usable & (region != F.lit("Total")), region)).alias("n_regions"),
            F.count_distinct(F.when(usable, F.col("survey_id"))).alias("n_surveys"),
            F.max(F.when(usable, F.col("survey_year"))).alias("latest_year"),
        )
    )


SURVEY_COVERAGE_SQL = f"""
WITH s AS (SELECT *, {sql_nonzero('value')} IS NOT NULL AS usable,
                  regexp_replace(region_label, '^\\.+', '') AS region
           FROM survey_values WHERE indicator_id IN ({_LISTED_SQL}))
SELECT country_name, indicator_id, count(*) AS n_rows, count(*) FILTER (WHERE usable) AS n_usable,
       count(DISTINCT CASE WHEN usable AND region <> 'Total' THEN region END) AS n_regions,
       count(DISTINCT CASE WHEN usable THEN survey_id END) AS n_surveys,
       max(CASE WHEN usable THEN survey_year END) AS latest_year
FROM s GROUP BY country_name, indicator_id
"""


def indicator_hierarchy(
    survey: DataFrame, indicator: str = DEFAULT_INDICATOR_LABEL, country: str | None = None
) -> DataFrame:
    """Region (level 'location') and country (level 'country') totals of one
    labelled indicator for a treemap; both levels come from one grouping-sets
    aggregate, so the rows are read and shuffled once."""
    kept = _with_location(
        filter_optional(survey.where(F.col("indicator") == F.lit(indicator)), "country_name", country)
    )
    sums = kept.groupingSets(
        [["country_name", "location"], ["country_name"]], "country_name", "location"
    ).agg(sum_or_zero(F.col("value")).alias("value"), F.grouping("location").alias("__top"))
    level = F.when(F.col("__top") == 1, F.lit("country")).otherwise(F.lit("location"))
    return sums.select("country_name", "location", level.alias("level"), F.col("value").cast("double"))


INDICATOR_HIERARCHY_SQL = f"""
WITH s AS (SELECT *, {_LOC_SQL} AS location FROM survey_values WHERE indicator = '{DEFAULT_INDICATOR_LABEL}')
SELECT country_name, location, 'location' AS level, coalesce(sum(value), 0) AS value FROM s GROUP BY ALL
UNION ALL
SELECT country_name, NULL, 'country', coalesce(sum(value), 0) FROM s GROUP BY country_name
"""


def survey_choropleth(
    survey_map: DataFrame, indicator_id: str = WOMEN_LITERACY, country: str | None = None
) -> DataFrame:
    """Regional map of one indicator from the wide map table: outline, first
    value, a round-number value class and a one-decimal label."""
    if indicator_id not in LISTED_INDICATORS:
        raise ValueError(f"unknown indicator column {indicator_id}")
    rows = filter_optional(survey_map, "country_name", country).select(
        "country_name", "region_label", "coordinates", "geometry", F.col(indicator_id).alias("value")
    )
    classed = class_breaks(rows, "value")
    return classed.withColumn("label", one_decimal_label(F.col("region_label"), F.col("value")))


def class_breaks_sql(table: str, name_col: str) -> str:
    """DuckDB statement of the round-number value classes over ``table``."""
    return f"""
WITH b AS (SELECT min(value) AS lo, max(value) AS hi FROM {table}),
s AS (SELECT lo, hi, (hi - lo) / 5.0 AS d, floor(log10((hi - lo) / 5.0)) AS k FROM b WHERE hi > lo),
f AS (SELECT lo, hi, power(10, k) * CASE WHEN d / power(10, k) <= 1.4 THEN 1 WHEN d / power(10, k) <= 2.8 THEN 2
        WHEN d / power(10, k) <= 7 THEN 5 ELSE 10 END AS step FROM s),
g AS (SELECT step, floor(lo / step) * step AS glo, ceil(hi / step) * step AS ghi FROM f),
c AS (SELECT t.*, CASE WHEN t.value IS NULL THEN NULL
          WHEN b.hi = b.lo THEN 1
          ELSE CAST(least(floor((t.value - g.glo) / g.step) + 1, round((g.ghi - g.glo) / g.step)) AS INTEGER) END AS class,
        b.lo AS vmin, g.glo, g.step
      FROM {table} t, b LEFT JOIN g ON true)
SELECT * EXCLUDE (vmin, glo, step),
  CASE WHEN class IS NULL THEN NULL WHEN step IS NULL THEN vmin ELSE glo + (class - 1) * step END AS class_lo,
  CASE WHEN class IS NULL THEN NULL WHEN step IS NULL THEN vmin ELSE glo + class * step END AS class_hi,
  coalesce({name_col}, 'NA') || ': ' || coalesce(printf('%.1f', round_even(value * 10, 0) / 10), 'NA') AS label
FROM c
"""


SURVEY_CHOROPLETH_SQL = f"""
WITH m AS ({PREPARE_SURVEY_MAP_SQL}),
t AS (SELECT country_name, region_label, coordinates, geometry, {WOMEN_LITERACY} AS value FROM m)
{class_breaks_sql('t', 'region_label').replace('WITH b AS', ', b AS', 1)}
"""


def survey_trend_by_year(survey: DataFrame, country: str | None = None) -> DataFrame:
    """Listed indicators across survey rounds: per country, indicator and
    survey year, the non-zero mean of the country-total rows, the non-zero
    mean of the regional rows, and how many regions carry a usable value."""
    kept = filter_in(filter_optional(survey, "country_name", country), "indicator_id", LISTED_INDICATORS)
    usable = nonzero(F.col("value"))
    is_total = F.col("characteristic_category") == F.lit("Total")
    region = strip_leading_dots(F.col("region_label"))
    return kept.groupBy("country_name", "indicator_id", "indicator", "survey_year").agg(
        F.avg(F.when(is_total, usable)).alias("total_value"),
        F.avg(F.when(~is_total, usable)).alias("regional_mean"),
        F.count_distinct(F.when(~is_total & usable.isNotNull(), region)).alias("n_regions"),
    )


SURVEY_TREND_BY_YEAR_SQL = f"""
SELECT country_name, indicator_id, indicator, survey_year,
  avg(CASE WHEN characteristic_category = 'Total' THEN {sql_nonzero('value')} END) AS total_value,
  avg(CASE WHEN characteristic_category <> 'Total' THEN {sql_nonzero('value')} END) AS regional_mean,
  count(DISTINCT CASE WHEN characteristic_category <> 'Total' AND {sql_nonzero('value')} IS NOT NULL
                      THEN regexp_replace(region_label, '^\\.+', '') END) AS n_regions
FROM survey_values WHERE indicator_id IN ({_LISTED_SQL}) GROUP BY ALL
"""


def regional_inequality(survey: DataFrame, country: str | None = None) -> DataFrame:
    """How unequal the regions of a country are on each listed indicator in
    each survey year: over the regions with a usable value (the non-zero mean
    of the region's rows), their number, the lowest and highest value with
    the region holding each (ties go to the name first in binary text order),
    the spread between them and the coefficient of variation (population
    standard deviation over mean; null when the mean is 0).

    Two aggregations: per region, then per country, indicator and year; both
    are partially aggregated before their shuffle."""
    kept = filter_in(filter_optional(survey, "country_name", country), "indicator_id", LISTED_INDICATORS)
    keys = ["country_name", "indicator_id", "indicator", "survey_year"]
    per_region = (
        kept.where(F.col("characteristic_category") != F.lit("Total"))
        .withColumn("region", strip_leading_dots(F.col("region_label")))
        .where(F.col("region").isNotNull())
        .groupBy(*keys, "region")
        .agg(F.avg(nonzero(F.col("value"))).alias("v"))
        .where(F.col("v").isNotNull())
    )
    return per_region.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_regions"),
        F.min("v").alias("lowest_value"),
        F.min(F.struct("v", "region"))["region"].alias("lowest_region"),
        F.max("v").alias("highest_value"),
        F.min(F.struct((-F.col("v")).alias("k"), "region"))["region"].alias("highest_region"),
        (F.max("v") - F.min("v")).alias("spread"),
        F.try_divide(F.stddev_pop("v"), F.avg("v")).alias("variation"),
    )


REGIONAL_INEQUALITY_SQL = f"""
WITH r AS (
  SELECT country_name, indicator_id, indicator, survey_year, regexp_replace(region_label, '^\\.+', '') AS region,
         avg({sql_nonzero('value')}) AS v
  FROM survey_values
  WHERE indicator_id IN ({_LISTED_SQL}) AND characteristic_category <> 'Total' AND region_label IS NOT NULL
  GROUP BY ALL)
SELECT country_name, indicator_id, indicator, survey_year, count(*) AS n_regions,
       min(v) AS lowest_value, first(region ORDER BY v, region) AS lowest_region,
       max(v) AS highest_value, first(region ORDER BY v DESC, region) AS highest_region,
       max(v) - min(v) AS spread,
       CASE WHEN avg(v) = 0 THEN NULL ELSE stddev_pop(v) / avg(v) END AS variation
FROM r WHERE v IS NOT NULL GROUP BY country_name, indicator_id, indicator, survey_year
"""


# --- runners -------------------------------------------------------------------------


def _survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.survey_values(spark, data_dir)


def run_prepare_survey(spark, data_dir):
    return prepare_survey(_survey(spark, data_dir), tables.country_names(spark, data_dir))


def run_prepare_survey_map(spark, data_dir):
    return prepare_survey_map(_survey(spark, data_dir))


def run_country_codes(spark, data_dir):
    return country_codes(_survey(spark, data_dir), tables.country_names(spark, data_dir))


def run_wkt_outlines(spark, data_dir):
    return wkt_outlines(_survey(spark, data_dir))


def run_vulnerable_regions(spark, data_dir, indicator=DEFAULT_INDICATOR_LABEL, country=None, n=10):
    return vulnerable_regions(_survey(spark, data_dir), indicator, country, n)


def run_vulnerable_regions_fixed10(spark, data_dir, indicator=DEFAULT_INDICATOR_LABEL, country=None):
    return vulnerable_regions_fixed10(_survey(spark, data_dir), indicator, country)


def run_vulnerable_regions_all(spark, data_dir, n=10):
    return vulnerable_regions_all(_survey(spark, data_dir), n)


def run_indicator_gauges(spark, data_dir, country=None):
    return indicator_gauges(_survey(spark, data_dir), country)


def run_indicator_peaks(spark, data_dir, country=None):
    return indicator_peaks(_survey(spark, data_dir), country)


def run_country_profiles(spark, data_dir):
    return country_profiles(_survey(spark, data_dir))


def run_parity_by_location(spark, data_dir, country=None):
    return parity_by_location(_survey(spark, data_dir), country)


def run_parity_vs_literacy(spark, data_dir, country=None, size_by=WOMEN_LITERACY):
    return parity_vs_literacy(_survey(spark, data_dir), country, size_by)


def run_literacy_gender_gap(spark, data_dir, country=None):
    return literacy_gender_gap(_survey(spark, data_dir), country)


def run_wealth_profile(spark, data_dir, country=None):
    return wealth_profile(_survey(spark, data_dir), country)


def run_survey_coverage(spark, data_dir):
    return survey_coverage(_survey(spark, data_dir))


def run_indicator_hierarchy(spark, data_dir, indicator=DEFAULT_INDICATOR_LABEL, country=None):
    return indicator_hierarchy(_survey(spark, data_dir), indicator, country)


def run_survey_choropleth(spark, data_dir, indicator_id=WOMEN_LITERACY, country=None):
    return survey_choropleth(prepare_survey_map(_survey(spark, data_dir)), indicator_id, country)


def run_survey_trend_by_year(spark, data_dir, country=None):
    return survey_trend_by_year(_survey(spark, data_dir), country)


def run_regional_inequality(spark, data_dir, country=None):
    return regional_inequality(_survey(spark, data_dir), country)
