"""Queries that combine conflict events with surveys, outlines or risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.constants import PRIMARY_ATTENDANCE, RISK_SCORE_SHEET, SECONDARY_ATTENDANCE, WOMEN_LITERACY
from terrapulse.functions.sqltext import CURRENT_EVENTS_CTE
from terrapulse.functions.sqltext import nonzero as sql_nonzero
from terrapulse.functions.text import strip_leading_dots
from terrapulse.operators.aggregates import nonzero, sum_or_zero
from terrapulse.operators.dedup import latest_rows
from terrapulse.operators.geo import points_in_outlines
from terrapulse.operators.joins import country_codes
from terrapulse.operators.ranking import number_in_order
from terrapulse.plans.risk import INGEST_RISK_WORKBOOKS_SQL, PREPARE_RISK_MAP_SQL, prepare_risk_map, workbook_scores
from terrapulse.sources import tables


def _strip_space(col):
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def conflict_vs_risk(
    events: DataFrame, boundaries: DataFrame, cells: DataFrame, workbook: str | None = None
) -> DataFrame:
    """Per outline: current events and fatalities whose country and admin1
    equal the outline's admin and name, next to the outline's overall risk
    score (the mean when several score rows match).

    Events are summed per (country, admin1) before the join, so only one row
    per region meets the outlines, however many events a region holds."""
    per_region = (
        latest_rows(events, "data_id", "country", "admin1", "fatalities")
        .groupBy("country", "admin1")
        .agg(F.count(F.lit(1)).alias("n_events"), sum_or_zero(F.col("fatalities")).alias("fatalities"))
    )
    risk = (
        prepare_risk_map(boundaries, cells, workbook)
        .groupBy("feature_id")
        .agg(F.avg("risk").alias("risk"))
    )
    outl = boundaries.select("feature_id", "admin", "name")
    joined = outl.join(
        per_region, (outl["admin"] == per_region["country"]) & (outl["name"] == per_region["admin1"]), "left"
    )
    return joined.join(risk, "feature_id", "left").select(
        "feature_id",
        "admin",
        "name",
        F.coalesce(F.col("n_events"), F.lit(0).cast("long")).alias("n_events"),
        F.coalesce(F.col("fatalities"), F.lit(0).cast("long")).alias("fatalities"),
        "risk",
    )


CONFLICT_VS_RISK_SQL = f"""
WITH {CURRENT_EVENTS_CTE},
e AS (SELECT country, admin1, count(*) AS n, coalesce(sum(fatalities), 0)::BIGINT AS f FROM current_events GROUP BY ALL),
m AS ({PREPARE_RISK_MAP_SQL}),
r AS (SELECT feature_id, avg(risk) AS risk FROM m GROUP BY feature_id)
SELECT b.feature_id, b.admin, b.name, coalesce(e.n, 0) AS n_events, coalesce(e.f, 0) AS fatalities, r.risk
FROM admin_boundaries b LEFT JOIN e ON e.country = b.admin AND e.admin1 = b.name
LEFT JOIN r ON r.feature_id = b.feature_id
"""


def survey_conflict_by_region(survey: DataFrame, events: DataFrame) -> DataFrame:
    """Per country and region: women's literacy from surveys next to current
    conflict events and fatalities, matched by trimmed region name.

    Both sides are aggregated to one row per (country, region) before the
    full outer join."""
    region = _strip_space(strip_leading_dots(F.col("region_label")))
    lit_w = F.when(F.col("indicator_id") == F.lit(WOMEN_LITERACY), nonzero(F.col("value")))
    surveyed = (
        survey.select(F.col("country_name").alias("country"), region.alias("region"), lit_w.alias("lit"))
        .where(F.col("region").isNotNull() & (F.col("region") != F.lit("Total")))
        .groupBy("country", "region")
        .agg(F.avg("lit").alias("literacy"))
    )
    recorded = (
        latest_rows(events, "data_id", "country", "admin1", "fatalities")
        .select("country", _strip_space(F.col("admin1")).alias("region"), "fatalities")
        .groupBy("country", "region")
        .agg(F.count(F.lit(1)).alias("n_events"), sum_or_zero(F.col("fatalities")).alias("fatalities"))
    )
    cond = surveyed["country"].eqNullSafe(recorded["country"]) & surveyed["region"].eqNullSafe(recorded["region"])
    joined = surveyed.join(recorded, cond, "full_outer")
    return joined.select(
        F.coalesce(surveyed["country"], recorded["country"]).alias("country"),
        F.coalesce(surveyed["region"], recorded["region"]).alias("region"),
        "literacy",
        F.coalesce(F.col("n_events"), F.lit(0).cast("long")).alias("n_events"),
        F.coalesce(F.col("fatalities"), F.lit(0).cast("long")).alias("fatalities"),
    )


SURVEY_CONFLICT_BY_REGION_SQL = f"""
WITH {CURRENT_EVENTS_CTE},
s AS (SELECT country_name AS country,
             regexp_replace(regexp_replace(region_label, '^\\.+', ''), '^\\s+|\\s+$', '', 'g') AS region,
             avg(CASE WHEN indicator_id = '{WOMEN_LITERACY}' THEN {sql_nonzero('value')} END) AS literacy
      FROM survey_values GROUP BY ALL),
e AS (SELECT country, regexp_replace(admin1, '^\\s+|\\s+$', '', 'g') AS region, count(*) AS n,
             coalesce(sum(fatalities), 0)::BIGINT AS f FROM current_events GROUP BY ALL)
SELECT coalesce(s.country, e.country) AS country, coalesce(s.region, e.region) AS region, s.literacy,
       coalesce(e.n, 0) AS n_events, coalesce(e.f, 0) AS fatalities
FROM (SELECT * FROM s WHERE region IS NOT NULL AND region <> 'Total') s
FULL OUTER JOIN e ON s.country IS NOT DISTINCT FROM e.country AND s.region IS NOT DISTINCT FROM e.region
"""


def events_in_outlines(events: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Every located current event with each outline containing its point
    (one row per pair), or one row with a null feature when none does;
    name_matches compares the outline name with the delivered admin1.

    Many events share a place, so the exact test runs once per distinct
    coordinate pair. The pairs come from all delivered rows, which need no
    deduplication: places that only superseded rows name meet no event."""
    on_map = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    places = events.select("latitude", "longitude").where(on_map).distinct()
    matched = points_in_outlines(places, boundaries, ["feature_id", "name"])
    located = latest_rows(events, "data_id", "admin1", "latitude", "longitude").where(on_map)
    pairs = located.join(matched, ["latitude", "longitude"]).select(
        "data_id", "admin1", F.explode_outer("matches").alias("m")
    )
    return pairs.select(
        "data_id",
        F.col("m")["feature_id"].alias("feature_id"),
        "admin1",
        F.when(F.col("m").isNotNull(), F.col("m")["name"] == F.col("admin1")).alias("name_matches"),
    )


def outline_event_agreement(events: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Per outline: current events located inside it, events whose delivered
    country and admin1 name it, and events that are both, to find regions
    whose names and coordinates disagree.

    Events are counted per place and delivered region name first; outlines are
    then matched to those counts, both by position and by name."""
    counts = (
        latest_rows(events, "data_id", "country", "admin1", "latitude", "longitude")
        .groupBy("country", "admin1", "latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    outlines = boundaries.select("feature_id", "admin", "name")
    by_name = outlines.groupBy(F.col("admin").alias("country"), F.col("name").alias("admin1")).agg(
        F.collect_list("feature_id").alias("named")
    )
    no_features = F.array().cast("array<long>")
    matched = (
        points_in_outlines(counts, boundaries, ["feature_id"])
        .join(by_name, ["country", "admin1"], "left")
        .select(
            "n_events",
            F.coalesce(F.col("matches.feature_id"), no_features).alias("located"),
            F.coalesce("named", no_features).alias("named"),
        )
        .withColumn("feature_id", F.explode(F.array_union("located", "named")))
    )
    located, named = (F.array_contains(c, F.col("feature_id")) for c in ("located", "named"))
    per_outline = matched.groupBy("feature_id").agg(
        F.sum(F.when(located, F.col("n_events"))).alias("located_events"),
        F.sum(F.when(named, F.col("n_events"))).alias("named_events"),
        F.sum(F.when(located & named, F.col("n_events"))).alias("agreeing_events"),
    )
    return outlines.join(per_outline, "feature_id", "left").fillna(
        0, ["located_events", "named_events", "agreeing_events"]
    )


def risk_vs_survey(survey: DataFrame, names: DataFrame, cells: DataFrame, workbook: str | None = None) -> DataFrame:
    """Per scored region of one risk workbook (default: the latest): the
    overall risk score next to the non-zero mean women's literacy and
    primary and secondary attendance of the survey region with the same
    country (ISO3 through the spelling lookup) and the same name once white
    space is trimmed. Regions without a survey match keep null survey values.

    Both sides are reduced to one row per (iso3, region) before the join."""
    scores = (
        workbook_scores(cells, workbook)
        .select("iso3", _strip_space(F.col("admin1")).alias("region"), "risk")
        .groupBy("iso3", "region")
        .agg(F.avg("risk").alias("risk"))
    )
    region = _strip_space(strip_leading_dots(F.col("region_label")))
    measured = survey.where(F.col("indicator_id").isin(WOMEN_LITERACY, PRIMARY_ATTENDANCE, SECONDARY_ATTENDANCE))
    coded = country_codes(measured, "country_name", names, "iso3").where(F.col("iso3").isNotNull())

    def mean_of(indicator_id: str):
        return F.avg(F.when(F.col("indicator_id") == F.lit(indicator_id), nonzero(F.col("value"))))

    surveyed = (
        coded.select("iso3", region.alias("region"), "indicator_id", "value")
        .where(F.col("region").isNotNull() & (F.col("region") != F.lit("Total")))
        .groupBy("iso3", "region")
        .agg(
            mean_of(WOMEN_LITERACY).alias("literacy"),
            mean_of(PRIMARY_ATTENDANCE).alias("primary_attendance"),
            mean_of(SECONDARY_ATTENDANCE).alias("secondary_attendance"),
        )
    )
    return scores.join(surveyed, ["iso3", "region"], "left").select(
        "iso3", "region", "risk", "literacy", "primary_attendance", "secondary_attendance"
    )


RISK_VS_SURVEY_SQL = f"""
WITH r AS ({INGEST_RISK_WORKBOOKS_SQL}),
s AS (SELECT iso3, regexp_replace(admin1, '^\\s+|\\s+$', '', 'g') AS region, avg(risk) AS risk
      FROM r WHERE workbook = (SELECT max(workbook) FROM risk_cells WHERE sheet = '{RISK_SCORE_SHEET}') GROUP BY ALL),
n AS (SELECT lower(trim(name)) AS k, min(iso3) AS iso3 FROM country_names GROUP BY 1),
v AS (SELECT n.iso3, regexp_replace(regexp_replace(sv.region_label, '^\\.+', ''), '^\\s+|\\s+$', '', 'g') AS region,
             sv.indicator_id, sv.value
      FROM survey_values sv JOIN n ON lower(trim(sv.country_name)) = n.k),
m AS (SELECT iso3, region,
        avg(CASE WHEN indicator_id = '{WOMEN_LITERACY}' THEN {sql_nonzero('value')} END) AS literacy,
        avg(CASE WHEN indicator_id = '{PRIMARY_ATTENDANCE}' THEN {sql_nonzero('value')} END) AS primary_attendance,
        avg(CASE WHEN indicator_id = '{SECONDARY_ATTENDANCE}' THEN {sql_nonzero('value')} END) AS secondary_attendance
      FROM v WHERE region IS NOT NULL AND region <> 'Total' GROUP BY ALL)
SELECT s.iso3, s.region, s.risk, m.literacy, m.primary_attendance, m.secondary_attendance
FROM s LEFT JOIN m ON s.iso3 = m.iso3 AND s.region = m.region
"""


def filter_domains(survey: DataFrame, events: DataFrame) -> DataFrame:
    """Valid control values: survey countries, event countries, event types,
    and the year and fatality bounds, each numbered in binary text order.

    Current events are summed up once, by country and type; every domain
    follows from that small table."""
    summary = latest_rows(events, "data_id", "country", "event_type", "year", "fatalities").groupBy("country", "event_type").agg(
        F.min("year").alias("year_min"), F.max("year").alias("year_max"),
        F.min("fatalities").alias("fatalities_min"), F.max("fatalities").alias("fatalities_max"),
    )

    def entry(domain: str, text: str | None = None, number: str | None = None) -> Column:
        value, bound = F.col(text) if text else F.lit(None), F.col(number) if number else F.lit(None)
        return F.struct(F.lit(domain).alias("domain"), value.cast("string").alias("value"), bound.cast("long").alias("bound"))

    bounds = ("year_min", "year_max", "fatalities_min", "fatalities_max")
    entries = [entry("event_country", text="country"), entry("event_type", text="event_type"), *(entry(b, number=b) for b in bounds)]
    countries = survey.select(F.inline(F.array(entry("survey_country", text="country_name"))))
    found = (
        summary.select(F.inline(F.array(*entries))).unionByName(countries)
        .groupBy("domain", "value").agg(F.min("bound").alias("least"), F.max("bound").alias("most"))
    )
    bound = F.when(F.col("domain").endswith("_min"), F.col("least")).otherwise(F.col("most"))
    values = found.select("domain", F.coalesce("value", bound.cast("string")).alias("value")).where("value IS NOT NULL")
    return number_in_order(values, "domain", "value", "position")


FILTER_DOMAINS_SQL = f"""
WITH {CURRENT_EVENTS_CTE},
t AS (SELECT DISTINCT 'survey_country' AS domain, country_name AS value FROM survey_values WHERE country_name IS NOT NULL
      UNION SELECT 'event_country', country FROM current_events WHERE country IS NOT NULL
      UNION SELECT 'event_type', event_type FROM current_events WHERE event_type IS NOT NULL),
n AS (SELECT domain, value, CAST(row_number() OVER (PARTITION BY domain ORDER BY encode(value)) AS INTEGER) AS position FROM t),
b AS (SELECT 'year_min' AS domain, CAST(min(year) AS VARCHAR) AS value FROM current_events
      UNION ALL SELECT 'year_max', CAST(max(year) AS VARCHAR) FROM current_events
      UNION ALL SELECT 'fatalities_min', CAST(min(fatalities) AS VARCHAR) FROM current_events
      UNION ALL SELECT 'fatalities_max', CAST(max(fatalities) AS VARCHAR) FROM current_events)
SELECT * FROM n UNION ALL SELECT domain, value, 1 FROM b WHERE value IS NOT NULL
"""


# Accented Latin letters and their plain forms, used to compare region names
# written with and without accents.
ACCENTED = "àáâäãåçèéêëìíîïñòóôöõùúûüýÿ"
PLAIN = "aaaaaaceeeeiiiinooooouuuuyy"
MATCH_RULES = ("exact", "trimmed", "case", "accents")


def _name_key(col, rule: str):
    if rule == "exact":
        return col
    key = F.regexp_replace(col, r"^\s+|\s+$", "")
    if rule == "trimmed":
        return key
    key = F.lower(key)
    if rule == "case":
        return key
    return F.translate(key, ACCENTED, PLAIN)


def admin_name_reconciliation(events: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Per (country, admin1) of current events: the outline name it matches
    within the same country and the first rule that matches it -- exact,
    after trimming white space, after also ignoring case, after also ignoring
    accents -- or nulls when no outline matches; with the events concerned.

    Events are first reduced to one row per region name; each rule is an
    equi-join against a table of outline keys (one name per key), so no region
    meets more than one outline per rule."""
    regions = (
        latest_rows(events, "data_id", "country", "admin1")
        .groupBy("country", "admin1")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    out = regions
    for rule in MATCH_RULES:
        keys = (
            boundaries.select(F.col("admin").alias("__c"), _name_key(F.col("name"), rule).alias("__k"), "name")
            .groupBy("__c", "__k")
            .agg(F.min("name").alias(f"__name_{rule}"))
        )
        out = out.join(
            keys,
            (out["country"] == keys["__c"]) & (_name_key(out["admin1"], rule) == keys["__k"]),
            "left",
        ).drop("__c", "__k")
    name = F.coalesce(*[F.col(f"__name_{r}") for r in MATCH_RULES])
    rule = None
    for r in MATCH_RULES:
        cond = F.col(f"__name_{r}").isNotNull()
        rule = F.when(cond, F.lit(r)) if rule is None else rule.when(cond, F.lit(r))
    return out.select("country", "admin1", name.alias("outline_name"), rule.alias("rule"), "n_events")


def _sql_key(col: str, rule: str) -> str:
    if rule == "exact":
        return col
    key = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    if rule == "trimmed":
        return key
    key = f"lower({key})"
    if rule == "case":
        return key
    return f"translate({key}, '{ACCENTED}', '{PLAIN}')"


ADMIN_NAME_RECONCILIATION_SQL = f"""
WITH {CURRENT_EVENTS_CTE},
r AS (SELECT country, admin1, count(*) AS n_events FROM current_events GROUP BY ALL),
{", ".join(
    f"k_{rule} AS (SELECT admin, {_sql_key('name', rule)} AS k, min(name) AS name FROM admin_boundaries GROUP BY ALL)"
    for rule in MATCH_RULES
)},
m AS (SELECT r.*, {", ".join(f"k_{rule}.name AS n_{rule}" for rule in MATCH_RULES)} FROM r
      {" ".join(
          f"LEFT JOIN k_{rule} ON k_{rule}.admin = r.country AND k_{rule}.k = {_sql_key('r.admin1', rule)}"
          for rule in MATCH_RULES
      )})
SELECT country, admin1, coalesce({", ".join(f"n_{rule}" for rule in MATCH_RULES)}) AS outline_name,
  CASE {" ".join(f"WHEN n_{rule} IS NOT NULL THEN '{rule}'" for rule in MATCH_RULES)} END AS rule, n_events
FROM m
"""


# --- runners ------------------------------------------------------------------------------


def run_conflict_vs_risk(spark: SparkSession, data_dir: str, workbook=None):
    return conflict_vs_risk(
        tables.conflict_events(spark, data_dir),
        tables.admin_boundaries(spark, data_dir),
        tables.risk_cells(spark, data_dir),
        workbook,
    )


def run_survey_conflict_by_region(spark, data_dir):
    return survey_conflict_by_region(tables.survey_values(spark, data_dir), tables.conflict_events(spark, data_dir))


def run_events_in_outlines(spark, data_dir):
    return events_in_outlines(tables.conflict_events(spark, data_dir), tables.admin_boundaries(spark, data_dir))


def run_filter_domains(spark, data_dir):
    return filter_domains(tables.survey_values(spark, data_dir), tables.conflict_events(spark, data_dir))


def run_admin_name_reconciliation(spark, data_dir):
    return admin_name_reconciliation(tables.conflict_events(spark, data_dir), tables.admin_boundaries(spark, data_dir))


def run_outline_event_agreement(spark, data_dir):
    return outline_event_agreement(tables.conflict_events(spark, data_dir), tables.admin_boundaries(spark, data_dir))


def run_risk_vs_survey(spark, data_dir, workbook=None):
    return risk_vs_survey(
        tables.survey_values(spark, data_dir),
        tables.country_names(spark, data_dir),
        tables.risk_cells(spark, data_dir),
        workbook,
    )
