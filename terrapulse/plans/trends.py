"""How violence clusters, how its record changes, what it does to schooling
and what to expect next.

All queries but ``fatalities_as_known`` start from the current events (see
``operators.dedup``) and sum them per place and period before anything else,
so later joins and windows work on these sums and not on events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapulse.constants import MEN_LITERACY, PRIMARY_ATTENDANCE, SECONDARY_ATTENDANCE, WOMEN_LITERACY
from terrapulse.functions.sqltext import CURRENT_EVENTS_CTE
from terrapulse.functions.text import fold_accents, strip_leading_dots
from terrapulse.operators.aggregates import mean_nonzero, sum_or_zero
from terrapulse.operators.dedup import latest_rows
from terrapulse.plans.conflict import event_day
from terrapulse.sources import tables

HOT_FROM = 1.96


def conflict_hotspots(events: DataFrame) -> DataFrame:
    """Per half-degree map cell and year: events, the Getis-Ord Gi* score of
    the cell with its eight neighbours, and whether it is a hot spot.

    The study area is all cells that ever held a located event; each of them
    gets a row for every year with events. The score is null where it isn't
    defined: a single cell, equal counts everywhere, or a cell whose
    neighbours are the whole area. Events at exactly 0/0 have no place."""
    lat, lon = F.col("latitude"), F.col("longitude")
    finite = (F.abs(lat) < float("inf")) & (F.abs(lon) < float("inf"))
    counts = (
        latest_rows(events, "year", "latitude", "longitude")
        .where(F.col("year").isNotNull() & finite & ~((lat == 0) & (lon == 0)))
        .groupBy(F.floor(2 * lon).cast("int").alias("cell_x"), F.floor(2 * lat).cast("int").alias("cell_y"), "year")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    cell = ["cell_x", "cell_y"]
    # Every cell hands its years' counts to itself and its neighbours; a study
    # cell then holds all it needs, and cells outside the area drop out.
    by_cell = counts.groupBy(*cell).agg(F.collect_list(F.struct("year", "n_events")).alias("own"))
    steps = F.array(*(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x in (-1, 0, 1) for y in (-1, 0, 1)))
    around = (
        by_cell.withColumn("step", F.explode(steps))
        .select((F.col("cell_x") + F.col("step.x")).alias("cell_x"), (F.col("cell_y") + F.col("step.y")).alias("cell_y"),
                "own", ((F.col("step.x") == 0) & (F.col("step.y") == 0)).alias("itself"))
        .groupBy(*cell)
        .agg(F.count(F.lit(1)).alias("w"), F.flatten(F.collect_list("own")).alias("near"),
             F.flatten(F.collect_list(F.when(F.col("itself"), F.col("own")))).alias("own"))
        .where(F.size("own") > 0)
    )
    exact = F.col("n_events").cast("decimal(19,0)")
    years = counts.groupBy("year").agg(F.sum(exact).alias("t"), F.sum(exact * exact).alias("q"))
    totals = years.agg(F.collect_list(F.struct("year", "t", "q"))).scalar()
    n = by_cell.agg(F.count(F.lit(1))).scalar()

    def of_year(pairs: str) -> Column:
        same = F.filter(pairs, lambda p: p["year"] == F.col("total.year"))
        return F.aggregate(same, F.lit(0).cast("long"), lambda total, p: total + p["n_events"])

    rows = around.withColumn("total", F.explode(totals)).select(
        *cell, F.col("total.year").alias("year"), of_year("own").alias("n_events"), of_year("near").alias("a"), "w",
        F.col("total.t").alias("t"), F.col("total.q").alias("q"), n.alias("n"),
    )
    whole = {c: F.col(c).cast("decimal(19,0)") for c in "nawtq"}
    above = (whole["n"] * whole["a"] - whole["w"] * whole["t"]).cast("double")
    spread = (whole["n"] * whole["q"] - whole["t"] * whole["t"]).cast("double")
    root = F.sqrt(spread * F.col("w") * (F.col("n") - F.col("w")) / F.nullif(F.col("n") - 1, F.lit(0)))
    z = F.when(root > 0, above / root)
    return rows.select(*cell, "year", "n_events", z.alias("z")).withColumn("hot", F.coalesce(F.col("z") >= HOT_FROM, F.lit(False)))


CONFLICT_HOTSPOTS_SQL = f"""
WITH {CURRENT_EVENTS_CTE},
e AS (SELECT floor(2 * longitude)::INTEGER AS cell_x, floor(2 * latitude)::INTEGER AS cell_y, year
      FROM current_events WHERE year IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
        AND NOT (latitude = 0 AND longitude = 0)),
s AS (SELECT DISTINCT cell_x, cell_y FROM e),
g AS (SELECT s.cell_x, s.cell_y, y.year, count(e.year) AS n_events
      FROM s CROSS JOIN (SELECT DISTINCT year FROM e) y LEFT JOIN e USING (cell_x, cell_y, year) GROUP BY ALL),
t AS (SELECT year, count(*)::DOUBLE AS n, sum(n_events)::DOUBLE AS t, sum(n_events * n_events)::DOUBLE AS q FROM g GROUP BY year),
a AS (SELECT g.cell_x, g.cell_y, g.year, any_value(g.n_events) AS n_events, count(*) AS w, sum(o.n_events)::DOUBLE AS a
      FROM g JOIN g o ON o.year = g.year AND abs(o.cell_x - g.cell_x) <= 1 AND abs(o.cell_y - g.cell_y) <= 1
      GROUP BY g.cell_x, g.cell_y, g.year),
z AS (SELECT cell_x, cell_y, year, n_events,
             CASE WHEN n > 1 AND n > w AND n * q > t * t
                  THEN (n * a - w * t) / sqrt((n * q - t * t) * w * (n - w) / (n - 1)) END AS z
      FROM a JOIN t USING (year))
SELECT *, coalesce(z >= {HOT_FROM}, false) AS hot FROM z
"""


def fatalities_as_known(deliveries: DataFrame) -> DataFrame:
    """Events and fatalities per country and year, as the versions uploaded by
    the end of each calendar year told them, next to today's fatalities.

    ``deliveries`` must hold every delivered version. One window per event
    finds from which year to which each version held; periods are summed
    before they are spread over the years in them."""
    known_from = F.year("upload_ts")
    next_from = F.lead("known_from").over(Window.partitionBy("data_id").orderBy("upload_ts"))
    last = deliveries.agg(F.max(known_from)).scalar()
    periods = (
        deliveries.select("data_id", "upload_ts", "country", "year", "fatalities", known_from.alias("known_from"))
        .withColumn("next_from", next_from)
        .where(F.col("next_from").isNull() | (F.col("next_from") > F.col("known_from")))
        .groupBy("country", "year", "known_from", "next_from")
        .agg(F.count(F.lit(1)).alias("n_events"), sum_or_zero(F.col("fatalities")).alias("fatalities"))
    )
    upload_years = deliveries.select(known_from.alias("known_year")).distinct()
    known = (
        periods.withColumn("known_year", F.explode(F.sequence("known_from", F.coalesce(F.col("next_from") - 1, last))))
        .join(upload_years, "known_year", "left_semi")
        .groupBy("country", "year", "known_year")
        .agg(F.sum("n_events").alias("n_events"), F.sum("fatalities").alias("fatalities"))
    )
    final = F.max(F.when(F.col("known_year") == last, F.col("fatalities"))).over(Window.partitionBy("country", "year"))
    return known.withColumn("final_fatalities", final).select(
        "country", "year", "known_year", "n_events", "fatalities", "final_fatalities"
    )


FATALITIES_AS_KNOWN_SQL = """
WITH y AS (SELECT DISTINCT year(upload_ts)::INTEGER AS known_year FROM conflict_events),
v AS (SELECT y.known_year, e.country, e.year, e.fatalities
      FROM y JOIN conflict_events e ON year(e.upload_ts) <= y.known_year
      QUALIFY row_number() OVER (PARTITION BY y.known_year, e.data_id ORDER BY e.upload_ts DESC) = 1),
k AS (SELECT country, year, known_year, count(*) AS n_events, coalesce(sum(fatalities), 0)::BIGINT AS fatalities
      FROM v GROUP BY country, year, known_year)
SELECT k.*, f.fatalities AS final_fatalities
FROM k LEFT JOIN (SELECT * FROM k WHERE known_year = (SELECT max(known_year) FROM y)) f
  ON f.country IS NOT DISTINCT FROM k.country AND f.year IS NOT DISTINCT FROM k.year
"""


SCHOOLING_INDICATORS = (WOMEN_LITERACY, MEN_LITERACY, SECONDARY_ATTENDANCE, PRIMARY_ATTENDANCE)


def _region_name(name: Column) -> Column:
    """Region names as surveys and events can share them: without leading
    dots, outer white space, capitals and accents."""
    return fold_accents(F.lower(F.regexp_replace(strip_leading_dots(name), r"^\s+|\s+$", "")))


def schooling_change_under_conflict(survey: DataFrame, events: DataFrame) -> DataFrame:
    """Per region and schooling indicator, the change from each survey year to
    the next, with the events and fatalities from the first year up to the
    second. Means skip zeros; survey years without a value are skipped."""
    series = ["country", "region", "indicator_id"]
    values = (
        survey.where((F.col("characteristic_category") == "Region") & F.col("region_label").isNotNull())
        .where(F.col("indicator_id").isin(*SCHOOLING_INDICATORS))
        .groupBy(F.col("country_name").alias("country"), _region_name(F.col("region_label")).alias("region"),
                 "indicator_id", F.col("survey_year").alias("to_year"))
        .agg(mean_nonzero(F.col("value")).alias("to_value"))
        .where(F.col("to_value").isNotNull())
    )
    before = Window.partitionBy(*series).orderBy("to_year")
    changes = (
        values.withColumn("from_year", F.lag("to_year").over(before))
        .withColumn("from_value", F.lag("to_value").over(before))
        .where(F.col("from_year").isNotNull())
    )
    violence = (
        latest_rows(events, "country", "admin1", "year", "fatalities")
        .groupBy("country", "admin1", "year")
        .agg(F.count(F.lit(1)).alias("n_events"), F.sum("fatalities").alias("fatalities"))
        .groupBy("country", _region_name(F.col("admin1")).alias("region"), "year")
        .agg(F.sum("n_events").alias("n_events"), F.sum("fatalities").alias("fatalities"))
    )
    within = (F.col("v.year") >= F.col("c.from_year")) & (F.col("v.year") < F.col("c.to_year"))
    same = (F.col("v.country") == F.col("c.country")) & (F.col("v.region") == F.col("c.region"))
    keys = [*series, "from_year", "to_year", "from_value", "to_value"]
    return (
        changes.alias("c").join(violence.alias("v"), same & within, "left")
        .groupBy(*(F.col(f"c.{k}") for k in keys))
        .agg(sum_or_zero(F.col("n_events")).alias("n_events"), sum_or_zero(F.col("fatalities")).alias("fatalities"))
        .select(*keys, (F.col("to_value") - F.col("from_value")).alias("change"), "n_events", "fatalities")
    )


def _sql_region(name: str) -> str:
    return rf"strip_accents(lower(regexp_replace(regexp_replace({name}, '^\.+', ''), '^\s+|\s+$', '', 'g')))"


SCHOOLING_CHANGE_UNDER_CONFLICT_SQL = f"""
WITH {CURRENT_EVENTS_CTE},
m AS (SELECT country_name AS country, {_sql_region('region_label')} AS region, indicator_id, survey_year, avg(value) AS value
      FROM survey_values
      WHERE characteristic_category = 'Region' AND region_label IS NOT NULL AND value <> 0
        AND indicator_id IN {SCHOOLING_INDICATORS}
      GROUP BY ALL),
p AS (SELECT country, region, indicator_id, lag(survey_year) OVER w AS from_year, survey_year AS to_year,
             lag(value) OVER w AS from_value, value AS to_value
      FROM m WINDOW w AS (PARTITION BY country, region, indicator_id ORDER BY survey_year))
SELECT p.*, to_value - from_value AS change, count(e.data_id) AS n_events, coalesce(sum(e.fatalities), 0)::BIGINT AS fatalities
FROM p LEFT JOIN current_events e
  ON e.country = p.country AND {_sql_region('e.admin1')} = p.region AND e.year >= from_year AND e.year < to_year
WHERE from_year IS NOT NULL GROUP BY ALL
"""


def fatality_forecast(events: DataFrame, last_month: dt.date = dt.date(2018, 6, 1)) -> DataFrame:
    """Fatalities of each first-level region for the month after
    ``last_month``, and the forecasts of the 12 months up to it next to what
    happened.

    Deaths come in bursts, so the forecast is the mean of ln(1 + fatalities)
    over the 12 months before, turned back into a number: the constant that
    fits these months best when errors count by ratio. ``baseline`` is their
    plain mean. Both use only events dated before the month they are for."""
    end = F.add_months(F.lit(last_month), 1)
    region = ["country", "admin1"]
    cur = latest_rows(events, *region, "event_date", "fatalities")
    monthly = (
        cur.withColumn("month", F.trunc(event_day(cur), "month")).where(F.col("month") < end)
        .groupBy(*region, "month").agg(sum_or_zero(F.col("fatalities")).alias("deaths"))
    )
    months = F.sequence(F.add_months(end, -24), end, F.expr("interval 1 month"))
    per_region = monthly.groupBy(*region).agg(F.map_from_entries(F.collect_list(F.struct("month", "deaths"))).alias("by_month"))
    filled = per_region.select(*region, F.explode(months).alias("month"), "by_month").select(
        *region, "month", F.coalesce(F.try_element_at("by_month", "month"), F.lit(0)).alias("deaths")
    )
    year_before = Window.partitionBy(*region).orderBy("month").rowsBetween(-12, -1)
    return (
        filled.withColumn("baseline", F.avg("deaths").over(year_before))
        .withColumn("forecast", F.expm1(F.avg(F.log1p("deaths")).over(year_before)))
        .where(F.col("month") >= F.add_months(end, -12))
        .select(*region, "month", F.when(F.col("month") < end, F.col("deaths")).alias("actual"), "baseline", "forecast")
    )


def run_conflict_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return conflict_hotspots(tables.conflict_events(spark, data_dir))


def run_fatalities_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    return fatalities_as_known(tables.conflict_events(spark, data_dir))


def run_schooling_change_under_conflict(spark: SparkSession, data_dir: str) -> DataFrame:
    return schooling_change_under_conflict(tables.survey_values(spark, data_dir), tables.conflict_events(spark, data_dir))


def run_fatality_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return fatality_forecast(tables.conflict_events(spark, data_dir))
