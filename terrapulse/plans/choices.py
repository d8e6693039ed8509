"""Event and place counts for every choice of country, event type and years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapulse.functions.sqltext import CURRENT_EVENTS_CTE
from terrapulse.operators.dedup import latest_rows
from terrapulse.sources import tables
from terrapulse.sources.sinks import run_folder, write_prepared

PLACE = ("country", "admin1", "admin2", "location")


def summarise_choices(events: DataFrame) -> DataFrame:
    """Counts from which every choice can be answered exactly: per country and
    event type (null for all of them), ``year`` and ``last_year``, the number
    of places with events in that year whose latest earlier year with any was
    ``last_year`` (null if none), and the number of these events.

    A place in a span of years then counts once, in its first year there: the
    one whose ``last_year`` lies before the span. Counts of places add up
    that way, as counts of events do, and need no estimate. The table grows
    with countries, types and pairs of years, not with events."""
    of_place = latest_rows(events, "data_id", "year", "event_type", *PLACE).where(F.col("year").isNotNull()).groupBy(
        "year", "event_type", F.struct(*PLACE).alias("place")
    ).agg(F.count(F.lit(1)).alias("n_events"))
    nothing = F.lit(None).cast("string")
    country, kind = F.col("place.country"), F.col("event_type")
    scopes = F.array(*(F.struct(c.alias("country"), k.alias("event_type")) for c in (country, nothing) for k in (kind, nothing)))
    # A row without a country or type belongs to the choices of all only.
    by_scope = of_place.select("year", "place", "n_events", F.explode(F.array_distinct(scopes)).alias("scope")).groupBy(
        "scope", "place", "year"
    ).agg(F.sum("n_events").alias("n_events"))
    earlier = Window.partitionBy("scope", "place").orderBy("year")
    return by_scope.withColumn("last_year", F.lag("year").over(earlier)).groupBy("scope", "year", "last_year").agg(
        F.count(F.lit(1)).alias("n_places"), F.sum("n_events").alias("n_events")
    ).select("scope.*", "year", "last_year", "n_places", "n_events")


def filter_choice_counts(summary: DataFrame) -> DataFrame:
    """For every choice that matches an event: ``n_events``, the ``n_places``
    they happened at, and ``n_new_places``, those without such an event before
    ``from_year``. A choice is a country and an event type (null for all) and
    two of the years with events. All counts are exact."""
    years = summary.agg(F.collect_set("year")).scalar()
    spans = (
        summary.withColumn("from_year", F.explode(years))
        .where(F.col("from_year") <= F.col("year"))
        .withColumn("to_year", F.explode(years))
        .where(F.col("to_year") >= F.col("year"))
    )
    first, new = F.coalesce(F.col("last_year") < F.col("from_year"), F.lit(True)), F.col("last_year").isNull()
    return spans.groupBy("country", "event_type", "from_year", "to_year").agg(
        F.sum("n_events").alias("n_events"),
        F.coalesce(F.sum(F.when(first, F.col("n_places"))), F.lit(0)).alias("n_places"),
        F.coalesce(F.sum(F.when(new, F.col("n_places"))), F.lit(0)).alias("n_new_places"),
    )


#: Every choice counts its events and places anew.
FILTER_CHOICE_COUNTS_SQL = f"""
WITH {CURRENT_EVENTS_CTE},
e AS (SELECT year, country, event_type, (country, admin1, admin2, location) AS place FROM current_events WHERE year IS NOT NULL),
y AS (SELECT DISTINCT year FROM e),
s AS (SELECT DISTINCT country, event_type FROM e UNION SELECT DISTINCT country, NULL FROM e
      UNION SELECT NULL, event_type FROM e UNION SELECT NULL, NULL),
c AS (SELECT s.*, a.year AS from_year, b.year AS to_year FROM s CROSS JOIN y a JOIN y b ON a.year <= b.year),
m AS (SELECT c.*, e.year, e.place FROM c JOIN e ON e.year <= c.to_year AND coalesce(e.country = c.country, c.country IS NULL)
        AND coalesce(e.event_type = c.event_type, c.event_type IS NULL)),
p AS (SELECT country, event_type, from_year, to_year, place, min(year) AS first_year, count(*) FILTER (year >= from_year) AS n
      FROM m GROUP BY ALL)
SELECT country, event_type, from_year, to_year, sum(n)::BIGINT AS n_events, count(*) FILTER (n > 0) AS n_places,
       count(*) FILTER (first_year >= from_year) AS n_new_places
FROM p GROUP BY ALL HAVING sum(n) > 0
"""


def run_filter_choice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "choice_summary")
    write_prepared(summarise_choices(tables.conflict_events(spark, data_dir)), folder)
    return filter_choice_counts(spark.read.parquet(folder))
