"""Events reported several times under different ids."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.functions.sqltext import CURRENT_EVENTS_CTE, day_first_date
from terrapulse.operators.components import connected_components
from terrapulse.operators.dedup import latest_rows
from terrapulse.plans.conflict import event_day
from terrapulse.sources import tables
from terrapulse.sources.sinks import run_folder, write_prepared

EARTH_RADIUS_KM = 6371.0


def _km_apart(a: str, b: str) -> Column:
    """Great-circle distance of two joined tables' places."""
    lat_a, lat_b = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    lon_a, lon_b = F.radians(f"{a}.longitude"), F.radians(f"{b}.longitude")
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def near_places(places: DataFrame, same: list[str], within_km: float) -> DataFrame:
    """Pairs of ``first_id`` whose places agree in the ``same`` columns and lie
    at most ``within_km`` apart, each pair once.

    Places meet in bands of latitude of that height, their own and the next
    one, so that distant places aren't compared."""
    height = within_km / (EARTH_RADIUS_KM * math.pi / 180) * 1.000001
    banded = places.withColumn("band", F.floor(F.col("latitude") / height))
    here = banded.withColumn("meets", F.explode(F.array(F.col("band"), F.col("band") + 1))).alias("a")
    there = banded.alias("b")
    agree = reduce(and_, (F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in same))
    once = (F.col("a.band") < F.col("b.band")) | (F.col("a.first_id") < F.col("b.first_id"))
    return here.join(there, agree & (F.col("a.meets") == F.col("b.band")) & once & (_km_apart("a", "b") <= within_km)).select(
        F.col("a.first_id").alias("one_id"), F.col("b.first_id").alias("other_id")
    )


def _side(actor: str) -> Column:
    return F.lower(F.trim(F.col(actor)))


def merge_duplicate_reports(events: DataFrame, within_km: float = 10.0) -> DataFrame:
    """One row per incident: current events of one country, date and pair of
    actors, in either order, that lie within ``within_km`` of each other,
    directly or through others.

    ``incident_id`` is the smallest data_id. ``fatalities`` is the highest
    count reported and ``fatalities_summed`` what the reports add up to; both
    are null if no report has a count. Events without a readable date or
    without a position (0, 0 counts as none) stand alone.

    Reports from one place are merged first, and the places are written to the
    shared checkpoint folder. Places that share country, date and actors are
    linked if they are near, and links are followed to their ends."""
    current = latest_rows(
        events, "data_id", "country", "event_date", "actor1", "actor2", "latitude", "longitude", "fatalities"
    )
    dated = current.withColumn("event_date", event_day(current))
    nowhere = (F.col("latitude") == 0) & (F.col("longitude") == 0)
    placed = F.col("event_date").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~nowhere
    same = ["country", "event_date", "actors"]
    reports = dated.select(
        "country", "event_date", "latitude", "longitude", "data_id", "fatalities",
        F.array_sort(F.array(_side("actor1"), _side("actor2"))).alias("actors"),
        F.when(~placed, F.col("data_id")).alias("alone"),
    )
    places = reports.groupBy(*same, "latitude", "longitude", "alone").agg(
        F.min("data_id").alias("first_id"),
        F.count(F.lit(1)).alias("n_reports"),
        F.max("fatalities").alias("fatalities"),
        F.sum("fatalities").alias("fatalities_summed"),
    )
    folder = run_folder(events.sparkSession, "reported_places")
    write_prepared(places, folder)
    places = events.sparkSession.read.parquet(folder)
    links = near_places(places.where("alone IS NULL").select(*same, "latitude", "longitude", "first_id"), same, within_km)
    joined = connected_components(links).select(F.col("node").alias("first_id"), F.col("group").alias("incident_id"))
    return (
        places.join(joined, "first_id", "left")
        .groupBy(F.coalesce("incident_id", "first_id").alias("incident_id"), "country", "event_date")
        .agg(
            F.sum("n_reports").alias("n_reports"),
            F.max("fatalities").alias("fatalities"),
            F.sum("fatalities_summed").alias("fatalities_summed"),
        )
    )


MERGE_DUPLICATE_REPORTS_SQL = f"""
WITH RECURSIVE {CURRENT_EVENTS_CTE},
e AS (SELECT data_id, country, {day_first_date('event_date')} AS day, fatalities,
        radians(latitude) AS lat, radians(longitude) AS lon,
        list_sort([coalesce('=' || lower(trim(actor1)), ''), coalesce('=' || lower(trim(actor2)), '')]) AS sides
      FROM current_events),
links AS (SELECT a.data_id AS a, b.data_id AS b FROM e a JOIN e b
          ON a.country = b.country AND a.day = b.day AND a.sides = b.sides AND a.data_id <> b.data_id
          WHERE NOT (a.lat = 0 AND a.lon = 0) AND NOT (b.lat = 0 AND b.lon = 0)
            AND 2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1, pow(sin((a.lat - b.lat) / 2), 2)
                + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) <= 10),
reached AS (SELECT data_id AS a, data_id AS b FROM e
            UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
i AS (SELECT a AS data_id, min(b) AS incident_id FROM reached GROUP BY a)
SELECT incident_id, country, day AS event_date, count(*) AS n_reports, max(fatalities) AS fatalities,
       sum(fatalities)::BIGINT AS fatalities_summed
FROM e JOIN i USING (data_id) GROUP BY incident_id, country, day
"""


def run_merge_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_duplicate_reports(tables.conflict_events(spark, data_dir))
