"""Estimates of what recent figures will come to, and of wrong event types."""

import datetime as dt
import math

from pyspark.sql import functions as F

from terrapulse.plans import miscoded, nowcast
from terrapulse.sources import tables
from tests.oracle import assert_same_as_sql


def test_known_and_final_figures_match_sql(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same_as_sql(nowcast.run_fatality_nowcast(spark, folder).drop("estimate"), folder, nowcast.KNOWN_AND_FINAL_FATALITIES_SQL)


def test_estimates_beat_known_figures_and_ignore_later_uploads(spark, sf001):
    deliveries = tables.conflict_events(spark, sf001)
    rows = nowcast.fatality_nowcast(deliveries).collect()

    def error(column):
        return sum((math.log1p(r[column]) - math.log1p(r.final)) ** 2 for r in rows)

    assert error("estimate") < error("known")
    assert all(r.estimate >= 0 and math.isfinite(r.estimate) for r in rows)
    cut = dt.date(2016, 7, 1)
    # Later versions with other countries, dates and figures, made up for the test.
    later = deliveries.where(F.col("upload_ts") < F.lit(cut)).select("data_id", "country", "event_date", "fatalities", "upload_ts")
    invented = spark.createDataFrame(
        [(1, "Chad", "3 May 2016", 900, dt.datetime(2016, 7, 1)), (-5, "Nowhere", "1/1/2009", 7, dt.datetime(2017, 1, 1))], later.schema
    )
    again = {(r.country, r.as_of, r.month): r.estimate for r in nowcast.fatality_nowcast(later.union(invented)).collect()}
    early = [r for r in rows if r.as_of <= cut]
    assert early and all(math.isclose(r.estimate, again[r.country, r.as_of, r.month], abs_tol=1e-9) for r in early)


def test_nowcast_of_an_empty_table(spark, sf0001):
    assert nowcast.fatality_nowcast(tables.conflict_events(spark, sf0001).limit(0)).count() == 0


def test_wrong_types_are_found_and_own_types_have_no_say(spark, sf001):
    events = tables.conflict_events(spark, sf001)
    right = {r.data_id: r for r in miscoded.miscoded_events(events).collect()}
    assert sum(not r.miscoded for r in right.values()) >= 0.9 * len(right)
    # One event in a hundred gets a type that it doesn't have.
    wrong = F.xxhash64("data_id") % 100 == 0
    other = F.when(F.lower("event_type").contains("violence"), F.lit(" Riots/PROTESTS ")).otherwise(F.lit("Violence against civilians"))
    found = {r.data_id: r for r in miscoded.miscoded_events(events.withColumn("event_type", F.when(wrong, other).otherwise(F.col("event_type")))).collect()}
    changed = [i for i in found if found[i].event_type != right[i].event_type]
    assert len(changed) > 20 and sum(found[i].miscoded for i in changed) >= 0.8 * len(changed)
    one = changed[0]
    alone = F.when(F.col("data_id") == one, F.lit("remote violence")).otherwise(F.col("event_type"))
    assert {r.data_id: r for r in miscoded.miscoded_events(events.withColumn("event_type", alone)).collect()}[one].suggested_type == right[one].suggested_type


def test_types_of_odd_notes(spark):
    # Notes made up for the test.
    notes = [("Mine exploded", "Remote "), ("mine exploded", "remote"), ("", "remote"), (None, "remote"), ("12 !", "remote"), ("Été", None)]
    events = spark.createDataFrame(
        [(i, t, n, dt.datetime(2015, 1, 1)) for i, (n, t) in enumerate(notes)], "data_id long, event_type string, notes string, upload_ts timestamp"
    )
    rows = sorted(tuple(r) for r in miscoded.miscoded_events(events).collect())
    assert rows == [(0, "remote", "remote", False), (1, "remote", "remote", False), (5, None, "remote", False)]
    untyped = miscoded.miscoded_events(events.where("event_type is null"))
    assert [tuple(r) for r in untyped.collect()] == [(5, None, None, False)]
    assert miscoded.miscoded_events(events.limit(0)).count() == 0
