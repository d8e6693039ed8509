"""Streaming queries: each runs its stream over the delivery folder until all
available files are processed, then returns the table it maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.functions.sqltext import CURRENT_EVENTS_CTE, day_first_date
from terrapulse.operators.aggregates import sum_or_zero
from terrapulse.sources.sinks import run_folder
from terrapulse.streaming.events import EVENT_COLUMNS, current_table
from terrapulse.streaming.jobs import current_events_stream, delivery_stream, newest_events, newest_versions_stream, weekly_totals

#: The event table, be it one file or a folder of part files.
EVENTS = "conflict_events*.parquet"
#: Files that one micro-batch takes at most; later batches take the others.
FILES_PER_BATCH = 200


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_stream(spark, f"{data_dir}/{EVENTS}", max_files=FILES_PER_BATCH)


def trend_table(events: DataFrame) -> DataFrame:
    """Fatalities per (year, event_type) pair that has current events."""
    return events.groupBy("year", "event_type").agg(sum_or_zero(F.col("fatalities")).alias("fatalities"))


def run_stream_conflict_events(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "stream_conflict_events")
    current_events_stream(_deliveries(spark, data_dir), f"{run}/events", f"{run}/checkpoint").awaitTermination()
    return current_table(spark, f"{run}/events").select(*EVENT_COLUMNS)


def run_streaming_fatality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "streaming_fatality_trend")
    newest_versions_stream(_deliveries(spark, data_dir), run, f"{run}/checkpoint").awaitTermination()
    return trend_table(newest_events(spark, run))


def run_weekly_fatality_alerts(spark: SparkSession, data_dir: str, threshold: int = 10) -> DataFrame:
    run = run_folder(spark, "weekly_fatality_alerts")
    newest_versions_stream(_deliveries(spark, data_dir), run, f"{run}/checkpoint", threshold=threshold).awaitTermination()
    return weekly_totals(newest_events(spark, run)).where(F.col("fatalities") > threshold)


STREAMING_FATALITY_TREND_SQL = f"""
WITH {CURRENT_EVENTS_CTE}
SELECT year, event_type, coalesce(sum(fatalities), 0)::BIGINT AS fatalities FROM current_events GROUP BY ALL
"""

WEEKLY_FATALITY_ALERTS_SQL = f"""
WITH {CURRENT_EVENTS_CTE},
d AS (SELECT country, admin1, CAST(date_trunc('week', {day_first_date('event_date')}) AS DATE) AS week_start,
             fatalities FROM current_events)
SELECT country, admin1, week_start, coalesce(sum(fatalities), 0)::BIGINT AS fatalities, count(*) AS n_events
FROM d WHERE week_start IS NOT NULL GROUP BY ALL HAVING coalesce(sum(fatalities), 0) > 10
"""
