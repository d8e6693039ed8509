"""Write jobs, the upsert laws and the streaming jobs.

Delivery files for the streams are cut from the event table by the tests
themselves, in shuffled order and uneven sizes.
"""

import os
import random

import pytest
from pyspark.sql import functions as F

from terrapulse.plans import prepare as P
from terrapulse.plans import streams as ST
from terrapulse.sources import tables
from terrapulse.streaming.events import current_table, merge_events, upsert_delivery
from terrapulse.streaming.jobs import current_events_stream, delivery_stream, newest_events, newest_versions_stream
from tests.oracle import assert_same_as_sql


@pytest.mark.parametrize(
    "run,sql",
    [
        (P.run_prepare_survey_table, "PREPARE_SURVEY_SQL"),
        (P.run_prepare_survey_map_table, "PREPARE_SURVEY_MAP_SQL"),
        (P.run_prepare_series_tables, "PREPARE_SERIES_SQL"),
        (P.run_risk_score_table, "INGEST_RISK_WORKBOOKS_SQL"),
        (P.run_risk_map_table, "PREPARE_RISK_MAP_SQL"),
    ],
    ids=["survey", "survey_map", "series", "risk_scores", "risk_map"],
)
def test_written_tables_match_sql(spark, odd_dir, run, sql):
    from terrapulse.plans import risk, series, survey

    statement = next(getattr(m, sql) for m in (survey, series, risk) if hasattr(m, sql))
    assert_same_as_sql(run(spark, odd_dir), odd_dir, statement)


def test_ingest_conflict_events_matches_sql(spark, sf001):
    assert_same_as_sql(P.run_ingest_conflict_events(spark, sf001), sf001, P.INGEST_CONFLICT_EVENTS_SQL)


def test_ingest_writes_year_partitions_and_reports(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "events")
    report = P.ingest_conflict_events(spark, tables.table_path(sf001, "conflict_events"), out)
    folders = sorted(d for d in os.listdir(out) if d.startswith("year="))
    assert "year=__HIVE_DEFAULT_PARTITION__" in folders or all(d != "year=" for d in folders)
    assert report["unparsed_dates"] == spark.read.parquet(out).where(F.col("event_date").isNull()).count()
    assert report["rows"] == spark.read.parquet(out).count()


def test_upsert_matches_sql(spark, sf001):
    assert_same_as_sql(P.run_upsert_conflict_events(spark, sf001), sf001, P.UPSERT_CONFLICT_EVENTS_SQL)


def test_ingest_boundaries_matches_sql(spark, odd_dir):
    assert_same_as_sql(P.run_ingest_boundaries(spark, odd_dir), odd_dir, P.INGEST_BOUNDARIES_SQL)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_upsert_laws(spark, odd_dir, scratch_dir):
    events = tables.conflict_events(spark, odd_dir)
    once = _rows(merge_events(None, events))
    parts = events.randomSplit([0.2, 0.5, 0.3], seed=7)
    # In any order, and the first delivery twice.
    folder = None
    for step, i in enumerate([2, 0, 1, 2]):
        base, folder = folder, os.path.join(scratch_dir, f"current{step}")
        upsert_delivery(spark, parts[i], folder, base)
    assert _rows(current_table(spark, folder)) == once == _rows(spark.read.parquet(folder))


def _write_deliveries(spark, data_dir, folder, n_files, seed):
    """Cut the event table into shuffled delivery files of uneven size."""
    rows = tables.conflict_events(spark, data_dir).withColumn("__r", F.rand(seed))
    rng = random.Random(seed)
    cuts = sorted(rng.random() for _ in range(n_files - 1))
    bounds = [0.0] + cuts + [1.0]
    os.makedirs(folder, exist_ok=True)
    names = []
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = rows.where((F.col("__r") >= lo) & (F.col("__r") < hi)).drop("__r")
        name = os.path.join(folder, f"part{i:03d}")
        part.coalesce(1).write.mode("overwrite").parquet(name)
        names.append(name)
    return names


def _move_files(spark, sources, dest):
    """Place the parquet files of the delivery folders into the stream source."""
    os.makedirs(dest, exist_ok=True)
    for src in sources:
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(dest, os.path.basename(src) + "-" + f))


def test_streams_with_restart_equal_one_merge(spark, odd_dir, scratch_dir):
    staged = _write_deliveries(spark, odd_dir, os.path.join(scratch_dir, "staged"), 6, seed=11)
    source = os.path.join(scratch_dir, "source")
    table, totals = os.path.join(scratch_dir, "current"), os.path.join(scratch_dir, "totals")
    for files, per_batch in ((staged[:3], 1), (staged[3:], 2)):
        _move_files(spark, files, source)
        deliveries = delivery_stream(spark, source, max_files=per_batch)
        current_events_stream(deliveries, table, f"{table}-progress").awaitTermination()
        newest_versions_stream(deliveries, totals, f"{totals}-progress").awaitTermination()
    expected = merge_events(None, tables.conflict_events(spark, odd_dir))
    assert _rows(current_table(spark, table)) == _rows(expected)
    assert _rows(ST.trend_table(newest_events(spark, totals))) == _rows(ST.trend_table(expected))
    assert spark.read.parquet(f"{totals}/events").select("batch").distinct().count() == 5


def test_stream_query_matches_sql(spark, sf001):
    assert_same_as_sql(ST.run_stream_conflict_events(spark, sf001), sf001, P.UPSERT_CONFLICT_EVENTS_SQL)


def test_streaming_trend_matches_sql(spark, sf001):
    assert_same_as_sql(ST.run_streaming_fatality_trend(spark, sf001), sf001, ST.STREAMING_FATALITY_TREND_SQL)


def test_weekly_alerts_match_sql(spark, sf001):
    assert_same_as_sql(ST.run_weekly_fatality_alerts(spark, sf001), sf001, ST.WEEKLY_FATALITY_ALERTS_SQL)


def test_refresh_writes_every_table(spark, sf0001, scratch_dir):
    summary = {r.table: r.n_rows for r in P.refresh_dashboard_tables(spark, sf0001, os.path.join(scratch_dir, "p")).collect()}
    for name in ("conflict_events", "current_events", "survey", "survey_map", "series", "risk_scores",
                 "boundaries", "risk_map", "vulnerability"):
        assert summary[name] > 0, name


def test_weekly_updates_raise_and_withdraw_alerts(spark, scratch_dir):
    # Events made up for the test: one region, one week, revised twice.
    from terrapulse.sources.schemas import CONFLICT_EVENTS
    import datetime as dt

    def event(data_id, fatalities, uploaded):
        row = {f.name: None for f in CONFLICT_EVENTS.fields}
        row.update(data_id=data_id, event_date="06/01/2015", year=2015, event_type="Battles", country="Mali",
                   admin1="Kidal", fatalities=fatalities, upload_ts=dt.datetime(2016, 1, uploaded))
        return tuple(row[f.name] for f in CONFLICT_EVENTS.fields)

    batches = [
        [event(1, 4, 1), event(2, 4, 1)],
        [event(2, 9, 2)],
        [event(1, 0, 3), event(2, 9, 1)],
    ]
    source, folder = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "weekly")
    for rows in batches:
        spark.createDataFrame(rows, CONFLICT_EVENTS).coalesce(1).write.mode("append").parquet(source)
        newest_versions_stream(delivery_stream(spark, source), folder, f"{folder}-progress", threshold=10).awaitTermination()
    updates = spark.read.parquet(f"{folder}/alerts").orderBy("batch").collect()
    assert [(u.fatalities, u.n_events, u.alert) for u in updates] == [(8, 2, False), (13, 2, True), (9, 2, False)]
    assert updates[0].week_start == dt.date(2015, 1, 5)


def test_ingest_from_csv_deliveries(spark, odd_dir, scratch_dir):
    src = os.path.join(scratch_dir, "csv")
    tables.conflict_events(spark, odd_dir).write.option("header", True).option("escape", '"').csv(src)
    out = os.path.join(scratch_dir, "events")
    report = P.ingest_conflict_events(spark, src, out, fmt="csv")
    from_parquet = os.path.join(scratch_dir, "events_pq")
    expected = P.ingest_conflict_events(spark, tables.table_path(odd_dir, "conflict_events"), from_parquet)
    assert report["rows"] == expected["rows"]
    assert report["unparsed_dates"] == expected["unparsed_dates"]
