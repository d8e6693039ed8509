"""Counts for filter choices, and events stored by place."""

import os

from pyspark.sql import functions as F

from terrapulse.operators.dedup import current_events
from terrapulse.plans import choices, windows
from terrapulse.sources import tables
from tests.oracle import assert_same_as_sql


def test_choices_equal_counting_each_anew(spark, sf0001, odd_dir):
    for folder in (sf0001, odd_dir):
        assert_same_as_sql(choices.run_filter_choice_counts(spark, folder), folder, choices.FILTER_CHOICE_COUNTS_SQL)


def test_neighbours_on_the_curve_are_neighbours_on_the_map(spark):
    side = 2**windows.HALVINGS
    cells = spark.range(16).crossJoin(spark.range(16).withColumnRenamed("id", "y")).select(
        ((F.col("id") + 0.5 + side / 2) / side * 360 - 180).alias("lon"), ((F.col("y") + 0.5 + side / 2) / side * 180 - 90).alias("lat"), "id", "y"
    )
    found = sorted((r["key"], r["id"], r["y"]) for r in cells.select(windows.hilbert_key(F.col("lon"), F.col("lat")).alias("key"), "id", "y").collect())
    assert found[-1][0] - found[0][0] == 255
    assert all(abs(a[1] - b[1]) + abs(a[2] - b[2]) == 1 for a, b in zip(found, found[1:]))


def test_windows_read_few_files_and_miss_no_event(spark, sf001, scratch_dir):
    events = tables.conflict_events(spark, sf001)
    folder = os.path.join(scratch_dir, "by_place")
    windows.write_events_by_place(events, folder)
    current = {r["data_id"]: r for r in current_events(events).collect()}
    stored = [spark.read.parquet(f"{folder}/{part}") for part in ("located", "unlocated")]
    assert sorted(r[0] for df in stored for r in df.select("data_id").collect()) == sorted(current)
    assert stored[0].columns == stored[1].columns == events.columns
    files = spark.read.parquet(f"{folder}/files").collect()
    assert max(f["n_events"] for f in files) <= 2 * sum(f["n_events"] for f in files) / 64
    asked = [(1, -5.0, 10.0, 0.0, 15.0), (2, -180.0, -90.0, 180.0, 90.0), (3, 100.0, 0.0, 101.0, 1.0)]
    found = {r[0]: tuple(r)[1:] for r in windows.event_map_windows(
        spark, folder, spark.createDataFrame(asked, "feature_id long, west double, south double, east double, north double")).collect()}
    for i, west, south, east, north in asked:
        inside = [r for r in current.values() if r["longitude"] is not None and r["latitude"] is not None
                  and west <= r["longitude"] <= east and south <= r["latitude"] <= north]
        overlap = [f for f in files if f["west"] <= east and west <= f["east"] and f["south"] <= north and south <= f["north"]]
        assert found[i] == (len(inside), sum(r["fatalities"] or 0 for r in inside), len(overlap))
    rows = windows.run_event_map_windows(spark, sf001).collect()
    assert sum(r["files_read"] for r in rows) <= 8 * len(rows)


def test_events_without_a_place(spark, odd_dir, scratch_dir):
    events = tables.conflict_events(spark, odd_dir).withColumn("latitude", F.lit(None).cast("double"))
    windows.write_events_by_place(events, f"{scratch_dir}/none")
    asked = spark.createDataFrame([(1, -9.0, 9.0, 9.0, 19.0)], "feature_id long, west double, south double, east double, north double")
    assert [tuple(r) for r in windows.event_map_windows(spark, f"{scratch_dir}/none", asked).collect()] == [(1, 0, 0, 0)]
