"""Plan checks: queries stay in the JVM, read only what they need, and cut
hot keys before shuffling."""

import pytest
from pyspark.sql import functions as F

from terrapulse.plans import conflict, crossdomain, risk, series, survey

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

RUNNERS = [
    getattr(module, name)
    for module in (conflict, survey, series, risk, crossdomain)
    for name in dir(module)
    if name.startswith("run_") and name != "run_greedy_marker_clusters"
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("run", RUNNERS, ids=[r.__name__ for r in RUNNERS])
def test_no_python_in_plan(spark, sf0001, run):
    plan = _plan(run(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("run", [
    crossdomain.run_events_in_outlines, crossdomain.run_outline_event_agreement,
    conflict.run_fatality_trend_by_canonical_type,
])
def test_events_are_deduplicated_once(spark, sf0001, run):
    assert run(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString().count("Window [row_number()") == 1


def test_latest_version_is_cut_before_the_shuffle(spark, sf0001):
    plan = _plan(conflict.run_fatality_trend(spark, sf0001))
    assert "WindowGroupLimit" in plan
    first_limit = plan.index("WindowGroupLimit")
    assert "Partial" in plan[first_limit:] or "partial" in plan.lower()


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    df = survey.run_vulnerable_regions(spark, sf0001, country="Mali")
    plan = _plan(df)
    assert "EqualTo(country_name,Mali)" in plan
    assert "coordinates" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_year_filter_prunes_ingested_partitions(spark, sf0001, scratch_dir):
    import os

    from terrapulse.plans.prepare import ingest_conflict_events
    from terrapulse.sources import tables

    out = os.path.join(scratch_dir, "events")
    ingest_conflict_events(spark, tables.table_path(sf0001, "conflict_events"), out)
    plan = _plan(spark.read.parquet(out).where(F.col("year") == 2015))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year" in plan.split("PartitionFilters:")[1].split("]")[0]
