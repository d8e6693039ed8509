"""Laws that tie queries together, and invariances of the aggregates."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from terrapulse.operators.aggregates import mean_nonzero
from terrapulse.operators.dedup import current_events
from terrapulse.plans import conflict as C
from terrapulse.plans import survey as S
from terrapulse.sources import tables


@pytest.fixture(params=["sf001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_fatality_totals_agree(spark, folder):
    ev = tables.conflict_events(spark, folder)
    headline = C.conflict_headlines(ev).first().total_fatalities
    trend = C.fatality_trend(ev).agg(F.sum("fatalities")).first()[0]
    distribution = C.fatality_distribution(ev).agg(F.sum("fatalities")).first()[0]
    by_admin = C.fatalities_by_admin_year(ev).agg(F.sum("fatalities")).first()[0]
    assert headline == trend == distribution == by_admin


def test_cells_count_every_located_event(spark, folder):
    ev = tables.conflict_events(spark, folder)
    located = current_events(ev).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).count()
    for zoom in (0, 4, 9):
        assert C.event_clusters(ev, zoom).agg(F.sum("n_events")).first()[0] == located


def test_hierarchy_parents_sum_children(spark, folder):
    df = S.indicator_hierarchy(tables.survey_values(spark, folder))
    parents = {r.country_name: r.value for r in df.where("level = 'country'").collect()}
    children = {}
    for r in df.where("level = 'location'").collect():
        children[r.country_name] = children.get(r.country_name, 0.0) + r.value
    assert parents.keys() == children.keys()
    for k in parents:
        assert abs(parents[k] - children[k]) < 1e-6


def test_repartitioning_changes_nothing(spark, folder):
    ev = tables.conflict_events(spark, folder)

    def rows(df):
        return sorted(map(str, df.collect()))

    assert rows(C.fatality_trend(ev)) == rows(C.fatality_trend(ev.repartition(7, "country")))
    assert rows(C.deadliest_locations(ev)) == rows(C.deadliest_locations(ev.repartition(5)))


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=8),
    st.integers(min_value=0, max_value=4),
    st.integers(min_value=0, max_value=4),
)
def test_zeros_and_nulls_leave_the_mean_unchanged(spark, values, zeros, nulls):
    base = spark.createDataFrame([(v,) for v in values], "v double")
    padded = base.union(spark.createDataFrame([(0.0,)] * zeros + [(None,)] * nulls, "v double"))
    a = base.agg(mean_nonzero(F.col("v"))).first()[0]
    b = padded.agg(mean_nonzero(F.col("v"))).first()[0]
    assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(a))
