"""Every query runs over the small tables with nulls, repeated rows and
repeated keys, and returns stable columns."""

import pytest

from terrapulse.plans import bundle, conflict, crossdomain, incidents, miscoded, prepare, risk, series, streams, survey, trends

RUNNERS = [
    getattr(module, name)
    for module in (conflict, survey, series, risk, crossdomain, prepare, streams, trends, incidents, miscoded, bundle)
    for name in sorted(dir(module))
    if name.startswith("run_") and getattr(getattr(module, name), "__module__", "") == module.__name__
]


@pytest.mark.parametrize("run", RUNNERS, ids=[f"{r.__module__.rsplit('.', 1)[1]}.{r.__name__}" for r in RUNNERS])
def test_runs_on_odd_rows(spark, odd_dir, run):
    df = run(spark, odd_dir)
    first = df.columns
    assert df.count() >= 0
    assert run(spark, odd_dir).columns == first
