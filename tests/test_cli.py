"""The command line runs queries with parameters and writes results."""

import os

from terrapulse.cli import main, runners


def test_lists_queries():
    names = runners()
    assert "fatality_trend" in names and "refresh_dashboard_tables" in names


def test_runs_a_query_with_parameters(spark, sf0001, scratch_dir, capsys):
    out = os.path.join(scratch_dir, "answer")
    assert main(["run", "vulnerable_regions", "--data", sf0001, "--set", "n=3", "--out", out], spark=spark) == 0
    assert 1 <= spark.read.parquet(out).count()
    assert main(["run", "deadliest_events", "--data", sf0001, "--set", "years=[2012, 2016]", "--show", "3"], spark=spark) == 0
    assert "fatalities" in capsys.readouterr().out
