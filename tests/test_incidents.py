"""Merging events reported under several ids."""

import datetime as dt

from terrapulse.plans import incidents
from tests.oracle import assert_same_as_sql


def test_matches_sql(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same_as_sql(
            incidents.run_merge_duplicate_reports(spark, folder), folder, incidents.MERGE_DUPLICATE_REPORTS_SQL
        )


def test_chains_sides_and_reports_that_stand_alone(spark):
    # Reports made up for the test; 0.08 degrees of latitude are about 8.9 km.
    stamp = dt.datetime(2015, 1, 1)
    rows = [
        (5, "1 May 2014", "Army", "Group", 10.00, 2.0, 3),
        (4, "01/05/2014", "group ", "ARMY", 10.08, 2.0, None),
        (9, "1 May 2014", "Army", "Group", 10.16, 2.0, 7),
        (6, "1 May 2014", "Army", "Group", 10.30, 2.0, None),
        (7, "1 May 2014", "Army", None, 10.00, 2.0, 1),
        (8, "1 May 2014", None, "Army", 10.00, 2.0, 1),
        (1, "no date", "Army", "Group", 10.00, 2.0, 1),
        (2, "1 May 2014", "Army", "Group", 0.0, 0.0, 1),
        (3, "1 May 2014", "Army", "Group", 0.0, 0.0, 1),
        (10, "1 May 2014", "Army", "Group", None, 2.0, 1),
    ]
    columns = "data_id long, event_date string, actor1 string, actor2 string, latitude double, longitude double, fatalities long"
    events = spark.createDataFrame(rows, columns).selectExpr("*", "'Mali' AS country", f"timestamp'{stamp}' AS upload_ts")
    got = {r.incident_id: (r.n_reports, r.fatalities, r.fatalities_summed) for r in incidents.merge_duplicate_reports(events).collect()}
    assert got == {
        4: (3, 7, 10), 6: (1, None, None), 7: (2, 1, 2), 1: (1, 1, 1), 2: (1, 1, 1), 3: (1, 1, 1), 10: (1, 1, 1)
    }
