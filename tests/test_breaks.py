"""Shifts in the level of violence against a search over all ways to cut."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from terrapulse.plans import breaks


def _every_way(x, shortest):
    """The cheapest of all ways to cut a series; of equal ones the first with fewest spells."""
    n = len(x)
    penalty = sum((b - a) ** 2 for a, b in zip(x, x[1:])) / (n - 1) * np.log(n)
    ways = []
    for cuts in (c for k in range(n // shortest) for c in combinations(range(1, n), k)):
        spells = list(zip([0, *cuts], [*cuts, n]))
        if all(b - a >= shortest for a, b in spells):
            ways.append((sum(((x[a:b] - x[a:b].mean()) ** 2).sum() + penalty for a, b in spells), [a for a, _ in spells]))
    least = min(cost for cost, _ in ways)
    return min((starts for cost, starts in ways if cost <= least + breaks.EQUAL_COST), key=lambda s: (len(s), s))


def test_spells_equal_an_exhaustive_search():
    random = np.random.default_rng(6)
    several = 0
    for i in range(120):
        n, shortest = int(random.integers(4, 15)), int(random.integers(1, 4))
        x = random.integers(0, 3, n).astype(float) if i % 3 == 0 else random.normal(0, 0.3, n) + 3 * (np.arange(n) // 5 % 2)
        found = breaks.spell_starts(x, shortest)
        assert found == _every_way(x, shortest)
        several += len(found) > 1
    assert several > 20
    assert breaks.spell_starts(np.zeros(40), 6) == [0] and breaks.spell_starts(np.array([1.0, 9.0]), 6) == [0]


def test_giving_up_starts_changes_nothing_in_long_series():
    random = np.random.default_rng(1)
    x = random.normal(0, 0.5, 400) + 4 * (np.arange(400) // 40 % 2)
    assert breaks.spell_starts(x, 6) == pytest.approx(list(range(0, 400, 40)), abs=2)


def test_months_levels_and_changes(spark):
    # Events made up for the test: calm until July 2014, then ten deaths a month in two events.
    rows = [(i, f"{1 + i % 28}/{m:02}/{y}", "A", 5) for i, (y, m) in enumerate([(y, m) for y in (2014, 2015) for m in range(1, 13) if (y, m) >= (2014, 7)] * 2)]
    rows += [(100, "1 January 2014", "A", None), (101, "1 January 2013", "B", 9), (102, "31/02/2014", "C", 9), (103, "5 May 2014", "D", None)]
    events = spark.createDataFrame([(i, d, "Mali", a, f, dt.datetime(2016, 1, 1)) for i, d, a, f in rows],
                                   "data_id long, event_date string, country string, admin1 string, fatalities long, upload_ts timestamp")
    found = sorted(tuple(r)[1:] for r in breaks.violence_breaks(events, "2014-01-01", "2015-12-01").collect())
    level = pytest.approx(np.log(11))
    assert found == [
        ("A", dt.date(2014, 1, 1), dt.date(2014, 6, 1), 0, 0.0, None), ("A", dt.date(2014, 7, 1), dt.date(2015, 12, 1), 180, level, level),
        ("D", dt.date(2014, 1, 1), dt.date(2015, 12, 1), 0, 0.0, None),
    ]


def test_given_regions_are_covered_without_gaps(spark, sf0001):
    by_region = {}
    for r in sorted(breaks.run_violence_breaks(spark, sf0001).collect()):
        by_region.setdefault((r["country"], r["admin1"]), []).append(r)
    assert by_region
    for spells in by_region.values():
        assert spells[0]["from_month"] == dt.date(2010, 1, 1) and spells[-1]["to_month"] == dt.date(2018, 6, 1)
        assert all((b["from_month"] - a["to_month"]).days in (28, 29, 30, 31) for a, b in zip(spells, spells[1:]))
        assert all(b["change"] == pytest.approx(b["level"] - a["level"]) for a, b in zip(spells, spells[1:]))
