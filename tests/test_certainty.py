"""Places in a ranking and filled gaps against plain versions."""

import datetime as dt
from itertools import product

import numpy as np
import pytest

from terrapulse.plans import certainty


def test_intervals_equal_all_resamples(spark):
    values = {"A": [1.0, 5.0, 6.0], "B": [3.0, 4.0], "C": [9.0, 9.0], "D": [4.0]}
    rows = [("ED_LITR_W_LIT", "ML", f"..{place}", v) for place, held in values.items() for v in [*held, 0.0, None]]
    rows += [("OTHER", "ML", "A", 1.0), ("ED_LITR_M_LIT", "ML", "A", 7.0), ("ED_LITR_W_LIT", "ML", "E", 0.0)]
    survey = spark.createDataFrame(rows, "indicator_id string, country_code string, region_label string, value double")
    found = {(r["indicator_id"], r["location"]): r for r in certainty.ranking_certainty(survey, n=2).collect()}
    every = {place: [np.mean(draw) for draw in product(held, repeat=len(held))] for place, held in values.items()}
    ranks = {place: [] for place in values}
    for means in product(*every.values()):
        for place, mean in zip(values, means):
            ranks[place].append(1 + sum(other < mean for other in means))
    assert set(found) == {("ED_LITR_W_LIT", f"ML-{p}") for p in values} | {("ED_LITR_M_LIT", "ML-A")}
    for place, of in ranks.items():
        r = found["ED_LITR_W_LIT", f"ML-{place}"]
        assert r["value"] == pytest.approx(np.mean(values[place]))
        assert r["rank"] == 1 + sum(np.mean(v) < np.mean(values[place]) for v in values.values())
        low, high = (np.quantile(of, q, method="inverted_cdf") for q in ([0.02, 0.08], [0.92, 0.98]))
        assert low[0] <= r["rank_low"] <= low[1] and high[0] <= r["rank_high"] <= high[1]
        assert r["in_lowest"] == pytest.approx(np.mean(np.array(of) <= 2), abs=0.05)
    again = certainty.ranking_certainty(survey.orderBy("value").repartition(5), n=2).collect()
    assert {tuple(r) for r in again} == {tuple(r) for r in found.values()}


def test_given_rankings(spark, sf0001):
    rows = certainty.run_ranking_certainty(spark, sf0001).collect()
    assert rows and all(1 <= r["rank_low"] <= r["rank_high"] and 0 <= r["in_lowest"] <= 1 for r in rows)


def _likelihood(years, values, noise, step):
    gaps, change = np.diff(years), np.diff(values)
    spread = step * np.diag(gaps) + noise * (2 * np.eye(len(gaps)) - np.eye(len(gaps), k=1) - np.eye(len(gaps), k=-1))
    return -0.5 * (np.linalg.slogdet(spread)[1] + change @ np.linalg.solve(spread, change))


def test_variances_are_the_likeliest():
    random = np.random.default_rng(9)
    for noise, step in ((0.0, 1.0), (1.0, 0.0), (1.0, 0.1), (0.2, 1.0)) * 3:
        years = np.sort(random.choice(np.arange(1990, 2019), int(random.integers(3, 25)), replace=False))
        level = np.cumsum(random.normal(0, step**0.5, 29))[years - 1990]
        values = 50 + level + random.normal(0, noise**0.5, len(years))
        found = _likelihood(years, values, *certainty.likeliest_variances(years, values))
        grid = np.concatenate([[0.0], np.geomspace(1e-4, 20, 60)])
        assert found >= max(_likelihood(years, values, n, s) for n in grid for s in grid if n + s > 0) - 0.01


def _smoothed(years, values, noise, step):
    """A Kalman filter and smoother, year by year, from a level known to nothing."""
    known = dict(zip(years.tolist(), values.tolist()))
    span = range(int(years[0]), int(years[-1]) + 1)
    mean, variance, ahead, behind = 0.0, 1e9, [], []
    for year in span:
        behind.append((mean, variance))
        if year in known:
            gain = variance / (variance + noise)
            mean, variance = mean + gain * (known[year] - mean), variance * (1 - gain)
        ahead.append((mean, variance))
        variance += step
    result = {}
    later = ahead[-1]
    for i in reversed(range(len(span) - 1)):
        gain = ahead[i][1] / behind[i + 1][1]
        later = ahead[i][0] + gain * (later[0] - behind[i + 1][0]), ahead[i][1] + gain**2 * (later[1] - behind[i + 1][1])
        result[span[i]] = later[0], later[1] + noise
    return [result[y] for y in span if y not in known]


def test_gaps_are_filled_like_a_kalman_smoother():
    years, values = np.array([2000, 2001, 2004, 2005, 2010, 2012]), np.array([5.0, 6.0, 5.5, 8.0, 7.0, 7.5])
    for noise, step in ((0.5, 0.3), (1e-6, 2.0), (1.0, 1e-6)):
        missing, expected, variance = certainty.fill_gaps(years, values, noise, step)
        assert missing.tolist() == [2002, 2003, 2006, 2007, 2008, 2009, 2011]
        assert np.allclose(np.stack([expected, variance], axis=1), _smoothed(years, values, noise, step), atol=1e-4)


def test_known_years_stay_and_short_series_have_no_estimate(spark):
    held = {"long": {2000: 5.0, 2001: 7.0, 2003: 6.0, 2005: 0.0}, "flat": {2000: 2.0, 2001: 2.0, 2003: 2.0}, "short": {2000: 1.0, 2002: 2.0}, "none": {2000: None}}
    rows = [(s, dt.date(y, 1, 1), v) for s, known in held.items() for y, v in known.items()] * 2
    series = spark.createDataFrame(rows, "series_code string, period date, value double")
    found = {(r[0], r[1]): tuple(r)[2:] for r in certainty.series_gaps_filled(series).collect()}
    assert set(found) == {(s, y) for s in ("long", "flat") for y in range(2000, 2004)} | {("short", y) for y in (2000, 2001, 2002)}
    assert found["long", 2001][:3] == (7.0, 7.0, 0.0) and found["long", 2002][0] is None and found["long", 2002][2] > 0
    assert found["flat", 2002] == (None, 2.0, 0.0, 0.0, 0.0)
    assert found["short", 2000] == (1.0, 1.0, 0.0, None, None) and found["short", 2001] == (None,) * 5
