"""How sure regional rankings and national series are: places in a ranking
with an interval, and missing years with a margin."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from terrapulse.constants import LISTED_INDICATORS
from terrapulse.functions.text import location_key
from terrapulse.operators.aggregates import nonzero
from terrapulse.operators.filters import filter_in
from terrapulse.sources import tables

#: Resamples behind each interval, and how many of them are ranked in one task.
RESAMPLES, RESAMPLES_PER_TASK = 4_000, 250
#: Means that agree to so many places are ties.
PLACES = 9


@F.pandas_udf(ArrayType(DoubleType()))
def _resampled_means(seed: pd.Series, values: pd.Series, times: pd.Series) -> pd.Series:
    """Means of as many random draws, with replacement, as there are values."""

    def means(s: int, v: np.ndarray, n: np.ndarray) -> np.ndarray:
        drawn = np.random.default_rng(s & (2**63 - 1)).multinomial(n.sum(), n / n.sum(), RESAMPLES)
        return (drawn @ v / n.sum()).round(PLACES)

    return pd.Series([means(*row) for row in zip(seed, values, times)], dtype=object)


def ranking_certainty(survey: DataFrame, n: int = 10) -> DataFrame:
    """Each location's place among the lowest means of every listed indicator,
    and how sure it is: ``rank_low`` and ``rank_high`` enclose 90 percent of
    the places it takes if every location's values are drawn anew, and
    ``in_lowest`` is how often it is among the ``n`` lowest.

    Values neither missing nor 0 count. Draws depend on the indicator, the
    location and its values alone, so every run gives the same rows. A
    location's values are counted before they are drawn from; resamples are
    ranked in blocks, each over one indicator's locations."""
    value, location = nonzero(F.col("value")), location_key(F.col("country_code"), F.col("region_label"))
    counted = (
        filter_in(survey, "indicator_id", LISTED_INDICATORS)
        .groupBy("indicator_id", location.alias("location"), value.alias("value"))
        .agg(F.count(F.lit(1)).alias("times"))
        .where(F.col("value").isNotNull())
    )
    drawn = (
        counted.groupBy("indicator_id", "location")
        .agg(F.array_sort(F.collect_list(F.struct("value", "times"))).alias("v"))
        .withColumn("means", _resampled_means(F.xxhash64("indicator_id", "location"), "v.value", "v.times"))
        .withColumn("value", F.aggregate("v", F.lit(0.0), lambda t, x: t + x["value"] * x["times"])
                    / F.aggregate("v", F.lit(0).cast("long"), lambda t, x: t + x["times"]))
    )
    starts = F.sequence(F.lit(1), F.lit(RESAMPLES), F.lit(RESAMPLES_PER_TASK))
    blocks = drawn.select("indicator_id", "location", "means", F.explode(starts).alias("start")).select(
        "indicator_id", "location", "start", F.slice("means", F.col("start"), F.lit(RESAMPLES_PER_TASK)).alias("means")
    )

    def ranked(block: pd.DataFrame) -> pd.DataFrame:
        means = np.stack(block["means"].to_numpy())
        ranks = np.stack([np.searchsorted(np.sort(column), column) + 1 for column in means.T], axis=1)
        return block[["indicator_id", "location"]].assign(ranks=list(ranks))

    ranks = blocks.groupBy("indicator_id", "start").applyInPandas(ranked, "indicator_id string, location string, ranks array<int>")
    places = ranks.groupBy("indicator_id", "location").agg(F.array_sort(F.flatten(F.collect_list("ranks"))).alias("ranks"))
    lowest = Window.partitionBy("indicator_id").orderBy(F.round("value", PLACES))
    return (
        drawn.select("indicator_id", "location", "value", F.rank().over(lowest).alias("rank"))
        .join(places, ["indicator_id", "location"])
        .select(
            "indicator_id", "location", "value", "rank",
            F.get("ranks", F.lit(RESAMPLES // 20 - 1)).alias("rank_low"), F.get("ranks", F.lit(RESAMPLES - RESAMPLES // 20 - 1)).alias("rank_high"),
            (F.size(F.filter("ranks", lambda r: r <= n)) / RESAMPLES).alias("in_lowest"),
        )
    )


def likeliest_variances(years: np.ndarray, values: np.ndarray) -> tuple[float, float]:
    """The variances of noise and of yearly steps that make the differences
    between successive known values jointly most likely.

    Given the noise's share w of both, the likeliest total follows at once,
    and one change of axes makes the differences independent for every w. So
    all shares can be tried, closely spaced near 0 and 1, where they matter."""
    change, gaps = np.diff(values), np.diff(years).astype(float)
    if not change.any():
        return 0.0, 0.0
    noise = 2 * np.eye(len(gaps)) - np.eye(len(gaps), k=1) - np.eye(len(gaps), k=-1)
    spread, axes = np.linalg.eigh(noise / np.sqrt(np.outer(gaps, gaps)))
    squares = (axes.T @ (change / np.sqrt(gaps))) ** 2
    near = np.concatenate([[0.0], np.geomspace(1e-9, 0.5, 2000)])
    share = np.concatenate([near, 1 - near[::-1]])[:, None]
    each = (1 - share) + share * spread
    total = (squares / each).mean(axis=1)
    best = int(np.argmin(len(gaps) * np.log(total) + np.log(each).sum(axis=1)))
    return float(total[best] * share[best, 0]), float(total[best] * (1 - share[best, 0]))


def fill_gaps(years: np.ndarray, values: np.ndarray, noise: float, step: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The missing years between known ones, their expected values given all
    known ones, and the variances of the values. All is told relative to the
    first known value, so nothing is assumed about the level itself."""
    missing = np.setdiff1d(np.arange(years[0], years[-1]), years)
    if noise == step == 0:
        return missing, np.full(len(missing), values[0]), np.zeros(len(missing))
    known, asked = years[1:] - years[0], missing - years[0]
    among = step * np.minimum.outer(known, known) + noise * (1 + np.eye(len(known)))
    between = step * np.minimum.outer(asked, known) + noise
    weights = np.linalg.solve(among, between.T).T
    variance = step * asked + 2 * noise - (weights * between).sum(axis=1)
    return missing, values[0] + weights @ (values[1:] - values[0]), np.maximum(variance, 0)


_FIGURES = ("value", "estimate", "margin", "noise_var", "step_var")


def _filled_series(years: np.ndarray, values: np.ndarray) -> list[tuple]:
    """One row for each year from the first known one to the last."""
    rows = {int(y): (int(y), float(v), float(v), 0.0) for y, v in zip(years, values)}
    noise = step = None
    if len(years) > 2:
        noise, step = likeliest_variances(years, values)
        for y, v, variance in zip(*(x.tolist() for x in fill_gaps(years, values, noise, step))):
            rows[y] = (y, None, v, 1.96 * variance**0.5)
    return [(*rows.get(y, (y, None, None, None)), noise, step) for y in range(int(years[0]), int(years[-1]) + 1)]


def _filled(batches):
    for batch in batches:
        filled = [
            [dict(zip(("year", *_FIGURES), row)) for row in _filled_series(np.asarray(years), np.asarray(values))]
            for years, values in zip(batch["years"], batch["known"])
        ]
        yield batch[["series_code"]].assign(rows=filled)


def series_gaps_filled(series: DataFrame) -> DataFrame:
    """Every national series from its first to its last known year, missing
    years estimated: ``value`` (null if missing), ``estimate`` and ``margin``,
    within which 95 of 100 values would lie.

    A year is known if its value is neither missing nor 0. Each series is a
    level that moves by one random step a year, seen with noise; ``noise_var``
    and ``step_var`` are learned from the series itself. With fewer than three
    known years nothing is estimated."""
    known = (
        series.select("series_code", F.year("period").alias("year"), nonzero(F.col("value")).alias("value"))
        .where(F.col("value").isNotNull() & F.col("year").isNotNull())
        .groupBy("series_code", "year")
        .agg(F.max("value").alias("value"))
        .groupBy("series_code")
        .agg(F.array_sort(F.collect_list(F.struct("year", "value"))).alias("known"))
        .select("series_code", F.col("known.year").alias("years"), F.col("known.value").alias("known"))
    )
    # Few series take long enough to be worth spreading over all cores.
    parts = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row = ", ".join(f"{c}: double" for c in _FIGURES)
    filled = known.repartition(parts, "series_code").mapInPandas(_filled, f"series_code string, rows array<struct<year: int, {row}>>")
    return filled.select("series_code", F.inline("rows"))


def run_ranking_certainty(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return ranking_certainty(tables.survey_values(spark, data_dir), n)


def run_series_gaps_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_gaps_filled(tables.indicator_series(spark, data_dir))
