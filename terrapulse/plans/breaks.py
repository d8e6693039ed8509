"""When a region's level of deadly violence shifted."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from terrapulse.operators.dedup import latest_rows
from terrapulse.plans.conflict import event_day
from terrapulse.sources import tables

#: Costs that differ by no more than this count as equal.
EQUAL_COST = 1e-9


def spell_starts(x: np.ndarray, shortest: int) -> list[int]:
    """Where the spells of a series begin that tell its levels apart best.

    Each spell costs the squared differences from its mean and a penalty of
    2 v ln(T), where v is half the mean squared difference between successive
    values and T the length of the series. Of equal costs, fewer spells win,
    then earlier starts. A series shorter than two spells stays whole.

    The best cost up to each point follows from those before it. A start is
    given up once a later one is sure to do better from then on; that leaves
    the result as it is and keeps long series with many shifts fast.
    """
    n = len(x)
    if n < 2 * shortest:
        return [0]
    penalty = np.mean(np.diff(x) ** 2) * np.log(n) if n > 1 else 0.0
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x - x.mean(), (x - x.mean()) ** 2))
    best, spells = np.full(n + 1, np.inf), [[] for _ in range(n + 1)]
    best[0] = 0.0
    given_up = np.full(n + 1, n + 1)
    for end in range(shortest, n + 1):
        start = np.arange(0, end - shortest + 1)
        start = start[np.isfinite(best[start]) & (given_up[start] > end)]
        cost = best[start] + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
        best[end] = cost.min() + penalty
        equal = start[cost <= cost.min() + EQUAL_COST]
        spells[end] = min(([*spells[s], int(s)] for s in equal), key=lambda starts: (len(starts), starts))
        worse = start[cost > best[end] + EQUAL_COST]
        given_up[worse] = np.minimum(given_up[worse], end + shortest)
    return spells[n]


def _starts(shortest: int):
    @F.pandas_udf(ArrayType(IntegerType()))
    def starts(series: pd.Series) -> pd.Series:
        return series.map(lambda x: spell_starts(np.asarray(x, float), shortest))

    return starts


def violence_breaks(
    events: DataFrame, first_month: str = "2010-01-01", last_month: str = "2018-06-01", min_months: int = 6
) -> DataFrame:
    """Each first-level region's months from ``first_month`` to ``last_month``
    cut into spells of at least ``min_months`` with their own level of deadly
    violence: ``from_month``, ``to_month``, ``fatalities``, ``level`` (the mean
    of ln(1 + a month's fatalities)) and ``change`` from the spell before.

    Only regions with a dated event in that time appear. Events are summed per
    month first, so what is searched is one short series per region."""
    if min_months < 1:
        raise ValueError("min_months must be at least 1")
    months = F.sequence(F.lit(first_month).cast("date"), F.lit(last_month).cast("date"), F.expr("interval 1 month"))
    current = latest_rows(events, "country", "admin1", "event_date", "fatalities")
    by_month = (
        current.withColumn("month", F.trunc(event_day(current), "month"))
        .where(F.col("month").between(F.lit(first_month).cast("date"), F.lit(last_month).cast("date")))
        .groupBy("country", "admin1", "month")
        .agg(F.coalesce(F.sum("fatalities"), F.lit(0)).alias("fatalities"))
    )
    deadly = F.map_from_entries(F.collect_list(F.struct("month", "fatalities")))
    series = (
        by_month.groupBy("country", "admin1")
        .agg(deadly.alias("deadly"))
        .select("country", "admin1", F.transform(months, lambda m: F.coalesce(F.element_at("deadly", m), F.lit(0))).alias("deaths"))
        .withColumn("starts", _starts(min_months)(F.transform("deaths", lambda f: F.log1p(f))))
    )
    ends = F.concat(F.slice("starts", F.lit(2), F.size("starts")), F.array(F.size("deaths")))
    spells = F.transform(F.zip_with("starts", ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))), lambda s: F.struct(
        F.get(months, s["start"]).alias("from_month"),
        F.get(months, s["end"] - 1).alias("to_month"),
        F.aggregate(F.slice("deaths", s["start"] + 1, s["end"] - s["start"]), F.lit(0).cast("long"), lambda t, f: t + f).alias("fatalities"),
        (F.aggregate(F.slice("deaths", s["start"] + 1, s["end"] - s["start"]), F.lit(0.0), lambda t, f: t + F.log1p(f))
         / (s["end"] - s["start"])).alias("level"),
    ))
    found = series.select("country", "admin1", spells.alias("spells")).select("country", "admin1", "spells", F.posexplode("spells").alias("at", "s"))
    before = F.when(F.col("at") > 0, F.get("spells", F.col("at") - 1)["level"])
    return found.select("country", "admin1", "s.*", (F.col("s.level") - before).alias("change"))


def run_violence_breaks(
    spark: SparkSession, data_dir: str, first_month: str = "2010-01-01", last_month: str = "2018-06-01", min_months: int = 6
) -> DataFrame:
    return violence_breaks(tables.conflict_events(spark, data_dir), first_month, last_month, min_months)
