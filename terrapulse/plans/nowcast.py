"""What recent months' fatalities will come to once late reports are in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapulse.functions.sqltext import day_first_date
from terrapulse.plans.conflict import event_day
from terrapulse.sources import tables

#: Months after its end over which a month's figure is taken to develop.
DEVELOPS = 24
#: Months of past figures learned from before the first forecast.
HISTORY = 60
#: Figures that count for "nothing changes" when a step is learned.
CAUTION = 20


def reported_changes(deliveries: DataFrame) -> DataFrame:
    """By how much each country's and month's fatalities changed with the
    uploads of each calendar month: ``country``, ``month``, ``seen`` (the first
    day of the month after the upload) and ``change``.

    A version of an event adds its fatalities when it is uploaded and takes
    them back when the next one is, so figures as known on any first day of a
    month are sums of changes and no version is looked at twice."""
    next_upload = F.lead("upload_ts").over(Window.partitionBy("data_id").orderBy("upload_ts"))
    versions = (
        deliveries.select("data_id", "upload_ts", "country", "fatalities", F.trunc(event_day(deliveries), "month").alias("month"))
        .where(F.col("month").isNotNull())
        .withColumn("next_upload", next_upload)
    )
    deaths = F.coalesce(F.col("fatalities").cast("long"), F.lit(0).cast("long"))
    steps = F.array(
        F.struct(F.col("upload_ts").alias("at"), deaths.alias("change")),
        F.struct(F.col("next_upload").alias("at"), (-deaths).alias("change")),
    )
    return (
        versions.select("country", "month", F.explode(steps).alias("step")).where(F.col("step.at").isNotNull())
        .groupBy("country", "month", F.add_months(F.trunc("step.at", "month"), 1).alias("seen"))
        .agg(F.sum("step.change").alias("change"))
    )


def development(deliveries: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each country's and month's fatalities as known ``age`` months after the
    month began, from 1 to ``DEVELOPS``, for months from ``start`` to before
    ``end``: ``before`` (known a month earlier), ``known`` and ``final``.
    ``first_seen`` is when the country was first heard of."""
    changes = reported_changes(deliveries)
    month = F.explode(F.sequence(F.lit(start), F.add_months(F.lit(end), -1), F.expr("interval 1 month")))
    cells = (
        changes.groupBy("country").agg(F.min("seen").alias("first_seen"))
        .select("country", "first_seen", month.alias("month"))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(DEVELOPS))).alias("age"), F.lit(0).cast("long").alias("change"))
    )
    age = F.months_between("seen", "month").cast("int")
    # What comes later than all ages still belongs to the final figure.
    aged = changes.where((F.col("month") >= F.lit(start)) & (F.col("month") < F.lit(end))).select(
        "country", F.lit(None).cast("date").alias("first_seen"), "month", F.greatest(F.lit(1), F.least(age, F.lit(DEVELOPS + 1))).alias("age"), "change"
    )
    of_month = Window.partitionBy("country", "month")
    known = F.sum("change").over(of_month.orderBy("age"))
    return (
        cells.unionByName(aged).groupBy("country", "month", "age").agg(F.max("first_seen").alias("first_seen"), F.sum("change").alias("change"))
        .select("country", "month", "age", "first_seen", (known - F.col("change")).alias("before"), known.alias("known"),
                F.sum("change").over(of_month).alias("final"))
        .where(F.col("age") <= DEVELOPS)
    )


def fatality_nowcast(
    deliveries: DataFrame, first_as_of: dt.date = dt.date(2015, 1, 1), last_as_of: dt.date = dt.date(2018, 7, 1)
) -> DataFrame:
    """For every country and first day of a month from ``first_as_of`` to
    ``last_as_of`` (``as_of``), the fatalities of each of the 12 months before
    it: ``known`` by then, ``final`` by all uploads, and the ``estimate`` made
    on that day of what the final figure will be.

    ``deliveries`` must hold every delivered version. From one month to the
    next, ln(1 + fatalities) develops along a line that depends on the figure's
    age; the lines are fitted by least squares to what all countries' figures
    had done by ``as_of``, and an estimate follows them from its age on. Uploads
    from ``as_of`` on never change an estimate."""
    figures = development(deliveries, _months_before(first_as_of, HISTORY), last_as_of)
    figures = figures.withColumn("as_of", F.expr("add_months(month, age)"))
    x, y = (F.log1p(F.greatest(F.col(c), F.lit(0))) for c in ("before", "known"))
    # Sums per age and day, then running sums over the days: a few thousand rows.
    sums = (
        figures.where((F.col("age") > 1) & (F.add_months("as_of", -1) >= F.col("first_seen")))
        .groupBy("age", "as_of")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(x).alias("x"), F.sum(y - x).alias("d"), F.sum(x * x).alias("xx"), F.sum(x * (y - x)).alias("xd"))
    )
    so_far = Window.partitionBy("age").orderBy("as_of")
    n, sx, sd, sxx, sxd = (F.sum(c).over(so_far) for c in ("n", "x", "d", "xx", "xd"))
    spread = sxx - sx * sx / n + CAUTION
    slope = (sxd - sx * sd / n) / spread
    lines = sums.select("age", "as_of", slope.alias("slope"), ((sd - slope * sx) / (n + CAUTION)).alias("rise"))
    paths = lines.groupBy("as_of").agg(F.array_sort(F.collect_list(F.struct("age", "slope", "rise"))).alias("path"))
    ahead = F.filter("path", lambda step: step["age"] > F.col("age"))
    grown = F.aggregate(ahead, F.log1p(F.greatest(F.col("known"), F.lit(0))), lambda at, step: at + step["slope"] * at + step["rise"])
    asked = (F.col("age") <= 12) & F.col("as_of").between(F.lit(first_as_of), F.lit(last_as_of))
    return figures.where(asked).join(paths, "as_of", "left").select(
        "country", "as_of", "month", "known", "final",
        F.greatest(F.expm1(F.coalesce(grown, F.log1p("known"))), F.lit(0.0)).alias("estimate"),
    )


KNOWN_AND_FINAL_FATALITIES_SQL = f"""
WITH e AS (SELECT data_id, upload_ts, country, fatalities, date_trunc('month', {day_first_date('event_date')})::DATE AS month
           FROM conflict_events),
a AS (SELECT unnest(generate_series(DATE '2015-01-01', DATE '2018-07-01', INTERVAL 1 MONTH))::DATE AS as_of),
g AS (SELECT country, as_of, (as_of - to_months(n::INTEGER))::DATE AS month
      FROM (SELECT DISTINCT country FROM e WHERE month IS NOT NULL) CROSS JOIN a CROSS JOIN range(1, 13) r(n)),
k AS (SELECT as_of, country, month, fatalities FROM a JOIN e ON upload_ts < as_of WHERE month IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY as_of, data_id ORDER BY upload_ts DESC) = 1),
f AS (SELECT country, month, fatalities FROM e WHERE month IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY data_id ORDER BY upload_ts DESC) = 1),
ks AS (SELECT as_of, country, month, sum(fatalities) AS known FROM k GROUP BY ALL),
fs AS (SELECT country, month, sum(fatalities) AS final FROM f GROUP BY ALL)
SELECT country, as_of, month, coalesce(known, 0)::BIGINT AS known, coalesce(final, 0)::BIGINT AS final
FROM g LEFT JOIN ks USING (country, as_of, month) LEFT JOIN fs USING (country, month)
"""


def _months_before(day: dt.date, months: int) -> dt.date:
    years, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return dt.date(years, month + 1, 1)


def run_fatality_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    return fatality_nowcast(tables.conflict_events(spark, data_dir))
