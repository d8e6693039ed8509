"""Conflict event queries.

Deliveries of the event table repeat rows and revise events; nearly every
query therefore starts from the *current events*: per data_id, the delivered
row with the greatest upload_ts (``operators.dedup.current_events``). A
table that already holds current events, such as the stored current-event
table, can be marked with ``operators.dedup.mark_current`` so the queries
skip that step and its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapulse.constants import CIVILIAN_EVENT_TYPE, FATALITY_DANGER_ABOVE
from terrapulse.functions.dates import parse_day_first
from terrapulse.functions.sqltext import CURRENT_EVENTS_CTE, day_first_date
from terrapulse.functions.text import captioned
from terrapulse.operators.aggregates import count_distinct_keys, sum_or_zero
from terrapulse.operators.dedup import latest_rows
from terrapulse.operators.filters import filter_optional, filter_ranges
from terrapulse.operators.geo import cluster_points, greedy_clusters
from terrapulse.operators.ranking import number_in_order, top_with_ties
from terrapulse.sources import tables


def _fat():
    return F.col("fatalities")


def _is_civilian():
    return F.col("event_type") == F.lit(CIVILIAN_EVENT_TYPE)


def _status(total):
    return F.when(total > F.lit(FATALITY_DANGER_ABOVE), F.lit("danger")).otherwise(F.lit("warning"))


# --- dates -----------------------------------------------------------------


def parse_event_dates(events: DataFrame) -> DataFrame:
    """How every distinct delivered date text parses under the day-first rule,
    with the number of rows carrying it. Texts are aggregated first, so the
    parser runs once per distinct text."""
    return (
        events.where(F.col("event_date").isNotNull())
        .groupBy(F.col("event_date").alias("event_date_text"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("event_date_text", parse_day_first(F.col("event_date_text")).alias("parsed"), "n_rows")
    )


PARSE_EVENT_DATES_SQL = f"""
SELECT event_date AS event_date_text, {day_first_date('event_date')} AS parsed, count(*) AS n_rows
FROM conflict_events WHERE event_date IS NOT NULL GROUP BY event_date
"""


def event_day(events: DataFrame):
    """The event date as a date: parsed from the delivered text, or taken as
    is when the table already holds parsed dates (the prepared tables)."""
    if dict(events.dtypes).get("event_date") == "date":
        return F.col("event_date")
    return parse_day_first(F.col("event_date"))


def with_event_date(events: DataFrame) -> DataFrame:
    """Replace the delivered date text by its parsed date."""
    return events.withColumn("event_date", parse_day_first(F.col("event_date")))


# --- versions --------------------------------------------------------------


def event_revision_history(events: DataFrame) -> DataFrame:
    """Per event id: deliveries, distinct versions, first and latest upload and
    the fatality count of each, and whether that count changed.

    Two aggregations, both with map-side partial aggregation: exact copies
    collapse per (data_id, upload_ts) first, so a heavily re-delivered id is
    reduced before it is shuffled."""
    versions = events.groupBy("data_id", "upload_ts").agg(
        F.count(F.lit(1)).alias("copies"), F.max("fatalities").alias("fatalities")
    )
    return (
        versions.groupBy("data_id")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("upload_ts").alias("first_upload"),
            F.max("upload_ts").alias("last_upload"),
            F.min_by("fatalities", "upload_ts").alias("first_fatalities"),
            F.max_by("fatalities", "upload_ts").alias("last_fatalities"),
        )
        .withColumn("changed", ~F.col("first_fatalities").eqNullSafe(F.col("last_fatalities")))
    )


EVENT_REVISION_HISTORY_SQL = """
WITH v AS (
  SELECT data_id, upload_ts, count(*) AS copies, max(fatalities) AS fatalities
  FROM conflict_events GROUP BY data_id, upload_ts),
a AS (
  SELECT data_id, sum(copies)::BIGINT AS n_rows, count(*) AS n_versions,
         min(upload_ts) AS first_upload, max(upload_ts) AS last_upload
  FROM v GROUP BY data_id)
SELECT a.data_id, n_rows, n_versions, first_upload, last_upload,
       f.fatalities AS first_fatalities, l.fatalities AS last_fatalities,
       f.fatalities IS DISTINCT FROM l.fatalities AS changed
FROM a JOIN v f ON f.data_id = a.data_id AND f.upload_ts = a.first_upload
       JOIN v l ON l.data_id = a.data_id AND l.upload_ts = a.last_upload
"""


# --- headline figures --------------------------------------------------------


def conflict_headlines(events: DataFrame) -> DataFrame:
    """One row: distinct events, total fatalities with a status, and events of
    violence against civilians. Current events hold exactly one row per
    distinct data_id (a missing id being one group), so one aggregate over
    them gives all four figures."""
    return (
        latest_rows(events, "data_id", "event_type", "fatalities")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            sum_or_zero(_fat()).alias("total_fatalities"),
            F.count_if(_is_civilian()).alias("civilian_events"),
        )
        .select("n_events", "total_fatalities", _status(F.col("total_fatalities")).alias("status"), "civilian_events")
    )


CONFLICT_HEADLINES_SQL = f"""
WITH {CURRENT_EVENTS_CTE}
SELECT (SELECT count(DISTINCT coalesce(CAST(data_id AS VARCHAR), '<null>')) FROM conflict_events) AS n_events,
       coalesce(sum(fatalities), 0)::BIGINT AS total_fatalities,
       CASE WHEN coalesce(sum(fatalities), 0) > {FATALITY_DANGER_ABOVE} THEN 'danger' ELSE 'warning' END AS status,
       count(*) FILTER (WHERE event_type = '{CIVILIAN_EVENT_TYPE}') AS civilian_events
FROM current_events
"""


def headlines_by_country(events: DataFrame) -> DataFrame:
    """The headline figures per event country. Distinct ids are counted over
    all delivered rows of the country; the totals over its current events."""
    delivered = events.groupBy("country").agg(count_distinct_keys(F.col("data_id")).alias("n_events"))
    current = (
        latest_rows(events, "data_id", "country", "event_type", "fatalities")
        .groupBy("country")
        .agg(sum_or_zero(_fat()).alias("total_fatalities"), F.count_if(_is_civilian()).alias("civilian_events"))
    )
    joined = delivered.join(current, delivered["country"].eqNullSafe(current["country"]), "left").drop(
        current["country"]
    )
    total = F.coalesce(F.col("total_fatalities"), F.lit(0).cast("long"))
    return joined.select(
        "country",
        "n_events",
        total.alias("total_fatalities"),
        _status(total).alias("status"),
        F.coalesce(F.col("civilian_events"), F.lit(0).cast("long")).alias("civilian_events"),
    )


HEADLINES_BY_COUNTRY_SQL = f"""
WITH {CURRENT_EVENTS_CTE},
d AS (SELECT country, count(DISTINCT coalesce(CAST(data_id AS VARCHAR), '<null>')) AS n_events
      FROM conflict_events GROUP BY country),
c AS (SELECT country, coalesce(sum(fatalities), 0)::BIGINT AS total_fatalities,
             count(*) FILTER (WHERE event_type = '{CIVILIAN_EVENT_TYPE}') AS civilian_events
      FROM current_events GROUP BY country)
SELECT d.country, d.n_events, coalesce(c.total_fatalities, 0) AS total_fatalities,
       CASE WHEN coalesce(c.total_fatalities, 0) > {FATALITY_DANGER_ABOVE} THEN 'danger' ELSE 'warning' END AS status,
       coalesce(c.civilian_events, 0) AS civilian_events
FROM d LEFT JOIN c ON d.country IS NOT DISTINCT FROM c.country
"""


# --- trends -------------------------------------------------------------------


def _year_type_grid(sums: DataFrame, scope_cols: list[str]) -> DataFrame:
    """Pair every year with every event type present within each scope; the
    sum of a pair with no event is null.

    ``sums`` holds one row per (scope, year, event_type) with its total. Its
    size is bounded by scopes x years x types, whatever the event count, so
    the per-scope windows below work on a small table."""
    scope_w = Window.partitionBy(*scope_cols) if scope_cols else Window.partitionBy(F.lit(1))
    per_year = (
        sums.withColumn("__types", F.collect_set("event_type").over(scope_w))
        .groupBy(*scope_cols, "year")
        .agg(
            F.first("__types").alias("__types"),
            # Events without a type belong to none of the pairs.
            F.map_from_entries(
                F.collect_list(F.when(F.col("event_type").isNotNull(), F.struct("event_type", "fatalities")))
            ).alias("__sums"),
        )
    )
    return per_year.select(
        *scope_cols,
        "year",
        F.explode(F.array_sort("__types")).alias("event_type"),
        "__sums",
    ).select(*scope_cols, "year", "event_type", F.col("__sums")[F.col("event_type")].alias("fatalities"))


def fatality_trend(events: DataFrame, country: str | None = None) -> DataFrame:
    """Fatalities per year and event type, optionally for one country. Every
    year present is paired with every event type present, so a pair without
    events shows as null; a pair whose events all lack a count shows 0."""
    cur = filter_optional(
        latest_rows(events, "data_id", "country", "year", "event_type", "fatalities"),
        "country",
        country,
    )
    sums = cur.groupBy("year", "event_type").agg(sum_or_zero(_fat()).alias("fatalities"))
    return _year_type_grid(sums, []).orderBy(F.col("year").asc_nulls_last(), "event_type")


FATALITY_TREND_SQL = f"""
WITH {CURRENT_EVENTS_CTE},
s AS (SELECT year, event_type, coalesce(sum(fatalities), 0)::BIGINT AS fatalities
      FROM current_events GROUP BY year, event_type),
y AS (SELECT DISTINCT year FROM s), t AS (SELECT DISTINCT event_type FROM s)
SELECT y.year, t.event_type, s.fatalities
FROM y, t LEFT JOIN s ON s.year IS NOT DISTINCT FROM y.year AND s.event_type = t.event_type
ORDER BY y.year NULLS LAST, t.event_type
"""


def fatality_trend_all_countries(events: DataFrame) -> DataFrame:
    """The fatality trend precomputed for every event country ('scope' is the
    country) and for all countries together (scope 'ALL')."""
    cur = latest_rows(events, "data_id", "country", "year", "event_type", "fatalities")
    by_country = cur.groupBy("country", "year", "event_type").agg(sum_or_zero(_fat()).alias("fatalities"))
    overall = by_country.groupBy("year", "event_type").agg(F.sum("fatalities").alias("fatalities"))
    scoped = by_country.select(F.col("country").alias("scope"), "year", "event_type", "fatalities").unionByName(
        overall.select(F.lit("ALL").alias("scope"), "year", "event_type", "fatalities")
    )
    return _year_type_grid(scoped, ["scope"])


FATALITY_TREND_ALL_COUNTRIES_SQL = f"""
WITH {CURRENT_EVENTS_CTE},
s AS (SELECT country AS scope, year, event_type, coalesce(sum(fatalities), 0)::BIGINT AS fatalities
      FROM current_events GROUP BY country, year, event_type
      UNION ALL
      SELECT 'ALL', year, event_type, coalesce(sum(fatalities), 0)::BIGINT
      FROM current_events GROUP BY year, event_type),
y AS (SELECT DISTINCT scope, year FROM s), t AS (SELECT DISTINCT scope, event_type FROM s)
SELECT y.scope, y.year, t.event_type, s.fatalities
FROM y JOIN t ON y.scope = t.scope
LEFT JOIN s ON s.scope = y.scope AND s.year IS NOT DISTINCT FROM y.year AND s.event_type = t.event_type
"""


def fatality_distribution(events: DataFrame, country: str | None = None) -> DataFrame:
    """Total fatalities per event type and each type's share of all
    fatalities, optionally for one country, largest first. The total is a
    window over the per-type table, which holds one row per event type."""
    cur = filter_optional(
        latest_rows(events, "data_id", "country", "event_type", "fatalities"),
        "country",
        country,
    )
    per_type = cur.groupBy("event_type").agg(sum_or_zero(_fat()).alias("fatalities"))
    total = F.sum("fatalities").over(Window.partitionBy(F.lit(1)))
    return per_type.select(
        "event_type",
        "fatalities",
        F.when(total != 0, F.col("fatalities") / total).alias("share"),
    ).orderBy(F.col("fatalities").desc(), "event_type")


FATALITY_DISTRIBUTION_SQL = f"""
WITH {CURRENT_EVENTS_CTE},
s AS (SELECT event_type, coalesce(sum(fatalities), 0)::BIGINT AS fatalities FROM current_events GROUP BY event_type)
SELECT event_type, fatalities,
       CASE WHEN sum(fatalities) OVER () <> 0 THEN fatalities / sum(fatalities) OVER () END AS share
FROM s ORDER BY fatalities DESC, event_type
"""


def year_over_year_fatalities(events: DataFrame) -> DataFrame:
    """Per country and year: fatalities, the previous calendar year's total
    (null when the country had no event that year) and the change."""
    cur = latest_rows(events, "data_id", "country", "year", "fatalities")
    per_year = cur.where(F.col("year").isNotNull()).groupBy("country", "year").agg(
        sum_or_zero(_fat()).alias("fatalities")
    )
    # One row per (country, year): the window works on a table of countries x years.
    w = Window.partitionBy("country").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("fatalities").over(w))
    return per_year.withColumn("prev_fatalities", prev).withColumn(
        "change", F.col("fatalities") - F.col("prev_fatalities")
    )


YEAR_OVER_YEAR_FATALITIES_SQL = f"""
WITH {CURRENT_EVENTS_CTE},
s AS (SELECT country, year, coalesce(sum(fatalities), 0)::BIGINT AS fatalities
      FROM current_events WHERE year IS NOT NULL GROUP BY country, year)
SELECT a.country, a.year, a.fatalities, b.fatalities AS prev_fatalities, a.fatalities - b.fatalities AS change
FROM s a LEFT JOIN s b ON a.country IS NOT DISTINCT FROM b.country AND b.year = a.year - 1
"""


def fatalities_by_admin_year(events: DataFrame) -> DataFrame:
    """Events, fatalities and events without a count per country,
    first-level region, year and event type."""
    cur = latest_rows(events, "data_id", "country", "admin1", "year", "event_type", "fatalities")
    return cur.groupBy("country", "admin1", "year", "event_type").agg(
        F.count(F.lit(1)).alias("n_events"),
        sum_or_zero(_fat()).alias("fatalities"),
        F.count_if(_fat().isNull()).alias("null_fatalities"),
    )


FATALITIES_BY_ADMIN_YEAR_SQL = f"""
WITH {CURRENT_EVENTS_CTE}
SELECT country, admin1, year, event_type, count(*) AS n_events,
       coalesce(sum(fatalities), 0)::BIGINT AS fatalities,
       count(*) FILTER (WHERE fatalities IS NULL) AS null_fatalities
FROM current_events GROUP BY country, admin1, year, event_type
"""


def civilian_share_by_year(events: DataFrame) -> DataFrame:
    """Per country and year: events, violence-against-civilians events and
    their share."""
    cur = latest_rows(events, "data_id", "country", "year", "event_type")
    return (
        cur.groupBy("country", "year")
        .agg(F.count(F.lit(1)).alias("n_events"), F.count_if(_is_civilian()).alias("civilian_events"))
        .withColumn("share", F.col("civilian_events") / F.col("n_events"))
    )


CIVILIAN_SHARE_BY_YEAR_SQL = f"""
WITH {CURRENT_EVENTS_CTE}
SELECT country, year, count(*) AS n_events,
       count(*) FILTER (WHERE event_type = '{CIVILIAN_EVENT_TYPE}') AS civilian_events,
       count(*) FILTER (WHERE event_type = '{CIVILIAN_EVENT_TYPE}') / count(*) AS share
FROM current_events GROUP BY country, year
"""


def monthly_event_counts(events: DataFrame) -> DataFrame:
    """Events and fatalities per country and calendar month of the parsed
    event date; events whose date does not parse are left out."""
    cur = latest_rows(events, "data_id", "country", "event_date", "fatalities")
    month = F.trunc(event_day(cur), "month")
    return (
        cur.withColumn("month", month)
        .where(F.col("month").isNotNull())
        .groupBy("country", "month")
        .agg(F.count(F.lit(1)).alias("n_events"), sum_or_zero(_fat()).alias("fatalities"))
    )


MONTHLY_EVENT_COUNTS_SQL = f"""
WITH {CURRENT_EVENTS_CTE},
d AS (SELECT country, date_trunc('month', {day_first_date('event_date')})::DATE AS month, fatalities FROM current_events)
SELECT country, month, count(*) AS n_events, coalesce(sum(fatalities), 0)::BIGINT AS fatalities
FROM d WHERE month IS NOT NULL GROUP BY country, month
"""


def fatality_rolling_12m(events: DataFrame) -> DataFrame:
    """Per first-level region and month with events: events and fatalities
    over that month and the eleven before it. Events are first summed per
    region and month, so the range window runs over at most one row per month
    of each region, however many events a hot region holds."""
    cur = latest_rows(events, "data_id", "country", "admin1", "event_date", "fatalities")
    monthly = (
        cur.withColumn("month", F.trunc(event_day(cur), "month"))
        .where(F.col("month").isNotNull())
        .groupBy("country", "admin1", "month")
        .agg(F.count(F.lit(1)).alias("n"), sum_or_zero(_fat()).alias("f"))
        .withColumn("__m", F.year("month") * 12 + F.month("month"))
    )
    w = Window.partitionBy("country", "admin1").orderBy("__m").rangeBetween(-11, 0)
    return monthly.select(
        "country",
        "admin1",
        "month",
        F.sum("n").over(w).alias("events_12m"),
        F.sum("f").over(w).alias("fatalities_12m"),
    )


FATALITY_ROLLING_12M_SQL = f"""
WITH {CURRENT_EVENTS_CTE},
d AS (SELECT country, admin1, date_trunc('month', {day_first_date('event_date')})::DATE AS month, fatalities
      FROM current_events),
m AS (SELECT country, admin1, month, count(*) AS n, coalesce(sum(fatalities), 0) AS f
      FROM d WHERE month IS NOT NULL GROUP BY ALL)
SELECT a.country, a.admin1, a.month, sum(b.n)::BIGINT AS events_12m, sum(b.f)::BIGINT AS fatalities_12m
FROM m a JOIN m b ON a.country IS NOT DISTINCT FROM b.country AND a.admin1 IS NOT DISTINCT FROM b.admin1
  AND b.month BETWEEN a.month - INTERVAL 11 MONTH AND a.month
GROUP BY a.country, a.admin1, a.month
"""


# --- categories and actors ------------------------------------------------------

CATEGORY_COLUMNS = ("country", "region", "admin1", "event_type", "source")


def category_levels(events: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """Sorted distinct values of the category columns with their row counts.

    The columns are unpivoted into (column_name, value) in the scan stage and
    counted with a partial aggregate; levels are numbered over the distinct
    values with a range-partitioned sort, so a column with very many values
    is not numbered in one task."""
    long = events.select(*columns).unpivot([], list(columns), "column_name", "value")
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return number_in_order(counts, "column_name", "value", "level").select("column_name", "value", "level", "n_rows")


CATEGORY_LEVELS_SQL = """
WITH l AS (
  SELECT 'country' AS column_name, country AS value FROM conflict_events
  UNION ALL SELECT 'region', region FROM conflict_events
  UNION ALL SELECT 'admin1', admin1 FROM conflict_events
  UNION ALL SELECT 'event_type', event_type FROM conflict_events
  UNION ALL SELECT 'source', source FROM conflict_events),
c AS (SELECT column_name, value, count(*) AS n_rows FROM l WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY encode(value)) AS INTEGER) AS level, n_rows
FROM c
"""


def events_by_actor(events: DataFrame) -> DataFrame:
    """Events and fatalities per actor name and role (actor1 or actor2)."""
    cur = latest_rows(events, "data_id", "actor1", "actor2", "fatalities")
    roles = cur.unpivot(["data_id", "fatalities"], ["actor1", "actor2"], "role", "actor")
    return (
        roles.where(F.col("actor").isNotNull())
        .groupBy("actor", "role")
        .agg(F.count(F.lit(1)).alias("n_events"), sum_or_zero(_fat()).alias("fatalities"))
    )


EVENTS_BY_ACTOR_SQL = f"""
WITH {CURRENT_EVENTS_CTE},
r AS (SELECT actor1 AS actor, 'actor1' AS role, fatalities FROM current_events
      UNION ALL SELECT actor2, 'actor2', fatalities FROM current_events)
SELECT actor, role, count(*) AS n_events, coalesce(sum(fatalities), 0)::BIGINT AS fatalities
FROM r WHERE actor IS NOT NULL GROUP BY actor, role
"""


def actor_dyads(events: DataFrame) -> DataFrame:
    """Events and fatalities per pair of actors facing each other, whichever
    side each was delivered on: actor_a is the lower name in binary text
    order and actor_b the higher; an event with one named actor counts under
    that actor with a null actor_b. Also the first and last event year and
    the number of countries the pair met in. Events naming no actor are left
    out.

    Two aggregations, each partially aggregated before its shuffle: per pair
    and country, then per pair, so a pair holding most events is cut down
    map-side and the country count needs no distinct aggregate."""
    cur = latest_rows(events, "data_id", "actor1", "actor2", "country", "year", "fatalities")
    a1, a2 = F.col("actor1"), F.col("actor2")
    both = a1.isNotNull() & a2.isNotNull()
    pairs = cur.where(a1.isNotNull() | a2.isNotNull()).select(
        F.when(both, F.least(a1, a2)).otherwise(F.coalesce(a1, a2)).alias("actor_a"),
        F.when(both, F.greatest(a1, a2)).alias("actor_b"),
        "country",
        "year",
        "fatalities",
    )
    per_country = pairs.groupBy("actor_a", "actor_b", "country").agg(
        F.count(F.lit(1)).alias("n_events"),
        sum_or_zero(_fat()).alias("fatalities"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return per_country.groupBy("actor_a", "actor_b").agg(
        F.sum("n_events").alias("n_events"),
        F.sum("fatalities").alias("fatalities"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.count("country").alias("n_countries"),
    )


ACTOR_DYADS_SQL = f"""
WITH {CURRENT_EVENTS_CTE},
p AS (SELECT CASE WHEN actor1 IS NOT NULL AND actor2 IS NOT NULL
                  THEN CASE WHEN actor1 <= actor2 THEN actor1 ELSE actor2 END
                  ELSE coalesce(actor1, actor2) END AS actor_a,
             CASE WHEN actor1 IS NOT NULL AND actor2 IS NOT NULL
                  THEN CASE WHEN actor1 <= actor2 THEN actor2 ELSE actor1 END END AS actor_b,
             country, year, fatalities
      FROM current_events WHERE actor1 IS NOT NULL OR actor2 IS NOT NULL)
SELECT actor_a, actor_b, count(*) AS n_events, coalesce(sum(fatalities), 0)::BIGINT AS fatalities,
       min(year) AS first_year, max(year) AS last_year, count(DISTINCT country) AS n_countries
FROM p GROUP BY actor_a, actor_b
"""


# --- sketches -------------------------------------------------------------------

HLL_LG_K = 14


def approx_distinct_events(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct event ids per country and year.

    A HyperLogLog sketch per group (relative error about 1.04 / sqrt(2**lg_k),
    under 1% at the default) is built with partial aggregation, so the cost is
    one pass and a shuffle of fixed-size sketches; small groups are counted
    exactly by the sketch's list mode."""
    return estimate_distinct_events(distinct_event_sketches(events, lg_k))


def distinct_event_sketches(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One HyperLogLog sketch of data_id per (country, year): the state to
    keep between deliveries, so each delivery only sketches its own rows."""
    return events.groupBy("country", "year").agg(F.hll_sketch_agg("data_id", lg_k).alias("sketch"))


def merge_event_sketches(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Union the stored sketches with a delivery's sketches, group by group.
    Sketch union is lossless, so the merged sketch equals the sketch of all
    rows; re-merging a delivery changes nothing."""
    return (
        stored.unionByName(delivered)
        .groupBy("country", "year")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def estimate_distinct_events(sketches: DataFrame) -> DataFrame:
    """Estimated distinct event ids per (country, year) from stored sketches."""
    return sketches.select("country", "year", F.hll_sketch_estimate("sketch").alias("n_events_approx"))


def fatality_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of fatalities per event
    for each country, from mergeable quantile summaries (rank error about
    1 / accuracy of the group size)."""
    cur = latest_rows(events, "data_id", "country", "fatalities")
    q = F.percentile_approx("fatalities", [0.5, 0.9, 0.99], accuracy)
    return (
        cur.where(_fat().isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("n_events"), q.alias("q"))
        .select(
            "country",
            "n_events",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


# --- map and table views --------------------------------------------------------

LABEL_FIELDS = (
    ("Fatalities", "fatalities"),
    ("Notes", "notes"),
    ("Location", "location"),
    ("Country", "country"),
    ("Region", "region"),
    ("Source", "source"),
    ("Admin1", "admin1"),
    ("Admin2", "admin2"),
    ("Admin3", "admin3"),
)


def filtered_events(
    events: DataFrame,
    cols: list[str],
    years: tuple[int | None, int | None] | None = None,
    fatalities: tuple[int | None, int | None] | None = None,
    event_type: str | None = None,
) -> DataFrame:
    """Current events (narrowed to ``cols``) whose year and fatalities are
    present and inside the inclusive ranges (a None bound is open, but the
    value must be present), and whose event_type equals ``event_type`` when
    given."""
    cur = latest_rows(events, *cols)
    ranged = filter_ranges(cur, {"year": years or (None, None), "fatalities": fatalities or (None, None)})
    return filter_optional(ranged, "event_type", event_type)


def event_points(events: DataFrame, years=None, fatalities=None, event_type=None) -> DataFrame:
    """Every matching event with its coordinates and a plain-text marker label."""
    cols = ["data_id", "year", "event_type", "latitude", "longitude"] + [
        c for _, c in LABEL_FIELDS if c != "fatalities"
    ] + ["fatalities"]
    kept = filtered_events(events, cols, years, fatalities, event_type)
    label = captioned([(caption, F.col(c)) for caption, c in LABEL_FIELDS])
    return kept.select("data_id", "latitude", "longitude", label.alias("label"))


EVENT_POINTS_SQL = f"""
WITH {CURRENT_EVENTS_CTE}
SELECT data_id, latitude, longitude,
  'Fatalities: ' || coalesce(CAST(fatalities AS VARCHAR), 'NA') || '; Notes: ' || coalesce(notes, 'NA')
  || '; Location: ' || coalesce(location, 'NA') || '; Country: ' || coalesce(country, 'NA')
  || '; Region: ' || coalesce(region, 'NA') || '; Source: ' || coalesce(source, 'NA')
  || '; Admin1: ' || coalesce(admin1, 'NA') || '; Admin2: ' || coalesce(admin2, 'NA')
  || '; Admin3: ' || coalesce(admin3, 'NA') AS label
FROM current_events WHERE year IS NOT NULL AND fatalities IS NOT NULL
"""


def deadliest_events(events: DataFrame, years=None, fatalities=None, event_type=None, n: int = 10) -> DataFrame:
    """The n single events with the most fatalities under the filters, ties at
    the cut kept, largest first."""
    cols = ["data_id", "year", "event_type", "country", "region", "location", "fatalities"]
    kept = filtered_events(events, cols, years, fatalities, event_type)
    return (
        top_with_ties(kept, "fatalities", n)
        .select("data_id", "country", "region", "location", "fatalities")
        .orderBy(F.col("fatalities").desc(), "data_id")
    )


DEADLIEST_EVENTS_SQL = f"""
WITH {CURRENT_EVENTS_CTE},
k AS (SELECT data_id, country, region, location, fatalities,
             rank() OVER (ORDER BY fatalities DESC) AS r
      FROM current_events WHERE year IS NOT NULL AND fatalities IS NOT NULL)
SELECT data_id, country, region, location, fatalities FROM k WHERE r <= 10
ORDER BY fatalities DESC, data_id
"""


def deadliest_locations(events: DataFrame, n: int = 10) -> DataFrame:
    """The n places (country, admin1, location) with the most total
    fatalities, ties at the cut kept."""
    cur = latest_rows(events, "data_id", "country", "admin1", "location", "fatalities")
    places = cur.groupBy("country", "admin1", "location").agg(
        sum_or_zero(_fat()).alias("fatalities"), F.count(F.lit(1)).alias("n_events")
    )
    return top_with_ties(places, "fatalities", n).select(
        "country", "admin1", "location", "fatalities", "n_events", "rank"
    ).orderBy(F.col("fatalities").desc(), "country", "admin1", "location")


DEADLIEST_LOCATIONS_SQL = f"""
WITH {CURRENT_EVENTS_CTE},
p AS (SELECT country, admin1, location, coalesce(sum(fatalities), 0)::BIGINT AS fatalities, count(*) AS n_events
      FROM current_events GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (ORDER BY fatalities DESC) AS INTEGER) AS rank FROM p)
SELECT country, admin1, location, fatalities, n_events, rank FROM r WHERE rank <= 10
ORDER BY fatalities DESC, country, admin1, location
"""


DEFAULT_ZOOM = 6


def event_clusters(events: DataFrame, zoom: int = DEFAULT_ZOOM, cell_px: int = 80) -> DataFrame:
    """Located current events grouped into square web-map cells at ``zoom``."""
    cur = latest_rows(events, "data_id", "latitude", "longitude", "fatalities")
    return cluster_points(cur, zoom, cell_px)


EVENT_CLUSTERS_SQL = f"""
WITH {CURRENT_EVENTS_CTE},
p AS (SELECT latitude, longitude, fatalities,
        (longitude + 180.0) / 360.0 * (256.0 * 2 ^ {DEFAULT_ZOOM}) AS x,
        radians(least(greatest(latitude, -85.0511), 85.0511)) AS r
      FROM current_events WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
c AS (SELECT *, CAST(floor(x / 80.0) AS BIGINT) AS cell_x,
        CAST(floor((1.0 - ln(tan(r) + 1.0 / cos(r)) / pi()) / 2.0 * (256.0 * 2 ^ {DEFAULT_ZOOM}) / 80.0) AS BIGINT) AS cell_y
      FROM p)
SELECT cell_x, cell_y, count(*) AS n_events, avg(latitude) AS latitude, avg(longitude) AS longitude,
       coalesce(sum(fatalities), 0)::BIGINT AS fatalities
FROM c GROUP BY cell_x, cell_y
"""


def greedy_marker_clusters(events: DataFrame, zoom: int = DEFAULT_ZOOM, radius_px: float = 80.0) -> DataFrame:
    """Marker clusters of located current events as a map viewer builds
    them: in event order, each point joins the first cluster centre within
    ``radius_px`` screen pixels at ``zoom``, else starts a new cluster."""
    return greedy_clusters(latest_rows(events, "data_id", "latitude", "longitude", "fatalities"), zoom, radius_px)


# --- cleaning views -------------------------------------------------------------------


def _type_key(col):
    """Spelling-insensitive key of an event type: trimmed, inner runs of white
    space made single, lower case."""
    return F.lower(F.trim(F.regexp_replace(col, r"\s+", " ")))


def fatality_trend_by_canonical_type(events: DataFrame) -> DataFrame:
    """Fatalities and events per year and event type, with case and spacing
    variants of a type folded together under its most frequent spelling
    (ties to the smallest text); ``spellings`` counts the variants folded in.

    Events are summed per year and spelling first; choosing the canonical
    spelling and folding the others into it works on that small table."""
    sums = (
        latest_rows(events, "data_id", "year", "event_type", "fatalities")
        .where(F.col("event_type").isNotNull())
        .groupBy("year", "event_type")
        .agg(sum_or_zero(_fat()).alias("fatalities"), F.count(F.lit(1)).alias("n_events"))
        .withColumn("key", _type_key(F.col("event_type")))
        .withColumn("total", F.sum("n_events").over(Window.partitionBy("key", "event_type")))
    )
    same_type = Window.partitionBy("key")
    commonest_first = same_type.orderBy(F.col("total").desc(), "event_type").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    folded = sums.withColumns({
        "canonical": F.first("event_type").over(commonest_first),
        "spellings": F.size(F.collect_set("event_type").over(same_type)).cast("long"),
    })
    return folded.groupBy("year", F.col("canonical").alias("event_type")).agg(
        F.sum("fatalities").alias("fatalities"),
        F.sum("n_events").alias("n_events"),
        F.max("spellings").alias("spellings"),
    )


FATALITY_TREND_BY_CANONICAL_TYPE_SQL = f"""
WITH {CURRENT_EVENTS_CTE},
c AS (SELECT *, lower(trim(regexp_replace(event_type, '\\s+', ' ', 'g'))) AS k FROM current_events),
s AS (SELECT k, event_type, count(*) AS n FROM c GROUP BY ALL),
t AS (SELECT k, event_type,
        first(event_type ORDER BY n DESC, event_type) OVER (PARTITION BY k) AS canonical,
        count(*) OVER (PARTITION BY k) AS spellings FROM s)
SELECT c.year, t.canonical AS event_type, coalesce(sum(c.fatalities), 0)::BIGINT AS fatalities,
       count(*) AS n_events, max(t.spellings) AS spellings
FROM c JOIN t ON c.k = t.k AND c.event_type = t.event_type GROUP BY c.year, t.canonical
"""


def source_outlets(events: DataFrame) -> DataFrame:
    """Events and fatalities per news outlet. The source field lists outlets
    joined by ';'; an event naming an outlet twice counts once for it."""
    cur = latest_rows(events, "data_id", "source", "fatalities")
    outlets = F.array_distinct(
        F.filter(F.transform(F.split(F.col("source"), ";"), lambda s: F.trim(s)), lambda s: s != F.lit(""))
    )
    return (
        cur.select(F.explode(outlets).alias("outlet"), "fatalities")
        .groupBy("outlet")
        .agg(F.count(F.lit(1)).alias("n_events"), sum_or_zero(_fat()).alias("fatalities"))
    )


SOURCE_OUTLETS_SQL = f"""
WITH {CURRENT_EVENTS_CTE},
o AS (SELECT data_id, fatalities, unnest(list_distinct(list_filter(list_transform(string_split(source, ';'),
        lambda s: trim(s)), lambda s: s <> ''))) AS outlet FROM current_events)
SELECT outlet, count(*) AS n_events, coalesce(sum(fatalities), 0)::BIGINT AS fatalities FROM o GROUP BY outlet
"""


# --- geographic spread -----------------------------------------------------------


def conflict_spread(events: DataFrame) -> DataFrame:
    """Per country and year: how many first-level regions, second-level
    regions and places had at least one current event, and how many places
    had at least one death. A second-level region is its (admin1, admin2)
    pair and a place its (admin1, admin2, location) triple, since names repeat
    across regions; missing names are not counted.

    Events are first reduced to one row per place and year (partially
    aggregated before the shuffle, so a country holding most events is cut
    down map-side); the distinct counts then run over places, not events."""
    cur = latest_rows(events, "data_id", "country", "year", "admin1", "admin2", "location", "fatalities")
    places = cur.groupBy("country", "year", "admin1", "admin2", "location").agg(
        F.count(F.lit(1)).alias("n_events"), sum_or_zero(_fat()).alias("fatalities")
    )
    admin2 = F.when(F.col("admin1").isNotNull() & F.col("admin2").isNotNull(), F.struct("admin1", "admin2"))
    place = F.when(
        F.col("admin1").isNotNull() & F.col("admin2").isNotNull() & F.col("location").isNotNull(),
        F.struct("admin1", "admin2", "location"),
    )
    return places.groupBy("country", "year").agg(
        F.sum("n_events").alias("n_events"),
        F.count_distinct("admin1").alias("admin1_areas"),
        F.count_distinct(admin2).alias("admin2_areas"),
        F.count_distinct(place).alias("locations"),
        F.count_distinct(F.when(F.col("fatalities") > 0, place)).alias("deadly_locations"),
    )


CONFLICT_SPREAD_SQL = f"""
WITH {CURRENT_EVENTS_CTE},
p AS (SELECT country, year, admin1, admin2, location, count(*) AS n_events,
             coalesce(sum(fatalities), 0) AS fatalities
      FROM current_events GROUP BY country, year, admin1, admin2, location)
SELECT country, year, sum(n_events)::BIGINT AS n_events,
       count(DISTINCT admin1) AS admin1_areas,
       count(DISTINCT CASE WHEN admin1 IS NOT NULL AND admin2 IS NOT NULL THEN (admin1, admin2) END) AS admin2_areas,
       count(DISTINCT CASE WHEN admin1 IS NOT NULL AND admin2 IS NOT NULL AND location IS NOT NULL
                           THEN (admin1, admin2, location) END) AS locations,
       count(DISTINCT CASE WHEN admin1 IS NOT NULL AND admin2 IS NOT NULL AND location IS NOT NULL
                                AND fatalities > 0 THEN (admin1, admin2, location) END) AS deadly_locations
FROM p GROUP BY country, year
"""


# --- reporting delay -----------------------------------------------------------


def reporting_delay(deliveries: DataFrame) -> DataFrame:
    """Per country and year: how many days pass between an event and its
    first delivery. Country, year and event date come from the event's latest
    version (revisions may correct them), the first delivery is the earliest
    upload of any version. Events whose date does not parse are left out;
    ``early_events`` counts events first delivered before the day they are
    dated, a sign of a wrong date.

    ``deliveries`` must hold every delivered version, not only the current
    rows. Two aggregations, both partially aggregated before their shuffle:
    one per event id (a heavily re-delivered id collapses map-side), then one
    per country and year."""
    per_event = deliveries.groupBy("data_id").agg(
        F.min("upload_ts").alias("first_upload"),
        F.max_by(F.struct("country", "year", "event_date"), "upload_ts").alias("cur"),
    )
    delay = F.datediff(F.to_date("first_upload"), F.col("event_day"))
    picked = per_event.select("cur.country", "cur.year", "cur.event_date", "first_upload")
    dated = (
        picked.withColumn("event_day", event_day(picked))
        .where(F.col("event_day").isNotNull())
        .select("country", "year", delay.alias("delay_days"))
    )
    return dated.groupBy("country", "year").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.avg("delay_days").alias("mean_delay_days"),
        F.max("delay_days").alias("max_delay_days"),
        F.count_if(F.col("delay_days").between(0, 7)).alias("within_7_days"),
        F.count_if(F.col("delay_days").between(0, 30)).alias("within_30_days"),
        F.count_if(F.col("delay_days") < 0).alias("early_events"),
    )


REPORTING_DELAY_SQL = f"""
WITH f AS (SELECT data_id, min(upload_ts) AS first_upload FROM conflict_events GROUP BY data_id),
{CURRENT_EVENTS_CTE},
d AS (SELECT c.country, c.year,
             datediff('day', {day_first_date('c.event_date')}, CAST(f.first_upload AS DATE)) AS delay_days
      FROM current_events c JOIN f ON c.data_id = f.data_id
      WHERE {day_first_date('c.event_date')} IS NOT NULL)
SELECT country, year, count(*) AS n_events, avg(delay_days) AS mean_delay_days,
       max(delay_days)::INTEGER AS max_delay_days,
       count(*) FILTER (WHERE delay_days BETWEEN 0 AND 7) AS within_7_days,
       count(*) FILTER (WHERE delay_days BETWEEN 0 AND 30) AS within_30_days,
       count(*) FILTER (WHERE delay_days < 0) AS early_events
FROM d GROUP BY country, year
"""


# --- runners: read the raw tables from a folder and run the query ----------------


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.conflict_events(spark, data_dir)


def run_parse_event_dates(spark, data_dir):
    return parse_event_dates(_events(spark, data_dir))


def run_event_revision_history(spark, data_dir):
    return event_revision_history(_events(spark, data_dir))


def run_conflict_headlines(spark, data_dir):
    return conflict_headlines(_events(spark, data_dir))


def run_headlines_by_country(spark, data_dir):
    return headlines_by_country(_events(spark, data_dir))


def run_fatality_trend(spark, data_dir, country=None):
    return fatality_trend(_events(spark, data_dir), country)


def run_fatality_trend_all_countries(spark, data_dir):
    return fatality_trend_all_countries(_events(spark, data_dir))


def run_fatality_distribution(spark, data_dir, country=None):
    return fatality_distribution(_events(spark, data_dir), country)


def run_year_over_year_fatalities(spark, data_dir):
    return year_over_year_fatalities(_events(spark, data_dir))


def run_fatalities_by_admin_year(spark, data_dir):
    return fatalities_by_admin_year(_events(spark, data_dir))


def run_civilian_share_by_year(spark, data_dir):
    return civilian_share_by_year(_events(spark, data_dir))


def run_monthly_event_counts(spark, data_dir):
    return monthly_event_counts(_events(spark, data_dir))


def run_fatality_rolling_12m(spark, data_dir):
    return fatality_rolling_12m(_events(spark, data_dir))


def run_category_levels(spark, data_dir):
    return category_levels(_events(spark, data_dir))


def run_events_by_actor(spark, data_dir):
    return events_by_actor(_events(spark, data_dir))


def run_approx_distinct_events(spark, data_dir):
    return approx_distinct_events(_events(spark, data_dir))


def run_fatality_quantiles(spark, data_dir):
    return fatality_quantiles(_events(spark, data_dir))


def run_event_points(spark, data_dir, years=None, fatalities=None, event_type=None):
    return event_points(_events(spark, data_dir), years, fatalities, event_type)


def run_deadliest_events(spark, data_dir, years=None, fatalities=None, event_type=None, n=10):
    return deadliest_events(_events(spark, data_dir), years, fatalities, event_type, n)


def run_deadliest_locations(spark, data_dir, n=10):
    return deadliest_locations(_events(spark, data_dir), n)


def run_event_clusters(spark, data_dir, zoom=DEFAULT_ZOOM, cell_px=80):
    return event_clusters(_events(spark, data_dir), zoom, cell_px)


def run_greedy_marker_clusters(spark, data_dir, zoom=DEFAULT_ZOOM, radius_px=80.0):
    return greedy_marker_clusters(_events(spark, data_dir), zoom, radius_px)


def run_fatality_trend_by_canonical_type(spark, data_dir):
    return fatality_trend_by_canonical_type(_events(spark, data_dir))


def run_source_outlets(spark, data_dir):
    return source_outlets(_events(spark, data_dir))


def run_reporting_delay(spark, data_dir):
    return reporting_delay(_events(spark, data_dir))


def run_conflict_spread(spark, data_dir):
    return conflict_spread(_events(spark, data_dir))


def run_actor_dyads(spark, data_dir):
    return actor_dyads(_events(spark, data_dir))
