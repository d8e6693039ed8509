"""Streaming jobs over event deliveries.

Deliveries are files arriving in a folder. Spark's checkpoint records which
files each micro-batch took and, for the fatality totals, the newest version
of every event, so a stopped job goes on without losing or doubling any. Late
rows count however late they arrive: a version holds whenever it is newer
than the one known before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from terrapulse.operators.aggregates import sum_or_zero
from terrapulse.operators.dedup import latest_per_key
from terrapulse.plans.conflict import with_event_date
from terrapulse.sources.schemas import CONFLICT_EVENTS

#: What the totals need to know of an event.
TOTALLED = ("data_id", "upload_ts", "year", "event_type", "country", "admin1", "event_date", "fatalities")
WEEK = ("country", "admin1", "week_start")


def delivery_stream(
    spark: SparkSession, source_dir: str, glob: str = "*.parquet", max_files: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Raw event rows from delivery files (Parquet, or CSV with a header)
    appearing in ``source_dir``; ``max_files`` bounds each micro-batch."""
    reader = spark.readStream.schema(CONFLICT_EVENTS).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if fmt == "csv":
        return reader.option("header", "true").option("escape", '"').csv(source_dir)
    return reader.parquet(source_dir)


def _start(writer: DataStreamWriter, checkpoint: str, interval: str | None) -> StreamingQuery:
    """Every ``interval``, or once for all files there are."""
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()


def current_events_stream(deliveries: DataFrame, folder: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Add every delivered version, with its date parsed, to the event table
    in ``folder`` exactly once. ``events.current_table`` reads the newest ones;
    ``events.upsert_delivery`` can merge them into a new folder now and then."""
    return _start(with_event_date(deliveries).writeStream.format("parquet").option("path", folder), checkpoint, interval)


def newest_versions_stream(
    deliveries: DataFrame, folder: str, checkpoint: str, interval: str | None = None, threshold: int | None = None
) -> StreamingQuery:
    """Keep the newest version of every event, as far as totals need it, in
    Spark's streaming state, and add those of each micro-batch to
    ``folder``/events. With ``threshold``, the weeks that a micro-batch changes
    are added to ``folder``/alerts, each with its new totals and whether its
    fatalities exceed ``threshold``, so alerts are raised and withdrawn.

    A micro-batch that is repeated after a failure adds the same rows again,
    which changes no total."""
    spark = deliveries.sparkSession
    newest = with_event_date(deliveries).groupBy("data_id").agg(F.max_by(F.struct(*TOTALLED), "upload_ts").alias("newest"))

    def add(batch: DataFrame, number: int) -> None:
        batch.select("newest.*").withColumn("batch", F.lit(number)).write.mode("append").parquet(f"{folder}/events")
        if threshold is not None:
            changed_weeks(spark, folder, number, threshold).write.mode("append").parquet(f"{folder}/alerts")

    return _start(newest.writeStream.outputMode("update").foreachBatch(add), checkpoint, interval)


def newest_events(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of every event that ``newest_versions_stream`` keeps."""
    return latest_per_key(spark.read.parquet(f"{folder}/events"), ["data_id"], "upload_ts")


def week_start(date: str = "event_date") -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", F.col(date)).cast("date")


def weekly_totals(events: DataFrame) -> DataFrame:
    """Fatalities and events per first-level region and calendar week, of
    events with a readable date."""
    dated = events.withColumn("week_start", week_start()).where(F.col("week_start").isNotNull())
    return dated.groupBy(*WEEK).agg(sum_or_zero(F.col("fatalities")).alias("fatalities"), F.count(F.lit(1)).alias("n_events"))


def changed_weeks(spark: SparkSession, folder: str, batch: int, threshold: int) -> DataFrame:
    """The weeks that the events of a micro-batch lie in or lay in before."""
    versions = spark.read.parquet(f"{folder}/events").withColumn("week_start", week_start())
    ids = versions.where(F.col("batch") == batch).select("data_id").distinct()
    touched = versions.join(ids, "data_id", "left_semi").where(F.col("week_start").isNotNull()).select(*WEEK).distinct()
    now = weekly_totals(newest_events(spark, folder)).alias("now")
    same = [F.col(f"touched.{c}").eqNullSafe(F.col(f"now.{c}")) for c in WEEK]
    nothing = F.lit(0).cast("long")
    return touched.alias("touched").join(now, same, "left").select(
        *(f"touched.{c}" for c in WEEK), F.coalesce("fatalities", nothing).alias("fatalities"), F.coalesce("n_events", nothing).alias("n_events"),
        (F.coalesce("fatalities", nothing) > threshold).alias("alert"), F.lit(batch).alias("batch"),
    )
