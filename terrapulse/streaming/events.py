"""Merging event deliveries into the current-event table.

The newest version of each event wins, so the result depends neither on how
rows are cut into deliveries nor on their order, and a delivery that is merged
twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrapulse.operators.dedup import latest_per_key
from terrapulse.plans.conflict import with_event_date
from terrapulse.sources.schemas import CONFLICT_EVENTS, CURRENT_EVENTS
from terrapulse.sources.sinks import write_prepared

EVENT_COLUMNS = [f.name for f in CONFLICT_EVENTS.fields]


def merge_events(current: DataFrame | None, delivery: DataFrame) -> DataFrame:
    """The current-event table after one delivery of raw rows: one row per
    data_id, the greatest upload_ts winning, event_date parsed."""
    typed = with_event_date(delivery.select(*EVENT_COLUMNS))
    both = typed if current is None else current.select(*EVENT_COLUMNS).unionByName(typed)
    return latest_per_key(both, ["data_id"], "upload_ts")


def upsert_delivery(spark: SparkSession, delivery: DataFrame, folder: str, base: str | None = None) -> None:
    """Merge ``delivery`` into the table stored in ``base`` (none yet: an empty
    one) and write the result into the new ``folder``. Readers of ``base``
    aren't disturbed, and a failed merge is simply run again."""
    write_prepared(merge_events(current_table(spark, base) if base else None, delivery), folder)


def current_table(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of every event in ``folder``, which holds a merged
    table or what a stream has added version by version."""
    return latest_per_key(spark.read.schema(CURRENT_EVENTS).parquet(folder), ["data_id"], "upload_ts")
