"""Duplicate handling: exact repeats, first row per key, latest version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def first_per_key(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """Keep one whole row per key: the first in ``order_by``.

    Written as ``row_number() == 1`` so the optimizer inserts a per-partition
    group limit before the shuffle: a hot key is cut down to one row per input
    partition before it is moved.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def latest_per_key(df: DataFrame, keys: list[str], version_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``version_col``."""
    return first_per_key(df, keys, [F.col(version_col).desc()])


def current_events(events: DataFrame) -> DataFrame:
    """The current version of every event: per data_id, the delivered row with
    the greatest upload_ts (rows sharing both are identical copies)."""
    return latest_per_key(events, ["data_id"], "upload_ts")


_CURRENT_MARK = "_holds_current_events"


def mark_current(df: DataFrame) -> DataFrame:
    """Declare that ``df`` already holds one row per data_id (for example the
    stored current-event table), so queries given it skip the deduplication
    and its shuffle."""
    setattr(df, _CURRENT_MARK, True)
    return df


def latest_rows(events: DataFrame, *cols: str, parts: int | None = None) -> DataFrame:
    """The current events narrowed to ``cols``: deduplicated per data_id
    unless ``events`` was marked as already current. ``parts`` spreads them by
    data_id over that many tasks, for long columns."""
    current = getattr(events, _CURRENT_MARK, False)
    rows = events.select(*cols if current else ["data_id", "upload_ts", *[c for c in cols if c not in ("data_id", "upload_ts")]])
    if parts:
        rows = rows.repartition(parts, "data_id")
    return rows if current else current_events(rows)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column count once (a partial aggregate on all
    columns, so repeats collapse before the shuffle)."""
    return df.dropDuplicates()
