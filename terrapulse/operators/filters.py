"""Row filters with the dashboard's control semantics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_optional(df: DataFrame, col: str, value) -> DataFrame:
    """Exact equality on ``col``; skipped when ``value`` is None ("all")."""
    if value is None:
        return df
    return df.where(F.col(col) == F.lit(value))


def filter_in(df: DataFrame, col: str, values) -> DataFrame:
    return df.where(F.col(col).isin(list(values)))


def filter_ranges(df: DataFrame, bounds: dict[str, tuple]) -> DataFrame:
    """Conjunction of inclusive ranges. A bound of None leaves that side open,
    but the column must still hold a value: an open range drops nulls."""
    cond = F.lit(True)
    for col, (lo, hi) in bounds.items():
        c = F.col(col)
        cond = cond & c.isNotNull()
        if lo is not None:
            cond = cond & (c >= F.lit(lo))
        if hi is not None:
            cond = cond & (c <= F.lit(hi))
    return df.where(cond)


def year_bounds(years: tuple[int | None, int | None] | None, first_year: int) -> tuple[int, int]:
    """(lo, hi) of a year range, defaulting to first_year .. the current year."""
    lo, hi = years if years is not None else (None, None)
    return (first_year if lo is None else lo, dt.date.today().year if hi is None else hi)
