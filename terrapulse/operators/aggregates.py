"""Aggregate expressions with the dashboard's missing-value rules.

All are ordinary Spark aggregates, so they run as a partial aggregate before
the shuffle and a final one after it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nonzero(value: Column) -> Column:
    """The value when it is neither missing, NaN nor 0; otherwise null."""
    return F.when((value != 0) & ~F.isnan(value), value)


def mean_nonzero(value: Column) -> Column:
    """Unweighted mean that skips zeros and missing values; null when nothing
    is left (the group itself is kept)."""
    return F.avg(nonzero(value))


def max_nonzero(value: Column) -> Column:
    """Largest value that is neither missing nor 0 (negative values count)."""
    return F.max(nonzero(value))


def sum_or_zero(value: Column) -> Column:
    """Sum of the non-missing values, 0 when all are missing."""
    return F.coalesce(F.sum(value), F.lit(0).cast("long"))


def count_distinct_keys(value: Column) -> Column:
    """Exact distinct count in which a missing value counts as one value."""
    return F.count_distinct(F.struct(value.alias("k")))
