"""Numeric and conditional expressions: rounding, thresholds, recoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, digits: int) -> Column:
    """Round halves to even after scaling by 10**digits, so 2.675 gives 2.68
    at two places (the scaled value 267.5 rounds to 268)."""
    if digits == 0:
        return F.bround(value, 0)
    scale = float(10**digits)
    return F.bround(value * F.lit(scale), 0) / F.lit(scale)


def threshold_band(value: Column, bands: list[tuple[float, str]], otherwise: str) -> Column:
    """Label by strict '>' thresholds, tested in the given order; a missing
    value stays missing. E.g. [(40, 'danger'), (20, 'warning')], 'primary'."""
    expr = None
    for cut, label in bands:
        cond = value > F.lit(cut)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(value.isNotNull(), F.lit(otherwise))


def recode(value: Column, mapping: list[tuple[str, str]]) -> Column:
    """Map known texts to new labels; every other text becomes null."""
    expr = None
    for source, target in mapping:
        cond = value == F.lit(source)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return expr


def number_from_text(text: Column) -> Column:
    """Trimmed text as a double. Anything but digits with an optional sign,
    point and exponent gives null, so neither ``12f`` nor ``NaN`` is a number."""
    shape = r"^[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?\z"
    return F.when(F.trim(text).rlike(shape), F.trim(text).try_cast("double"))
