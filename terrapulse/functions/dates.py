"""The day-first date rule for delivered event dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from terrapulse.constants import MONTH_NAMES

_SEPARATORS = r"[ \-/.]+"
_MONTH_NUMBERS = {name: number for full, short, number in MONTH_NAMES for name in (full, short)}
_MONTH_WORDS = "|".join(sorted(_MONTH_NUMBERS, key=len, reverse=True))
# The separator-normalised text must be exactly: day, month (number or name), four-digit year.
_SHAPE = rf"(?i)^[0-9]{{1,2}} ([0-9]{{1,2}}|{_MONTH_WORDS}) [0-9]{{4}}\z"


def _days_in_month(year: Column, month: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )


def parse_day_first(text: Column) -> Column:
    """Parse day-first date text into a date.

    The text is split on runs of spaces, '-', '/' and '.'; it must give exactly
    day, month and year. The day is 1-31, the month a number 1-12 or an English
    month name (full or three letters, any case), the year four digits.
    Impossible days ('31/02/2015'), two-digit years and anything else give null.
    Examples: '30 June 2018', '30-Jun-2018', '5  Mar. 2014', '01/02/2018'.

    The text is normalised to 'd M yyyy' with one regular expression and
    checked against the accepted shape; the day is then checked against the
    length of its month (leap years included) before the date is built, so
    every step is a plain built-in expression.
    """
    normalised = F.trim(F.regexp_replace(text, _SEPARATORS, " "))
    parts = F.split(normalised, " ")
    names = F.create_map(*[x for k, v in _MONTH_NUMBERS.items() for x in (F.lit(k), F.lit(v))])
    token = F.get(parts, 1)
    # Month names are ASCII, so an ASCII case fold is enough here.
    ascii_lower = F.translate(token, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    month = F.coalesce(names[ascii_lower], token.try_cast("int"))
    day = F.get(parts, 0).try_cast("int")
    year = F.get(parts, 2).try_cast("int")
    valid = (
        normalised.rlike(_SHAPE)
        & month.between(1, 12)
        & (day >= 1)
        & (day <= _days_in_month(year, month))
    )
    return F.when(valid, F.make_date(year, month, day))
