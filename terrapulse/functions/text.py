"""Text expressions: region labels, location keys, marker labels, headers."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

NA = "NA"


def strip_leading_dots(label: Column) -> Column:
    """Remove every '.' at the start of a region label ('..Kanem' -> 'Kanem').
    Inner dots and spaces are kept."""
    return F.regexp_replace(label, r"^\.+", "")


#: Latin letters with an accent, and the same letters without.
_ACCENTED = [c for c in map(chr, range(0xC0, 0x250)) if unicodedata.normalize("NFD", c)[0].isascii()]
_PLAIN = [unicodedata.normalize("NFD", c)[0] for c in _ACCENTED]


def fold_accents(text: Column) -> Column:
    """Latin letters without their accents ('Ségou' -> 'Segou'), whether an
    accent is part of the letter or follows it as a mark of its own."""
    return F.regexp_replace(F.translate(text, "".join(_ACCENTED), "".join(_PLAIN)), r"\p{M}+", "")


def na_text(value: Column) -> Column:
    """A value as text, with 'NA' for a missing value."""
    return F.coalesce(value.cast("string"), F.lit(NA))


def location_key(country_code: Column, region_label: Column) -> Column:
    """'code-label' with leading dots removed from the label and 'NA' for a
    missing piece, e.g. ('TD', '..Kanem') -> 'TD-Kanem', ('TD', null) -> 'TD-NA'."""
    return F.concat(na_text(country_code), F.lit("-"), na_text(strip_leading_dots(region_label)))


def captioned(pairs: list[tuple[str, Column]], sep: str = "; ") -> Column:
    """One plain-text description from (caption, value) pairs:
    'Caption: value; Caption: value', with 'NA' for missing values."""
    pieces: list[Column] = []
    for i, (caption, value) in enumerate(pairs):
        prefix = ("" if i == 0 else sep) + caption + ": "
        pieces.append(F.lit(prefix))
        pieces.append(na_text(value))
    return F.concat(*pieces)


def one_decimal_label(name: Column, value: Column) -> Column:
    """'name: 12.3', the value rounded half-even to one decimal, or 'name: NA'."""
    from terrapulse.functions.numeric import round_half_even

    shown = F.when(value.isNotNull(), F.format_string("%.1f", round_half_even(value, 1)))
    return F.concat(na_text(name), F.lit(": "), F.coalesce(shown, F.lit(NA)))


def clean_header(text: Column) -> Column:
    """Header text to a snake_case column name: lower case, '%' becomes
    'percent', each run of other characters that are neither letters nor digits
    becomes '_', and '_' is trimmed from both ends."""
    lowered = F.replace(F.lower(text), F.lit("%"), F.lit("percent"))
    snake = F.regexp_replace(lowered, r"[^\p{L}\p{N}]+", "_")
    return F.regexp_replace(snake, r"^_+|_+$", "")
