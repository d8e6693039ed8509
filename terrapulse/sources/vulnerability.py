"""The semicolon-separated country vulnerability file with decimal commas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapulse.functions.numeric import number_from_text

FIRST_VALUE_FIELD = 3
LAST_FIELD = 37


def decimal_comma(text) -> F.Column:
    """Text with ',' as the decimal point read as a double ('3,70E-05' is
    0.000037); empty or unreadable text is null."""
    return number_from_text(F.regexp_replace(text, ",", "."))


def parse_vulnerability_lines(lines: DataFrame, last_field: int = LAST_FIELD) -> DataFrame:
    """One row per country line and value field: line_no, country, iso3,
    field_no, header (the header text at that position, unchanged) and value.

    Fields are found by position, so the two identically named headers stay
    apart. The header lookup holds one row per field."""
    header = (
        lines.where(F.col("line_no") == 1)
        .select(F.posexplode(F.split(F.col("line"), ";", -1)).alias("pos", "header"))
        .select((F.col("pos") + 1).alias("field_no"), "header")
        .where(F.col("field_no").between(FIRST_VALUE_FIELD, last_field))
    )
    fields = lines.where(F.col("line_no") > 1).select(
        "line_no", F.split(F.col("line"), ";", -1).alias("fields")
    )
    long = fields.select(
        "line_no",
        F.get(F.col("fields"), 0).alias("country"),
        F.get(F.col("fields"), 1).alias("iso3"),
        F.explode(F.sequence(F.lit(FIRST_VALUE_FIELD), F.lit(last_field))).alias("field_no"),
        "fields",
    )
    return long.join(header, "field_no", "left").select(
        "line_no",
        "country",
        "iso3",
        "field_no",
        "header",
        decimal_comma(F.get(F.col("fields"), F.col("field_no") - 1)).alias("value"),
    )
