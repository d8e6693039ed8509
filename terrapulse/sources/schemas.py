"""Declared schemas of the raw input tables.

Declaring them keeps reads stable when a delivery adds, drops or retypes a
column, and saves the footer scan of schema inference.
"""

from pyspark.sql import types as T

GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))

CONFLICT_EVENTS = T.StructType(
    [
        T.StructField("data_id", T.LongType()),
        T.StructField("event_id_cnty", T.StringType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("actor1", T.StringType()),
        T.StructField("actor2", T.StringType()),
        T.StructField("interaction", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("admin1", T.StringType()),
        T.StructField("admin2", T.StringType()),
        T.StructField("admin3", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("geo_precision", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("fatalities", T.LongType()),
        T.StructField("upload_ts", T.TimestampType()),
    ]
)

SURVEY_VALUES = T.StructType(
    [
        T.StructField("data_id", T.LongType()),
        T.StructField("survey_id", T.StringType()),
        T.StructField("survey_year", T.IntegerType()),
        T.StructField("indicator_id", T.StringType()),
        T.StructField("indicator", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("characteristic_category", T.StringType()),
        T.StructField("region_label", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("coordinates", T.StringType()),
    ]
)

INDICATOR_SERIES = T.StructType(
    [
        T.StructField("series_code", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_label", T.StringType()),
        T.StructField("indicator", T.StringType()),
        T.StructField("indicator_label", T.StringType()),
        T.StructField("frequency", T.StringType()),
        T.StructField("original_period", T.StringType()),
        T.StructField("period", T.DateType()),
        T.StructField("original_value", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

RISK_CELLS = T.StructType(
    [
        T.StructField("workbook", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("col_no", T.IntegerType()),
        T.StructField("cell_ref", T.StringType()),
        T.StructField("cell_type", T.StringType()),
        T.StructField("cell_text", T.StringType()),
    ]
)

ADMIN_BOUNDARIES = T.StructType(
    [
        T.StructField("feature_id", T.LongType()),
        T.StructField("admin", T.StringType()),
        T.StructField("adm0_a3", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("name_fr", T.StringType()),
        T.StructField("region_sub", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("geometry", GEOMETRY),
    ]
)

COUNTRY_NAMES = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("iso3", T.StringType()),
        T.StructField("survey_code", T.StringType()),
    ]
)

VULNERABILITY_LINES = T.StructType(
    [
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

TABLES = {
    "conflict_events": CONFLICT_EVENTS,
    "survey_values": SURVEY_VALUES,
    "indicator_series": INDICATOR_SERIES,
    "risk_cells": RISK_CELLS,
    "admin_boundaries": ADMIN_BOUNDARIES,
    "country_names": COUNTRY_NAMES,
    "vulnerability_lines": VULNERABILITY_LINES,
}

# The current-event table: one row per data_id, event_date parsed to a date.
CURRENT_EVENTS = T.StructType(
    [T.StructField(f.name, T.DateType() if f.name == "event_date" else f.dataType) for f in CONFLICT_EVENTS.fields]
)
