"""Text-file readers: round trips through files written by Spark."""

import os

from pyspark.sql import types as T

from terrapulse.sources import tables
from terrapulse.sources.csv import scan_csv, scan_csv_decimal_comma
from terrapulse.sources.schemas import INDICATOR_SERIES


def test_csv_round_trip(spark, sf0001, scratch_dir):
    series = tables.indicator_series(spark, sf0001)
    path = os.path.join(scratch_dir, "series_csv")
    series.write.option("header", True).csv(path)
    back = scan_csv(spark, path, INDICATOR_SERIES, missing=("",))
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    assert sorted(map(tuple, back.collect()), key=key) == sorted(map(tuple, series.collect()), key=key)


def test_semicolon_decimal_comma(spark, sf0001, scratch_dir):
    lines = tables.vulnerability_lines(spark, sf0001).orderBy("line_no")
    path = os.path.join(scratch_dir, "vuln.csv")
    lines.select("line").coalesce(1).write.text(path)
    header = lines.first().line.split(";")
    fields = [T.StructField("country", T.StringType()), T.StructField("iso3", T.StringType())]
    fields += [T.StructField(f"f{i}", T.DoubleType()) for i in range(3, len(header) + 1)]
    df = scan_csv_decimal_comma(spark, path, T.StructType(fields))
    assert df.count() == lines.count() - 1
    parsed = {r.iso3: r for r in df.collect()}
    raw = {l.split(";")[1]: l.split(";") for l in (r.line for r in lines.collect()[1:])}
    for iso3, parts in raw.items():
        text = parts[2].strip() if len(parts) > 2 else ""
        expected = float(text.replace(",", ".")) if text else None
        assert parsed[iso3].f3 == expected


def test_csv_notes_keep_line_breaks_commas_and_quotation_marks(spark, tmp_path):
    """The rows are made up for the test."""
    (tmp_path / "a.csv").write_text(
        'data_id,notes,latitude,country\n'
        '1,"  Raid, at dawn.\nThey said ""leave"".\n",12.5, Mali\t\n'
        '2,"NA",12f,""\n'
    )
    schema = T.StructType().add("data_id", "long").add("notes", "string").add("latitude", "double").add("country", "string")
    rows = [tuple(r) for r in scan_csv(spark, str(tmp_path), schema, multiline=True).orderBy("data_id").collect()]
    assert rows == [(1, 'Raid, at dawn.\nThey said "leave".\n', 12.5, "Mali"), (2, None, None, None)]
