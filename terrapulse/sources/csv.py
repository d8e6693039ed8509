"""Comma and semicolon text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrapulse.functions.numeric import number_from_text
from terrapulse.sources.vulnerability import decimal_comma

MISSING_TOKENS = ("", "NA")


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    missing=MISSING_TOKENS,
    multiline: bool = False,
) -> DataFrame:
    """Read comma-separated files with a header. Cells are read as text,
    lose spaces and tabs at both ends, and whole-cell missing markers (empty, 'NA') become null; with a
    schema each named column is then typed with ``try_cast`` (unreadable text
    becomes null instead of failing the job). Without one, types are inferred.

    ``multiline`` allows quoted values that span lines (free-text notes); it
    makes every file a single split, so large deliveries should come as many
    files."""
    if schema is None:
        return spark.read.csv(
            path, header=True, inferSchema=True, escape='"', nullValue="NA", multiLine=multiline,
            ignoreLeadingWhiteSpace=True, ignoreTrailingWhiteSpace=True,
        )
    raw = spark.read.csv(path, header=True, quote='"', escape='"', multiLine=multiline)
    cols = []
    for field in schema.fields:
        if field.name not in raw.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        text = F.btrim(F.col(f"`{field.name}`"), F.lit(" \t"))
        cleaned = F.when(~text.isin(list(missing)), text)
        if isinstance(field.dataType, T.DoubleType):
            typed = number_from_text(cleaned)
        else:
            typed = cleaned if isinstance(field.dataType, T.StringType) else cleaned.try_cast(field.dataType)
        cols.append(typed.alias(field.name))
    return raw.select(*cols)


def scan_csv_decimal_comma(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read semicolon-separated files with decimal commas, applying the
    schema's names by position (repeated header names stay apart); double
    columns read ',' as the decimal point, empty cells are null."""
    raw = spark.read.csv(path, sep=";", header=True, inferSchema=False)
    cols = []
    for i, field in enumerate(schema.fields):
        src = F.col(f"`{raw.columns[i]}`") if i < len(raw.columns) else F.lit(None).cast("string")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(decimal_comma(src).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            cols.append(src.alias(field.name))
        else:
            cols.append(F.trim(src).try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)
