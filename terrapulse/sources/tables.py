"""Reading the raw input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrapulse.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    Filters and projections applied later reach the Parquet scan as pushed
    filters and a pruned read schema.
    """
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def conflict_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "conflict_events")


def survey_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "survey_values")


def indicator_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "indicator_series")


def risk_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "risk_cells")


def admin_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "admin_boundaries")


def country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_names")


def vulnerability_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vulnerability_lines")
