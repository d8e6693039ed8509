"""The country lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalised_name(col: str):
    """Whole-name match key: trimmed and lower-cased, accents kept."""
    return F.lower(F.trim(F.col(col)))


def country_codes(df: DataFrame, name_col: str, lookup: DataFrame, out_col: str = "iso3") -> DataFrame:
    """Add the ISO alpha-3 code of ``name_col`` from a spelling lookup
    (columns name, iso3). Names match as a whole after trimming and ignoring
    case, so 'Niger' never takes 'Nigeria'. Unknown names get null."""
    codes = (
        lookup.select(normalised_name("name").alias("__name_key"), F.col("iso3"))
        .groupBy("__name_key")
        .agg(F.min("iso3").alias(out_col))
    )
    keyed = df.withColumn("__name_key", normalised_name(name_col))
    return keyed.join(codes, "__name_key", "left").drop("__name_key")
