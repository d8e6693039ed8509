"""Every dashboard chart for every country choice, in one table.

The charts are computed from prepared tables: current events, cleaned survey
rows and typed series. A dashboard then reads the answer to a changed control
instead of computing it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapulse.constants import DEFAULT_INDICATOR_LABEL, OUT_OF_SCHOOL, PRIMARY_COMPLETION, SECONDARY_COMPLETION
from terrapulse.operators.dedup import mark_current
from terrapulse.plans import series as S
from terrapulse.plans import survey as SV
from terrapulse.plans.conflict import fatality_trend_all_countries
from terrapulse.plans.prepare import prepare_series, prepare_survey
from terrapulse.sources import tables
from terrapulse.sources.sinks import run_folder, write_prepared
from terrapulse.streaming.events import upsert_delivery

#: The choice that means no country filter.
ALL_COUNTRIES = "Sahel G5"


def _for_choices(df: DataFrame, country: str) -> DataFrame:
    """Each row under the choice of its country and under all countries."""
    choices = F.array_distinct(F.array_compact(F.array(F.lit(ALL_COUNTRIES), F.col(country))))
    return df.withColumn("choice", F.explode(choices))


def _scope_to_choice(df: DataFrame) -> DataFrame:
    choice = F.when(F.col("scope") == "ALL", F.lit(ALL_COUNTRIES)).otherwise(F.col("scope"))
    return df.where(F.col("scope").isNotNull()).withColumn("choice", choice)


def _long(view: str, answers: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """A view's answers as one row for each measure."""
    texts = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")]
    values = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures))
    return answers.select(
        "choice", F.lit(view).alias("view"), texts[0].alias("item"), texts[1].alias("sub_item"), F.inline(values)
    )


def country_dashboard_bundle(events: DataFrame, survey: DataFrame, series: DataFrame) -> DataFrame:
    """``choice``, ``view``, ``item``, ``sub_item``, ``measure`` and ``value``:
    what each chart's query gives for each country, and for all together under
    ``ALL_COUNTRIES``, with its other parameters at their defaults.

    ``events`` holds current events. ``item`` and ``sub_item`` are the answer's
    key columns as text. A choice that a chart has no rows for is left out.
    All choices are computed together, not one by one."""
    trend = _scope_to_choice(fatality_trend_all_countries(events))
    by_type = trend.groupBy("choice", "event_type").agg(F.sum("fatalities").alias("fatalities"))
    by_type = by_type.withColumn(
        "share", F.try_divide("fatalities", F.sum("fatalities").over(Window.partitionBy("choice")))
    )
    lowest = _scope_to_choice(SV.vulnerable_regions_all(survey)).where(F.col("indicator") == DEFAULT_INDICATOR_LABEL)
    gauges = SV.indicator_gauges(_for_choices(survey, "country_name"), by=("choice",))
    any_data = F.max("has_data").over(Window.partitionBy("choice"))
    parity = _for_choices(SV.parity_and_literacy(survey), "country_name").withColumn("shown", any_data).where("shown")
    parts = [
        _long("fatality_trend", trend, ["year", "event_type"], ["fatalities"]),
        _long("fatality_distribution", by_type, ["event_type"], ["fatalities", "share"]),
        _long("vulnerable_regions", lowest, ["location", "indicator_id"], ["value"]),
        _long("indicator_gauges", gauges, ["indicator_id", "indicator"], ["value"]),
        _long("parity_vs_literacy", parity, ["country_name", "location"], ["primary_parity", "secondary_parity", "literacy"]),
    ]
    for view, lines in (
        ("out_of_school_by_sex", OUT_OF_SCHOOL),
        ("primary_completion_by_sex", PRIMARY_COMPLETION),
        ("secondary_completion_by_sex", SECONDARY_COMPLETION),
    ):
        stored = S.sex_split_series(series, *lines, by_country=True).where(F.col("country_label").isNotNull())
        means = S.sex_split_series(series, *lines).withColumn("choice", F.lit(ALL_COUNTRIES))
        both = stored.withColumnRenamed("country_label", "choice").unionByName(means)
        parts.append(_long(view, both, ["period"], ["female", "male"]))
    shared = _for_choices(series, "country_label")
    for query in (S.gender_parity_by_level, S.enrolment_funnel, S.pupil_teacher_ratios):
        parts.append(_long(query.__name__, query(shared, by=("choice",)), ["indicator_label"], ["value"]))
    return reduce(DataFrame.unionByName, parts)


def run_country_dashboard_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared tables, answer all charts from them, and return the
    bundle as written."""
    root = run_folder(spark, "dashboard")
    upsert_delivery(spark, tables.conflict_events(spark, data_dir), f"{root}/current_events")
    names = tables.country_names(spark, data_dir)
    write_prepared(prepare_survey(tables.survey_values(spark, data_dir), names), f"{root}/survey")
    write_prepared(prepare_series(tables.indicator_series(spark, data_dir)), f"{root}/series", ["topic"])
    bundle = country_dashboard_bundle(
        mark_current(spark.read.parquet(f"{root}/current_events")),
        spark.read.parquet(f"{root}/survey"),
        spark.read.parquet(f"{root}/series"),
    )
    write_prepared(bundle, f"{root}/bundle")
    return spark.read.parquet(f"{root}/bundle")
