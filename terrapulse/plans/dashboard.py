"""Reading the prepared tables written by the refresh job.

Queries over prepared tables skip the work the refresh already did: the
stored current-event table holds one row per event with parsed dates, so
conflict queries run without deduplicating again; the map tables are read
instead of rebuilt; the series table is partitioned by topic, so a query on
one topic reads one folder.

    prepared = PreparedTables(spark, "s3://bucket/prepared")
    conflict.fatality_trend(prepared.current_events(), country="Mali")
    prepared.survey_choropleth("ED_LITR_W_LIT")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrapulse.constants import WOMEN_LITERACY
from terrapulse.operators.dedup import mark_current
from terrapulse.plans import conflict, series, survey
from terrapulse.plans.risk import risk_choropleth
from terrapulse.plans.survey import survey_choropleth
from terrapulse.sources.sinks import latest_complete_run


class PreparedTables:
    """The newest complete run of prepared tables under ``root`` (the folder
    given to the refresh job)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        folder = latest_complete_run(spark, root)
        if folder is None:
            raise FileNotFoundError(f"no complete refresh under {root}")
        self.folder = folder

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def current_events(self) -> DataFrame:
        """One row per event, its latest version, event_date as a date;
        marked so conflict queries do not deduplicate it again."""
        return mark_current(self._read("current_events"))

    def events(self) -> DataFrame:
        """Every distinct delivered row, partitioned by year."""
        return self._read("conflict_events")

    def survey(self) -> DataFrame:
        return self._read("survey")

    def survey_map(self) -> DataFrame:
        return self._read("survey_map")

    def series(self) -> DataFrame:
        return self._read("series")

    def risk_scores(self) -> DataFrame:
        return self._read("risk_scores")

    def risk_map(self) -> DataFrame:
        return self._read("risk_map")

    def boundaries(self) -> DataFrame:
        return self._read("boundaries")

    def vulnerability(self) -> DataFrame:
        return self._read("vulnerability")

    def survey_choropleth(self, indicator_id: str = WOMEN_LITERACY, country: str | None = None) -> DataFrame:
        return survey_choropleth(self.survey_map(), indicator_id, country)

    def risk_choropleth(self, score: str = "risk") -> DataFrame:
        return risk_choropleth(self.risk_map(), score)

    def answer(self, name: str, **params) -> DataFrame:
        """The answer of one of the queries that ``QUERIES`` lists."""
        if name in ("survey_choropleth", "risk_choropleth"):
            return getattr(self, name)(**params)
        for table, queries in QUERIES.items():
            for query in queries:
                if query.__name__ == name:
                    return query(getattr(self, table)(), **params)
        raise KeyError(f"{name} has no answer from prepared tables; run it on the raw ones")


#: The queries that need one prepared table, by that table. Queries about
#: deliveries and revisions need the raw ones.
QUERIES = {
    "current_events": (
        conflict.fatality_trend, conflict.fatality_distribution, conflict.fatality_trend_all_countries,
        conflict.conflict_headlines, conflict.headlines_by_country, conflict.event_points, conflict.event_clusters,
        conflict.deadliest_events, conflict.deadliest_locations, conflict.fatalities_by_admin_year,
        conflict.monthly_event_counts, conflict.civilian_share_by_year, conflict.events_by_actor,
    ),
    "survey": (
        survey.vulnerable_regions, survey.vulnerable_regions_fixed10, survey.vulnerable_regions_all,
        survey.indicator_gauges, survey.indicator_peaks, survey.country_profiles, survey.parity_vs_literacy,
        survey.parity_by_location, survey.indicator_hierarchy, survey.literacy_gender_gap, survey.wealth_profile,
    ),
    "series": (
        series.out_of_school_by_sex, series.primary_completion_by_sex, series.secondary_completion_by_sex,
        series.gender_parity_by_level, series.enrolment_funnel, series.pupil_teacher_ratios,
    ),
}
