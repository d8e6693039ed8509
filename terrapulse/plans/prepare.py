"""Preparation jobs that write the tables the dashboard reads, and the
refresh entry point that runs them in order.

Each job is a DataFrame function (what the table holds) plus a writer. The
``run_*`` functions write into a fresh folder under the cluster's shared
checkpoint folder and return the written table read back, so a run proves
the write as well as the content.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.functions.sqltext import CURRENT_EVENTS_CTE, day_first_date
from terrapulse.operators.dedup import current_events, distinct_rows
from terrapulse.plans.conflict import with_event_date
from terrapulse.plans.risk import ingest_risk_workbooks, prepare_risk_map
from terrapulse.plans.series import prepare_series
from terrapulse.plans.survey import prepare_survey, prepare_survey_map
from terrapulse.sources import tables
from terrapulse.sources.boundaries import BOUNDARY_COLUMNS, check_outlines
from terrapulse.sources.schemas import CONFLICT_EVENTS
from terrapulse.sources.sinks import mark_complete, new_run_name, run_folder, write_prepared
from terrapulse.sources.vulnerability import parse_vulnerability_lines
from terrapulse.streaming.events import current_table, upsert_delivery

log = logging.getLogger(__name__)

EVENT_COLUMNS = [f.name for f in CONFLICT_EVENTS.fields]


# --- conflict events ------------------------------------------------------------------


def typed_events(events: DataFrame) -> DataFrame:
    """Every distinct delivered row once, with event_date parsed by the
    day-first rule (unreadable dates become null; no row is dropped)."""
    return with_event_date(distinct_rows(events.select(*EVENT_COLUMNS)))


def read_deliveries(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Delivered event rows with the declared schema, from Parquet files or
    from comma-separated files with a header (typed column by column, bad
    values becoming null). Quoted notes may hold line breaks, commas and
    doubled quotation marks."""
    if fmt == "csv":
        from terrapulse.sources.csv import scan_csv

        return scan_csv(spark, path, CONFLICT_EVENTS, multiline=True)
    return spark.read.schema(CONFLICT_EVENTS).parquet(path)


def ingest_conflict_events(spark: SparkSession, source_path: str, out_path: str, fmt: str = "parquet") -> dict:
    """Read delivered rows with the declared schema, write the typed event
    table partitioned by year (a null year gets its own partition) and report
    the row count and the rows whose date did not parse."""
    raw = read_deliveries(spark, source_path, fmt)
    write_prepared(typed_events(raw), out_path, ["year"])
    written = spark.read.parquet(out_path)
    report = written.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_date").isNull()).alias("unparsed_dates"),
    ).first()
    out = {"rows": report["rows"], "unparsed_dates": report["unparsed_dates"], "path": out_path}
    log.info("ingested conflict events: %s", out)
    return out


def run_ingest_conflict_events(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "conflict_events")
    ingest_conflict_events(spark, tables.table_path(data_dir, "conflict_events"), out)
    return spark.read.parquet(out).select(*EVENT_COLUMNS)


def run_upsert_conflict_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered rows into an empty current-event table and return
    the stored result."""
    root = run_folder(spark, "current_events")
    upsert_delivery(spark, tables.conflict_events(spark, data_dir), root)
    return current_table(spark, root).select(*EVENT_COLUMNS)


# --- prepared survey, series and risk tables ---------------------------------------------

SURVEY_COLUMNS = [
    "data_id", "survey_id", "survey_year", "indicator_id", "indicator", "country_name", "country_code",
    "characteristic_category", "region_label", "value", "coordinates", "location", "iso3",
]
SERIES_COLUMNS = ["topic", "country", "country_label", "period", "indicator", "indicator_label", "value"]


def run_prepare_survey_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared survey table and return it as written."""
    out = run_folder(spark, "survey")
    write_prepared(
        prepare_survey(tables.survey_values(spark, data_dir), tables.country_names(spark, data_dir)), out
    )
    return spark.read.parquet(out).select(*SURVEY_COLUMNS)


def run_prepare_survey_map_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide regional map table and return it as written."""
    out = run_folder(spark, "survey_map")
    df = prepare_survey_map(tables.survey_values(spark, data_dir))
    write_prepared(df, out)
    return spark.read.parquet(out).select(*df.columns)


def run_prepare_series_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check and write the series rows, one Parquet folder per topic, and
    return them as written. A repeated cell with different values fails the
    job before anything is written."""
    out = run_folder(spark, "series")
    write_prepared(prepare_series(tables.indicator_series(spark, data_dir)), out, ["topic"])
    return spark.read.parquet(out).select(*SERIES_COLUMNS)


def run_risk_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the risk score table and return it as written."""
    out = run_folder(spark, "risk_scores")
    df = ingest_risk_workbooks(tables.risk_cells(spark, data_dir))
    write_prepared(df, out)
    return spark.read.parquet(out).select(*df.columns)


def run_risk_map_table(spark: SparkSession, data_dir: str, workbook: str | None = None) -> DataFrame:
    """Write the risk map of one workbook (default: the latest) and return it
    as written."""
    out = run_folder(spark, "risk_map")
    df = prepare_risk_map(tables.admin_boundaries(spark, data_dir), tables.risk_cells(spark, data_dir), workbook)
    write_prepared(df, out)
    return spark.read.parquet(out).select(*df.columns)


# --- outlines ---------------------------------------------------------------------------


def ingest_boundaries(outlines: DataFrame, out_path: str, quarantine_path: str) -> None:
    """Write valid outlines (with their vertex count) to the boundary table
    and set the others aside with the reason."""
    checked = check_outlines(outlines)
    write_prepared(checked.where(F.col("problem").isNull()).drop("problem"), out_path)
    write_prepared(checked.where(F.col("problem").isNotNull()), quarantine_path)


def run_ingest_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_folder(spark, "boundaries")
    ingest_boundaries(tables.admin_boundaries(spark, data_dir), f"{out}/valid", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/valid").select(*BOUNDARY_COLUMNS, "n_vertices")


# --- refresh ------------------------------------------------------------------------------


def refresh_dashboard_tables(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Run every preparation job in order and write a new set of prepared
    tables under ``root``; returns one row per table with its path and row
    count.

    Each refresh writes a new run folder and marks it complete at the end;
    readers (``plans.dashboard.PreparedTables``) take the newest complete
    run, so a refresh that fails halfway is never read and earlier runs stay
    readable while a new one is written."""
    out_dir = f"{root.rstrip('/')}/{new_run_name()}"
    paths: dict[str, str] = {}

    def put(name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        paths[name] = f"{out_dir}/{name}"
        write_prepared(df, paths[name], partition_by)

    ingest_conflict_events(spark, tables.table_path(data_dir, "conflict_events"), f"{out_dir}/conflict_events")
    paths["conflict_events"] = f"{out_dir}/conflict_events"
    put("current_events", current_events(spark.read.parquet(paths["conflict_events"]).select(*EVENT_COLUMNS)))
    survey = tables.survey_values(spark, data_dir)
    put("survey", prepare_survey(survey, tables.country_names(spark, data_dir)))
    put("survey_map", prepare_survey_map(survey))
    put("series", prepare_series(tables.indicator_series(spark, data_dir)), ["topic"])
    cells = tables.risk_cells(spark, data_dir)
    put("risk_scores", ingest_risk_workbooks(cells))
    boundaries = tables.admin_boundaries(spark, data_dir)
    ingest_boundaries(boundaries, f"{out_dir}/boundaries", f"{out_dir}/boundaries_quarantine")
    paths["boundaries"] = f"{out_dir}/boundaries"
    paths["boundaries_quarantine"] = f"{out_dir}/boundaries_quarantine"
    put("risk_map", prepare_risk_map(spark.read.parquet(paths["boundaries"]).drop("n_vertices"), cells))
    put("vulnerability", parse_vulnerability_lines(tables.vulnerability_lines(spark, data_dir)))

    mark_complete(spark, out_dir)
    summary = None
    for name, path in paths.items():
        row = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table"), F.lit(path).alias("path"), "n_rows"
        )
        summary = row if summary is None else summary.unionByName(row)
    return summary


def run_refresh_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_dashboard_tables(spark, data_dir, run_folder(spark, "prepared"))


_TYPED_SELECT = ", ".join(
    f"{day_first_date('event_date')} AS event_date" if c == "event_date" else c for c in EVENT_COLUMNS
)

INGEST_CONFLICT_EVENTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM conflict_events)
SELECT {_TYPED_SELECT} FROM d
"""

UPSERT_CONFLICT_EVENTS_SQL = f"""
WITH {CURRENT_EVENTS_CTE}
SELECT {_TYPED_SELECT} FROM current_events
"""

INGEST_BOUNDARIES_SQL = """
SELECT *, CAST(len(flatten(flatten(geometry))) AS BIGINT) AS n_vertices FROM admin_boundaries
WHERE geometry IS NOT NULL AND len(geometry) >= 1
  AND list_bool_and(list_transform(geometry, lambda p: len(p) >= 1))
  AND list_bool_and(list_transform(flatten(flatten(geometry)), lambda v: len(v) = 2
      AND v[1] IS NOT NULL AND v[2] IS NOT NULL AND abs(v[1]) <= 180 AND abs(v[2]) <= 90))
  AND list_bool_and(list_transform(flatten(geometry), lambda r: len(r) >= 4 AND r[1] = r[len(r)]))
"""
