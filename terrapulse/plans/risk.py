"""Risk-score and vulnerability queries, and the risk map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.constants import NULL_MARKERS, RISK_SCORE_SHEET, RISK_SCORES, SAHEL_ISO3
from terrapulse.functions.text import one_decimal_label
from terrapulse.operators.geo import class_breaks
from terrapulse.operators.ranking import top_with_ties
from terrapulse.plans.survey import class_breaks_sql
from terrapulse.sources import tables
from terrapulse.sources.vulnerability import parse_vulnerability_lines
from terrapulse.sources.workbooks import latest_workbook, score_rows

OUTLINE_COLUMNS = ("admin", "adm0_a3", "name", "name_fr", "region_sub", "latitude", "longitude", "geometry")


def ingest_risk_workbooks(cells: DataFrame) -> DataFrame:
    """Score rows of the five listed countries from every workbook."""
    return score_rows(cells)


_MARKERS_SQL = ", ".join(f"'{m}'" for m in NULL_MARKERS)
_CLEAN_SQL = (
    "regexp_replace(regexp_replace(replace(lower(cell_text), '%', 'percent'), "
    "'[^\\p{L}\\p{N}]+', '_', 'g'), '^_+|_+$', '', 'g')"
)
INGEST_RISK_WORKBOOKS_SQL = f"""
WITH s AS (SELECT * FROM risk_cells WHERE sheet = '{RISK_SCORE_SHEET}'),
h0 AS (SELECT workbook, col_no, {_CLEAN_SQL} AS base FROM s WHERE row_no = 1),
h AS (SELECT workbook, col_no,
        CASE WHEN n = 1 THEN base ELSE base || '_' || CAST(n AS VARCHAR) END AS name
      FROM (SELECT *, row_number() OVER (PARTITION BY workbook, base ORDER BY col_no) AS n FROM h0)),
c AS (SELECT s.workbook, s.row_no, h.name,
        CASE WHEN trim(s.cell_text) IN ({_MARKERS_SQL}) THEN NULL ELSE s.cell_text END AS text
      FROM s JOIN h ON s.workbook = h.workbook AND s.col_no = h.col_no WHERE s.row_no > 2),
w AS (SELECT workbook, row_no, trim(max(CASE WHEN name = 'iso3' THEN text END)) AS iso3,
        max(CASE WHEN name = 'admin1' THEN text END) AS admin1,
        {", ".join(f"TRY_CAST(trim(max(CASE WHEN name = '{s}' THEN text END)) AS DOUBLE) AS {s}" for s in RISK_SCORES)}
      FROM c GROUP BY workbook, row_no)
SELECT * FROM w WHERE iso3 IN ({", ".join(f"'{c}'" for c in SAHEL_ISO3)})
"""


def workbook_scores(cells: DataFrame, workbook: str | None) -> DataFrame:
    """Score rows of one workbook; by default the latest release (greatest
    file name), found by a scalar subquery of the same plan."""
    chosen = F.lit(workbook) if workbook is not None else latest_workbook(cells)
    return score_rows(cells.where(F.col("workbook") == chosen))


def prepare_risk_map(
    boundaries: DataFrame, cells: DataFrame, workbook: str | None = None, same_country: bool = False
) -> DataFrame:
    """Region outlines left-joined to one workbook's score rows (default: the
    latest release) by exact region name, optionally also by country code.
    Every outline is kept; an outline with several matching score rows
    repeats once per match."""
    scores = workbook_scores(cells, workbook).withColumnRenamed("row_no", "score_row")
    cond = boundaries["name"] == scores["admin1"]
    if same_country:
        cond = cond & (boundaries["adm0_a3"] == scores["iso3"])
    joined = boundaries.join(scores, cond, "left")
    return joined.select(
        boundaries["feature_id"], scores["score_row"], *[boundaries[c] for c in OUTLINE_COLUMNS], *RISK_SCORES
    )


_LATEST_SQL = f"(SELECT max(workbook) FROM risk_cells WHERE sheet = '{RISK_SCORE_SHEET}')"
PREPARE_RISK_MAP_SQL = f"""
WITH r AS ({INGEST_RISK_WORKBOOKS_SQL})
SELECT b.feature_id, r.row_no AS score_row, {", ".join(f"b.{c}" for c in OUTLINE_COLUMNS)},
       {", ".join(f"r.{s}" for s in RISK_SCORES)}
FROM admin_boundaries b LEFT JOIN (SELECT * FROM r WHERE workbook = {_LATEST_SQL}) r ON b.name = r.admin1
"""


def risk_choropleth(risk_map: DataFrame, score: str = "risk") -> DataFrame:
    """Map of one risk score over all outlines, with a round-number value
    class and a one-decimal label."""
    if score not in RISK_SCORES:
        raise ValueError(f"unknown score {score}")
    rows = risk_map.select(
        "feature_id", "score_row", "admin", "name", "name_fr", "geometry", F.col(score).alias("value")
    )
    return class_breaks(rows, "value").withColumn("label", one_decimal_label(F.col("name"), F.col("value")))


RISK_CHOROPLETH_SQL = f"""
WITH m AS ({PREPARE_RISK_MAP_SQL}),
t AS (SELECT feature_id, score_row, admin, name, name_fr, geometry, risk AS value FROM m)
{class_breaks_sql('t', 'name').replace('WITH b AS', ', b AS', 1)}
"""


def risk_ranking(cells: DataFrame, workbook: str | None = None, score: str = "risk", n: int = 10) -> DataFrame:
    """The n regions with the highest value of one score in one workbook,
    ties at the cut kept."""
    if score not in RISK_SCORES:
        raise ValueError(f"unknown score {score}")
    rows = workbook_scores(cells, workbook).select("row_no", "iso3", "admin1", F.col(score).alias("value"))
    return top_with_ties(rows, "value", n).select("row_no", "iso3", "admin1", "value", "rank").orderBy(
        F.col("value").desc(), "row_no"
    )


RISK_RANKING_SQL = f"""
WITH r AS ({INGEST_RISK_WORKBOOKS_SQL}),
k AS (SELECT row_no, iso3, admin1, risk AS value, CAST(rank() OVER (ORDER BY risk DESC) AS INTEGER) AS rank
      FROM r WHERE workbook = {_LATEST_SQL} AND risk IS NOT NULL)
SELECT * FROM k WHERE rank <= 10 ORDER BY value DESC, row_no
"""


def _strip_space(col):
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def risk_release_spread(cells: DataFrame) -> DataFrame:
    """How each region's overall risk score varies across workbook releases."""
    rows = score_rows(cells).withColumn("admin1", _strip_space(F.col("admin1")))
    has = F.col("risk").isNotNull()
    return rows.groupBy("iso3", "admin1").agg(
        F.count_distinct(F.when(has, F.col("workbook"))).alias("n_releases"),
        F.min("risk").alias("min_risk"),
        F.max("risk").alias("max_risk"),
        F.avg("risk").alias("mean_risk"),
    )


RISK_RELEASE_SPREAD_SQL = f"""
WITH r AS ({INGEST_RISK_WORKBOOKS_SQL})
SELECT iso3, regexp_replace(admin1, '^\\s+|\\s+$', '', 'g') AS admin1,
       count(DISTINCT CASE WHEN risk IS NOT NULL THEN workbook END) AS n_releases,
       min(risk) AS min_risk, max(risk) AS max_risk, avg(risk) AS mean_risk
FROM r GROUP BY ALL
"""


def parse_vulnerability_file(lines: DataFrame) -> DataFrame:
    """One typed value per country and field of the vulnerability file."""
    return parse_vulnerability_lines(lines)


PARSE_VULNERABILITY_FILE_SQL = """
WITH h AS (SELECT CAST(generate_subscripts(string_split(line, ';'), 1) AS INTEGER) AS field_no,
                  unnest(string_split(line, ';')) AS header
           FROM vulnerability_lines WHERE line_no = 1),
l AS (SELECT line_no, string_split(line, ';') AS f FROM vulnerability_lines WHERE line_no > 1),
x AS (SELECT line_no, f[1] AS country, f[2] AS iso3, CAST(n AS INTEGER) AS field_no, f[n] AS text
      FROM l, range(3, 38) t(n))
SELECT x.line_no, x.country, x.iso3, x.field_no, h.header,
       TRY_CAST(replace(trim(x.text), ',', '.') AS DOUBLE) AS value
FROM x LEFT JOIN h ON x.field_no = h.field_no
"""


def vulnerability_ranking(lines: DataFrame, field_no: int = 37, n: int = 10) -> DataFrame:
    """Countries of the vulnerability file ranked on one field, highest
    first, the top n with ties kept."""
    values = parse_vulnerability_lines(lines).where(F.col("field_no") == F.lit(field_no))
    return top_with_ties(values, "value", n).select("line_no", "country", "iso3", "value", "rank").orderBy(
        F.col("value").desc(), "line_no"
    )


VULNERABILITY_RANKING_SQL = f"""
WITH p AS ({PARSE_VULNERABILITY_FILE_SQL}),
k AS (SELECT line_no, country, iso3, value, CAST(rank() OVER (ORDER BY value DESC) AS INTEGER) AS rank
      FROM p WHERE field_no = 37 AND value IS NOT NULL)
SELECT * FROM k WHERE rank <= 10
"""


# --- runners ----------------------------------------------------------------------------


def run_ingest_risk_workbooks(spark: SparkSession, data_dir: str):
    return ingest_risk_workbooks(tables.risk_cells(spark, data_dir))


def run_prepare_risk_map(spark, data_dir, workbook=None, same_country=False):
    return prepare_risk_map(
        tables.admin_boundaries(spark, data_dir), tables.risk_cells(spark, data_dir), workbook, same_country
    )


def run_risk_choropleth(spark, data_dir, workbook=None, score="risk"):
    return risk_choropleth(run_prepare_risk_map(spark, data_dir, workbook), score)


def run_risk_ranking(spark, data_dir, workbook=None, score="risk", n=10):
    return risk_ranking(tables.risk_cells(spark, data_dir), workbook, score, n)


def run_risk_release_spread(spark, data_dir):
    return risk_release_spread(tables.risk_cells(spark, data_dir))


def run_parse_vulnerability_file(spark, data_dir):
    return parse_vulnerability_file(tables.vulnerability_lines(spark, data_dir))


def run_vulnerability_ranking(spark, data_dir, field_no=37, n=10):
    return vulnerability_ranking(tables.vulnerability_lines(spark, data_dir), field_no, n)
