"""Risk-score workbooks, delivered as one row per non-empty cell.

The score sheet has a header row, a row of scale markers, then one row per
first-level region. Turning cells into score rows is a join of the cells to
their cleaned header names and one conditional aggregate per sheet row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrapulse.functions.numeric import number_from_text
from terrapulse.constants import NULL_MARKERS, RISK_SCORE_SHEET, RISK_SCORES, SAHEL_ISO3
from terrapulse.functions.text import clean_header


def header_names(cells: DataFrame) -> DataFrame:
    """(workbook, col_no, name): row 1 cleaned into unique snake_case names; a
    repeated name gets _2, _3 in column order."""
    raw = cells.where(F.col("row_no") == 1).select("workbook", "col_no", clean_header(F.col("cell_text")).alias("base"))
    nth = F.row_number().over(Window.partitionBy("workbook", "base").orderBy("col_no"))
    return raw.withColumn("__nth", nth).select(
        "workbook",
        "col_no",
        F.when(F.col("__nth") == 1, F.col("base"))
        .otherwise(F.concat(F.col("base"), F.lit("_"), F.col("__nth").cast("string")))
        .alias("name"),
    )


def null_markers(text) -> F.Column:
    """The cell text, or null when its trimmed text is a no-data marker."""
    return F.when(~F.trim(text).isin(list(NULL_MARKERS)), text)


def score_rows(cells: DataFrame, sheet: str = RISK_SCORE_SHEET, countries=SAHEL_ISO3) -> DataFrame:
    """One row per scored region of the listed countries in every workbook:
    workbook, row_no, iso3, admin1 and the 12 scores as doubles.

    Row 2 (scale markers) is dropped; no-data markers and absent cells are
    null; score text is read as a double (exponents allowed), anything else
    is null. The header lookup holds one row per workbook and column."""
    sheet_cells = cells.where(F.col("sheet") == F.lit(sheet))
    names = header_names(sheet_cells)
    body = sheet_cells.where(F.col("row_no") > 2).join(names, ["workbook", "col_no"])
    text = null_markers(F.col("cell_text"))

    def field(name: str):
        return F.max(F.when(F.col("name") == F.lit(name), text))

    wide = body.groupBy("workbook", "row_no").agg(
        F.trim(field("iso3")).alias("iso3"),
        field("admin1").alias("admin1"),
        *[field(s).alias(s) for s in RISK_SCORES],
    )
    return wide.where(F.col("iso3").isin(list(countries))).select(
        "workbook",
        "row_no",
        "iso3",
        "admin1",
        *[number_from_text(F.col(s)).alias(s) for s in RISK_SCORES],
    )


def latest_workbook(cells: DataFrame, sheet: str = RISK_SCORE_SHEET) -> F.Column:
    """Name of the most recent workbook release (greatest file name), as a
    scalar subquery."""
    return cells.where(F.col("sheet") == F.lit(sheet)).agg(F.max("workbook").alias("w")).scalar()
