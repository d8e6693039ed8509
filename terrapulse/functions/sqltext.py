"""SQL text shared by the plain-SQL statements of the queries.

The named queries keep a plain-SQL statement of what they return beside
their code (DuckDB dialect; the tests compare the two); these helpers spell
out the expressions those statements share.
"""

from __future__ import annotations

from terrapulse.constants import MONTH_NAMES


def day_first_date(col: str) -> str:
    """DuckDB expression for the day-first date rule applied to ``col``."""
    parts = f"list_filter(string_split_regex({col}, '[ /.-]+'), lambda x: x <> '')"
    month_cases = " ".join(
        f"WHEN lower({parts}[2]) IN ('{full}', '{short}') THEN {n}" for full, short, n in MONTH_NAMES
    )
    month = (
        f"(CASE WHEN regexp_full_match({parts}[2], '[0-9]{{1,2}}') "
        f"THEN TRY_CAST({parts}[2] AS INTEGER) {month_cases} END)"
    )
    ok = (
        f"len({parts}) = 3 AND regexp_full_match({parts}[1], '[0-9]{{1,2}}') "
        f"AND regexp_full_match({parts}[3], '[0-9]{{4}}') AND {month} BETWEEN 1 AND 12"
    )
    text = (
        f"lpad({parts}[3], 4, '0') || '-' || lpad(CAST({month} AS VARCHAR), 2, '0') "
        f"|| '-' || lpad({parts}[1], 2, '0')"
    )
    return f"(CASE WHEN {ok} THEN TRY_CAST({text} AS DATE) END)"


CURRENT_EVENTS_CTE = (
    "current_events AS (SELECT * FROM conflict_events "
    "QUALIFY row_number() OVER (PARTITION BY data_id ORDER BY upload_ts DESC) = 1)"
)


def location_key(code: str, label: str) -> str:
    """DuckDB expression of the survey location key."""
    return (
        f"(coalesce(CAST({code} AS VARCHAR), 'NA') || '-' || "
        f"coalesce(regexp_replace({label}, '^\\.+', ''), 'NA'))"
    )


def nonzero(col: str) -> str:
    return f"(CASE WHEN {col} <> 0 AND NOT isnan({col}) THEN {col} END)"


def _wkt_polygon(poly: str) -> str:
    strip = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    vertex = (
        "list_transform(string_split_regex(" + strip.format(x="v") + ", '\\s+'), "
        "lambda n: TRY_CAST(n AS DOUBLE))"
    )
    ring = (
        "list_transform(string_split_regex("
        + strip.format(x="regexp_replace(r, '[()]', '', 'g')")
        + ", '\\s*,\\s*'), lambda v: " + vertex + ")"
    )
    return f"list_transform(string_split_regex({poly}, '\\)\\s*,\\s*\\('), lambda r: {ring})"


def wkt_geometry(col: str) -> str:
    """DuckDB expression reading WKT POLYGON / MULTIPOLYGON text into
    polygons of rings of [lon, lat] (null for anything else)."""
    from terrapulse.functions.geometry import WKT_MULTIPOLYGON, WKT_POLYGON

    # DuckDB's patterns have no possessive repeats.
    polygon, multipolygon = (p.replace("*+", "*") for p in (WKT_POLYGON, WKT_MULTIPOLYGON))

    body = f"regexp_replace({col}, '(?i)^\\s*(MULTI)?POLYGON\\s*', '')"
    multi = (
        f"list_transform(string_split_regex({body}, '\\)\\s*\\)\\s*,\\s*\\(\\s*\\('), "
        f"lambda p: {_wkt_polygon('p')})"
    )
    return (
        f"(CASE WHEN regexp_full_match({col}, '{polygon}') THEN [{_wkt_polygon(body)}] "
        f"WHEN regexp_full_match({col}, '{multipolygon}') THEN {multi} END)"
    )
