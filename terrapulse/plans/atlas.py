"""One table of each region's survey, event and risk figures, whatever each
source calls the region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.constants import WOMEN_LITERACY
from terrapulse.functions.sqltext import CURRENT_EVENTS_CTE, nonzero as sql_nonzero
from terrapulse.operators.aggregates import nonzero
from terrapulse.operators.dedup import latest_rows
from terrapulse.operators.joins import country_codes
from terrapulse.operators.names import CHARACTERS_PER_EDIT, plain_name, similar_names
from terrapulse.plans.risk import INGEST_RISK_WORKBOOKS_SQL, ingest_risk_workbooks
from terrapulse.sources import tables
from terrapulse.sources.sinks import run_folder, write_prepared

def _by_spelling(rows: DataFrame, source: str, country: str, label: str, **sums: Column) -> DataFrame:
    """Sums of one source by country and region as it spells them."""
    spelt = rows.where(F.col(label).isNotNull()).groupBy(F.col(country).alias("country"), F.col(label).alias("label"))
    return spelt.agg(*(of.alias(name) for name, of in sums.items())).withColumn("source", F.lit(source))


def write_regional_atlas(
    boundaries: DataFrame, survey: DataFrame, events: DataFrame, cells: DataFrame, names: DataFrame, folder: str
) -> None:
    """Write two tables into a new folder. ``atlas`` has one row for each
    outlined region: ``iso3``, ``region`` (its name without case and accents),
    women's ``literacy`` and ``risk`` as means (null if there are none),
    ``n_events`` and ``fatalities``. ``set_aside`` lists the names that fit no
    region, with their ``source`` and ``country``.

    Each source is summed by its own spelling of a region first; only these
    spellings are compared with the regions' names. A spelling from a country
    without a code fits none."""
    literacy = F.when(F.col("indicator_id") == WOMEN_LITERACY, nonzero(F.col("value")))
    named = _by_spelling(
        survey.where(F.col("characteristic_category") == "Region"), "survey", "country_name", "region_label",
        literacy_sum=F.sum(literacy), literacy_rows=F.count(literacy),
    ).unionByName(_by_spelling(
        latest_rows(events, "country", "admin1", "fatalities"), "events", "country", "admin1",
        n_events=F.count(F.lit(1)), fatalities=F.sum("fatalities"),
    ), allowMissingColumns=True)
    coded = _by_spelling(
        ingest_risk_workbooks(cells), "risk", "iso3", "admin1", risk_sum=F.sum("risk"), risk_rows=F.count("risk")
    ).withColumn("iso3", F.col("country"))
    sources = country_codes(named, "country", names).unionByName(coded, allowMissingColumns=True)
    write_prepared(sources.withColumn("name", plain_name(F.col("label"))), f"{folder}/spellings")
    sources = events.sparkSession.read.parquet(f"{folder}/spellings")
    regions = boundaries.select(F.col("adm0_a3").alias("iso3"), plain_name(F.col("name")).alias("name")).distinct()
    belongs = similar_names(sources.select("iso3", "name").distinct(), regions, "iso3", "name", "region")
    placed = sources.join(belongs, ["iso3", "name"], "left")
    write_prepared(placed.where(F.col("region").isNull()).select("source", "country", "label"), f"{folder}/set_aside")
    figures = placed.groupBy("iso3", "region").agg(
        (F.sum("literacy_sum") / F.nullif(F.sum("literacy_rows"), F.lit(0))).alias("literacy"),
        (F.sum("risk_sum") / F.nullif(F.sum("risk_rows"), F.lit(0))).alias("risk"),
        F.sum("n_events").alias("n_events"), F.sum("fatalities").alias("fatalities"),
    )
    atlas = regions.withColumnRenamed("name", "region").join(figures, ["iso3", "region"], "left")
    write_prepared(atlas.fillna(0, ["n_events", "fatalities"]), f"{folder}/atlas")


def _plain_sql(name: str) -> str:
    return f"strip_accents(lower(regexp_replace(regexp_replace({name}, '^\\.+', ''), '^\\s+|\\s+$', '', 'g')))"


#: Every spelling is compared with every region of its country.
REGIONAL_ATLAS_SQL = f"""
WITH {CURRENT_EVENTS_CTE},
w AS ({INGEST_RISK_WORKBOOKS_SQL}),
codes AS (SELECT lower(trim(name)) AS country, min(iso3) AS iso3 FROM country_names GROUP BY ALL),
regions AS (SELECT DISTINCT adm0_a3 AS iso3, {_plain_sql('name')} AS region FROM admin_boundaries),
s AS (SELECT iso3, {_plain_sql('region_label')} AS name, CASE WHEN indicator_id = '{WOMEN_LITERACY}' THEN {sql_nonzero('value')} END AS literacy,
             NULL AS risk, 0 AS n_events, 0 AS fatalities
      FROM survey_values JOIN codes ON lower(trim(country_name)) = country
      WHERE characteristic_category = 'Region' AND region_label IS NOT NULL
      UNION ALL SELECT iso3, {_plain_sql('admin1')}, NULL, NULL, 1, fatalities FROM current_events e JOIN codes c ON lower(trim(e.country)) = c.country
      UNION ALL SELECT iso3, {_plain_sql('admin1')}, NULL, risk, 0, 0 FROM w),
near AS (SELECT iso3, name, region, levenshtein(name, region) AS edits
         FROM (SELECT DISTINCT iso3, name FROM s WHERE name IS NOT NULL) JOIN regions USING (iso3)
         WHERE {CHARACTERS_PER_EDIT} * levenshtein(name, region) <= greatest(length(name), length(region))
         QUALIFY row_number() OVER (PARTITION BY iso3, name ORDER BY edits, region) = 1)
SELECT r.iso3, r.region, avg(literacy) AS literacy, avg(risk) AS risk, coalesce(sum(n_events), 0)::BIGINT AS n_events,
       coalesce(sum(fatalities), 0)::BIGINT AS fatalities
FROM regions r LEFT JOIN (SELECT * FROM near JOIN s USING (iso3, name)) m ON m.iso3 = r.iso3 AND m.region = r.region
GROUP BY r.iso3, r.region
"""


def run_regional_atlas(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "regional_atlas")
    write_regional_atlas(
        tables.admin_boundaries(spark, data_dir), tables.survey_values(spark, data_dir), tables.conflict_events(spark, data_dir),
        tables.risk_cells(spark, data_dir), tables.country_names(spark, data_dir), folder,
    )
    return spark.read.parquet(f"{folder}/atlas")
