"""Region outlines: survey results carried over to other regions by shared
area, and outlines thinned out for map zooms."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from terrapulse.constants import LISTED_INDICATORS
from terrapulse.functions import geometry as G
from terrapulse.operators.aggregates import mean_nonzero
from terrapulse.operators.filters import filter_in
from terrapulse.operators.outlines import shared_area, vertex_weights
from terrapulse.sources import tables
from terrapulse.sources.boundaries import check_outlines

#: Outlines share an area if it is larger than this, in square degrees.
LEAST_SHARED = 1e-9


def usable_outlines(boundaries: DataFrame) -> DataFrame:
    """``feature_id`` and ``geometry`` of the features with a valid outline."""
    return check_outlines(boundaries).where(F.col("problem").isNull()).select("feature_id", "geometry")


def _edges(polygon: Column) -> Column:
    """Every two successive vertices of a polygon's rings, as x1, y1, x2, y2."""
    return F.flatten(F.transform(polygon, lambda ring: F.zip_with(
        F.slice(ring, F.lit(1), F.size(ring) - 1), F.slice(ring, F.lit(2), F.size(ring) - 1), lambda a, b: F.concat(a, b)
    )))


def _strips(outlines: DataFrame, width: float) -> DataFrame:
    """Each polygon of ``geometry`` cut into strips of ``width`` degrees of
    longitude: ``strip``, its ``edges`` there and their lowest and highest
    latitude. Upright edges bound no area from above or below and drop out."""
    keep = [c for c in outlines.columns if c != "geometry"]
    # Few outlines take long enough to be worth spreading over all cores.
    parts = int(outlines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    polygons = outlines.select(*keep, F.explode("geometry").alias("polygon")).repartition(parts)
    polygons = polygons.select(*keep, F.explode(F.array(_edges(F.col("polygon")))).alias("edges"))
    west = F.array_min(F.transform("edges", lambda e: F.least(e[0], e[2])))
    east = F.array_max(F.transform("edges", lambda e: F.greatest(e[0], e[2])))
    strips = polygons.withColumn("strip", F.explode(F.sequence(F.floor(west / width), F.floor(east / width))))
    low = F.col("strip") * width
    there = strips.withColumn("edges", F.filter("edges", lambda e: (
        (e[0] != e[2]) & (F.greatest(e[0], e[2]) > low) & (F.least(e[0], e[2]) < low + width)
    ))).where(F.size("edges") > 0)
    return there.select(
        *keep, "strip", F.flatten("edges").alias("edges"),
        F.array_min(F.transform("edges", lambda e: F.least(e[1], e[3]))).alias("south"),
        F.array_max(F.transform("edges", lambda e: F.greatest(e[1], e[3]))).alias("north"),
    )


def _shared(width: float):
    """The area that two polygons share within a strip."""

    @F.pandas_udf("double")
    def shared(strip: pd.Series, first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series([
            shared_area(a.reshape(-1, 4), b.reshape(-1, 4), s * width, (s + 1) * width) for s, a, b in zip(strip, first, second)
        ], dtype=float)

    return shared


def survey_on_boundaries(survey: DataFrame, boundaries: DataFrame, width: float = 1.0) -> DataFrame:
    """Survey results per region outline: the mean of the survey areas that
    share area with it, weighted by how much, and ``coverage``, the shared
    part of the outline (more than 1 where survey areas overlap).

    A survey area's own value is the mean of its values neither missing nor 0.
    Outlines meet strip by strip, joined on the strip, so neither large
    outlines nor many of them come together in one task. ``width`` is the
    width of a strip in degrees: narrower suits outlines with very many
    vertices, as the edges of a strip are compared with each other."""
    means = (
        filter_in(survey, "indicator_id", LISTED_INDICATORS)
        .where(F.col("coordinates").isNotNull())
        .groupBy("coordinates", "indicator_id")
        .agg(mean_nonzero(F.col("value")).alias("value"))
        .where(F.col("value").isNotNull())
    )
    # Exploding a list of one keeps the parsed text from being parsed again in each later step.
    areas = (
        means.groupBy("coordinates")
        .agg(F.collect_list(F.struct("indicator_id", "value")).alias("results"))
        .select("results", F.explode(F.array(G.wkt_to_geometry(F.col("coordinates")))).alias("geometry"))
        .where(F.col("geometry").isNotNull() & G.rings_closed(F.col("geometry")))
    )
    shared = _shared(width)
    regions = _strips(usable_outlines(boundaries), width)
    whole = regions.groupBy("feature_id").agg(F.sum(shared("strip", "edges", "edges")).alias("whole"))
    a, r = _strips(areas, width).alias("a"), regions.alias("r")
    meet = (F.col("a.strip") == F.col("r.strip")) & (F.col("a.south") < F.col("r.north")) & (F.col("r.south") < F.col("a.north"))
    found = (
        a.join(r, meet)
        .select("feature_id", "results", shared("r.strip", "a.edges", "r.edges").alias("area"))
        .select("feature_id", "area", F.inline("results"))
        .groupBy("feature_id", "indicator_id")
        .agg((F.sum(F.col("area") * F.col("value")) / F.nullif(F.sum("area"), F.lit(0.0))).alias("value"), F.sum("area").alias("area"))
        .where(F.col("area") > LEAST_SHARED)
    )
    return found.join(whole, "feature_id").select("feature_id", "indicator_id", "value", (F.col("area") / F.col("whole")).alias("coverage"))


@F.pandas_udf(ArrayType(DoubleType()))
def _weights(vertices: pd.Series, fixed: pd.Series) -> pd.Series:
    return pd.Series([vertex_weights(v.reshape(-1, 2), np.asarray(f, bool)) for v, f in zip(vertices, fixed)], dtype=object)


def light_outlines(boundaries: DataFrame, zooms: tuple[int, ...] = (4, 6, 8)) -> DataFrame:
    """Every valid outline thinned out for each of ``zooms``: vertices go that
    a map would draw less than about a pixel off the line without them.

    Where rings begin or cease to run along the same edges, their vertex
    stays. Everything in between is thinned by the shape of that line alone,
    so neighbours keep identical borders. Rings left with under three
    different vertices go, and polygons with their outer ring; an outline too
    small for a zoom is then an empty list.

    Rings meet through their edges, by one shuffle on the edge; how long each
    vertex stays is found once for all zooms."""
    ring = ["feature_id", "polygon", "ring"]
    rings = (
        usable_outlines(boundaries)
        .select("feature_id", F.posexplode("geometry").alias("polygon", "rings"))
        .select("feature_id", "polygon", F.posexplode("rings").alias("ring", "vertices"))
        .withColumn("vertices", F.slice("vertices", F.lit(1), F.size("vertices") - 1))
    )
    # The edge at each vertex leads to the next one; the last leads to the first.
    following = F.concat(F.slice("vertices", F.lit(2), F.size("vertices")), F.slice("vertices", 1, 1))
    edges = rings.select(*ring, F.posexplode(F.zip_with("vertices", following, lambda a, b: F.array_sort(F.array(a, b)))).alias("at", "edge"))
    along = F.array_sort(F.collect_set(F.struct(*ring)).over(Window.partitionBy("edge")))
    owners = edges.withColumn("along", along).groupBy(*ring).agg(F.array_sort(F.collect_list(F.struct("at", "along"))).alias("edges"))
    fixed = F.transform("edges", lambda e: e["along"] != F.when(e["at"] > 0, F.get("edges", e["at"] - 1)).otherwise(F.element_at("edges", -1))["along"])
    weighted = rings.join(owners.select(*ring, fixed.alias("fixed")), ring).withColumn("weights", _weights(F.flatten("vertices"), "fixed"))
    polygons = weighted.groupBy("feature_id", "polygon").agg(F.array_sort(F.collect_list(F.struct("ring", "vertices", "weights"))).alias("rings"))
    features = polygons.groupBy("feature_id").agg(F.array_sort(F.collect_list(F.struct("polygon", "rings"))).alias("polygons"))

    def large(vertices: Column) -> Column:
        return F.size(F.array_distinct(vertices)) >= 3

    tolerance = 360 / (256 * F.pow(F.lit(2.0), F.col("zoom")))
    thinned = F.transform("polygons", lambda p: F.transform(
        p["rings"], lambda r: F.filter(r["vertices"], lambda _, i: F.get(r["weights"], i) > tolerance)
    ))
    kept = F.transform(F.filter(thinned, lambda p: large(p[0])), lambda p: F.transform(
        F.filter(p, large), lambda r: F.concat(r, F.slice(r, 1, 1))
    ))
    outlines = features.withColumn("zoom", F.explode(F.array(*map(F.lit, zooms)))).select("feature_id", "zoom", kept.alias("geometry"))
    return outlines.withColumn("n_vertices", G.vertex_count(F.col("geometry")).cast("long"))


def run_survey_on_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_on_boundaries(tables.survey_values(spark, data_dir), tables.admin_boundaries(spark, data_dir))


def run_light_outlines(spark: SparkSession, data_dir: str, zooms: tuple[int, ...] = (4, 6, 8)) -> DataFrame:
    return light_outlines(tables.admin_boundaries(spark, data_dir), zooms)
