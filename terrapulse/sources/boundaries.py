"""Region outlines: validity checks and the boundary table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapulse.functions import geometry as G

BOUNDARY_COLUMNS = (
    "feature_id",
    "admin",
    "adm0_a3",
    "name",
    "name_fr",
    "region_sub",
    "latitude",
    "longitude",
    "geometry",
)


def check_outlines(outlines: DataFrame) -> DataFrame:
    """Every outline with ``problem`` (null when valid) and ``n_vertices``
    (all vertices over all rings, closing ones included)."""
    geom = F.col("geometry")
    return outlines.select(
        *BOUNDARY_COLUMNS,
        F.when(geom.isNotNull(), G.vertex_count(geom)).cast("long").alias("n_vertices"),
        G.outline_problem(geom).alias("problem"),
    )
