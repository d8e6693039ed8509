"""Map-facing table jobs: value classes, marker cells, points in outlines."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapulse.functions import geometry as G
from terrapulse.operators.aggregates import sum_or_zero
from terrapulse.sources.sinks import run_folder, write_prepared


def round_step(lo: float, hi: float, n: int = 5) -> float:
    """Class width: (hi - lo) / n written r * 10^k with 1 <= r < 10, then
    10^k times 1, 2, 5 or 10 for r up to 1.4, 2.8, 7 or above."""
    d = (hi - lo) / n
    k = math.floor(math.log10(d))
    r = d / 10.0**k
    if r < 1:  # guard against log10 rounding just below a power of ten
        k -= 1
        r = d / 10.0**k
    elif r >= 10:
        k += 1
        r = d / 10.0**k
    factor = 1 if r <= 1.4 else 2 if r <= 2.8 else 5 if r <= 7 else 10
    return factor * 10.0**k


def class_breaks(df: DataFrame, value_col: str, n: int = 5) -> DataFrame:
    """Add ``class``, ``class_lo`` and ``class_hi`` from round-number breaks
    over the non-null values of ``value_col``.

    The bounds are lo = floor(min / step) * step and hi = ceil(max / step) *
    step; classes count from 1, include their lower bound, and the last also
    includes hi. A constant column is class 1 with both bounds at the value.
    Null values, or a column with no values, get null classes. Only the two
    bounds travel to the driver (one small aggregate job); the class of every
    row is then a plain projection with literal constants.
    """
    bounds = df.agg(F.min(value_col).alias("lo"), F.max(value_col).alias("hi")).first()
    vmin, vmax = bounds["lo"], bounds["hi"]
    v = F.col(value_col)
    if vmin is None:
        null_d = F.lit(None).cast("double")
        return df.withColumns({"class": F.lit(None).cast("int"), "class_lo": null_d, "class_hi": null_d})
    if vmin == vmax:
        return df.withColumns(
            {
                "class": F.when(v.isNotNull(), F.lit(1)),
                "class_lo": F.when(v.isNotNull(), F.lit(float(vmin))),
                "class_hi": F.when(v.isNotNull(), F.lit(float(vmax))),
            }
        )
    step = round_step(vmin, vmax, n)
    lo = math.floor(vmin / step) * step
    hi = math.ceil(vmax / step) * step
    n_classes = int(round((hi - lo) / step))
    cls = F.when(
        v.isNotNull(), F.least(F.floor((v - F.lit(lo)) / F.lit(step)) + 1, F.lit(n_classes))
    ).cast("int")
    return df.withColumn("class", cls).withColumns(
        {
            "class_lo": F.lit(lo) + (F.col("class") - 1) * F.lit(step),
            "class_hi": F.lit(lo) + F.col("class") * F.lit(step),
        }
    )


def cluster_points(
    events: DataFrame, zoom: int, cell_px: int = 80, lat: str = "latitude", lon: str = "longitude"
) -> DataFrame:
    """Count, mean position and fatalities of located events per square
    web-map cell at ``zoom``. One hash aggregate; the cell keys are computed
    in the scan stage."""
    if zoom < 0:
        raise ValueError("zoom must be at least 0")
    located = events.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    cx, cy = G.mercator_cell(F.col(lat), F.col(lon), zoom, cell_px)
    return (
        located.withColumns({"cell_x": cx, "cell_y": cy})
        .groupBy("cell_x", "cell_y")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.avg(lat).alias("latitude"),
            F.avg(lon).alias("longitude"),
            sum_or_zero(F.col("fatalities")).alias("fatalities"),
        )
    )


GRID_DEGREES = 1.0


def outline_lookup(outlines: DataFrame, keep: list[str], grid: float = GRID_DEGREES) -> DataFrame:
    """Grid cells of ``grid`` degrees covered by each outline's bounding box,
    with the outlines whose box touches the cell gathered per cell.

    Region outlines are a small dimension table, so this lookup is sized by
    the outlines alone and does not grow with the events.
    """
    minx, miny, maxx, maxy = G.bbox(F.col("geometry"))
    boxed = outlines.withColumns({"minx": minx, "miny": miny, "maxx": maxx, "maxy": maxy})
    boxed = boxed.withColumn(
        "gx", F.explode(F.sequence(F.floor(F.col("minx") / grid), F.floor(F.col("maxx") / grid)))
    ).withColumn("gy", F.explode(F.sequence(F.floor(F.col("miny") / grid), F.floor(F.col("maxy") / grid))))
    box = [F.col(c) for c in ("minx", "miny", "maxx", "maxy")]
    return boxed.groupBy("gx", "gy").agg(
        F.collect_list(F.struct(*[F.col(c) for c in keep], *box, F.col("geometry"))).alias("candidates")
    )


def points_in_outlines(
    points: DataFrame,
    outlines: DataFrame,
    keep: list[str],
    lat: str = "latitude",
    lon: str = "longitude",
    grid: float = GRID_DEGREES,
) -> DataFrame:
    """Each point with the array ``matches`` of outlines containing it.

    Candidates come from an equi-join on the grid cell; the exact test runs
    as higher-order array functions on the candidate list. Points without
    coordinates match nothing.
    """
    lookup = outline_lookup(outlines, keep, grid)
    px = F.floor(F.col(lon) / grid)
    py = F.floor(F.col(lat) / grid)
    # The exact test is compute-bound: few small rows still need every core.
    partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = points.repartition(partitions).withColumns({"gx": px, "gy": py})
    joined = keyed.join(lookup, ["gx", "gy"], "left")
    x, y = F.col(lon), F.col(lat)
    matches = F.filter(
        F.col("candidates"),
        lambda c: x.between(c["minx"], c["maxx"])
        & y.between(c["miny"], c["maxy"])
        & G.contains_point(c["geometry"], x, y),
    )
    return joined.withColumn(
        "matches", F.transform(matches, lambda c: F.struct(*[c[k].alias(k) for k in keep]))
    ).drop("gx", "gy", "candidates")


_SHARES = (
    "px long, py long, first_id long, own boolean, n_events long, fatalities long, lat_sum double, lon_sum double"
)


def _cluster_tile(pixels, radius_px: float):
    """One greedy pass over a tile: pixels are taken in event order and each
    joins the first centre within ``radius_px``, or becomes a centre. Pixels
    marked ``given`` are centres of neighbouring tiles. Returns what each
    centre gathers in this tile; its own centres are marked ``own``."""
    import numpy as np

    pixels = pixels.sort_values(["first_id", "px", "py"], ignore_index=True)
    at = pixels[["px", "py"]].to_numpy(float)
    centres: list[int] = []
    joined = np.arange(len(pixels))
    for i, given in enumerate(pixels["given"]):
        if not given:
            near = np.flatnonzero(((at[centres] - at[i]) ** 2).sum(axis=1) <= radius_px**2)
            if near.size:
                joined[i] = centres[near[0]]
                continue
        centres.append(i)
    sums = pixels.groupby(joined)[["n_events", "fatalities", "lat_sum", "lon_sum"]].sum()
    shares = pixels.loc[sums.index, ["px", "py", "first_id"]].assign(own=~pixels.loc[sums.index, "given"])
    return shares.join(sums)


def greedy_clusters(
    events: DataFrame,
    zoom: int,
    radius_px: float = 80.0,
    tile_px: int = 512,
    order_col: str = "data_id",
    lat: str = "latitude",
    lon: str = "longitude",
) -> DataFrame:
    """Greedy marker clusters of located events at ``zoom``: the first event
    and screen position of each centre, and the events, fatalities and mean
    position of what joined it.

    Events are first reduced to one weighted point per screen pixel, so a
    place holding a third of all events becomes one row. Square tiles of
    ``tile_px`` pixels are clustered side by side, and again with the centres
    that their neighbours found within the radius of their edge, until no
    centre changes; that is the result of one pass over all pixels. A tile
    holds at most tile_px**2 pixels and the centres around it.
    """
    if zoom < 0:
        raise ValueError("zoom must be at least 0")
    spark = events.sparkSession
    located = events.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    px, py = G.mercator_cell(F.col(lat), F.col(lon), zoom, 1)
    pixels = (
        located.groupBy(px.alias("px"), py.alias("py"))
        .agg(
            F.min(order_col).alias("first_id"),
            F.count(F.lit(1)).alias("n_events"),
            sum_or_zero(F.col("fatalities")).alias("fatalities"),
            F.sum(lat).alias("lat_sum"),
            F.sum(lon).alias("lon_sum"),
        )
        .withColumns({
            "tile_x": F.floor(F.col("px") / tile_px), "tile_y": F.floor(F.col("py") / tile_px), "given": F.lit(False)
        })
    )
    folder = run_folder(spark, "marker_clusters")
    write_prepared(pixels, f"{folder}/pixels")
    pixels = members = spark.read.parquet(f"{folder}/pixels")

    def tiles_near(axis: str):
        low, high = (F.floor((F.col(axis) + side * radius_px) / tile_px) for side in (-1, 1))
        return F.explode(F.sequence(low, high))

    before, step = None, 0
    while True:
        shares = members.groupBy("tile_x", "tile_y").applyInPandas(lambda tile: _cluster_tile(tile, radius_px), _SHARES)
        write_prepared(shares, f"{folder}/step={step}")
        shares = spark.read.parquet(f"{folder}/step={step}")
        centres = shares.where("own").select("px", "py", "first_id")
        found = centres.agg(F.count("*"), F.sum(F.xxhash64("px", "py").cast("decimal(38,0)"))).first()
        if found == before:
            break
        before, step = found, step + 1
        handed = centres.withColumn("tile_x", tiles_near("px")).withColumn("tile_y", tiles_near("py")).where(
            (F.col("tile_x") != F.floor(F.col("px") / tile_px)) | (F.col("tile_y") != F.floor(F.col("py") / tile_px))
        )
        nothing = {c: F.lit(0) for c in ("n_events", "fatalities", "lat_sum", "lon_sum")}
        members = pixels.unionByName(handed.withColumns({**nothing, "given": F.lit(True)}))
    sums = shares.groupBy("px", "py", "first_id").agg(
        *(F.sum(c).alias(c) for c in ("n_events", "fatalities", "lat_sum", "lon_sum"))
    )
    return sums.where("n_events > 0").select(
        "first_id",
        (F.col("px") + 0.5).alias("centre_x"),
        (F.col("py") + 0.5).alias("centre_y"),
        "n_events",
        "fatalities",
        (F.col("lat_sum") / F.col("n_events")).alias("latitude"),
        (F.col("lon_sum") / F.col("n_events")).alias("longitude"),
    )
