"""Events stored by place, so that a map window reads few files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.functions.geometry import bbox
from terrapulse.operators.aggregates import sum_or_zero
from terrapulse.operators.dedup import current_events
from terrapulse.plans.outlines import usable_outlines
from terrapulse.sources import tables
from terrapulse.sources.sinks import run_folder, write_prepared

#: The curve's cells halve the map so many times in both directions (about 600 m at the equator).
HALVINGS = 16


def hilbert_key(lon: Column, lat: Column) -> Column:
    """A point's position along a Hilbert curve over the whole map: points
    with neighbouring keys lie close to each other."""
    side = 2**HALVINGS

    def cell(degrees: Column, span: int) -> Column:
        whole = F.floor((degrees + span / 2) / span * side)
        return F.greatest(F.least(whole, F.lit(side - 1)), F.lit(0)).cast("long")

    def halve(at: Column, bit: Column) -> Column:
        x, y = F.when(at["x"] >= bit, 1).otherwise(0), F.when(at["y"] >= bit, 1).otherwise(0)
        in_x, in_y = at["x"] - x * bit, at["y"] - y * bit
        # The curve enters the lower quarters turned, the right one also mirrored.
        turned = y == 0
        mirrored = turned & (x == 1)
        new_x, new_y = F.when(mirrored, bit - 1 - in_x).otherwise(in_x), F.when(mirrored, bit - 1 - in_y).otherwise(in_y)
        quarter = F.when(x == 0, y).otherwise(3 - y)
        return F.struct(
            F.when(turned, new_y).otherwise(new_x).alias("x"), F.when(turned, new_x).otherwise(new_y).alias("y"),
            (at["key"] * 4 + quarter).alias("key"),
        )

    start = F.struct(cell(lon, 360).alias("x"), cell(lat, 180).alias("y"), F.lit(0).cast("long").alias("key"))
    bits = F.array(*(F.lit(2**i).cast("long") for i in reversed(range(HALVINGS))))
    return F.aggregate(bits, start, halve, lambda at: at["key"])


def write_events_by_place(events: DataFrame, folder: str, files: int = 64) -> None:
    """Write all current events into a new folder: ``located`` holds those
    with coordinates in about ``files`` files of like size, nearby events
    together, ``unlocated`` the others, and ``files`` the bounds of each
    located file. Events at one point are spread by id if they are many."""
    located = F.col("longitude").isNotNull() & F.col("latitude").isNotNull() & ~F.isnan("longitude") & ~F.isnan("latitude")
    write_prepared(current_events(events), f"{folder}/current")
    current = events.sparkSession.read.parquet(f"{folder}/current")
    keyed = current.where(located).withColumn("place_key", hilbert_key(F.col("longitude"), F.col("latitude")))
    write_prepared(keyed.repartitionByRange(files, "place_key", "data_id").drop("place_key"), f"{folder}/located")
    write_prepared(current.where(~located), f"{folder}/unlocated")
    bounds = events.sparkSession.read.schema(current.schema).parquet(f"{folder}/located").groupBy(F.input_file_name().alias("file")).agg(
        F.min("longitude").alias("west"), F.min("latitude").alias("south"), F.max("longitude").alias("east"), F.max("latitude").alias("north"),
        F.count(F.lit(1)).alias("n_events"),
    )
    write_prepared(bounds, f"{folder}/files")


def event_map_windows(spark: SparkSession, folder: str, windows: DataFrame) -> DataFrame:
    """Events and fatalities in each window, bounds included, and how many
    files hold places in it: ``files_read``. ``windows`` has ``feature_id``,
    ``west``, ``south``, ``east`` and ``north``.

    Only files that overlap a window are opened, and each of their rows meets
    only the windows that its file overlaps."""
    w, f = windows.alias("w"), spark.read.parquet(f"{folder}/files").alias("f")
    overlap = (
        (F.col("f.west") <= F.col("w.east")) & (F.col("w.west") <= F.col("f.east"))
        & (F.col("f.south") <= F.col("w.north")) & (F.col("w.south") <= F.col("f.north"))
    )
    # One row per window and file: few, however many events the files hold.
    meet = w.join(f, overlap, "left").select("w.*", "file")
    files = [r["file"] for r in meet.where(F.col("file").isNotNull()).select("file").distinct().collect()]
    per_window = meet.groupBy("feature_id").agg(F.count("file").cast("int").alias("files_read"))
    if not files:
        return per_window.select("feature_id", F.lit(0).cast("long").alias("n_events"), F.lit(0).cast("long").alias("fatalities"), "files_read")
    events = spark.read.parquet(*files).select("longitude", "latitude", "fatalities", F.input_file_name().alias("file"))
    inside = F.col("longitude").between(F.col("west"), F.col("east")) & F.col("latitude").between(F.col("south"), F.col("north"))
    found = events.join(meet, "file").where(inside).groupBy("feature_id").agg(
        F.count(F.lit(1)).alias("n_events"), sum_or_zero(F.col("fatalities")).alias("fatalities")
    )
    return per_window.join(found, "feature_id", "left").fillna(0, ["n_events", "fatalities"]).select(
        "feature_id", "n_events", "fatalities", "files_read"
    )


def run_event_map_windows(spark: SparkSession, data_dir: str, files: int = 64) -> DataFrame:
    folder = run_folder(spark, "events_by_place")
    write_events_by_place(tables.conflict_events(spark, data_dir), folder, files)
    west, south, east, north = bbox(F.col("geometry"))
    outlines = usable_outlines(tables.admin_boundaries(spark, data_dir))
    return event_map_windows(spark, folder, outlines.select(
        "feature_id", west.alias("west"), south.alias("south"), east.alias("east"), north.alias("north")
    ))
