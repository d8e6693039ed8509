"""Long, broken and folder-shaped input."""

import datetime as dt

from pyspark.sql import functions as F

from terrapulse.functions.dates import parse_day_first
from terrapulse.functions.geometry import outline_problem, vertices, wkt_to_geometry
from terrapulse.functions.numeric import number_from_text
from terrapulse.plans import streams
from terrapulse.sources.schemas import GEOMETRY
from terrapulse.sources.tables import conflict_events


def test_outlines_of_many_vertices(spark):
    ring = "(" + ", ".join(f"{i % 90}.5 1" for i in range(50_000)) + ")"
    texts = [f"POLYGON ({ring})", f"MULTIPOLYGON (({ring}), ({ring}))", f"POLYGON ({ring}", f"POLYGON ({ring[:-2]}x))"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    sizes = df.select("i", F.size(vertices(wkt_to_geometry(F.col("t")))).alias("n")).orderBy("i").collect()
    assert [r["n"] if r["n"] != -1 else None for r in sizes] == [50_000, 100_000, None, None]


def test_outlines_with_missing_parts_are_refused(spark):
    ring = [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]
    rows = [([[ring]],), ([None],), ([[None]],), ([[[None, *ring]]],), ([[ring], None],)]
    df = spark.createDataFrame(rows, f"g {GEOMETRY if isinstance(GEOMETRY, str) else GEOMETRY.simpleString()}")
    found = [r[0] for r in df.coalesce(1).select(outline_problem(F.col("g"))).collect()]
    assert found == [
        None, "polygon without ring", "ring with fewer than 4 vertices", "vertex is not two numbers", "polygon without ring",
    ]


def test_only_plain_numbers_are_numbers(spark):
    texts = {"1.5": 1.5, " 3.70E-05 ": 3.7e-05, "-2": -2.0, "12f": None, "1.5d": None, "NaN": None, "Infinity": None, "": None, "1\n": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] for r in df.select("t", number_from_text(F.col("t"))).collect()} == texts


def test_a_line_break_after_a_date_is_refused(spark):
    df = spark.createDataFrame([("5 March 2014",), ("5 March 2014\n",)], "t string").coalesce(1)
    assert [r[0] for r in df.select(parse_day_first(F.col("t"))).collect()] == [dt.date(2014, 3, 5), None]


def test_streams_read_tables_stored_as_folders(spark, sf0001, scratch_dir):
    conflict_events(spark, sf0001).repartition(3).write.parquet(f"{scratch_dir}/conflict_events.parquet")
    from_folder, from_file = (
        {tuple(r) for r in streams.run_streaming_fatality_trend(spark, d).collect()} for d in (scratch_dir, sf0001)
    )
    assert from_folder == from_file and from_file
