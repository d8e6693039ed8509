"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapulse.sources.sinks import run_folder, write_prepared


def _written(links: DataFrame) -> DataFrame:
    path = run_folder(links.sparkSession, "links")
    write_prepared(links, path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``group`` (the component's smallest node) for every node
    of ``links``, whose two columns hold the ends of each link.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. The
    number of rounds grows with the logarithm of the number of nodes. Each
    round is a join on written links; none of them passes the driver. Links
    from a node to itself and repeated links change nothing.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = _written(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("group")).distinct()
    )
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "group").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = edges.union(edges.select("group", "node"))
        least = both.groupBy("node").agg(F.min("group").alias("least")).withColumn("least", F.least("node", "least"))
        handed = both.where("group > node").join(least, "node").select(F.col("group").alias("node"), F.col("least").alias("group"))
        least = handed.groupBy("node").agg(F.min("group").alias("least"))
        handed = handed.join(least, "node")
        edges = _written(
            handed.select("node", F.col("least").alias("group"))
            .union(handed.where("group != least").select("group", "least")).distinct()
        )
    return edges.union(edges.select("group", "group")).distinct()
