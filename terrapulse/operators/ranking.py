"""Top-n with ties kept, and numbering in sorted order.

Ranking with ties is done without a single-partition window over all rows:

1. the n best values are found with a distributed ``orderBy().limit(n)``
   (per-partition top-n, then a merge of at most n rows per partition),
   written as a scalar subquery so no value travels through Python;
2. rows at or beyond the cut value are kept -- every row that can rank <= n;
3. their ranks come from counts per distinct surviving value (at most n of
   them), broadcast back to the rows.

A cut value shared by a third of all rows therefore stays spread over the
cluster; nothing gathers the tied rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrapulse.session import ensure_checkpoint_dir

_CNT = "__cnt"


def top_with_ties(df: DataFrame, col: str, n: int, rank_col: str = "rank") -> DataFrame:
    """The n highest rows plus ties at the cut; rank is 1 plus the number of
    rows with a strictly higher value. Rows with a null value never rank; n = 0
    gives none. ``col`` holds stored or whole numbers: rows are matched to
    their rank by value, so it must not change between computations.

    The cut is a scalar subquery of the same plan, so the input's shuffles are
    computed once and reused by the subquery and the main query."""
    ranked_input = df.where(F.col(col).isNotNull())
    if n <= 0:
        return ranked_input.withColumn(rank_col, F.lit(1)).limit(0)
    order = F.col(col).desc()
    cut = ranked_input.select(col).orderBy(order).limit(n).agg(F.min(col)).scalar()
    survivors = ranked_input.where(F.col(col) >= cut)
    counts = survivors.groupBy(col).agg(F.count(F.lit(1)).alias(_CNT))
    # At most n distinct values survive, so this window and broadcast are bounded by n.
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        col, (F.coalesce(F.sum(_CNT).over(before), F.lit(0)) + 1).cast("int").alias(rank_col)
    )
    return survivors.join(F.broadcast(ranks), on=col, how="inner")


def number_in_order(df: DataFrame, group: str, order: str, out: str = "position") -> DataFrame:
    """Number the rows of each ``group`` 1, 2, ... in ascending ``order``
    (values of ``order`` are distinct within a group), without gathering a
    group into one task.

    The rows are range-partitioned on (group, order) and sorted within each
    partition, so every partition holds a contiguous run of the global order;
    the result is checkpointed to the shared checkpoint folder, which fixes
    the partition boundaries. A row's number is the count of its group's rows
    in earlier partitions (a table of partitions x groups) plus its place
    within its own partition."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(parts, group, order)
        .sortWithinPartitions(group, order)
        .withColumns({"__pid": F.spark_partition_id(), "__id": F.monotonically_increasing_id()})
        .checkpoint()
    )
    blocks = ranged.groupBy("__pid", group).agg(F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    # The offsets table has at most (partitions x groups) rows.
    numbered = ranged.join(F.broadcast(offsets.select("__pid", group, "__first", "__before")), ["__pid", group])
    position = (F.col("__before") + (F.col("__id") - F.col("__first")) + 1).cast("int")
    return numbered.withColumn(out, position).drop("__pid", "__id", "__first", "__before")
