"""Searches of many query vectors against a whole table, in blocks.

Vectors are dealt by hash into blocks and queries into chunks, both of bounded
size; each block meets each chunk in one task. Rows that a search finds in a
block are merged over all blocks afterwards.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(vector: str, zero: bool = False) -> Column:
    """Whether a vector has components, all of them finite; unless ``zero``,
    one that isn't 0 is needed too."""
    v = F.col(f"`{vector}`")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return v.isNotNull() & (F.size(v) > 0) & finite & (F.lit(zero) | F.exists(v, lambda x: x != 0))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of lists of equal length as one row each."""
    values = pa.concat_arrays([c.flatten() for c in column.chunks]).to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def search_blocks(
    vectors: DataFrame, queries: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], k: int,
    block_rows: int = 16_384, chunk_rows: int = 8_192, smallest: bool = True, score_type: str = "double",
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each
    query's best ``k``; ties go to the smaller ``vec_id``.

    Both tables have ``vec_id`` and ``dims``; only vectors with as many
    components meet. ``search(queries, vectors)`` gives ``query_id``,
    ``vec_id`` and ``score`` of at least the best ``k`` in its block.
    """
    blocks = max(1, ceil(vectors.count() / block_rows))
    chunks = max(1, ceil(queries.count() / chunk_rows))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = queries.withColumn("chunk", dealt(chunks)).withColumn("block", every(blocks))
    right = vectors.withColumn("chunk", every(chunks)).withColumn("block", dealt(blocks))

    def meet(asked: pa.Table, block: pa.Table) -> pa.Table:
        if asked.num_rows and block.num_rows:
            return search(asked, block)
        return found([], np.empty(0), np.empty(0, np.float64 if score_type == "double" else np.int64))

    keys = ["dims", "block", "chunk"]
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        meet, f"query_id long, vec_id long, score {score_type}"
    )
    score = F.col("score") if smallest else F.col("score").desc()
    best = Window.partitionBy("query_id").orderBy(score, "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def found(query_ids: list[int], vec_ids: np.ndarray, scores: np.ndarray) -> pa.Table:
    return pa.table({
        "query_id": pa.array(query_ids, pa.int64()), "vec_id": pa.array(vec_ids.astype(np.int64)), "score": pa.array(scores),
    })
