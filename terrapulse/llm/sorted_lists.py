"""Exact highest inner products by reading sorted lists.

For each component, the vectors of a block are listed by value. A query reads
all lists step by step from the end that helps it most and adds up what it
reads; no vector is ever looked up by itself. What is still unread bounds
every vector's score from below and above. Once few vectors can still be among
the best, only they are followed further down the lists, until their scores
are complete.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapulse.llm.vector_blocks import found, matrix, search_blocks, usable


def best_products(
    values: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int, steps: int = 8, at_once: int = 256
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each row of ``queries``, the rows of ``values`` (both integers) with
    the ``k`` highest products, best first, and these products; ties go to the
    smaller id.

    All queries read the same lists, so a step is a matrix product with the
    entries that it reads. An unread entry counts as its list's worst value for
    the lower bound and as the next unread value for the upper one."""
    n = len(values)
    largest = np.abs(values).max(axis=0).astype(np.float64) @ np.abs(queries).max(axis=0).astype(np.float64)
    # Floats add up whole numbers exactly as long as every sum fits their digits.
    kind = np.float32 if largest < 2**23 else np.float64 if largest < 2**52 else np.int64
    ordered, places = np.sort(values, axis=0), np.empty(values.shape, dtype=np.int32)
    np.put_along_axis(places, np.argsort(values, axis=0, kind="stable"), np.arange(n, dtype=np.int32)[:, None], axis=0)
    # Positive weights read a list from its highest value, negative ones from its lowest.
    places = np.hstack([n - 1 - places, places])
    weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]).astype(kind)
    entries, worst = np.hstack([values, values]).astype(kind), np.concatenate([ordered[0], ordered[-1]]).astype(kind)
    depths = [n * step // steps for step in range(steps + 1)]
    lists = [np.where((places >= a) & (places < b), entries, kind(0)) for a, b in zip(depths, depths[1:])]
    out = []
    for at in range(0, len(queries), at_once):
        asked = weights[at:at + at_once]
        sums = np.zeros((len(asked), n), dtype=kind)
        followed: dict[int, np.ndarray] = {}
        reading = np.arange(len(asked))
        for depth, read in zip(depths[1:], lists):
            for i, rows in followed.items():
                sums[i, rows] += read[rows] @ asked[i]
            if not len(reading):
                continue
            sums[reading] += asked[reading] @ read.T
            # In the upper half of the lists, hardly any vector can be ruled out.
            if n <= k or 2 * depth < n or depth == n:
                continue
            unread = (places >= depth).astype(kind)
            following = np.concatenate([ordered[n - 1 - depth], ordered[depth]]).astype(kind)
            lower = sums[reading] + (asked[reading] * worst) @ unread.T
            possible = sums[reading] + (asked[reading] * following) @ unread.T >= np.partition(lower, n - k, axis=1)[:, n - k, None]
            few = possible.sum(axis=1) <= n // 4
            followed |= {i: np.flatnonzero(row) for i, row in zip(reading[few], possible[few])}
            reading = reading[~few]
        for i, total in enumerate(sums):
            rows = followed.get(i, np.arange(n))
            if len(rows) > k:
                rows = rows[total[rows] >= np.partition(total[rows], len(rows) - k)[len(rows) - k]]
            rows = rows[np.lexsort((ids[rows], -total[rows]))[:k]]
            out.append((rows, total[rows].astype(np.int64)))
    return out


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` highest inner products of each query with ``vectors``:
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Both tables hold ``vec_id`` and ``embedding``; each component x counts as
    floor(``scale`` * x), so scores are exact integers, and must fit a long. A
    vector isn't its own candidate; ties go to the smaller id. Vectors that
    are null or hold null or non-finite components take no part.
    """
    vectors, queries = (
        df.select("vec_id", "embedding", F.size("embedding").alias("dims")).where(usable("embedding", zero=True))
        for df in (vectors, queries)
    )

    def whole(column: pa.ChunkedArray) -> np.ndarray:
        return np.floor(scale * matrix(column).astype(np.float64)).astype(np.int64)

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        values, ids, wanted = whole(block["embedding"]), block["vec_id"].to_numpy(), whole(asked["embedding"])
        out = []
        # One more than asked for: the query itself may be here.
        for query_id, (best, scores) in zip(asked["vec_id"].to_pylist(), best_products(values, ids, wanted, k + 1)):
            others = np.flatnonzero(ids[best] != query_id)[:k]
            out.append((np.full(len(others), query_id), ids[best[others]], scores[others]))
        return found(*(np.concatenate(x) for x in zip(*out)))

    return search_blocks(vectors, queries, search, k, block_rows=4096, smallest=False, score_type="long")
