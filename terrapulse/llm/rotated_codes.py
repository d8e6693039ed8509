"""Approximate nearest neighbours with randomly rotated one-bit codes.

A vector's direction from a common centre is rotated at random and only the
signs of its components are kept, one bit each, with two numbers: its length
and how well the signs agree with the direction. From these, a query's inner
product with the vector is estimated without bias and with a known error.
The vectors with the best estimates are compared exactly first; after them,
only those whose error bounds reach nearer than what was found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapulse.llm.vector_blocks import found, matrix, search_blocks, usable

CENTRE_ROWS = 4096


@lru_cache(maxsize=8)
def rotation(dims: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))[0]


def centres(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Mean vectors by number of components, of the ``CENTRE_ROWS`` vectors
    whose ids hash lowest. They only sharpen the codes; any centre is right."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CENTRE_ROWS).select("embedding").collect()
    by_size: dict[int, list] = {}
    for row in sample:
        by_size.setdefault(len(row[0]), []).append(row[0])
    return {dims: np.mean(np.array(rows, dtype=np.float64), axis=0) for dims, rows in by_size.items()}


def directions(rows: np.ndarray, centre: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Rotated unit vectors from the centre, and the lengths."""
    moved = rows.astype(np.float64) - (0 if centre is None else centre)
    length = np.sqrt((moved**2).sum(axis=1))
    return (moved / np.where(length > 0, length, 1)[:, None]) @ rotation(rows.shape[1]).T, length


def index_vectors(vectors: DataFrame, centre: dict[int, np.ndarray]) -> DataFrame:
    """Adds ``code`` (packed signs), ``length`` and ``agreement`` to every
    vector; ``dims`` is its number of components."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array(batch.column(2))
            for dims in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == dims)))
                turned, length = directions(matrix(pa.chunked_array([part.column(1)])), centre.get(int(dims)))
                codes = np.packbits(turned > 0, axis=1)
                agreement = np.abs(turned).sum(axis=1) / np.sqrt(dims)
                yield pa.record_batch(
                    [*part.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(length), pa.array(agreement)],
                    names=["vec_id", "embedding", "dims", "code", "length", "agreement"],
                )

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.select("vec_id", "embedding", F.size("embedding").alias("dims")).mapInArrow(
        encode, f"vec_id long, embedding {kind}, dims int, code binary, length double, agreement double"
    )


def compare(
    estimates: np.ndarray, errors: np.ndarray, distances: Callable[[np.ndarray], np.ndarray], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The rows compared exactly, and their distances: the ``2 * k`` with the
    smallest estimates, then every row that could be as near as the ``k``-th
    of these. Estimates and errors are of squared distances; a row whose
    estimate overflows is compared."""
    if len(estimates) <= 2 * k:
        every = np.arange(len(estimates))
        return every, distances(every)
    first = np.argpartition(estimates, 2 * k - 1)[:2 * k]
    apart = distances(first)
    limit = np.partition(apart, k - 1)[k - 1] ** 2
    possible = ~(estimates - errors > limit * (1 + 1e-6))
    possible[first] = False
    others = np.flatnonzero(possible)
    return np.concatenate([first, others]), np.concatenate([apart, distances(others)])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, confidence: float = 1.9) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each query by Euclidean distance:
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Both tables hold ``vec_id`` and ``embedding``. A vector isn't its own
    neighbour; ties go to the smaller id. ``score`` is exact, in double
    precision. ``confidence`` is the width of the error bounds in standard
    deviations: at 1.9, about 3 vectors in 100 are nearer than their bound,
    most of which are found all the same; at 3, 1 in 1,000. Vectors that are
    null or zero, or that hold null or non-finite components, take no part.
    """
    vectors, queries = (df.select("vec_id", "embedding").where(usable("embedding")) for df in (vectors, queries))
    centre = centres(vectors)

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        rows, wanted = matrix(block["embedding"]), matrix(asked["embedding"])
        ids, query_ids = block["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        dims = rows.shape[1]
        codes = np.frombuffer(b"".join(block["code"].to_pylist()), dtype=np.uint8).reshape(len(rows), -1)
        signs = (np.unpackbits(codes, axis=1, count=dims).astype(np.float32) * 2 - 1) / np.sqrt(dims)
        length, agreement = block["length"].to_numpy(), np.maximum(block["agreement"].to_numpy(), 1e-9)
        error = confidence * np.sqrt(np.maximum(1 - agreement**2, 0) / max(dims - 1, 1)) / agreement
        turned, away = directions(wanted, centre.get(dims))
        out = []
        for at in range(0, len(wanted), 64):
            products = signs @ turned[at:at + 64].T.astype(np.float32) / agreement[:, None]
            for i, product in zip(range(at, at + 64), products.T):
                scale = 2 * length * away[i]
                estimates = length**2 + away[i]**2 - scale * product
                others, query = np.flatnonzero(ids != query_ids[i]), wanted[i].astype(np.float64)

                def distances(some: np.ndarray) -> np.ndarray:
                    return np.sqrt(((rows[others[some]].astype(np.float64) - query) ** 2).sum(axis=1))

                compared, apart = compare(estimates[others], (scale * error)[others], distances, k)
                near = ids[others[compared]]
                best = np.lexsort((near, apart))[:k]
                out.append((np.full(len(best), query_ids[i]), near[best], apart[best]))
        return found(*(np.concatenate(x) for x in zip(*out)))

    return search_blocks(index_vectors(vectors, centre), queries.withColumn("dims", F.size("embedding")), search, k)
