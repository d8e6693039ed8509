"""Hard negatives for contrastive training, by exact integer scores.

For each anchor, rows of its own label that score highest are its positives;
hard negatives are rows of other labels that score nearly as high as one of
them. All rows are scored, in blocks, by the method of the Four Russians: for
each eight components of an anchor, a table holds the sums of all 256 subsets.
A row's components are kept as bit planes, packed to bytes, so that one lookup
adds up eight components of a plane, and planes add up by shifting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrapulse.llm.storage import stored
from terrapulse.llm.vector_blocks import matrix, usable

#: Which components each byte selects, first component in the highest bit.
SUBSETS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Whole numbers (rows by components) in two's complement: one packed row
    of bytes for each row and bit, lowest bit first."""
    return np.stack([np.packbits((values >> bit & 1).astype(np.uint8), axis=1) for bit in range(bits)], axis=1)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each eight components, the sum over each subset: groups by 256 by anchors."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8)))
    return np.stack([SUBSETS @ padded[:, at:at + 8].T for at in range(0, padded.shape[1], 8)])


def scores(planes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """The inner product of each row with each anchor, as rows by anchors."""
    total = np.zeros((len(planes), tables.shape[2]), tables.dtype)
    part = np.empty_like(total)
    for bit in reversed(range(planes.shape[1])):
        total <<= 1
        for group, table in enumerate(tables):
            np.take(table, planes[:, bit, group], axis=0, out=part, mode="clip")
            total += part
        if bit == planes.shape[1] - 1:  # the highest bit stands for a negative number
            np.negative(total, out=total)
    return total


def _best(of: np.ndarray, ids: np.ndarray, k: int, most: int | None = None, least: int | None = None) -> np.ndarray:
    """The first ``k`` places by falling score, then rising id, among scores
    from ``least`` to ``most``; ``ids`` rise."""
    places = np.arange(len(of)) if most is None else np.flatnonzero((of >= least) & (of <= most))
    if len(places) > k:
        places = places[of[places] >= np.partition(of[places], len(places) - k)[len(places) - k]]
    return places[np.argsort(-of[places], kind="stable")[:k]]


def _meet(rows: DataFrame, anchors: DataFrame, find: Callable[[dict, dict], Iterator[tuple]], columns: str, bits: int, wide: bool,
          block_rows: int, chunk_rows: int) -> DataFrame:
    """Every block of ``rows`` meets every chunk of ``anchors`` in one task."""
    blocks, chunks = max(1, ceil(rows.count() / block_rows)), max(1, ceil(anchors.count() / chunk_rows))
    names = [c.split()[0] for c in columns.split(", ")]

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if asked.num_rows and block.num_rows:
            block = block.sort_by("vec_id")
            packed = np.frombuffer(b"".join(block["planes"].to_pylist()), np.uint8).reshape(len(block), bits, -1)
            whole = matrix(asked["whole"])
            for at in range(0, len(asked), 256):
                part = asked.slice(at, 256)
                tables = subset_sums(whole[at:at + 256]).astype(np.int64 if wide else np.int32)
                found.extend(find(part, block, packed, tables))
        return pa.table([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * len(names), names=names)

    keys = ["dims", "block", "chunk"]
    left = anchors.withColumn("chunk", dealt(chunks)).withColumn("block", every(blocks))
    right = rows.withColumn("chunk", every(chunks)).withColumn("block", dealt(blocks))
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, columns)


def mine(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256,
    block_rows: int = 16_384, chunk_rows: int = 8_192,
) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` for which ``anchor`` holds:
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    ``vectors`` holds ``vec_id``, ``embedding`` and ``label``. Each component x
    counts as floor(``scale`` * x), and a score is the inner product. An
    anchor's positives are the first ``positives`` other rows of its label, by
    falling score, then rising id. For each of them, the first ``negatives``
    rows of other labels are returned that score from ``low`` to ``high``
    percent of the positive's score.

    Rows without an id or label, and vectors that are null, empty or hold null
    or non-finite components, take no part; only vectors with as many
    components meet. Of rows that share an id, the one with the smallest label
    and vector counts. Numbers so large that scores might pass a long raise an
    error.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    largest = F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double") * scale)))
    usable_rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("embedding", zero=True))
    top, dims = usable_rows.agg(F.max(largest), F.max(F.size("embedding"))).first()
    if top is None:
        top, dims = 0.0, 0
    if dims * (top + 1) ** 2 * 100 >= 2**63:
        raise ValueError(f"scores of components up to {top / scale:g} might pass a long")
    bits, wide = int(top + 1).bit_length() + 1, dims * (top + 1) ** 2 >= 2**30
    unique = usable_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id"), anchor.alias("anchor")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("whole"))).alias("row")
    ).select("vec_id", "anchor", "row.*", F.size("row.whole").alias("dims"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            planes = [b""] * len(batch)
            sizes = batch.column("dims").to_numpy()
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                values = matrix(pa.chunked_array([batch.column("whole").take(pa.array(at))]))
                for i, plane in zip(at.tolist(), bit_planes(values, bits)):
                    planes[i] = plane.tobytes()
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"), batch.column("dims"), pa.array(planes, pa.binary())],
                                  names=["vec_id", "label", "dims", "planes"])

    unique = stored(unique, "vectors")
    rows = unique.select("vec_id", "label", "dims", "whole").mapInArrow(packed, "vec_id long, label long, dims int, planes binary")
    anchors = unique.where("anchor").drop("anchor")

    def same_label(asked: pa.Table, block: pa.Table, planes: np.ndarray, tables: np.ndarray) -> Iterator[tuple]:
        ids, labels, of = block["vec_id"].to_numpy(), block["label"].to_numpy(), asked["label"].to_numpy()
        for label in np.unique(of):
            members, columns = np.flatnonzero(labels == label), np.flatnonzero(of == label)
            if len(members):
                found = scores(planes[members], tables[:, :, columns]).T
                for anchor_id, row in zip(asked["vec_id"].to_numpy()[columns].tolist(), found):
                    others = ids[members] != anchor_id
                    own_ids, row = ids[members][others], row[others]
                    for i in _best(row, own_ids, positives):
                        yield anchor_id, own_ids[i], row[i]

    def other_labels(asked: pa.Table, block: pa.Table, planes: np.ndarray, tables: np.ndarray) -> Iterator[tuple]:
        ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
        found = np.ascontiguousarray(scores(planes, tables).T)
        for anchor_id, label, near, row in zip(asked["vec_id"].to_pylist(), asked["label"].to_pylist(), asked["near"].to_pylist(), found):
            others = labels != label
            other_ids, row = ids[others], row[others]
            for positive in near:
                least, most = -(-low * positive["score"] // 100), high * positive["score"] // 100
                for i in _best(row, other_ids, negatives, most, least):
                    yield anchor_id, positive["positive_id"], positive["score"], other_ids[i], row[i]

    sizes = (bits, wide, block_rows, chunk_rows)
    by_score = Window.partitionBy("anchor_id").orderBy(F.col("score").desc(), "positive_id")
    near = _meet(rows, anchors, same_label, "anchor_id long, positive_id long, score long", *sizes)
    near = near.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "score")).alias("near"))
    found = _meet(
        rows, stored(anchors.join(near, "vec_id"), "positives"), other_labels,
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long", *sizes,
    )
    by_score = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("negative_score").desc(), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
