"""Near-duplicate documents by SimHash fingerprints and pivot distances.

Two fingerprints within a few bits of each other must agree in full on some
of the blocks that their bits are cut into, so fingerprints meet through an
equality join on those blocks. Each fingerprint carries its precomputed
Hamming distances to fixed reference fingerprints (pivots): by the triangle
inequality, a pair whose distances to any pivot differ by more than the limit
is discarded without comparing it. Survivors are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb
from operator import add, and_, or_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrapulse.llm.storage import stored
from terrapulse.operators.components import connected_components


def fingerprint(text: str, shingle_words: int = 4, at_once: int = 100_000) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased; words are runs of anything but ASCII white space. A
    bit is set if it is set in over half of the shingles' XXH64 digests (seed
    42). A text with fewer words is one shingle; without any it gives 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    starts = starts[:n].tolist()
    digest, set_bits = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, n, at_once):
        spans = zip(starts[at:at + at_once], ends[at:at + at_once])
        digests = np.array([digest(joined[a:b], 42) for a, b in spans], dtype=">u8")
        set_bits += np.unpackbits(digests.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, for every row.
    Null texts count as texts without words."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or "", shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=[id_col, "bits"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(of, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, bits long")


def _pivots(n: int) -> list[int]:
    """Reference fingerprints: digests of the first numbers, as signed longs."""
    return [int(np.uint64(xxhash.xxh64_intdigest(str(i).encode())).astype(np.int64)) for i in range(n)]


def _pivot_distances(bits: Column, pivots: int) -> Column:
    """A fingerprint's row of the pivot table: a byte for each distance, eight
    to a long."""
    distances = [F.bit_count(bits.bitwiseXOR(F.lit(p))).cast("long") for p in _pivots(pivots)]
    return F.struct(*(
        reduce(add, (F.shiftleft(d, 8 * i) for i, d in enumerate(distances[at:at + 8]))).alias(f"from_{at}")
        for at in range(0, pivots, 8)
    ))


def _may_be_near(a: Column, b: Column, pivots: int, within: int) -> Column:
    """Whether no pivot distance of two rows differs by more than ``within``."""
    def distance(row: Column, i: int) -> Column:
        return F.shiftright(row[f"from_{i - i % 8}"], 8 * (i % 8)).bitwiseAND(F.lit(127))

    return reduce(and_, (F.abs(distance(a, i) - distance(b, i)) <= within for i in range(pivots)))


def block_count(fingerprints: int, within: int) -> int:
    """How many blocks make the least work for so many fingerprints: more
    blocks mean more copies of each, but fewer that meet by chance. A copy is
    taken to cost as much as ten pairs."""
    def work(blocks: int) -> float:
        return comb(blocks, within) * (10 + fingerprints / 2 ** (64 * (blocks - within) / blocks))

    return min(range(within + 2, 2 * within + 5), key=work)


def _block_keys(bits: Column, within: int, blocks: int) -> Column:
    """Keys of which two fingerprints share at least one if they differ in at
    most ``within`` bits: one for each choice of ``blocks - within`` blocks."""
    ends = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(ends, ends[1:])]
    keys = []
    for i, chosen in enumerate(combinations(masks, blocks - within)):
        mask = int(np.uint64(reduce(or_, chosen)).astype(np.int64))
        keys.append(F.struct(F.lit(i).alias("choice"), bits.bitwiseAND(F.lit(mask)).alias("shared")))
    return F.array(*keys)


def link_fingerprints(distinct: DataFrame, within: int = 4, blocks: int | None = None, pivots: int = 16) -> DataFrame:
    """``bits`` and ``group`` for distinct fingerprints; a group holds all that
    links of at most ``within`` differing bits reach.

    Fingerprints meet on all choices of ``blocks - within`` of ``blocks``
    blocks; without a number, ``block_count`` gives it. Those close to the
    smallest one at their key are joined to it first, and then only pairs of
    different groups are looked for, so dense groups don't give all their
    pairs. Both times the pivot table discards pairs before bits are
    compared. No link is lost, whatever ``blocks`` and ``pivots`` are.
    """
    blocks = blocks or block_count(distinct.count(), within)
    bits = F.col("bits")

    def near(a: str, b: str) -> Column:
        possible = _may_be_near(F.col(f"{a}_distances"), F.col(f"{b}_distances"), pivots, within)
        return possible & (F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= within)

    table = distinct.select("bits", _pivot_distances(bits, pivots).alias("bits_distances"))
    keys = F.explode(_block_keys(bits, within, blocks))
    keyed = table.withColumn("key", keys)
    first = keyed.groupBy("key").agg(F.min("bits").alias("first"), F.count("*").alias("n")).where("n > 1").select(
        "key", "first", _pivot_distances(F.col("first"), pivots).alias("first_distances")
    )
    near_first = keyed.join(first, "key").where((bits != F.col("first")) & near("bits", "first"))
    groups = stored(connected_components(near_first.select("bits", "first")), "groups")

    grouped = table.join(groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn("group", F.coalesce("group", "bits"))
    keyed = grouped.withColumn("key", keys)
    other = keyed.select("key", *(F.col(c).alias(f"other_{c}") for c in grouped.columns))
    between = keyed.join(
        other, (keyed["key"] == other["key"]) & (F.col("group") < F.col("other_group")) & near("bits", "other_bits")
    ).select("group", "other_group")
    merged = connected_components(between).select(F.col("node").alias("group"), F.col("group").alias("merged"))
    return grouped.join(merged, "group", "left").select("bits", F.coalesce("merged", "group").alias("group"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, within: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``within``
    bits; ``component_id`` is the smallest id that links reach, the document's
    own included. Texts without words share fingerprint 0. Rows with equal
    texts, repeated rows included, are linked as one fingerprint.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min(id_col).alias("first_id")), "distinct")
    groups = distinct.join(link_fingerprints(distinct.select("bits"), within), "bits")
    smallest = groups.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return prints.join(groups.join(smallest, "group").select("bits", "component_id"), "bits").select(
        id_col, "bits", "component_id"
    )
