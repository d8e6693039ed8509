"""Mixing sources to target weights over fixed-length blocks.

Each source's words form one stream, cut into blocks of fixed length. Output
shards draw from a multinomial how many of their slots each source fills. A
source numbers its slots through all shards; slot ``i`` takes the block at
position ``i mod n`` of a pseudorandom permutation of its ``n`` blocks, a new
permutation for each pass. So every block is used once before any is used
again, and reruns agree.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Shares of the total size by weight, none above ``most`` times its
    source's size; what a capped source leaves goes to the others by weight."""
    target, open_, left = [0.0] * len(sizes), {i for i, n in enumerate(sizes) if n}, float(sum(sizes))
    while open_:
        share = left / sum(weights[i] for i in open_)
        capped = {i for i in open_ if weights[i] * share > most * sizes[i]}
        for i in capped or open_:
            target[i] = most * sizes[i] if capped else weights[i] * share
        if not capped:
            break
        left -= sum(target[i] for i in capped)
        open_ -= capped
    return target


def draw_slots(slots: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Slots of each source (column) in each shard (row).

    Every shard draws from a multinomial over what the sources still lack;
    what a draw takes beyond that is drawn again, so the columns add up to
    ``slots`` exactly."""
    random, left = np.random.default_rng(seed), slots.astype(np.int64).copy()
    drawn = np.zeros((shards, len(slots)), dtype=np.int64)
    for shard in range(shards):
        want = ceil(left.sum() / (shards - shard))
        while want > 0:
            got = np.minimum(random.multinomial(want, left / left.sum()), left)
            drawn[shard] += got
            left -= got
            want -= got.sum()
    return drawn


def _mixed(values: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit integers (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray, rounds: int = 4) -> np.ndarray:
    """The place of each ``index`` in the keyed permutation of 0 to ``size - 1``.

    A Feistel network permutes the smallest square grid that holds the range;
    a result outside is permuted again until it falls inside."""
    index, size, key = (np.asarray(x).astype(np.uint64) for x in (index, size, key))
    side = np.ceil(np.sqrt(size.astype(np.float64))).astype(np.uint64)
    out, todo = index.copy(), np.arange(len(index))
    while len(todo):
        n = side[todo]
        a, b = out[todo] // n, out[todo] % n
        for turn in range(rounds):
            a, b = b, (a + _mixed(key[todo] + _mixed(b + np.uint64(turn << 32))) % n) % n
        out[todo] = a * n + b
        todo = todo[out[todo] >= size[todo]]
    return out.astype(np.int64)


@F.pandas_udf(T.LongType())
def _permuted(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
    return pd.Series(permuted(index.to_numpy(), size.to_numpy(), key.to_numpy()))


def mix_sources(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0, block_words: int = 64,
    shard_blocks: int = 100_000, seed: int = 17, rows_per_run: int = 20_000,
) -> tuple[DataFrame, DataFrame]:
    """How much of each document a mix takes, and the mix's slots.

    ``sizes`` holds ``doc_id``, ``source`` and ``size`` and is read several
    times, so it should be stored. The sources, in order of code points with
    null last, take ``weights`` in turn; see ``capped_targets``.

    The first result has a row for each row of ``sizes``, with
    ``source_size``, ``target`` and ``taken`` (words, repeats counted); no
    row gives more than ``most`` times its size. The second has ``shard``,
    ``source``, ``slot`` and ``block``: slots of one source in one shard are
    numbered through. One row for each source and shard passes the driver;
    ``shard_blocks`` sets the size of a shard.
    Documents without words take nothing; an empty table gives empty results.
    """
    spark = sizes.sparkSession
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")).collect()
    by_source.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    amounts = [r["source_size"] for r in by_source]
    targets = capped_targets(amounts, [weights[i % len(weights)] for i in range(len(by_source))], most)
    blocks = [ceil(n / block_words) for n in amounts]
    slots = [round(b * t / n) if n else 0 for b, t, n in zip(blocks, targets, amounts)]
    plan = spark.createDataFrame(
        [(r["source"], i, n, t, b) for i, (r, n, t, b) in enumerate(zip(by_source, amounts, targets, blocks))],
        "source string, source_no int, source_size long, target double, blocks long",
    )
    shards = max(1, ceil(sum(slots) / shard_blocks))
    chosen = _slots(spark, np.array(slots, dtype=np.int64), blocks, shards, seed)
    used = chosen.groupBy("source_no", "block").agg(F.count("*").alias("uses"))

    # A document's place in its source's stream: documents are dealt into runs
    # by hash, runs follow each other, documents follow by id within a run.
    runs = max(1, ceil(sum(r["n"] for r in by_source) / rows_per_run))
    rows = (
        sizes.join(F.broadcast(plan), sizes["source"].eqNullSafe(plan["source"]))
        .select(sizes["*"], "source_no", "source_size", "target")
        .withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(runs)))
    )
    before = Window.unboundedPreceding, -1
    run_starts = rows.groupBy("source_no", "run").agg(F.sum("size").alias("run_size")).select(
        "source_no", "run",
        F.coalesce(F.sum("run_size").over(Window.partitionBy("source_no").orderBy("run").rowsBetween(*before)), F.lit(0)).alias("run_start"),
    )
    within = Window.partitionBy("source_no", "run").orderBy("doc_id", "size")
    placed = (
        rows.withColumn("row", F.row_number().over(within))
        .withColumn("start", F.coalesce(F.sum("size").over(within.rowsBetween(*before)), F.lit(0)))
        .join(run_starts, ["source_no", "run"])
        .withColumn("start", F.col("start") + F.col("run_start"))
    )
    end = F.col("start") + F.col("size")
    first, last = F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words)
    overlap = F.least(end, (F.col("block") + 1) * block_words) - F.greatest("start", F.col("block") * block_words)
    pieces = placed.where("size > 0").withColumn("block", F.explode(F.sequence(first, last))).withColumn("overlap", overlap)
    # The slots come from a few rows of counts, which hides their size from the
    # planner; both sides grow with the corpus, so neither is broadcast.
    taken = (
        pieces.join(used.hint("merge"), ["source_no", "block"])
        .groupBy("source_no", "run", "row").agg(F.sum(F.col("overlap") * F.col("uses")).alias("taken"))
    )
    mixed = placed.join(taken, ["source_no", "run", "row"], "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken")
    )
    return mixed, chosen.join(F.broadcast(plan.select("source_no", "source")), "source_no").drop("source_no")


def _slots(spark: SparkSession, slots: np.ndarray, blocks: list[int], shards: int, seed: int) -> DataFrame:
    """``source_no``, ``shard``, ``slot`` and the ``block`` that fills it."""
    drawn = draw_slots(slots, shards, seed)
    first = np.cumsum(drawn, axis=0) - drawn
    counts = spark.createDataFrame(
        [(int(s), int(k), int(first[k, s]), int(drawn[k, s]), int(blocks[s])) for k, s in zip(*np.nonzero(drawn))],
        "source_no int, shard int, first long, n long, blocks long",
    )
    slot = counts.repartition("shard", "source_no").withColumn(
        "slot", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n") - 1))
    )
    tweak = F.xxhash64(F.lit(seed), "source_no", F.floor(F.col("slot") / F.col("blocks")))
    return slot.select(
        "source_no", "shard", "slot", _permuted(F.pmod("slot", "blocks"), "blocks", tweak).alias("block")
    )
