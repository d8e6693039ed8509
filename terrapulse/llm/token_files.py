"""Token ids stored as Parquet list columns for selective reading.

A row is a document: its id, its number of tokens and its token ids. Files
follow the order of document ids. Row groups are small and pages carry
min/max indexes (Parquet's column and offset index), so a reader that wants
some documents, or only the counts, touches few pages.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapulse.llm.tokens import encode_documents

#: Writer settings by encoding of the id column. Dictionary pages hold the
#: distinct ids and the data pages bit-packed positions; delta pages hold
#: bit-packed differences and suit ids that rise slowly.
ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary": "true", "parquet.dictionary.page.size": str(1 << 20)},
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "PARQUET_2_0"},
}


def _lists(ids: list[bytes]) -> tuple[list[int], list[pa.Array]]:
    """The number of tokens and the list of ids of each document."""
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int64) // 4
    values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
    lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)
    return list(range(len(ids))), [pa.array(np.diff(ends)), lists]


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, encoding: str = "dictionary",
    row_group_bytes: int = 32 << 20, page_bytes: int = 256 << 10, id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Write the token ids of ``docs``, each followed by ``end_id``, as a new
    folder of files in ascending order of ``doc_id``.

    Texts are dealt by ranges of ``doc_id``, so that no file depends on
    another; ``part`` numbers them in order. Null texts count as empty.
    Rows with the same id are all kept, next to each other.
    """
    in_order = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    rows = encode_documents(
        in_order, tokenizer_path, end_id, id_col, text_col, _lists, "n_tokens long, token_ids array<int>"
    )
    rows.withColumn("part", F.spark_partition_id()).write.options(
        **ENCODINGS[encoding], **{"parquet.block.size": str(row_group_bytes), "parquet.page.size": str(page_bytes)}
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``token_ids`` and ``part``. Filters on the
    first two skip row groups and pages; unselected columns aren't read."""
    return spark.read.parquet(path)


def token_starts(files: DataFrame, id_col: str = "doc_id", counts: DataFrame | None = None) -> DataFrame:
    """``files`` with ``start``: the number of tokens of all documents before.
    ``counts`` holds the same ``part`` and ``n_tokens``, where ``files`` has
    costly columns that adding up shouldn't compute.

    Sums run within each part; the parts' totals, one row a file, then shift
    them. Rows of a repeated id follow each other in any order.
    """
    totals = (counts or files).groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = F.coalesce(
        F.sum("part_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    within = Window.partitionBy("part").orderBy(id_col, "n_tokens").rowsBetween(Window.unboundedPreceding, -1)
    return (
        files.withColumn("start", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
        .join(totals.select("part", before.alias("part_start")), "part")
        .withColumn("start", F.col("start") + F.col("part_start"))
        .drop("part_start")
    )


def with_checksum(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``part`` and ``ids_crc32``: the CRC-32 of a
    row's ids as little-endian unsigned 32-bit integers."""

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            data = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<i4")).cast("B")
            ends = lists.offsets.to_numpy()
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.record_batch([*batch.columns[:3], pa.array(sums, pa.int64())], names=[id_col, "n_tokens", "part", "ids_crc32"])

    kind = files.schema[id_col].dataType.simpleString()
    return files.select(id_col, "n_tokens", "part", "token_ids").mapInArrow(
        checksum, f"`{id_col}` {kind}, n_tokens long, part int, ids_crc32 long"
    )
