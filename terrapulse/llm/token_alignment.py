"""Alignment of the tokens of two vocabularies over the same texts.

Both token sequences of a text spell the same bytes. Where tokens of both end
at the same byte, the text is cut into groups; tokens that share bytes are
linked. How many documents hold a link tells which token of the second
vocabulary stands for which of the first.

Texts are worked on in batches as Arrow tables: token lists are flattened with
their document's number, byte ends are running sums within each document, and
ends of both sequences meet in a hash join. Spark adds up the batches' counts
and returns to each batch only the pairs that it holds.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from terrapulse.llm.storage import stored
from terrapulse.llm.tokens import byte_letters, text_encoder

#: Two numbers below this are kept as one: the first times this, plus the second.
HALF = 2**32
#: Bytes of text that are aligned at once; a longer text is aligned by itself.
BATCH_BYTES = 2_000_000

ALIGNED = (
    "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, batch long, pairs array<long>, times array<long>"
)


class Vocabulary:
    """The bytes of every token of a vocabulary, and its ids as text, ended by
    a comma within a group and by ``group_end`` as its last."""

    def __init__(self, token_bytes: list[bytes], group_end: bytes):
        self.bytes = pa.array(token_bytes, pa.binary())
        self.lengths = pc.binary_length(self.bytes).cast(pa.int64())
        self.labels = [str(i).encode() + end for i in range(len(token_bytes)) for end in (b",", group_end)]


class ByteLevel(Vocabulary):
    """A byte-level vocabulary file; a space is put before each text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            ids = json.load(file)["model"]["vocab"]
        as_byte = {chr(letter): byte for byte, letter in byte_letters().items()}
        tokens = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            # Special tokens are no bytes of a text: theirs never get looked up.
            tokens[i] = bytes(as_byte.get(c, 0) for c in token)
        super().__init__(tokens, b"|")
        self.encoder = text_encoder(path, special_as_text=True)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(self.encoder.encode(" " + text), np.uint32).astype(np.int32) for text in texts]


class Pieces(Vocabulary):
    """A SentencePiece model, which puts a space before each text by itself."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        super().__init__([
            bytes([int(piece[1:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ], b";")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int32) for ids in self.model.encode(texts, num_threads=1)]


@lru_cache(maxsize=1)
def vocabularies(byte_level_path: str, pieces_path: str) -> tuple[ByteLevel, Pieces]:
    """Both vocabularies, loaded once per Python worker."""
    return ByteLevel(byte_level_path), Pieces(pieces_path)


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *values])))


def _spell(ids: pa.ListArray, vocabulary: Vocabulary, texts: list[bytes]) -> list[bool]:
    """Whether the joined bytes of each list's tokens are its text."""
    joined = vocabulary.bytes.take(ids.flatten())
    ends = np.frombuffer(joined.buffers()[1], np.int32, len(joined) + 1)[ids.offsets.to_numpy()].tolist()
    data = joined.buffers()[2].to_pybytes() if len(joined) else b""
    return [data[a:b] == text for a, b, text in zip(ends, ends[1:], texts)]


def _token_ends(ids: pa.ListArray, vocabulary: Vocabulary, name: str) -> pa.Table:
    """Each token's id, by its document's number and the byte where it ends."""
    flat, doc = ids.flatten(), pc.list_parent_indices(ids).to_numpy()
    total = np.concatenate([[0], pc.cumulative_sum(vocabulary.lengths.take(flat)).to_numpy()])
    end = total[1:] - total[ids.offsets.to_numpy()[:-1]][doc]
    return pa.table({"doc_end": doc * HALF + end, name: flat})


def _digests(a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, ends: np.ndarray, labels: pa.Array, first_b: int) -> list[str]:
    """The SHA-256 of each document's groups as text, such as ``1,2|3;4|5``.

    ``a`` and ``b`` are all tokens in order, ``a_last`` and ``b_last`` mark the
    last ones of their group, and ``ends`` counts the tokens up to the end of
    each document."""
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    a_before = np.cumsum(np.bincount(a_group))
    b_before = np.concatenate([[0], np.cumsum(np.bincount(b_group))])
    ordered = np.empty(len(a) + len(b), np.int64)
    ordered[np.arange(len(a)) + b_before[a_group]] = 2 * a + a_last
    ordered[np.arange(len(b)) + a_before[b_group]] = first_b + 2 * b + b_last
    joined = labels.take(pa.array(ordered))
    at = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1)[ends].tolist()
    data = memoryview(joined.buffers()[2])
    return [hashlib.sha256(data[start:end - 1]).hexdigest() for start, end in zip([0, *at], at)]


def align(texts: list[str | None], first: ByteLevel, second: Pieces) -> pa.Table:
    """One row for each text: ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``n_links``, ``groups_sha256``, and the different ``pairs`` of linked
    tokens with how many ``times`` each occurs.

    Texts that are null, empty, or not spelt by the tokens of both
    vocabularies have no tokens.
    """
    n = len(texts)
    rows = np.array([i for i, text in enumerate(texts) if text], np.int64)
    counts = {name: np.zeros(n, np.int64) for name in ("n_a", "n_b", "n_groups", "n_links", "n_pairs")}
    digests, pairs, times = [""] * n, np.empty(0, np.int64), np.empty(0, np.int64)
    if len(rows):
        asked = [texts[i] for i in rows]
        spelt = [(" " + text).encode() for text in asked]
        a_ids, b_ids = _lists(first.encode(asked)), _lists(second.encode(asked))
        same = pa.array([x and y for x, y in zip(_spell(a_ids, first, spelt), _spell(b_ids, second, spelt))])
        a_ids, b_ids, rows = a_ids.filter(same), b_ids.filter(same), rows[same.to_numpy(zero_copy_only=False)]
    if len(rows):
        # A link ends wherever a token of either side ends: with the tokens
        # that end there or, on the other side, next.
        links = _token_ends(a_ids, first, "a").join(
            _token_ends(b_ids, second, "b"), "doc_end", join_type="full outer", use_threads=False
        ).sort_by("doc_end").combine_chunks()
        a_ends, b_ends = links["a"].is_valid().to_numpy(), links["b"].is_valid().to_numpy()
        a, b = (pc.fill_null_backward(links[c]).to_numpy().astype(np.int64) for c in ("a", "b"))
        doc, cut = links["doc_end"].to_numpy() // HALF, a_ends & b_ends
        for name, where in (("n_a", a_ends), ("n_b", b_ends), ("n_groups", cut), ("n_links", slice(None))):
            counts[name][rows] = np.bincount(doc[where], minlength=len(rows))
        labels = pa.array(first.labels + second.labels, pa.large_binary())
        found = _digests(
            a[a_ends], b[b_ends], cut[a_ends], cut[b_ends], np.cumsum((counts["n_a"] + counts["n_b"])[rows]), labels, len(first.labels)
        )
        for i, digest in zip(rows.tolist(), found):
            digests[i] = digest
        known = pc.dictionary_encode(pa.array(a * HALF + b))
        # Sorted, so by document.
        doc_pair, times = np.unique(doc * HALF + known.indices.to_numpy(), return_counts=True)
        counts["n_pairs"][rows] = np.bincount(doc_pair // HALF, minlength=len(rows))
        pairs = known.dictionary.to_numpy()[doc_pair % HALF]
    at = pa.array(np.concatenate([[0], np.cumsum(counts.pop("n_pairs"))]).astype(np.int32))
    return pa.table(counts | {
        "groups_sha256": digests, "pairs": pa.ListArray.from_arrays(at, pa.array(pairs)), "times": pa.ListArray.from_arrays(at, pa.array(times)),
    })


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs of rows with at most BATCH_BYTES of text, or one row."""
    start = size = 0
    for i, length in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if i > start and size + length > BATCH_BYTES:
            yield start, i
            start, size = i, 0
        size += length
    if start < len(texts):
        yield start, len(texts)


def align_documents(docs: DataFrame, byte_level_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two vocabularies meet in every text: ``doc_id``,
    numbers of tokens ``n_a`` and ``n_b``, of groups and of links (occurrences
    of two tokens that share bytes), ``groups_sha256``, ``n_best`` and
    ``count_sum``.

    A pair of ids counts once for each document that holds it linked.
    ``count_sum`` adds up the counts of a document's links; ``n_best`` is the
    number of links with the highest count that their first id has with any
    partner, ties included. Every row of ``docs`` gives one row, repeated ones
    too. Texts that are null, empty or can't be spelt by both vocabularies
    have no tokens: zeros and an empty digest.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() * HALF
        first, second = vocabularies(byte_level_path, pieces_path)
        for batch in batches:
            for start, end in _slices(batch.column(1)):
                part = batch.slice(start, end - start)
                found = align(part.column(1).to_pylist(), first, second)
                found = found.append_column("doc_id", part.column(0)).append_column("batch", pa.array(np.full(len(found), number)))
                yield from found.select(["doc_id", *(c.split()[0] for c in ALIGNED.split(", "))]).to_batches()
                number += 1

    # Written once: batches keep their numbers, whatever machine is lost later.
    documents = stored(rows.mapInArrow(aligned, f"doc_id {id_type}, {ALIGNED}"), "aligned")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = batch.column(1)
            held = pa.table({"batch": batch.column(0).take(pc.list_parent_indices(pairs)), "pair": pairs.flatten()})
            yield from held.group_by(["batch", "pair"], use_threads=False).aggregate([([], "count_all")]).to_batches()

    partial = stored(documents.select("batch", "pairs").mapInArrow(counted, "batch long, pair long, documents long"), "pair_counts")
    counts = partial.groupBy("pair").agg(F.sum("documents").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.withColumn("best", (F.col("count") == highest).cast("long"))
    wanted = partial.select("batch", "pair").distinct().join(counts, "pair")
    sums = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

    def summed(held: pa.Table, totals: pa.Table) -> pa.Table:
        held = held.combine_chunks()
        links = pa.table({
            "doc": pc.list_parent_indices(held["pairs"]), "pair": pc.list_flatten(held["pairs"]), "times": pc.list_flatten(held["times"]),
        }).join(totals.select(["pair", "count", "best"]), "pair", join_type="inner", use_threads=False)
        doc, times = links["doc"].to_numpy(), links["times"].to_numpy()
        for name, column in (("n_best", "best"), ("count_sum", "count")):
            total = np.zeros(len(held), np.int64)
            np.add.at(total, doc, times * links[column].to_numpy())
            held = held.append_column(name, pa.array(total))
        return held.select(sums)

    return documents.groupBy("batch").cogroup(wanted.groupBy("batch")).applyInArrow(
        summed, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )
