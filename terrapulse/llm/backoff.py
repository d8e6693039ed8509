"""Stupid-backoff language-model scores of documents against their corpus.

Documents are dealt into blocks. Each block asks for the corpus counts of its
distinct words and word pairs, hashed to 64 bits; count tables partitioned by
hash add up what all blocks hold and answer. The answers meet the block's
documents again, whose scores are summed there.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The key under which every block counts all its words.
ALL_WORDS = 0


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        value = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        if len(self) < 200_000:
            self[word] = value
        return value


_hashes = _WordHashes()


def word_pairs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, of each word with the one
    before it, and the number of words of each text. A text's first word has
    no pair; its place holds the word's own hash."""
    words = [(t or "").lower().split() for t in texts]
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    single = np.fromiter((_hashes[w] for text in words for w in text), np.uint64, sizes.sum())
    pair = single.copy()
    pair[1:] = (single[:-1] * np.uint64(0x9E3779B97F4A7C15) + (single[1:] ^ (single[1:] >> np.uint64(29)))) * np.uint64(0xBF58476D1CE4E5B9)
    first = (np.cumsum(sizes) - sizes)[sizes > 0]
    pair[first] = single[first]
    return single, pair, sizes


def _asked(single: np.ndarray, pair: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Everything a block counts: words, then pairs without first words."""
    follows = np.ones(len(pair), dtype=bool)
    follows[(np.cumsum(sizes) - sizes)[sizes > 0]] = False
    return np.concatenate([single, pair[follows]])


def score_documents(docs: DataFrame, rows: int, seen: int = 2, backoff: float = 0.4, block_rows: int = 4000) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` (natural logarithms, summed) and
    ``mean_log_score`` for every row of ``docs``.

    A word after another scores count(pair) / count(word before); if the
    corpus has the pair fewer than ``seen`` times, which at 2 means nowhere
    else, it scores ``backoff`` * count(word) / count(all words). A first word
    scores its share of all words. Words are runs of anything but white space,
    lower-cased. Counts cover all rows, repeated ones included. Texts without
    words and nulls score 0 with a null mean. ``rows`` is the number of rows,
    from which the number of blocks and of count tables follows.
    """
    blocks = max(1, ceil(rows / block_rows))
    dealt = docs.select("doc_id", "text").withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    bounds = np.array([(i << 64) // blocks for i in range(1, blocks)], dtype=np.uint64)

    def ask(block: pa.Table) -> pa.Table:
        single, pair, sizes = word_pairs(block["text"].to_pylist())
        keys, counts = np.unique(_asked(single, pair, sizes), return_counts=True)
        cuts = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
        of = [block["block"][0].as_py()] * (blocks + 1)
        parts = [(i, keys[a:b], counts[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        parts.append((-1, np.array([ALL_WORDS], dtype=np.uint64), np.array([len(single)])))
        return pa.table({
            "block": pa.array(of, pa.int32()), "part": pa.array([p[0] for p in parts], pa.int32()),
            "keys": pa.array([p[1].tobytes() for p in parts], pa.binary()),
            "counts": pa.array([p[2].astype(np.int64).tobytes() for p in parts], pa.binary()),
        })

    def add_up(part: pa.Table) -> pa.Table:
        asked = [np.frombuffer(k, dtype=np.uint64) for k in part["keys"].to_pylist()]
        counts = np.frombuffer(b"".join(part["counts"].to_pylist()), dtype=np.int64)
        keys, at = np.unique(np.concatenate(asked), return_inverse=True)
        totals = np.bincount(at, counts, len(keys)).astype(np.int64)[at]
        answers = np.split(totals, np.cumsum([len(a) for a in asked])[:-1])
        return pa.table({
            "block": part["block"], "part": part["part"], "totals": pa.array([a.tobytes() for a in answers], pa.binary()),
        })

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        single, pair, sizes = word_pairs(block["text"].to_pylist())
        totals = np.frombuffer(b"".join(answers.sort_by("part")["totals"].to_pylist()), dtype=np.int64)
        words, totals = max(int(totals[0]), 1), totals[1:]
        at = np.unique(_asked(single, pair, sizes), return_inverse=True)[1]
        found = totals[at].astype(np.float64)
        word, both = found[:len(single)], np.zeros(len(single))
        first = np.zeros(len(single), dtype=bool)
        first[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
        both[~first] = found[len(single):]
        before = np.concatenate([[1.0], word[:-1]])[:len(word)]
        share = np.where(first, 1.0, backoff) * word / words
        logs = np.log(np.where(~first & (both >= seen), both / before, share))
        sums = np.bincount(np.repeat(np.arange(len(sizes)), sizes), logs, len(sizes))
        means = [s / n if n else None for s, n in zip(sums.tolist(), sizes.tolist())]
        return pa.table({
            "doc_id": block["doc_id"], "n_words": pa.array(sizes), "log_score": pa.array(sums), "mean_log_score": pa.array(means, pa.float64()),
        })

    kind = dealt.schema["doc_id"].dataType.simpleString()
    questions = dealt.groupBy("block").applyInArrow(ask, "block int, part int, keys binary, counts binary")
    answers = questions.groupBy("part").applyInArrow(add_up, "block int, part int, totals binary")
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, n_words long, log_score double, mean_log_score double"
    )
