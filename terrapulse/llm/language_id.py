"""Language identification with unigram pieces over all segmentations.

Each language has a probability for every piece of a public subword
vocabulary. A word's likelihood in a language is the sum over all ways to cut
the word into pieces, found by the forward algorithm; a text's is the product
over its words. The most likely language wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
#: Longer runs of letters are scored in parts of this length.
LONGEST = 30
#: The least probability of a piece: that of an unknown letter. A run of
#: ``LONGEST`` such pieces still has a likelihood above what a double can hold.
LEAST = 1e-9
#: Rows of the piece table for strings that aren't pieces and for unknown letters.
NO_PIECE, UNKNOWN = 0, 1


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    rows: dict[str, int]  # a piece's row in the table
    table: np.ndarray  # probability by piece and language


def letter_runs(text: str) -> list[str]:
    """Runs of letters, in lower case. Numbers such as '½' and 'Ⅷ' are none,
    though the pattern takes them for letters."""
    runs = WORD.findall(text.lower())
    if all(map(str.isalpha, runs)):
        return runs
    return [part for run in runs for part in "".join(c if c.isalpha() else " " for c in run).split()]


def sample_per_language(labelled: DataFrame, rows: int) -> DataFrame:
    """``lang`` and ``text`` of the ``rows`` documents of each language whose
    ids hash lowest."""
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(
        "doc_id", "lang", "text", F.xxhash64("doc_id").alias("place")
    )
    # Hashes are spread evenly, so a language's count tells below which place
    # about twice as many documents lie as are wanted. Only those are ranked.
    counts = known.groupBy("lang").agg(F.count("*").alias("n"))
    share = F.col("place") / 2.0**64 + 0.5
    near = known.join(F.broadcast(counts), "lang").where(share <= (2 * rows + 100) / F.col("n"))
    order = Window.partitionBy("lang").orderBy("place", "doc_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rows).select("lang", "text")


def train(labelled: DataFrame, vocabulary: str, rows_per_language: int = 1000) -> LanguageModel:
    """Piece probabilities from ``doc_id``, ``lang`` and ``text``.

    ``rows_per_language`` bounds what is learned from. Only the counts, at
    most one for each piece and language, reach the driver."""
    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    size = pieces.vocab_size()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = [i for word in cut.encode(letter_runs(text), num_threads=1) for i in word]
                found, n = np.unique(np.array(ids, dtype=np.int32), return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(n), pa.string()), pa.array(found), pa.array(n)], names=["lang", "piece", "n"])

    counts = sample_per_language(labelled, rows_per_language).mapInArrow(count, "lang string, piece int, n long")
    found = counts.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    table = np.zeros((size + 2, len(languages)))
    for at, lang in enumerate(languages):
        of = found[found["lang"] == lang]
        table[2:, at] = 0.1
        table[of["piece"].to_numpy() + 2, at] += of["n"].to_numpy()
    table /= table.sum(axis=0)
    table[2:] = np.maximum(table[2:], LEAST)
    table[UNKNOWN] = LEAST
    rows = {pieces.id_to_piece(i): i + 2 for i in range(size) if not pieces.is_control(i) and not pieces.is_byte(i)}
    return LanguageModel(languages, rows, table)


def word_likelihoods(words: list[str], model: LanguageModel) -> np.ndarray:
    """The log-likelihood of each word in each language, over all its
    segmentations into pieces."""
    out = np.zeros((len(words), len(model.languages)))
    by_length: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        by_length.setdefault(len(word), []).append(i)
    longest, row = max(map(len, model.rows), default=1), model.rows.get
    for length, which in by_length.items():
        spelled = ["▁" + words[i] for i in which]
        forward = np.zeros((length + 2, len(which), len(model.languages)))
        forward[0] = 1
        for end in range(1, length + 2):
            for start in range(max(0, end - longest), end):
                other = UNKNOWN if end - start == 1 else NO_PIECE
                found = np.fromiter((row(w[start:end], other) for w in spelled), np.int32, len(which))
                forward[end] += forward[start] * model.table[found]
        out[which] = np.log(forward[-1])
    return out


def identify(docs: DataFrame, model: LanguageModel, known_words: int = 300_000) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``.

    ``score`` is the probability of the language given the whole text, each
    being equally likely beforehand. Null texts, texts without letters, and
    all texts if no language was learned give ``und`` and 0. Up to
    ``known_words`` likelihoods are remembered between texts."""
    names = model.languages

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        likelihoods = np.empty((0, len(names)))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [
                    [w for run in letter_runs(t.as_py() or "") for w in (
                        (run,) if len(run) <= LONGEST else [run[i:i + LONGEST] for i in range(0, len(run), LONGEST)]
                    )] if names else [] for t in part.column(1)
                ]
                fresh = set().union(*texts).difference(known)
                if len(known) + len(fresh) > known_words:
                    known, likelihoods, fresh = {}, likelihoods[:0], set().union(*texts)
                known.update(zip(fresh, range(len(known), len(known) + len(fresh))))
                likelihoods = np.concatenate([likelihoods, word_likelihoods(list(fresh), model)])
                langs, scores = [], []
                for words in texts:
                    if not words:
                        langs.append(UNDETERMINED)
                        scores.append(0.0)
                        continue
                    total = likelihoods[np.fromiter(map(known.__getitem__, words), np.int64, len(words))].sum(axis=0)
                    langs.append(names[int(total.argmax())])
                    scores.append(float(1 / np.exp(total - total.max()).sum()))
                yield pa.record_batch(
                    [part.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"]
                )

    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
