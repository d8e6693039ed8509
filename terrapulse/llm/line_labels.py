"""Quality of texts by labelling each line as content or boilerplate.

A linear-chain conditional random field looks at simple measures of each line
and at its neighbours' labels. It is trained on documents known to be good or
poor: lines of good ones are content, and which lines make a document poor is
learned in turns, starting from all of them. Viterbi decoding labels the lines
of every text; the share of words in content lines decides whether it is kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
BLANK = " \t\n\r\x0b\x0c"
CONTENT, BOILERPLATE = 0, 1
FEATURES = 13
#: Training looks at so many documents, and at lines in runs of so many.
TRAINING_DOCUMENTS, RUN_LINES = 2_000, 50


def line_features(line: str, seen: set[str]) -> tuple[float, ...]:
    """Measures of one line; ``seen`` holds the earlier lines of its text."""
    words = line.split()
    n = len(words) or 1
    return (
        1.0,
        min(len(words), 50) / 50,
        float(len(words) < 4),
        min(1.0, sum(map(line.count, SYMBOLS)) / n),
        min(1.0, line.count("!") / n),
        sum(map(str.isupper, words)) / n,
        sum(map(str.isalpha, words)) / n,
        sum(map(str.isdigit, words)) / n,
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        min(1.0, len(line) / n / 20),
        float(line.rstrip().endswith((".", "!", "?", ":", '"'))),
        float(line in seen),
    )


def describe_lines(text: str) -> tuple[list[tuple[float, ...]], list[int]]:
    """Measures and number of words of each line that holds a word."""
    seen: set[str] = set()
    features, words = [], []
    for line in text.split("\n"):
        n = len(line.encode().split())
        if n:
            features.append(line_features(line, seen))
            words.append(n)
            seen.add(line)
    return features, words


@dataclass(frozen=True)
class LineModel:
    """Weights of each measure for each label, and of each label after another."""

    emission: np.ndarray
    transition: np.ndarray

    def viterbi(self, features: list[tuple[float, ...]]) -> list[int]:
        """The likeliest labels of a text's lines; ties go to content."""
        content, boilerplate = 0.0, 0.0
        (cc, cb), (bc, bb) = self.transition.tolist()
        back = []
        for c, b in (np.array(features) @ self.emission).tolist():
            from_c, from_b = (content + cc, content + cb), (boilerplate + bc, boilerplate + bb)
            back.append((from_b[0] > from_c[0], from_b[1] > from_c[1]))
            content, boilerplate = max(from_c[0], from_b[0]) + c, max(from_c[1], from_b[1]) + b
        label = int(boilerplate > content)
        labels = []
        for step in reversed(back):
            labels.append(label)
            label = int(step[label])
        return labels[::-1]


def _fit(features: np.ndarray, mask: np.ndarray, labels: np.ndarray, chained: bool = True, steps: int = 150, ridge: float = 0.01) -> LineModel:
    """Most likely weights by gradient steps, from runs of lines (runs by
    lines by measures) of which ``mask`` marks the real ones. Unless
    ``chained``, each line stands for itself."""
    runs, length, _ = features.shape
    w, t = np.zeros((FEATURES, 2)), np.zeros((2, 2))
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (w, t)]
    truth = np.eye(2)[labels] * mask[:, :, None]
    linked = mask[:, 1:]
    observed = np.einsum("rtf,rtk->fk", features, truth), np.einsum("rti,rtj->ij", truth[:, :-1], truth[:, 1:])
    for step in range(1, steps + 1):
        score = (features @ w) * mask[:, :, None]
        ahead, behind = np.empty((runs, length, 2)), np.zeros((runs, length, 2))
        ahead[:, 0] = score[:, 0]
        for i in range(1, length):
            reached = np.logaddexp.reduce(ahead[:, i - 1, :, None] + t, axis=1) + score[:, i]
            ahead[:, i] = np.where(mask[:, i, None], reached, ahead[:, i - 1])
        for i in range(length - 2, -1, -1):
            reached = np.logaddexp.reduce(t + (score[:, i + 1] + behind[:, i + 1])[:, None, :], axis=2)
            behind[:, i] = np.where(mask[:, i + 1, None], reached, 0)
        whole = np.logaddexp.reduce(ahead[:, -1], axis=1)
        single = np.exp(ahead + behind - whole[:, None, None]) * mask[:, :, None]
        pair = np.exp(ahead[:, :-1, :, None] + t + (score + behind)[:, 1:, None, :] - whole[:, None, None, None]) * linked[:, :, None, None]
        expected = np.einsum("rtf,rtk->fk", features, single), pair.sum(axis=(0, 1))
        for x, seen, model, (mean, square) in zip((w, t) if chained else (w,), observed, expected, moments):
            slope = (seen - model) / mask.sum() - ridge * x / len(mask)
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            x += 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return LineModel(w, t)


def train(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS, turns: int = 3) -> LineModel:
    """A model from ``doc_id``, ``text`` and ``quality`` (1 good, 0 poor).

    Looks at the ``documents`` rows whose ids hash lowest, and of a text with
    very many lines at as many runs of RUN_LINES lines. Without documents of both
    kinds, every line counts as content."""
    sample = labelled.where("quality in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(documents)
    sample = sample.select("doc_id", "text", F.col("quality").cast("int").alias("quality")).repartition(16, "doc_id")

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, quality in zip(batch.column(1), batch.column(2)):
                lines = np.array(describe_lines(text.as_py() or "")[0], np.float32)
                runs = [lines[at:at + RUN_LINES].tobytes() for at in range(0, len(lines), RUN_LINES)]
                yield pa.record_batch([pa.array(runs, pa.binary()), pa.array([quality.as_py()] * len(runs), pa.int32())], names=["run", "quality"])

    runs = sample.mapInArrow(described, "run binary, quality int")
    # As many runs as documents at most, and the same ones in the same order each time.
    rows = runs.orderBy(F.xxhash64("run"), "run", "quality").limit(documents).collect()
    poor = np.array([r["quality"] == 0 for r in rows], dtype=bool)
    if poor.all() or not poor.any():
        return LineModel(np.zeros((FEATURES, 2)), np.zeros((2, 2)))
    features, mask = np.zeros((len(rows), RUN_LINES, FEATURES)), np.zeros((len(rows), RUN_LINES), dtype=bool)
    for i, row in enumerate(rows):
        lines = np.frombuffer(row["run"], np.float32).reshape(-1, FEATURES)
        features[i, :len(lines)], mask[i, :len(lines)] = lines, True
    labels = np.where(poor[:, None] & mask, BOILERPLATE, CONTENT)
    # At first no line is held to what its neighbours are labelled as.
    model = _fit(features, mask, labels, chained=False)
    for _ in range(turns - 1):
        for i in np.flatnonzero(poor):
            found = model.viterbi(features[i, mask[i]])
            if BOILERPLATE in found:
                labels[i, mask[i]] = found
        model = _fit(features, mask, labels)
    return model


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a run of three that occurs twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total = reached = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(i, reached)
            reached = i + 3
    return total


def base_measures(text: str) -> tuple[int, int, int, int, int]:
    """Numbers of words, of characters in words, of SYMBOLS, of lines equal to
    an earlier one, and of words in repeated runs of three."""
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(BLANK)]
    return (
        len(words), len(text) - len(data) + sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
        repeated_words(words),
    )


def judge(docs: DataFrame, model: LineModel, least_words: int = 50, most_repeated: int = 50, least_content: float = 0.5) -> DataFrame:
    """Whether each text is worth keeping: ``doc_id``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``content_share`` and ``kept``.

    A text fails the base rules with fewer than ``least_words`` words, or if
    over ``most_repeated`` percent of them lie in repeated runs of three. Others are
    kept if at least the share ``least_content`` of their words is in content lines.
    Every row gives a row; null texts count as empty and fail.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = docs.select("doc_id", "text")

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measures, failed, shares = [], [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                measures.append(found := base_measures(text))
                failed.append(found[0] < least_words or 100 * found[4] > most_repeated * found[0])
                features, words = describe_lines(text)
                content = sum(n for n, label in zip(words, model.viterbi(features)) if label == CONTENT) if words else 0
                shares.append(content / max(1, found[0]))
            kept = [not bad and share >= least_content for bad, share in zip(failed, shares)]
            columns = [pa.array(c, pa.int64()) for c in (zip(*measures) if measures else [[]] * len(names))]
            yield pa.record_batch(
                [batch.column(0), *columns, pa.array(failed, pa.bool_()), pa.array(shares, pa.float64()), pa.array(kept, pa.bool_())],
                names=["doc_id", *names, "base_failed", "content_share", "kept"],
            )

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        judged, f"doc_id {id_type}, {', '.join(f'{n} long' for n in names)}, base_failed boolean, content_share double, kept boolean"
    )
