"""Toxicity by weak supervision.

Many weak voters look at texts: insults and surface patterns vote toxic,
polite words vote clean, and whoever labelled the texts is one more voter. A
generative label model estimates from their agreement how often each is right
and how much voters repeat each other, and gives every text a posterior label.
A linear classifier over word and word-stem features learns those posteriors
and scores all texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
#: Insults; each votes for toxic.
LEXICON = tuple("""
    arschloch braindead bastard bonehead clown coward creep cretin degenerate despicable dimwit dipshit disgusting
    dumbass dummkopf dunce failure filth filthy fool freak garbage halfwit hypocrite idiot idiota idioten idiots ignorant
    imbecile imbécile jackass jerk laughable liar loser losers lowlife lunatic maggot miserable moron morons numbskull
    parasite pathetic pig rat repulsive retarded scum scumbag shameful sicko simpleton sleazy stupid subhuman thug traitor
    trash trottel twit ugly useless vermin vile weasel wimp worthless wretch
""".split())
#: Polite words; each votes for clean.
POLITE = tuple("""
    appreciate bienvenue bitte congratulations cordially danke glad grateful gracias helpful kindly merci obrigado please
    pleased regards respectfully sincerely thank thankful thanks welcome
""".split())
#: How many labelled texts training looks at, at most.
LABELLED_ROWS = 20_000
#: Surface patterns that vote: shouting, and rows of exclamation marks.
PATTERNS = (re.compile(r"(?:\b[A-Z]{2,}\b\W+){5}"), re.compile(r"!{2,}"))


def word_features(word: str) -> tuple[str, ...]:
    """A lower-case word itself and its stems of four and five letters."""
    return (word, f"{word[:4]}*", f"{word[:5]}*") if len(word) > 3 else (word,)


def text_features(text: str | None) -> Counter:
    """In how many distinct words of a text each feature occurs."""
    return Counter(f for w in set(WORD.findall((text or "").lower())) for f in word_features(w))


def select_features(labelled: DataFrame, most: int, clear: float = 4.0) -> list[str]:
    """The ``most`` features that speak most clearly for toxic texts, all more
    frequent there by over ``clear`` standard errors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[toxic].update(text_features(text).keys())
            terms = list(seen[0].keys() | seen[1].keys())
            yield pa.record_batch(
                [pa.array(terms, pa.string()), *(pa.array([seen[k][t] for t in terms], pa.int64()) for k in (1, 0))],
                names=["term", "toxic", "clean"],
            )

    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = max(totals.get(1, 0), 1), max(totals.get(0, 0), 1)
    counts = labelled.select("text", "toxic").mapInArrow(count, "term string, toxic long, clean long")
    share = (F.col("toxic") + F.col("clean") + 1) / (toxic + clean + 2)
    apart = (F.col("toxic") / toxic - F.col("clean") / clean) / F.sqrt(share * (1 - share) * (1 / toxic + 1 / clean))
    chosen = (
        counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") > 1) & (apart > clear))
        .orderBy(apart.desc(), "term").limit(most)
    )
    return [r["term"] for r in chosen.select("term").collect()]


def label_model(votes: np.ndarray, rounds: int = 30, trust: float = 0.8) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each text is toxic, and the share of each voter's
    votes that are right.

    ``votes`` (texts by voters) holds 1 for toxic, -1 for clean and 0 where a
    voter abstains. Nobody's accuracy is given: expectation maximisation starts
    with all voters right with probability ``trust``, then estimates how likely
    each casts either vote, or none, on toxic and on clean texts. A voter's say is
    divided by how much its votes correlate, within the classes, with those of
    the others."""
    cast = [(votes == v).astype(np.float64) for v in (1, -1, 0)]
    total = votes.sum(axis=1) * np.log(trust / (1 - trust))
    shared = np.ones(votes.shape[1])
    for i in range(rounds):
        posterior = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        classes = (posterior, 1 - posterior)
        rates = [[(w @ c + 0.1) / (w.sum() + 0.3) for w in classes] for c in cast]
        if 2 * i >= rounds:  # before the classes are clear, all good voters correlate within them
            residual = votes - sum(np.outer(w, rates[0][k] - rates[1][k]) for k, w in enumerate(classes))
            scatter = np.sqrt((residual**2).sum(axis=0)) + 1e-9
            repeated = np.clip((residual.T @ residual) / np.outer(scatter, scatter), 0, 1)
            np.fill_diagonal(repeated, 1)
            shared = (repeated * (repeated > 0.3)).sum(axis=1)
        prior = np.log((classes[0].sum() + 1) / (classes[1].sum() + 1))
        total = prior + sum(c @ (np.log(toxic / clean) / shared) for c, (toxic, clean) in zip(cast, rates))
    right = classes[0] @ cast[0] + classes[1] @ cast[1]
    return 1 / (1 + np.exp(-np.clip(total, -30, 30))), right / np.maximum((cast[0] + cast[1]).sum(axis=0), 1)


def fit_linear(features: np.ndarray, target: np.ndarray, ridge: float = 0.1, rounds: int = 15) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton's method; both classes
    weigh the same."""
    x = np.hstack([features, np.ones((len(features), 1), dtype=features.dtype)])
    weight = (target / max(target.sum(), 1e-9) + (1 - target) / max((1 - target).sum(), 1e-9)) * len(target) / 2
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (weight * np.maximum(p * (1 - p), 1e-6)).astype(x.dtype)[:, None]).T @ x + np.diag(penalty)
        w = w - np.linalg.solve(curve, x.T @ (weight * (p - target)) + penalty * w)
    return w[:-1], float(w[-1])


def train(labelled: DataFrame, rows: int = LABELLED_ROWS, terms: int = 500, learned: int = 100) -> tuple[dict[str, float], float]:
    """Weights by feature, and the bias, from ``doc_id``, ``text`` and
    ``toxic`` (0 or 1).

    Learns from the ``rows`` rows whose ids hash lowest; of these, the counts
    of ``terms`` features pass the driver, and the ``learned`` clearest of them
    vote beside the lexicon, as no lexicon knows every language. Rows without a label are left out.
    Without labels of both kinds only the lexicon decides."""
    sample = labelled.where("toxic in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("text", F.col("toxic").cast("int").alias("toxic"))
    sample = sample.repartition(64).persist()
    chosen = list(dict.fromkeys([*POLITE, *LEXICON, *select_features(sample, terms)]))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(t) for t in batch.column(0).to_pylist()]
            counts = [np.array([min(f[t], 255) for t in chosen], dtype=np.uint8).tobytes() for f in found]
            patterns = [bytes(bool(p.search(t or "")) for p in PATTERNS) for t in batch.column(0).to_pylist()]
            yield pa.record_batch([pa.array(counts, pa.binary()), pa.array(patterns, pa.binary()), batch.column(1)], names=["counts", "patterns", "toxic"])

    rows_ = sample.mapInArrow(describe, "counts binary, patterns binary, toxic int").toPandas()
    sample.unpersist()
    if rows_["toxic"].nunique() < 2:
        return dict.fromkeys(LEXICON, 4.0), -2.0
    counts = np.frombuffer(b"".join(rows_["counts"]), dtype=np.uint8).reshape(len(rows_), -1)
    patterns = np.frombuffer(b"".join(rows_["patterns"]), dtype=np.uint8).reshape(len(rows_), -1)
    polite, insults = np.split(counts[:, :len(POLITE) + len(LEXICON) + learned] > 0, [len(POLITE)], axis=1)
    labeller = np.where(rows_["toxic"].to_numpy() == 1, 1.0, -1.0)[:, None]
    posterior, _ = label_model(np.hstack([insults, patterns, -1.0 * polite, labeller]))
    coefficients, bias = fit_linear(np.minimum(counts, 3).astype(np.float32), posterior)
    return {t: float(w) for t, w in zip(chosen, coefficients)}, bias


def score(docs: DataFrame, weights: dict[str, float], bias: float, known_words: int = 300_000) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) for every
    row; null and empty texts get what the bias alone gives."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict[str, float]] = {}
        for batch in batches:
            scores = []
            for text in batch.column(1):
                found: Counter = Counter()
                for word in set(WORD.findall((text.as_py() or "").lower())):
                    of = known.get(word)
                    if of is None:
                        of = {f: weights[f] for f in word_features(word) if f in weights}
                        if len(known) < known_words:
                            known[word] = of
                    if of:
                        found.update(of.keys())
                total = bias + sum(weights[f] * min(n, 3) for f, n in found.items())
                scores.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(rate, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
