"""Hard negatives, token alignment and line labels against plain versions, on
small tables made up for the tests."""

import hashlib
import json
import math
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from terrapulse.llm import hard_negatives, line_labels, token_alignment
from terrapulse.llm.tokens import byte_letters

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = [
    None, "", " ", "hello world", "hello  world, hello world", "a ▁b", "été 😀 漢字\n\nx", "<|endoftext|> <s>", " x\x00y", "un mot\r\n", "word " * 700, "hello world",
]


def plain_negatives(rows, anchors, positives, negatives):
    """Every score, one by one."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows}
    label = {i: l for i, _, l in rows}
    out = []
    for a in anchors:
        score = {i: sum(x * y for x, y in zip(whole[a], whole[i])) for i in whole if i != a and len(whole[i]) == len(whole[a])}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[a]][:positives]:
            near = [i for i in order if label[i] != label[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(near[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.2, 2000.0])
def test_hard_negatives_equal_brute_force(spark, spread):
    random = np.random.default_rng(4)
    rows = [(i, (random.standard_normal(11) * spread + spread / 2).tolist(), int(random.integers(0, 3))) for i in range(300)]
    rows += [(300 + i, rows[6][1], i % 2) for i in range(40)] + [(400 + i, [1.0, float(i)], i % 2) for i in range(6)] + [(500, [0.0] * 11, 1)]
    odd = [(600, None, 1), (601, [math.nan] * 11, 1), (602, [None] * 11, 1), (606, [1.0] * 11, None), (None, [1.0] * 11, 1), (612, [], 1), (618, [math.inf] * 11, 1)]
    table = spark.createDataFrame([(*r, "kept") for r in rows + odd], "vec_id long, embedding array<double>, label int, rank string").repartition(5)
    for blocks in ({}, {"block_rows": 60, "chunk_rows": 20}):
        found = hard_negatives.mine(table.union(table.where("vec_id = 12")), table["vec_id"] % 6 == 0, positives=4, negatives=2, **blocks)
        assert sorted(map(tuple, found.collect())) == plain_negatives(rows, [r[0] for r in rows if r[0] % 6 == 0], 4, 2)


def test_hard_negatives_refuse_scores_beyond_a_long(spark):
    table = spark.createDataFrame([(1, [1e30], 1), (2, [1.0], 1)], "vec_id long, embedding array<double>, label int")
    with pytest.raises(ValueError):
        hard_negatives.mine(table, table["vec_id"] == 1)
    assert hard_negatives.mine(table.limit(0), table["vec_id"] == 1).count() == 0


def plain_alignment(texts):
    """Tokens as byte ranges, all pairs compared."""
    first, second = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    first.encode_special_tokens = True
    letters = {chr(letter): byte for byte, letter in byte_letters().items()}
    with open(BYTES, encoding="utf-8") as file:
        spelling = {i: bytes(letters.get(c, 0) for c in t) for t, i in json.load(file)["model"]["vocab"].items()}
    docs = []
    for text in texts:
        a, b = ([], []) if not text else (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text))
        pieces = [bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if b"".join(spelling[i] for i in a) != (" " + (text or "")).encode() or b"".join(pieces) != (" " + (text or "")).encode():
            a, b, pieces = [], [], []
        a_ends, b_ends = np.cumsum([len(spelling[i]) for i in a]).tolist(), np.cumsum([len(p) for p in pieces]).tolist()
        links = [(x, y) for x, s, e in zip(a, [0, *a_ends], a_ends) for y, t, f in zip(b, [0, *b_ends], b_ends) if s < f and t < e]
        cuts = sorted(set(a_ends) & set(b_ends))
        groups = ";".join(
            ",".join(str(x) for x, e in zip(a, a_ends) if low < e <= high) + "|" + ",".join(str(y) for y, e in zip(b, b_ends) if low < e <= high)
            for low, high in zip([0, *cuts], cuts)
        )
        docs.append((len(a), len(b), len(cuts), links, groups))
    count = Counter(pair for d in docs for pair in set(d[3]))
    highest = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    return [
        (n_a, n_b, n_groups, len(links), sum(count[p] == highest[p[0]] for p in links), sum(count[p] for p in links),
         hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for n_a, n_b, n_groups, links, groups in docs
    ]


@pytest.mark.parametrize("batch_bytes", [2_000_000, 20])
def test_alignment_equals_all_pairs_of_tokens(spark, monkeypatch, batch_bytes):
    docs = spark.createDataFrame([(i, t, "kept", 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs string, batch int").repartition(3)
    first, second = token_alignment.vocabularies(BYTES, PIECES)
    monkeypatch.setattr(token_alignment, "BATCH_BYTES", batch_bytes)
    found = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.align_documents(docs, BYTES, PIECES).collect()}
    assert [found[i] for i in range(len(TEXTS))] == plain_alignment(TEXTS)
    assert token_alignment.align([], first, second).num_rows == 0
    assert token_alignment.align_documents(docs.limit(0), BYTES, PIECES).count() == 0


def test_pairs_stay_with_their_document_among_many():
    # Invented texts, of words that many of them share.
    random = np.random.default_rng(3)
    words = ["".join(random.choice(list("aeioulnrst"), 6)) for _ in range(300)]
    texts = [" ".join(random.choice(words, random.integers(1, 60))) for _ in range(300)]
    first, second = token_alignment.vocabularies(BYTES, PIECES)
    together = token_alignment.align(texts, first, second).to_pylist()
    for text, found in zip(texts, together):
        alone = token_alignment.align([text], first, second).to_pylist()[0]
        assert dict(zip(found["pairs"], found["times"])) == dict(zip(alone["pairs"], alone["times"]))


def test_base_measures_of_a_text():
    text = "a b c\na b c\n \n \nx #é b\x0bc\x85d"
    # Words: a b c a b c x #é b c\x85d; the first six repeat as a b c.
    assert line_labels.base_measures(text) == (10, 13, 1, 1, 6)
    assert line_labels.base_measures("") == (0, 0, 0, 0, 0)
    random = np.random.default_rng(2)
    for size in (2, 3, 30):
        words = [bytes([97 + i]) for i in random.integers(0, 4, size)]
        runs = Counter(zip(words, words[1:], words[2:]))
        inside = {i + j for i in range(size - 2) for j in range(3) if runs[tuple(words[i:i + 3])] > 1}
        assert line_labels.repeated_words(words) == len(inside)


def test_viterbi_finds_the_best_of_all_labellings():
    random = np.random.default_rng(8)
    for n in (1, 2, 6):
        model = line_labels.LineModel(random.standard_normal((line_labels.FEATURES, 2)), random.standard_normal((2, 2)))
        lines = random.standard_normal((n, line_labels.FEATURES))

        def total(labels):
            return sum((lines @ model.emission)[range(n), labels]) + sum(model.transition[a, b] for a, b in zip(labels, labels[1:]))

        every = [[k >> i & 1 for i in range(n)] for k in range(2**n)]
        assert model.viterbi(lines) == max(every, key=total)


def test_boilerplate_lines_decide(spark):
    # Invented texts: poor ones start well and go on as menus.
    random = np.random.default_rng(7)
    words = ["".join(random.choice(list("aeioulnrst"), 5)) for _ in range(400)]

    def text(poor):
        lines = [random.choice(words, 12).tolist() for _ in range(10)]
        return "\n".join(" | ".join(line).upper() if poor and i > 1 else " ".join(line) + "." for i, line in enumerate(lines))

    rows = [(i, text(i % 4 == 0), int(i % 4 > 0)) for i in range(120)]
    odd = [(200, None, 0), (201, "", 1), (202, "few words", None), (203, text(False), 1)]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows + odd], "doc_id long, text string, quality int, n_words int, kept string")
    model = line_labels.train(docs.where("doc_id % 5 > 0"))
    found = {r["doc_id"]: r for r in line_labels.judge(docs, model).collect()}
    assert all(found[i]["kept"] == bool(quality) for i, _, quality in rows)
    assert found[4]["content_share"] == pytest.approx(24 / (24 + 8 * 23)) and not found[4]["base_failed"]
    assert [found[i]["kept"] for i in (200, 201, 202, 203)] == [False, False, False, True]
    # Without poor documents to learn from, only the base rules decide.
    plain = line_labels.train(docs.where("quality = 1"))
    assert all(r["kept"] != r["base_failed"] for r in line_labels.judge(docs, plain).collect())
    assert line_labels.judge(docs.limit(0), line_labels.train(docs.limit(0))).count() == 0
