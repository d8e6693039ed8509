"""The stages from raw documents to packed sequences, on small made-up tables."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from terrapulse.llm.queries import tokenizer_file

# Phrases and the card number are invented; the columns after ``source`` bear
# names that stages use inside.
WORDS = {"en": "the house and water with green tree over there", "de": "das Haus und Wasser mit grün Baum dort drüben"}
SCHEMA = (
    "doc_id long, text string, lang string, source string, copy string, copies string, taken_id string, "
    "kept_id string, size string, bits string, component_id string, block string"
)


def text(lang, number):
    words = WORDS[lang].split()
    return " ".join(words[(number * (i + 1) + i * i) % 9] + "abcdefgh"[(number >> i % 8) % 8] * (i % 2) for i in range(60))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text(lang, i), lang, [None, "a", "b"][i % 3]) for i, lang in enumerate(["en", "de"] * 30)]
    rows += [(100, text("en", 0), "en", "a"), (101, text("en", 0), "en", None), (0, text("en", 0), "en", None)]
    rows += [(102, None, None, "a"), (103, "", "en", "a"), (104, "12 ! 34", None, None), (None, text("de", 500), None, "b")]
    rows += [(105, "the house and water cost 4111 1111 1111 1111 over there", None, "b"), (106, f"{text('de', 77)} " * 300, "de", "a")]
    return spark.createDataFrame([(*r, *["kept"] * 8) for r in rows], SCHEMA).repartition(4)


def test_each_stage_acts_on_what_the_one_before_kept(spark, documents):
    known = corpus_pipeline.keep_known_languages(spark, documents, "")
    ids = Counter(r.doc_id for r in documents.collect())
    assert Counter(r.doc_id for r in known.collect()) == ids - Counter([102, 103, 104])

    single = corpus_pipeline.keep_one_of_each_group(spark, known, "")
    left = Counter(r.doc_id for r in single.collect())
    assert max(left.values()) == 1 and {0, 105, 106} <= set(left) and not {100, 101} & set(left)

    private = corpus_pipeline.replace_personal_data(spark, single, "")
    assert {r.doc_id for r in private.collect() if "4111 1111 1111 1111" in r.text} == set()

    mixed = corpus_pipeline.mix_sources(spark, private, "")
    assert mixed.schema == documents.schema
    times = Counter(r.doc_id for r in mixed.collect())
    assert set(times) <= set(left) and max(times.values()) <= 4
    assert all(r.copy == r.block == "kept" for r in mixed.collect())

    packed = corpus_pipeline.pack_sequences(spark, mixed, "").collect()
    assert Counter(r.doc_id for r in packed if r.piece == 0) == times
    room = Counter()
    for r in packed:
        room[r.sequence_id] += r.length
    assert max(room.values()) <= 2048

    # Each sequence is gapless, and each copy's ids are those of its whole text.
    ends, ids = Counter(), {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id] and len(r.ids) == 4 * r.length
        ends[r.sequence_id] += r.length
    for r in sorted(packed, key=lambda r: (r.copy_id, r.piece)):
        assert r.start == len(ids.get((r.copy_id, r.doc_id), b"")) // 4
        ids[r.copy_id, r.doc_id] = ids.get((r.copy_id, r.doc_id), b"") + bytes(r.ids)
    plain = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    expected = Counter((r.doc_id, tuple(plain.encode(r.text, add_special_tokens=False).ids + [0])) for r in mixed.collect())
    assert Counter((doc_id, tuple(np.frombuffer(x, "<u4").tolist())) for (_, doc_id), x in ids.items()) == expected


def test_stages_on_an_empty_table(spark, documents):
    docs = documents.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0


def test_different_texts_stay_whatever_their_ids(spark):
    # Invented texts; the last two rows repeat others.
    rows = [(None, text("en", i)) for i in range(20)] + [(7, text("de", i)) for i in range(20)]
    copies = [(None, text("en", 3)), (9, text("de", 5))]
    docs = spark.createDataFrame([(*r, "en", "a") for r in rows + copies], "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(rows)
    mixed = corpus_pipeline.mix_sources(spark, kept, "")
    assert {(r.doc_id, r.text) for r in mixed.collect()} == set(rows)


def test_documents_with_letters_stay_if_no_language_is_known(spark, documents):
    unlabelled = documents.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    ids = Counter(r.doc_id for r in documents.collect())
    assert Counter(r.doc_id for r in kept.collect()) == ids - Counter([102, 103, 104])
