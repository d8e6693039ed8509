"""The queries over whole tables: folds, checksums and fingerprints, worked out
one document at a time."""

import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from terrapulse.llm import queries


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}


def _crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def _encoder(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_files_hold_every_document(spark, sf0001, texts):
    encode, start = _encoder("byte_bpe_50k.json"), 0
    found = {r["doc_id"]: tuple(r)[1:4] for r in queries.store_token_ids(spark, sf0001).collect()}
    assert len(found) == len(texts)
    for doc_id in sorted(texts):
        ids = [*encode(texts[doc_id]), 2]
        assert found[doc_id] == (start, len(ids), _crc32(ids))
        start += len(ids)


def test_packed_pieces_hold_every_document_without_gaps(spark, sf0001, texts):
    encode = _encoder("word_bpe_49k.json")
    rows = queries.pack_documents(spark, sf0001).collect()
    found = {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows}
    expected = {}
    for doc_id, text in texts.items():
        ids = [*encode(text), 0]
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = ids[at:at + 2048]
            expected[doc_id, piece] = at, len(part), _crc32(part)
    assert found == expected and len(rows) == len(expected)
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    total = sum(length for _, length, _ in expected.values())
    # Within a twentieth of what no packing can beat.
    assert max(ends.values()) <= 2048 and len(ends) <= 1.05 * -(-total // 2048) + 1


def test_fingerprints_and_groups(spark, sf0001, texts):
    bits = {}
    for doc_id, text in texts.items():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall("[^\\x20\\x09-\\x0D]+", lowered)
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        ones = [int((hashes >> np.uint64(b) & np.uint64(1)).sum()) for b in range(64)]
        bits[doc_id] = sum(1 << b for b, n in enumerate(ones) if 2 * n > len(shingles))
    group = {doc_id: doc_id for doc_id in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            low = min(group[b] for b in texts if (bits[a] ^ bits[b]).bit_count() <= 4)
            changed |= low < group[a]
            group[a] = min(group[a], low)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in queries.near_duplicate_documents(spark, sf0001).collect()}
    assert found == {i: (f"{bits[i]:016x}", group[i]) for i in texts}


def test_held_out_documents(spark, sf0001, texts):
    for query, folds, left_out in ((queries.document_languages, 4, 2), (queries.document_toxicity, 5, 0)):
        rows = query(spark, sf0001).collect()
        assert {r["doc_id"]: r["held_out"] for r in rows} == {i: zlib.crc32(str(i).encode()) % folds == left_out for i in texts}
        assert all(0 <= r["score"] <= 1 for r in rows)
