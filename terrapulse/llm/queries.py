"""The operators over the whole ``documents`` and ``embeddings`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.llm import (
    backoff, hard_negatives, language_id, line_labels, mixing, packing, pseudonyms, rotated_codes, simhash, sorted_lists,
    token_alignment, token_files, toxicity,
)
from terrapulse.llm.storage import new_folder, stored
from terrapulse.sources.tables import read_table

#: Pseudonyms differ between keys; a deployment sets its own.
PSEUDONYM_KEY = os.environ.get("PSEUDONYM_KEY", "terrapulse")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), end_id=0, longest=2048)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, packing.group_count(docs.count()))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = read_table(spark, data_dir, "documents")
    sizes = stored(docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size")), "sizes")
    return mixing.mix_sources(sizes)[0]


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents written to token files, and what the files
    hold: position, number of tokens and checksum of each document."""
    path = new_folder(spark, "token_ids")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2
    )
    files = token_files.read_token_files(spark, path)
    return token_files.token_starts(token_files.with_checksum(files), counts=files).select("doc_id", "start", "n_tokens", "ids_crc32")


def pseudonymise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms."""
    return pseudonyms.pseudonymise(read_table(spark, data_dir, "documents"), PSEUDONYM_KEY)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return rotated_codes.nearest(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def highest_vector_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 highest inner products of every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return sorted_lists.highest_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.train(docs.where(_fold(4) != 2), tokenizer_file("piece_bpe_32k.model"))
    found = language_id.identify(docs, model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(_fold(5) != 0).where("toxic in (0, 1)").select("doc_id", "toxic")
    # Only as many labels as training looks at go to the documents, by broadcast.
    labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxicity.LABELLED_ROWS)
    weights, bias = toxicity.train(docs.join(F.broadcast(labels), "doc_id"))
    scored = toxicity.score(docs, weights, bias)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the corpus predicts each document, by stupid backoff."""
    docs = read_table(spark, data_dir, "documents")
    return backoff.score_documents(docs, docs.count())


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector. Every seventh row moves to the
    next of the ten labels first, so that some near rows differ in label."""
    vectors = read_table(spark, data_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(vectors.withColumn("label", label), F.col("vec_id") % 50 == 0)


def align_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document."""
    docs = read_table(spark, data_dir, "documents")
    return token_alignment.align_documents(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document is content enough to keep, learned from documents
    labelled good or poor."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where("quality in (0, 1)").select("doc_id", "quality")
    # Only as many labels as training looks at go to the documents, by broadcast.
    labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(line_labels.TRAINING_DOCUMENTS)
    return line_labels.judge(docs, line_labels.train(docs.join(F.broadcast(labels), "doc_id")))
