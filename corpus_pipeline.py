"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before it kept, as ``(spark, docs,
data_dir)``, and its result is written as Parquet before the next one starts.
All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.llm import language_id, mixing, packing, pseudonyms, simhash
from terrapulse.llm.queries import PSEUDONYM_KEY, tokenizer_file
from terrapulse.llm.storage import stored
from terrapulse.sources.tables import read_table


def _key() -> Column:
    """Tells documents apart that share an id or have none. In the order of
    ids, those without one last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))


def _keyed(docs: DataFrame) -> DataFrame:
    """``text`` with the document's key as ``doc_id``."""
    return docs.select(_key().alias("doc_id"), "text")


def _only(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose key is in ``keys``."""
    kept = keys.select(*(F.col(f"doc_id.{c}").alias(f"kept_{c}_") for c in ("id", "text_hash")))
    same = docs["doc_id"].eqNullSafe(kept["kept_id_"]) & (F.xxhash64(docs["text"]) == kept["kept_text_hash_"])
    return docs.join(kept, same, "left_semi")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without letters and those that no language stands out
    for. Learns from the documents' own ``lang``; if none has one, all
    documents with letters stay."""
    model = language_id.train(docs, tokenizer_file("piece_bpe_32k.model"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(_keyed(docs), model)
    return _only(docs, found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= 0.5)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group;
    of rows that share that id, one. Different texts stay, whatever their ids."""
    found = simhash.near_duplicates(_keyed(docs))
    return _only(docs, found.where(F.col("doc_id") == F.col("component_id"))).dropDuplicates(["doc_id", "text"])


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Personal data give way to pseudonyms of the same format."""
    return pseudonyms.pseudonymise(docs, PSEUDONYM_KEY)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out whole documents so that sources reach their
    target weights: a document of which the mix takes 1.3 times its words
    comes once or, for three in ten documents, twice."""
    key = F.xxhash64("doc_id", "text")
    sizes = stored(docs.select(key.alias("doc_id"), "source", mixing.count_words(F.col("text")).alias("size")), "sizes")
    taken = mixing.mix_sources(sizes)[0].groupBy("doc_id").agg((F.sum("taken") / F.sum("size")).alias("times"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    copies = F.floor(F.col("times") + chance).cast("int")
    repeats = taken.where(copies > 0).select(
        F.col("doc_id").alias("taken_id"), F.explode(F.sequence(F.lit(1), copies)).alias("copy")
    )
    return docs.join(repeats, F.xxhash64(docs["doc_id"], docs["text"]) == repeats["taken_id"]).select(*(docs[f"`{c}`"] for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of at most 2,048 tokens: the token ids of each piece
    (little-endian unsigned 32-bit integers), its sequence and its place there.

    The mix repeats documents, so ``copy_id`` numbers the rows packed: pieces
    of one copy share it. Ordered by ``offset``, the ids of a
    ``sequence_id`` make up the sequence."""
    row = F.struct("doc_id", F.monotonically_increasing_id().alias("copy_id"))
    pieces = packing.token_pieces(
        docs.select(row.alias("doc_id"), "text"), tokenizer_file("word_bpe_49k.json"), end_id=0, longest=2048
    ).select("doc_id.*", "piece", "start", "length", "ids")
    # Smaller groups than for lengths alone, as each holds its pieces' token ids.
    groups = packing.group_count(docs.count(), rows_per_group=4_000)
    return packing.pack(pieces, groups, key_cols=("copy_id", "piece"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", replace_personal_data),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
