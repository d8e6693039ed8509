"""Full-text search in event notes, from a word index kept as a table."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.functions.sqltext import CURRENT_EVENTS_CTE
from terrapulse.functions.text import fold_accents
from terrapulse.operators.dedup import latest_rows
from terrapulse.operators.ranking import top_with_ties
from terrapulse.sources import tables
from terrapulse.sources.sinks import run_folder, write_prepared

DEFAULT_WORDS = "school civilians abducted"
#: Bytes of notes that one task indexes; their words take several times as much memory.
PART_BYTES = 8_000_000


def terms(text: Column) -> Column:
    """The words and numbers of a text in order, in lower case and without
    accents ('Écoles, 2 villages' -> 'ecoles', '2', 'villages')."""
    return F.regexp_extract_all(fold_accents(F.lower(text)), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def write_word_index(events: DataFrame, folder: str) -> None:
    """Write the word index of all current events' notes into a new folder.

    ``words`` holds one row for each word of each note: how often it occurs
    there (``times``) and the note's ``length`` in words. It is ordered by word
    over all files, so a search reads only where its words lie; a word that
    most notes hold is spread over several files. ``totals`` holds the number
    of notes and of their words. The number of tasks and files follows the
    notes' size, so that no task needs more memory for a larger table."""
    size = events.agg(F.sum(F.octet_length("notes"))).first()[0] or 0
    parts = max(int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / PART_BYTES))
    notes = latest_rows(events, "data_id", "notes", parts=parts).where(F.col("notes").isNotNull()).select("data_id", terms(F.col("notes")).alias("terms"))
    length = F.size("terms").cast("long")
    write_prepared(notes.agg(F.count(F.lit(1)).alias("n_notes"), F.coalesce(F.sum(length), F.lit(0)).alias("n_words")), f"{folder}/totals")
    words = notes.select("data_id", length.alias("length"), F.explode("terms").alias("word")).groupBy("data_id", "length", "word").agg(
        F.count(F.lit(1)).alias("times")
    )
    write_prepared(words.repartitionByRange(parts, "word", "data_id").sortWithinPartitions("word", "data_id"), f"{folder}/words")


def search_notes(spark: SparkSession, folder: str, words: str = DEFAULT_WORDS, n: int = 10) -> DataFrame:
    """The ``n`` events whose notes match ``words`` best, ties included, from
    the word index in ``folder``: ``data_id``, ``score`` (BM25 with k1 = 1.2
    and b = 0.75, to 6 places) and ``rank``. Order, repetition, case and
    accents of the words don't matter."""
    asked = spark.range(1).select(F.array_distinct(terms(F.lit(words)))).first()[0]
    found = spark.read.parquet(f"{folder}/words").where(F.col("word").isin(asked))
    # One row for each word asked for, and one with the totals.
    held = found.groupBy("word").agg(F.count(F.lit(1)).alias("held"))
    totals = spark.read.parquet(f"{folder}/totals")
    rare = F.log(1 + (F.col("n_notes") - F.col("held") + 0.5) / (F.col("held") + 0.5))
    weights = held.crossJoin(F.broadcast(totals)).select("word", rare.alias("rare"), (F.col("n_words") / F.col("n_notes")).alias("mean_length"))
    part = F.col("rare") * 2.2 * F.col("times") / (F.col("times") + 0.3 + 0.9 * F.col("length") / F.col("mean_length"))
    # Added up in one order, so that equal notes get equal scores every time.
    total = F.aggregate(F.array_sort(F.collect_list(part)), F.lit(0.0), lambda t, x: t + x)
    scores = found.join(F.broadcast(weights), "word").groupBy("data_id").agg(F.round(total, 6).alias("score"))
    return top_with_ties(scores, "score", n).select("data_id", "score", "rank")


_TERMS = "regexp_extract_all(strip_accents(lower({})), '[\\p{{L}}\\p{{Nd}}]+')"
NOTES_SEARCH_SQL = f"""
WITH {CURRENT_EVENTS_CTE},
n AS (SELECT data_id, {_TERMS.format('notes')} AS terms FROM current_events WHERE notes IS NOT NULL),
s AS (SELECT count(*) AS notes, avg(len(terms)) AS mean_length FROM n),
q AS (SELECT DISTINCT unnest({_TERMS.format(f"'{DEFAULT_WORDS}'")}) AS word),
t AS (SELECT data_id, word, len(terms) AS length, len(list_filter(terms, lambda x: x = word)) AS times FROM n CROSS JOIN q),
d AS (SELECT word, count(*) AS held FROM t WHERE times > 0 GROUP BY word),
r AS (SELECT data_id, round(sum(ln(1 + (notes - held + 0.5) / (held + 0.5)) * 2.2 * times
             / (times + 0.3 + 0.9 * length / mean_length)), 6) AS score
      FROM t JOIN d USING (word) CROSS JOIN s WHERE times > 0 GROUP BY data_id)
SELECT data_id, score, (rank() OVER (ORDER BY score DESC))::INTEGER AS rank FROM r
QUALIFY rank() OVER (ORDER BY score DESC) <= 10
"""


def run_notes_search(spark: SparkSession, data_dir: str, words: str = DEFAULT_WORDS, n: int = 10) -> DataFrame:
    folder = run_folder(spark, "word_index")
    write_word_index(tables.conflict_events(spark, data_dir), folder)
    return search_notes(spark, folder, words, n)
