"""Events whose notes speak for another event type than the recorded one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.operators.dedup import latest_rows
from terrapulse.plans.search import terms
from terrapulse.sources import tables

#: Words are counted by hash, so that their table stays this small however
#: many different words notes hold.
WORD_SLOTS = 1 << 16
#: A word says much about a type once clearly more or fewer notes of that type
#: hold it than expected; this many are added to both numbers.
CAUTION = 10


def miscoded_events(events: DataFrame) -> DataFrame:
    """``data_id``, ``event_type``, ``suggested_type`` and ``miscoded`` for
    every current event whose notes hold a letter. Types are compared in lower
    case without outer white space.

    The suggestion is the type that the words of the notes speak for most
    (naive Bayes). Each event is left out of the counts that judge it, so its
    own code has no say in its suggestion. Equal support goes to the first
    type by name. An event without a type gets a suggestion and isn't
    ``miscoded``."""
    event_type = F.lower(F.regexp_replace("event_type", r"^\s+|\s+$", ""))
    slots = F.array_distinct(F.transform(terms(F.col("notes")), lambda t: F.pmod(F.xxhash64(t), F.lit(WORD_SLOTS)).cast("int")))
    notes = latest_rows(events, "data_id", "event_type", "notes").where(F.col("notes").rlike(r"\p{L}")).select(
        "data_id", event_type.alias("event_type"), slots.alias("slots")
    )
    # Event types are a short code list: one row each.
    held = {r[0]: r[1] for r in notes.where(F.col("event_type").isNotNull()).groupBy("event_type").count().orderBy("event_type").collect()}
    total = sum(held.values())

    def of_type(name: str) -> Column:
        return F.coalesce((F.col("event_type") == name).cast("int"), F.lit(0))

    words = notes.where(F.col("event_type").isNotNull()).select("event_type", F.explode("slots").alias("slot")).groupBy("slot").agg(
        F.count(F.lit(1)).alias("in_all"), *(F.sum(of_type(t)).alias(f"in_{i}") for i, t in enumerate(held))
    )
    counts = [c for c in words.columns if c != "slot"]
    own = F.col("event_type").isNotNull().cast("int")
    support = []
    for i, (name, n) in enumerate(held.items()):
        # Shares among the other events; a type seen nowhere else keeps a small one.
        share = (n - of_type(name) + 1) / (total - own + len(held))
        than_expected = (F.col(f"in_{i}") - of_type(name) + CAUTION) / ((F.col("in_all") - own) * share + CAUTION)
        support.append((F.sum(F.log(than_expected)) + F.first(F.log(share))).alias(f"for_{i}"))
    judged = (
        notes.select("data_id", "event_type", F.explode("slots").alias("slot"))
        # At most WORD_SLOTS rows.
        .join(F.broadcast(words), "slot", "left").fillna(0, counts)
        .groupBy("data_id", "event_type").agg(F.count(F.lit(1)), *support)
    )
    ranked = F.array(*(F.struct((-F.round(f"for_{i}", 6)).alias("against"), F.lit(t).alias("name")) for i, t in enumerate(held)))
    suggested = F.array_min(ranked)["name"] if held else F.lit(None).cast("string")
    return judged.select("data_id", "event_type", suggested.alias("suggested_type")).withColumn(
        "miscoded", F.coalesce(F.col("event_type") != F.col("suggested_type"), F.lit(False))
    )


def run_miscoded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return miscoded_events(tables.conflict_events(spark, data_dir))
