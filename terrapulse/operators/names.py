"""Joining names that are spelt differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrapulse.functions.text import fold_accents, strip_leading_dots

#: A name is another's misspelling up to one edit for so many characters of the longer one.
CHARACTERS_PER_EDIT = 5


def plain_name(name: Column) -> Column:
    """A name without leading dots, outer white space, case and accents
    ('..Ségou ' -> 'segou')."""
    return fold_accents(F.lower(F.regexp_replace(strip_leading_dots(name), r"^\s+|\s+$", "")))


def _telling_pairs(name: Column) -> Column:
    """Pairs of neighbouring characters of which two similar names share one.

    Up to length / 4 edits lie between a name and a similar one, and each
    changes two pairs at most. In any fixed order of all pairs, the first that
    both names hold is therefore among the first 2 * (length / 4) + 1 of each.
    The order is by hash, so that no common pair comes first in many names."""
    framed = F.concat(F.lit("\n"), name, F.lit("\n"))
    pairs = F.array_distinct(F.transform(F.sequence(F.lit(1), F.char_length(name) + 1), lambda i: F.substring(framed, i, F.lit(2))))
    ordered = F.array_sort(F.transform(pairs, lambda p: F.xxhash64(p)))
    return F.slice(ordered, F.lit(1), 2 * F.floor(F.char_length(name) / 4).cast("int") + 1)


def similar_names(names: DataFrame, known: DataFrame, group: str, name: str, out: str) -> DataFrame:
    """The ``known`` name that each of ``names`` belongs to, as ``out``, within
    the same ``group``: the one with the fewest edits (characters inserted,
    deleted or replaced), if they are at most a fifth of the longer name's
    length. Ties take the first name in order; names like no other are left out.

    Both tables hold distinct ``group`` and ``name``. Names meet through pairs
    of characters, so not all of a group are compared."""
    asked = names.select(group, name, F.explode(_telling_pairs(F.col(name))).alias("pair"))
    offered = known.select(group, F.col(name).alias(out), F.explode(_telling_pairs(F.col(name))).alias("pair"))
    edits = F.levenshtein(name, out)
    close = edits * CHARACTERS_PER_EDIT <= F.greatest(F.char_length(name), F.char_length(out))
    return (
        asked.join(offered, [group, "pair"])
        .where(close)
        .groupBy(group, name)
        .agg(F.min(F.struct(edits.alias("edits"), F.col(out))).alias("nearest"))
        .select(group, name, F.col(f"nearest.{out}"))
    )
