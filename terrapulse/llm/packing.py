"""Packing of token pieces into training sequences by vector best fit.

A sequence is a bin with three capacities: tokens, number of pieces and
attention cost (the sum of squared piece lengths). Pieces are dealt evenly
into groups of bounded size; within a group each piece, longest first, goes
to the open sequence that meets every capacity and suits it best.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrapulse.llm.tokens import encode_documents


@dataclass(frozen=True)
class Capacities:
    """What a sequence can hold. Without a bound of its own, the number of
    pieces and the attention cost are those that ``tokens`` implies.

    ``rule`` chooses among the sequences that can take a piece: ``norm`` the
    one with the smallest weighted norm of what stays free, ``dot`` the one
    with the largest weighted product of the piece's needs and the free room.
    """

    tokens: int = 2048
    pieces: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: str = "norm"

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.pieces or self.tokens, self.attention or self.tokens**2], dtype=np.float64)


def best_fit(lengths: np.ndarray, room: Capacities) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the offset of each piece; ``lengths`` must
    fall. Ties go to the sequence that was opened first."""
    full, weights = room.vector()[:, None], np.array(room.weights)
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(np.float64) ** 2])
    if (needs > full).any():
        raise ValueError(f"a piece of {lengths.max()} tokens does not fit an empty sequence")
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    smallest = lengths[-1] if len(lengths) else 0
    # Pieces that leave no room for the smallest one have a sequence each.
    opened = int(np.count_nonzero(full[0] - lengths < smallest))
    sequence[:opened] = np.arange(opened)
    free, number, used = np.empty((3, len(lengths))), np.empty(len(lengths), dtype=np.int64), 0
    for i in range(opened, len(lengths)):
        need = needs[:, i:i + 1]
        fits = np.flatnonzero((free[:, :used] >= need).all(axis=0))
        if len(fits):
            left = free[:, fits]
            if room.rule == "dot":
                score = -weights @ ((left / full) * (need / full))
            else:
                score = weights @ ((left - need) / full) ** 2
            at = fits[np.argmin(score)]
        else:
            at, used = used, used + 1
            free[:, at], number[at] = full[:, 0], opened
            opened += 1
        sequence[i], offset[i] = number[at], full[0, 0] - free[0, at]
        free[:, at] -= need[:, 0]
        if free[0, at] < smallest or free[1, at] < 1:  # closed: the others move up, in order
            free[:, at:used - 1], number[at:used - 1] = free[:, at + 1:used].copy(), number[at + 1:used].copy()
            used -= 1
    return sequence, offset


def pack(
    pieces: DataFrame, groups: int, room: Capacities = Capacities(), length_col: str = "length",
    key_cols: tuple[str, ...] = ("doc_id", "piece"),
) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` (both long).

    ``groups`` says into how many parts the rows are dealt by the hash of
    their keys, each packed by itself; about 10,000 rows a part keep memory
    and time small, at the price of one partly filled sequence for each.
    Pieces keep every column. Pieces of no tokens take no room. A piece that
    no empty sequence can hold raises an error. Rows may repeat: each is
    packed. An empty table gives an empty result.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    schema = T.StructType([pieces.schema[c] for c in kept]).add("sequence_id", T.LongType()).add("offset", T.LongType())
    keys = [F.col(f"`{c}`") for c in key_cols]

    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[kept].sort_values([length_col, *key_cols], ascending=[False, *[True] * len(key_cols)], ignore_index=True)
        sequence, offset = best_fit(rows[length_col].to_numpy(dtype=np.int64), room)
        return rows.assign(sequence_id=sequence * groups + key[0], offset=offset)

    part = F.pmod(F.xxhash64(*keys), F.lit(groups))
    return pieces.select(*(f"`{c}`" for c in kept)).groupBy(part.alias("part")).applyInPandas(pack_group, schema)


def token_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, longest: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of all documents, each followed by ``end_id``, in pieces of
    at most ``longest`` tokens.

    Gives ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit
    integers). Only a document's last piece can be shorter. Null texts count
    as empty and give a piece with the end id.
    """

    def cut(documents: list[bytes]) -> tuple[list[int], list[pa.Array]]:
        step = 4 * longest
        of, piece, ids = zip(*(
            (i, at // step, whole[at:at + step]) for i, whole in enumerate(documents) for at in range(0, len(whole), step)
        ))
        start, length = [longest * n for n in piece], [len(x) // 4 for x in ids]
        return list(of), [
            pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())
        ]

    return encode_documents(
        docs, tokenizer_path, end_id, id_col, text_col, cut, "piece int, start long, length long, ids binary"
    )


def group_count(rows: int, rows_per_group: int = 10_000) -> int:
    return max(1, ceil(rows / rows_per_group))
