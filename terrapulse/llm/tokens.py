"""Token ids of whole texts with the public tokenizer files."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

PUNCTUATION = '.,;:!?()"'


def byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in byte-level vocabularies:
    printable bytes stand for themselves, the others follow from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class _Known(dict):
    """Results of a function by argument; further ones aren't kept once full."""

    def __init__(self, make: Callable[[str], bytes], limit: int):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key: str) -> bytes:
        value = self.make(key)
        if len(self) < self.limit:
            self[key] = value
        return value


class _Entangled(Exception):
    """A word whose ids depend on more of the text than the word."""


class TextEncoder:
    """Encodes whole texts to little-endian unsigned 32-bit ids.

    The ids are those of ``Tokenizer.encode(text, add_special_tokens=False)``;
    with ``special_as_text``, special-token strings count as ordinary text.
    Both families of vocabulary break texts at white space, so each word is
    encoded once and then looked up; texts with unusual white space or
    special-token strings are encoded in one piece.
    """

    def __init__(self, path: str, known_words: int = 300_000, special_as_text: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        self.special = [] if special_as_text else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = byte_letters()
        self.merge = self.tokenizer.model.tokenize
        #: whether a word's ids depend on the space before it
        self.spaced = self._plain(" a") != self._plain("a")
        self.signs = _Known(self._plain, known_words)
        self.bare = _Known(self._word, known_words)
        self.words = _Known(self._spaced_word, known_words) if self.spaced else self.bare

    def _plain(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, letters: str, space: str) -> bytes:
        """A run of letters, with a space before it or not, goes to the merge
        rules directly."""
        if not self.spaced:
            letters = letters.lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(self.letters)
        if space:
            letters = chr(self.letters[32]) + letters
        return array("I", [t.id for t in self.merge(letters)]).tobytes()

    def _word(self, word: str, space: str = "") -> bytes:
        if not self.spaced and not word.isascii() and max(word) > "\xff":
            if word != word.strip() or any(t in word for t in self.special):
                raise _Entangled
            return self._plain(word)
        if word.isalpha():
            return self._letters(word, space)
        core = word.strip(PUNCTUATION)
        if not core.isalpha():
            if word != word.strip() or any(t in word for t in self.special):
                raise _Entangled
            return self._plain(space + word)
        at = word.index(core)
        before, after = word[:at], word[at + len(core):]
        if before:
            found = self.signs[space + before] + self.bare[core]
        else:
            found = (self.words if space else self.bare)[core]
        return found + self.signs[after] if after else found

    def _spaced_word(self, word: str) -> bytes:
        return self._word(word, " ")

    def encode(self, text: str) -> bytes:
        try:
            return self._by_word(text)
        except _Entangled:
            return self._plain(text)

    def _by_word(self, text: str) -> bytes:
        if not self.spaced:
            if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to Python alone
                return self._plain(text)
            return b"".join(map(self.words.__getitem__, text.split()))
        if any(c in text for c in ("  ", "\n\n", " \n", "\n ", "\r", "\t")) or text.endswith("\n"):
            return self._plain(text)
        lines = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            lines.append((self.bare[first] if first else b"") + b"".join(map(self.words.__getitem__, rest)))
        return self.signs["\n"].join(lines)


@lru_cache(maxsize=2)
def text_encoder(path: str, special_as_text: bool = False) -> TextEncoder:
    """One encoder per Python worker; its known words serve all tasks there."""
    return TextEncoder(path, special_as_text=special_as_text)


def _whole(ids: list[bytes]) -> tuple[list[int], list[pa.Array]]:
    return list(range(len(ids))), [pa.array(ids, pa.binary())]


def encode_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
    shape: Callable[[list[bytes]], tuple[list[int], list[pa.Array]]] = _whole, columns: str = "ids binary",
) -> DataFrame:
    """The ids of each whole text and ``end_id`` after them, as little-endian
    unsigned 32-bit integers: ``doc_id`` and ``ids``.

    Every row gives one row; null and empty texts hold the end id alone.
    ``shape`` can turn the ids of some documents into other ``columns``: it
    returns the document's index for each output row, and the columns' values.
    """
    end = array("I", [end_id]).tobytes()
    names = [id_col, *(c.split()[0] for c in columns.split(", "))]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                of, values = shape([encoder.encode(t.as_py() or "") + end for t in part.column(1)])
                yield pa.record_batch([part.column(0).take(pa.array(of, pa.int64())), *values], names=names)

    rows = docs.select(id_col, text_col)
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(encode, f"`{id_col}` {kind}, {columns}")
