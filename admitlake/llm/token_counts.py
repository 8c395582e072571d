"""Number of tokens of every text under a byte-level BPE tokenizer, without encoding whole texts.

Such a tokenizer first cuts a text into pieces (words with the space before them, numbers,
punctuation, white space) and encodes each piece by itself, so a text has as many tokens as
its pieces together. The lengths of frequent pieces are looked up in a table that every
executor holds; other pieces are encoded once and then remembered by the Python worker. No
piece ever leaves the task that reads its text.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ..session import ship_package

# How byte-level BPE cuts a text into pieces.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

SAMPLE_TEXTS = 4096
SAMPLE_TASKS = 8
FREQUENT_PIECES = 1 << 16
# A worker forgets what it learned beyond so many pieces; longer pieces are never kept.
CACHED_PIECES = 1 << 18
CACHED_CHARS = 64
# Texts beyond this length are cut piece by piece instead of all at once.
LONG_TEXT = 1 << 20


class TokenTable(NamedTuple):
    """A tokenizer's definition and the token counts of frequent pieces."""

    definition: str
    lengths: dict[str, int]


class UnknownCharacter(Exception):
    """A piece holds a character that this Python's Unicode tables do not know."""


class PieceLengths(dict):
    """Token counts of pieces; a missing one is encoded and kept."""

    def __init__(self, definition: str, known: dict[str, int]) -> None:
        super().__init__(known)
        self.definition = definition
        self.known = known
        self.piece = Tokenizer.from_str(definition)
        self.piece.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.special = [t.content for t in self.piece.get_added_tokens_decoder().values()]

    @cached_property
    def whole(self) -> Tokenizer:
        """The tokenizer as defined, for the few texts that cannot be counted piece by piece."""
        return Tokenizer.from_str(self.definition)

    def learn(self, known: dict[str, int]) -> None:
        """Start again from the counts of these pieces."""
        self.clear()
        self.update(known)
        self.known = known

    def __missing__(self, piece: str) -> int:
        # The pattern and the tokenizer may disagree on what such a character is.
        if not piece.isascii() and any(unicodedata.category(c) == "Cn" for c in piece):
            raise UnknownCharacter(piece)
        n = len(self.piece.encode(piece, add_special_tokens=False))
        if len(piece) <= CACHED_CHARS:
            if len(self) >= CACHED_PIECES:
                self.learn(self.known)
            self[piece] = n
        return n

    def count(self, text: str) -> int:
        """Tokens of a text. One with special strings or unknown characters is encoded whole."""
        if not any(s in text for s in self.special):
            try:
                return sum(map(self.__getitem__, pieces(text)))
            except UnknownCharacter:
                pass
        return len(self.whole.encode(text, add_special_tokens=False))


def pieces(text: str) -> Iterable[str]:
    """The pieces of a text in order."""
    return PIECE.findall(text) if len(text) < LONG_TEXT else (m[0] for m in PIECE.finditer(text))


_WORKER: list[PieceLengths] = []


def worker_lengths(table: TokenTable) -> PieceLengths:
    """This worker's lengths for ``table``, kept from task to task."""
    if not _WORKER or _WORKER[0].definition != table.definition:
        _WORKER[:] = [PieceLengths(table.definition, table.lengths)]
    elif _WORKER[0].known is not table.lengths:
        _WORKER[0].learn(table.lengths)
    return _WORKER[0]


def read_tokenizer(path: str) -> str:
    """The definition of the tokenizer at ``path`` (a ``.json`` file); refuses other kinds than byte-level BPE."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    parts = json.loads(definition)
    cut = parts.get("pre_tokenizer") or {}
    if (parts["model"].get("type", "BPE") != "BPE" or parts.get("normalizer") or cut.get("type") != "ByteLevel"
            or cut.get("add_prefix_space") or not cut.get("use_regex", True)):
        raise ValueError(f"{os.path.basename(path)} is not a plain byte-level BPE tokenizer")
    return definition


def frequent_lengths(docs: DataFrame, path: str, max_texts: int = SAMPLE_TEXTS, size: int = FREQUENT_PIECES) -> TokenTable:
    """Token counts of the ``size`` most frequent pieces in about ``max_texts`` whole texts of ``docs``.

    The texts are chosen by hash. They decide only which pieces are looked up instead of
    encoded, so they change the speed and never a count.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(pieces(text.as_py()))
        top = [(piece, n) for piece, n in seen.most_common(size) if len(piece) <= CACHED_CHARS]
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())],
                                         ["piece", "n"])

    texts = docs.select("text").filter("text IS NOT NULL")
    every = max(1, docs.count() // max_texts)
    sample = texts.filter(F.pmod(F.xxhash64("text"), F.lit(every)) == 0).repartition(SAMPLE_TASKS)
    total = Counter()
    for piece, n in zip(*sample.mapInArrow(count, "piece string, n long").toArrow().to_pydict().values()):
        total[piece] += n
    definition = read_tokenizer(path)
    lengths = PieceLengths(definition, {})
    known = {}
    for piece, _ in total.most_common(size):
        try:
            known[piece] = lengths[piece]
        except UnknownCharacter:
            continue
    return TokenTable(definition, known)


def token_count(docs: DataFrame, table: TokenTable, text: str | Column = "text") -> Column:
    """A column expression for ``docs``: how many tokens its text has, without begin or end tokens.

    Special strings inside a text count as the tokenizer takes them. A null text has none.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        lengths = worker_lengths(shared.value)
        return pa.array([lengths.count(text.as_py() or "") for text in texts], pa.int64())

    return count(text)
