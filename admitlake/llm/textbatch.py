"""Vectorized access to the texts of an Arrow batch.

Texts stay UTF-8 bytes: ``bytes`` ranges are classified with a 256-entry table,
so separators and A-Z lower-casing follow ASCII rules exactly and no text is
turned into Python strings word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
# Bytes hashed at once. Their numbers take many times that space.
HASHED_BYTES = 1 << 17

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

# Word separators: space and the control characters tab to carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Everything in ASCII that is neither a letter nor a digit; other characters belong to words.
NOT_ALPHANUMERIC = np.ones(256, bool)
NOT_ALPHANUMERIC[0x80:] = False
for _first, _last in ("09", "AZ", "az"):
    NOT_ALPHANUMERIC[ord(_first):ord(_last) + 1] = False


class Chunk(NamedTuple):
    """Consecutive rows of a batch: row numbers, all their bytes, and each row's offsets."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a chunk: the row (within the chunk), byte range and 64-bit hash of each."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler, so that near values spread over the whole range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(texts: pa.Array, lower: bool = True, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string column into chunks of whole rows of about ``size`` bytes; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, raw_offsets, raw_data = texts.buffers()
    offsets = np.frombuffer(raw_offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(raw_data, np.uint8) if raw_data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        part = data[offsets[first]:offsets[last]]
        yield Chunk(first, _LOWER[part] if lower else part, offsets[first:last + 1] - offsets[first])
        first = last


def split_words(chunk: Chunk, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Find the words between ``separators`` and hash their bytes."""
    data, offsets = chunk.data, chunk.offsets
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    start = np.flatnonzero(begins)
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, none.astype(np.uint64))
    row = np.searchsorted(offsets, start, "right") - 1
    ends = inside.copy()
    ends[:-1] &= begins[1:] | ~inside[1:]
    length = np.flatnonzero(ends) + 1 - start
    powers = np.full(int(length.max()) + 1, _MULTIPLIER, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    total = np.empty(len(start), np.uint64)
    parts = np.flatnonzero(np.diff(start // HASHED_BYTES, prepend=-1))
    for first, last in zip(parts, [*parts[1:], len(start)]):
        part = slice(start[first], start[last - 1] + length[last - 1])
        lengths = length[first:last]
        word_at = np.cumsum(lengths) - lengths
        place = np.arange(word_at[-1] + lengths[-1]) - np.repeat(word_at, lengths)
        letters = data[part][inside[part]].astype(np.uint64) + np.uint64(1)
        total[first:last] = np.add.reduceat(letters * powers[place], word_at)
    return Words(row, start, start + length, mix(total + length.astype(np.uint64)))


def word_hash(word: str) -> np.uint64:
    """The hash that :func:`split_words` gives ``word`` (lower-cased)."""
    chunk = next(text_chunks(pa.array([word])))
    return split_words(chunk, np.zeros(256, bool)).hash[0]
