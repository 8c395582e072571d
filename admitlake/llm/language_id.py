"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .textbatch import Chunk, text_chunks

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
SMOOTHING = 0.5
UNDETERMINED = "und"

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[ord("a"):ord("z") + 1] = True


class LanguageModel(NamedTuple):
    """Language names, their log priors, and log probabilities by language and n-gram bucket."""

    languages: list[str]
    priors: np.ndarray
    grams: np.ndarray


def _gram_buckets(chunk: Chunk) -> tuple[np.ndarray, list[np.ndarray]]:
    """Offsets of a chunk's rows in characters, and for each n the bucket of the n-gram at each character.

    An n-gram that would run past the end of its text is put in the bucket ``BUCKETS``.
    """
    text = np.frombuffer(chunk.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    first_bytes = np.concatenate([[0], np.cumsum((chunk.data & 0xC0) != 0x80)])
    offsets = first_bytes[chunk.offsets]
    found, key = [], np.zeros(len(text), np.uint32)
    for n in ORDERS:
        if n <= len(text):
            key[:len(text) - n + 1] += text[n - 1:] * _FACTORS[n - 1]
        mixed = (key ^ (key >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)
        bucket = (mixed >> np.uint32(17)).astype(np.int32)
        for back in range(1, n):
            over = offsets[1:] - back
            bucket[over[over >= offsets[:-1]]] = BUCKETS
        found.append(bucket)
    return offsets, found


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Count the n-grams of all rows of ``labelled`` (text, lang) that have both values.

    Each task adds up its own counts, so what is shuffled and collected is bounded by
    the number of languages times the number of buckets, whatever the text size.
    """
    ship_package(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch.column(1).to_pylist(), object)
            for chunk in text_chunks(batch.column(0)):
                offsets, grams = _gram_buckets(chunk)
                names = languages[chunk.first:chunk.first + len(offsets) - 1]
                for name in set(names):
                    total = totals.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                    total[BUCKETS] += (names == name).sum()
                    chosen = np.repeat(names == name, np.diff(offsets))
                    for bucket in grams:
                        total[:BUCKETS] += np.bincount(bucket[chosen], minlength=BUCKETS + 1)[:BUCKETS]
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used.astype(np.int32)),
                                              pa.array(total[used])], ["lang", "bucket", "n"])

    counts = (labelled.filter(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
              .mapInArrow(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = counts["lang"].to_pylist()
    languages = sorted(set(names))
    table = np.zeros((len(languages), BUCKETS + 1))
    place = {name: i for i, name in enumerate(languages)}
    table[[place[n] for n in names], counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    grams = table[:, :BUCKETS] + SMOOTHING
    grams = np.log(grams / grams.sum(axis=1, keepdims=True))
    priors = np.log(table[:, BUCKETS] / max(table[:, BUCKETS].sum(), 1))
    return LanguageModel(languages, priors, np.hstack([grams, np.zeros((len(languages), 1))]).astype(np.float32))


def _has_letter(chunk: Chunk) -> np.ndarray:
    counts = np.concatenate([[0], np.cumsum(_IS_LETTER[chunk.data])])[chunk.offsets]
    found = np.diff(counts) > 0
    for row in np.flatnonzero(~found):
        text = chunk.data[chunk.offsets[row]:chunk.offsets[row + 1]].tobytes().decode("utf-8", "replace")
        found[row] = any(c.isalpha() for c in text)
    return found


def predict(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The language of each text and its posterior probability."""
    names = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    for chunk in text_chunks(texts) if model.languages else ():
        offsets, grams = _gram_buckets(chunk)
        rows = np.flatnonzero(_has_letter(chunk))
        full = np.flatnonzero(np.diff(offsets))
        if not len(rows):
            continue
        total = np.zeros((len(model.languages), len(offsets) - 1))
        for language, table in enumerate(model.grams):
            each = sum(table[bucket] for bucket in grams)
            total[language, full] = np.add.reduceat(each, offsets[full], dtype=np.float64)
        total = total[:, rows] + model.priors[:, None]
        odds = np.exp(total - total.max(axis=0))
        names[chunk.first + rows] = np.array(model.languages, object)[total.argmax(axis=0)]
        scores[chunk.first + rows] = odds.max(axis=0) / odds.sum(axis=0)
    return names, scores


def language(docs: DataFrame, model: LanguageModel, text: str | Column = "text") -> Column:
    """A column expression for ``docs``: struct of the text's language and its probability (0 to 1).

    The language is ``und`` with probability 0 for a null text and for one without a
    letter, and for every text where the model has seen no language.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores = predict(texts, shared.value)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    return identify(text)
