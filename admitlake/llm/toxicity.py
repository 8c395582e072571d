"""Toxic text detection that does not punish the mention of a group of people.

A logistic model over the words of a text is trained on labelled texts. Besides
the usual loss it pays for every labelled text whose score would change if an
identity term in it were swapped for another of its kind (``muslim`` for
``christian``), so such terms cannot become evidence by themselves.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from .textbatch import NOT_ALPHANUMERIC, split_words, text_chunks, word_hash

# Terms that name a group of people; within one kind each may stand for any other.
IDENTITY_TERMS = {
    "religion": ["person", "atheist", "buddhist", "catholic", "christian", "hindu", "jewish", "muslim"],
    "origin": ["person", "african", "american", "arab", "asian", "black", "european", "latino", "white"],
    "gender": ["person", "boy", "female", "girl", "male", "man", "transgender", "woman"],
    "orientation": ["person", "bisexual", "gay", "heterosexual", "lesbian", "queer", "straight"],
    "age and health": ["person", "blind", "deaf", "disabled", "elderly", "old", "young"],
}

MAX_TRAINING_TEXTS = 20_000
# Words in fewer texts, or whose share of toxic texts differs by fewer standard deviations, say nothing.
MIN_TEXTS = 5
MIN_SURPRISE = 3
SWAP_PENALTY = 1.0
RIDGE = 5e-5
STEPS = 400


class ToxicityModel(NamedTuple):
    """Sorted word hashes, the weight of each word's presence, and the intercept."""

    words: np.ndarray
    weights: np.ndarray
    intercept: float


def distinct_words(texts: pa.Array) -> list[np.ndarray]:
    """The hashes of each text's distinct words, sorted."""
    found = []
    for chunk in text_chunks(texts):
        words = split_words(chunk, NOT_ALPHANUMERIC)
        order = np.lexsort((words.hash, words.row))
        row, value = words.row[order], words.hash[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
        row, value = row[new], value[new]
        found += np.split(value, np.searchsorted(row, np.arange(1, len(chunk.offsets) - 1)))
    return found


def fit_toxicity(labelled: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> ToxicityModel:
    """Train on ``labelled`` (text string, label 0 or 1).

    At most ``max_texts`` rows are used, chosen by a hash of the text; copies of a
    text count once. Rows without a label are left out, a missing text is an empty
    one. Without any labelled row the model scores every text 0.5.

    The words that tell something about the label are found in Spark, and only the
    numbers of those in each text reach the driver.
    """
    ship_package(labelled.sparkSession)

    @F.arrow_udf("array<long>")
    def words_of(texts: pa.Array) -> pa.Array:
        return pa.array([x.view(np.int64) for x in distinct_words(texts)], pa.list_(pa.int64()))

    sample = materialize(
        labelled.filter(F.col("label").isNotNull())
        .select(F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("text"), "label").limit(max_texts).select("label", words_of("text").alias("words"))
        .groupBy("words").agg(F.max("label").alias("label")), "toxicity_sample")
    texts, toxic = sample.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not texts:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0)

    # A word counts if the share of toxic texts with it is further from the usual one than chance explains.
    rate = min(max(toxic / texts, 1e-6), 1 - 1e-6)
    surprise = F.abs(F.col("toxic") - F.col("n") * rate) / F.sqrt(F.col("n") * (rate * (1 - rate)))
    telling = (sample.select("label", F.explode("words").alias("word"))
               .groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic"))
               .filter((F.col("n") >= MIN_TEXTS) & (surprise > MIN_SURPRISE)).select("word").toArrow()["word"].to_numpy())
    identity = [word_hash(t) for kind in IDENTITY_TERMS.values() for t in kind]
    features = np.union1d(telling.astype(np.int64).view(np.uint64), np.array(identity, np.uint64))

    @F.arrow_udf("array<int>")
    def places(words: pa.Array) -> pa.Array:
        values, ends = words.flatten().to_numpy(zero_copy_only=False).view(np.uint64), words.offsets.to_numpy()
        place = np.minimum(np.searchsorted(features, values), len(features) - 1)
        known = features[place] == values
        kept = np.concatenate([[0], np.cumsum(known)])[ends - ends[0]]
        return pa.ListArray.from_arrays(pa.array(kept, pa.int32()), pa.array(place[known], pa.int32()))

    rows = sample.select("label", places("words").alias("places")).toArrow()
    sizes = rows["places"].combine_chunks().value_lengths().to_numpy()
    return _fit(features, np.repeat(np.arange(len(sizes)), sizes), rows["places"].combine_chunks().flatten().to_numpy(),
                rows["label"].to_numpy().astype(float))


def _fit(features: np.ndarray, row: np.ndarray, column: np.ndarray, labels: np.ndarray) -> ToxicityModel:
    """Weights of ``features`` from texts given as pairs of text (``row``) and feature (``column``)."""
    identity = {t: word_hash(t) for kind in IDENTITY_TERMS.values() for t in kind}
    rate = min(max(labels.mean(), 1e-6), 1 - 1e-6)

    # One swap for each labelled text with an identity term and each other term of its kind.
    present = np.bincount(column, minlength=len(features))
    pairs = [(np.searchsorted(features, identity[a]), np.searchsorted(features, identity[b]))
             for kind in IDENTITY_TERMS.values() for a in kind for b in kind if a != b]
    left, right = np.array(pairs).T
    swaps = SWAP_PENALTY * present[left] / len(labels)

    # Adam on the mean logistic loss; texts are sparse rows of word presence.
    weights, intercept = np.zeros(len(features)), np.log(rate / (1 - rate))
    state = np.concatenate([weights, [intercept]])
    first, second = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, STEPS + 1):
        weights = state[:-1]
        margin = np.bincount(row, weights[column], minlength=len(labels)) + state[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / len(labels)
        slope = np.bincount(column, error[row], minlength=len(features)) + RIDGE * weights
        change = 2 * swaps * (weights[left] - weights[right])
        slope += np.bincount(left, change, minlength=len(features)) - np.bincount(right, change, minlength=len(features))
        gradient = np.concatenate([slope, [error.sum()]])
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        state = state - 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel(features, state[:-1], float(state[-1]))


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The probability that each text is toxic; null scores like an empty text."""
    margin = np.full(len(texts), model.intercept)
    if len(model.words):
        for chunk in text_chunks(texts):
            words = split_words(chunk, NOT_ALPHANUMERIC)
            place = np.minimum(np.searchsorted(model.words, words.hash), len(model.words) - 1)
            hit = model.words[place] == words.hash
            once = np.unique(words.row[hit] * len(model.words) + place[hit])
            rows = len(chunk.offsets) - 1
            margin[chunk.first:chunk.first + rows] += np.bincount(
                once // len(model.words), model.weights[once % len(model.words)], minlength=rows)
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def toxicity(docs: DataFrame, model: ToxicityModel, text: str | Column = "text") -> Column:
    """A column expression for ``docs``: the probability (0 to 1) that its text is toxic."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, shared.value))

    return score(text)
