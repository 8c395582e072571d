"""Phrases whose words belong together, mined per language by partitioning the corpus (SON).

The documents are dealt into a few shards. A phrase that occurs ``min_count`` times in all
occurs in some shard no less often than that shard's share of it, so each shard is mined
completely at the lower support, and the phrases frequent in any shard are the candidates.
A last pass counts all candidates in all documents, word by word. A shard may be of any
size: many tasks read it, and each counts its phrases before anything is shuffled.

Shards are mined by phrase length, since a phrase can only be frequent if both phrases one
word shorter are. Frequent phrases are remembered as marks in a bit field of fixed size, so
no list of phrases is sent around. A mark set by another phrase costs time, never a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sizing import bounded_broadcast
from ..session import materialize, ship_package
from .textbatch import Chunk, Words, mix, split_words, text_chunks

MIN_COUNT = 30
MAX_WORDS = 4
TOP = 2000
# A phrase goes when a longer one around it has this share of its occurrences.
COVERED_PERCENT = 80

SHARD_BITS = 2
SHARDS = 1 << SHARD_BITS
# Shards count phrases by the first bits of their keys, and fewer of these make the marks.
KEY_BITS = 36
MARK_BITS = 27
# Bits in one stored part of the mark field (4 KB).
PART_BITS = 15
# Text whose phrases are counted together before they leave the task.
CHUNK_BYTES = 1 << 22
BLOCK_PHRASES = 1 << 22
# Counts handed to Spark at once, which holds them in memory a second time.
SENT_ROWS = 1 << 18

PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
WORD_ENDS = PIECE_ENDS.copy()
WORD_ENDS[[0x20, 0x09]] = True

_STEP = np.uint64(0x9E3779B97F4A7C15)


def joined_words(chunk: Chunk, words: Words) -> np.ndarray:
    """Whether each word is in one piece with the word after it."""
    ends = np.cumsum(PIECE_ENDS[chunk.data], dtype=np.int32)
    joined = np.zeros(len(words.row), bool)
    joined[:-1] = (words.row[1:] == words.row[:-1]) & (ends[words.start[1:]] == ends[words.end[:-1] - 1])
    return joined


def is_marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the mark field has each key."""
    place = keys >> np.uint64(64 - MARK_BITS)
    return (marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 != 0


def phrases(words: Words, joined: np.ndarray, group: np.ndarray, marks: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``longest``: first words and keys of the phrases whose shorter parts are all marked.

    ``group`` is a number for each word; equal phrases of different groups have different keys.
    """
    place, keys = np.arange(len(joined)), mix(words.hash + group)
    yield place, keys
    for length in range(2, longest + 1):
        frequent = np.zeros(len(joined) + 1, bool)
        frequent[place[is_marked(marks, keys)]] = True
        kept = frequent[place] & frequent[place + 1]
        kept[kept] = joined[place[kept] + length - 2]
        place, keys = place[kept], keys[kept]
        keys = mix(keys * _STEP + words.hash[place + length - 1])
        yield place, keys


def _count_keys(blocks: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """How often each key is in ``blocks``, which are emptied to make room."""
    keys = np.concatenate([np.zeros(0, np.uint64), *blocks])
    blocks.clear()
    keys.sort()
    first = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=first[1:])
    n = np.diff(np.flatnonzero(first), append=len(keys))
    keys = keys[first].view(np.int64)
    for at in range(0, len(keys), SENT_ROWS):
        part = slice(at, at + SENT_ROWS)
        yield pa.RecordBatch.from_arrays([pa.array(keys[part]), pa.array(n[part])], ["key", "n"])


def mine_shards(docs: DataFrame, marks: np.ndarray, length: int, min_count: int) -> np.ndarray:
    """``marks`` with the phrases of ``length`` words that are frequent in any shard of ``docs`` (text, language, shard)."""
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            language, shard = (batch.column(i).to_numpy(zero_copy_only=False).view(np.uint64) for i in (1, 2))
            for chunk in text_chunks(batch.column(0)):
                words = split_words(chunk, WORD_ENDS)
                row = chunk.first + words.row
                *_, (place, keys) = phrases(words, joined_words(chunk, words), language[row], shared.value, length)
                found.append(keys >> np.uint64(64 - KEY_BITS) << np.uint64(SHARD_BITS) | shard[row[place]])
                size += len(keys)
                if size >= BLOCK_PHRASES:
                    yield from _count_keys(found)
                    size = 0
        yield from _count_keys(found)

    place = F.shiftright("key", KEY_BITS + SHARD_BITS - MARK_BITS)
    parts = (docs.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
             .filter(F.col("n") >= -(-min_count // SHARDS))
             .groupBy(F.shiftright(place, PART_BITS).alias("part"))
             .agg(F.bitmap_construct_agg(place.bitwiseAND((1 << PART_BITS) - 1)).alias("bits")).toArrow())
    marks = marks.copy()
    for part, bits in zip(parts["part"].to_pylist(), parts["bits"]):
        first = part << PART_BITS - 3
        marks[first:first + (1 << PART_BITS - 3)] |= np.frombuffer(bits.as_buffer(), np.uint8)
    shared.unpersist()
    return marks


def count_phrases(docs: DataFrame, marks: np.ndarray, max_words: int, min_count: int) -> DataFrame:
    """Exact counts of the marked phrases of ``docs`` (text, language, lang): (lang, phrase, words, n).

    Only phrases found ``min_count`` times are returned, and for each language one row
    without a phrase that has the number of all its words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(marks)
    names = ["lang", "phrase", "words", "n"]

    def rows(langs: pa.Array, found: pa.Array, length: int, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([langs, found, pa.array(np.full(len(n), length, np.int32)), pa.array(n.astype(np.int64))], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = batch.column(1).to_numpy().view(np.uint64)
            langs = batch.column(2).dictionary_encode()
            lang = langs.indices.to_numpy().astype(np.int64)
            for chunk in text_chunks(batch.column(0), size=CHUNK_BYTES):
                words = split_words(chunk, WORD_ENDS)
                if not len(words.row):
                    continue
                row = chunk.first + words.row
                totals = np.bincount(lang[row])
                yield rows(langs.dictionary.take(pa.array(np.arange(len(totals)))), pa.nulls(len(totals), pa.string()), 0, totals)
                # Words become numbers by their text, not by their hash, and so do phrases.
                letters = chunk.data[~WORD_ENDS[chunk.data]]
                offsets = np.concatenate([[0], np.cumsum(words.end - words.start)])
                texts = pa.Array.from_buffers(pa.large_string(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
                number = texts.indices.to_numpy().astype(np.int64)
                known = lang[row]
                for length, (place, keys) in enumerate(phrases(words, joined_words(chunk, words), language[row], shared.value, max_words), 1):
                    place = place[is_marked(shared.value, keys)]
                    same = known[place] * len(texts.dictionary) + number[place + length - 1]
                    _, first, inverse, n = np.unique(same, return_index=True, return_inverse=True, return_counts=True)
                    known = np.zeros(len(row), np.int64)
                    known[place] = inverse
                    first = place[first]
                    parts = [texts.dictionary.take(pa.array(number[first + i])) for i in range(length)]
                    yield rows(langs.dictionary.take(pa.array(lang[row[first]])),
                               pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())).cast(pa.string()), length, n)

    found = docs.mapInArrow(count, "lang string, phrase string, words int, n long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).filter((F.col("words") == 0) | (F.col("n") >= min_count))


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (text, lang): lang, rank, phrase, a, l, r, n, score.

    A phrase has 2 to ``max_words`` words, A to Z in lower case, with none of ``.,;:!?`` or a
    line break between them, and occurs ``a`` >= ``min_count`` times. Its score is
    floor(2,000,000 a / (l + r)) at the cut into two parts with ``l`` and ``r`` occurrences that
    gives the lowest one, the first of such cuts. ``n`` counts all words of the language.
    Phrases that mostly occur inside a longer one are left out; equal scores are ordered by
    ``a`` and then by phrase. A missing text is an empty one, a missing language ``und``.
    Other columns are ignored, and an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    lang, text = F.coalesce("lang", F.lit("und")), F.coalesce("text", F.lit(""))
    docs = docs.select(text.alias("text"), F.xxhash64(lang).alias("language"),
                       F.pmod(F.xxhash64(text), F.lit(SHARDS)).cast("long").alias("shard"), lang.alias("lang"))
    marks = np.zeros(1 << MARK_BITS - 3, np.uint8)
    for length in range(1, max_words + 1):
        marks = mine_shards(docs.select("text", "language", "shard"), marks, length, min_count)
    found = materialize(count_phrases(docs.select("text", "language", "lang"), marks, max_words, min_count), "phrases")

    candidates = found.filter("words > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    join = lambda first, size: F.array_join(F.slice("w", first, size), " ")
    counts = bounded_broadcast(found.filter("words BETWEEN 1 AND %d" % (max_words - 1)).select("lang", "phrase", "n"))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = (candidates.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", join(F.lit(1), F.col("k")).alias("start"),
                    join(F.col("k") + 1, F.size("w")).alias("rest"))
            .join(part("start", "l"), ["lang", "start"]).join(part("rest", "r"), ["lang", "rest"]))
    score = F.call_function("div", F.col("a").cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(7,0)"), F.col("l") + F.col("r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("w") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("w") - size + 1), lambda first: join(first, size))))
    around = (candidates.filter(F.size("w") > 2).select("lang", "a", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    kept = (scored.join(around, ["lang", "phrase"], "left")
            .filter(F.col("around").isNull() | (100 * F.col("around") < COVERED_PERCENT * F.col("a")))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    # Ranked in parts first, so that a language with most of the phrases is not ranked by one task.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    rank = lambda *group: F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    best = (kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64))).withColumn("rank", rank("lang", "part"))
            .filter(F.col("rank") <= top).withColumn("rank", rank("lang").cast("long")).filter(F.col("rank") <= top))
    words = found.filter("words = 0").select("lang", F.col("n").alias("total"))
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
