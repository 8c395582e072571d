"""Finding benchmark passages in documents.

A benchmark item leaks where a document repeats ``window`` of its words in a row.
Every window must contain its rarest shingle (``SHINGLE`` words in a row), so that
single shingle is the prefix to join on: a document shingle that is no such anchor
costs one hash lookup, and each anchor found fixes where the windows around it would
have to lie. Only there are the words compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sizing import BROADCAST_MAX_ROWS, bounded_broadcast
from ..session import materialize

WINDOW = 10
SHINGLE = 3
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Benchmark words joined at once; a larger benchmark takes several passes over the documents.
WORDS_PER_PASS = BROADCAST_MAX_ROWS


def plain_words(text: Column) -> Column:
    """The text's words (letters, digits and all characters beyond ASCII), with A-Z in lower case."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.array_remove(F.split(lower, SEPARATORS), ""), F.array().cast("array<string>"))


def _shingles(words: str, size: int) -> Column:
    """The hash of every run of ``size`` words in the named column; null if there are fewer."""
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(0), F.size(words) - size),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)])))


def _anchors(docs: DataFrame, items: DataFrame, window: int, size: int) -> DataFrame:
    """One row per anchor: its shingle, the passage made of all windows it is the rarest shingle of, and its place there."""
    placed = items.select("item", F.posexplode(_shingles("item_words", size)).alias("place", "shingle"))
    vocabulary = bounded_broadcast(placed.select("shingle").distinct())
    seen = (docs.select(F.explode(_shingles("words", size)).alias("shingle")).join(vocabulary, "shingle")
            .groupBy("shingle").agg(F.count(F.lit(1)).alias("n")))
    ranked = (placed.join(seen, "shingle", "left")
              .groupBy("item").agg(F.array_sort(F.collect_list(F.struct(
                  "place", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "place").alias("rank")))).alias("ranks")))
    width = F.least(F.lit(window), F.size("ranks") + size - 1)
    windows = ranked.select("item", "ranks", width.alias("width"),
                            F.explode(F.sequence(F.lit(0), F.size("ranks") + size - 1 - width)).alias("first"))
    rarest = F.array_min(F.slice("ranks.rank", F.col("first") + 1, F.col("width") - size + 1))
    return (windows.select("item", "width", "first", rarest.alias("rarest"))
            .groupBy("item", "width", F.col("rarest.shingle").alias("shingle"), F.col("rarest.place").alias("place"))
            .agg(F.min("first").alias("first"), F.max("first").alias("last"))
            .join(items, "item")
            .select("shingle", "width", (F.col("place") - F.col("first")).alias("before"), "item_ids",
                    F.slice("item_words", F.col("first") + 1, F.col("last") - F.col("first") + F.col("width")).alias("passage")))


def _candidates(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Per document text, the anchors found in it, each with the passage that may lie around it.

    Items and windows shorter than ``SHINGLE`` words are looked up by shingles of their
    own length, in a pass over the documents for each such length.
    """
    items = materialize(
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), plain_words(F.col("text")).alias("item_words"))
        .filter(F.size("item_words") > 0)
        .groupBy("item_words").agg(F.collect_set("item_id").alias("item_ids"))
        .withColumns({"item": F.xxhash64("item_words"),
                      "shingle_size": F.least(F.lit(SHINGLE), F.lit(window), F.size("item_words"))}), "benchmark-items")
    sizes = items.groupBy("shingle_size").agg(F.sum(F.size("item_words")).alias("n_words")).collect()
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), plain_words(F.col("text")).alias("words"))
    found = None
    for size, n_words in sizes or [(1, 1)]:
        passes = -(-n_words // WORDS_PER_PASS)
        for part in range(passes):
            chosen = items.filter((F.col("shingle_size") == size) & (F.pmod("item", F.lit(passes)) == part))
            anchors = materialize(_anchors(texts, chosen, window, size), "benchmark-anchors")
            near = (texts.select("doc_id", "text_key", F.posexplode(_shingles("words", size)).alias("at", "shingle"))
                    .join(F.broadcast(anchors), "shingle")
                    .select("doc_id", "text_key", F.struct((F.col("at") - F.col("before")).alias("start"), "width", "passage",
                                                           "item_ids").alias("candidate")))
            found = near if found is None else found.unionByName(near)
    return found.groupBy("doc_id", "text_key").agg(F.collect_list("candidate").alias("candidates"))


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Find where ``docs`` (doc_id, text) repeat items of ``benchmark`` (item_id, text).

    Every row of ``docs`` is returned with doc_id, text_key (a hash of the text, since
    doc_ids may repeat), n_words, passages (sorted distinct word ranges equal to a
    window, end exclusive, possibly overlapping) and item_ids (distinct, as strings).
    An item of fewer than ``window`` words counts as one window; one without words is
    never found, and one without an id marks words only. A null text has no words.
    """
    near = materialize(_candidates(docs, benchmark, window), "benchmark-candidates")
    near = bounded_broadcast(near.withColumnsRenamed({"doc_id": "near_id", "text_key": "near_key"}))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    joined = (texts.join(near, F.col("text_key").eqNullSafe(F.col("near_key")) & F.col("doc_id").eqNullSafe(F.col("near_id")), "left")
              .select("doc_id", "text_key", "candidates", plain_words(F.col("text")).alias("words")))

    def equal_windows(c: Column) -> Column:
        """Starts of the windows around an anchor that the document repeats word for word."""
        low = F.greatest(F.lit(0), -c.start)
        high = F.least(F.size(c.passage), F.size("words") - c.start) - c.width
        return F.filter(F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<int>")),
                        lambda first: F.slice("words", c.start + first + 1, c.width) == F.slice(c.passage, first + 1, c.width))

    hits = F.transform("candidates", lambda c: F.struct(
        F.transform(equal_windows(c), lambda first: F.struct(
            (c.start + first).alias("start"), (c.start + first + c.width).alias("end"))).alias("passages"),
        c.item_ids.alias("item_ids")))
    hits = F.filter(hits, lambda hit: F.size(hit.passages) > 0)
    none = F.array().cast("array<struct<passages:array<struct<start:int,end:int>>,item_ids:array<string>>>")
    return (joined.select("doc_id", "text_key", F.size("words").alias("n_words"), F.coalesce(hits, none).alias("hits"))
            .select("doc_id", "text_key", "n_words",
                    F.array_sort(F.array_distinct(F.flatten("hits.passages"))).alias("passages"),
                    F.array_distinct(F.flatten("hits.item_ids")).alias("item_ids")))


def covered_words(passages: Column) -> Column:
    """How many words lie in at least one of the sorted ranges."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("reach"))
    return F.aggregate(passages, start, lambda done, p: F.struct(
        (done.words + F.greatest(F.lit(0), p.end - F.greatest(p.start, done.reach))).alias("words"),
        F.greatest(done.reach, p.end).alias("reach"))).words


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that repeat no window of ``benchmark``, with all their columns."""
    marked = materialize(mark_contaminated(docs, benchmark, window), "contaminated")
    leaks = marked.filter(F.size("passages") > 0).select(F.col("doc_id").alias("leak_id"), F.col("text_key").alias("leak_key"))
    return docs.join(leaks, (F.xxhash64(docs["text"]) == leaks["leak_key"]) & docs["doc_id"].eqNullSafe(leaks["leak_id"]),
                     "left_anti")
