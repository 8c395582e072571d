"""Groups of near-duplicate texts: an exact similarity join on word shingles.

Two texts are linked when the Jaccard similarity of their sets of word shingles
reaches a threshold. The join runs in three steps:

1. Equal sets are joined into one. Of every set the smallest shingle hashes form a
   sketch; similar sets share most of theirs.
2. Sketch entries are ordered by rarity, and only a prefix long enough to meet that
   of any similar set is kept. Texts that merely quote a common passage drop out
   here, as their own rare shingles fill the prefix. Sets that share an entry go to
   the same bucket, named after the most typical of them, so that a family of copies
   meets once and not once per shingle.
3. Within a bucket a signature tree finds the links: its nodes hold the combined
   token bitmap and the size range of the sets below, and a pair of nodes is followed
   only if two sets below could overlap enough. Large buckets are cut into blocks, and
   pairs of blocks are joined in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from .components import connected_components
from .textbatch import mix, split_words, text_chunks

SHINGLE_WORDS = 5
PERCENT = 80
SKETCH = 32
MISSED = 1e-9
BLOCK_SHINGLES = 1_000_000
LEAF, FANOUT = 16, 8


def shingle_sets(texts: pa.Array, words_each: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of each text.

    A text of fewer words than a shingle has gives one shingle of all of them; one
    without words and a null give none.
    """
    found = []
    for chunk in text_chunks(texts):
        words = split_words(chunk)
        bounds = np.searchsorted(words.row, np.arange(len(chunk.offsets)))
        place = np.arange(len(words.row))
        end = bounds[words.row + 1]
        size = np.minimum(end - bounds[words.row], words_each)
        total = np.zeros(len(words.row), np.uint64)
        for k in range(words_each):
            inside = k < size
            total += np.where(inside, mix(words.hash[np.minimum(place + k, len(place) - 1)] + np.uint64(k + 1)), 0)
        starts = place + size <= end
        hashes, row = mix(total)[starts], words.row[starts]
        cuts = np.searchsorted(row, np.arange(1, len(chunk.offsets) - 1))
        found += [np.unique(part) for part in np.split(hashes, cuts)]
    return found


def _describe(texts: pa.Array) -> pa.Array:
    """Each text's number of shingles, an identifier of the set, and its sketch."""
    sets = shingle_sets(texts)
    ids = np.array([mix(s + np.uint64(len(s))).sum(dtype=np.uint64) for s in sets], np.uint64)
    sketches = pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64()))
    return pa.StructArray.from_arrays([pa.array([len(s) for s in sets], pa.int64()), pa.array(ids.view(np.int64)), sketches],
                                      ["n", "set_id", "sketch"])


def similar(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether two sorted sets have a Jaccard similarity of at least ``percent`` percent."""
    if len(a) > len(b):
        a, b = b, a
    place = np.searchsorted(b, a)
    common = int((b[np.minimum(place, len(b) - 1)] == a).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def tree_links(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect all similar ``sets``, found with a signature tree; pairs already connected are skipped."""
    order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), sets[i][0]))
    sizes = np.array([len(sets[i]) for i in order])
    bits = 1 << int(np.clip(np.ceil(np.log2(16 * np.median(sizes) + 1)), 9, 16))
    signs = np.zeros((len(order), bits // 64), np.uint64)
    for row, i in enumerate(order):
        at = sets[i] & np.uint64(bits - 1)
        np.bitwise_or.at(signs[row], (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
    hidden = sizes - np.bitwise_count(signs).sum(axis=1, dtype=np.int64)  # shingles that share a bit with another

    # Levels of nodes from the leaves up: combined bitmap, size range, most hidden shingles.
    levels = []
    level = (signs, sizes, sizes, hidden)
    for width in [LEAF, *[FANOUT] * 20]:
        starts = np.arange(0, len(level[0]), width)
        level = (np.bitwise_or.reduceat(level[0], starts), np.minimum.reduceat(level[1], starts),
                 np.maximum.reduceat(level[2], starts), np.maximum.reduceat(level[3], starts))
        levels.append(level)
        if len(starts) == 1:
            break

    root = list(range(len(order)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []

    def join_leaves(x: int, y: int) -> None:
        rows, columns = slice(x * LEAF, (x + 1) * LEAF), slice(y * LEAF, (y + 1) * LEAF)
        common = np.bitwise_count(signs[rows, None] & signs[None, columns]).sum(axis=2, dtype=np.int64)
        common += np.minimum(hidden[rows, None], hidden[None, columns])
        both = sizes[rows, None] + sizes[None, columns]
        for i, j in np.argwhere((100 + percent) * common >= percent * both).tolist():
            i, j = i + x * LEAF, j + y * LEAF
            if i < j and find(i) != find(j) and similar(sets[order[i]], sets[order[j]], percent):
                root[find(j)] = find(i)
                links.append((order[i], order[j]))

    pending = [(len(levels) - 1, 0, 0)]
    while pending:
        depth, x, y = pending.pop()
        sign, low, high, most = levels[depth]
        if x != y:
            common = int(np.bitwise_count(sign[x] & sign[y]).sum()) + min(most[x], most[y])
            if 100 * high[x] < percent * low[y] or (100 + percent) * common < percent * (low[x] + low[y]):
                continue
        if depth == 0:
            join_leaves(x, y)
            continue
        count = len(levels[depth - 1][0])
        below = [range(n * FANOUT, min((n + 1) * FANOUT, count)) for n in (x, y)]
        pending += [(depth - 1, i, j) for i in below[0] for j in below[1] if i <= j]
    return links


def sketch_overlap(percent: int) -> int:
    """How many sketch entries two sets of this similarity share at least, but for a chance of ``MISSED``.

    At 80 percent these are 10 of 32, so the 23 rarest of each have one in common.
    """
    share = percent / 100
    chances = [comb(SKETCH, k) * share**k * (1 - share) ** (SKETCH - k) for k in range(SKETCH)]
    overlap = sum(missed <= MISSED for missed in accumulate(chances))
    if not overlap:
        raise ValueError(f"sketches of {SKETCH} entries cannot find sets that are only {percent} percent similar")
    return overlap


def _buckets(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of set and bucket such that similar sets meet in one: (set_id, n, bucket)."""
    entries = sets.select("set_id", "n", F.explode("sketch").alias("key"))
    shared = entries.groupBy("key").agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1")
    # Entries found in no other set come first in the order of rarity and use up the prefix.
    whole = F.least("n", F.lit(SKETCH))
    least = sketch_overlap(percent)
    # A small set is its own sketch, but that of a larger set similar to it may leave out some of their common entries.
    small = min(0.6, max(least / SKETCH, 2 - 100 / percent))
    overlap = F.when(F.col("n") > SKETCH, F.lit(least)).otherwise(F.ceil(whole * small))
    prefixes = materialize(
        entries.join(shared, "key").groupBy("set_id", "n")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "key"))).alias("common"), F.sum("sets").alias("typical"))
        .withColumn("room", (whole - overlap + 1 - (whole - F.size("common"))).cast("int")).filter("room > 0")
        .select("set_id", "n", "typical", F.explode(F.slice("common", F.lit(1), F.col("room"))).alias("entry"))
        .select("set_id", "n", "typical", "entry.key"), "prefixes")
    centres = (prefixes.groupBy("key").agg(F.max(F.struct("typical", "set_id")).alias("centre"), F.count(F.lit(1)).alias("sets"))
               .filter("sets > 1").select("key", F.col("centre.set_id").alias("bucket")))
    return prefixes.join(centres, "key").select("set_id", "n", "bucket").distinct()


def find_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with text_key, its number of shingles and its component.

    ``component`` is the same for all texts connected by links and null for texts
    without words, which are linked with nothing. A null text has no words. Rows keep
    their multiplicity.
    """
    ship_package(docs.sparkSession)
    describe = F.arrow_udf(_describe, "n long, set_id long, sketch array<long>")
    rows = materialize(docs.select("doc_id", F.xxhash64("text").alias("text_key"), describe("text").alias("found"))
                       .select("doc_id", "text_key", "found.*"), "shingle-sets")
    sets = rows.filter("n > 0").groupBy("set_id", "n", "sketch").agg(F.min("text_key").alias("text_key"))
    buckets = materialize(_buckets(sets, percent), "buckets")

    # A bucket of k blocks becomes k * (k + 1) / 2 tasks; a set goes to the k that hold its block.
    blocks = (buckets.groupBy("bucket").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    members = (buckets.join(blocks, "bucket").withColumn("own", own)
               .select("set_id", "bucket", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
               .select("set_id", "bucket", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")))
    wanted = sets.join(buckets.select("set_id").distinct(), "set_id").select("set_id", "text_key")
    texts = (docs.select("text", F.xxhash64("text").alias("text_key")).join(wanted, "text_key")
             .groupBy("set_id").agg(F.first("text").alias("text")))

    def link(table: pa.Table) -> pa.Table:
        ids = table["set_id"].to_numpy()
        links = tree_links(shingle_sets(table["text"].combine_chunks()), percent)
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    links = (members.join(texts, "set_id").select("bucket", "first", "second", "set_id", "text")
             .groupBy("bucket", "first", "second").applyInArrow(link, "a long, b long"))
    components = connected_components(links).withColumnRenamed("node", "set_id")
    return (rows.join(components, "set_id", "left")
            .select("doc_id", "text_key", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.coalesce("component", "set_id")).alias("component")))


def keep_one_of_each_group(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row per group of near duplicates, the one with the smallest doc_id, and all its columns.

    Texts without words belong to no group and stay; repeated rows count once. Columns may have any names.
    """
    found = find_groups(docs, percent)
    each = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    grouped = found.filter(F.col("component").isNotNull()).groupBy("component").agg(F.min(each).alias("kept")).select("kept.*")
    kept = (grouped.unionByName(found.filter(F.col("component").isNull()).select(each.alias("kept")).select("kept.*").distinct())
            .select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")))
    rows = docs.select("doc_id", F.xxhash64("text").alias("key"), F.struct("*").alias("document"))
    return (rows.join(kept, rows["doc_id"].eqNullSafe(kept["kept_id"]) & (rows["key"] == kept["kept_key"]), "left_semi")
            .dropDuplicates(["doc_id", "key"]).select("document.*"))
