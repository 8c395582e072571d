"""Quality rules for documents: simple counts, and distance from the language's usual text.

The distance rule compares two histograms of a document with those of its language: how
its characters fall into classes, and how often the language's most common words occur.
Ordinary text stays close to its language; symbol noise, shouting, tables and word lists
do not. Common words and usual histograms are learned from the documents themselves, for
every language they name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sizing import bounded_broadcast
from ..session import materialize
from .decontaminate import covered_words

# A language is described by the words with the largest mean share of its texts. They are
# chosen from those in the most texts, which a sketch of this many counters finds.
COMMON_WORDS = 16
CANDIDATES = 24
SKETCH_COUNTERS = 10_000
# A language with fewer texts of MIN_WORDS words has no reference; its texts are judged by the counts alone.
MIN_REFERENCE_TEXTS = 50

# Shares of characters that are white space, symbols, upper case and digits, and of
# continuation bytes of characters beyond ASCII. The rest is mostly lower case letters.
CHARACTER_CLASSES = 5

MIN_WORDS = 50
MAX_CHARACTER_DISTANCE = 0.28
# Counts of single words are noisy in short texts, so this histogram needs more of them.
MIN_WORDS_FOR_COMMON = 200
MAX_WORD_DISTANCE = 0.25

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _three_word_windows() -> Column:
    """Every three-word window as one number, sorted: its hash rounded down to a multiple of n_words, plus its place."""
    def window(i: Column) -> Column:
        hashed = F.shiftright(F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)), 1)
        return hashed - F.pmod(hashed, "n_words") + i

    return F.when(F.col("n_words") > 2, F.sort_array(F.transform(F.sequence(F.lit(0), F.size("words") - 3), window)))


def _maybe_repeated() -> Column:
    """Places of the windows whose number is next to one with the same rounded hash: all repeated ones, rarely another."""
    def again(x: Column, i: Column) -> Column:
        least = x - F.pmod(x, "n_words")
        return F.coalesce(F.get("windows", i - 1) >= least, F.lit(False)) | F.coalesce(
            F.get("windows", i + 1) < least + F.col("n_words"), F.lit(False))

    return F.transform(F.filter("windows", again), lambda x: F.pmod(x, "n_words").cast("int"))


def _repeated_words() -> Column:
    """How many words lie in three-word windows that occur at least twice, from the sorted ``phrases``."""
    def again(x: Column, i: Column) -> Column:
        return F.coalesce(F.get("phrases", i - 1)["phrase"] == x.phrase, F.lit(False)) | F.coalesce(
            F.get("phrases", i + 1)["phrase"] == x.phrase, F.lit(False))

    places = F.array_sort(F.transform(F.filter("phrases", again), lambda x: x.place))
    return covered_words(F.transform(places, lambda p: F.struct(p.alias("start"), (p + 3).alias("end"))))


def frequent_words(docs: DataFrame) -> DataFrame:
    """(lang, candidates): the words that occur in the most texts of each language, in lower case."""
    words = F.explode(F.array_distinct(F.array_remove(F.split(F.lower("text"), WHITE_SPACE), "")))
    top = F.expr(f"approx_top_k(word, {CANDIDATES}, {SKETCH_COUNTERS})")
    return (docs.where(F.col("lang").isNotNull()).select("lang", words.alias("word"))
            .groupBy("lang").agg(F.transform(top, lambda found: found["item"]).alias("candidates")))


def measure(docs: DataFrame) -> DataFrame:
    """Counts of every row of ``docs`` (doc_id, text, lang); a null text counts like an empty one.

    Words are what stands between white space. n_dup_lines counts lines with a word
    that equal an earlier line, n_repeat_words the words in three-word windows found
    twice or more. ``characters`` and ``common`` are the two histograms as shares of the
    text's bytes and words: character classes, and the candidates for common words.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    # Every candidate in the text becomes one letter, so counting one means counting a letter.
    letter = lambda word: F.char(F.lit(64) + F.array_position("candidates", word))
    found = F.array_join(F.filter(F.transform(F.split(F.lower("text"), WHITE_SPACE), letter), lambda x: x != "@"), "")
    in_class = [F.length("text") - F.col("word_chars"), F.col("n_symbols"),
                *[F.length(F.regexp_replace("text", f"[^{c}]+", "")) for c in ("A-Z", "0-9")],
                F.octet_length("text") - F.length("text")]
    count = lambda i: F.length("found") - F.length(F.replace("found", F.lit(chr(65 + i)), F.lit("")))
    share = lambda n, whole: n / F.greatest(whole, F.lit(1))
    languages = bounded_broadcast(materialize(frequent_words(docs), "frequent-words"))
    staged = (docs.select("doc_id", "lang", text.alias("text")).join(languages, "lang", "left")
              .select("doc_id", "lang", "text", F.array_remove(F.split("text", WHITE_SPACE), "").alias("words"), lines.alias("lines"),
                      F.coalesce(found, F.lit("")).alias("found"),
                      F.length(F.regexp_replace("text", WHITE_SPACE, "")).cast("long").alias("word_chars"),
                      F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
              .select("doc_id", "lang", "words", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
                      (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                      F.array(*[share(n, F.octet_length("text")) for n in in_class]).alias("characters"),
                      F.array(*[share(count(i), F.size("words")) for i in range(CANDIDATES)]).alias("common"))
              .withColumn("windows", _three_word_windows())
              .withColumn("places", _maybe_repeated()))
    phrase = lambda p: F.struct(F.concat_ws(" ", F.slice("words", p + 1, 3)).alias("phrase"), p.alias("place"))
    staged = staged.withColumn("phrases", F.array_sort(F.transform("places", phrase)))
    return staged.select("doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         F.coalesce(_repeated_words(), F.lit(0)).cast("long").alias("n_repeat_words"), "characters", "common")


def _with_rest(shares: Column) -> Column:
    """The shares and a last bin for what they leave."""
    rest = F.aggregate(shares, F.lit(1.0), lambda left, x: left - x)
    return F.concat(shares, F.array(F.greatest(rest, F.lit(0.0))))


def _distance(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms; null without a reference."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(_with_rest(shares), _with_rest(reference), lambda a, b: (part(a, b) + part(b, a)) / 2)
    total = F.aggregate(terms, F.lit(0.0), lambda done, x: done + x)
    return F.when(reference.isNotNull(), F.sqrt(F.greatest(total, F.lit(0.0))))


def language_references(measured: DataFrame) -> DataFrame:
    """(lang, usual_characters, usual_words) of every language with enough texts: the mean histograms of its texts.

    Every text weighs the same, however long it is. usual_words lists the places of the
    common words among the candidates with their shares.
    """
    mean = lambda name, bins: F.array(*[F.avg(F.col(name)[i]) for i in range(bins)])
    means = (measured.where((F.col("n_words") >= MIN_WORDS) & F.col("lang").isNotNull()).groupBy("lang")
             .agg(F.count(F.lit(1)).alias("texts"), mean("characters", CHARACTER_CLASSES).alias("usual_characters"),
                  mean("common", CANDIDATES).alias("shares"))
             .where(F.col("texts") >= MIN_REFERENCE_TEXTS))
    ranked = F.array_sort(F.transform("shares", lambda share, i: F.struct((-share).alias("less"), i.alias("place"))))
    return means.select("lang", "usual_characters", F.slice(ranked, 1, COMMON_WORDS).alias("usual_words"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measure every row of ``docs`` and decide whether to keep it.

    Adds to the counts of :func:`measure` base_failed (fewer than ``MIN_WORDS`` words,
    or more than half of them repeated), the distances from the text's language, and
    kept. Texts under ``MIN_WORDS`` are too short for a histogram, so they are judged by
    the counts alone, as are texts without a language or of a language with too few texts
    for a reference; their distances are null.
    """
    measured = materialize(measure(docs), "quality")
    references = bounded_broadcast(materialize(language_references(measured), "language-references"))
    own_words = F.transform("usual_words", lambda word: F.get("common", word.place))
    judged = measured.join(references, "lang", "left").withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        "character_distance": _distance(F.col("characters"), F.col("usual_characters")),
        "word_distance": _distance(own_words, F.transform("usual_words", lambda word: -word.less))})
    usual = ((F.col("character_distance") <= MAX_CHARACTER_DISTANCE)
             & ((F.col("n_words") < MIN_WORDS_FOR_COMMON) | (F.col("word_distance") <= MAX_WORD_DISTANCE)))
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance")
