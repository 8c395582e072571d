"""Phrases against counts of every phrase in plain Python."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from admitlake.llm.phrases import WORD_ENDS, mine_phrases
from admitlake.llm.textbatch import HASHED_BYTES, split_words, text_chunks, word_hash


def expected(rows, min_count, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + n])) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    found = {key: a for key, a in counts.items() if a >= min_count and len(key[1]) > 1}
    result = []
    for (lang, words), a in found.items():
        score, k = min((2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k) for k in range(1, len(words)))
        inside = [b for (other, longer), b in found.items() if other == lang and len(longer) > len(words)
                  and any(longer[i:i + len(words)] == words for i in range(len(longer)))]
        if not any(100 * b >= 80 * a for b in inside):
            result.append((lang, -score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    ranks = Counter()
    for lang, score, a, phrase, left, right in sorted(result):
        ranks[lang] += 1
        if ranks[lang] <= top:
            yield lang, ranks[lang], phrase.decode(), -a, left, right, totals[lang], -score


def test_phrases_match_counts(spark):
    """Texts made up of few words, so that many phrases repeat, overlap and tie."""
    pick = random.Random(3)
    words = ["red", "Red", "é", "hat", "HAT", "on", "on", "a", "x-1", "мир"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".\n", " ! "]
    rows = [(pick.choice(["en", "en", "de", None]), "".join(pick.choice(words) + pick.choice(gaps) for _ in range(pick.randrange(90))))
            for _ in range(120)]
    rows += [("en", "a a a a a a"), ("en", "Old Town hall " * 40), ("de", None), ("fr", ""), ("fr", " ,.\n"), (None, "once only")] + rows[:5]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "lang string, text string, n int").repartition(3)
    for min_count, top in ((30, 2000), (7, 12)):
        want = list(expected(rows, min_count, top))
        assert sorted(tuple(r) for r in mine_phrases(docs, min_count, top=top).collect()) == sorted(want)
        assert len(want) > 20
    assert mine_phrases(docs.limit(0)).count() == 0


def test_splitting_words_takes_little_memory():
    """Words of any length get the hash of their letters, in a few times the space of the text."""
    long = "x" * (2 * HASHED_BYTES + 5)
    texts = ["some words, and more", long, "", f"a {long}b c"] + ["one two three four five"] * 100_000
    chunk = next(text_chunks(pa.array(texts), size=1 << 22))
    tracemalloc.start()
    try:
        words = split_words(chunk, WORD_ENDS)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 24 * len(chunk.data)
    expected = [word for text in texts for word in re.findall(r"[^ ,]+", text)]
    hashes = {word: word_hash(word) for word in set(expected)}
    assert np.array_equal(words.hash, np.array([hashes[word] for word in expected]))
