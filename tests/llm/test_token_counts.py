"""Token counts against the tokenizer itself. Skipped where no tokenizer files are at hand."""

import os

import pytest
from tokenizers import Tokenizer

from admitlake.llm import token_counts

from corpus_rows import prose

FOLDER = os.environ.get("TOKENIZER_DIR")


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
def test_counts_match_the_tokenizer(spark, odd_docs):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    texts = ["It's they'll  DON'T 'sup 12 3½ x²", "a<|endoftext|> b <|endoftext|>", "tab\t\n\n end  ", " nbsp wide\x1c\x85.",
             "naïve мир 漢字かな 🙂🙂 é", "newer letters: \U0001e6c0\U00010940 !՘", "  ", "\n", "don’t “quote”", prose(4, 300_000)]
    docs = odd_docs.select("text").union(spark.createDataFrame([(t,) for t in texts], "text string"))
    table = token_counts.frequent_lengths(docs, path, max_texts=5, size=100)
    assert 0 < len(table.lengths) <= 100
    whole = Tokenizer.from_file(path)
    for row in docs.select("text", token_counts.token_count(docs, table).alias("n")).collect():
        assert row.n == len(whole.encode(row.text or "", add_special_tokens=False)), (row.text or "")[:40]
    empty = docs.limit(0)
    assert empty.select(token_counts.token_count(empty, token_counts.frequent_lengths(empty, path))).count() == 0


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
def test_worker_forgets_pieces_beyond_its_bound(monkeypatch):
    monkeypatch.setattr(token_counts, "CACHED_PIECES", 50)
    lengths = token_counts.PieceLengths(token_counts.read_tokenizer(os.path.join(FOLDER, "byte_bpe_50k.json")), {" the": 1})
    text = " ".join(f"word{i}x" for i in range(500))
    assert lengths.count(text) == len(lengths.whole.encode(text, add_special_tokens=False))
    assert len(lengths) <= 50 and lengths[" the"] == 1
    with pytest.raises(ValueError):
        token_counts.read_tokenizer(os.path.join(FOLDER, "word_bpe_49k.json"))
