"""The runnable corpus jobs over small tables written by the tests, and over empty ones."""

import hashlib
import os
import tempfile

import pytest

from admitlake.llm import queries

from corpus_rows import texts_with_phone_numbers

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id string, text string",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
}


def stored(spark, **rows):
    """A folder with all tables, holding the given rows."""
    folder = tempfile.mkdtemp(prefix="corpus-tables-")
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests(spark):
    """The address, number and texts are made up for the test."""
    words = " ".join(f"w{i}" for i in range(12))
    text = f"é a@b.example, 10.0.0.1 and 4111 1111 1111 1111. {words.upper()}!"
    folder = stored(spark, documents=[(1, text, "en", "s", 0), (2, None, None, None, None)],
                    benchmark=[("b", words), ("a", "W11"), ("c", "missing words"), (None, "w3")])
    spans = {r.doc_id: r for r in queries.find_private_spans(spark, folder).collect()}
    want = "email:2:13,ip:15:23,card:28:47"
    assert (spans[1].n_email, spans[1].n_ip, spans[1].n_card, spans[1].n_phone) == (1, 1, 1, 0)
    assert (spans[1].base_sha256, spans[1].spans) == (digest(want), want)
    assert (spans[2].base_sha256, spans[2].spans) == (digest(""), "")
    leaks = {r.doc_id: r for r in queries.find_benchmark_leaks(spark, folder).collect()}
    assert (leaks[1].n_hit, leaks[1].n_items, leaks[1].items_sha256, leaks[1].contaminated) == (12, 2, digest("a,b"), True)
    assert (leaks[2].n_words, leaks[2].n_hit, leaks[2].items_sha256, leaks[2].contaminated) == (0, 0, digest(""), False)


def test_learned_spans_are_listed_but_not_counted(spark):
    folder = stored(spark, documents=[(i, text, "en", "s", 0) for i, text in enumerate(texts_with_phone_numbers())])
    for row in queries.find_private_spans(spark, folder).collect():
        assert row.n_phone == (row.doc_id % 3 == 0) and row.spans.count("phone:") == 1
        assert (row.base_sha256 == digest(row.spans)) == (row.n_phone == 1)


def test_url_parts(spark):
    urls = {"HTTP://WWW.Example.com/en/A?b#c": ("www.example.com", "/en/A", "www.example.com/en/"), "https://x.com?q=/a": ("x.com", "", None),
            "http://shop.example.com/en/1": ("shop.example.com", "/en/1", "example.com/en/"), "no scheme": ("", "", None), None: ("", "", None),
            "http://example.net/es/": ("example.net", "/es/", "net/es/"), "http://É.com/#/x": ("É.com", "/", "com/")}
    folder = stored(spark, pages=[(i, url, "") for i, url in enumerate(urls)])
    got = {r.page_id: (r.host, r.path, r.rule) for r in queries.judge_page_urls(spark, folder).collect()}
    assert got == dict(enumerate(urls.values()))
