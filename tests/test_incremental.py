"""Incremental loading: stale-page cutoff, deduplication, refresh and stream replays."""

import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from admitlake.operators import incremental as I
from admitlake.plans import refresh as refresh_jobs
from admitlake.schemas import APPLICANTS
from admitlake.sources import applicants_table as A
from admitlake.streaming.refresh_stream import run_refresh_stream
from test_extract import RESULTS, page, render


def walk_model(new_pages, stale_run=5):
    """Sequential walk from page 1: keep new pages, stop after ``stale_run`` stale numbers in a row."""
    kept, stale, p = [], 0, 1
    top = max(new_pages, default=0)
    while stale < stale_run and p <= top:
        if p in new_pages:
            kept.append(p)
            stale = 0
        else:
            stale += 1
        p += 1
    return kept


@settings(max_examples=15, deadline=None)
@given(st.dictionaries(st.integers(1, 3), st.sets(st.integers(1, 30), max_size=12), min_size=1, max_size=3))
def test_stale_cutoff_matches_sequential_walk(spark, crawls):
    novel = [(c, p) for c, ps in crawls.items() for p in ps]
    novel_df = spark.createDataFrame(novel or [(0, 0)], "crawl_id bigint, page bigint").where(F.col("page") > 0)
    crawl_df = spark.createDataFrame([(c,) for c in crawls], "crawl_id bigint")
    got = sorted((r.crawl_id, r.page) for r in I.pages_until_stale(novel_df, crawl_df).collect())
    want = sorted((c, p) for c, ps in crawls.items() for p in walk_model(ps))
    assert got == want


def _rows(spark, rows):
    out = []
    for i, r in enumerate(rows, 1):
        d = dict.fromkeys(APPLICANTS.fieldNames())
        d.update(r)
        d.setdefault("p_id", i)
        out.append(tuple(d[c] for c in APPLICANTS.fieldNames()))
    return spark.createDataFrame(out, APPLICANTS)


def test_dedupe_keeps_smallest_key(spark):
    url = "https://results.example/result/{}".format
    table = _rows(spark, [
        {"p_id": 5, "url": url(1), "gpa": 3.0}, {"p_id": 2, "url": url(1) + "#comments", "gpa": 3.1},
        {"p_id": 9, "url": url(2)}, {"p_id": 3, "url": None, "program": "A"}, {"p_id": 4, "url": None, "program": "A"},
        {"p_id": 6, "url": None, "program": "a"}, {"p_id": 7, "url": None, "program": None},
        {"p_id": 8, "url": None, "program": None}, {"p_id": 1, "url": "https://results.example/result/x"}])
    assert sorted(r.p_id for r in I.dedupe_applicants(table).collect()) == [1, 2, 3, 6, 7, 9]


def _pages(spark, pages):
    rows = [(i, crawl, p, html) for i, (crawl, p, html) in enumerate(pages, 1)]
    return (spark.createDataFrame(rows, "fetch_id bigint, crawl_id bigint, page bigint, html string")
            .withColumn("fetched_at", F.lit("2026-07-01 00:00:00").cast("timestamp_ntz"))
            .withColumn("landed_at", (F.col("fetched_at") + F.expr("INTERVAL 1 MINUTE") * F.col("fetch_id")))
            .select("fetch_id", "crawl_id", "page", "fetched_at", "landed_at", "html"))


def _dictionary(spark, names):
    return spark.createDataFrame(list(enumerate(names, 1)), "line_no bigint, name string")


def _made_up_pages(spark):
    """Three pages of one crawl: page 1 has a stored result and a new one, page 2 repeats a
    new result and holds one without a link, page 3 has a bad score."""
    first, second, third = RESULTS
    second = dict(second, href="/result/500", badges=["Spring 2026", "American", "GPA 3.50"])
    p1 = page(render(first) + render(second))
    p2 = page(render(second) + render(dict(third, decision="Accepted on 3 Apr")))
    bad = dict(first, href="/result/600", badges=["Fall 2025", "GPA 3.5.1"])
    p3 = page(render(bad))
    return _pages(spark, [(1, 1, p1), (1, 2, p2), (1, 3, p3), (1, 2, p2)])


def test_refresh_loads_new_results_once(spark):
    folder = tempfile.mkdtemp(prefix="refresh-")
    table = os.path.join(folder, "applicants")
    _rows(spark, [{"p_id": 10, "url": "https://results.example/result/101"}]).write.parquet(table)
    unis, progs = _dictionary(spark, ["Northfield University"]), _dictionary(spark, ["Physics"])
    pages = _made_up_pages(spark)
    added = refresh_jobs.refresh(spark, pages, table, unis, progs, os.path.join(folder, "quarantine"))
    rows = sorted(((r.url or ""), r.p_id > 10, r.status) for r in added.collect())
    assert rows == [("", True, "Accepted on 3 Apr"), ("https://results.example/result/500", True, "Rejected on 14 Feb")]
    assert sorted(r.p_id for r in A.read_table(spark, table).collect()) == [10, 11, 12]
    assert spark.read.parquet(os.path.join(folder, "quarantine")).count() == 1
    again = refresh_jobs.refresh(spark, pages, table, unis, progs, os.path.join(folder, "quarantine"))
    assert again.count() == 0 and A.read_table(spark, table).count() == 3
    assert spark.read.parquet(os.path.join(folder, "quarantine")).count() == 1


def test_stream_restart_adds_nothing(spark):
    folder = tempfile.mkdtemp(prefix="stream-")
    table, landing = os.path.join(folder, "applicants"), os.path.join(folder, "landing")
    _rows(spark, [{"p_id": 1, "url": "https://results.example/result/101"}]).write.parquet(table)
    unis, progs = _dictionary(spark, ["Northfield University"]), _dictionary(spark, ["Physics"])
    pages = _made_up_pages(spark)
    for fid in (1, 2):
        pages.where(F.col("fetch_id") == fid).coalesce(1).write.mode("append").parquet(landing)
    kw = dict(checkpoint=os.path.join(folder, "ckpt"), quarantine_path=os.path.join(folder, "q"),
              max_files_per_trigger=1)
    first = run_refresh_stream(spark, landing, table, unis, progs, **kw)
    assert first.count() == 2
    for fid in (3, 4):
        pages.where(F.col("fetch_id") == fid).coalesce(1).write.mode("append").parquet(landing)
    second = run_refresh_stream(spark, landing, table, unis, progs, **kw)
    assert second.count() == 0
    assert sorted(r.p_id for r in A.read_table(spark, table).collect()) == [1, 2, 3]
