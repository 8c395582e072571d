"""Incremental ingestion: result ids, page novelty, the stale-page cutoff and deduplication.

Every step is a join or an aggregate keyed on result ids or (crawl, page)
pairs, never a loop over pages and never a window over one crawl, so a crawl
holding a third of all pages is spread over many tasks like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ids import link_result_id, stored_result_id
from ..functions.sizing import bounded_broadcast
from ..schemas import APPLICANT_COLUMNS
from ..session import spread

# Markup whose links are not links: HTML comments and script bodies.
NON_MARKUP = "(?is)<!--.*?-->|<script\\b[^>]*>.*?</script\\s*>"
# The href of an anchor start tag (quoted or bare).
ANCHOR_HREF = "(?is)<a\\s[^>]*?(?<=[\\s\"'])href\\s*=\\s*[\"']?([^\"'\\s>]*)"

STALE_RUN = 5


def known_result_ids(applicants: DataFrame) -> DataFrame:
    """(result_id) distinct ids of the stored urls."""
    return (applicants.select(stored_result_id(F.col("url")).alias("result_id"))
            .where(F.col("result_id").isNotNull()).distinct())


def known_ids_among(applicants: DataFrame, ids: DataFrame) -> DataFrame:
    """(result_id) stored ids that occur among the candidate ``ids``.

    A refresh only asks about the ids of the pages or records at hand, so the
    candidates (a small set) are broadcast after a size check and the stored
    table is filtered as it is scanned; its ids are never shuffled. Above the
    size bound it becomes an ordinary shuffled semi join.
    """
    candidates = bounded_broadcast(ids.select("result_id").where(F.col("result_id").isNotNull()).distinct())
    return (applicants.select(stored_result_id(F.col("url")).alias("result_id"))
            .where(F.col("result_id").isNotNull())
            .join(candidates, "result_id", "left_semi").distinct())


def linked_ids(html: Column) -> Column:
    """Distinct result ids linked from a page (array), comments and scripts excluded."""
    hrefs = F.regexp_extract_all(F.regexp_replace(html, NON_MARKUP, ""), F.lit(ANCHOR_HREF), 1)
    return F.array_distinct(F.filter(F.transform(hrefs, link_result_id), lambda x: x.isNotNull()))


def page_result_ids(pages: DataFrame, key: str = "fetch_id") -> DataFrame:
    """(key, result_id) for every distinct result linked from each page."""
    return spread(pages.select(key, "html")).select(key, F.explode(linked_ids(F.col("html"))).alias("result_id"))


def new_result_ids(pages: DataFrame, known: DataFrame, key: str = "fetch_id") -> DataFrame:
    """(key, result_id) linked from each page and not yet known."""
    return page_result_ids(pages, key).join(known, "result_id", "left_anti").select(key, "result_id")


def page_novelty(pages: DataFrame, known: DataFrame, key: str = "fetch_id",
                 page_ids: DataFrame | None = None) -> DataFrame:
    """(key, has_new, total_ids, new_ids, html): per page, how many linked ids are new;
    the html only when some are. Pages without links are kept with zero counts.
    ``page_ids`` is ``page_result_ids(pages, key)`` when already at hand."""
    ids = page_result_ids(pages, key) if page_ids is None else page_ids
    marked = ids.join(
        known.select("result_id", F.lit(True).alias("known")), "result_id", "left")
    stats = marked.groupBy(key).agg(F.count(F.lit(1)).alias("total_ids"),
                                   F.count_if(F.col("known").isNull()).alias("new_ids"))
    joined = pages.select(key, "html").join(stats, key, "left")
    total = F.coalesce(F.col("total_ids"), F.lit(0)).cast("bigint")
    new = F.coalesce(F.col("new_ids"), F.lit(0)).cast("bigint")
    return joined.select(key, (new > 0).alias("has_new"), total.alias("total_ids"), new.alias("new_ids"),
                         F.when(new > 0, F.col("html")).alias("html"))


def pages_until_stale(novel: DataFrame, crawls: DataFrame, stale_run: int = STALE_RUN) -> DataFrame:
    """(crawl_id, page) kept by a walk from page 1 that stops at ``stale_run`` page
    numbers in a row without anything new.

    ``novel`` holds the (crawl_id, page) pairs with something new; ``crawls`` the
    crawl ids. The walk stops at the first s (s = 1, or s = p + 1 for a new page p)
    such that none of s .. s + stale_run - 1 is new; the kept pages are the new
    pages below that stop. Candidates are checked with an anti join on
    (crawl_id, page) and the stop is a per-crawl minimum.
    """
    novel = novel.select("crawl_id", "page").distinct()
    starts = (novel.select("crawl_id", (F.col("page") + 1).alias("s"))
              .unionByName(crawls.select("crawl_id").distinct().select("crawl_id", F.lit(1).cast("bigint").alias("s")))
              .distinct())
    probes = starts.select("crawl_id", "s", F.explode(F.sequence(F.col("s"), F.col("s") + (stale_run - 1)))
                           .alias("page"))
    blocked = probes.join(novel, ["crawl_id", "page"], "left_semi").select("crawl_id", "s").distinct()
    stops = (starts.join(blocked, ["crawl_id", "s"], "left_anti")
             .groupBy("crawl_id").agg(F.min("s").alias("stop")))
    return novel.join(stops, "crawl_id").where(F.col("page") < F.col("stop")).select("crawl_id", "page")


def select_pages_until_stale(pages: DataFrame, known: DataFrame, stale_run: int = STALE_RUN,
                             page_ids: DataFrame | None = None) -> DataFrame:
    """(crawl_id, page) kept per crawl: pages with new results until ``stale_run`` stale page numbers."""
    novelty = page_novelty(pages, known, page_ids=page_ids)
    novel = (novelty.where("has_new").select("fetch_id")
             .join(pages.select("fetch_id", "crawl_id", "page"), "fetch_id"))
    return pages_until_stale(novel, pages, stale_run)


def dedupe_applicants(applicants: DataFrame) -> DataFrame:
    """One stored row per result: the smallest p_id per result id, and per group of
    identical rows (all 14 non-key columns, NULLs equal) among rows without an id.

    Both are aggregates with map-side partial results (``min_by`` carries the whole
    row), so a result stored a million times is reduced before any shuffle.
    """
    facts = [c for c in APPLICANT_COLUMNS if c != "p_id"]
    rid = stored_result_id(F.col("url"))
    with_id = (applicants.where(rid.isNotNull()).groupBy(rid.alias("result_id"))
               .agg(F.min_by(F.struct(*APPLICANT_COLUMNS), F.col("p_id")).alias("r"))
               .select("r.*"))
    without = (applicants.where(rid.isNull()).groupBy(*facts)
               .agg(F.min("p_id").alias("p_id")).select(*APPLICANT_COLUMNS))
    return with_id.unionByName(without)


# Check SQL (DuckDB dialect) over a view named applicants.
KNOWN_RESULT_IDS_SQL = """
SELECT DISTINCT TRY_CAST(regexp_extract(substr(url, strpos(url, '/result/') + 8), '^([0-9]+)', 1) AS BIGINT)
  AS result_id
FROM applicants
WHERE strpos(url, '/result/') > 0
  AND regexp_extract(substr(url, strpos(url, '/result/') + 8), '^([0-9]+)', 1) <> ''
"""

DEDUPE_APPLICANTS_SQL = """
WITH r AS (
  SELECT *, CASE WHEN strpos(url, '/result/') > 0
                  AND regexp_extract(substr(url, strpos(url, '/result/') + 8), '^([0-9]+)', 1) <> ''
             THEN TRY_CAST(regexp_extract(substr(url, strpos(url, '/result/') + 8), '^([0-9]+)', 1) AS BIGINT)
             END AS rid
  FROM applicants),
keep AS (
  SELECT min(p_id) AS p_id FROM r WHERE rid IS NOT NULL GROUP BY rid
  UNION ALL
  SELECT min(p_id) FROM r WHERE rid IS NULL
  GROUP BY program, comments, date_added, url, status, term, us_or_international, gpa, gre, gre_v, gre_aw,
           degree, llm_generated_program, llm_generated_university)
SELECT p_id, program, comments, date_added, url, status, term, us_or_international, gpa, gre, gre_v, gre_aw,
       degree, llm_generated_program, llm_generated_university
FROM applicants WHERE p_id IN (SELECT p_id FROM keep)
"""
