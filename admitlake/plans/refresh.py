"""The refresh job: from fetched pages to new rows of the applicants table.

select pages (per crawl, until stale) -> extract records -> standardize names
-> check scores (quarantine the unusable) -> drop results already stored or
already taken earlier in the run -> key -> one append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import stored_result_id
from ..functions.sizing import bounded_broadcast
from ..operators import extract as X
from ..operators import incremental as I
from ..operators.exports import DECIMAL_TEXT
from ..operators.standardize import standardize_texts
from ..schemas import APPLICANT_COLUMNS, EXTRACTED_COLUMNS, SCORE_COLUMNS
from ..session import fresh_path, materialize
from ..sources import applicants_table as A
from ..sources.sinks import keep_rejects, write_jsonl


def new_rows(records: DataFrame, stored: DataFrame, universities: DataFrame, programs: DataFrame,
             order: list[str], known: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows to load, quarantined records) from extracted ``records``.

    ``order`` names the record columns that say which of two records came first.
    A record is dropped when its result id is stored or was taken by an earlier
    record; a record without an id when its twelve fields equal a stored row's or
    an earlier record's (NULLs equal). Scores must be decimal text. ``known`` is
    ``known_result_ids(stored)`` (or the stored ids among the records' ids) when
    already at hand.
    """
    bad = None
    for c in SCORE_COLUMNS:
        b = F.col(c).isNotNull() & ~F.col(c).rlike(DECIMAL_TEXT)
        bad = b if bad is None else bad | b
    checked = records.select("*", bad.alias("_bad"))
    quarantined = checked.where("_bad").select(*order, F.lit("bad_score").alias("reason"))
    good = checked.where(~F.col("_bad")).select(
        *order, *[F.col(c).cast("double").alias(c) if c in SCORE_COLUMNS else F.col(c)
                  for c in EXTRACTED_COLUMNS])
    rid = stored_result_id(F.col("url"))
    if known is None:
        known = I.known_ids_among(stored, good.select(rid.alias("result_id")))
    first = F.struct(*order)
    row = F.struct(*EXTRACTED_COLUMNS)
    with_id = (good.where(rid.isNotNull()).groupBy(rid.alias("result_id"))
               .agg(F.min_by(row, first).alias("r"))
               .join(known, "result_id", "left_anti").select("r.*"))
    # Only stored rows without a result id can equal such a record (the url is one of
    # the twelve fields). They are first filtered against the batch's own id-less
    # records (broadcast after a size check), so the stored table is never shuffled.
    idless = good.where(rid.isNull()).select(*EXTRACTED_COLUMNS).distinct()
    candidates = bounded_broadcast(idless)
    stored_idless = stored.where(stored_result_id(F.col("url")).isNull()).select(*EXTRACTED_COLUMNS)
    matched = stored_idless.join(
        candidates, [stored_idless[c].eqNullSafe(candidates[c]) for c in EXTRACTED_COLUMNS], "left_semi")
    without = idless.join(matched, [idless[c].eqNullSafe(matched[c]) for c in EXTRACTED_COLUMNS], "left_anti")
    # Read twice below (for the names and for the join back), so written once.
    fresh = materialize(with_id.unionByName(without), "fresh_records")
    names = standardize_texts(fresh.select(F.coalesce(F.col("program"), F.lit("")).alias("program_text")),
                              universities, programs)
    enriched = fresh.join(names, F.coalesce(fresh["program"], F.lit("")) == names["program_text"], "left")
    return enriched.select(*EXTRACTED_COLUMNS, "llm_generated_program", "llm_generated_university"), quarantined


def stage_new_rows(spark: SparkSession, rows: DataFrame, table_path: str) -> tuple[str, int]:
    """Write ``rows`` keyed above the table's maximum to the work folder; returns where, and the first key."""
    staged = fresh_path(spark, "refresh_staging")
    rows.write.parquet(staged)
    start = A.max_key(A.read_table(spark, table_path)) + 1
    keyed_path = fresh_path(spark, "refresh_keyed")
    A.conformed(A.assign_keys(spark.read.parquet(staged), start)).write.parquet(keyed_path)
    return keyed_path, start


def load_new_rows(spark: SparkSession, rows: DataFrame, table_path: str) -> DataFrame:
    """Stage ``rows``, key them above the table's maximum and append them in one write."""
    keyed_path, _ = stage_new_rows(spark, rows, table_path)
    appended = spark.read.parquet(keyed_path)
    A.append_rows(appended, table_path)
    return appended.select(*APPLICANT_COLUMNS)


def refresh(spark: SparkSession, pages: DataFrame, table_path: str, universities: DataFrame,
            programs: DataFrame, quarantine_path: str, stale_run: int = I.STALE_RUN) -> DataFrame:
    """Refresh the table at ``table_path`` from ``pages`` and return the appended rows.

    Known ids are those of the table before the run; running it again on the
    same pages adds nothing, neither to the table nor to the quarantine.
    """
    stored = A.read_table(spark, table_path)
    # Only the stored ids linked from these pages matter for their novelty, and
    # only those of the extracted records for the final anti join, so the stored
    # table is filtered against those candidates instead of listing all its ids.
    # The kept (crawl, page) pairs are one small row per page, so pages are
    # filtered against them without moving any HTML.
    page_ids = materialize(I.page_result_ids(pages), "page_ids")
    known = materialize(I.known_ids_among(stored, page_ids), "known_ids")
    kept = materialize(I.select_pages_until_stale(pages, known, stale_run, page_ids=page_ids), "kept_pages")
    fetches = pages.join(bounded_broadcast(kept), ["crawl_id", "page"], "left_semi")
    records = materialize(X.extract_applicants(fetches, keep=["crawl_id", "page"]), "refresh_records")
    rows, quarantined = new_rows(records, stored, universities, programs,
                                 ["crawl_id", "page", "fetch_id", "head_pos"])
    keep_rejects(quarantined, quarantine_path)
    return load_new_rows(spark, rows, table_path)


def full_crawl_enrich(spark: SparkSession, pages: DataFrame, universities: DataFrame, programs: DataFrame,
                      output: str) -> DataFrame:
    """Extract every fetched page, standardize every record, write enriched JSON Lines
    with the fourteen record keys, and return the records read back."""
    records = materialize(X.extract_applicants(pages), "crawl_records")
    names = standardize_texts(records.select(F.coalesce(F.col("program"), F.lit("")).alias("program_text")),
                              universities, programs)
    enriched = records.join(names, F.coalesce(records["program"], F.lit("")) == names["program_text"], "left")
    keyed = enriched.select(
        "fetch_id", "head_pos", "program", "comments", "date_added", "url", "status",
        F.col("term").alias("Term"), F.col("us_or_international").alias("US/International"),
        F.col("degree").alias("Degree"), "gpa", "gre", "gre_v", "gre_aw",
        F.col("llm_generated_program").alias("llm-generated-program"),
        F.col("llm_generated_university").alias("llm-generated-university"))
    write_jsonl(keyed, output, mode="overwrite")
    schema = ("fetch_id bigint, head_pos int, program string, comments string, date_added string, url string, "
              "status string, Term string, `US/International` string, Degree string, gpa string, gre string, "
              "gre_v string, gre_aw string, `llm-generated-program` string, `llm-generated-university` string")
    back = spark.read.schema(schema).json(output)
    return back.select("fetch_id", "head_pos", "program", "comments", "date_added", "url", "status",
                       F.col("Term").alias("term"), F.col("US/International").alias("us_or_international"),
                       "gpa", "gre", "gre_v", "gre_aw", F.col("Degree").alias("degree"),
                       F.col("llm-generated-program").alias("llm_generated_program"),
                       F.col("llm-generated-university").alias("llm_generated_university"))


def full_crawl_enrich_job(spark: SparkSession, folder: str) -> DataFrame:
    from ..sources.tables import read_table
    return full_crawl_enrich(spark, read_table(spark, folder, "survey_pages"),
                             read_table(spark, folder, "university_names"),
                             read_table(spark, folder, "program_names"), fresh_path(spark, "enriched_jsonl"))
