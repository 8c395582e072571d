"""Continuous refresh from pages as they land.

Landed page files are read as a file stream; each micro-batch runs the refresh
(without the stale-page cutoff: every landed page is processed) against the
table as it stands, keys the new rows above its maximum and appends them. The
checkpoint records which files were processed. A micro-batch replayed after a
failure finds its rows already stored and adds nothing, so restarts neither
lose nor duplicate results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import extract as X
from ..plans.refresh import load_new_rows, new_rows, stage_new_rows
from ..schemas import APPLICANT_COLUMNS
from ..session import materialize
from ..sources import applicants_table as A
from .progress import FINISHED, PLANNED, PROGRESS_COLUMNS, note_batch, noted_batch

PAGES_SCHEMA = ("fetch_id bigint, crawl_id bigint, page bigint, fetched_at timestamp_ntz, "
                "landed_at timestamp_ntz, html string")

# Which of two records came first.
ORDER = ["landed_at", "fetch_id", "head_pos"]


def batch_records(batch: DataFrame) -> DataFrame:
    """The records of one micro-batch of landed pages, written once."""
    return materialize(X.extract_applicants(batch, keep=["landed_at", "crawl_id", "page"]), "stream_records")


def refresh_batch(batch: DataFrame, table_path: str, universities: DataFrame, programs: DataFrame,
                  quarantine_path: str, epoch: int) -> None:
    """Load the new results of one micro-batch of landed pages."""
    spark = batch.sparkSession
    rows, quarantined = new_rows(batch_records(batch), A.read_table(spark, table_path), universities, programs, ORDER)
    quarantined.write.mode("overwrite").parquet(f"{quarantine_path}/epoch={epoch}")
    load_new_rows(spark, rows, table_path)


def refresh_counted_batch(batch: DataFrame, table_path: str, universities: DataFrame, programs: DataFrame,
                          quarantine_path: str, epoch: int, progress_path: str) -> None:
    """Load one micro-batch and keep its figures below ``progress_path``.

    What the batch will load is decided and noted before the table changes. A batch that is
    replayed after a stop, wherever that was, follows the note: it appends only what is still
    missing and counts the same figures, once.
    """
    spark = batch.sparkSession
    plan = noted_batch(spark, progress_path, PLANNED, epoch)
    if plan is None:
        records = batch_records(batch)
        rows, quarantined = new_rows(records, A.read_table(spark, table_path), universities, programs, ORDER)
        quarantined = materialize(quarantined, "stream_quarantined")
        quarantined.write.mode("overwrite").parquet(f"{quarantine_path}/epoch={epoch}")
        rows_path, first_key = stage_new_rows(spark, rows, table_path)
        pages, landed_on = batch.agg(F.count(F.lit(1)), F.min(F.to_date("landed_at"))).first()
        found, bad, loaded = records.count(), quarantined.count(), spark.read.parquet(rows_path).count()
        note_batch(spark, progress_path, PLANNED,
                   (epoch, landed_on, pages, found, bad, found - bad - loaded, loaded, first_key, rows_path))
        plan = noted_batch(spark, progress_path, PLANNED, epoch)
    stored = A.read_table(spark, table_path).where(F.col("p_id") >= plan.first_key).select("p_id")
    missing = materialize(spark.read.parquet(plan.rows_path).join(stored, "p_id", "left_anti"), "stream_missing")
    A.append_rows(missing, table_path)
    if noted_batch(spark, progress_path, FINISHED, epoch) is None:
        note_batch(spark, progress_path, FINISHED, tuple(plan[c] for c in PROGRESS_COLUMNS))


def start_refresh_stream(spark: SparkSession, landing: str, table_path: str, universities: DataFrame,
                         programs: DataFrame, checkpoint: str, quarantine_path: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True,
                         progress_path: str | None = None):
    """Start the stream over page files landing in ``landing``; returns the running query.

    With a ``progress_path`` every micro-batch leaves its figures there (see ``progress``).
    """
    reader = spark.readStream.schema(PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    pages = reader.parquet(landing)

    def process(batch: DataFrame, epoch: int) -> None:
        if progress_path:
            refresh_counted_batch(batch, table_path, universities, programs, quarantine_path, epoch, progress_path)
        else:
            refresh_batch(batch, table_path, universities, programs, quarantine_path, epoch)

    writer = pages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_refresh_stream(spark: SparkSession, landing: str, table_path: str, universities: DataFrame,
                       programs: DataFrame, checkpoint: str, quarantine_path: str,
                       max_files_per_trigger: int | None = None, progress_path: str | None = None) -> DataFrame:
    """Process every page landed so far and return the rows the stream appended."""
    before = A.max_key(A.read_table(spark, table_path))
    query = start_refresh_stream(spark, landing, table_path, universities, programs, checkpoint,
                                 quarantine_path, max_files_per_trigger, progress_path=progress_path)
    query.awaitTermination()
    return A.read_table(spark, table_path).where(F.col("p_id") > before).select(*APPLICANT_COLUMNS)
