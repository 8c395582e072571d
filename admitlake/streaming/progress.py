"""Figures of every micro-batch of the continuous refresh, readable while it runs.

Each note is one row in one file, so it is there completely or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..sources.files import path_exists

PROGRESS = ("batch_id bigint, landed_on date, pages bigint, records bigint, quarantined bigint, repeated bigint, "
            "loaded bigint")
PROGRESS_COLUMNS = [field.split()[0] for field in PROGRESS.split(", ")]

# Notes of what a micro-batch is going to load, and of the figures of those that are done.
PLANNED, FINISHED = "planned", "finished"
SCHEMAS = {PLANNED: f"{PROGRESS}, first_key bigint, rows_path string", FINISHED: PROGRESS}


def read_notes(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """All notes of a kind below ``path``; none if the stream has not written any yet."""
    notes = f"{path}/{kind}"
    if not path_exists(spark, notes):
        return spark.createDataFrame([], SCHEMAS[kind])
    return spark.read.schema(SCHEMAS[kind]).parquet(notes)


def noted_batch(spark: SparkSession, path: str, kind: str, batch_id: int) -> Row | None:
    """The note of one micro-batch, if there is one."""
    return read_notes(spark, path, kind).where(F.col("batch_id") == batch_id).first()


def note_batch(spark: SparkSession, path: str, kind: str, note: tuple) -> None:
    """Add one note."""
    spark.createDataFrame([note], SCHEMAS[kind]).coalesce(1).write.mode("append").parquet(f"{path}/{kind}")


def read_progress(spark: SparkSession, path: str) -> DataFrame:
    """One row for every finished micro-batch: pages read, and records extracted, quarantined, repeated and loaded.

    ``repeated`` counts records whose result was stored or taken before, so that
    records = quarantined + repeated + loaded.
    """
    return read_notes(spark, path, FINISHED)
