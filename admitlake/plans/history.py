"""The history job: every version of every result, written as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.history import result_versions, sightings
from ..session import fresh_path, materialize
from ..sources.tables import read_table


def write_history(pages: DataFrame, path: str) -> DataFrame:
    """Write the history of all results on ``pages`` as a new table at ``path`` and return it."""
    seen = materialize(sightings(pages), "sightings")
    result_versions(seen).write.parquet(path)
    return pages.sparkSession.read.parquet(path)


def result_history(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    return write_history(read_table(spark, folder, "survey_pages"), output or fresh_path(spark, "result_history"))
