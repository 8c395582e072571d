"""Incremental ingestion jobs over the pages and the applicants table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import incremental as I
from ..session import fresh_path
from ..sources.tables import read_table


def _known(spark: SparkSession, folder: str) -> DataFrame:
    return I.known_result_ids(read_table(spark, folder, "applicants"))


def known_result_ids(spark: SparkSession, folder: str) -> DataFrame:
    return _known(spark, folder)


def page_result_ids(spark: SparkSession, folder: str) -> DataFrame:
    return I.page_result_ids(read_table(spark, folder, "survey_pages"))


def new_result_ids(spark: SparkSession, folder: str) -> DataFrame:
    return I.new_result_ids(read_table(spark, folder, "survey_pages"), _known(spark, folder))


def page_novelty(spark: SparkSession, folder: str) -> DataFrame:
    return I.page_novelty(read_table(spark, folder, "survey_pages"), _known(spark, folder))


def select_pages_until_stale(spark: SparkSession, folder: str) -> DataFrame:
    return I.select_pages_until_stale(read_table(spark, folder, "survey_pages"), _known(spark, folder))


def dedupe_applicants(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the deduplicated applicants table and return it."""
    path = output or fresh_path(spark, "deduplicated_applicants")
    I.dedupe_applicants(read_table(spark, folder, "applicants")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# A statement a user might run against the stored table: applications per term and degree.
EXAMPLE_STATEMENT = """
SELECT term, degree, count(*) AS applications
FROM applicants
GROUP BY term, degree
"""


def query_applicants(spark: SparkSession, folder: str, statement: str = EXAMPLE_STATEMENT) -> DataFrame:
    """Run ``statement`` (any Spark SQL) against the folder's applicants table."""
    from ..sources.applicants_table import query_applicants as run
    from ..sources.tables import table_path
    return run(spark, table_path(folder, "applicants"), statement)
