"""Extraction jobs over the fetched pages of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import extract as X
from ..session import fresh_path
from ..sources.tables import read_table


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "survey_pages")


def page_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    return X.page_table_rows(_pages(spark, folder))


def assemble_records(spark: SparkSession, folder: str) -> DataFrame:
    return X.assemble_records(_pages(spark, folder))


def extract_header_fields(spark: SparkSession, folder: str) -> DataFrame:
    return X.extract_header_fields(_pages(spark, folder))


def extract_decision(spark: SparkSession, folder: str) -> DataFrame:
    return X.extract_decision(_pages(spark, folder))


def extract_badges(spark: SparkSession, folder: str) -> DataFrame:
    return X.extract_badges(_pages(spark, folder))


def extract_comment(spark: SparkSession, folder: str) -> DataFrame:
    return X.extract_comment(_pages(spark, folder))


def extract_applicants(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Extract every fetched page and write the records as a Parquet table."""
    path = output or fresh_path(spark, "extracted_records")
    X.extract_applicants(_pages(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def crawl_summary(spark: SparkSession, folder: str) -> DataFrame:
    return X.crawl_summary(_pages(spark, folder))
