"""The hand-kept dictionaries of canonical university and program names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import strip_ws
from .files import path_exists


def clean_names(lines: DataFrame, column: str = "name") -> DataFrame:
    """A dictionary as a set: lines stripped of white space, blank lines dropped, one row per name."""
    return (lines.select(strip_ws(F.col(column)).alias("name"))
            .where(F.col("name") != "").distinct())


def read_dictionary(universities: DataFrame, programs: DataFrame) -> DataFrame:
    """Both dictionaries as clean name sets, labelled 'university' and 'program'."""
    return (clean_names(universities).select(F.lit("university").alias("dictionary"), "name")
            .unionByName(clean_names(programs).select(F.lit("program").alias("dictionary"), "name")))


def read_dictionary_file(spark: SparkSession, path: str) -> DataFrame:
    """A dictionary kept as a UTF-8 text file, one name per line; a missing file is empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], T.StructType([T.StructField("name", T.StringType())]))
    return clean_names(spark.read.text(path).withColumnRenamed("value", "name"))


def first_line_name(names: DataFrame) -> str | None:
    """The stripped name on the dictionary's first line (a report parameter)."""
    row = (names.where(F.col("line_no") == names.agg(F.min("line_no")).first()[0])
           .select(strip_ws(F.col("name")).alias("n")).first())
    return row["n"] if row else None


# Check SQL (DuckDB dialect) over views named university_names, program_names and
# applicants. The dictionaries hold names padded with spaces and tabs only.
READ_DICTIONARY_SQL = """
SELECT DISTINCT 'university' AS dictionary, regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name
FROM university_names WHERE regexp_replace(name, '^\\s+|\\s+$', '', 'g') <> ''
UNION ALL
SELECT DISTINCT 'program', regexp_replace(name, '^\\s+|\\s+$', '', 'g')
FROM program_names WHERE regexp_replace(name, '^\\s+|\\s+$', '', 'g') <> ''
"""

EXACT_DICTIONARY_MATCH_SQL = """
SELECT name, name IN (SELECT regexp_replace(u.name, '^\\s+|\\s+$', '', 'g') FROM university_names u) AS in_dictionary
FROM (SELECT DISTINCT llm_generated_university AS name FROM applicants WHERE llm_generated_university IS NOT NULL)
"""
