"""Name standardization jobs over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import replies as M
from ..operators import standardize as S
from ..session import fresh_path, materialize
from ..sources import dictionaries as D
from ..sources.tables import read_table


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def read_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return D.read_dictionary(_t(spark, folder, "university_names"), _t(spark, folder, "program_names"))


def split_program_university(spark: SparkSession, folder: str) -> DataFrame:
    return S.split_program_university(_t(spark, folder, "applicants"), column="program")


def apply_aliases(spark: SparkSession, folder: str) -> DataFrame:
    return S.apply_aliases(_t(spark, folder, "applicants"))


def title_case_names(spark: SparkSession, folder: str) -> DataFrame:
    return S.title_case_names(_t(spark, folder, "applicants"))


def exact_dictionary_match(spark: SparkSession, folder: str) -> DataFrame:
    return S.exact_dictionary_match(_t(spark, folder, "applicants"), _t(spark, folder, "university_names"),
                                    column="llm_generated_university")


def fuzzy_dictionary_match(spark: SparkSession, folder: str) -> DataFrame:
    return S.fuzzy_dictionary_match(_t(spark, folder, "applicants"), _t(spark, folder, "university_names"),
                                    column="llm_generated_university")


def normalize_program(spark: SparkSession, folder: str) -> DataFrame:
    return S.normalize_program(_t(spark, folder, "applicants"), _t(spark, folder, "program_names"),
                               column="llm_generated_program")


def normalize_university(spark: SparkSession, folder: str) -> DataFrame:
    return S.normalize_university(_t(spark, folder, "applicants"), _t(spark, folder, "university_names"),
                                  column="llm_generated_university")


def unmatched_university_names(spark: SparkSession, folder: str) -> DataFrame:
    return S.unmatched_university_names(_t(spark, folder, "applicants"), _t(spark, folder, "university_names"))


def standardize_records(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Standardize every stored record by rules and write the enriched records."""
    out = S.standardize_records(_t(spark, folder, "applicants"), _t(spark, folder, "university_names"),
                                _t(spark, folder, "program_names"))
    path = output or fresh_path(spark, "standardized_records")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def parse_model_replies(spark: SparkSession, folder: str) -> DataFrame:
    return M.parse_model_replies(_t(spark, folder, "model_replies"))


def conform_replies(replies: DataFrame, universities: DataFrame, programs: DataFrame) -> DataFrame:
    """(reply_id, llm_generated_program, llm_generated_university): the names in model replies, conformed to the dictionaries."""
    # Read four times below, so every reply is parsed once.
    parsed = materialize(M.parse_model_replies(replies), "parsed_replies")
    progs = S.normalize_program(parsed, programs, column="std_program")
    unis = S.normalize_university(parsed, universities, column="std_university")
    return (parsed.join(progs.withColumnRenamed("name", "std_program")
                        .withColumnRenamed("normalized", "llm_generated_program"), "std_program", "left")
            .join(unis.withColumnRenamed("name", "std_university")
                  .withColumnRenamed("normalized", "llm_generated_university"), "std_university", "left")
            .select("reply_id", "llm_generated_program", "llm_generated_university"))


def standardize_with_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Names from stored model replies, conformed to the dictionaries."""
    return conform_replies(_t(spark, folder, "model_replies"), _t(spark, folder, "university_names"), _t(spark, folder, "program_names"))


def infer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Model inference over the distinct program texts (rule path when no model is configured)."""
    return M.infer_names(_t(spark, folder, "applicants")).select(
        "program_text", "reply", "std_program", "std_university", "used_fallback")


def write_jsonl(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write parsed replies as JSON Lines (overwrite, then append the same rows) and read them back."""
    from ..sources.sinks import read_jsonl_folder, write_jsonl as sink
    parsed = M.parse_model_replies(_t(spark, folder, "model_replies")).select(
        "reply_id", F.col("std_program").alias("llm-generated-program"),
        F.col("std_university").alias("llm-generated-university"))
    path = output or fresh_path(spark, "replies_jsonl")
    sink(parsed, path, mode="overwrite")
    sink(parsed, path, mode="append")
    back = read_jsonl_folder(spark, path, "reply_id bigint, `llm-generated-program` string, "
                                          "`llm-generated-university` string")
    return (back.groupBy("reply_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.first("llm-generated-program").alias("llm_generated_program"),
                 F.first("llm-generated-university").alias("llm_generated_university")))
