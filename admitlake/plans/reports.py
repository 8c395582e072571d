"""Report jobs over the applicants table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import odds as O
from ..operators import reports as R
from ..sources.dictionaries import first_line_name
from ..sources.tables import read_table


def _applicants(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "applicants")


def _featured_university(spark: SparkSession, folder: str) -> str:
    """The university the two count reports look for: line 1 of the university dictionary."""
    return first_line_name(read_table(spark, folder, "university_names")) or ""


def term_application_count(spark: SparkSession, folder: str) -> DataFrame:
    return R.term_application_count(_applicants(spark, folder))


def international_percentage(spark: SparkSession, folder: str) -> DataFrame:
    return R.international_percentage(_applicants(spark, folder))


def bounded_score_averages(spark: SparkSession, folder: str) -> DataFrame:
    return R.bounded_score_averages(_applicants(spark, folder))


def raw_score_averages(spark: SparkSession, folder: str) -> DataFrame:
    return R.raw_score_averages(_applicants(spark, folder))


def domestic_average_gpa(spark: SparkSession, folder: str) -> DataFrame:
    return R.domestic_average_gpa(_applicants(spark, folder))


def term_acceptance_percentage(spark: SparkSession, folder: str) -> DataFrame:
    return R.term_acceptance_percentage(_applicants(spark, folder))


def accepted_average_gpa(spark: SparkSession, folder: str) -> DataFrame:
    return R.accepted_average_gpa(_applicants(spark, folder))


def university_degree_count(spark: SparkSession, folder: str) -> DataFrame:
    return R.university_degree_count(_applicants(spark, folder), _featured_university(spark, folder))


def university_acceptance_count(spark: SparkSession, folder: str) -> DataFrame:
    return R.university_acceptance_count(_applicants(spark, folder), _featured_university(spark, folder))


def acceptance_by_university_origin(spark: SparkSession, folder: str) -> DataFrame:
    return R.acceptance_by_university_origin(_applicants(spark, folder))


def acceptance_rate_gap(spark: SparkSession, folder: str) -> DataFrame:
    return R.acceptance_rate_gap(_applicants(spark, folder))


def gpa_by_degree_and_outcome(spark: SparkSession, folder: str) -> DataFrame:
    return R.gpa_by_degree_and_outcome(_applicants(spark, folder))


def dashboard_summary(spark: SparkSession, folder: str) -> DataFrame:
    uni = _featured_university(spark, folder)
    return R.dashboard_summary(_applicants(spark, folder), uni, uni)


def acceptance_by_term(spark: SparkSession, folder: str) -> DataFrame:
    return R.acceptance_by_term(_applicants(spark, folder))


def university_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return R.university_leaderboard(_applicants(spark, folder))


def duplicate_result_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.duplicate_result_report(_applicants(spark, folder))


def score_outlier_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.score_outlier_report(_applicants(spark, folder))


def gpa_quantiles_by_degree(spark: SparkSession, folder: str) -> DataFrame:
    return R.gpa_quantiles_by_degree(_applicants(spark, folder))


def classify_status(spark: SparkSession, folder: str) -> DataFrame:
    return R.classify_status(_applicants(spark, folder))


def filter_valid_scores(spark: SparkSession, folder: str) -> DataFrame:
    return R.filter_valid_scores(_applicants(spark, folder))


def program_acceptance_by_degree(spark: SparkSession, folder: str) -> DataFrame:
    return R.program_acceptance_by_degree(_applicants(spark, folder))


def decision_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return R.decision_calendar(_applicants(spark, folder))


def acceptance_odds(spark: SparkSession, folder: str) -> DataFrame:
    return O.acceptance_odds(_applicants(spark, folder))
