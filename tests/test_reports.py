"""Reports: against their check SQL on stored tables, and hand-made edge cases."""

import os

import pytest

from admitlake.operators import reports as R
from admitlake.schemas import APPLICANTS
from admitlake.sources.tables import read_table
from sql_check import duck_over, normalized, sort_key

CASES = [
    ("term_application_count", R.term_application_count, R.TERM_APPLICATION_COUNT_SQL, False),
    ("international_percentage", R.international_percentage, R.INTERNATIONAL_PERCENTAGE_SQL, False),
    ("domestic_average_gpa", R.domestic_average_gpa, R.DOMESTIC_AVERAGE_GPA_SQL, False),
    ("term_acceptance_percentage", R.term_acceptance_percentage, R.TERM_ACCEPTANCE_PERCENTAGE_SQL, False),
    ("accepted_average_gpa", R.accepted_average_gpa, R.ACCEPTED_AVERAGE_GPA_SQL, False),
    ("acceptance_by_university_origin", R.acceptance_by_university_origin,
     R.ACCEPTANCE_BY_UNIVERSITY_ORIGIN_SQL, False),
    ("acceptance_rate_gap", R.acceptance_rate_gap, R.ACCEPTANCE_RATE_GAP_SQL, True),
    ("gpa_by_degree_and_outcome", R.gpa_by_degree_and_outcome, R.GPA_BY_DEGREE_AND_OUTCOME_SQL, True),
    ("acceptance_by_term", R.acceptance_by_term, R.ACCEPTANCE_BY_TERM_SQL, False),
    ("decision_calendar", R.decision_calendar, R.DECISION_CALENDAR_SQL, False),
    ("duplicate_result_report", R.duplicate_result_report, R.DUPLICATE_RESULT_REPORT_SQL, False),
    ("score_outlier_report", R.score_outlier_report, R.SCORE_OUTLIER_REPORT_SQL, False),
    ("classify_status", R.classify_status, R.CLASSIFY_STATUS_SQL, False),
    ("filter_valid_scores", R.filter_valid_scores, R.FILTER_VALID_SCORES_SQL, False),
    ("program_acceptance_by_degree", R.program_acceptance_by_degree, R.PROGRAM_ACCEPTANCE_BY_DEGREE_SQL, True),
    ("bounded_score_averages", R.bounded_score_averages, R.BOUNDED_SCORE_AVERAGES_SQL, True),
    ("raw_score_averages", R.raw_score_averages, R.RAW_SCORE_AVERAGES_SQL, True),
    ("university_leaderboard", R.university_leaderboard, R.UNIVERSITY_LEADERBOARD_SQL, True),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,report,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_dir, scale, name, report, sql, ordered):
    folder = os.path.join(data_dir, scale)
    got = report(read_table(spark, folder, "applicants"))
    res = duck_over(folder).execute(sql)
    assert got.columns == [d[0] for d in res.description]
    rows, want = normalized(got.collect()), normalized(res.fetchall())
    if ordered:
        assert rows == want
    else:
        assert sorted(rows, key=sort_key) == sorted(want, key=sort_key)


def _table(spark, rows):
    full = []
    for i, r in enumerate(rows, 1):
        d = {c: None for c in APPLICANTS.fieldNames()}
        d.update(r)
        d["p_id"] = i
        full.append(tuple(d[c] for c in APPLICANTS.fieldNames()))
    return spark.createDataFrame(full, APPLICANTS)


def test_empty_table_gives_null_not_error(spark):
    empty = _table(spark, [])
    assert R.international_percentage(empty).first()[0] is None
    assert R.term_acceptance_percentage(empty).first()[0] is None
    assert R.domestic_average_gpa(empty).first()[0] is None
    assert R.term_application_count(empty).first()[0] == 0
    scores = R.bounded_score_averages(empty).collect()
    assert [r.metric for r in scores] == ["GPA", "GRE", "GRE Verbal", "GRE Analytical Writing"]
    assert all(r.count_with_data == 0 and r.average_value is None for r in scores)


def test_means_round_half_up_exactly(spark):
    t = _table(spark, [{"term": "Fall 2025", "us_or_international": "American", "gpa": 1.00},
                       {"term": "Fall 2025", "us_or_international": "American", "gpa": 1.01}])
    assert R.domestic_average_gpa(t).first()[0] == 1.01


def test_means_of_very_large_and_infinite_scores(spark):
    means = lambda *values: [r.average_value for r in R.raw_score_averages(_table(spark, [{"gpa": v, "gre": 160.0} for v in values])).collect()]
    assert means(1e13, 3.01, None) == [5000000000001.51, 160.0, None, None]
    assert means(float("inf"), 3.0)[:2] == [float("inf"), 160.0]
    assert means(1e30, 0.0)[0] == 5e29


def test_percentage_zero_stays_zero_and_text_has_two_decimals(spark):
    rows = [{"term": "Fall 2025", "status": "Rejected on 1 Mar", "us_or_international": "American"}] * 3
    rows.append({"term": "Fall 2025", "status": "Accepted on 1 Mar", "us_or_international": "International"})
    t = _table(spark, rows)
    d = R.dashboard_summary(t, "Nowhere", "Nowhere").first()
    assert d.acceptance_percentage == 25.0 and d.acceptance_percentage_text == "25.00%"
    assert d.international_percentage_text == "25.00%"
    none = _table(spark, [{"term": "Fall 2025", "status": "Rejected on 1 Mar"}])
    assert R.dashboard_summary(none, "x", "x").first().acceptance_percentage_text == "0.00%"


def test_rate_gap_keeps_exactly_two_groups_and_sorts_null_first(spark):
    def group(uni, origin, n, accepted):
        return [{"llm_generated_university": uni, "us_or_international": origin,
                 "status": "Accepted on 1 Mar" if i < accepted else "Rejected on 2 Mar"} for i in range(n)]
    rows = (group("A Univ", "American", 5, 1) + group("A Univ", "International", 5, 3)
            + group("B Univ", "International", 6, 2) + group("B Univ", "Other", 5, 0)
            + group("C Univ", "American", 5, 5) + group("C Univ", "International", 5, 0)
            + group("C Univ", "Other", 5, 1)
            + group("D Univ", "American", 4, 1) + group("D Univ", "International", 5, 1))
    got = [tuple(r) for r in R.acceptance_rate_gap(_table(spark, rows)).collect()]
    assert got == [("B Univ", None, 33.33, None), ("A Univ", 20.0, 60.0, 40.0)]


def test_university_counts_match_substring_any_case_and_degree_exactly(spark):
    t = _table(spark, [
        {"llm_generated_university": "North Field University", "degree": "Masters"},
        {"llm_generated_university": "the north field university campus", "degree": "Masters"},
        {"llm_generated_university": "North Field University", "degree": "masters"},
        {"llm_generated_university": None, "degree": "Masters"}])
    assert R.university_degree_count(t, "North Field University").first()[0] == 2
    assert R.university_degree_count(t, "North Field University", any_case=True).first()[0] == 3


def test_reports_have_no_python_step(spark, data_dir):
    t = read_table(spark, os.path.join(data_dir, "sf0.001"), "applicants")
    for report in (R.dashboard_summary(t, "x", "y"), R.acceptance_rate_gap(t), R.bounded_score_averages(t)):
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_dashboard_reads_the_table_once(spark, data_dir):
    t = read_table(spark, os.path.join(data_dir, "sf0.001"), "applicants")
    plan = R.dashboard_summary(t, "x", "y")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
