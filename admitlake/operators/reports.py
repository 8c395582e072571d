"""Admissions reports over the applicants table.

Every report is a single declarative aggregate, so Catalyst pushes the term
filters into the Parquet scan, prunes the columns a report does not read and
runs the aggregation in a partial (map-side) and a final phase; a university
holding a large share of the rows therefore never lands in one task unreduced.
Percentages and means are exact and rounded half-up to 2 decimals
(see ``functions.numeric``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ids import stored_result_id
from ..functions.numeric import any_mean2, exact_mean, mean2, micro_units, percentage
from ..functions.status import (SCORE_BOUNDS, SCORE_LABELS, admission_class, is_accepted,
                                out_of_bounds, valid_score)
from ..functions.text import strip_ws
from ..schemas import APPLICANT_COLUMNS

DEFAULT_TERM = "Fall 2025"
DOMESTIC = "American"
INTERNATIONAL = "International"
MIN_GROUP = 5
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
# The universities the two dashboard counts ask about by default.
DEGREE_COUNT_UNIVERSITY = "Johns Hopkins University"
ACCEPTANCE_COUNT_UNIVERSITY = "Georgetown"


def _contains_ci(col, text: str):
    return F.coalesce(F.lower(col).contains(text.lower()), F.lit(False))


def _degree_is(col, degree: str, any_case: bool):
    if any_case:
        return F.coalesce(F.lower(col) == degree.lower(), F.lit(False))
    return F.coalesce(col == degree, F.lit(False))


def term_application_count(applicants: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    """Number of rows filed for ``term`` (exact match; repeated loads count each time)."""
    return applicants.agg(F.count_if(F.col("term") == term).cast("bigint").alias("applications"))


def international_percentage(applicants: DataFrame, label: str = INTERNATIONAL) -> DataFrame:
    """International rows as a percentage of all rows (NULL origin included)."""
    return applicants.agg(
        percentage(F.count_if(F.col("us_or_international") == label), F.count(F.lit(1)))
        .alias("international_percentage"))


def bounded_score_averages(applicants: DataFrame) -> DataFrame:
    """Count and mean of each score within its bound; always four rows."""
    aggs = []
    for col, bound in SCORE_BOUNDS.items():
        v = valid_score(F.col(col), bound)
        aggs += [F.count(v).cast("bigint").alias(f"n_{col}"), mean2(v).alias(f"mean_{col}")]
    return applicants.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit(label).alias("metric"), F.col(f"n_{col}").alias("count_with_data"), F.col(f"mean_{col}").alias("average_value"))
        for col, label in SCORE_LABELS.items()])))


def raw_score_averages(applicants: DataFrame) -> DataFrame:
    """Mean of each score with no bound (out-of-range values included, NaN left out); four rows."""
    means = applicants.agg(*[any_mean2(F.when(~F.isnan(col), F.col(col))).alias(col) for col in SCORE_LABELS])
    return means.select(F.inline(F.array(*[F.struct(F.lit(label).alias("metric"), F.col(col).alias("average_value"))
                                           for col, label in SCORE_LABELS.items()])))


def domestic_average_gpa(applicants: DataFrame, term: str = DEFAULT_TERM,
                         domestic_label: str = DOMESTIC) -> DataFrame:
    """Mean valid GPA of domestic applicants in ``term``."""
    rows = applicants.where((F.col("term") == term) & (F.col("us_or_international") == domestic_label))
    return rows.agg(mean2(valid_score(F.col("gpa"), SCORE_BOUNDS["gpa"])).alias("average_value"))


def term_acceptance_percentage(applicants: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    """Accepted rows as a percentage of the term's rows (NULL status in the denominator)."""
    rows = applicants.where(F.col("term") == term)
    return rows.agg(percentage(F.count_if(is_accepted(F.col("status"))), F.count(F.lit(1)))
                    .alias("acceptance_percentage"))


def accepted_average_gpa(applicants: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    """Mean valid GPA of accepted applicants in ``term``."""
    rows = applicants.where((F.col("term") == term) & is_accepted(F.col("status")))
    return rows.agg(mean2(valid_score(F.col("gpa"), SCORE_BOUNDS["gpa"])).alias("average_gpa"))


def university_degree_count(applicants: DataFrame, university: str = DEGREE_COUNT_UNIVERSITY,
                            degree: str = "Masters", any_case: bool = False) -> DataFrame:
    """Rows whose university contains ``university`` (any case) with the given degree."""
    cond = _contains_ci(F.col("llm_generated_university"), university) & \
        _degree_is(F.col("degree"), degree, any_case)
    return applicants.agg(F.count_if(cond).cast("bigint").alias("applications"))


def university_acceptance_count(applicants: DataFrame, university: str = ACCEPTANCE_COUNT_UNIVERSITY,
                                year: str = "2025",
                                degree: str = "PhD", any_case: bool = False) -> DataFrame:
    """Accepted applications to ``university`` in terms containing ``year`` for ``degree``."""
    cond = (_contains_ci(F.col("llm_generated_university"), university)
            & _contains_ci(F.col("status"), "accept")
            & _contains_ci(F.col("term"), year)
            & _degree_is(F.col("degree"), degree, any_case))
    return applicants.agg(F.count_if(cond).cast("bigint").alias("acceptances"))


def acceptance_by_university_origin(applicants: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """Acceptance rate per (university, origin) for groups of at least ``min_group`` rows."""
    rows = applicants.where(F.col("llm_generated_university").isNotNull()
                            & F.col("us_or_international").isNotNull()
                            & F.col("status").isNotNull())
    groups = (rows.groupBy("llm_generated_university", "us_or_international")
              .agg(F.count(F.lit(1)).alias("total_applications"),
                   F.count_if(is_accepted(F.col("status"))).cast("bigint").alias("acceptances"))
              .where(F.col("total_applications") >= min_group))
    return groups.select(
        "llm_generated_university", "us_or_international", "total_applications", "acceptances",
        percentage(F.col("acceptances"), F.col("total_applications")).alias("acceptance_rate"))


def acceptance_rate_gap(applicants: DataFrame, domestic_label: str = DOMESTIC,
                        international_label: str = INTERNATIONAL,
                        min_group: int = MIN_GROUP) -> DataFrame:
    """International minus domestic rate for universities with exactly two kept origin groups.

    The gap subtracts the already rounded rates; NULL gaps sort first, then by university.
    """
    groups = acceptance_by_university_origin(applicants, min_group)
    rate = F.col("acceptance_rate")
    per_uni = (groups.groupBy("llm_generated_university")
               .agg(F.count(F.lit(1)).alias("groups"),
                    F.max(F.when(F.col("us_or_international") == domestic_label, rate)).alias("us_acceptance_rate"),
                    F.max(F.when(F.col("us_or_international") == international_label, rate)).alias("intl_acceptance_rate"))
               .where(F.col("groups") == 2))
    diff = (F.col("intl_acceptance_rate").cast("decimal(12,2)")
            - F.col("us_acceptance_rate").cast("decimal(12,2)")).cast("double")
    return (per_uni.select("llm_generated_university", "us_acceptance_rate", "intl_acceptance_rate",
                           diff.alias("rate_difference"))
            .orderBy(F.col("rate_difference").desc_nulls_first(), F.col("llm_generated_university").asc()))


def gpa_by_degree_and_outcome(applicants: DataFrame) -> DataFrame:
    """Count and mean valid GPA by degree and decision class, sorted by both."""
    rows = applicants.where((F.col("gpa") <= SCORE_BOUNDS["gpa"]) & F.col("status").isNotNull()
                            & F.col("degree").isNotNull())
    return (rows.groupBy(F.col("degree"), admission_class(F.col("status")).alias("admission_status"))
            .agg(F.count(F.lit(1)).alias("count"), mean2(F.col("gpa")).alias("average_gpa"))
            .orderBy("degree", "admission_status"))


def dashboard_summary(applicants: DataFrame, university_a: str = DEGREE_COUNT_UNIVERSITY,
                      university_b: str = ACCEPTANCE_COUNT_UNIVERSITY,
                      term: str = DEFAULT_TERM, domestic_label: str = DOMESTIC,
                      international_label: str = INTERNATIONAL, degree_a: str = "Masters",
                      year: str = "2025", degree_b: str = "PhD") -> DataFrame:
    """The six headline figures in one row, computed by one aggregate over one scan.

    The two university counts match the degree in any case, as the dashboard does.
    """
    term_c, origin, status = F.col("term"), F.col("us_or_international"), F.col("status")
    uni, degree, gpa = F.col("llm_generated_university"), F.col("degree"), F.col("gpa")
    in_term = F.coalesce(term_c == term, F.lit(False))
    dom_gpa = F.when(in_term & (origin == domestic_label), valid_score(gpa, SCORE_BOUNDS["gpa"]))
    one = applicants.agg(
        F.count_if(in_term).cast("bigint").alias("fall_applications"),
        percentage(F.count_if(origin == international_label), F.count(F.lit(1))).alias("international_percentage"),
        exact_mean(F.sum(micro_units(dom_gpa)), F.count(dom_gpa)).alias("domestic_average_gpa"),
        percentage(F.count_if(in_term & is_accepted(status)), F.count_if(in_term)).alias("acceptance_percentage"),
        F.count_if(_contains_ci(uni, university_a) & _degree_is(degree, degree_a, True))
        .cast("bigint").alias("university_degree_count"),
        F.count_if(_contains_ci(uni, university_b) & _contains_ci(status, "accept")
                   & _contains_ci(term_c, year) & _degree_is(degree, degree_b, True))
        .cast("bigint").alias("university_acceptance_count"))
    text = lambda c: F.concat(F.col(c).cast("decimal(12,2)").cast("string"), F.lit("%"))
    return one.select(
        "fall_applications", "international_percentage",
        text("international_percentage").alias("international_percentage_text"),
        "domestic_average_gpa", "acceptance_percentage",
        text("acceptance_percentage").alias("acceptance_percentage_text"),
        "university_degree_count", "university_acceptance_count")


def acceptance_by_term(applicants: DataFrame) -> DataFrame:
    """Applications, acceptances and acceptance percentage per stored term (NULL is a group)."""
    return (applicants.groupBy("term")
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.count_if(is_accepted(F.col("status"))).cast("bigint").alias("acceptances"))
            .select("term", "applications", "acceptances",
                    percentage(F.col("acceptances"), F.col("applications")).alias("acceptance_percentage")))


def university_leaderboard(applicants: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` universities by applications (ties by name) with acceptance and mean GPA.

    The ranking keeps only ``top`` rows per partition before merging (a top-k, not a sort).
    """
    per_uni = (applicants.where(F.col("llm_generated_university").isNotNull())
               .groupBy("llm_generated_university")
               .agg(F.count(F.lit(1)).alias("applications"),
                    F.count_if(is_accepted(F.col("status"))).alias("accepted"),
                    mean2(valid_score(F.col("gpa"), SCORE_BOUNDS["gpa"])).alias("average_gpa")))
    order = [F.col("applications").desc(), F.col("llm_generated_university").asc()]
    best = per_uni.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "llm_generated_university", "applications",
        percentage(F.col("accepted"), F.col("applications")).alias("acceptance_percentage"),
        "average_gpa")


def duplicate_result_report(applicants: DataFrame) -> DataFrame:
    """Result ids stored at least twice: copies, first and last key, and whether all agree.

    Agreement is tested as min(row) == max(row) over the 14 non-key columns, which
    aggregates partially instead of collecting a group's rows.
    """
    facts = F.struct(*[F.col(c) for c in APPLICANT_COLUMNS if c != "p_id"])
    with_id = applicants.select(stored_result_id(F.col("url")).alias("result_id"), "p_id",
                                facts.alias("facts")).where(F.col("result_id").isNotNull())
    return (with_id.groupBy("result_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("p_id").alias("first_p_id"),
                 F.max("p_id").alias("last_p_id"), F.min("facts").alias("lo"), F.max("facts").alias("hi"))
            .where(F.col("copies") >= 2)
            .select("result_id", "copies", "first_p_id", "last_p_id",
                    F.col("lo").eqNullSafe(F.col("hi")).alias("identical")))


def score_outlier_report(applicants: DataFrame) -> DataFrame:
    """Rows with a score above its bound or below 0, with one flag per score."""
    flags = {f"{c}_out": out_of_bounds(F.col(c), SCORE_BOUNDS[c]) for c in SCORE_BOUNDS}
    flagged = applicants.select("p_id", *[v.alias(k) for k, v in flags.items()])
    return flagged.where(" or ".join(flags))


def gpa_quantiles_by_degree(applicants: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of valid GPA per degree and decision class.

    ``percentile_approx`` is a mergeable sketch (rank error at most n / accuracy),
    so a huge group is summarized map-side and never sorted in one task.
    """
    rows = applicants.where((F.col("gpa") <= SCORE_BOUNDS["gpa"]) & F.col("degree").isNotNull())
    q = F.percentile_approx(F.col("gpa"), [0.25, 0.5, 0.75], accuracy)
    return (rows.groupBy(F.col("degree"), admission_class(F.col("status")).alias("admission_status"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("degree", "admission_status", "n", F.col("q")[0].alias("q1"),
                    F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")))


def program_acceptance_by_degree(applicants: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """Applications, acceptance percentage and mean valid GPA per standardized program and
    degree, for groups of at least ``min_group`` rows (NULL program or degree dropped).

    The program-side twin of the per-university acceptance report, ordered by
    applications descending, then program and degree.
    """
    rows = applicants.where(F.col("llm_generated_program").isNotNull() & F.col("degree").isNotNull())
    groups = (rows.groupBy("llm_generated_program", "degree")
              .agg(F.count(F.lit(1)).alias("applications"),
                   F.count_if(is_accepted(F.col("status"))).cast("bigint").alias("acceptances"),
                   mean2(valid_score(F.col("gpa"), SCORE_BOUNDS["gpa"])).alias("average_gpa"))
              .where(F.col("applications") >= min_group))
    return (groups.select("llm_generated_program", "degree", "applications", "acceptances",
                          percentage(F.col("acceptances"), F.col("applications")).alias("acceptance_percentage"),
                          "average_gpa")
            .orderBy(F.col("applications").desc(), "llm_generated_program", "degree"))


def classify_status(applicants: DataFrame) -> DataFrame:
    """Decision class of every row."""
    return applicants.select("p_id", admission_class(F.col("status")).alias("admission_status"))


def filter_valid_scores(applicants: DataFrame) -> DataFrame:
    """Every row with each score blanked when missing, NaN or above its bound."""
    return applicants.select("p_id", *[valid_score(F.col(c), b).alias(f"{c}_valid")
                                       for c, b in SCORE_BOUNDS.items()])


def decision_calendar(applicants: DataFrame) -> DataFrame:
    """(llm_generated_university, degree, month, accepted, rejected) over all years.

    Counts decisions such as "Accepted on 3 Mar", in any case and with white space around
    them; rows without a university or with another decision text are left out.
    """
    text = F.lower(strip_ws(F.col("status")))
    part = lambda i: F.regexp_extract(text, f"^(accepted|rejected) on [0-9]{{1,2}} ({'|'.join(MONTHS)})$", i)
    dated = (applicants.where(F.col("llm_generated_university").isNotNull())
             .select("llm_generated_university", "degree", part(1).alias("decision"),
                     F.array_position(F.array(*map(F.lit, MONTHS)), part(2)).cast("int").alias("month"))
             .where(F.col("month") > 0))
    return (dated.groupBy("llm_generated_university", "degree", "month")
            .agg(F.count_if(F.col("decision") == "accepted").alias("accepted"),
                 F.count_if(F.col("decision") == "rejected").alias("rejected")))


# Check SQL (DuckDB dialect) stating what some reports return, over a view
# named applicants (and university_names). Rounding is done in integers:
# half-up of n / d at 2 decimals is (200 * n + d) // (2 * d) / 100.
ACCEPTANCE_BY_TERM_SQL = """
SELECT term, count(*) AS applications,
       CAST(count_if(coalesce(lower(status) LIKE '%accepted%', false)) AS BIGINT) AS acceptances,
       ((20000 * CAST(count_if(coalesce(lower(status) LIKE '%accepted%', false)) AS BIGINT) + count(*)) // (2 * count(*))) / 100.0
         AS acceptance_percentage
FROM applicants GROUP BY term
"""

ACCEPTANCE_BY_UNIVERSITY_ORIGIN_SQL = """
SELECT llm_generated_university, us_or_international, count(*) AS total_applications,
       CAST(count_if(coalesce(lower(status) LIKE '%accepted%', false)) AS BIGINT) AS acceptances,
       ((20000 * CAST(count_if(coalesce(lower(status) LIKE '%accepted%', false)) AS BIGINT) + count(*)) // (2 * count(*))) / 100.0
         AS acceptance_rate
FROM applicants
WHERE llm_generated_university IS NOT NULL AND us_or_international IS NOT NULL AND status IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 5
"""

ACCEPTANCE_RATE_GAP_SQL = """
WITH g AS (
  SELECT llm_generated_university AS u, us_or_international AS o,
         (20000 * CAST(count_if(coalesce(lower(status) LIKE '%accepted%', false)) AS BIGINT) + count(*)) // (2 * count(*)) AS h
  FROM applicants
  WHERE llm_generated_university IS NOT NULL AND us_or_international IS NOT NULL AND status IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT u AS llm_generated_university,
       max(CASE WHEN o = 'American' THEN h END) / 100.0 AS us_acceptance_rate,
       max(CASE WHEN o = 'International' THEN h END) / 100.0 AS intl_acceptance_rate,
       (max(CASE WHEN o = 'International' THEN h END) - max(CASE WHEN o = 'American' THEN h END)) / 100.0
         AS rate_difference
FROM g GROUP BY u HAVING count(*) = 2
ORDER BY rate_difference DESC NULLS FIRST, llm_generated_university
"""

TERM_APPLICATION_COUNT_SQL = """
SELECT CAST(count_if(coalesce(term = 'Fall 2025', false)) AS BIGINT) AS applications FROM applicants
"""

INTERNATIONAL_PERCENTAGE_SQL = """
SELECT CASE WHEN count(*) > 0 THEN
  ((20000 * CAST(count_if(coalesce(us_or_international = 'International', false)) AS BIGINT) + count(*)) // (2 * count(*))) / 100.0
  END AS international_percentage
FROM applicants
"""

TERM_ACCEPTANCE_PERCENTAGE_SQL = """
SELECT CASE WHEN count(*) > 0 THEN
  ((20000 * CAST(count_if(coalesce(lower(status) LIKE '%accepted%', false)) AS BIGINT) + count(*)) // (2 * count(*))) / 100.0
  END AS acceptance_percentage
FROM applicants WHERE term = 'Fall 2025'
"""

# Mean of 2-decimal-or-finer scores: sum of millionths s over n rows gives
# (s + 5000 n) // (10000 n) hundredths (non-negative scores).
DOMESTIC_AVERAGE_GPA_SQL = """
SELECT CASE WHEN count(*) > 0 THEN
  ((CAST(sum(round(gpa * 1000000)) AS HUGEINT) + 5000 * count(*)) // (10000 * count(*))) / 100.0
  END AS average_value
FROM applicants
WHERE term = 'Fall 2025' AND us_or_international = 'American' AND gpa <= 5 AND gpa >= 0
"""

ACCEPTED_AVERAGE_GPA_SQL = """
SELECT CASE WHEN count(*) > 0 THEN
  ((CAST(sum(round(gpa * 1000000)) AS HUGEINT) + 5000 * count(*)) // (10000 * count(*))) / 100.0
  END AS average_gpa
FROM applicants
WHERE term = 'Fall 2025' AND lower(status) LIKE '%accepted%' AND gpa <= 5 AND gpa >= 0
"""

UNIVERSITY_DEGREE_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS applications FROM applicants
WHERE contains(lower(llm_generated_university),
               (SELECT lower(trim(name)) FROM university_names WHERE line_no = 1))
  AND degree = 'Masters'
"""

UNIVERSITY_ACCEPTANCE_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS acceptances FROM applicants
WHERE contains(lower(llm_generated_university),
               (SELECT lower(trim(name)) FROM university_names WHERE line_no = 1))
  AND contains(lower(status), 'accept') AND contains(lower(term), '2025') AND degree = 'PhD'
"""

GPA_BY_DEGREE_AND_OUTCOME_SQL = """
SELECT degree,
       CASE WHEN lower(status) LIKE '%accepted%' THEN 'Accepted'
            WHEN lower(status) LIKE '%rejected%' THEN 'Rejected' ELSE 'Other' END AS admission_status,
       count(*) AS count,
       ((CAST(sum(round(gpa * 1000000)) AS HUGEINT) + 5000 * count(*)) // (10000 * count(*))) / 100.0
         AS average_gpa
FROM applicants
WHERE gpa <= 5 AND gpa >= 0 AND status IS NOT NULL AND degree IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

CLASSIFY_STATUS_SQL = """
SELECT p_id, CASE WHEN lower(status) LIKE '%accepted%' THEN 'Accepted'
                  WHEN lower(status) LIKE '%rejected%' THEN 'Rejected' ELSE 'Other' END AS admission_status
FROM applicants
"""

FILTER_VALID_SCORES_SQL = """
SELECT p_id, CASE WHEN gpa <= 5 THEN gpa END AS gpa_valid, CASE WHEN gre <= 170 THEN gre END AS gre_valid,
       CASE WHEN gre_v <= 170 THEN gre_v END AS gre_v_valid, CASE WHEN gre_aw <= 6 THEN gre_aw END AS gre_aw_valid
FROM applicants
"""

SCORE_OUTLIER_REPORT_SQL = """
SELECT p_id, coalesce(gpa > 5 OR gpa < 0, false) AS gpa_out, coalesce(gre > 170 OR gre < 0, false) AS gre_out,
       coalesce(gre_v > 170 OR gre_v < 0, false) AS gre_v_out, coalesce(gre_aw > 6 OR gre_aw < 0, false) AS gre_aw_out
FROM applicants
WHERE gpa > 5 OR gpa < 0 OR gre > 170 OR gre < 0 OR gre_v > 170 OR gre_v < 0 OR gre_aw > 6 OR gre_aw < 0
"""

DUPLICATE_RESULT_REPORT_SQL = """
WITH r AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(substr(url, strpos(url, '/result/') + 8), '^([0-9]+)', 1), '')
                     AS BIGINT) AS result_id
  FROM applicants WHERE strpos(url, '/result/') > 0)
SELECT result_id, count(*) AS copies, min(p_id) AS first_p_id, max(p_id) AS last_p_id,
       count(DISTINCT (program, comments, date_added, url, status, term, us_or_international, gpa, gre, gre_v,
                       gre_aw, degree, llm_generated_program, llm_generated_university)) = 1 AS identical
FROM r WHERE result_id IS NOT NULL GROUP BY result_id HAVING count(*) >= 2
"""

PROGRAM_ACCEPTANCE_BY_DEGREE_SQL = """
SELECT llm_generated_program, degree, count(*) AS applications,
       CAST(count_if(coalesce(lower(status) LIKE '%accepted%', false)) AS BIGINT) AS acceptances,
       ((20000 * CAST(count_if(coalesce(lower(status) LIKE '%accepted%', false)) AS BIGINT) + count(*))
         // (2 * count(*))) / 100.0 AS acceptance_percentage,
       CASE WHEN count(CASE WHEN gpa <= 5 AND gpa >= 0 THEN 1 END) > 0 THEN
         ((CAST(sum(CASE WHEN gpa <= 5 AND gpa >= 0 THEN round(gpa * 1000000) END) AS HUGEINT)
           + 5000 * count(CASE WHEN gpa <= 5 AND gpa >= 0 THEN 1 END))
          // (10000 * count(CASE WHEN gpa <= 5 AND gpa >= 0 THEN 1 END))) / 100.0 END AS average_gpa
FROM applicants
WHERE llm_generated_program IS NOT NULL AND degree IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 5
ORDER BY applications DESC, llm_generated_program, degree
"""

# Exact mean from millionths: sum s over n values gives sign(s) * ((|s| + 5000 n) // (10000 n))
# hundredths, which is the mean rounded half up (away from zero).
BOUNDED_SCORE_AVERAGES_SQL = """
WITH v AS (
  SELECT 1 AS k, CASE WHEN gpa <= 5 AND NOT isnan(gpa) THEN gpa END AS x FROM applicants
  UNION ALL SELECT 2, CASE WHEN gre <= 170 AND NOT isnan(gre) THEN gre END FROM applicants
  UNION ALL SELECT 3, CASE WHEN gre_v <= 170 AND NOT isnan(gre_v) THEN gre_v END FROM applicants
  UNION ALL SELECT 4, CASE WHEN gre_aw <= 6 AND NOT isnan(gre_aw) THEN gre_aw END FROM applicants),
s AS (SELECT k, count(x) AS n, sum(CAST(round(x * 1000000) AS HUGEINT)) AS s FROM v GROUP BY k),
m AS (SELECT * FROM (VALUES (1, 'GPA'), (2, 'GRE'), (3, 'GRE Verbal'), (4, 'GRE Analytical Writing')) t(k, metric))
SELECT m.metric, coalesce(s.n, 0) AS count_with_data,
       CASE WHEN s.n > 0 THEN sign(s.s) * ((abs(s.s) + 5000 * s.n) // (10000 * s.n)) / 100.0 END AS average_value
FROM m LEFT JOIN s USING (k) ORDER BY m.k
"""

RAW_SCORE_AVERAGES_SQL = """
WITH v AS (
  SELECT 1 AS k, CASE WHEN NOT isnan(gpa) THEN gpa END AS x FROM applicants
  UNION ALL SELECT 2, CASE WHEN NOT isnan(gre) THEN gre END FROM applicants
  UNION ALL SELECT 3, CASE WHEN NOT isnan(gre_v) THEN gre_v END FROM applicants
  UNION ALL SELECT 4, CASE WHEN NOT isnan(gre_aw) THEN gre_aw END FROM applicants),
s AS (SELECT k, count(x) AS n, sum(CAST(round(x * 1000000) AS HUGEINT)) AS s FROM v GROUP BY k),
m AS (SELECT * FROM (VALUES (1, 'GPA'), (2, 'GRE'), (3, 'GRE Verbal'), (4, 'GRE Analytical Writing')) t(k, metric))
SELECT m.metric,
       CASE WHEN s.n > 0 THEN sign(s.s) * ((abs(s.s) + 5000 * s.n) // (10000 * s.n)) / 100.0 END AS average_value
FROM m LEFT JOIN s USING (k) ORDER BY m.k
"""

UNIVERSITY_LEADERBOARD_SQL = """
WITH g AS (
  SELECT llm_generated_university, count(*) AS applications,
         CAST(count_if(coalesce(lower(status) LIKE '%accepted%', false)) AS BIGINT) AS acc,
         count(CASE WHEN gpa <= 5 AND NOT isnan(gpa) THEN 1 END) AS n,
         sum(CASE WHEN gpa <= 5 AND NOT isnan(gpa) THEN CAST(round(gpa * 1000000) AS HUGEINT) END) AS s
  FROM applicants WHERE llm_generated_university IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY applications DESC, llm_generated_university) AS INTEGER) AS rank,
       llm_generated_university, applications,
       ((20000 * acc + applications) // (2 * applications)) / 100.0 AS acceptance_percentage,
       CASE WHEN n > 0 THEN sign(s) * ((abs(s) + 5000 * n) // (10000 * n)) / 100.0 END AS average_gpa
FROM g ORDER BY applications DESC, llm_generated_university LIMIT 20
"""

# The dashboard's counts look for the stripped name on line 1 of university_names
# and match the degree in any case.
DASHBOARD_SUMMARY_SQL = """
WITH u AS (SELECT lower(trim(name)) AS u FROM university_names WHERE line_no = (SELECT min(line_no) FROM university_names)),
a AS (
  SELECT count_if(coalesce(term = 'Fall 2025', false)) AS fall,
         count(*) AS total,
         count_if(coalesce(us_or_international = 'International', false)) AS intl,
         count(CASE WHEN term = 'Fall 2025' AND us_or_international = 'American' AND gpa <= 5 AND NOT isnan(gpa)
                    THEN 1 END) AS dn,
         sum(CASE WHEN term = 'Fall 2025' AND us_or_international = 'American' AND gpa <= 5 AND NOT isnan(gpa)
                  THEN CAST(round(gpa * 1000000) AS HUGEINT) END) AS ds,
         count_if(coalesce(term = 'Fall 2025' AND lower(status) LIKE '%accepted%', false)) AS fall_acc,
         count_if(coalesce(contains(lower(llm_generated_university), (SELECT u FROM u))
                           AND lower(degree) = 'masters', false)) AS deg_count,
         count_if(coalesce(contains(lower(llm_generated_university), (SELECT u FROM u))
                           AND contains(lower(status), 'accept') AND contains(lower(term), '2025')
                           AND lower(degree) = 'phd', false)) AS acc_count
  FROM applicants),
h AS (
  SELECT *,
         CASE WHEN total > 0 THEN (20000 * intl + total) // (2 * total) END AS intl_h,
         CASE WHEN fall > 0 THEN (20000 * fall_acc + fall) // (2 * fall) END AS acc_h
  FROM a)
SELECT CAST(fall AS BIGINT) AS fall_applications,
       intl_h / 100.0 AS international_percentage,
       (intl_h // 100) || '.' || lpad(CAST(intl_h % 100 AS VARCHAR), 2, '0') || '%' AS international_percentage_text,
       CASE WHEN dn > 0 THEN sign(ds) * ((abs(ds) + 5000 * dn) // (10000 * dn)) / 100.0 END AS domestic_average_gpa,
       acc_h / 100.0 AS acceptance_percentage,
       (acc_h // 100) || '.' || lpad(CAST(acc_h % 100 AS VARCHAR), 2, '0') || '%' AS acceptance_percentage_text,
       CAST(deg_count AS BIGINT) AS university_degree_count,
       CAST(acc_count AS BIGINT) AS university_acceptance_count
FROM h
"""

DECISION_CALENDAR_SQL = """
WITH d AS (
  SELECT llm_generated_university, degree,
         regexp_extract(lower(status), '^\\s*(accepted|rejected) on [0-9][0-9]? ([a-z]{3})\\s*$', ['decision', 'month']) AS p
  FROM applicants WHERE llm_generated_university IS NOT NULL),
m AS (
  SELECT *, list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'], p.month) AS month
  FROM d)
SELECT llm_generated_university, degree, month, count_if(p.decision = 'accepted')::BIGINT AS accepted,
       count_if(p.decision = 'rejected')::BIGINT AS rejected
FROM m WHERE month > 0 GROUP BY ALL
"""
