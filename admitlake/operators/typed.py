"""Typed columns from the stored texts and scores: dates, decisions, terms and score scales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_ws

MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
          "november", "december"]
DECISIONS = ["Accepted", "Rejected", "Wait listed", "Interview", "Other"]
SEASONS = ["Spring", "Summer", "Fall", "Winter"]

# Typed score: the stored column and the range in which its values count. The stored
# gre column mixes section scores with totals of two sections.
SCALES = {"gpa": ("gpa", 0, 5), "gre_section": ("gre", 130, 170), "gre_total": ("gre", 260, 340),
          "gre_v": ("gre_v", 130, 170), "gre_aw": ("gre_aw", 0, 6)}

# 29 February comes again after at most eight years.
YEARS_BACK = 8


def _date(year: Column, month: Column, day: Column) -> Column:
    """The date, or NULL where there is none such."""
    return F.when(year.cast("int") > 0, F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), month, day).try_cast("date"))


def _month(name: Column, letters: int | None = None) -> Column:
    """Number of an English month, given by its name or the first ``letters`` of it."""
    return F.array_position(F.array(*[F.lit(m[:letters]) for m in MONTHS]), name)


def written_date(text: Column) -> Column:
    """The date of a lower-case text like "march 3, 2025" or "2025-03-03", else NULL."""
    part = lambda pattern, i: F.regexp_extract(text, pattern, i)
    named, plain = "^([a-z]+) ([0-9]{1,2}), ([0-9]{4})$", "^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
    return (F.when(text.rlike(named), _date(part(named, 3), _month(part(named, 1)), part(named, 2)))
            .when(text.rlike(plain), _date(part(plain, 1), part(plain, 2), part(plain, 3))))


def latest_date(day: Column, month: Column, limit: Column) -> Column:
    """The latest date with that day and month that is not after ``limit``; NULL if there is none."""
    years = F.sequence(F.year(limit) - YEARS_BACK, F.year(limit))
    return F.array_max(F.filter(F.transform(years, lambda year: _date(year, month, day)), lambda date: date <= limit))


def typed_applicants(applicants: DataFrame) -> DataFrame:
    """One row per applicants row with its texts and scores as typed columns.

    Case and white space around a text do not matter. The day of a decision is stored
    without its year, so it is the latest such day up to the date the result was added.
    A value of another form, a date that does not exist and a score outside its scale
    become NULL.
    """
    cleaned = applicants.select("p_id", "gpa", "gre", "gre_v", "gre_aw",
                                *[F.lower(strip_ws(F.col(c))).alias(c) for c in ("date_added", "status", "term")])
    decision = F.coalesce(*[F.when(F.startswith("status", F.lit(d.lower())), d) for d in DECISIONS])
    read = cleaned.withColumns({"added_on": written_date(F.col("date_added")), "decision": decision})
    rest = F.substr("status", F.length("decision") + 1)
    day_month = f"^ on ([0-9]{{1,2}}) ({'|'.join(m[:3] for m in MONTHS)})$"
    parts = read.withColumns({"day": F.regexp_extract(rest, day_month, 1),
                              "month": _month(F.regexp_extract(rest, day_month, 2), 3)})
    term = f"^({'|'.join(s.lower() for s in SEASONS)}) ([0-9]{{4}})$"
    scores = [F.when(F.col(stored).between(low, high), F.col(stored)).cast("double").alias(name)
              for name, (stored, low, high) in SCALES.items()]
    return parts.select(
        "p_id", "added_on", "decision",
        F.when(F.col("month") > 0, latest_date(F.col("day"), F.col("month"), F.col("added_on"))).alias("decided_on"),
        F.initcap(F.nullif(F.regexp_extract("term", term, 1), F.lit(""))).alias("season"),
        F.regexp_extract("term", term, 2).try_cast("int").alias("term_year"), *scores)
