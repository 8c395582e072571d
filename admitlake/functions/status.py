"""Decision text and score validity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds of the four test scores: GPA on a 5 scale, GRE and GRE Verbal as
# section scores, GRE Analytical Writing on its 0-6 scale.
SCORE_BOUNDS = {"gpa": 5.0, "gre": 170.0, "gre_v": 170.0, "gre_aw": 6.0}

# Report labels of the four score columns.
SCORE_LABELS = {"gpa": "GPA", "gre": "GRE", "gre_v": "GRE Verbal", "gre_aw": "GRE Analytical Writing"}


def is_accepted(status: Column) -> Column:
    """True when the decision text contains "accepted" in any case; NULL gives false."""
    return F.coalesce(F.lower(status).contains("accepted"), F.lit(False))


def admission_class(status: Column) -> Column:
    """Accepted, Rejected or Other, ignoring case; NULL gives Other."""
    low = F.lower(status)
    return (F.when(low.contains("accepted"), "Accepted")
            .when(low.contains("rejected"), "Rejected")
            .otherwise("Other"))


def valid_score(col: Column, bound: float) -> Column:
    """The score when it is a number at most ``bound``, else NULL (NaN is never valid)."""
    return F.when((col <= F.lit(bound)) & ~F.isnan(col), col)


def out_of_bounds(col: Column, bound: float) -> Column:
    """True when the score is present and above ``bound`` or below 0."""
    return F.coalesce((col > F.lit(bound)) | (col < F.lit(0.0)), F.lit(False))
