"""Exact decimal arithmetic for percentages and means.

Reports give percentages and means rounded half-up (away from zero) to two
decimals. Scores are first taken as decimals rounded to six places. All of it is
done in integers, so no intermediate rounding step can move a value across a
rounding boundary, whatever the row count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _div(num: Column, den: Column) -> Column:
    return F.call_function("div", num, den)


def round2_ratio(num: Column, den: Column) -> Column:
    """``num / den`` rounded half-up to 2 decimals as a double; NULL when den is 0 or NULL.

    Both arguments must hold whole numbers.
    """
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    safe_d = F.when(d > 0, d)
    hundredths = _div(F.abs(n) * F.lit(200) + safe_d, safe_d * F.lit(2))
    return (F.signum(n) * hundredths / F.lit(100.0)).cast("double")


# Scores below the first limit fit a narrow decimal, those below the second one a wide one.
NARROW_LIMIT, EXACT_LIMIT = 1e11, 1e20


def micro_units(col: Column) -> Column:
    """A score as an integer count of millionths (the score rounded to 6 places)."""
    return (col.cast("decimal(18,6)") * F.lit(1000000)).cast(_WIDE)


def any_mean2(col: Column) -> Column:
    """Aggregate: mean of the non-NULL values of any size, rounded half-up to 2 decimals.

    It is exact unless some value is infinite or reaches ``EXACT_LIMIT``; then it is the
    mean of the doubles, which may be infinite, or NaN if both infinities occur.
    """
    wide = (F.when(F.abs(col) < EXACT_LIMIT, col).cast("decimal(26,6)") * F.lit(1000000)).cast(_WIDE)
    units = F.when(F.abs(col) < NARROW_LIMIT, micro_units(F.when(F.abs(col) < NARROW_LIMIT, col))).otherwise(wide)
    return F.when(F.count_if(F.abs(col) >= EXACT_LIMIT) > 0, F.avg(col)).otherwise(exact_mean(F.sum(units), F.count(col)))


def percentage(part: Column, whole: Column) -> Column:
    """100 x part / whole, rounded half-up to 2 decimals."""
    return round2_ratio(part.cast(_WIDE) * F.lit(100), whole)


def exact_mean(micro_sum: Column, count: Column) -> Column:
    """Mean from a sum of millionths and a count, rounded half-up to 2 decimals."""
    return round2_ratio(micro_sum, count.cast(_WIDE) * F.lit(1000000))


def sum_micro(col: Column) -> Column:
    """Aggregate: exact sum of a score column in millionths."""
    return F.sum(micro_units(col))


def mean2(col: Column) -> Column:
    """Aggregate: exact mean of the non-NULL values of a score column, 2 decimals."""
    return exact_mean(F.sum(micro_units(col)), F.count(col))
