"""What shifts the odds of acceptance: a logistic regression fitted in place.

The rows stay in Spark. Each step of the fit is one aggregate that sends a handful of
sums to the driver, whatever the number of rows.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.status import SCORE_BOUNDS, admission_class
from ..session import materialize

MAX_STEPS = 60
# The fit ends when no coefficient moves by more than this.
PRECISION = 1e-9
# Beyond this condition number the features do not tell one set of coefficients from others.
SINGULAR = 1e13

FACTORS = ["intercept", "gpa", "international", "phd"]


class Fit(NamedTuple):
    """Coefficients in the order of the features, intercept first; None if no unique finite maximum exists."""

    coefficients: list[float] | None
    rows: int


def _sums(groups: DataFrame, columns: list, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log likelihood, gradient and information of the coefficients ``beta``."""
    margin = sum((c * float(b) for c, b in zip(columns[1:], beta[1:])), F.lit(float(beta[0])))
    size = F.abs("margin")
    p = F.when(F.col("margin") >= 0, 1 / (1 + F.exp(-size))).otherwise(F.exp(-size) / (1 + F.exp(-size)))
    likelihood = F.col("positive") * F.col("margin") - F.col("n") * (F.greatest("margin", F.lit(0.0)) + F.log1p(F.exp(-size)))
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    weight = F.col("n") * F.col("p") * (1 - F.col("p"))
    row = (groups.withColumn("margin", margin).withColumn("p", p)
           .agg(F.sum(likelihood), *[F.sum(c * (F.col("positive") - F.col("n") * F.col("p"))) for c in columns],
                *[F.sum(columns[i] * columns[j] * weight) for i, j in pairs]).first())
    information = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, row[1 + len(columns):]):
        information[i, j] = information[j, i] = value
    return row[0], np.array(row[1:1 + len(columns)]), information


def fit_logistic(rows: DataFrame, label: str, features: list[str]) -> Fit:
    """Maximum-likelihood coefficients of ``label`` (true or false) on ``features``, without regularization.

    Equal rows are counted together once. Newton steps are halved while they lower the
    likelihood. Features that are constant, depend on each other or tell all labels apart
    have no unique finite maximum.
    """
    groups = materialize(rows.groupBy(*features).agg(F.count(F.lit(1)).cast("double").alias("n"),
                                                     F.count_if(F.col(label)).cast("double").alias("positive")), "regression_groups")
    total, center, spread = groups.agg(F.sum("n"), F.array(*[F.avg(f) for f in features]),
                                       F.array(*[F.stddev_pop(f) for f in features])).first()
    if not total or not all(spread):
        return Fit(None, int(total or 0))
    # Centred and scaled features keep the sums exact enough; the coefficients are turned back below.
    columns = [F.lit(1.0), *[(F.col(f) - m) / s for f, m, s in zip(features, center, spread)]]
    beta = np.zeros(len(columns))
    likelihood, gradient, information = _sums(groups, columns, beta)
    for _ in range(MAX_STEPS):
        if np.linalg.cond(information) > SINGULAR:
            break
        step = np.linalg.solve(information, gradient)
        tried = _sums(groups, columns, beta + step)
        while tried[0] < likelihood - 1e-9 * abs(likelihood):
            step /= 2
            tried = _sums(groups, columns, beta + step)
        beta = beta + step
        likelihood, gradient, information = tried
        if np.abs(step).max() < PRECISION:
            slopes = beta[1:] / np.array(spread)
            return Fit([float(beta[0] - slopes @ np.array(center)), *map(float, slopes)], int(total))
    return Fit(None, int(total))


def odds_rows(applicants: DataFrame) -> DataFrame:
    """(gpa, international, phd, accepted) of the decided American and international Masters and PhD applications with a valid GPA."""
    gpa, status = F.col("gpa"), admission_class(F.col("status"))
    used = ((gpa <= SCORE_BOUNDS["gpa"]) & ~F.isnan(gpa) & (gpa != float("-inf")) & status.isin("Accepted", "Rejected")
            & F.col("us_or_international").isin("American", "International") & F.col("degree").isin("Masters", "PhD"))
    return applicants.where(used).select(
        "gpa", (F.col("us_or_international") == "International").cast("double").alias("international"),
        (F.col("degree") == "PhD").cast("double").alias("phd"), (status == "Accepted").alias("accepted"))


def acceptance_odds(applicants: DataFrame) -> DataFrame:
    """(factor, odds_ratio, applications): how each factor multiplies the odds of acceptance when the others are equal.

    The ratio of ``gpa`` is per grade point, those of ``international`` and ``phd`` compare with
    American and Masters applications. Without a unique finite fit the ratios are NULL.
    """
    fit = fit_logistic(odds_rows(applicants), "accepted", FACTORS[1:])
    ratios = [None] * len(FACTORS) if fit.coefficients is None else [math.exp(c) for c in fit.coefficients]
    return applicants.sparkSession.createDataFrame([(f, r, fit.rows) for f, r in zip(FACTORS, ratios)],
                                                   "factor string, odds_ratio double, applications bigint")
