"""The logistic fit: its defining equations on stored rows, a case with a known answer, and cases without one."""

import math
import os

import pytest
from pyspark.sql import functions as F

from admitlake.operators.odds import acceptance_odds, fit_logistic, odds_rows
from admitlake.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fitted_probabilities_add_up_to_the_accepted(spark, data_dir, scale):
    applicants = read_table(spark, os.path.join(data_dir, scale), "applicants")
    rows = odds_rows(applicants).collect()
    found = {r.factor: r for r in acceptance_odds(applicants).collect()}
    assert all(r.applications == len(rows) for r in found.values())
    b = {f: math.log(r.odds_ratio) for f, r in found.items()}
    errors = [(r, r.accepted - 1 / (1 + math.exp(-(b["intercept"] + b["gpa"] * r.gpa + b["international"] * r.international
                                                   + b["phd"] * r.phd)))) for r in rows]
    for weight in (lambda r: 1, lambda r: r.gpa, lambda r: r.international, lambda r: r.phd):
        assert abs(sum(weight(r) * e for r, e in errors)) < 1e-5 * len(rows)


def test_one_factor_gives_the_odds_ratio_of_its_table(spark):
    counts = {(0, True): 30, (0, False): 10, (1, True): 20, (1, False): 40}
    rows = spark.createDataFrame([(float(x), y) for (x, y), n in counts.items() for _ in range(n)], "x double, y boolean")
    fit = fit_logistic(rows, "y", ["x"])
    assert fit.rows == 100
    assert [math.exp(c) for c in fit.coefficients] == pytest.approx([3.0, (20 / 40) / (30 / 10)], rel=1e-6)


def test_no_finite_maximum(spark):
    rows = spark.range(40).select(F.col("id").cast("double").alias("x"), F.lit(1.0).alias("same"), (F.col("id") > 20).alias("y"))
    assert fit_logistic(rows, "y", ["x"]).coefficients is None
    assert fit_logistic(rows, "y", ["same"]).coefficients is None
    assert fit_logistic(rows.limit(0), "y", ["x"]) == (None, 0)
