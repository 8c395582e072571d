"""Result histories: a result that changes back, and all stored pages against a plain walk over their records."""

import os
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from admitlake.operators.extract import extract_applicants
from admitlake.operators.history import FACTS, result_versions
from admitlake.plans.history import result_history
from admitlake.sources.tables import read_table

START = datetime(2026, 7, 1, 9)


def test_result_that_changes_back_has_three_versions(spark):
    """Result 5 shows "open", "closed" and "open" again, over midnight; NULL is a value like any other."""
    states = ["open", "open", None, None, "closed", "closed", "open"]
    rows = [(5, START + timedelta(hours=6 * i), i, 0, (s,)) for i, s in enumerate(states)] + [(6, START, 99, 1, (None,))]
    seen = spark.createDataFrame(rows, "result_id bigint, fetched_at timestamp_ntz, fetch_id bigint, head_pos int, facts struct<status:string>")
    for slices in (None, F.lit(0), F.col("fetch_id")):
        got = sorted(tuple(r) for r in result_versions(seen, slices).collect())
        hour = lambda n: START + timedelta(hours=6 * n)
        assert got == [(5, 1, hour(0), hour(1), 2, False, "open"), (5, 2, hour(2), hour(3), 2, False, None),
                       (5, 3, hour(4), hour(5), 2, False, "closed"), (5, 4, hour(6), hour(6), 1, True, "open"),
                       (6, 1, START, START, 1, True, None)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_of_stored_pages(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    records = extract_applicants(read_table(spark, folder, "survey_pages"), keep=["fetched_at"]).collect()
    number = lambda url: (url or "").partition("/result/")[2].split("#")[0].split("?")[0].strip("/")
    known = sorted((r for r in records if number(r.url).isdigit()), key=lambda r: (int(number(r.url)), r.fetched_at, r.fetch_id, r.head_pos))
    want = []
    for result, seen in groupby(known, key=lambda r: int(number(r.url))):
        runs = [list(run) for _, run in groupby(seen, key=lambda r: [r[f] for f in FACTS])]
        want += [(result, i, run[0].fetched_at, run[-1].fetched_at, len(run), i == len(runs), *[run[0][f] for f in FACTS])
                 for i, run in enumerate(runs, 1)]
    got = sorted((tuple(r) for r in result_history(spark, folder).collect()), key=lambda r: r[:2])
    assert got == want
    assert any(version > 1 for _, version, *_ in got)
