"""Typed columns by hand-worked cases, and the comparison with exported files against plain sets."""

import math
import os
from datetime import date

import pytest
from admitlake.operators.typed import typed_applicants
from admitlake.schemas import APPLICANTS
from admitlake.sources.tables import read_table


def applicant(key, **values):
    return tuple(key if f.name == "p_id" else values.get(f.name) for f in APPLICANTS.fields)


@pytest.mark.parametrize("added,status,want", [
    ("March 3, 2025", "Accepted on 3 Mar", (date(2025, 3, 3), "Accepted", date(2025, 3, 3))),
    ("2025-03-03", "rejected ON 4 mar", (date(2025, 3, 3), "Rejected", date(2024, 3, 4))),
    (" march 3, 2025\n", "Wait listed on 29 Feb", (date(2025, 3, 3), "Wait listed", date(2024, 2, 29))),
    ("January 5, 1904", "Other on 29 Feb", (date(1904, 1, 5), "Other", date(1896, 2, 29))),
    ("2025-02-30", "Interview on 1 Jan", (None, "Interview", None)),
    ("Mar 3, 2025", "Accepted via email on 3 Mar", (None, "Accepted", None)),
    ("2025-03-03", "Accepted on 31 Feb", (date(2025, 3, 3), "Accepted", None)),
    ("2025-03-03", "Accepted on 3 Mars", (date(2025, 3, 3), "Accepted", None)),
    ("0000-01-01", "on 3 Mar", (None, None, None)), (None, None, (None, None, None))])
def test_dates_and_decisions(spark, added, status, want):
    rows = spark.createDataFrame([applicant(1, date_added=added, status=status)], APPLICANTS)
    got = typed_applicants(rows).first()
    assert (got.added_on, got.decision, got.decided_on) == want


def test_terms_and_scales(spark):
    rows = [applicant(1, term="fall 2025 ", gpa=5.0, gre=130.0, gre_v=170.0, gre_aw=0.0),
            applicant(2, term="Fall 25", gpa=5.1, gre=340.0, gre_v=129.0, gre_aw=6.5),
            applicant(3, term="Autumn 2025", gpa=math.nan, gre=200.0, gre_v=math.inf, gre_aw=-1.0)]
    got = [tuple(r)[4:] for r in typed_applicants(spark.createDataFrame(rows, APPLICANTS)).orderBy("p_id").collect()]
    assert got == [("Fall", 2025, 5.0, 130.0, None, 170.0, 0.0), (None, None, None, None, 340.0, None, None), (None,) * 7]
