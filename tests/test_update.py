"""The update job against a plain walk over the current records, and its replay."""

import os
import re

import pytest

from admitlake.operators.exports import DECIMAL_TEXT
from admitlake.operators.extract import extract_applicants
from admitlake.operators.history import FACTS
from admitlake.plans.update import update_changed
from admitlake.schemas import SCORE_COLUMNS
from admitlake.session import fresh_path
from admitlake.sources import applicants_table
from admitlake.sources.tables import read_table
from name_lookup import standard_names


def result_number(url):
    found = re.match(r"[0-9]+", (url or "").partition("/result/")[2])
    return found and int(found[0])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_update_and_replay(spark, data_dir, scale):
    pages, stored, universities, programs = (read_table(spark, os.path.join(data_dir, scale), name) for name in (
        "survey_pages", "applicants", "university_names", "program_names"))
    current = {}
    for r in sorted(extract_applicants(pages, keep=["fetched_at"]).collect(), key=lambda r: (r.fetched_at, r.fetch_id, r.head_pos)):
        current[result_number(r.url)] = r
    current.pop(None, None)
    before, want = [r.asDict() for r in stored.collect()], []
    for row in before:
        shown, new = current.get(result_number(row["url"])), dict(row)
        for c in FACTS if shown else ():
            value = shown[c]
            if c in SCORE_COLUMNS:
                value = float(value) if value is not None and re.fullmatch(DECIMAL_TEXT[1:-1], value) else None
            new[c] = row[c] if value is None else value
        want.append(new)
    names = standard_names(spark, {n["program"] for n, o in zip(want, before) if n["program"] != o["program"]}, universities, programs)
    for new, old in zip(want, before):
        if new["program"] != old["program"]:
            new["llm_generated_program"], new["llm_generated_university"] = names[new["program"]]
    path = fresh_path(spark, "updated")
    changed = update_changed(pages, stored, universities, programs, path)
    in_order = lambda rows: sorted(map(repr, rows))
    assert in_order(r.asDict() for r in changed.collect()) == in_order(n for n, o in zip(want, before) if repr(n) != repr(o))
    updated = applicants_table.read_table(spark, path)
    assert in_order(r.asDict() for r in updated.collect()) == in_order(want)
    assert any(repr(n) != repr(o) for n, o in zip(want, before))
    assert update_changed(pages, updated, universities, programs, fresh_path(spark, "updated")).count() == 0
