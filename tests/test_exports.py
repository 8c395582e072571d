"""Exported record files: layouts, encodings, key sets, checks and keyed loads."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from admitlake.operators import exports as E

# Made-up records in the two key sets.
STANDARD = {"program": "Physics, Northfield University", "comments": "ok", "date_added": "March 3, 2025",
            "url": "https://results.example/result/1", "status": "Accepted on 1 Mar", "Term": "Fall 2025",
            "US/International": "American", "Degree": "Masters", "gpa": 3.8, "gre": 320, "gre_v": 160,
            "gre_aw": 4.5, "llm-generated-program": "Physics", "llm-generated-university": "Northfield University"}
MASTER = {"program": "Law, Eastfield College", "comments": None, "date_added": "May 1, 2024",
          "url": "https://results.example/result/2", "status": "Rejected on 2 May", "semester": "Fall 2024",
          "applicant_type": "International", "degree": "JD", "gpa": "3.50", "gre_total": " 310 ",
          "gre_verbal": None, "gre_aw": "4", "llm-generated-program": "Law",
          "llm-generated-university": "Eastfield College"}


def _files(spark, contents):
    rows = [(i, f"batch_{i}_0.json", c if isinstance(c, bytes) else c.encode("utf-8"))
            for i, c in enumerate(contents, 1)]
    return (spark.createDataFrame(rows, "file_id bigint, file_name string, content binary")
            .withColumn("modified_at", F.lit("2026-07-01 00:00:00").cast("timestamp_ntz")))


def _dump(x):
    return json.dumps(x, ensure_ascii=False)


def test_reader_cases(spark):
    files = _files(spark, [
        _dump({"rows": [{"name": "a", "value": 1}]}),
        _dump({"name": "a", "value": 1}) + "\n" + _dump({"name": "b", "value": 2}),
        _dump({"name": "a", "value": 1}) + "\n{not json\n\n" + _dump({"name": "b", "value": 2}) + "\r\n",
        "﻿" + _dump([{"program": "Ärt"}, 5, {"program": None, "url": 7}]),
        _dump([{"program": "Ünï"}]).encode("latin-1"),
        "null", "", _dump({"other": [1]}),
        _dump([[{"program": "p1"}, {"program": "p2"}], [], [3, {"url": "u"}]]),
    ])
    docs = {(r.file_id, r.pos): (r.n_keys, r.program, r.url) for r in E.read_json_records(files).collect()}
    assert docs == {(1, 0): (2, None, None), (4, 0): (1, "Ärt", None), (4, 2): (2, None, None),
                    (5, 0): (1, "Ünï", None)}
    lines = {(r.file_id, r.line_no) for r in E.read_jsonl_records(files).collect()}
    assert {(2, 1), (2, 2), (3, 1), (3, 4)} <= lines and (3, 2) not in lines
    enc = {r.file_id: (r.encoding, r.text) for r in E.read_records_any_encoding(files).collect()}
    assert enc[5] == ("ISO-8859-1", '[{"program": "Ünï"}]') and enc[4][1].startswith("[{")
    assert enc[7] == ("UTF-8", "")
    flat = {(r.file_id, r.group_pos, r.pos): r.program for r in E.flatten_page_records(files).collect()}
    assert flat == {(9, 0, 0): "p1", (9, 0, 1): "p2", (9, 2, 1): None}


def test_texts_that_are_not_exactly_one_value(spark):
    files = _files(spark, [
        "null",
        '[{"program": "a"}]]',
        '{"program": "a"}]\n{"program": "b"}',
        '[{"program": "good"}, {"program": "first", "program": "last"}]',
        '{"program": "first", "program": "last"}\n{"program": "b"}'])
    assert [(r.file_id, r.pos, r.n_keys, r.program) for r in E.read_json_records(files).orderBy("file_id", "pos").collect()] == [
        (4, 0, 1, "good"), (4, 1, 1, "last")]
    lines = E.read_jsonl_records(files).where("file_id != 4").orderBy("file_id", "line_no").collect()
    assert [(r.file_id, r.line_no, r.program) for r in lines] == [(3, 2, "b"), (5, 1, "last"), (5, 2, "b")]
    problems = {(r.file_id, r.reason, r.line_no) for r in E.quarantine(files).where("reason != 'missing_key'").collect()}
    assert problems == {(1, "no_records", None), (2, "malformed_line", 1), (2, "no_records", None), (3, "malformed_line", 1)}


def test_key_sets_checks_and_quarantine(spark):
    bad = dict(STANDARD, gpa="3.5.1")
    missing = {k: v for k, v in STANDARD.items() if k != "gre_aw"}
    files = _files(spark, [
        _dump({"rows": [STANDARD, MASTER]}),
        _dump(bad) + "\n" + "{'single': 1}\n" + _dump(missing) + "\n",
        "[]",
    ])
    std = {(r.file_id, r.pos): r for r in E.conform_standard(files).collect()}
    mst = {(r.file_id, r.pos): r for r in E.conform_master_copy(files).collect()}
    assert set(std) == {(1, 0), (2, 0), (2, 1)} and set(mst) == {(1, 1)}
    assert (std[(1, 0)].term, std[(1, 0)].gpa, std[(1, 0)].gre) == ("Fall 2025", "3.8", "320")
    assert (mst[(1, 1)].term, mst[(1, 1)].us_or_international, mst[(1, 1)].gre, mst[(1, 1)].comments) == (
        "Fall 2024", "International", " 310 ", None)
    checks = {(r.file_id, r.pos): r for r in E.coerce_and_check(files).collect()}
    assert checks[(1, 0)].accepted and checks[(1, 0)].gpa == 3.8 and checks[(1, 0)].gre == 320.0
    assert checks[(1, 1)].accepted and checks[(1, 1)].gre == 310.0 and checks[(1, 1)].gre_v is None
    assert checks[(2, 0)].reason == "bad_score" and checks[(2, 0)].gpa is None
    assert checks[(2, 1)].reason == "missing_key"
    problems = sorted((r.file_id, r.reason, r.pos, r.line_no) for r in E.quarantine(files).collect())
    assert problems == [(2, "bad_score", 0, None), (2, "malformed_line", None, 2),
                        (2, "missing_key", 1, None), (3, "no_records", None, None)]


def test_batch_keys_follow_file_and_position_order(spark, data_dir):
    from admitlake.sources.tables import read_table
    files = read_table(spark, os.path.join(data_dir, "sf0.01"), "export_files")
    got = [(r.file_id, r.pos, r.p_id) for r in E.accepted_batch(files, 7, on_reject="skip").collect()]
    ordered = sorted((f, p) for f, p, _k in got)
    assert sorted(got, key=lambda x: x[2]) == [(f, p, 7 + i) for i, (f, p) in enumerate(ordered)]
    accepted = E.coerce_and_check(files).where("accepted").count()
    assert len(got) == accepted


def _strict_loads(text):
    def no_constants(name):
        raise ValueError(name)

    return json.loads(text, parse_float=str, parse_int=str, parse_constant=no_constants)


def _try_loads(text):
    try:
        return True, _strict_loads(text)
    except (ValueError, RecursionError):
        return False, None


def model_records(content: bytes):
    """The record rules in plain Python: decoding, layout choice and object records."""
    try:
        text = content.decode("utf-8")
        text = text[1:] if text.startswith("﻿") else text
    except UnicodeDecodeError:
        text = content.decode("latin-1")
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in text.split("\n")]
    firsts = [ln.strip() for ln in lines if ln.strip()]
    first_ok, first = _try_loads(firsts[0]) if firsts else (False, None)
    first_is_record = first_ok and isinstance(first, dict) and "rows" not in first
    doc_ok, doc = _try_loads(text) if text.strip() else (False, None)
    if first_is_record or not doc_ok:
        out = []
        for ln in lines:
            ok, v = _try_loads(ln.strip()) if ln.strip() else (False, None)
            if ok and isinstance(v, dict):
                out.append(v)
        return out
    if isinstance(doc, list):
        return [v for v in doc if isinstance(v, dict)]
    if isinstance(doc, dict) and isinstance(doc.get("rows"), list):
        return [v for v in doc["rows"] if isinstance(v, dict)]
    return []


def _as_text(v):
    return None if v is None else v if isinstance(v, str) else json.dumps(v) if not isinstance(v, bool) else str(v).lower()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_conform_matches_python_model(spark, data_dir, scale):
    from admitlake.schemas import MASTER_KEYS, MASTER_MARKERS, STANDARD_KEYS
    from admitlake.sources.tables import read_table
    files = read_table(spark, os.path.join(data_dir, scale), "export_files")
    want, positions = {}, set()
    for f in files.select("file_id", "content").collect():
        for pos, rec in enumerate(model_records(bytes(f.content))):
            positions.add((f.file_id, pos))
            master = any(k in rec for k in MASTER_MARKERS)
            keys = MASTER_KEYS if master else STANDARD_KEYS
            row = {col: rec.get(src) for src, col in keys.items()}
            if any(isinstance(v, (dict, list, bool)) for v in row.values()):
                continue
            want[(f.file_id, pos)] = (master, {c: _as_text(v) for c, v in row.items()})
    got = {}
    for master, df in ((False, E.conform_standard(files)), (True, E.conform_master_copy(files))):
        for r in df.collect():
            got[(r.file_id, r.pos)] = (master, {c: r[c] for c in r.asDict() if c not in ("file_id", "pos")})
    assert set(got) == positions
    for k, v in want.items():
        assert got[k] == v, k
