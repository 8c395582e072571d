"""The file job on a folder of made-up record files, written and read back."""

import json
import os
import tempfile

from admitlake.plans.record_files import standardize_record_files

FILES = {
    "1.json": b'{"rows": [{"program": "physics, northfield university", "gpa": 3.50, "odd key": [1, {"a": "\\u00e9"}], "ok": true},'
              b' 7, {"program": null, "llm-generated-program": "old", "note": null}]}',
    "2.jsonl": b'\xef\xbb\xbf{"program": "physics, northfield university", "program": "History", "x": "a\\"b\\n"}\n\nnot json\r\n{"n": 1e3}\n',
    "3.json": '{"program": "Phýsics"}'.encode("latin-1"),
    "4.json": b"",
    "5.json": b"null",
}


def run(spark, programs="Physics\n  \n"):
    base = tempfile.mkdtemp(prefix="record-files-")
    os.mkdir(f"{base}/records")
    for name, content in {f"records/{n}": c for n, c in FILES.items()}.items():
        with open(f"{base}/{name}", "wb") as file:
            file.write(content)
    if programs is not None:
        with open(f"{base}/programs.txt", "w", encoding="utf-8") as file:
            file.write(programs)
    rows = standardize_record_files(spark, f"{base}/records", f"{base}/missing.txt", f"{base}/programs.txt", f"{base}/out").collect()
    lines = spark.read.text(f"{base}/out").collect()
    return rows, sorted((r.file_id, r.value) for r in lines)


def test_records_come_back_with_names(spark):
    rows, lines = run(spark)
    got = {}
    for r in rows:
        assert r.key not in got.setdefault((r.file_id, r.pos), {})
        got[r.file_id, r.pos][r.key] = r.value
    nested = json.loads(got[1, 0].pop("odd key"))
    assert nested == [1, {"a": "é"}]
    names = lambda program, university: {"llm-generated-program": program, "llm-generated-university": university}
    assert got == {
        (1, 0): {"program": "physics, northfield university", "gpa": "3.50", "ok": "true", **names("Physics", "Northfield University")},
        (1, 1): {"program": None, "note": None, **names("", "Unknown")},
        (2, 0): {"program": "History", "x": 'a"b\n', **names("History", "Unknown")},
        (2, 1): {"n": "1e3", **names("", "Unknown")},
        (3, 0): {"program": "Phýsics", **names("Physics", "Unknown")},
    }
    written = [(file_id, json.loads(line)) for file_id, line in lines]
    assert len(written) == len(got)
    assert {"program": "physics, northfield university", "gpa": 3.5, "odd key": nested, "ok": True,
            **names("Physics", "Northfield University")} in [r for f, r in written if f == 1]
    assert '"gpa": 3.50' in "".join(line for _, line in lines)


def test_missing_dictionaries_count_as_empty(spark):
    rows, _ = run(spark, programs=None)
    assert [r.value for r in rows if (r.file_id, r.key) == (3, "llm-generated-program")] == ["Phýsics"]
