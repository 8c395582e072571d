"""Jobs against plain-Python statements of their rules, over the stored tables."""

import os
import re
from difflib import SequenceMatcher

import pytest

from admitlake.operators import exports as E
from admitlake.operators import standardize as S
from admitlake.sources.tables import read_table
from name_lookup import conformed, standard_names
from test_exports import _try_loads, model_records
from test_standardize import title_model


def dictionary_of(df):
    return {n.strip() for n in (r.name for r in df.select("name").collect()) if n.strip()}


def best(name, candidates, cutoff):
    """Closest candidate at or above cutoff, ties to the greatest string; no junk heuristic."""
    top = None
    for c in candidates:
        m = SequenceMatcher(None, c, name, autojunk=False)
        if m.real_quick_ratio() >= cutoff and m.quick_ratio() >= cutoff:
            score = m.ratio()
            if score >= cutoff and (top is None or (score, c) > top):
                top = (score, c)
    return None if top is None else top[1]


def uni_title(s):
    return re.sub(r"\bOf\b", "of", title_model(s))


def plain_names(names, title):
    """Dictionary names that title case leaves alone and that no separator cuts."""
    return sorted(n for n in names if title(n) == n and not re.search(r",| at | @ |\s\s", n))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_texts_built_from_dictionary_names_give_them_back(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    unis, progs = read_table(spark, folder, "university_names"), read_table(spark, folder, "program_names")
    universities, programs = plain_names(dictionary_of(unis), uni_title), plain_names(dictionary_of(progs), title_model)
    want = {}
    for i, university in enumerate(universities):
        program = programs[i % len(programs)]
        for text in (f"{program}, {university}", f" {program.lower()} @ {university},", f"{program.upper()}  at {university.lower()}"):
            want[text] = (program, university)
    want |= {program: (program, "Unknown") for program in programs}
    assert len(want) > 1000
    assert standard_names(spark, want, unis, progs) == want


DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
SCORES = {False: ["gpa", "gre", "gre_v", "gre_aw"], True: ["gpa", "gre_total", "gre_verbal", "gre_aw"]}


def check_model(rec):
    from admitlake.schemas import MASTER_KEYS, MASTER_MARKERS, STANDARD_KEYS
    master = any(k in rec for k in MASTER_MARKERS)
    keys = MASTER_KEYS if master else STANDARD_KEYS
    if any(k not in rec for k in keys):
        return "missing_key", [None] * 4
    values = []
    for k in SCORES[master]:
        v = rec[k]
        if v is None:
            values.append(None)
        elif isinstance(v, str) and DECIMAL.fullmatch(v.strip()):
            values.append(float(v))
        else:
            return "bad_score", [None] * 4
    return None, values


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_score_checks_match_model(spark, data_dir, scale):
    files = read_table(spark, os.path.join(data_dir, scale), "export_files")
    got = {(r.file_id, r.pos): (r.reason, [r.gpa, r.gre, r.gre_v, r.gre_aw])
           for r in E.coerce_and_check(files).collect()}
    want = {}
    for f in files.select("file_id", "content").collect():
        for pos, rec in enumerate(model_records(bytes(f.content))):
            want[(f.file_id, pos)] = check_model(rec)
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0], k
        assert got[k][1] == pytest.approx(want[k][1]), k


def _decode(content):
    try:
        text = content.decode("utf-8")
        return text[1:] if text.startswith("﻿") else text
    except UnicodeDecodeError:
        return content.decode("latin-1")


def _text_or_none(v):
    return v if isinstance(v, str) else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_file_readers_match_model(spark, data_dir, scale):
    files = read_table(spark, os.path.join(data_dir, scale), "export_files")
    want_doc, want_lines, want_groups = set(), set(), set()
    for f in files.select("file_id", "content").collect():
        text = _decode(bytes(f.content))
        ok, doc = _try_loads(text) if text.strip() else (False, None)
        elements = doc if ok and isinstance(doc, list) else (
            doc["rows"] if ok and isinstance(doc, dict) and isinstance(doc.get("rows"), list) else [])
        for pos, v in enumerate(elements):
            if isinstance(v, dict):
                want_doc.add((f.file_id, pos, len(v), _text_or_none(v.get("program")), _text_or_none(v.get("url"))))
        for no, line in enumerate(text.split("\n"), 1):
            line = line[:-1] if line.endswith("\r") else line
            ok_line, v = _try_loads(line.strip()) if line.strip() else (False, None)
            if ok_line and isinstance(v, dict):
                want_lines.add((f.file_id, no, len(v), _text_or_none(v.get("program")), _text_or_none(v.get("url"))))
        if ok and isinstance(doc, list) and any(isinstance(g, list) for g in doc):
            for gpos, group in enumerate(doc):
                if isinstance(group, list):
                    for pos, v in enumerate(group):
                        if isinstance(v, dict):
                            want_groups.add((f.file_id, gpos, pos, _text_or_none(v.get("program")),
                                             _text_or_none(v.get("url"))))
    assert {tuple(r) for r in E.read_json_records(files).collect()} == want_doc
    assert {tuple(r) for r in E.read_jsonl_records(files).collect()} == want_lines
    assert {tuple(r) for r in E.flatten_page_records(files).collect()} == want_groups


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_links_match_model(spark, data_dir, scale):
    from html.parser import HTMLParser

    from admitlake.operators import incremental as I

    class Links(HTMLParser):
        def __init__(self):
            super().__init__(convert_charrefs=False)
            self.ids = set()

        def handle_starttag(self, tag, attrs):
            href = dict(attrs).get("href") if tag == "a" else None
            if href and "/result/" in href:
                last = href.rsplit("/", 1)[-1]
                if last.isascii() and last.isdigit():
                    self.ids.add(int(last))

    pages = read_table(spark, os.path.join(data_dir, scale), "survey_pages")
    want = set()
    for p in pages.select("fetch_id", "html").collect():
        parser = Links()
        parser.feed(p.html)
        parser.close()
        want |= {(p.fetch_id, i) for i in parser.ids}
    assert {tuple(r) for r in I.page_result_ids(pages).collect()} == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dedupe_matches_model(spark, data_dir, scale):
    from admitlake.operators import incremental as I
    from admitlake.schemas import APPLICANT_COLUMNS
    apps = read_table(spark, os.path.join(data_dir, scale), "applicants")
    keep = {}
    for r in apps.collect():
        url = r.url or ""
        m = re.match(r"[0-9]+", url[url.index("/result/") + 8:]) if "/result/" in url else None
        key = ("id", int(m.group(0))) if m else ("facts", tuple(r[c] for c in APPLICANT_COLUMNS[1:]))
        keep[key] = min(keep.get(key, r.p_id), r.p_id)
    got = sorted(r.p_id for r in I.dedupe_applicants(apps).collect())
    assert got == sorted(keep.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_novelty_and_stale_walk_match_model(spark, data_dir, scale):
    from html.parser import HTMLParser

    from admitlake.operators import incremental as I

    class Links(HTMLParser):
        def __init__(self):
            super().__init__(convert_charrefs=False)
            self.ids = set()

        def handle_starttag(self, tag, attrs):
            href = dict(attrs).get("href") if tag == "a" else None
            if href and "/result/" in href:
                last = href.rsplit("/", 1)[-1]
                if last.isascii() and last.isdigit():
                    self.ids.add(int(last))

    folder = os.path.join(data_dir, scale)
    pages, apps = read_table(spark, folder, "survey_pages"), read_table(spark, folder, "applicants")
    known = set()
    for r in apps.select("url").collect():
        url = r.url or ""
        m = re.match(r"[0-9]+", url[url.index("/result/") + 8:]) if "/result/" in url else None
        if m:
            known.add(int(m.group(0)))
    novelty, new_pages, crawls = {}, {}, set()
    for p in pages.select("fetch_id", "crawl_id", "page", "html").collect():
        parser = Links()
        parser.feed(p.html)
        parser.close()
        new = parser.ids - known
        novelty[p.fetch_id] = (bool(new), len(parser.ids), len(new))
        crawls.add(p.crawl_id)
        if new:
            new_pages.setdefault(p.crawl_id, set()).add(p.page)
    got = {r.fetch_id: (r.has_new, r.total_ids, r.new_ids, r.html is not None)
           for r in I.page_novelty(pages, I.known_result_ids(apps)).collect()}
    assert got == {k: (*v, v[0]) for k, v in novelty.items()}

    def walk(new):
        kept, stale, p = [], 0, 1
        while stale < 5 and p <= max(new, default=0):
            kept, stale = (kept + [p], 0) if p in new else (kept, stale + 1)
            p += 1
        return kept

    want = {(c, p) for c in crawls for p in walk(new_pages.get(c, set()))}
    got_pages = {tuple(r) for r in I.select_pages_until_stale(pages, I.known_result_ids(apps)).collect()}
    assert got_pages == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_json_round_trip_keeps_every_value(spark, data_dir, scale):
    import math
    import tempfile

    from admitlake.schemas import APPLICANTS
    from admitlake.sources.sinks import write_json
    apps = read_table(spark, os.path.join(data_dir, scale), "applicants")
    path = os.path.join(tempfile.mkdtemp(prefix="json-"), "out")
    write_json(apps, path)
    write_json(apps, path)
    back = spark.read.schema(APPLICANTS).option("mode", "FAILFAST").json(path)

    def rows(df):
        return sorted((tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
                       for r in df.select(*APPLICANTS.fieldNames()).collect()), key=lambda t: t[0])
    assert rows(back) == rows(apps)
    import json
    for name in (f for f in os.listdir(path) if f.endswith(".json")):
        with open(os.path.join(path, name), encoding="utf-8") as fh:
            assert all(len(json.loads(line)) == 15 for line in fh if line.strip())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_crawl_summary_counts_match_model(spark, data_dir, scale):
    from datetime import timedelta

    from admitlake.operators import extract as X
    pages = read_table(spark, os.path.join(data_dir, scale), "survey_pages")
    by_crawl = {}
    for p in pages.select("crawl_id", "page", "fetched_at", "landed_at", "html").collect():
        c = by_crawl.setdefault(p.crawl_id, {"fetches": 0, "pages": {}, "late": 0, "no_table": 0})
        c["fetches"] += 1
        c["pages"][p.page] = c["pages"].get(p.page, 0) + 1
        c["late"] += p.landed_at > p.fetched_at + timedelta(hours=1)
        c["no_table"] += not re.search(r"<tr[\s>/]", re.sub(r"(?is)<!--.*?-->|<script\b.*?</script\s*>", "", p.html))
    got = {r.crawl_id: r for r in X.crawl_summary(pages).collect()}
    assert set(got) == set(by_crawl)
    for crawl, c in by_crawl.items():
        top = max(c["pages"])
        want = (c["fetches"], len(c["pages"]), top, len([n for n in range(1, top + 1) if n not in c["pages"]]),
                sum(1 for n in c["pages"].values() if n > 1), c["no_table"], c["late"])
        r = got[crawl]
        assert (r.fetches, r.pages, r.max_page, r.missing_pages, r.refetched_pages, r.pages_without_table,
                r.late_fetches) == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_name_jobs_match_model(spark, data_dir, scale):
    from admitlake.plans import standardize as jobs
    folder = os.path.join(data_dir, scale)
    apps = read_table(spark, folder, "applicants")
    universities = dictionary_of(read_table(spark, folder, "university_names"))
    programs = dictionary_of(read_table(spark, folder, "program_names"))

    got = {r.name: r.normalized for r in jobs.normalize_program(spark, folder).collect()}
    assert set(got) == {r[0] or "" for r in apps.select("llm_generated_program").distinct().collect()}
    assert all(got[n] == n for n in plain_names(programs, title_model) if n in got)

    got = {r.name: r.normalized for r in jobs.normalize_university(spark, folder).collect()}
    assert set(got) == {r[0] or "" for r in apps.select("llm_generated_university").distinct().collect()}
    assert all(got[n] == n for n in plain_names(universities, uni_title) if n in got)

    stored = [r[0] for r in apps.select("llm_generated_university").collect() if r[0] is not None]
    misses = {n for n in stored if n not in universities}
    got = {r.name: r.best_match for r in jobs.fuzzy_dictionary_match(spark, folder).collect()}
    assert got == {n: (best(n, universities, 0.86) if n else None) for n in misses}
    got = {r.llm_generated_university: (r.rows, r.suggestion)
           for r in jobs.unmatched_university_names(spark, folder).collect()}
    assert got == {n: (stored.count(n), best(n, universities, 0.86) if n else None) for n in misses}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refresh_matches_model(spark, data_dir, scale):
    import tempfile
    from html.parser import HTMLParser

    from admitlake.plans import refresh as jobs
    from admitlake.schemas import EXTRACTED_COLUMNS
    from admitlake.sources import applicants_table as A
    from test_extract_model import model_page

    class Links(HTMLParser):
        def __init__(self):
            super().__init__(convert_charrefs=False)
            self.ids = set()

        def handle_starttag(self, tag, attrs):
            href = dict(attrs).get("href") if tag == "a" else None
            if href and "/result/" in href:
                last = href.rsplit("/", 1)[-1]
                if last.isascii() and last.isdigit():
                    self.ids.add(int(last))

    def stored_id(url):
        url = url or ""
        m = re.match(r"[0-9]+", url[url.index("/result/") + 8:]) if "/result/" in url else None
        return int(m.group(0)) if m else None

    folder = os.path.join(data_dir, scale)
    apps, pages = read_table(spark, folder, "applicants"), read_table(spark, folder, "survey_pages")
    unis, progs = read_table(spark, folder, "university_names"), read_table(spark, folder, "program_names")
    stored = apps.collect()
    known = {i for i in (stored_id(r.url) for r in stored) if i is not None}
    stored_facts = {tuple(r[c] for c in EXTRACTED_COLUMNS) for r in stored if stored_id(r.url) is None}

    page_rows = pages.select("fetch_id", "crawl_id", "page", "html").collect()
    new_pages, crawls = {}, set()
    for p in page_rows:
        parser = Links()
        parser.feed(p.html)
        parser.close()
        crawls.add(p.crawl_id)
        if parser.ids - known:
            new_pages.setdefault(p.crawl_id, set()).add(p.page)
    kept = set()
    for c in crawls:
        stale, n, new = 0, 1, new_pages.get(c, set())
        while stale < 5 and n <= max(new, default=0):
            kept, stale = (kept | {(c, n)}, 0) if n in new else (kept, stale + 1)
            n += 1
    records = []
    for p in page_rows:
        if (p.crawl_id, p.page) in kept:
            for h, _d, _c, f in model_page(p.html):
                records.append(((p.crawl_id, p.page, p.fetch_id, h), f))
    want, taken, seen_facts = [], set(), set()
    for _order, f in sorted(records, key=lambda x: x[0]):
        if any(f[s] is not None and not DECIMAL.fullmatch(f[s]) for s in ("gpa", "gre", "gre_v", "gre_aw")):
            continue
        facts = tuple(float(f[c]) if c in ("gpa", "gre", "gre_v", "gre_aw") and f[c] is not None else f[c]
                      for c in EXTRACTED_COLUMNS)
        rid = stored_id(f["url"])
        if rid is not None:
            if rid in known or rid in taken:
                continue
            taken.add(rid)
        elif facts in stored_facts or facts in seen_facts:
            continue
        else:
            seen_facts.add(facts)
        want.append((facts, f["program"] or ""))
    names = standard_names(spark, [text for _, text in want], unis, progs)
    want = [facts + names[text] for facts, text in want]

    assert want, "the pages should hold results not yet stored"
    work = tempfile.mkdtemp(prefix="refresh-model-")
    table = os.path.join(work, "applicants")
    A.conformed(apps).write.parquet(table)
    before = max(r.p_id for r in stored)
    added = jobs.refresh(spark, pages, table, unis, progs, os.path.join(work, "q")).collect()
    keys = [r.p_id for r in added]
    assert len(set(keys)) == len(keys) and all(k > before for k in keys)
    got = [tuple(r[c] for c in EXTRACTED_COLUMNS) + (r.llm_generated_program, r.llm_generated_university)
           for r in added]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_encoding_reader_matches_model(spark, data_dir, scale):
    files = read_table(spark, os.path.join(data_dir, scale), "export_files")
    want = {}
    for f in files.select("file_id", "content").collect():
        try:
            text = bytes(f.content).decode("utf-8")
            want[f.file_id] = ("UTF-8", text[1:] if text.startswith("﻿") else text)
        except UnicodeDecodeError:
            want[f.file_id] = ("ISO-8859-1", bytes(f.content).decode("latin-1"))
    assert {r.file_id: (r.encoding, r.text) for r in E.read_records_any_encoding(files).collect()} == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_gpa_quartiles_are_group_values_near_their_ranks(spark, data_dir, scale):
    import bisect
    import math

    from admitlake.operators import reports as R
    apps = read_table(spark, os.path.join(data_dir, scale), "applicants")
    groups = {}
    for r in apps.select("degree", "status", "gpa").collect():
        if r.degree is None or r.gpa is None or math.isnan(r.gpa) or r.gpa > 5:
            continue
        low = (r.status or "").lower()
        cls = "Accepted" if "accepted" in low else "Rejected" if "rejected" in low else "Other"
        groups.setdefault((r.degree, cls), []).append(r.gpa)
    got = {(r.degree, r.admission_status): r for r in R.gpa_quantiles_by_degree(apps).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].n == n
        for q, v in ((0.25, got[key].q1), (0.5, got[key].median), (0.75, got[key].q3)):
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert lo < hi, (key, q, v)
            nearest = min(abs(r - q * n) for r in (lo, hi - 1, lo + 1, hi))
            assert nearest <= 0.01 * n + 1, (key, q, v)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_text_jobs_match_model(spark, data_dir, scale):
    from admitlake.plans import standardize as jobs
    folder = os.path.join(data_dir, scale)
    texts = {r[0] for r in read_table(spark, folder, "applicants").select("program").distinct().collect()}

    got = [r.program_text for r in jobs.split_program_university(spark, folder).collect()]
    assert sorted(got) == sorted({t or "" for t in texts})

    got = {r.name: (r.title, r.university_title) for r in jobs.title_case_names(spark, folder).collect()}
    assert got == {t: (title_model(t), uni_title(t)) for t in texts if t is not None}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_matches_model(spark, data_dir, scale):
    files = read_table(spark, os.path.join(data_dir, scale), "export_files")
    want = set()
    for f in files.select("file_id", "content").collect():
        text = _decode(bytes(f.content))
        lines = [ln[:-1] if ln.endswith("\r") else ln for ln in text.split("\n")]
        firsts = [ln.strip() for ln in lines if ln.strip()]
        first_ok, first = _try_loads(firsts[0]) if firsts else (False, None)
        doc_ok, _doc = _try_loads(text) if text.strip() else (False, None)
        if (first_ok and isinstance(first, dict) and "rows" not in first) or not doc_ok:
            for no, ln in enumerate(lines, 1):
                if ln.strip():
                    ok, v = _try_loads(ln.strip())
                    if not (ok and isinstance(v, dict)):
                        want.add((f.file_id, "malformed_line", None, no))
        records = model_records(bytes(f.content))
        if not records:
            want.add((f.file_id, "no_records", None, None))
        for pos, rec in enumerate(records):
            reason, _scores = check_model(rec)
            if reason:
                want.add((f.file_id, reason, pos, None))
    assert {tuple(r) for r in E.quarantine(files).collect()} == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_matches_model(spark, data_dir, scale):
    import tempfile

    from pyspark.sql import functions as F

    from admitlake.schemas import EXTRACTED_COLUMNS
    from admitlake.sources import applicants_table as A
    from admitlake.streaming.refresh_stream import run_refresh_stream
    from test_extract_model import model_page

    def stored_id(url):
        url = url or ""
        m = re.match(r"[0-9]+", url[url.index("/result/") + 8:]) if "/result/" in url else None
        return int(m.group(0)) if m else None

    folder = os.path.join(data_dir, scale)
    apps, pages = read_table(spark, folder, "applicants"), read_table(spark, folder, "survey_pages")
    unis, progs = read_table(spark, folder, "university_names"), read_table(spark, folder, "program_names")
    stored = apps.collect()
    known = {i for i in (stored_id(r.url) for r in stored) if i is not None}
    stored_facts = {tuple(r[c] for c in EXTRACTED_COLUMNS) for r in stored if stored_id(r.url) is None}
    records = []
    for p in pages.select("fetch_id", "landed_at", "html").collect():
        for h, _d, _c, f in model_page(p.html):
            records.append(((p.landed_at, p.fetch_id, h), f))
    want, taken, seen = [], set(), set()
    for _order, f in sorted(records, key=lambda x: x[0]):
        if any(f[s] is not None and not DECIMAL.fullmatch(f[s]) for s in ("gpa", "gre", "gre_v", "gre_aw")):
            continue
        facts = tuple(float(f[c]) if c in ("gpa", "gre", "gre_v", "gre_aw") and f[c] is not None else f[c]
                      for c in EXTRACTED_COLUMNS)
        rid = stored_id(f["url"])
        if rid is not None:
            if rid in known or rid in taken:
                continue
            taken.add(rid)
        elif facts in stored_facts or facts in seen:
            continue
        else:
            seen.add(facts)
        want.append((facts, f["program"] or ""))
    names = standard_names(spark, [text for _, text in want], unis, progs)
    want = [facts + names[text] for facts, text in want]

    work = tempfile.mkdtemp(prefix="stream-model-")
    table, landing = os.path.join(work, "applicants"), os.path.join(work, "landing")
    A.conformed(apps).write.parquet(table)
    cuts = sorted({r.landed_at for r in pages.select("landed_at").collect()})
    waves = [cuts[len(cuts) * i // 3] for i in range(1, 3)]
    bounds = [None] + waves + [None]
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("landed_at") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("landed_at") < F.lit(hi))
        pages.where(cond).coalesce(1).write.mode("append").parquet(landing)
    added = run_refresh_stream(spark, landing, table, unis, progs, checkpoint=os.path.join(work, "ckpt"),
                               quarantine_path=os.path.join(work, "q"), max_files_per_trigger=1).collect()
    got = [tuple(r[c] for c in EXTRACTED_COLUMNS) + (r.llm_generated_program, r.llm_generated_university)
           for r in added]
    assert sorted(got, key=repr) == sorted(want, key=repr)
