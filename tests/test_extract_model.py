"""Extraction over the stored pages against a plain-Python statement of the rules."""

import os
import re
from html.parser import HTMLParser

import pytest

from admitlake.operators import extract as X
from admitlake.sources.tables import read_table

VOID = set("area base br col embed hr img input keygen link meta param source track wbr".split())
PREFIX = "https://results.example"


class Node:
    def __init__(self, tag, attrs, start, inner_start, parent):
        self.tag, self.attrs, self.parent = tag, dict(attrs), parent
        self.start, self.inner_start, self.inner_end = start, inner_start, None
        self.children, self.texts = [], []

    def descendants(self):
        for c in self.children:
            yield c
            yield from c.descendants()

    def classes(self):
        return (self.attrs.get("class") or "").split()

    def text(self):
        return "".join(t.strip() for t in self.texts) or None

    def content(self, src):
        return None if self.children else src[self.inner_start:self.inner_end]


class Tree(HTMLParser):
    """A lenient tree: an end tag closes the latest open element of its name and those above it."""

    def __init__(self, src):
        super().__init__(convert_charrefs=True)
        self.src = src
        starts = [0] + [m.end() for m in re.finditer("\n", src)]
        self.position = lambda: starts[self.getpos()[0] - 1] + self.getpos()[1]
        self.root = Node("#root", [], 0, 0, None)
        self.stack = [self.root]
        self.all = []

    def handle_starttag(self, tag, attrs):
        start = self.position()
        node = Node(tag, attrs, start, start + len(self.get_starttag_text()), self.stack[-1])
        self.stack[-1].children.append(node)
        self.all.append(node)
        if tag in VOID:
            node.inner_end = node.inner_start
        else:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.stack[-1].inner_end = self.stack[-1].inner_start
            self.stack.pop()

    def handle_endtag(self, tag):
        names = [n.tag for n in self.stack]
        if tag not in names[1:]:
            return
        at = self.position()
        while True:
            node = self.stack.pop()
            node.inner_end = at
            if node.tag == tag:
                break

    def handle_data(self, data):
        if any(n.tag in ("script", "style") for n in self.stack):
            return
        for n in self.stack[1:]:
            n.texts.append(data)

    def finish(self):
        self.close()
        while len(self.stack) > 1:
            self.stack.pop().inner_end = len(self.src)
        return self


def _first(nodes, pred):
    return next((n for n in nodes if pred(n)), None)


DECISION = re.compile(r"(Accepted|Rejected) on[A-Za-z0-9 ,]*")
TERM = re.compile(r"(Spring|Summer|Fall|Winter)\s+\d{4}")


def model_page(html):
    """Records of one page: (head_pos, detail_pos, comment_pos, fields) per head row."""
    tree = Tree(html)
    tree.feed(html)
    tree.finish()
    rows = [n for n in tree.all if n.tag == "tr"]
    cells = [[d for d in r.descendants() if d.tag == "td"] for r in rows]
    heads, run = [], -1
    for i, cs in enumerate(cells):
        run = run + 1 if len(cs) >= 5 else -1
        if run >= 0 and run % 2 == 0:
            heads.append(i)
    out = []
    for h in heads:
        cs = cells[h]
        inside = [list(c.descendants()) for c in cs]
        uni = _first(inside[0], lambda n: n.tag == "div" and " ".join(n.classes()) == X.UNIVERSITY_CLASS)
        prog = _first(inside[1], lambda n: n.tag == "span")
        box = _first(inside[1], lambda n: n.tag == "div" and X.PROGRAM_BOX_CLASS in n.classes())
        deg = _first(list(box.descendants()) if box else [],
                     lambda n: n.tag == "span" and X.DEGREE_CLASS in n.classes())
        link = _first(inside[4], lambda n: n.tag == "a" and "/result/" in (n.attrs.get("href") or ""))
        status = _first(inside[3], lambda n: n.tag == "div" and n.content(html) is not None
                        and DECISION.fullmatch(n.content(html).strip()))
        program, university = (prog.text() if prog else None), (uni.text() if uni else None)
        fields = {
            "program": ", ".join(x for x in (program, university) if x) or None,
            "degree": deg.text() if deg else None,
            "date_added": cs[2].text(),
            "url": PREFIX + link.attrs["href"] if link else None,
            "status": status.content(html).strip() if status else None,
        }
        d = h + 1 if h + 1 < len(rows) else None
        detail_cells = cells[d] if d is not None else []
        badge = dict.fromkeys(["term", "us_or_international", "gre", "gre_v", "gre_aw", "gpa"])
        comment = None
        if detail_cells:
            cell_html = ", ".join(html[c.start:_outer_end(html, c)] for c in detail_cells)
            m = TERM.search(cell_html)
            badge["term"] = m.group(0) if m else None
            divs = [n for c in detail_cells for n in c.descendants()
                    if n.tag == "div" and n.content(html) is not None]
            seen = set()
            # A div inside a nested cell is listed once, in document order.
            divs = [n for n in divs if not (id(n) in seen or seen.add(id(n)))]
            for key, pattern in (("gre", r"GRE (\d+)"), ("gre_v", r"GRE V (\d+)"),
                                 ("gre_aw", r"GRE AW ([\d.]+)"), ("gpa", r"GPA ([\d.]+)")):
                hit = _first(divs, lambda n: re.fullmatch(pattern, n.content(html).strip()))
                badge[key] = re.fullmatch(pattern, hit.content(html).strip()).group(1) if hit else None
            origin = _first(divs, lambda n: n.content(html).strip() in ("International", "American"))
            badge["us_or_international"] = origin.content(html).strip() if origin else None
            c = h + 2 if h + 2 < len(rows) else None
            if c is not None:
                p = _first(list(rows[c].descendants()),
                           lambda n: n.tag == "p" and " ".join(n.classes()) == X.COMMENT_CLASS
                           and n.content(html) is not None)
                comment = p.content(html).strip() if p else None
        fields.update(badge)
        fields["comments"] = comment
        fields["_parts"] = (university, program)
        out.append((h, d, h + 2 if h + 2 < len(rows) else None, fields))
    return out


def _outer_end(html, node):
    end = html.find(">", node.inner_end)
    return len(html) if end < 0 or node.inner_end >= len(html) else end + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_extraction_matches_model(spark, data_dir, scale):
    pages = read_table(spark, os.path.join(data_dir, scale), "survey_pages")
    got = {(r.fetch_id, r.head_pos): r.asDict() for r in X.extract_applicants(pages).collect()}
    pairs = {(r.fetch_id, r.head_pos): (r.detail_pos, r.comment_pos)
             for r in X.assemble_records(pages).collect()}
    want = {}
    for p in pages.select("fetch_id", "html").collect():
        for h, d, c, fields in model_page(p.html):
            want[(p.fetch_id, h)] = (d, c, fields)
    assert set(got) == set(want)
    assert pairs == {k: v[:2] for k, v in want.items()}
    for k, (_d, _c, fields) in want.items():
        assert {f: got[k][f] for f in fields if f != "_parts"} == {f: v for f, v in fields.items() if f != "_parts"}, k
    header = {(r.fetch_id, r.head_pos): tuple(r)[2:] for r in X.extract_header_fields(pages).collect()}
    assert header == {k: (*f["_parts"], f["degree"], f["date_added"], f["url"]) for k, (_d, _c, f) in want.items()}
    decision = {(r.fetch_id, r.head_pos): r.status for r in X.extract_decision(pages).collect()}
    assert decision == {k: f["status"] for k, (_d, _c, f) in want.items()}
    badge_cols = ("term", "us_or_international", "gre", "gre_v", "gre_aw", "gpa")
    badges = {(r.fetch_id, r.head_pos): tuple(r)[2:] for r in X.extract_badges(pages).collect()}
    assert badges == {k: tuple(f[c] for c in badge_cols) for k, (_d, _c, f) in want.items()}
    comments = {(r.fetch_id, r.head_pos): r.comments for r in X.extract_comment(pages).collect()}
    assert comments == {k: f["comments"] for k, (_d, _c, f) in want.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rows_and_record_counts_match_model(spark, data_dir, scale):
    pages = read_table(spark, os.path.join(data_dir, scale), "survey_pages")
    want_rows, want_records = set(), {}
    for p in pages.select("fetch_id", "crawl_id", "html").collect():
        tree = Tree(p.html)
        tree.feed(p.html)
        tree.finish()
        rows = [n for n in tree.all if n.tag == "tr"]
        want_rows |= {(p.fetch_id, i, sum(1 for d in r.descendants() if d.tag == "td")) for i, r in enumerate(rows)}
        want_records[p.crawl_id] = want_records.get(p.crawl_id, 0) + len(model_page(p.html))
    assert {tuple(r) for r in X.page_table_rows(pages).collect()} == want_rows
    assert {r.crawl_id: r.records for r in X.crawl_summary(pages).collect()} == want_records


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_full_crawl_enrich_matches_model(spark, data_dir, scale):
    import tempfile

    from admitlake.plans import refresh as jobs
    from name_lookup import standard_names
    folder = os.path.join(data_dir, scale)
    pages = read_table(spark, folder, "survey_pages")
    unis, progs = read_table(spark, folder, "university_names"), read_table(spark, folder, "program_names")
    out = jobs.full_crawl_enrich(spark, pages, unis, progs, os.path.join(tempfile.mkdtemp(prefix="enrich-"), "o"))
    got = {(r.fetch_id, r.head_pos): r.asDict() for r in out.collect()}
    want = {}
    for p in pages.select("fetch_id", "html").collect():
        for h, _d, _c, f in model_page(p.html):
            want[(p.fetch_id, h)] = {c: v for c, v in f.items() if c != "_parts"}
    names = standard_names(spark, [f["program"] or "" for f in want.values()], unis, progs)
    for f in want.values():
        f["llm_generated_program"], f["llm_generated_university"] = names[f["program"] or ""]
    assert set(got) == set(want)
    for k, f in want.items():
        assert {c: got[k][c] for c in f} == f, k
