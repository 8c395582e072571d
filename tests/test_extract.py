"""Extraction: rendered result pages give back the rows they were rendered from."""

import pyarrow as pa

from admitlake.functions import html_rows
from admitlake.operators import extract as X
from admitlake.operators import incremental as I

HEADER = "<tr><th>School</th><th>Program</th><th>Added</th><th>Decision</th><th></th></tr>"


def head_row(uni, program, degree, date, decision, href):
    link = f'<a href="{href}">Open</a>' if href else ""
    return ("<tr>"
            f'<td><div class="tw-font-medium tw-text-gray-900 tw-text-sm">{uni}</div></td>'
            f'<td><div class="tw-text-gray-900"><span>{program}</span>'
            f'<span class="tw-text-gray-500">{degree}</span></div></td>'
            f"<td>{date}</td><td><div>{decision}</div></td><td>{link}</td></tr>")


def detail_row(badges):
    if not badges:
        return "<tr></tr>"
    return "<tr><td>" + "".join(f"<div>{b}</div>" for b in badges) + "</td></tr>"


def comment_row(text):
    return f'<tr><td><p class="tw-text-gray-500 tw-text-sm tw-my-0">{text}</p></td></tr>'


def page(rows, indent=False):
    body = ("\n  ".join(rows)) if indent else "".join(rows)
    sep = "\n" if indent else ""
    return f"<html><body>{sep}<table>{sep}{HEADER}{sep}{body}{sep}</table></body></html>"


# Made-up results for the tests.
RESULTS = [
    dict(uni="Northfield University", program="Physics", degree="PhD", date="March 3, 2025",
         decision="Accepted on 1 Mar", href="/result/101",
         badges=["Fall 2025", "International", "GRE 165", "GRE V 158", "GRE AW 4.5", "GPA 3.80"],
         comment="Funded &amp; happy"),
    dict(uni="Südfeld Université", program="History of Art", degree="Masters", date="2025-03-04",
         decision="Rejected on 14 Feb", href="/result/102#comments",
         badges=["Spring 2026", "American", "GPA 3.5.1"], comment=None),
    dict(uni="Eastfield College", program="Law", degree="JD", date="May 1, 2024",
         decision="Wait listed on 3 Apr", href=None, badges=[], comment="no cells above"),
]


def render(result):
    rows = [head_row(result["uni"], result["program"], result["degree"], result["date"],
                     result["decision"], result["href"]), detail_row(result["badges"])]
    if result["comment"] is not None:
        rows.append(comment_row(result["comment"]))
    return rows


def _pages(spark, htmls):
    return spark.createDataFrame([(i, h) for i, h in enumerate(htmls, 1)], "fetch_id bigint, html string")


def test_round_trip_in_both_layouts(spark):
    rows = [r for res in RESULTS for r in render(res)]
    for indent in (False, True):
        got = X.extract_applicants(_pages(spark, [page(rows, indent)])).orderBy("head_pos").collect()
        assert len(got) == 3
        a, b, c = got
        assert (a.program, a.degree, a.date_added, a.url, a.status) == (
            "Physics, Northfield University", "PhD", "March 3, 2025", "https://results.example/result/101",
            "Accepted on 1 Mar")
        assert (a.term, a.us_or_international, a.gre, a.gre_v, a.gre_aw, a.gpa, a.comments) == (
            "Fall 2025", "International", "165", "158", "4.5", "3.80", "Funded &amp; happy")
        assert (b.program, b.url, b.status, b.term, b.us_or_international, b.gpa, b.gre, b.comments) == (
            "History of Art, Südfeld Université", "https://results.example/result/102#comments",
            "Rejected on 14 Feb", "Spring 2026", "American", "3.5.1", None, None)
        # Other decisions are NULL; an empty detail row leaves badges and comment NULL.
        assert (c.status, c.url, c.term, c.gpa, c.comments) == (None, None, None, None, None)


def test_pairing_rules(spark):
    r = RESULTS[0]
    head = head_row(r["uni"], r["program"], r["degree"], r["date"], r["decision"], r["href"])
    other = head_row("Westfield University", "Music", "MFA", "June 2, 2025", "Accepted on 2 Jun", "/result/7")
    html = page([head, other, detail_row(r["badges"]), head, detail_row(r["badges"])])
    got = X.assemble_records(_pages(spark, [html])).orderBy("head_pos").collect()
    # A head row directly after another is consumed as its detail row.
    assert [(g.head_pos, g.detail_pos, g.comment_pos) for g in got] == [(1, 2, 3), (4, 5, None)]
    tail = page([head, detail_row(r["badges"])]).replace("</table>", HEADER + "</table>")
    got = X.assemble_records(_pages(spark, [tail])).collect()
    assert [(g.head_pos, g.detail_pos, g.comment_pos) for g in got] == [(1, 2, 3)]


def test_comment_with_child_tag_and_error_page(spark):
    r = RESULTS[0]
    rows = render(r)[:2] + ['<tr><td><p class="tw-text-gray-500 tw-text-sm tw-my-0">a <b>bold</b> one</p></td></tr>']
    got = X.extract_applicants(_pages(spark, [page(rows), "<html><body>Service unavailable</body></html>"]))
    out = got.collect()
    assert len(out) == 1 and out[0].comments is None


def test_table_rows_skip_comments_and_scripts(spark):
    html = ("<table><!-- <tr><td>x</td></tr> --><script>var s='<tr><td>y</td></tr>';</script>"
            "<tr><td>a</td><td><table><tr><td>n</td></tr></table></td></tr><tr><th>h</th></tr></table>")
    got = [(r.row_pos, r.n_cells) for r in X.page_table_rows(_pages(spark, [html])).orderBy("row_pos").collect()]
    assert got == [(0, 3), (1, 1), (2, 0)]


def test_page_links(spark):
    html = ('<a href="/result/5">a</a><a href="https://x.example/result/6">b</a><a href="/result/7#c">c</a>'
            '<a href="/result/">d</a><!-- <a href="/result/8">e</a> --><script>"<a href=\'/result/9\'>"</script>'
            '<a class="k" href=\'/result/5\'>again</a><a href="/other/10">f</a>')
    got = sorted(r.result_id for r in I.page_result_ids(_pages(spark, [html])).collect())
    assert got == [5, 6]


def test_stored_ids(spark):
    df = spark.createDataFrame([(u,) for u in ["https://r.example/result/123#comments", "https://r.example/result/123/",
                                               "https://r.example/result/77", None, "https://r.example/result/x1",
                                               "https://r.example/other/5"]], "url string")
    assert sorted(r.result_id for r in I.known_result_ids(df).collect()) == [77, 123]


def test_extraction_is_one_narrow_stage(spark):
    plan = X.extract_applicants(_pages(spark, ["<table></table>"]))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_long_page_pairs_every_second_row(spark):
    html = "<table>" + "<tr><td>a</td><td>b</td><td>c</td><td>d</td><td>e</td></tr>" * 4000 + "</table>"
    got = X.assemble_records(_pages(spark, [html])).orderBy("head_pos").collect()
    assert [(r.head_pos, r.detail_pos) for r in got] == [(i, i + 1) for i in range(0, 4000, 2)]


def test_many_pages_are_parsed_in_small_parts():
    html = page([r for result in RESULTS for r in render(result)] * 20)
    batch = pa.RecordBatch.from_pydict({"fetch_id": list(range(500)), "html": [html, None, "", html, html] * 100})
    parts = list(X._parse_batches(["fetch_id"], True)([batch]))
    assert max(part.num_rows for part in parts) * len(html) * 3 / 5 < 1.1 * X.PARSED_BYTES
    assert [i for part in parts for i in part.column("fetch_id").to_pylist()] == list(range(500))
    assert [len(rows) for rows in parts[0].column("rows").to_pylist()[:5]] == [161, 0, 0, 161, 161]


def test_plain_pages_are_read_as_by_the_standard_parser(monkeypatch):
    pages = [page([r for result in RESULTS for r in render(result)], indent) for indent in (False, True)]
    pages += ["<title>a&amp;b</title><TR><td CLASS=\"a  b\" hidden>x &lt y<br/><td/><!-- <tr> --><script>&amp;</script></tr>z &am",
              "<tr><td><p>1<div>2</p>3</td></tr></table><tr><a href=\"?a&amp;b\">"]
    # Not plain, or cut off.
    others = ["<tr><td a=b>1 < 2</td>", "<tr><script>'<td>'</script><td", "<tr><!-- a -- b --><td>", "<tr><td></ td>"]
    plain = {html: [html_rows._plain_rows(html, detail) for detail in (True, False)] for html in pages + others}
    assert all(plain[html][0] for html in pages) and all(plain[html] == [None, None] for html in others)
    monkeypatch.setattr(html_rows, "_plain_rows", lambda html, detail: None)
    assert all(plain[html] == [html_rows.table_rows(html, detail) for detail in (True, False)] for html in pages)
