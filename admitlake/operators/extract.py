"""Extraction: fetched result pages to records of twelve text fields.

One Arrow-batched Python step tokenizes each page into its table rows
(``functions.html_rows``); everything after it runs in the JVM on the per-page
array of rows, *before* exploding: pairing head rows with their detail and
comment rows, and reading every field with array filters and regular
expressions. A page's rows never leave the task that parsed them, so the whole
extraction is a single narrow stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.html_rows import table_rows
from ..functions.text import strip_ws
from ..session import ship_package, spread

SITE_PREFIX = "https://results.example"

# Class lists the extractor looks for, as the result pages write them.
UNIVERSITY_CLASS = "tw-font-medium tw-text-gray-900 tw-text-sm"
PROGRAM_BOX_CLASS = "tw-text-gray-900"
DEGREE_CLASS = "tw-text-gray-500"
COMMENT_CLASS = "tw-text-gray-500 tw-text-sm tw-my-0"

# Whole-content patterns of the decision and badge divs (case-sensitive).
DECISION_PATTERN = "^(?:Accepted|Rejected) on[A-Za-z0-9 ,]*$"
TERM_PATTERN = "(?U)(Spring|Summer|Fall|Winter)\\s+\\d{4}"
ORIGIN_VALUES = ["International", "American"]
GRE_PATTERN = "(?U)^GRE (\\d+)$"
GRE_V_PATTERN = "(?U)^GRE V (\\d+)$"
GRE_AW_PATTERN = "(?U)^GRE AW ([\\d.]+)$"
GPA_PATTERN = "(?U)^GPA ([\\d.]+)$"

# A run of rows with at least this many cells holds head rows.
HEAD_CELLS = 5

# HTML parsed at once. Its elements take many times that space, in Python and in Spark.
PARSED_BYTES = 1 << 20

ELEMENT = T.StructType([
    T.StructField("idx", T.IntegerType()), T.StructField("tag", T.StringType()),
    T.StructField("cls", T.StringType()), T.StructField("href", T.StringType()),
    T.StructField("text", T.StringType()), T.StructField("inner", T.StringType()),
    T.StructField("outer", T.StringType()), T.StructField("anc", T.ArrayType(T.IntegerType())),
])
ROW = T.StructType([T.StructField("n_cells", T.IntegerType()), T.StructField("is_head", T.BooleanType()),
                    T.StructField("cells", T.ArrayType(T.IntegerType())),
                    T.StructField("els", T.ArrayType(ELEMENT))])
ROWS = T.ArrayType(ROW)

_ARROW_ROWS = pa.list_(pa.struct([
    ("n_cells", pa.int32()), ("is_head", pa.bool_()), ("cells", pa.list_(pa.int32())),
    ("els", pa.list_(pa.struct([
        ("idx", pa.int32()), ("tag", pa.string()), ("cls", pa.string()), ("href", pa.string()),
        ("text", pa.string()), ("inner", pa.string()), ("outer", pa.string()),
        ("anc", pa.list_(pa.int32()))]))),
]))


def _mark_heads(rows: list[dict]) -> list[dict]:
    """Add to each row whether it starts a record, and the positions of its cells among its elements.

    Head rows are those at even offsets within each run of rows with enough cells: a
    head's next row is its detail row even when it has enough cells itself.
    """
    offset = -1
    for row in rows:
        offset = offset + 1 if row["n_cells"] >= HEAD_CELLS else -1
        row["is_head"] = offset % 2 == 0
        row["cells"] = [e["idx"] for e in row["els"] if e["tag"] == "td"]
    return rows


def _small_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``PARSED_BYTES`` of HTML, each of one page at least."""
    read = np.cumsum(pc.fill_null(pc.binary_length(batch.column("html")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(read // PARSED_BYTES)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(start, end - start)


def _parse_batches(carry: list[str], detail: bool):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in _small_parts(batch)):
            rows = pa.array([_mark_heads(table_rows(h.as_py(), detail)) for h in part.column("html")], type=_ARROW_ROWS)
            yield pa.RecordBatch.from_arrays([part.column(c) for c in carry] + [rows],
                                             names=carry + ["rows"])
    return parse


def page_rows(pages: DataFrame, carry: list[str] | str = "fetch_id", detail: bool = True) -> DataFrame:
    """(carry..., rows): the table rows of every page, parsed once per page.

    ``carry`` names the page columns passed through with the rows. With
    ``detail=False`` only cell counts are produced (elements are skipped), which
    is all that row listings and record counts need.
    """
    carry = [carry] if isinstance(carry, str) else list(carry)
    ship_package(pages.sparkSession)
    schema = T.StructType([pages.schema[c] for c in carry] + [T.StructField("rows", ROWS)])
    return spread(pages.select(*carry, "html")).mapInArrow(_parse_batches(carry, detail), schema)


def head_positions(rows: Column) -> Column:
    """Positions of the head rows."""
    return F.filter(F.sequence(F.lit(0), F.size(rows) - 1), lambda i: F.get(rows, i)["is_head"])


def records_of_pages(parsed: DataFrame, carry: list[str] | str = "fetch_id") -> DataFrame:
    """One row per head row: (carry..., head_pos, detail_pos, comment_pos, head, detail, comment)."""
    carry = [carry] if isinstance(carry, str) else list(carry)
    rows = F.col("rows")
    recs = F.transform(
        head_positions(rows),
        lambda i: F.struct(
            i.alias("head_pos"),
            F.when(i + 1 < F.size(rows), i + 1).alias("detail_pos"),
            F.when(i + 2 < F.size(rows), i + 2).alias("comment_pos"),
            F.get(rows, i).alias("head"), F.get(rows, i + 1).alias("detail"),
            F.get(rows, i + 2).alias("comment")))
    return parsed.select(*carry, F.explode(recs).alias("r")).select(
        *carry, "r.head_pos", "r.detail_pos", "r.comment_pos", "r.head", "r.detail", "r.comment")


# Element helpers -----------------------------------------------------------

def _first(arr: Column, pred) -> Column:
    return F.get(F.filter(arr, pred), 0)


def _has_class(el: Column, name: str) -> Column:
    return F.array_contains(F.split(el["cls"], " "), name)


def _cells(row: Column) -> Column:
    return F.filter(row["els"], lambda e: e["tag"] == "td")


def _in_cell(row: Column, k: int) -> Column:
    return F.filter(row["els"], lambda e: F.array_contains(e["anc"], F.get(row["cells"], k)))


def _in_any_cell(row: Column) -> Column:
    return F.filter(row["els"], lambda e: F.arrays_overlap(e["anc"], row["cells"]))


def _text(el: Column) -> Column:
    return F.nullif(el["text"], F.lit(""))


def _content(el: Column) -> Column:
    return strip_ws(el["inner"])


def header_fields(head: Column, prefix: str = SITE_PREFIX) -> dict[str, Column]:
    """University, program, degree, date added and result link of a head row."""
    uni = _first(_in_cell(head, 0), lambda e: (e["tag"] == "div") & (e["cls"] == UNIVERSITY_CLASS))
    prog_cell = _in_cell(head, 1)
    program = _first(prog_cell, lambda e: e["tag"] == "span")
    box = _first(prog_cell, lambda e: (e["tag"] == "div") & _has_class(e, PROGRAM_BOX_CLASS))
    # The box is looked up once, not once per element compared with it.
    degree = F.get(F.transform(F.array(box["idx"]), lambda at: _first(
        prog_cell, lambda e: (e["tag"] == "span") & _has_class(e, DEGREE_CLASS) & F.array_contains(e["anc"], at))), 0)
    link = _first(_in_cell(head, 4), lambda e: (e["tag"] == "a") & e["href"].contains("/result/"))
    return {
        "university": _text(uni),
        "program": _text(program),
        "degree": _text(degree),
        "date_added": _text(F.get(_cells(head), 2)),
        "url": F.concat(F.lit(prefix), link["href"]),
    }


def decision(head: Column) -> Column:
    """Accepted/Rejected decision text of cell 3, stripped; other decisions give NULL."""
    div = _first(_in_cell(head, 3), lambda e: (e["tag"] == "div") & _content(e).rlike(DECISION_PATTERN))
    return _content(div)


def badges(detail: Column) -> dict[str, Column]:
    """Term, origin and the four scores from a detail row's cells; all NULL without cells."""
    has_cells = F.coalesce(detail["n_cells"] > 0, F.lit(False))
    divs = F.filter(_in_any_cell(detail), lambda e: (e["tag"] == "div") & e["inner"].isNotNull())
    cells_html = F.array_join(F.transform(_cells(detail), lambda c: c["outer"]), ", ")

    def pick(pattern: str) -> Column:
        div = _first(divs, lambda e: _content(e).rlike(pattern))
        return F.regexp_extract(_content(div), pattern, 1)

    origin = _first(divs, lambda e: _content(e).isin(*ORIGIN_VALUES))
    out = {
        "term": F.nullif(F.regexp_extract(cells_html, TERM_PATTERN, 0), F.lit("")),
        "us_or_international": _content(origin),
        "gre": pick(GRE_PATTERN), "gre_v": pick(GRE_V_PATTERN),
        "gre_aw": pick(GRE_AW_PATTERN), "gpa": pick(GPA_PATTERN),
    }
    return {k: F.when(has_cells, v) for k, v in out.items()}


def comment(detail: Column, comment_row: Column) -> Column:
    """The applicant's comment paragraph: only with a detail row that has cells."""
    has_cells = F.coalesce(detail["n_cells"] > 0, F.lit(False))
    p = _first(comment_row["els"], lambda e: (e["tag"] == "p") & (e["cls"] == COMMENT_CLASS)
               & e["inner"].isNotNull())
    return F.when(has_cells, _content(p))


def join_program(program: Column, university: Column) -> Column:
    """"program, university" when both are present, either alone, else NULL."""
    p, u = F.nullif(program, F.lit("")), F.nullif(university, F.lit(""))
    return F.nullif(F.concat_ws(", ", p, u), F.lit(""))


# Jobs over page tables --------------------------------------------------------

def page_table_rows(pages: DataFrame, key: str = "fetch_id") -> DataFrame:
    """(key, row_pos, n_cells) for every tr of every page."""
    parsed = page_rows(pages, key, detail=False)
    return parsed.select(key, F.posexplode("rows").alias("row_pos", "r")).select(
        key, F.col("row_pos").cast("int"), F.col("r.n_cells").alias("n_cells"))


def assemble_records(pages: DataFrame, key: str = "fetch_id") -> DataFrame:
    """(key, head_pos, detail_pos, comment_pos) for every record of every page."""
    return records_of_pages(page_rows(pages, key, detail=False), key).select(
        key, "head_pos", "detail_pos", "comment_pos")


def extract_header_fields(pages: DataFrame, key: str = "fetch_id", prefix: str = SITE_PREFIX) -> DataFrame:
    recs = records_of_pages(page_rows(pages, key), key)
    f = header_fields(F.col("head"), prefix)
    return recs.select(key, "head_pos", *[f[c].alias(c) for c in
                                          ("university", "program", "degree", "date_added", "url")])


def extract_decision(pages: DataFrame, key: str = "fetch_id") -> DataFrame:
    recs = records_of_pages(page_rows(pages, key), key)
    return recs.select(key, "head_pos", decision(F.col("head")).alias("status"))


def extract_badges(pages: DataFrame, key: str = "fetch_id") -> DataFrame:
    recs = records_of_pages(page_rows(pages, key), key)
    b = badges(F.col("detail"))
    return recs.select(key, "head_pos", *[b[c].alias(c) for c in
                                          ("term", "us_or_international", "gre", "gre_v", "gre_aw", "gpa")])


def extract_comment(pages: DataFrame, key: str = "fetch_id") -> DataFrame:
    recs = records_of_pages(page_rows(pages, key), key)
    return recs.select(key, "head_pos", comment(F.col("detail"), F.col("comment")).alias("comments"))


def extract_applicants(pages: DataFrame, key: str = "fetch_id", prefix: str = SITE_PREFIX,
                       keep: list[str] | None = None) -> DataFrame:
    """Every record of every page as twelve text fields (NULL when absent).

    ``keep`` names extra page columns carried along with each record.
    """
    carry = [key] + [c for c in (keep or []) if c != key]
    recs = records_of_pages(page_rows(pages, carry), carry)
    h, b = header_fields(F.col("head"), prefix), badges(F.col("detail"))
    return recs.select(
        *carry, "head_pos",
        join_program(h["program"], h["university"]).alias("program"),
        comment(F.col("detail"), F.col("comment")).alias("comments"),
        h["date_added"].alias("date_added"), h["url"].alias("url"),
        decision(F.col("head")).alias("status"),
        b["term"].alias("term"), b["us_or_international"].alias("us_or_international"),
        b["gpa"].alias("gpa"), b["gre"].alias("gre"), b["gre_v"].alias("gre_v"),
        b["gre_aw"].alias("gre_aw"), h["degree"].alias("degree"))


def crawl_summary(pages: DataFrame) -> DataFrame:
    """Per crawl: fetches, distinct and missing page numbers, refetches, pages without a
    table, late landings (over 1 hour) and records found."""
    parsed = page_rows(pages, "fetch_id", detail=False)
    per_fetch = parsed.select("fetch_id", F.size("rows").alias("n_rows"),
                              F.size(head_positions(F.col("rows"))).alias("n_heads"))
    meta = pages.select("fetch_id", "crawl_id", "page",
                        (F.col("landed_at") > F.col("fetched_at") + F.expr("INTERVAL 1 HOUR")).alias("late"))
    per_page = (meta.join(per_fetch, "fetch_id")
                .groupBy("crawl_id", "page")
                .agg(F.count(F.lit(1)).alias("fetches"), F.count_if(F.col("n_rows") == 0).alias("no_table"),
                     F.count_if("late").alias("late"), F.sum("n_heads").alias("records")))
    return (per_page.groupBy("crawl_id")
            .agg(F.sum("fetches").alias("fetches"), F.count(F.lit(1)).alias("pages"),
                 F.max("page").alias("max_page"),
                 F.count_if((F.col("page") >= 1)).alias("in_range"),
                 F.count_if(F.col("fetches") > 1).alias("refetched_pages"),
                 F.sum("no_table").alias("pages_without_table"), F.sum("late").alias("late_fetches"),
                 F.sum("records").alias("records"))
            .select("crawl_id", F.col("fetches").cast("bigint"), "pages", "max_page",
                    (F.greatest(F.col("max_page"), F.lit(0)) - F.col("in_range")).alias("missing_pages"),
                    F.col("refetched_pages").cast("bigint"),
                    F.col("pages_without_table").cast("bigint"), F.col("late_fetches").cast("bigint"),
                    F.col("records").cast("bigint")))
