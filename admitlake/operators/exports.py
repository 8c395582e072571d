"""Exported record files: decoding, layouts, key sets, score checks and loading.

A file is one row (its raw bytes). Decoding, layout detection and splitting
into records are column expressions on that row; a file's records are kept as
an array inside the file's row until they are exploded, so numbering records
within a file needs no shuffle and no global window. Record values are parsed
as variants with Spark's strict JSON settings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.sizing import bounded_broadcast
from ..functions.text import strip_ws
from ..schemas import APPLICANT_COLUMNS, MASTER_KEYS, MASTER_MARKERS, SCORE_COLUMNS, STANDARD_KEYS
from ..session import allow_repeated_keys, spread
from .replies import STRICT_JSON, is_object, single_json_value, sole_json_value

UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"

# A score given as text must be a plain decimal number: optional sign, digits
# with an optional fraction, optional exponent.
DECIMAL_TEXT = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$"

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def decode_content(content: Column) -> tuple[Column, Column]:
    """(encoding, text): UTF-8 without a leading byte order mark when the bytes are
    valid UTF-8, else Latin-1 (each byte is the code point of the same value)."""
    valid = F.coalesce(F.is_valid_utf8(content.cast("string")), F.lit(True))
    text = F.when(valid, F.regexp_replace(content.cast("string"), "^\\x{FEFF}", "")) \
        .otherwise(F.decode(content, LATIN1))
    return F.when(valid, F.lit(UTF8)).otherwise(F.lit(LATIN1)), text


def read_records_any_encoding(files: DataFrame) -> DataFrame:
    """(file_id, encoding, text) for every file."""
    enc, text = decode_content(F.col("content"))
    return files.select("file_id", enc.alias("encoding"), text.alias("text"))


def _lines(text: Column) -> Column:
    return F.transform(F.split(text, "\n", -1), lambda line: F.regexp_replace(line, "\r$", ""))


def _document(text: Column) -> Column:
    """Raw JSON text of the single JSON value the whole text holds, else NULL (as for JSON null)."""
    return F.get(sole_json_value(text, T.StringType()), 0)


def _keys(rec: Column) -> Column:
    return F.map_keys(F.try_variant_get(rec, "$", "map<string,variant>"))


def parse_files(files: DataFrame, keep_text: bool = False) -> DataFrame:
    """One row per file with its layout and its records, still as arrays.

    Columns: file_id, layout ('jsonl' or 'document'), doc_kind ('array',
    'object' or NULL), lines (JSON Lines: array of (line_no, value, raw)),
    elements (document: array of (pos, value, raw) of the array or of its
    'rows' array) and records (array of (pos, line_no, rec, raw) of object
    records, pos numbering the file's records from 0). ``raw`` is the JSON text
    of the value, which keeps numbers in their written form. With ``keep_text`` the
    file's whole text comes along as ``text``.

    JSON Lines is chosen when the first non-blank line is a complete object
    without a 'rows' key, or when the text is not one JSON document.
    """
    allow_repeated_keys(files.sparkSession)
    _enc, text = decode_content(F.col("content"))
    base = spread(files.select("file_id", "content")).select("file_id", text.alias("text"))
    lines = _lines(F.col("text"))
    first = F.get(F.filter(lines, lambda line: strip_ws(line) != ""), 0)
    first_val = single_json_value(strip_ws(first))
    first_is_record = is_object(first_val) & ~F.coalesce(F.array_contains(_keys(first_val), "rows"), F.lit(False))
    sole = sole_json_value(F.col("text"), T.StringType())
    with_doc = (base.select("file_id", "text", first_is_record.alias("first_is_record"), sole.alias("sole"))
                .select("file_id", "text", (F.col("first_is_record") | F.col("sole").isNull()).alias("is_jsonl"),
                        F.get("sole", 0).alias("doc")))
    jsonl = F.col("is_jsonl")
    doc_trim = strip_ws(F.col("doc"))
    # The document's kind is read several times below; one column, computed once.
    with_doc = with_doc.select(
        "*", F.when(doc_trim.startswith("["), "array").when(doc_trim.startswith("{"), "object").alias("_kind"))
    kind = F.col("_kind")
    def doc_elements(of: T.DataType) -> Column:
        arr = F.from_json(F.col("doc"), T.ArrayType(of), STRICT_JSON)
        rows = F.from_json(F.col("doc"), T.StructType([T.StructField("rows", T.ArrayType(of))]), STRICT_JSON)["rows"]
        return F.when(kind == "array", arr).when(kind == "object", rows)

    numbered_lines = F.transform(
        _lines(F.col("text")),
        lambda line, i: F.struct((i + 1).alias("line_no"), strip_ws(line).alias("line")))
    line_values = F.transform(
        F.filter(numbered_lines, lambda x: x["line"] != ""),
        lambda x: F.struct(x["line_no"].alias("line_no"), single_json_value(x["line"]).alias("value"),
                           x["line"].alias("raw")))
    text_column = ["text"] if keep_text else []
    staged = with_doc.select(
        "file_id", *text_column,
        F.when(jsonl, "jsonl").otherwise("document").alias("layout"),
        F.when(~jsonl, kind).alias("doc_kind"),
        F.when(jsonl, line_values).alias("lines"),
        F.when(~jsonl, doc_elements(T.VariantType())).alias("el_values"),
        F.when(~jsonl, doc_elements(T.StringType())).alias("el_texts"))
    staged = staged.select(
        "file_id", *text_column, "layout", "doc_kind", "lines",
        F.transform(F.arrays_zip("el_values", "el_texts"),
                    lambda z, i: F.struct(i.alias("pos"), z["el_values"].alias("value"), z["el_texts"].alias("raw")))
        .alias("elements"))
    from_lines = F.transform(F.filter("lines", lambda x: is_object(x["value"])),
                             lambda x: F.struct(x["line_no"].alias("line_no"), x["value"].alias("rec"),
                                                x["raw"].alias("raw")))
    from_doc = F.transform(F.filter("elements", lambda x: is_object(x["value"])),
                           lambda x: F.struct(F.lit(None).cast("int").alias("line_no"), x["value"].alias("rec"),
                                              x["raw"].alias("raw")))
    recs = F.when(F.col("layout") == "jsonl", from_lines).otherwise(F.coalesce(from_doc, F.array()))
    numbered = F.transform(F.coalesce(recs, F.array()),
                           lambda r, i: F.struct(i.alias("pos"), r["line_no"].alias("line_no"), r["rec"].alias("rec"),
                                                 r["raw"].alias("raw")))
    return staged.select("*", numbered.alias("records"))


def _string_or_null(rec: Column, key: str) -> Column:
    path = f"$['{key}']"
    return F.when(F.schema_of_variant(F.variant_get(rec, path, "variant")) == "STRING", F.try_variant_get(rec, path, "string"))


def read_json_records(files: DataFrame) -> DataFrame:
    """(file_id, pos, n_keys, program, url) for object elements of one-document files.

    The whole text must be exactly one JSON document: a bare array, or an object
    whose 'rows' key holds an array; pos is the element's position in that array.
    """
    allow_repeated_keys(files.sparkSession)
    _enc, text = decode_content(F.col("content"))
    doc = _document(text)
    kind = F.when(strip_ws(doc).startswith("["), "array").when(strip_ws(doc).startswith("{"), "object")
    arr = F.from_json(doc, T.ArrayType(T.VariantType()), STRICT_JSON)
    rows = F.from_json(doc, T.StructType([T.StructField("rows", T.ArrayType(T.VariantType()))]), STRICT_JSON)["rows"]
    elements = F.when(kind == "array", arr).when(kind == "object", rows)
    exploded = (spread(files.select("file_id", "content"))
                .select("file_id", F.posexplode(elements).alias("pos", "rec")).where(is_object(F.col("rec"))))
    return exploded.select("file_id", F.col("pos").cast("int"), F.size(_keys(F.col("rec"))).alias("n_keys"),
                           _string_or_null(F.col("rec"), "program").alias("program"),
                           _string_or_null(F.col("rec"), "url").alias("url"))


def read_jsonl_records(files: DataFrame) -> DataFrame:
    """(file_id, line_no, n_keys, program, url) for every line that is a JSON object.

    Every file is read as JSON Lines here; blank and malformed lines are skipped.
    """
    allow_repeated_keys(files.sparkSession)
    _enc, text = decode_content(F.col("content"))
    numbered = F.transform(_lines(text), lambda line, i: F.struct((i + 1).alias("line_no"),
                                                                  strip_ws(line).alias("line")))
    kept = F.filter(numbered, lambda x: x["line"] != "")
    exploded = spread(files.select("file_id", "content")).select("file_id", F.inline(kept))
    parsed = exploded.select("file_id", "line_no", single_json_value(F.col("line")).alias("rec")) \
        .where(is_object(F.col("rec")))
    return parsed.select("file_id", F.col("line_no").cast("int"), F.size(_keys(F.col("rec"))).alias("n_keys"),
                         _string_or_null(F.col("rec"), "program").alias("program"),
                         _string_or_null(F.col("rec"), "url").alias("url"))


def flatten_page_records(files: DataFrame) -> DataFrame:
    """(file_id, group_pos, pos, program, url) from files holding an array of per-page arrays."""
    allow_repeated_keys(files.sparkSession)
    _enc, text = decode_content(F.col("content"))
    doc = _document(text)
    arr = F.when(strip_ws(doc).startswith("["), F.from_json(doc, T.ArrayType(T.VariantType()), STRICT_JSON))
    grouped = spread(files.select("file_id", "content")).select("file_id", arr.alias("arr")).where(
        F.exists("arr", lambda v: F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))))
    groups = grouped.select("file_id", F.posexplode("arr").alias("group_pos", "group")).where(
        F.schema_of_variant(F.col("group")).startswith("ARRAY"))
    members = groups.select("file_id", "group_pos",
                            F.posexplode(F.try_variant_get(F.col("group"), "$", "array<variant>")).alias("pos", "rec"))
    return members.where(is_object(F.col("rec"))).select(
        "file_id", F.col("group_pos").cast("int"), F.col("pos").cast("int"),
        _string_or_null(F.col("rec"), "program").alias("program"),
        _string_or_null(F.col("rec"), "url").alias("url"))


# Key sets -------------------------------------------------------------------

def is_master_keyed(rec: Column, keys: Column | None = None) -> Column:
    keys = _keys(rec) if keys is None else keys
    return F.exists(F.array(*[F.lit(k) for k in MASTER_MARKERS]), lambda k: F.array_contains(keys, k))


# Record keys whose number values are read as written in the file. Degree and
# degree cannot share one case-insensitive schema; they are read from the variant.
TEXT_KEYS = sorted(k for k in set(STANDARD_KEYS) | set(MASTER_KEYS) if k.lower() != "degree")
TEXT_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in TEXT_KEYS])


def record_texts(raw: Column) -> Column:
    """The record's values as JSON text per key (a number keeps its written digits)."""
    return F.from_json(raw, TEXT_SCHEMA, STRICT_JSON)


def _is_number(rec: Column, key: str) -> Column:
    vt = F.schema_of_variant(F.variant_get(rec, f"$['{key}']", "variant"))
    return F.coalesce(vt.isin(*_NUMBER_TYPES) | vt.startswith("DECIMAL"), F.lit(False))


def _text_value(rec: Column, key: str, texts: Column | None = None) -> Column:
    value = F.try_variant_get(rec, f"$['{key}']", "string")
    if texts is None or key not in TEXT_KEYS:
        return value
    return F.when(_is_number(rec, key), texts[key]).otherwise(value)


def _conformed_struct(rec: Column, key_map: dict[str, str], texts: Column | None = None) -> Column:
    fields = {col: _text_value(rec, src, texts).alias(col) for src, col in key_map.items()}
    return F.struct(*[fields[c] for c in APPLICANT_COLUMNS if c != "p_id"])


def _score_check(rec: Column, key: str) -> tuple[Column, Column]:
    """(value, bad) of one score: NULL for null/missing, JSON numbers as they are,
    decimal text as its number, anything else bad."""
    v = F.variant_get(rec, f"$['{key}']", "variant")
    vt = F.schema_of_variant(v)
    is_number = vt.isin(*_NUMBER_TYPES) | vt.startswith("DECIMAL")
    text = strip_ws(F.try_variant_get(rec, f"$['{key}']", "string"))
    is_null = v.isNull() | (vt == "VOID")
    good_text = (vt == "STRING") & text.rlike(DECIMAL_TEXT)
    value = F.when(is_number, F.try_variant_get(rec, f"$['{key}']", "double")) \
        .when(good_text, text.try_cast("double"))
    return value, ~(is_null | is_number | good_text)


def check_record(rec: Column, texts: Column | None = None, keys: Column | None = None) -> Column:
    """Struct (master, conformed..., reason, accepted, gpa, gre, gre_v, gre_aw) of one record.

    ``texts`` is ``record_texts`` of the record's JSON text; without it numbers are
    given in Spark's normalized form. ``keys`` is the record's key list when
    already computed as a column (it is read once per key tested).
    """
    keys = _keys(rec) if keys is None else keys
    master = is_master_keyed(rec, keys)

    def variant(key_map: dict[str, str]) -> Column:
        missing = ~F.forall(F.array(*[F.lit(k) for k in key_map]), lambda k: F.array_contains(keys, k))
        by_col = {col: src for src, col in key_map.items()}
        checks = [_score_check(rec, by_col[c]) for c in SCORE_COLUMNS]
        bad = checks[0][1]
        for _v, b in checks[1:]:
            bad = bad | b
        reason = F.when(missing, "missing_key").when(bad, "bad_score")
        return F.struct(_conformed_struct(rec, key_map, texts).alias("row"), reason.alias("reason"),
                        *[F.when(reason.isNull(), v).alias(c) for (v, _b), c in zip(checks, SCORE_COLUMNS)])

    chosen = F.when(master, variant(MASTER_KEYS)).otherwise(variant(STANDARD_KEYS))
    return F.struct(master.alias("master"), chosen.alias("c"))


def checked_records(parsed: DataFrame) -> DataFrame:
    """One row per record with its check: (file_id, pos, line_no, master, row, reason, scores...)."""
    recs = parsed.select("file_id", F.inline("records"))
    # Its own projection, so the text and the key list of a record are computed
    # once, not once per key tested.
    recs = recs.select("file_id", "pos", "line_no", "rec", record_texts(F.col("raw")).alias("texts"),
                       _keys(F.col("rec")).alias("keys"))
    checked = recs.select("file_id", "pos", "line_no",
                          check_record(F.col("rec"), F.col("texts"), F.col("keys")).alias("k"))
    return checked.select(
        "file_id", F.col("pos").cast("int"), "line_no", F.col("k.master").alias("master"),
        F.col("k.c.row").alias("row"), F.col("k.c.reason").alias("reason"),
        *[F.col(f"k.c.{c}").alias(c) for c in SCORE_COLUMNS])


def conform_standard(files: DataFrame) -> DataFrame:
    """Extractor-keyed records mapped to applicants columns; scores stay text."""
    recs = checked_records(parse_files(files))
    return recs.where(~F.col("master")).select("file_id", "pos", "row.*")


def conform_master_copy(files: DataFrame) -> DataFrame:
    """Master-copy-keyed records mapped to applicants columns; scores stay text."""
    recs = checked_records(parse_files(files))
    return recs.where(F.col("master")).select("file_id", "pos", "row.*")


def coerce_and_check(files: DataFrame) -> DataFrame:
    """(file_id, pos, accepted, reason, gpa, gre, gre_v, gre_aw) for every record."""
    recs = checked_records(parse_files(files))
    return recs.select("file_id", "pos", F.col("reason").isNull().alias("accepted"), "reason", *SCORE_COLUMNS)


def rejected_records(checked: DataFrame) -> DataFrame:
    """(file_id, reason, pos) of the ``checked_records`` that fail the key or score checks."""
    return checked.where(F.col("reason").isNotNull()).select("file_id", "reason", "pos")


def quarantine(files: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """(file_id, reason, pos, line_no): rejected records, malformed JSON Lines lines and
    files without any record. ``parsed`` is ``parse_files(files)`` when already at hand."""
    parsed = parse_files(files) if parsed is None else parsed
    rejected = rejected_records(checked_records(parsed)).withColumn("line_no", F.lit(None).cast("int"))
    malformed = parsed.select("file_id", F.explode(F.filter("lines", lambda x: ~is_object(x["value"]))).alias("x")) \
        .select("file_id", F.lit("malformed_line").alias("reason"), F.lit(None).cast("int").alias("pos"),
                F.col("x.line_no").cast("int").alias("line_no"))
    empty = parsed.where(F.size("records") == 0).select(
        "file_id", F.lit("no_records").alias("reason"), F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("int").alias("line_no"))
    return rejected.unionByName(malformed).unionByName(empty)


class RejectedRecords(ValueError):
    """A batch held records that fail the key or score checks."""


def accepted_batch(files: DataFrame, first_key: Column | int, on_reject: str = "fail",
                   parsed: DataFrame | None = None, checked: DataFrame | None = None) -> DataFrame:
    """Accepted records as applicants rows with keys ``first_key``, ``first_key`` + 1, ...
    in order of (file_id, pos).

    Keys come from per-file counts: a running sum over the small table of
    per-file accepted counts gives each file its offset. A file's records are
    exploded from its one row, in order, inside one task, so numbering the
    accepted records as they stream past (``monotonically_increasing_id`` over
    the persisted checks) and subtracting the file's first number ranks them
    within the file; only the one-row-per-file table moves, never the records.
    With ``on_reject='fail'`` any rejected record raises before anything is
    returned; ``'skip'`` leaves the rejects out. ``checked`` may be given as an
    already persisted ``checked_records`` frame, which the caller then releases
    after writing the batch; otherwise one is persisted here.
    """
    if checked is None:
        checked = checked_records(parse_files(files) if parsed is None else parsed).persist()
    if on_reject == "fail":
        if checked.where(F.col("reason").isNotNull()).limit(1).count():
            checked.unpersist()
            raise RejectedRecords("the batch holds rejected records; nothing was written")
    elif on_reject != "skip":
        raise ValueError("on_reject must be 'fail' or 'skip'")
    good = checked.where(F.col("reason").isNull()).select("*", F.monotonically_increasing_id().alias("_seq"))
    per_file = good.groupBy("file_id").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    offsets = per_file.select("file_id", "_first", F.coalesce(F.sum("_n").over(
        Window.orderBy("file_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    start = first_key if isinstance(first_key, Column) else F.lit(first_key)
    ranked = good.join(bounded_broadcast(offsets), "file_id")
    cols = {c: F.col("row")[c] for c in APPLICANT_COLUMNS if c != "p_id"}
    for c in SCORE_COLUMNS:
        cols[c] = F.col(c)
    key = start + F.col("_before") + (F.col("_seq") - F.col("_first"))
    return ranked.select(
        "file_id", "pos", key.cast("bigint").alias("p_id"),
        *[cols[c].alias(c) for c in APPLICANT_COLUMNS if c != "p_id"])
