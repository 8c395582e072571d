"""Record files on disk: reading a folder of mixed files and writing the records back with standardized names.

A record is kept as its list of keys, each with the JSON text of its value, so keys that
nobody knows survive unchanged and numbers keep the digits they were written with.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sizing import bounded_broadcast
from ..session import materialize, ship_package
from .exports import parse_files
from .standardize import standardize_texts

NAME_KEYS = {"llm-generated-program": "llm_generated_program", "llm-generated-university": "llm_generated_university"}


def read_record_folder(spark: SparkSession, folder: str) -> DataFrame:
    """(file_id, content) of every file in ``folder``; files are named by their number, with any extension."""
    name = F.substring_index(F.col("path"), "/", -1)
    return (spark.read.format("binaryFile").load(folder)
            .select(F.regexp_extract(name, "^([0-9]+)", 1).try_cast("bigint").alias("file_id"), "content"))


def _json_text(text: Column) -> Column:
    """A text as a JSON string."""
    array = F.to_json(F.array(text))
    return F.substring(array, F.lit(2), F.length(array) - 2)


class Number(str):
    """A JSON number as it was written."""


class Record(dict):
    """A JSON object; of a repeated key the last value stays."""


def read_json(text: str) -> Any:
    """A JSON value whose numbers keep their digits."""
    return json.loads(text, parse_int=Number, parse_float=Number, object_pairs_hook=Record)


def write_json(value: Any) -> str:
    """The JSON text of a value from ``read_json``."""
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, Record):
        return "{%s}" % ", ".join(f"{json.dumps(k, ensure_ascii=False)}: {write_json(v)}" for k, v in value.items())
    if isinstance(value, list):
        return "[%s]" % ", ".join(map(write_json, value))
    return json.dumps(value, ensure_ascii=False)


def record_fields(files: DataFrame) -> DataFrame:
    """(file_id, pos, fields) for every record: an array of (key, value, json).

    ``value`` is the value as text (NULL for JSON null) and ``json`` as it stands in a JSON
    document. A repeated key counts once, with its last value.
    """
    ship_package(files.sparkSession)
    schema = "file_id bigint, pos int, fields array<struct<key:string,value:string,json:string>>"
    field = pa.struct([(name, pa.string()) for name in ("key", "value", "json")])

    def describe(record: Record) -> list[dict]:
        return [{"key": key, "value": None if value is None else value if isinstance(value, str) else write_json(value),
                 "json": write_json(value)} for key, value in record.items()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, text, lines in zip(*batch.columns):
                if text.is_valid:
                    found = read_json(text.as_py())
                    found = found["rows"] if isinstance(found, Record) else found
                else:
                    found = map(read_json, lines.as_py())
                records = [describe(r) for r in found if isinstance(r, Record)]
                yield pa.RecordBatch.from_arrays([pa.array([file_id.as_py()] * len(records), pa.int64()), pa.array(range(len(records)), pa.int32()),
                                                  pa.array(records, pa.list_(field))], ["file_id", "pos", "fields"])

    # Which files hold records, and in what layout, is decided as for every other job on such files.
    parsed = parse_files(files, keep_text=True).where(F.size("records") > 0)
    lines = F.col("layout") == "jsonl"
    return parsed.select("file_id", F.when(~lines, F.col("text")).alias("document"),
                         F.when(lines, F.col("records.raw")).alias("lines")).mapInArrow(read, schema)


def with_standard_names(records: DataFrame, universities: DataFrame, programs: DataFrame) -> DataFrame:
    """``records`` (file_id, pos, fields) with both standardized names as their last fields, in place of any they had.

    The names come from the record's program; a missing one is taken as ''. The mapping of
    distinct texts is broadcast while it is small, so records with a common text stay where
    they are.
    """
    program = F.get(F.filter("fields", lambda f: f["key"] == "program"), 0)["value"]
    records = records.withColumn("program_text", F.coalesce(program, F.lit("")))
    names = bounded_broadcast(materialize(standardize_texts(records.select("program_text"), universities, programs), "standard_names"))
    others = F.filter("fields", lambda f: ~f["key"].isin(*NAME_KEYS))
    added = F.array(*[F.struct(F.lit(key).alias("key"), F.col(column).alias("value"), _json_text(F.col(column)).alias("json"))
                      for key, column in NAME_KEYS.items()])
    return records.join(names, "program_text").select("file_id", "pos", F.concat(others, added).alias("fields"))


def json_line(fields: Column) -> Column:
    """The record as one line of JSON."""
    return F.concat(F.lit("{"), F.array_join(F.transform(fields, lambda f: F.concat(_json_text(f["key"]), F.lit(": "), f["json"])), ", "),
                    F.lit("}"))
