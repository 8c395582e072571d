"""The file job: record files in, the same records with standardized names out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.record_files import json_line, read_record_folder, record_fields, with_standard_names
from ..session import materialize
from ..sources.dictionaries import read_dictionary_file


def standardize_record_files(spark: SparkSession, records: str, universities: str, programs: str, output: str) -> DataFrame:
    """Read the record files in the folder ``records`` and write every record to ``output`` with standardized names.

    Files may be JSON Lines or one JSON document, in UTF-8 or Latin-1. ``universities`` and
    ``programs`` are text files with one name per line; a missing one counts as empty. The
    output is UTF-8 JSON Lines in one folder for each input file. Malformed lines and files
    without records give nothing. Returns (file_id, pos, key, value) of what was written.
    """
    fields = materialize(record_fields(read_record_folder(spark, records)), "record_fields")
    enriched = materialize(with_standard_names(fields, read_dictionary_file(spark, universities), read_dictionary_file(spark, programs)),
                           "standardized_records")
    enriched.select("file_id", json_line(F.col("fields")).alias("line")).write.partitionBy("file_id").text(output)
    return enriched.select("file_id", "pos", F.inline("fields")).select("file_id", "pos", "key", "value")
