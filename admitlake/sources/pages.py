"""Page archives: raw pages held as one JSON array per file, landed as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sizing import bounded_broadcast

PAGE_SCHEMA = "page bigint, html string"


def read_page_archive(spark: SparkSession, path: str) -> DataFrame:
    """(crawl_id, pos, page, html) from JSON array files below ``path``.

    Files sit in ``crawl_id=<n>`` folders. A multi-line JSON file is read by one
    task in array order, so an element's position is its row number within the
    task minus the file's first row number; the first row numbers are a small
    per-file aggregate joined back (broadcast while the number of files stays
    under the size bound), so the HTML is not shuffled.
    """
    raw = (spark.read.schema(PAGE_SCHEMA).option("multiLine", "true").option("allowSingleQuotes", "false")
           .option("mode", "PERMISSIVE").json(path)
           .select("*", F.col("_metadata.file_path").alias("_file"),
                   F.monotonically_increasing_id().alias("_row")))
    firsts = bounded_broadcast(raw.groupBy("_file").agg(F.min("_row").alias("_first")))
    return raw.join(firsts, "_file").select(
        F.col("crawl_id").cast("bigint"), (F.col("_row") - F.col("_first")).cast("int").alias("pos"),
        "page", "html")


def land_page_archive(spark: SparkSession, path: str, output: str, crawl_from_path: bool = True) -> DataFrame:
    """Land the archive below ``path`` as a Parquet table at ``output`` and return it."""
    read_page_archive(spark, path if not crawl_from_path else path.rsplit("/crawl_id=", 1)[0]) \
        .write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)
