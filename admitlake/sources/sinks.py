"""Writers of JSON record datasets and of rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import materialize
from .files import path_exists


def write_json(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one JSON object per row, nulls written as JSON null."""
    (df.write.mode("overwrite").option("ignoreNullFields", "false")
     .option("encoding", "UTF-8").json(path))


def write_jsonl(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write rows as UTF-8 JSON Lines part files, appending to or overwriting ``path``.

    Characters are written as themselves, not as ASCII escapes.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    (df.write.mode(mode).option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path))


def read_jsonl_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a folder of JSON Lines part files with an explicit schema."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def keep_rejects(rejects: DataFrame, path: str) -> None:
    """Add ``rejects`` to the Parquet table at ``path``, except those it already has.

    A job that runs again over the same input therefore leaves the table as it is. NULLs
    count as equal.
    """
    spark = rejects.sparkSession
    rejects = rejects.distinct()
    if path_exists(spark, path):
        stored = spark.read.parquet(path)
        same = [rejects[c].eqNullSafe(stored[c]) for c in rejects.columns]
        rejects = materialize(rejects.join(stored, same, "left_anti"), "new_rejects")
    rejects.write.mode("append").parquet(path)
