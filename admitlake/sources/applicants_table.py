"""The stored applicants table: a Parquet dataset at a path, which may have a name in the catalog.

There is one writer at a time. Every load validates its whole batch and
materializes the new rows before the single write, so the rows compared
against the table are never read back from the table being written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import APPLICANTS
from ..session import fresh_path


def conformed(rows: DataFrame) -> DataFrame:
    """Rows cast to the table's columns, in table order."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in APPLICANTS.fields])


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Give the rows stored at ``path`` a name in the session's catalog."""
    spark.catalog.createTable(name, path=path, source="parquet", schema=APPLICANTS)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop the named table; one that does not exist is no error.

    Only the name goes. The files of the table stay where they are, so a mistaken drop can
    be undone with ``register_table``. A table whose files Spark would delete is refused.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"{name} is a managed table: dropping it would delete its files")
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})


def reset_table(spark: SparkSession, name: str) -> None:
    """Recreate the named table empty, in a new folder, whether or not it exists."""
    drop_table(spark, name)
    path = fresh_path(spark, "applicants")
    spark.createDataFrame([], APPLICANTS).write.parquet(path)
    register_table(spark, name, path)


def describe_table(spark: SparkSession, name: str) -> tuple[bool, int | None, list[str] | None]:
    """Whether the named table exists, its number of rows and its columns in order."""
    if not spark.catalog.tableExists(name):
        return False, None, None
    table = spark.table(name)
    return True, table.count(), table.columns


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Drop and recreate the table with ``rows`` in one write."""
    conformed(rows).write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(APPLICANTS).parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(APPLICANTS).parquet(path)


def max_key(table: DataFrame) -> int:
    """Largest p_id of the table, 0 when it is empty."""
    return table.agg(F.coalesce(F.max("p_id"), F.lit(0))).first()[0]


def append_rows(rows: DataFrame, path: str) -> None:
    """Append already keyed rows to the table in one write."""
    conformed(rows).write.mode("append").parquet(path)


def query_applicants(spark: SparkSession, path: str, statement: str, view: str = "applicants") -> DataFrame:
    """Run a SQL statement against the stored table, visible as the view ``applicants``."""
    read_table(spark, path).createOrReplaceTempView(view)
    return spark.sql(statement)


def assign_keys(rows: DataFrame, start: int) -> DataFrame:
    """Give ``rows`` the consecutive keys start, start + 1, ... (order within the batch is open).

    Keys come from per-partition row counts and a running sum over the (tiny)
    table of partitions, so no task sees more than its own partition. ``rows``
    must be deterministic (for example read back from a staged write).
    """
    tagged = rows.select("*", F.spark_partition_id().alias("_part"),
                         F.monotonically_increasing_id().alias("_mono"))
    from pyspark.sql import Window
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    keyed = tagged.join(F.broadcast(offsets), "_part")
    within = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return keyed.withColumn("p_id", (F.lit(start) + F.col("_before") + within).cast("bigint")).drop(
        "_part", "_mono", "_before")
