"""The history of every result: which facts its pages showed, from when to when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ids import stored_result_id
from ..schemas import EXTRACTED_COLUMNS
from .extract import extract_applicants

FACTS = [c for c in EXTRACTED_COLUMNS if c != "url"]
ORDER = ["fetched_at", "fetch_id", "head_pos"]


def sightings(pages: DataFrame) -> DataFrame:
    """(result_id, fetched_at, fetch_id, head_pos, facts) for every record with a result id on any page."""
    records = extract_applicants(pages, keep=["fetched_at"])
    return (records.select(stored_result_id(F.col("url")).alias("result_id"), *ORDER, F.struct(*FACTS).alias("facts"))
            .where(F.col("result_id").isNotNull()))


def _join_runs(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Join neighbouring rows of ``keys`` with equal facts (NULLs equal) into one; ``run`` numbers them from 1."""
    in_order = Window.partitionBy(*keys).orderBy("start")
    before = F.lag(F.struct("facts")).over(in_order)
    changed = (before.isNull() | ~before.eqNullSafe(F.struct("facts"))).cast("int")
    numbered = parts.withColumn("changed", changed).withColumn("run", F.sum("changed").over(in_order))
    return (numbered.groupBy(*keys, "run")
            .agg(F.first("facts").alias("facts"), F.min("start").alias("start"), F.max("last_seen").alias("last_seen"),
                 F.sum("sightings").alias("sightings")))


def result_versions(seen: DataFrame, slice_of: Column | None = None) -> DataFrame:
    """One row per result and version of its facts, from the ``sightings`` of all pages.

    A version is a longest run of sightings in a row that agree in every fact; a result
    that changes back starts a new one. Runs are found within slices of time first (by
    default a day), so a result shown on a large share of the pages is worked on by many
    tasks, and only the runs of its slices are put in order together.
    """
    slices = F.to_date("fetched_at") if slice_of is None else slice_of
    parts = seen.select("result_id", slices.alias("slice"), "facts", F.struct(*ORDER).alias("start"),
                        F.col("fetched_at").alias("last_seen"), F.lit(1).cast("bigint").alias("sightings"))
    runs = _join_runs(_join_runs(parts, ["result_id", "slice"]), ["result_id"])
    newest = F.max("run").over(Window.partitionBy("result_id"))
    return runs.select("result_id", F.col("run").cast("int").alias("version"), F.col("start.fetched_at").alias("first_seen"),
                       "last_seen", "sightings", (F.col("run") == newest).alias("is_current"), "facts.*")
