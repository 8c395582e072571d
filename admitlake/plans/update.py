"""The update job: stored results brought up to date with what the fetched pages show now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import stored_result_id
from ..functions.sizing import bounded_broadcast
from ..operators.exports import DECIMAL_TEXT
from ..operators.history import FACTS, ORDER, sightings
from ..operators.standardize import standardize_texts
from ..schemas import APPLICANT_COLUMNS, SCORE_COLUMNS
from ..session import fresh_path, materialize
from ..sources.applicants_table import conformed
from ..sources.tables import read_table

NAMES = ["llm_generated_program", "llm_generated_university"]


def current_facts(pages: DataFrame) -> DataFrame:
    """(result_id, facts) as the last record of each result on ``pages`` gives them."""
    return sightings(pages).groupBy("result_id").agg(F.max_by("facts", F.struct(*ORDER)).alias("facts"))


def update_changed(pages: DataFrame, applicants: DataFrame, universities: DataFrame, programs: DataFrame, output: str) -> DataFrame:
    """Write ``applicants``, brought up to date with ``pages``, as a new table at ``output``; return the changed rows.

    Every stored row of a result takes over its current facts. A missing fact and a score
    that is no number leave the stored value. A row whose program changes gets new
    standardized names. Rows without a result id or a current record stay as they are,
    and results that are not stored yet are not added.
    """
    current = bounded_broadcast(materialize(current_facts(pages), "current_facts"))
    # Rows without a result id get a negative key of their own, so a shuffled join spreads them.
    key = F.coalesce(stored_result_id(F.col("url")), -1 - F.abs(F.xxhash64("p_id") / 2).cast("bigint"))
    joined = applicants.withColumn("result_id", key).join(current, "result_id", "left")

    def fact(name: str):
        shown = F.col("facts")[name]
        if name in SCORE_COLUMNS:
            shown = F.when(shown.rlike(DECIMAL_TEXT), shown.try_cast("double"))
        return F.coalesce(shown, F.col(name))

    taken = joined.withColumn("now", F.struct(*[fact(c).alias(c) for c in FACTS]))
    renamed = ~F.col("now.program").eqNullSafe(F.col("program"))
    names = materialize(standardize_texts(taken.where(renamed).select(F.col("now.program").alias("program_text")),
                                          universities, programs), "changed_names")
    names = bounded_broadcast(names.select(F.col("program_text").alias("new_program"), F.struct(*NAMES).alias("names")))
    named = taken.join(names, renamed & (F.col("now.program") == F.col("new_program")), "left")
    values = {c: F.col("now")[c] for c in FACTS} | {c: F.when(renamed, F.col("names")[c]).otherwise(F.col(c)) for c in NAMES}
    changed = F.lit(False)
    for name, value in values.items():
        changed = changed | ~value.eqNullSafe(F.col(name))
    updated = named.select(changed.alias("changed"), *[values.get(c, F.col(c)).alias(c) for c in APPLICANT_COLUMNS])
    conformed(updated).write.parquet(output)
    return updated.where("changed").select(*APPLICANT_COLUMNS)


def update_changed_results(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    return update_changed(read_table(spark, folder, "survey_pages"), read_table(spark, folder, "applicants"),
                          read_table(spark, folder, "university_names"), read_table(spark, folder, "program_names"),
                          output or fresh_path(spark, "updated_applicants"))
