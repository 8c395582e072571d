"""Names from a text model whose replies are stored, so that no text is asked about twice."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sizing import bounded_broadcast
from ..operators.replies import ask_model
from ..session import materialize
from ..sources.applicants_table import assign_keys
from .standardize import conform_replies


def infer_missing_names(applicants: DataFrame, replies_path: str, universities: DataFrame, programs: DataFrame,
                        model_factory: Callable[[], Callable[[list[str]], list[str]]], output: str) -> DataFrame:
    """Write (p_id, asked, llm_generated_program, llm_generated_university) for every applicant to ``output`` and return it.

    The Parquet table at ``replies_path`` (reply_id, program_text, reply) holds the replies so
    far; of several to one text the latest counts. The model is asked about each other text
    once, and its replies are added to the table before they are used, unusable ones too, so
    a second run asks nothing. A missing program is taken as ''.
    """
    spark = applicants.sparkSession
    keyed = applicants.select("p_id", F.coalesce("program", F.lit("")).alias("program_text"))
    texts = materialize(keyed.select("program_text").distinct(), "program_texts")
    stored = spark.read.parquet(replies_path).select("reply_id", "program_text", "reply")
    last_key = stored.agg(F.coalesce(F.max("reply_id"), F.lit(0))).first()[0]
    known = materialize(stored.join(texts, "program_text", "left_semi").groupBy("program_text")
                        .agg(F.max("reply_id").alias("reply_id"), F.max_by("reply", "reply_id").alias("reply")), "known_replies")
    asked = ask_model(texts.join(known, "program_text", "left_anti"), model_factory)
    new = materialize(assign_keys(asked, last_key + 1).select(F.col("p_id").alias("reply_id"), "program_text", "reply"), "new_replies")
    new.write.mode("append").parquet(replies_path)

    replies = materialize(known.select("reply_id", "program_text", "reply", F.lit(False).alias("asked"))
                          .unionByName(new.withColumn("asked", F.lit(True))), "replies_to_texts")
    names = replies.select("reply_id", "program_text", "asked").join(conform_replies(replies, universities, programs), "reply_id")
    named = keyed.join(bounded_broadcast(materialize(names.drop("reply_id"), "names_of_texts")), "program_text")
    named.select("p_id", "asked", "llm_generated_program", "llm_generated_university").write.parquet(output)
    return spark.read.parquet(output)
