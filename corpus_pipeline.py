"""The corpus pipeline: from stored documents to packed training sequences.

Every stage takes ``(spark, docs, folder)`` and works on all documents that the one
before it kept. Between stages the documents are written to the shared work folder,
so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.llm.decontaminate import drop_contaminated
from admitlake.llm.near_duplicates import keep_one_of_each_group
from admitlake.llm.packing import pack_documents
from admitlake.llm.personal_data import fit_spans, redact
from admitlake.llm.queries import TOXIC_FROM, toxicity_model
from admitlake.llm.toxicity import toxicity
from admitlake.session import materialize
from admitlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out the documents that the classifier takes for toxic."""
    return docs.filter(toxicity(docs, toxicity_model(spark, docs, folder)) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out the documents that repeat a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return redact(docs, fit_spans(docs)).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents stored in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name}")
    return docs
