"""Runnable corpus jobs: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .decontaminate import covered_words, mark_contaminated
from .html_extract import extract_text
from .language_id import fit_languages, language
from .near_duplicates import find_groups
from .packing import pack_documents
from .personal_data import KINDS, find_personal_data, fit_spans
from .phrases import mine_phrases
from .quality import judge_quality
from .token_counts import frequent_lengths, token_count
from .toxicity import MAX_TRAINING_TEXTS, ToxicityModel, fit_toxicity, toxicity
from .url_filter import judge_urls

TOXIC_FROM = 0.3

TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENS = 512

# Sites taken into the corpus, and sections of them left out.
ALLOWED_SITES = ["com/", "www.example.com/en/"]
BLOCKED_SITES = ["example.com/en/", "net/es/", "net/fr/"]


def held_out(parts: int) -> Column:
    """Whether a document belongs to the part that is kept away from training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 2


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> ToxicityModel:
    """Train on the labelled documents outside the held-out quarter, at most ``MAX_TRAINING_TEXTS``."""
    labels = (read_table(spark, folder, "labels")
              .filter(~held_out(4) & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_TEXTS))
    return fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    score = toxicity(docs, toxicity_model(spark, docs, folder))
    return (docs.select("doc_id", F.coalesce(held_out(4), F.lit(False)).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into training sequences of 512 to 8,192 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, and by which rule."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, ALLOWED_SITES, BLOCKED_SITES).select("page_id", "host", "path", "rule", "verdict")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the texts outside the held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.filter(~F.coalesce(held_out(4), F.lit(False))))
    found = docs.select("doc_id", F.coalesce(held_out(4), F.lit(False)).alias("held_out"),
                        language(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten words in a row of a benchmark item, and which items."""
    found = mark_contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    hit = covered_words(F.col("passages"))
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), hit.alias("n_hit"),
                        F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by kind in the order of ``KINDS`` and then by start."""
    order = F.array(*map(F.lit, KINDS))
    sortable = F.transform(spans, lambda s: F.struct(F.array_position(order, s.kind), s.start, s.end, s.kind.alias("kind")))
    named = F.transform(F.array_sort(sortable), lambda s: F.concat_ws(":", s.kind, s["start"], s["end"]))
    return F.array_join(named, ",")


def find_private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Certain personal data of every document, counted by kind, and the places of all that was found."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_spans(docs)).select("doc_id", "strict_spans", "model_spans")
    spans = F.concat("strict_spans", "model_spans")
    count = lambda kind: F.size(F.filter("strict_spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(_listed(F.col("strict_spans")), 256).alias("base_sha256"),
                        _listed(spans).alias("spans"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest doc_id of its group of near duplicates."""
    found = find_groups(read_table(spark, folder, "documents").select("doc_id", "text"))
    smallest = found.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return (found.join(smallest.filter(F.col("component").isNotNull()), "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")))


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return judge_quality(read_table(spark, folder, "documents"))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored page."""
    return (extract_text(read_table(spark, folder, "pages"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def count_document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and which documents do not fit a context of ``MAX_TOKENS``.

    ``tokenizers`` is the folder with the tokenizer files, by default the one that the
    environment variable TOKENIZER_DIR names.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    table = frequent_lengths(docs, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return (docs.select("doc_id", size.alias("n_bytes"), token_count(docs, table).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS))


def rank_document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return mine_phrases(read_table(spark, folder, "documents"))
