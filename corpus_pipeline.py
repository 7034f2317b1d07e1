"""Clean a corpus of documents and encode it for training, in five stages.

Each stage takes what the one before it kept. All but the last return the columns
of ``documents``; ``run`` writes each result to the session's shared folder and
reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litterlens.llm import decontaminate, language_id, near_copies, secret_scan, subwords
from litterlens.llm.common import table, written
from litterlens.llm.jobs import piece_model


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that are in none of the languages learned from the labelled ones."""
    trees = language_id.train(language_id.training_sample(docs), docs)
    return language_id.in_known_language(docs, trees, language_id.code_bounds(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.without_leaks(docs, table(spark, tables_dir, "benchmark"))


def without_live_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Blank out live credentials in the texts."""
    clean = secret_scan.redact_live(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def as_subwords(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts as SentencePiece ids with merge-dropout."""
    return subwords.encode_texts(docs, piece_model()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("language_id", known_languages),
    ("near_copies", without_near_copies),
    ("decontaminate", without_benchmark),
    ("secrets", without_live_secrets),
    ("subwords", as_subwords),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents.parquet`` in ``tables_dir``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
