"""The corpus operators applied to a folder of tables.

Every job takes the session and a folder that holds ``documents.parquet``,
``pages.parquet``, ``embeddings.parquet``, ``benchmark.parquet`` and
``labels.parquet``, reads the whole of the table it is made for, and returns its
full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litterlens.llm import (balanced_shards, decontaminate, host_reputation, language_id, licenses,
                            near_copies, one_bit_search, secret_scan, subwords, token_files, whitening)
from litterlens.llm.common import table
from litterlens.llm.host_reputation import Rule
from litterlens.session import new_location

PIECE_MODEL, TOKENIZER = "piece_bpe_32k.model", "byte_bpe_50k.json"

URL_RULES = [Rule("org", "/", True), Rule("example.org", "/es/", False),
             Rule("example.org", "/en/1", False), Rule("com", "/fr/", True),
             Rule("com", "/de/", False)]


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def subword_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document with merge-dropout, and the checksum of
    the text that they decode to."""
    return subwords.encode_texts(table(spark, tables_dir, "documents"), piece_model()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "decoded_crc32")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return decontaminate.find_leaks(table(spark, tables_dir, "documents"),
                                    table(spark, tables_dir, "benchmark")).drop("text_key")


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    return near_copies.link_near_copies(table(spark, tables_dir, "documents")).select(
        "doc_id", "class_id", "links", "copies")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and places of the kinds found by form, and
    all spans with those that ownership adds."""
    found = secret_scan.scan_secrets(table(spark, tables_dir, "documents"))
    base = F.filter("found", lambda s: s["kind"] < 3)

    def count(kind):
        # One parameter only: Spark passes the place in the list as a second one.
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *(count(k).alias(f"n_{name}") for k, name in enumerate(secret_scan.KINDS[:3])),
        F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: s["live"])).cast("long").alias("n_live"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents not held out."""
    docs = table(spark, tables_dir, "documents")
    known = docs.where(~language_id.held_out(F.col("doc_id")))
    trees = language_id.train(language_id.training_sample(known), known)
    found = language_id.identify(docs, trees)
    return found.select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"),
                        "lang_pred", "score", "bits_per_byte")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by URL rules and the reputation of its host. A page
    is good if it is labelled of high quality and not toxic."""
    outcomes = table(spark, tables_dir, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    return host_reputation.judge_urls(table(spark, tables_dir, "pages"), outcomes, URL_RULES)


def token_file_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to seekable files and read them back."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        tokenizer = file.read()
    path = new_location(spark, "tokens")
    token_files.write_token_files(table(spark, tables_dir, "documents"), path, tokenizer)
    return token_files.token_checksums(spark, path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into 40 shards of equal counts that keep equal texts together, and
    similar ones where there is room."""
    docs = table(spark, tables_dir, "documents")
    return balanced_shards.shard_documents(docs, 40, links=balanced_shards.similar_texts(docs)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every row whose id is divisible by 50."""
    vectors = table(spark, tables_dir, "embeddings")
    return one_bit_search.nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding in up to 32 whitened principal components."""
    return whitening.whiten(table(spark, tables_dir, "embeddings"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences of every document: the places of phrases that name one, and the labels
    of these and of the licence templates that its text covers. The score is the largest
    covered share of a template; a phrase counts as covered."""
    found = licenses.scan_licenses(table(spark, tables_dir, "documents"))
    named, spans = F.col("named")["label"], F.col("spans")["label"]

    def listed(labels):
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min(F.col("named")["word"]).alias("first_word"),
        F.array_max(F.col("named")["word"]).alias("last_word"), listed(named).alias("base_labels"),
        listed(F.concat(named, spans)).alias("labels"),
        F.when(F.size("named") > 0, 1.0).otherwise(
            F.coalesce(F.array_max(F.col("spans")["share"]), F.lit(0.0))).alias("score"))
