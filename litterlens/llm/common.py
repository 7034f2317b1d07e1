"""Helpers shared by the corpus operators: pruned inputs, written intermediate
tables and a distributed search for connected groups."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litterlens.session import new_location

BROADCAST_ROWS = 500_000  # of two 8-byte columns
MAP_BITS = 24


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``id``, ``text`` and ``text_key`` of a document table. ``text_key`` is
    a hash of the text, so that rows with a null or repeated id stay apart
    unless they are equal."""
    text = docs[text_col]
    return docs.select(docs[id_col].alias("id"), text.alias("text"),
                       F.xxhash64(text).alias("text_key"))


def written(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written once as Parquet in the session's shared folder and read
    back, so that a lost executor never causes the work behind it to run again."""
    spark = df.sparkSession
    path = new_location(spark, kind)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def without(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """``docs`` without the rows named by ``dropped`` (``id`` and ``text_key`` as
    in ``keyed_texts``). A list of up to ``BROADCAST_ROWS`` rows is sent to every
    executor so that texts stay where they are; a longer one is joined with a
    shuffle."""
    listed = written(dropped.select(F.col("id").alias("_gone_id"),
                                    F.col("text_key").alias("_gone_key")).distinct(), "dropped")
    if listed.count() <= BROADCAST_ROWS:
        listed = F.broadcast(listed)
    return docs.join(listed, docs[id_col].eqNullSafe(F.col("_gone_id"))
                     & F.xxhash64(docs[text_col]).eqNullSafe(F.col("_gone_key")), "left_anti")


def bit_map(hashes: DataFrame, column: str) -> np.ndarray:
    """A map of fixed size (2 MB) with the bit of every 64-bit hash set, by which
    a task can tell most rows that a later join would drop. It is gathered as at
    most 2^18 words; the fuller it is, the more rows pass."""
    words = (hashes.select(F.shiftrightunsigned(column, 64 - MAP_BITS).alias("place"))
             .groupBy(F.shiftright("place", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits"))
             .toPandas())
    out = np.zeros(2 ** (MAP_BITS - 6), np.int64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return out.view(np.uint64)


def on_map(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``hashes`` have their bit set."""
    place = hashes >> np.uint64(64 - MAP_BITS)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def connected_groups(edges: DataFrame) -> DataFrame:
    """Group the nodes of an undirected graph: (``node``, ``group``) for every node
    of ``edges`` (columns ``a`` and ``b``), with ``group`` the smallest node that
    it is linked to directly or through others.

    Works by alternating star contraction: every node in turn hangs its larger,
    then its smaller neighbours on the smallest node it knows, until each group
    is one star. Each step is a grouped minimum and a join, the number of edges
    never grows, and the number of steps follows the logarithm of a chain's
    length. Every other step is written to the shared folder.
    """
    a, b = F.col("a"), F.col("b")
    stars = written(edges.where(a != b)
                    .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
                    "links")
    before = None
    while True:
        mark = stars.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == before:
            return (stars.select(F.col("u").alias("node"), F.col("v").alias("group"))
                    .union(stars.select(F.col("v").alias("node"), F.col("v").alias("group"))
                           .distinct()))
        before = mark
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = (both.where("v > u").join(least, "u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = (larger.join(least, "u").where("v != m")
                   .select(F.col("v").alias("u"), F.col("m").alias("v"))
                   .union(least.select("u", F.col("m").alias("v"))).distinct())
        stars = written(smaller, "links")
