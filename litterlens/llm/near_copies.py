"""Similarity join of documents on word shingles with Bayesian pruning.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles is at least the threshold. The join runs in these steps:

1. Every text becomes a set of shingle hashes and a MinHash signature. Texts
   with equal sets form one class, which goes on as a single representative, so
   copies cost nothing further however many there are.
2. Representatives that agree on a whole band of their signatures are
   candidates. They are tied to one member of each shared bucket, never pair by
   pair, and joined into candidate groups.
3. Groups are cut into blocks of bounded size, and every two blocks of a group
   meet in one task. There all pairs compare their MinHash values a few at a
   time. After each step a pair is dropped once the posterior probability that
   its similarity reaches the threshold is below ``tolerance``.
4. Pairs that are left are verified exactly on their shingle sets. A task
   returns no pairs, only each document's number of links and a spanning forest
   of the links, at most one row per document.

With the default 30 bands of 6 values, a pair at exactly 0.8 becomes a
candidate with probability 0.9999.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litterlens.functions.batches import large_batches
from litterlens.llm.common import bit_map, connected_groups, keyed_texts, on_map, without, written
from litterlens.llm.shingles import (SLICE_BYTES, distinct, mix, shingle_hashes, text_slices,
                                     word_characters)

BANDS, BAND_VALUES = 30, 6
STEP = 20  # MinHash values compared between two looks at the posterior
BLOCK, BLOCK_SHINGLES = 256, 2_000_000  # most that a task takes of a group from each side


def signatures(hashes: np.ndarray, bounds: np.ndarray, n_values: int) -> np.ndarray:
    """MinHash values of every run of ``hashes``, of which none may be empty. The
    last 16 bits of each value are kept; unequal values share them by chance
    once in 65,536 comparisons."""
    seeds = mix(np.arange(1, n_values + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.empty((len(bounds) - 1, n_values), np.uint16)
    low = hashes.astype(np.uint32)
    high = (hashes >> np.uint64(32)).astype(np.uint32)
    for k, seed in enumerate(seeds):
        values = low * np.uint32(seed & np.uint64(0xFFFFFFFF))
        values ^= high
        values *= np.uint32((seed >> np.uint64(32)) | np.uint64(1))
        out[:, k] = np.minimum.reduceat(values, bounds[:-1])
    return out


def least_agreements(threshold: float, tolerance: float, n_values: int,
                     step: int = STEP) -> dict[int, int]:
    """For each number of compared values, the fewest agreements at which a pair
    is kept. With a uniform prior on the similarity, its posterior after ``m``
    agreements in ``n`` comparisons is Beta(m + 1, n - m + 1); its tail beyond
    the threshold equals the chance of at most ``m`` successes in ``n + 1``
    draws of that probability."""
    out = {}
    for n in range(step, n_values + 1, step):
        tail, m = 0.0, -1
        while tail < tolerance:
            m += 1
            tail += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out[n] = m
    return out


def shingled(docs: DataFrame) -> DataFrame:
    """``id``, ``text_key``, ``set_key`` (hash of the distinct shingles; null for
    a text without words), their number and the MinHash signature. Takes the
    result of ``keyed_texts``."""
    n_values = BANDS * BAND_VALUES
    kind = docs.schema["id"].dataType.simpleString()

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        in_word = word_characters()
        for batch in large_batches(batches):
            for part, texts in text_slices(batch["text"], SLICE_BYTES):
                hashes, bounds = shingle_hashes(texts, in_word)
                filled = np.flatnonzero(np.diff(bounds))
                keys, sizes = [None] * len(texts), np.zeros(len(texts), np.int64)
                values = [None] * len(keys)
                if len(filled):
                    rows = signatures(hashes, np.append(bounds[filled], bounds[-1]), n_values)
                    for i, row in zip(filled, rows):
                        own = distinct(hashes[bounds[i]:bounds[i + 1]])
                        keys[i] = f"{int(own.sum()):016x}{int(mix(own).sum()):016x}"
                        sizes[i], values[i] = len(own), row.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(part.start, len(keys)),
                     batch["text_key"].slice(part.start, len(keys)), pa.array(keys, pa.string()),
                     pa.array(sizes), pa.array(values, pa.binary())],
                    ["id", "text_key", "set_key", "n_shingles", "signature"])

    return docs.mapInArrow(expand, f"id {kind}, text_key long, set_key string, n_shingles long, "
                                   "signature binary")


def _band_keys(classes: DataFrame) -> DataFrame:
    """``set_key`` and ``bucket`` for every band of every class."""
    width = 2 * BAND_VALUES
    return classes.select("set_key", F.explode(F.expr(
        f"transform(sequence(0, {BANDS - 1}), "
        f"k -> xxhash64(k, substring(signature, k * {width} + 1, {width})))")).alias("bucket"))


def _compare(threshold: float, tolerance: float):
    """The comparison of two blocks of one candidate group."""
    fewest = least_agreements(threshold, tolerance, BANDS * BAND_VALUES)

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("set_key", ignore_index=True)
        left = np.flatnonzero(block["side"].to_numpy() != 1)
        same = bool((block["side"] == 2).any())
        right = left if same else np.flatnonzero(block["side"].to_numpy() == 1)
        values = np.stack([np.frombuffer(s, np.uint16) for s in block["signature"]])
        alive = np.triu(np.ones((len(left), len(right)), bool), 1) if same else \
            np.ones((len(left), len(right)), bool)
        a, b = np.nonzero(alive)
        agreed = np.zeros(len(a), np.int32)
        for n, least in fewest.items():
            step = slice(n - STEP, n)
            for k in range(step.start, step.stop):
                agreed += values[left[a], k] == values[right[b], k]
            keep = agreed >= least
            a, b, agreed = a[keep], b[keep], agreed[keep]
            if not len(a):
                break
        a, b = left[a], right[b]
        if len(a):
            linked = _similar(block["shingles"], a, b, threshold)
            a, b = a[linked], b[linked]
        copies = block["copies"].to_numpy()
        links = np.bincount(a, copies[b], len(block)) + np.bincount(b, copies[a], len(block))
        root = _forest(a, b, len(block))
        out = pd.DataFrame({"set_key": block["set_key"], "links": links.astype(np.int64),
                            "tied_to": block["set_key"].to_numpy()[root]})
        return out[out["links"] > 0]

    return compare


def _similar(shingles: pd.Series, a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Whether the sets of the pairs (a, b) reach the threshold. Shared shingles
    are counted with matrix products over a few thousand shingles at a time."""
    used = np.unique(np.concatenate([a, b]))
    sets = [np.frombuffer(shingles.iloc[i], np.uint64) for i in used]
    place = np.zeros(len(shingles), np.int64)
    place[used] = np.arange(len(used))
    sizes = np.array([len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True,
                                      return_counts=True)
    row = np.repeat(np.arange(len(used)), sizes)
    shared = count[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(used), len(used)), np.float64)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [start, start + width])
        present = np.zeros((len(used), width), np.float32)
        present[row[lo:hi], column[lo:hi] - start] = 1
        common += present @ present.T
    both = common[place[a], place[b]]
    return both >= threshold * (sizes[place[a]] + sizes[place[b]] - both) - 1e-9


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes, the smallest node that the links lead to."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def link_near_copies(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-4,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``text_key`` (hash of the text),
    ``class_id``, ``links``, ``copies`` and ``is_first``.

    ``links`` is the number of other documents whose similarity to this one is at
    least ``threshold``; ``copies`` of them have the very same shingles.
    Documents that are linked, directly or through others, share a ``class_id``,
    the smallest id among them; ``is_first`` marks the document that has it.
    Texts that are null, empty or hold no word have
    no links and a class of their own, with their own id as ``class_id``. Rows
    with a null or repeated id count as documents of their own.
    """
    texts = keyed_texts(docs, id_col, text_col)
    members = written(shingled(texts), "signatures")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key"))
    classes = written(members.where("set_key is not null").groupBy("set_key").agg(
        F.count(F.lit(1)).alias("copies"), F.min("n_shingles").alias("n_shingles"),
        F.min("signature").alias("signature"), first.alias("first")), "classes")

    buckets = _band_keys(classes)
    shared = (buckets.groupBy("bucket").agg(F.min("set_key").alias("first"),
                                            F.max("set_key").alias("last"))
              .where(F.col("first") != F.col("last")).select("bucket", "first"))
    ties = (buckets.join(shared, "bucket")
            .select(F.col("set_key").alias("a"), F.col("first").alias("b")))
    groups = written(connected_groups(ties), "groups")

    found = written(_verified(texts, classes, groups, threshold, tolerance), "verified")
    links = found.groupBy("set_key").agg(F.sum("links").alias("links"))
    final = connected_groups(found.select(F.col("set_key").alias("a"),
                                          F.col("tied_to").alias("b")))
    placed = (classes.select("set_key", "copies", "first").join(links, "set_key", "left")
              .join(final.select(F.col("node").alias("set_key"), "group"), "set_key", "left")
              .withColumn("group", F.coalesce("group", "set_key")))
    heads = placed.groupBy("group").agg(F.min("first").alias("head"))
    known = placed.join(heads, "group").select(
        "set_key", "head", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        (F.col("copies") - 1).alias("copies"))
    alone = F.col("head").isNull()
    return members.select("id", "text_key", "set_key").join(known, "set_key", "left").select(
        F.col("id").alias("doc_id"), "text_key",
        F.when(alone, F.col("id")).otherwise(F.col("head.id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("copies", F.lit(0)).alias("copies"),
        (alone | (F.col("id").eqNullSafe(F.col("head.id"))
                  & F.col("text_key").eqNullSafe(F.col("head.text_key")))).alias("is_first"))


def _verified(texts: DataFrame, classes: DataFrame, groups: DataFrame, threshold: float,
              tolerance: float) -> DataFrame:
    """Links within the candidate groups: per class and pair of blocks its number
    of linked documents and a class it is tied to."""
    kept = ["group", "set_key", "copies", "n_shingles", "signature"]
    listed = groups.join(classes, groups["node"] == classes["set_key"]).select(
        *kept, F.col("first.id").alias("first_id"), F.col("first.text_key").alias("first_key"))
    wanted = bit_map(listed, "first_key")
    kind = texts.schema["id"].dataType.simpleString()

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        in_word = word_characters()
        for batch in large_batches(batches):
            keys = batch["text_key"].to_numpy().view(np.uint64)
            batch = batch.take(pa.array(np.flatnonzero(on_map(wanted, keys))))
            for part, texts in text_slices(batch["text"], SLICE_BYTES):
                hashes, bounds = shingle_hashes(texts, in_word)
                sets = [distinct(hashes[x:y]).tobytes() for x, y in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(part.start, len(sets)),
                     batch["text_key"].slice(part.start, len(sets)), pa.array(sets, pa.binary())],
                    ["id", "text_key", "shingles"])

    sets = texts.mapInArrow(expand, f"id {kind}, text_key long, shingles binary")
    ready = listed.join(sets, (F.col("first_key") == F.col("text_key"))
                        & F.col("first_id").eqNullSafe(F.col("id"))).dropDuplicates(["set_key"])
    sizes = groups.join(classes, groups["node"] == classes["set_key"]).groupBy("group").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK),
                   F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    placed = ready.join(sizes, "group").withColumn(
        "block", F.expr("pmod(xxhash64(set_key), blocks)"))
    # side 2: a block against itself; 0 and 1: the two sides of a pair of blocks.
    met = placed.withColumn("with", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "group", F.least("block", "with").alias("x"), F.greatest("block", "with").alias("y"),
        F.expr("case when block = with then 2 when block < with then 0 else 1 end").alias("side"),
        "set_key", "copies", "signature", "shingles")
    return met.groupBy("group", "x", "y").applyInPandas(
        _compare(threshold, tolerance), "set_key string, links long, tied_to string")


def one_of_each(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class of near copies, the one with the
    smallest id; of rows that are equal in id and text, one stays."""
    found = written(link_near_copies(docs, threshold, id_col=id_col, text_col=text_col), "copies")
    kept = without(docs, found.where("not is_first").select(F.col("doc_id").alias("id"),
                                                            "text_key"), id_col, text_col)
    repeated = (found.where("is_first and copies > 0").groupBy("doc_id", "text_key").count()
                .where("count > 1").select(F.col("doc_id").alias("id"), "text_key"))
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated, kept[id_col].eqNullSafe(repeated["id"])
                      & (F.xxhash64(kept[text_col]) == repeated["text_key"]), "left_semi")
    return without(kept, repeated, id_col, text_col).union(
        again.dropDuplicates([id_col, text_col]))
