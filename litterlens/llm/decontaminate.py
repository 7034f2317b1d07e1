"""Finding benchmark items inside documents.

Test items are short and documents may be long, so the share of a document that
an item fills says nothing. What counts is containment: the share of the
item's distinct five-word shingles that the document holds.

Items are partitioned by size. All items of a partition get a MinHash sketch of
one length: their smallest shingle hashes, one more than an item of that
partition may lack at the threshold. A document that reaches the threshold
therefore holds at least one hash of the sketch, whatever its own length, and
the search misses nothing. Documents that meet a sketch are then verified
exactly by counting the shingles that they share with the item.

An item of one to four words is a single shingle of all its words. Where there are such
items, documents are also searched for all runs of as many words.

A single pass reads the texts. It tests shingles against two bit maps of fixed
size (sketch hashes and all item hashes); what passes is joined with the items'
hashes, so false hits of the maps fall away. Neither items nor documents are
collected, and texts are not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litterlens.functions.batches import large_batches
from litterlens.llm.common import bit_map, keyed_texts, on_map, without, written
from litterlens.llm.shingles import (SHINGLE_WORDS, SLICE_BYTES, distinct_shingles, shingle_hashes,
                                     text_slices, word_characters, word_hashes)


def sketch_size(n_shingles: np.ndarray | int, threshold: float) -> np.ndarray:
    """Sketch length of the size partition that holds items of ``n_shingles``.
    Partitions end at 15, 31, 63, ... shingles."""
    largest = np.maximum(2 ** np.ceil(np.log2(np.asarray(n_shingles) + 1)), 16) - 1
    return np.floor((1 - threshold) * largest + 1e-9).astype(int) + 1


def item_shingles(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                  threshold: float = 0.8) -> DataFrame:
    """One row per item and distinct shingle: ``item_id``, ``item_key``,
    ``n_shingles``, ``hash``, whether the hash belongs to the item's sketch, and the
    ``words`` of a shingle (fewer than five only in a shorter item). Items without a word
    give no row."""
    kind = benchmark.schema[id_col].dataType.simpleString()

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        in_word = word_characters()
        for batch in large_batches(batches):
            texts = batch["text"].to_pylist()
            sets = distinct_shingles(texts, in_word)
            words = np.minimum(np.diff(word_hashes(texts, in_word)[1]), SHINGLE_WORDS)
            sizes = np.array([len(s) for s in sets])
            rows = np.repeat(np.arange(len(sets)), sizes)
            if len(rows):
                place = np.concatenate([np.arange(n) for n in sizes])
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(rows)), batch["text_key"].take(pa.array(rows)),
                     pa.array(sizes[rows]), pa.array(np.concatenate(sets).view(np.int64)),
                     pa.array(place < sketch_size(sizes, threshold)[rows]), pa.array(words[rows])],
                    ["item_id", "item_key", "n_shingles", "hash", "in_sketch", "words"])

    return keyed_texts(benchmark, id_col, text_col).distinct().mapInArrow(
        expand, f"item_id {kind}, item_key long, n_shingles long, hash long, in_sketch boolean, "
                f"words long")


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8,
               id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Returns ``doc_id``, ``item_id``, ``matched`` (distinct shingles of the item
    found in the document), ``n_shingles`` (of the item), ``containment``
    (their quotient, at least ``threshold``) and ``text_key`` (hash of the
    document's text). Null and empty texts on either side match nothing;
    repeated rows give one pair; rows with null ids are judged like any other.
    """
    items = written(item_shingles(benchmark, item_id_col, item_text_col, threshold), "items")
    sketches, whole = bit_map(items.where("in_sketch"), "hash"), bit_map(items, "hash")
    short = [r.words for r in items.where(F.col("words") < SHINGLE_WORDS).select("words").distinct().collect()]
    kind = docs.schema[id_col].dataType.simpleString()

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        in_word = word_characters()
        for batch in large_batches(batches):
            for part, texts in text_slices(batch["text"], SLICE_BYTES):
                runs = [_shared_shingles(texts, in_word, sketches, whole)] + [
                    _short_runs(texts, in_word, whole, n) for n in short]
                found, text = (np.concatenate(column) for column in zip(*runs))
                if len(found):
                    rows = pa.array(text + part.start)
                    yield pa.RecordBatch.from_arrays(
                        [batch["id"].take(rows), batch["text_key"].take(rows),
                         pa.array(found.view(np.int64))], ["doc_id", "text_key", "hash"])

    found = keyed_texts(docs, id_col, text_col).where("text is not null").mapInArrow(
        hits, f"doc_id {kind}, text_key long, hash long")
    return (found.join(items, "hash")
            .groupBy("doc_id", "text_key", "item_id", "item_key", "n_shingles")
            .agg(F.count_distinct("hash").alias("matched"), F.max("in_sketch").alias("met"))
            .where(F.col("met") & (F.col("matched") >= threshold * F.col("n_shingles") - 1e-9))
            .select("doc_id", "item_id", "matched", "n_shingles",
                    (F.col("matched") / F.col("n_shingles")).alias("containment"), "text_key")
            .distinct())


def _shared_shingles(texts: list[str | None], in_word: np.ndarray, sketches: np.ndarray,
                     whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The item shingles of those texts that hold a hash of a sketch, and for
    each the place of its text."""
    hashes, bounds = shingle_hashes(texts, in_word, SHINGLE_WORDS)
    hits = np.flatnonzero(on_map(whole, hashes))
    text = np.searchsorted(bounds, hits, side="right") - 1
    met = np.zeros(len(texts), bool)
    met[text[on_map(sketches, hashes[hits])]] = True
    return hashes[hits[met[text]]], text[met[text]]


def _short_runs(texts: list[str | None], in_word: np.ndarray, whole: np.ndarray,
                n: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``n`` words that may be an item, once for each text, and the place of
    their text."""
    hashes, bounds = shingle_hashes(texts, in_word, n)
    hits = np.flatnonzero(on_map(whole, hashes))
    text = np.searchsorted(bounds, hits, side="right") - 1
    pairs = np.unique(np.rec.fromarrays([hashes[hits], text]))
    return pairs["f0"], pairs["f1"]


def without_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that contain a benchmark item, however short: leave
    items such as single words out of ``benchmark`` unless every text with them is to go."""
    leaks = find_leaks(docs, benchmark, threshold, id_col, text_col)
    return without(docs, leaks.select(F.col("doc_id").alias("id"), "text_key"), id_col, text_col)
