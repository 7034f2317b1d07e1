"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to three bytes long with the counts
of the bytes that followed them in training. A text's code length in a language
is the number of bits that an arithmetic coder would need under these frozen
counts: each byte is coded in its longest known context that has seen it, after
the escapes from the longer ones. The probability of an escape is the share
d / (n + d) of a context with n followers of d kinds, that of a byte seen c
times c / (n + d). A byte without any count costs the escapes and 8 bits. The
language with the shortest code, its own frequency included, is the answer.

Training counts every byte of every labelled text; scoring reads every byte of
every text. The trees stay small however much text there is: a run of bytes that
makes up less than one part in ``PARTS`` of its language counts in its shorter
context only. They become a few arrays, so that a batch of texts is scored with
array look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litterlens.functions.batches import large_batches
from litterlens.llm.common import keyed_texts, without
from litterlens.llm.shingles import SLICE_BYTES, text_slices

PARTS = 1 << 20  # most runs of one length that a language's tree can hold
COUNT_BYTES = 2_000_000  # of texts whose runs are counted at once
UNKNOWN = "und"
PLAIN_BITS = 8.0  # a byte; here a code is no shorter than the text itself
LEAST_TEXTS = 20
_LEAD = b"   "  # stands before every text, so that its first bytes have a context too


@dataclass
class Trees:
    """Code lengths in bits by run of bytes and language. Runs of up to two bytes
    are their own row number; longer ones have a row if they occur in training,
    and row 0 stands for all others."""

    languages: list[str]
    prior: np.ndarray
    code2: np.ndarray  # last byte after the one before it
    escape2: np.ndarray
    runs3: np.ndarray
    code3: np.ndarray
    escape3: np.ndarray
    runs4: np.ndarray
    code4: np.ndarray


def held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept from training, decided by its id alone."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_sample(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang`` and ``text`` of all labelled texts, whole."""
    return docs.select(docs[lang_col].alias("lang"), docs[text_col].alias("text")).where(
        F.col("lang").isNotNull() & (F.length("text") > 0))


def _count_runs(sample: DataFrame) -> pd.DataFrame:
    """Counts of all runs of four bytes by language. Rare runs are counted together by
    their last three bytes, and if these are rare too by the last two; ``size`` tells how
    many bytes of a run are left."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in large_batches(batches):
            for lang in batch["lang"].unique().to_pylist():
                own = batch.filter(pa.compute.equal(batch["lang"], lang))["text"]
                for _, texts in text_slices(own, COUNT_BYTES):
                    runs, n = np.unique(_runs(texts)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(runs)), pa.array(runs.astype(np.int64)), pa.array(n)],
                        ["lang", "run", "n"])

    sizes = sample.groupBy("lang").agg((F.sum(F.octet_length("text")) / PARTS).alias("least")).collect()
    least = sample.sparkSession.createDataFrame(sizes, "lang string, least double")
    runs = (sample.mapInArrow(count, "lang string, run long, n long")
            .groupBy("lang", "run").agg(F.sum("n").alias("n"))
            .join(F.broadcast(least), "lang").withColumn("size", F.lit(4)))
    for size in (4, 3):
        rare = (F.col("size") == size) & (F.col("n") < F.col("least"))
        last = F.col("run").bitwiseAND(F.lit(256 ** (size - 1) - 1))
        runs = (runs.select("lang", "least", "n", F.when(rare, last).otherwise(F.col("run")).alias("run"),
                            F.when(rare, size - 1).otherwise(F.col("size")).alias("size"))
                .groupBy("lang", "least", "size", "run").agg(F.sum("n").alias("n")))
    return runs.select("lang", "size", "run", "n").toPandas()


def _runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every text the run of four bytes that ends there, and the
    place of each text's first byte (with one more entry for the end)."""
    encoded = [_LEAD + t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8).astype(np.uint32)
    run = data.copy()
    for k in (1, 2, 3):
        run[k:] |= data[:-k] << np.uint32(8 * k)
    sizes = np.array([len(e) for e in encoded])
    ends = np.concatenate([[0], np.cumsum(sizes)])
    lead = (ends[:-1, None] + np.arange(len(_LEAD))).ravel()
    return np.delete(run, lead), ends - len(_LEAD) * np.arange(len(ends))


def build_trees(counts: pd.DataFrame, texts: dict[str, int]) -> Trees:
    """Turn counts of runs of up to four bytes into tables of code lengths. ``texts``
    has the number of labelled texts of each language."""
    languages = sorted(texts)
    column = counts["lang"].map({name: k for k, name in enumerate(languages)}).to_numpy(np.int64)
    run, n, length = (counts[name].to_numpy(np.int64) for name in ("run", "n", "size"))
    run3, run4 = run[length == 3], run[length == 4]

    def table(runs: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts, context totals and kinds of followers for runs of ``size`` bytes."""
        seen = np.zeros((len(runs), len(languages)))
        own = length >= size
        np.add.at(seen, (np.searchsorted(runs, run[own] & (256 ** size - 1)), column[own]), n[own])
        context, place = np.unique(runs >> 8, return_inverse=True)
        total, kinds = np.zeros((2, len(context), len(languages)))
        np.add.at(total, place, seen)
        np.add.at(kinds, place, seen > 0)
        return seen, (total, kinds, context), place

    def bits(seen, stats, place, shorter):
        total, kinds, context = stats
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
            own = -np.log2(seen / (total + kinds)[place])
        return np.where(seen > 0, own, escape[place] + shorter), escape, context

    code1, _, _ = bits(*table(np.arange(256), 1), 8.0)
    code2, escape2, _ = bits(*table(np.arange(65536), 2), np.tile(code1, (256, 1)))
    runs3 = np.unique(np.concatenate([run3, run4 & 0xFFFFFF, run4 >> 8]))
    code3, escape, context = bits(*table(runs3, 3), code2[runs3 & 0xFFFF])
    escape_of2 = np.zeros((65536, len(languages)))
    escape_of2[context] = escape
    runs4 = np.unique(run4)
    code4, escape, context = bits(*table(runs4, 4), code3[np.searchsorted(runs3, runs4 & 0xFFFFFF)])
    escape3 = np.zeros(code3.shape)
    escape3[np.searchsorted(runs3, context)] = escape
    none = np.zeros((1, len(languages)))
    known = np.array([texts[name] for name in languages], float)
    f = np.float32
    return Trees(languages, -np.log2(known / known.sum()) if len(known) else known,
                 code2.astype(f), escape_of2.astype(f), runs3, np.vstack([none, code3]).astype(f),
                 np.vstack([none, escape3]).astype(f), runs4, np.vstack([none, code4]).astype(f))


def train(sample: DataFrame, labelled: DataFrame, lang_col: str = "lang") -> Trees:
    """Trees from the texts of ``sample``; ``labelled`` gives the languages' frequencies."""
    texts = dict(labelled.where(F.col(lang_col).isNotNull()).groupBy(lang_col).count().collect())
    counts = _count_runs(sample)
    return build_trees(counts, {k: n for k, n in texts.items() if k in set(counts["lang"])})


class Scorer:
    """Code lengths of texts under given trees."""

    def __init__(self, trees: Trees):
        self.trees = trees
        self.row3 = np.zeros(1 << 24, np.int32)  # only pages with entries take memory
        self.row3[trees.runs3] = np.arange(1, len(trees.runs3) + 1)
        self.row4 = np.zeros((len(trees.runs3) + 1) * 256, np.int32)
        self.row4[self._child(trees.runs4)] = np.arange(1, len(trees.runs4) + 1)

    def _child(self, runs: np.ndarray) -> np.ndarray:
        return self.row3[runs & 0xFFFFFF].astype(np.int64) * 256 + (runs >> 24)

    def bits(self, texts: list[str]) -> np.ndarray:
        """Code length of every text (row) in every language (column)."""
        trees = self.trees
        runs, starts = _runs(texts)
        row3, row4 = self.row3[runs & np.uint32(0xFFFFFF)], self.row4[self._child(runs)]
        cost = trees.code4[row4]
        rare = np.flatnonzero(row4 == 0)
        if len(rare):
            run, own = runs[rare], row3[rare]
            more = trees.escape3[self.row3[run >> np.uint32(8)]] + trees.code3[own]
            rarer = np.flatnonzero(own == 0)
            run = run[rarer]
            more[rarer] += (trees.escape2[(run >> np.uint32(8)) & np.uint32(0xFFFF)]
                            + trees.code2[run & np.uint32(0xFFFF)])
            cost[rare] = more
        out = np.zeros((len(texts), len(trees.languages)))
        filled = np.flatnonzero(np.diff(starts))
        if len(filled):
            out[filled] = np.add.reduceat(cost, starts[filled], dtype=np.float64)
        return out


def identify(docs: DataFrame, trees: Trees, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``text_key`` (hash of the text),
    ``lang_pred``, ``score`` (the language's posterior probability among the
    learned ones) and ``bits_per_byte`` (length of the shortest code).

    A text that is null or has no letter gets ``und``, score 0 and no code length,
    as does every text if there was nothing to learn from. Of languages with equal
    codes the first in alphabetical order wins; repeated rows are judged alike.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    names = np.array(trees.languages + [UNKNOWN])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(trees) if trees.languages else None
        for batch in large_batches(batches):
            n = batch.num_rows
            best, share, rate = np.full(n, len(names) - 1), np.zeros(n), np.full(n, np.nan)
            rows = np.flatnonzero(batch["readable"].to_numpy(zero_copy_only=False))
            readable_texts = batch["text"].take(pa.array(rows if scorer else rows[:0]))
            for part, texts in text_slices(readable_texts, SLICE_BYTES):
                bits = scorer.bits(texts)
                total = bits + trees.prior
                at = rows[part]
                best[at] = total.argmin(1)
                share[at] = 1 / np.exp2(np.maximum(total.min(1)[:, None] - total, -1000)).sum(1)
                size = np.array([len(t.encode("utf-8", "surrogatepass")) for t in texts])
                rate[at] = bits.min(1) / size
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["text_key"], pa.array(names[best].tolist(), pa.string()),
                 pa.array(share), pa.array(rate, mask=np.isnan(rate))],
                ["doc_id", "text_key", "lang_pred", "score", "bits_per_byte"])

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return keyed_texts(docs, id_col, text_col).withColumn("readable", readable).mapInArrow(
        score, f"doc_id {kind}, text_key long, lang_pred string, score double, "
               "bits_per_byte double")


def code_bounds(docs: DataFrame, quantile: float = 0.99, margin: float = 1.5,
                id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, float]:
    """The bits a byte up to which a text counts as written in a language.

    All labelled texts that are held out are coded by trees that all others trained.
    ``quantile`` of those recognised as their own language need no more than some
    length, and ``margin`` times that is the bound, since short texts and those with
    names, numbers or quotations take longer codes than most. A language with fewer
    than ``LEAST_TEXTS`` such texts gets no bound.
    """
    apart = held_out(docs[id_col])
    known = docs.where(~apart)
    trees = train(training_sample(known, text_col, lang_col), known, lang_col)
    found = identify(training_sample(docs.where(apart), text_col, lang_col),
                     trees, "lang", "text").where(F.col("doc_id") == F.col("lang_pred"))
    # Texts of equal length to a thousandth of a bit are counted first, so that the
    # quantile needs a few thousand numbers, whatever the number of texts.
    rates = (found.groupBy("doc_id", F.round("bits_per_byte", 3).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
             .groupBy("doc_id").agg(F.percentile("bits", F.lit(quantile), F.col("n")).alias("rate"),
                                    F.sum("n").alias("texts")))
    return {r["doc_id"]: min(PLAIN_BITS, margin * r["rate"])
            for r in rates.where(F.col("texts") >= LEAST_TEXTS).collect()}


def in_known_language(docs: DataFrame, trees: Trees, bounds: dict[str, float],
                      id_col: str = "doc_id", text_col: str = "text",
                      lang_col: str = "lang") -> DataFrame:
    """``docs`` without texts that are in none of the learned languages: those
    without letters, and those whose code in the best language has more bits a byte
    than its bound (see ``code_bounds``), or ``PLAIN_BITS`` if it has none. That is
    also the bound of texts labelled with a learned language: the label says more
    than the length of the code, which numbers and keys in a short text drive up."""
    labelled = F.coalesce(docs[lang_col].isin(trees.languages), F.lit(False))
    most = F.lit(PLAIN_BITS)
    for lang, bits in bounds.items():
        most = F.when(F.col("lang_pred") == lang, bits).otherwise(most)
    found = (identify(docs.where(labelled), trees, id_col, text_col).withColumn("most", F.lit(PLAIN_BITS))
             .union(identify(docs.where(~labelled), trees, id_col, text_col).withColumn("most", most)))
    return without(docs, found.where((F.col("lang_pred") == UNKNOWN) | (F.col("bits_per_byte") > F.col("most")))
                   .select(F.col("doc_id").alias("id"), "text_key"), id_col, text_col)
