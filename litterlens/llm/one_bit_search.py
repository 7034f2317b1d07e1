"""Nearest neighbours by cosine with randomly rotated one-bit codes.

Every vector is scaled to length one, turned by random rotations, and only the
signs are kept: one bit per direction. With one more number per vector, how well
its signs stand for it, the codes give an unbiased estimate of its inner product
with any query, and a bound on the error that holds with high probability. A
search estimates all candidates from their codes, drops those whose best case is
below the worst case of enough others, and computes the exact cosine for the rest
only. Several rotations per vector narrow the bound for vectors of few
dimensions.

Equal vectors are searched once. Queries and candidates meet in blocks of bounded
size; each pair of blocks returns a few rows per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litterlens.llm.common import written

CODE_BITS = 512
CANDIDATE_BLOCK, QUERY_BLOCK = 8192, 1024


def rotations(dim: int, seed: int = 7) -> np.ndarray:
    """Random rotations side by side, about ``CODE_BITS`` directions in total."""
    rng = np.random.default_rng([seed, dim])
    return np.hstack([np.linalg.qr(rng.standard_normal((dim, dim)))[0]
                      for _ in range(max(1, CODE_BITS // dim))])


def encode(vectors: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors, and the inner product of each unit
    vector with the one that its signs stand for."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    spread = unit @ turned
    fit = np.abs(spread).sum(1) / np.sqrt(spread.shape[1] * (spread.shape[1] // vectors.shape[1]))
    return np.packbits(spread > 0, axis=1), fit


def estimate(codes: np.ndarray, fit: np.ndarray, queries: np.ndarray, turned: np.ndarray,
             z: float) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosine of every query (row) with every code (column), and the
    bound on the error of each code's estimates at ``z`` standard deviations."""
    directions, dim = turned.shape[1], turned.shape[0]
    signs = np.unpackbits(codes, axis=1, count=directions).astype(np.float32) * 2 - 1
    unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    dots = (unit @ turned).astype(np.float32) @ signs.T
    scale = np.sqrt(directions * (directions // dim)) * fit
    error = z * np.sqrt(np.maximum(1 - fit ** 2, 0) / fit ** 2 / max(directions - 1, 1))
    return dots / scale, error


def _search(k: int, z: float):
    """The search of a block of queries in a block of candidates."""
    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or block.empty:
            return pd.DataFrame({"query_key": [], "vector_key": [], "score": []})
        asked = np.frombuffer(b"".join(queries["vector"]), np.float64).reshape(len(queries), -1)
        held = np.frombuffer(b"".join(block["vector"]), np.float64).reshape(len(block), -1)
        turned = rotations(held.shape[1])
        codes = np.frombuffer(b"".join(block["code"]), np.uint8).reshape(len(block), -1)
        lengths = np.sqrt((held * held).sum(1))
        out = []
        for start in range(0, len(asked), 128):
            some = asked[start:start + 128]
            near, error = estimate(codes, block["fit"].to_numpy(), some, turned, z)
            enough = min(k, len(block))
            worst = near - error
            least = np.partition(worst, len(block) - enough, axis=1)[:, len(block) - enough]
            for i, row in enumerate(near + error >= least[:, None]):
                at = np.flatnonzero(row)
                score = (held[at] * some[i]).sum(1) / (lengths[at] * np.sqrt((some[i] ** 2).sum()))
                if len(at) > enough:
                    last = np.partition(score, len(at) - enough)[len(at) - enough]
                    at, score = at[score >= last], score[score >= last]
                out.append(pd.DataFrame({"query_key": queries["vector_key"].iat[start + i],
                                         "vector_key": block["vector_key"].to_numpy()[at],
                                         "score": score}))
        return pd.concat(out)

    return search


def index(vectors: DataFrame, k: int, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """One row per distinct valid vector: ``vector_key``, ``dim``, ``vector`` (doubles),
    ``code``, ``fit`` and the ``k`` smallest ``ids`` that hold it."""
    numbers = vectors[vector_col].cast("array<double>")
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), numbers.alias("values")).where(
        F.col("id").isNotNull() & F.col("values").isNotNull()
        & ~F.exists("values", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists("values", lambda x: x != 0))
    rows = rows.withColumn("vector_key", F.sha2(F.to_json("values").cast("binary"), 256))
    place = Window.partitionBy("vector_key").orderBy("id")
    firsts = (rows.withColumn("place", F.row_number().over(place)).where(F.col("place") <= k)
              .groupBy("vector_key").agg(F.sort_array(F.collect_set("id")).alias("ids"),
                                         F.first("values").alias("values")))

    def code(batches):
        for batch in batches:
            sizes = batch["values"].str.len()
            for dim, part in batch.groupby(sizes):
                values = np.stack(part["values"].to_list()).astype(np.float64)
                codes, fit = encode(values, rotations(int(dim)))
                yield pd.DataFrame({"vector_key": part["vector_key"], "dim": int(dim),
                                    "vector": [v.tobytes() for v in values],
                                    "code": [c.tobytes() for c in codes], "fit": fit,
                                    "ids": part["ids"]})

    return firsts.mapInPandas(code, "vector_key string, dim int, vector binary, code binary, "
                                    "fit double, ids array<long>")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, z: float = 3.0,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries``, itself excepted:
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact cosine.

    ``queries`` are rows of ``vectors``. Ties go to the smaller id, and a query with
    fewer candidates gets them all. Vectors that are null, zero or hold a null or
    non-finite number take no part; vectors of different lengths never meet.
    Repeated rows count once.
    """
    held = written(index(vectors, k + 1, id_col, vector_col), "codes")
    sizes = held.groupBy("dim").agg(F.count(F.lit(1)).alias("n"))
    asking = written(queries.select(queries[id_col].cast("long").alias("query_id"), F.sha2(
        F.to_json(queries[vector_col].cast("array<double>")).cast("binary"), 256)
        .alias("query_key")).distinct(), "queries")
    wanted = asking.select(F.col("query_key").alias("vector_key")).distinct()
    asked = written(held.join(wanted, "vector_key").select("dim", "vector_key", "vector"), "asked")
    counts = sizes.join(asked.groupBy("dim").agg(F.count(F.lit(1)).alias("asked")), "dim").select(
        "dim", F.ceil(F.col("n") / CANDIDATE_BLOCK).alias("blocks"),
        F.ceil(F.col("asked") / QUERY_BLOCK).alias("query_blocks"))

    def placed(rows: DataFrame, own: str, other: str, name: str, other_name: str) -> DataFrame:
        """Rows in a block of their own side, once for every block of the other."""
        return rows.join(counts, "dim").withColumn(
            name, F.pmod(F.xxhash64("vector_key"), F.col(own))).withColumn(
            other_name, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))

    left = placed(asked, "query_blocks", "blocks", "q", "c").select("dim", "q", "c", "vector_key", "vector")
    right = placed(held, "blocks", "query_blocks", "c", "q").select(
        "dim", "q", "c", "vector_key", "vector", "code", "fit")
    found = left.groupBy("dim", "q", "c").cogroup(right.groupBy("dim", "q", "c")).applyInPandas(
        _search(k + 1, z), "query_key string, vector_key string, score double")

    def best(rows: DataFrame, by: str, most: int) -> DataFrame:
        order = Window.partitionBy(by).orderBy(F.desc("score"), "vec_id")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    by_vector = best(found.join(held.select("vector_key", "ids"), "vector_key").select(
        "query_key", "score", F.explode("ids").alias("vec_id")), "query_key", k + 1).drop("rank")
    return best(asking.join(by_vector, "query_key").where("vec_id != query_id"), "query_id", k).select(
        "query_id", "rank", "vec_id", "score")
