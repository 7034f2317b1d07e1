"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors form a matrix X with one row per vector. The method alternates
two products, each one distributed pass over the rows: u = X v, and then X' u, which
gives the next v. Every new direction is made orthogonal to all earlier ones. In these
directions X is an upper bidiagonal matrix no larger than the number of dimensions, and
its singular value decomposition yields the principal components and their deviations.

A vector u has an entry per row and is never stored: it is always X w for some short
w, which the tasks get instead. Spark's driver only holds vectors of as many numbers
as there are dimensions.

Numbers are first put on a whole-number grid, so that their sums, and with them the
centre, are exact in whatever order tasks add them up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litterlens.functions.batches import large_batches
from litterlens.llm.common import written

GRID_STEPS, GRID_ORIGIN = 64, 1_000_000
LARGEST = 2.0 ** 52 / GRID_STEPS  # numbers from here on have no exact place on the grid
BLOCK_ROWS = 2048
LEAST_DEVIATION = 1e-8  # of the largest; below it a component is rounding error
OUTPUT = ("component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def on_grid(vector: Column) -> Column:
    """Each number c as the whole number floor(64 c) + 1,000,000."""
    return F.transform(vector.cast("array<double>"),
                       lambda c: F.floor(c * GRID_STEPS).cast("long") + GRID_ORIGIN)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(rows: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray], size: int,
           kind: str = "double") -> np.ndarray:
    """The sum of ``part`` (``size`` numbers) over all matrices that the tasks read."""
    dtype = np.int64 if kind == "long" else np.float64

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype)
        for batch in batches:
            if column == "block":
                for block in batch[column]:
                    width = batch["width"][0].as_py()
                    total += part(np.frombuffer(block.as_buffer(), np.float64).reshape(-1, width))
            elif batch.num_rows:
                total += part(_matrix(batch[column]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(total)],
                                         ["place", "value"])

    out = np.zeros(size, dtype)
    for place, value in rows.mapInArrow(add, f"place int, value {kind}").groupBy("place").agg(
            F.sum("value")).collect():
        out[place] = value
    return out


def _against(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``vector`` without its share in the orthonormal rows of ``basis``, taken out twice
    since the first time leaves rounding errors."""
    for _ in range(2):
        vector = vector - basis.T @ (basis @ vector)
    return vector


def bidiagonalise(blocks: DataFrame, dim: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Directions (rows) and the upper bidiagonal matrix B of the matrix X held in
    ``blocks``, with X V' = U B for some U of orthonormal columns.

    It takes as many steps as there are dimensions: only then are directions of equal
    deviation all found. A direction without any variance ends a series, and the next
    one starts from a random vector orthogonal to all so far."""
    rng = np.random.default_rng(seed)
    v, w, back = np.zeros((3, dim, dim))  # directions, what makes each u, and X' u
    b = np.zeros((dim, dim))
    new, scale = rng.standard_normal(dim), 0.0
    for k in range(dim):
        if not new.any():
            new = _against(rng.standard_normal(dim), v[:k])
        v[k] = new / np.linalg.norm(new)
        known, asked = w[:k], v[k]

        def along(x: np.ndarray) -> np.ndarray:
            """X v: its products with all earlier u, and with itself."""
            u = x @ asked
            return np.append((x @ known.T).T @ u, u @ u)

        *shares, square = _total(blocks, "block", along, k + 1)
        scale = max(scale, square)
        raw = asked - np.array(shares) @ known

        def across(x: np.ndarray) -> np.ndarray:
            """X' u, and once more the products of u with all earlier ones and itself."""
            u = x @ raw
            return np.concatenate([x.T @ u, (x @ known.T).T @ u, [u @ u]])

        sums = _total(blocks, "block", across, dim + k + 1)
        rest, square = sums[dim:dim + k], sums[-1]
        length = np.sqrt(max(square - rest @ rest, 0.0))
        if length > 1e-13 * np.sqrt(scale):
            w[k] = (raw - rest @ known) / length
            back[k] = (sums[:dim] - rest @ back[:k]) / length
            b[k, k] = length
        new = _against(back[k], v[:k + 1])
        beta = np.linalg.norm(new)
        if k + 1 < dim and beta > 1e-13 * np.sqrt(scale):
            b[k, k + 1] = beta
        else:
            new = np.zeros(dim)
    return v, b


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum over the dimensions of (n x - sum)^2 for every row, exact; null beyond a long."""
    centre = sums // n
    apart, rest = x - centre, sums - n * centre
    if (float(np.abs(apart).max(initial=0)) + 1) ** 2 * float(n) ** 2 * x.shape[1] < 2.0 ** 62:
        return pa.array(((n * apart - rest) ** 2).sum(1))
    exact = ((n * apart.astype(object) - rest.astype(object)) ** 2).sum(1)
    return pa.array([int(d) if d < 2 ** 63 else None for d in exact], pa.int64())


def whiten(vectors: DataFrame, components: int = 32, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Every vector in up to ``components`` whitened principal components, one row for
    each: the id, ``component`` (from 1, largest variance first), ``n`` (vectors),
    ``deviation`` (n squared times the squared distance from the centre, on the grid),
    ``whitened`` (the component's value over its deviation), ``explained`` (its share of the
    variance) and ``identity_error``, how far the covariance of all whitened values is
    from the identity.

    Vectors that are null or hold a null, non-finite or huge number (from ``LARGEST`` on)
    are left out, as are those of another length than most (on a tie, than the shortest).
    Repeated rows and null ids count like others. Components without variance do not
    exist, so equal vectors, a single one or none give no rows.
    """
    numbers = vectors[vector_col].cast("array<double>")
    usable = F.coalesce(F.size(numbers) > 0, F.lit(False)) & F.forall(
        numbers, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < LARGEST), F.lit(False)))
    rows = written(vectors.where(usable).select(vectors[id_col], on_grid(vectors[vector_col]).alias("x")),
                   "grid")
    kind = f"{id_col} {vectors.schema[id_col].dataType.simpleString()}, {OUTPUT}"
    common = rows.groupBy(F.size("x").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], kind)
    dim, n = common
    rows = rows.where(F.size("x") == dim)
    sums = _total(rows, "x", lambda x: x.sum(0), dim, "long")
    centre, rest = sums // n, (sums % n) / n

    def centred(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in large_batches(batches, BLOCK_ROWS * dim * 8):
            x = _matrix(batch["x"]) - centre - rest
            parts = [x[at:at + BLOCK_ROWS].tobytes() for at in range(0, len(x), BLOCK_ROWS)]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary()),
                                              pa.array([dim] * len(parts), pa.int32())], ["block", "width"])

    blocks = written(rows.select("x").mapInArrow(centred, "block binary, width int"), "centred")
    directions, b = bidiagonalise(blocks, dim)
    _, lengths, turn = np.linalg.svd(b)
    kept = min(components, int((lengths > LEAST_DEVIATION * max(lengths[0], 1e-300)).sum()))
    if not kept:
        return vectors.sparkSession.createDataFrame([], kind)
    explained = (lengths ** 2 / (lengths ** 2).sum())[:kept]
    onto = ((turn @ directions)[:kept] * (np.sqrt(n) / lengths[:kept, None])).T

    def moments(x: np.ndarray) -> np.ndarray:
        y = x @ onto
        return np.concatenate([y.sum(0), (y.T @ y).ravel()])

    found = _total(blocks, "block", moments, kept + kept * kept) / n
    covariance = found[kept:].reshape(kept, kept) - np.outer(found[:kept], found[:kept])
    error = float(np.abs(covariance - np.eye(kept)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["x"])
            each = pa.array(np.repeat(np.arange(len(x)), kept))
            size = len(each)
            yield pa.RecordBatch.from_arrays(
                [batch[0].take(each), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(size, n)), _deviations(x, n, sums).take(each),
                 pa.array(((x - centre - rest) @ onto).ravel()), pa.array(np.tile(explained, len(x))),
                 pa.array(np.full(size, error))],
                [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, kind)
