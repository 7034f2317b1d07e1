"""Hashed word shingles of whole texts, computed with array operations.

A word is a run of letters and digits, compared in lower case. A text's
shingles are all runs of ``n`` successive words; a text of one to ``n - 1``
words has a single shingle of all its words, and a text without words has none.
Shingles are held as 64-bit hashes of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

SHINGLE_WORDS = 5
SLICE_BYTES = 300_000  # of texts that are worked on at once

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_characters() -> np.ndarray:
    """For each of the first 65,536 code points, whether it belongs to a word.
    Code points beyond them count as part of a word."""
    return np.fromiter((chr(i).isalnum() for i in range(0x10000)), bool, 0x10000)


def word_hashes(texts: list[str | None], in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and for each text the place of
    its first word (with one more entry for the end)."""
    parts = [(t or "").lower() for t in texts]
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(lengths + 1)  # a line feed after each text keeps words apart
    codes = np.frombuffer(("\n".join(parts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = in_word[np.minimum(codes, 0xFFFF)] | (codes > 0xFFFF)
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    first, last = edges[::2], edges[1::2]
    # A polynomial over the code points: the hash of a word is a difference of
    # running sums, brought back to the word's start by the inverse power.
    powers = np.full(len(codes) + 1, _BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    back = np.full(len(codes) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    hashes = mix((sums[last] - sums[first]) * back[first])
    return hashes, np.concatenate([[0], np.searchsorted(first, ends)])


def shingle_hashes(texts: list[str | None], in_word: np.ndarray,
                   n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of all texts in order (repeats included), and for
    each text the place of its first shingle (with one more entry for the end)."""
    words, starts = word_hashes(texts, in_word)
    counts = np.diff(starts)
    per_text = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    at = np.arange(bounds[-1]) + np.repeat(starts[:-1] - bounds[:-1], per_text)
    out = np.repeat(np.minimum(counts, n), per_text).astype(np.uint64)
    short = np.repeat(counts < n, per_text)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    weight = 1
    for k in range(n):
        weight = weight * _BASE & _MASK
        term = padded[at + k] * np.uint64(weight)
        if short.any():
            term[short & (k >= np.repeat(counts, per_text))] = 0
        out += term
    out = mix(out)
    return out, bounds


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(hashes)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)]]


def distinct_shingles(texts: list[str | None], in_word: np.ndarray,
                      n: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, bounds = shingle_hashes(texts, in_word, n)
    return [distinct(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def batches_by_size(texts: list[str | None], most: int = 300_000):
    """Slices of a list of texts of about ``most`` characters each; a longer text
    gets a slice of its own."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        length = len(text or "") + 1
        if size and size + length > most:
            yield slice(start, i)
            start, size = i, 0
        size += length
    if start < len(texts):
        yield slice(start, len(texts))


def text_slices(column: pa.Array, most_bytes: int) -> Iterator[tuple[slice, list[str | None]]]:
    """The texts of an Arrow column a few at a time, in slices of about ``most_bytes``;
    only one slice is turned into Python strings at once."""
    sizes = pa.compute.fill_null(pa.compute.binary_length(column), 0).to_numpy().astype(np.int64)
    place = (np.cumsum(sizes + 1) - 1) // most_bytes
    bounds = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1, [len(column)]])
    for start, stop in zip(bounds.tolist(), bounds[1:].tolist()):
        if stop > start:
            yield slice(start, stop), column.slice(start, stop - start).to_pylist()
