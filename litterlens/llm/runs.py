"""Distinct runs of a long array, and flattened lists of varying length."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def distinct_runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut ``data`` at ``starts`` (the first is 0) and number the distinct runs.

    Returns the number of each run, and the distinct runs laid end to end with
    their bounds."""
    offsets = np.append(starts, len(data)).astype(np.int64) * data.itemsize
    runs = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    found = runs.dictionary_encode()
    _, bounds, values = found.dictionary.buffers()
    bounds = np.frombuffer(bounds, np.int64)[:len(found.dictionary) + 1] // data.itemsize
    return (found.indices.to_numpy().astype(np.int64),
            np.frombuffer(values, data.dtype)[:bounds[-1]], bounds)


def gather(values: np.ndarray, bounds: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay the lists ``which`` of a flattened table of lists end to end; returns
    them with their bounds."""
    sizes = np.diff(bounds)[which]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(ends[-1]) + np.repeat(bounds[:-1][which] - ends[:-1], sizes)
    return values[at], ends
