"""Arrow batches of a size that pays off."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def large_batches(batches: Iterator[pa.RecordBatch],
                  least_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of at least ``least_bytes``, whatever
    number of rows the session puts into one; array operations on texts pay off
    in bulk. Spark keeps its Python processes for later tasks, so freed memory is
    given back at the end."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size >= least_bytes:
            yield pa.concat_batches(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.concat_batches(waiting)
    del waiting
    pa.default_memory_pool().release_unused()
