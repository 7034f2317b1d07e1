"""Photo files on shared storage as a table.

``read_photo_files`` lists a folder tree with Spark's ``binaryFile`` source and
returns the same columns as the photo-file table the jobs read (``path``
relative to the root, ``modificationTime``, ``length``, ``content``), so a
deployment can point the ingest and import jobs at real storage. The listing
is distributed by Spark; bytes are only read for the files a job keeps.

Spark's file listing skips names starting with ``_`` or ``.`` (it treats them
as metadata); cameras that write such names need them renamed on landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_photo_files(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """Every file below ``root`` (recursively), optionally filtered by a glob on
    the file name, with its path relative to ``root``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    listed = reader.load(root)
    base = root.rstrip("/")
    # Paths come back fully qualified (scheme included); strip up to the root.
    relative = F.regexp_replace(F.col("path"), r"^.*?" + _escape(base) + "/", "")
    return listed.select(relative.alias("path"), "modificationTime", "length", "content")


def _escape(text: str) -> str:
    specials = set(r"\.^$|?*+()[]{}")
    return "".join("\\" + ch if ch in specials else ch for ch in text)
