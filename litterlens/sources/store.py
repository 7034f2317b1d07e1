"""Writing the report store: appended image batches, quarantine and media.

A store is a folder on shared storage:

* ``images/batch=<id>/attempt=<stamp>/``      rows appended by one ingest batch
* ``quarantine/batch=<id>/attempt=<stamp>/``  rejected inputs with their reason
* ``media/batch=<id>/attempt=<stamp>/``       original photo bytes by storage path
* ``snapshots/<name>/<stamp>/``               immutable full snapshots
* ``<table>/_done/<batch>@<stamp>``           one empty file per finished attempt
* ``<table>/merged/<stamp>/``                 many old batches written as one

Readers list the small ``_done`` folder instead of one folder per batch, and a history of
many batches is read from its merged copy and the few batches since. Nothing is ever overwritten or deleted. A batch that runs again (a retried job
or a replayed stream micro-batch) writes a new attempt folder, and readers take
only the newest finished attempt of each batch, so a replay never adds rows
twice. A folder counts as finished once Spark's commit wrote its ``_SUCCESS``
marker, so readers see either the old or the new state, never half of a write.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litterlens.session import new_location


def _stamp() -> str:
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def new_batch_id(job: str) -> str:
    """A batch name that no other run uses."""
    return f"{job}-{_stamp()}"


class ReportStore:
    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_location(spark, "store")).rstrip("/")

    # Hadoop file system access (metadata only, on the Spark driver) ----------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _finished_children(self, path: str) -> list[str]:
        fs, base = self._fs(path)
        if not fs.exists(base):
            return []
        jvm = self.spark.sparkContext._jvm
        out = []
        for status in fs.listStatus(base):
            p = status.getPath()
            if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
                out.append(p.toString())
        return sorted(out)

    def _subdirs(self, path: str) -> list[str]:
        fs, base = self._fs(path)
        if not fs.exists(base):
            return []
        return sorted(s.getPath().toString() for s in fs.listStatus(base) if s.isDirectory())

    # Batches -------------------------------------------------------------------------
    def write_batch(self, table: str, df: DataFrame, batch_id,
                    partition_by: list[str] | None = None) -> str:
        self._finished(table)
        stamp = _stamp()
        path = f"{self.root}/{table}/batch={batch_id}/attempt={stamp}"
        df.write.mode("errorifexists").partitionBy(*(partition_by or [])).parquet(path)
        self._put(f"{self.root}/{table}/_done/{batch_id}@{stamp}")
        return path

    def append_images(self, df: DataFrame, batch_id) -> str:
        return self.write_batch("images", df, batch_id)

    def quarantine(self, df: DataFrame, batch_id) -> str:
        return self.write_batch("quarantine", df, batch_id)

    def store_media(self, df: DataFrame, batch_id) -> str:
        return self.write_batch("media", df, batch_id)

    def names(self, path: str) -> list[str]:
        """Names of the files and folders in a folder."""
        fs, base = self._fs(path)
        return sorted(f.getPath().getName() for f in fs.listStatus(base)) if fs.exists(base) else []

    def _put(self, path: str, text: str = "") -> None:
        fs, target = self._fs(path)
        out = fs.create(target, True)
        out.write(bytearray(text.encode()))
        out.close()

    def _finished(self, table: str) -> dict[str, str]:
        """Newest finished attempt of every batch, merged ones included. A table whose
        batches were written without ``_done`` gets one first."""
        folder = f"{self.root}/{table}"
        fs, done = self._fs(f"{folder}/_done")
        if not fs.exists(done):
            for batch_dir in self._subdirs(folder):
                name = batch_dir.rstrip("/").rsplit("/", 1)[-1]
                if name.startswith("batch="):
                    for attempt in self._finished_children(batch_dir):
                        self._put(f"{folder}/_done/{name[len('batch='):]}@{attempt.rsplit('attempt=', 1)[1]}")
        return dict(name.rsplit("@", 1) for name in self.names(f"{folder}/_done"))

    def _merged(self, table: str) -> tuple[str | None, dict[str, str]]:
        """The newest merged copy, and the attempts that it holds."""
        lists = self.names(f"{self.root}/{table}/_covers")
        if not lists:
            return None, {}
        covers = self.spark.read.text(f"{self.root}/{table}/_covers/{lists[-1]}").collect()
        return f"{self.root}/{table}/merged/{lists[-1]}", dict(r.value.rsplit("@", 1) for r in covers)

    def has_batch(self, table: str, batch_id) -> bool:
        return str(batch_id) in self._finished(table)

    def batch_paths(self, table: str) -> dict[str, str]:
        """Newest finished attempt of every batch of ``table`` that no merged copy holds."""
        covered = self._merged(table)[1]
        return {batch: f"{self.root}/{table}/batch={batch}/attempt={attempt}"
                for batch, attempt in self._finished(table).items() if covered.get(batch) != attempt}

    def read_table(self, table: str, schema=None) -> DataFrame | None:
        """All batches of a table with a ``_batch`` column, or None when empty."""
        paths, (merged, _) = self.batch_paths(table), self._merged(table)
        old = None
        if merged:
            # A batch that ran again since then counts as it is now.
            old = self.spark.read.parquet(merged).filter(~F.col("_batch").isin(list(paths)))
        if not paths:
            return old
        reader = self.spark.read.option("basePath", f"{self.root}/{table}")
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(*paths.values())
        for extra in ("batch", "attempt"):
            if extra in df.columns:
                df = df.drop(extra)
        batch = F.regexp_extract(F.col("_metadata.file_path"), r"/batch=([^/]+)/", 1)
        df = df.withColumn("_batch", batch)
        return df if old is None else old.unionByName(df, allowMissingColumns=True)

    def merge(self, table: str, keep: int = 20, partition_by: list[str] | None = None) -> bool:
        """Write all batches but the ``keep`` newest as one, once there are twice as many.
        Readers before and after see the same rows; the batches themselves stay."""
        paths = self.batch_paths(table)
        if len(paths) < 2 * keep:
            return False
        attempts = self._finished(table)
        newest = sorted(paths, key=attempts.__getitem__)[-keep:]
        stamp = _stamp()
        rows = self.read_table(table).filter(~F.col("_batch").isin(newest))
        rows.write.mode("errorifexists").partitionBy(*(partition_by or [])).parquet(
            f"{self.root}/{table}/merged/{stamp}")
        self._put(f"{self.root}/{table}/_covers/{stamp}",
                  "\n".join(f"{b}@{a}" for b, a in attempts.items() if b not in newest))
        return True

    # Snapshots ---------------------------------------------------------------------------
    def new_snapshot(self, name: str) -> str:
        """The folder of a snapshot yet to be written. Tables that belong to it are written
        beside it first, so that whoever finds the snapshot finds them complete."""
        return f"{self.root}/snapshots/{name}/{_stamp()}"

    def write_snapshot(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                       path: str | None = None) -> str:
        """Write ``df`` as a new immutable snapshot folder and return its path."""
        path = path or self.new_snapshot(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def latest_snapshot(self, name: str) -> str | None:
        """Newest finished snapshot folder of ``name``."""
        done = self._finished_children(f"{self.root}/snapshots/{name}")
        return done[-1] if done else None
