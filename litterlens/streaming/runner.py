"""Running a stream to completion with checkpointed, replay-safe writes.

Every stream writes through ``foreachBatch`` into a ``ReportStore`` batch
folder named by the micro-batch id. Spark's checkpoint records which batches
committed; a batch that runs again after a failure or restart writes a new
attempt of the same batch and readers keep only the newest finished attempt,
so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litterlens.sources.store import ReportStore


def read_stream(spark: SparkSession, source: str, schema: T.StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files under ``source`` (a folder or a glob) as a stream, oldest
    file first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(source)


def run(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None],
        output_mode: str = "append", once: bool = True, timeout_s: float | None = None):
    """Drive ``stream`` through ``handle(batch_df, batch_id)``. With ``once``
    the query processes everything available and stops (restart it later to
    pick up new files); otherwise it keeps running until stopped."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if once:
        query.awaitTermination(timeout_s)
    return query


def run_aggregate(agg: DataFrame, store: ReportStore, table: str, checkpoint: str,
                  once: bool = True):
    """Run a streaming aggregate in update mode; each micro-batch's updated
    groups are written as one batch of ``table``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(table, batch, batch_id)
    return run(agg, checkpoint, handle, output_mode="update", once=once)


def latest_values(store: ReportStore, table: str, keys: list[str], values: list[str],
                  schema: T.StructType) -> DataFrame:
    """Current state of an upserted aggregate: per key, the values written by
    the latest micro-batch that updated it (a partial ``max_by`` per key)."""
    spark = store.spark
    updates = store.read_table(table)
    if updates is None:
        return spark.createDataFrame([], schema)
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("_batch").cast("long")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def stream_source(tables_dir: str, name: str) -> str:
    """Where the files of table ``name`` land: its Parquet file or folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet*"
