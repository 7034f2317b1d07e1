"""Streaming jobs: live counters, label upserts, continuous ingest and import.

Each job takes the folder (or glob) where input files land, runs its stream
until the available input is processed, and returns the resulting table as a
DataFrame read from the store. Restarting a job with the same store folder
resumes from its checkpoint.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from litterlens import DEFAULT_AS_OF
from litterlens.functions.geo import mercator_cell
from litterlens.functions.time import as_utc, utc_date
from litterlens.operators import edits, ingest, maps
from litterlens.operators.classify import automatic_label
from litterlens.operators.filters import UNLABELLED, filter_geolocated
from litterlens.plans import batch
from litterlens.session import checkpointed
from litterlens.sources.store import ReportStore
from litterlens.sources.tables import (ANNOTATION_EDITS_SCHEMA, FILES_SCHEMA, IMAGES_SCHEMA,
                                       SUBMISSIONS_SCHEMA, Tables, scan_store)
from litterlens.streaming.runner import latest_values, read_stream, run, run_aggregate

DAILY_SCHEMA = T.StructType([T.StructField("date", T.DateType()),
                             T.StructField("count", T.LongType())])
LABEL_COUNT_SCHEMA = T.StructType([T.StructField("kind", T.StringType()),
                                   T.StructField("label", T.StringType()),
                                   T.StructField("count", T.LongType())])
HEAT_SCHEMA = T.StructType([T.StructField("date", T.DateType()),
                            T.StructField("cx", T.LongType()), T.StructField("cy", T.LongType()),
                            T.StructField("weight", T.DoubleType())])


def _checkpoint(store: ReportStore, name: str) -> str:
    return f"{store.root}/checkpoints/{name}"


def daily_counts(spark: SparkSession, source: str, store: ReportStore,
                 files_per_batch: int | None = None) -> DataFrame:
    """Rows per UTC day, kept in checkpointed streaming state. There is no
    watermark: a row counts however late it arrives (the state is one row per
    day)."""
    images = read_stream(spark, source, IMAGES_SCHEMA, files_per_batch)
    agg = images.groupBy(utc_date("upload_date").alias("date")).agg(
        F.count(F.lit(1)).cast("long").alias("count"))
    run_aggregate(agg, store, "daily_counts", _checkpoint(store, "daily_counts"))
    return latest_values(store, "daily_counts", ["date"], ["count"], DAILY_SCHEMA)


def label_counts(spark: SparkSession, source: str, store: ReportStore,
                 files_per_batch: int | None = None) -> DataFrame:
    """Running counts per manual label (NULL as 'non_annotee') and per rule label."""
    images = read_stream(spark, source, IMAGES_SCHEMA, files_per_batch)
    pairs = images.select(F.explode(F.array(
        F.struct(F.lit("manual").alias("kind"),
                 F.coalesce(F.col("manual_label"), F.lit(UNLABELLED)).alias("label")),
        F.struct(F.lit("automatic").alias("kind"), automatic_label().alias("label")))).alias("p"))
    agg = pairs.groupBy("p.kind", "p.label").agg(F.count(F.lit(1)).cast("long").alias("count"))
    run_aggregate(agg, store, "label_counts", _checkpoint(store, "label_counts"))
    return latest_values(store, "label_counts", ["kind", "label"], ["count"], LABEL_COUNT_SCHEMA)


def daily_heat_cells(spark: SparkSession, source: str, store: ReportStore,
                     files_per_batch: int | None = None, zoom: int = maps.DEFAULT_ZOOM
                     ) -> DataFrame:
    """Dirty heat points per (UTC day, 20-pixel cell) at ``zoom``."""
    images = read_stream(spark, source, IMAGES_SCHEMA, files_per_batch)
    points = filter_geolocated(images).filter(maps.dirty_condition())
    cx, cy = mercator_cell(F.col("latitude"), F.col("longitude"), zoom, maps.HEAT_PX)
    agg = (points.select(utc_date("upload_date").alias("date"), cx.alias("cx"), cy.alias("cy"))
           .groupBy("date", "cx", "cy").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    run_aggregate(agg, store, "heat_cells", _checkpoint(store, "heat_cells"))
    return latest_values(store, "heat_cells", ["date", "cx", "cy"], ["weight"], HEAT_SCHEMA)


def apply_annotations_stream(spark: SparkSession, source: str, tables: Tables,
                             store: ReportStore, files_per_batch: int | None = None
                             ) -> DataFrame:
    """Upsert label edits as they arrive. Each micro-batch only looks at its own
    rows: it writes, per edited id, its valid edit with the highest seq, and
    quarantines edits with an invalid label. The current label of an id is its
    highest-seq edit over all batches, so the result does not depend on
    arrival order. Each run ends with a new snapshot of all labels. Edits on ids that are
    not stored change nothing; they are found once per run and quarantined in one
    replaceable batch."""
    stored = scan_store(tables)
    edits_stream = read_stream(spark, source, ANNOTATION_EDITS_SCHEMA, files_per_batch)

    def handle(batch_df: DataFrame, number: int) -> None:
        batch_id = f"stream-edits-{number}"
        unique = batch_df.dropDuplicates(["seq"])
        valid = edits.valid_label_edit()
        best = (unique.filter(valid).groupBy("id")
                .agg(F.max_by(F.struct("seq", "manual_label"), "seq").alias("e"))
                .select("id", "e.seq", "e.manual_label"))
        store.write_batch("label_edits", best, batch_id)
        store.write_batch("label_log", unique.filter(valid).select("seq", "id"), batch_id)
        store.quarantine(unique.filter(~valid).select(
            F.lit("annotation").alias("log"), "seq", "id", F.lit("bad_label").alias("reason")),
            batch_id)

    run(edits_stream, _checkpoint(store, "label_edits"), handle)
    written = store.read_table("label_edits")
    if written is None:
        written = spark.createDataFrame([], "id long, seq long, manual_label string")
    resolved, log = written.select("seq", "id", "manual_label"), store.read_table("label_log")
    if log is not None:
        unknown = log.select("seq", "id").distinct().join(stored.select("id"), "id", "left_anti").select(
            F.lit("annotation").alias("log"), "seq", "id", F.lit("unknown_id").alias("reason"))
        store.quarantine(unknown, "unknown_ids")
    return spark.read.parquet(store.write_snapshot("manual_labels", edits.apply_annotations(stored, resolved)))


def ingest_stream(spark: SparkSession, source: str, tables: Tables, store: ReportStore,
                  files_per_batch: int | None = None) -> DataFrame:
    """Continuous upload ingest. A posted submission id is kept once by
    checkpointed streaming de-duplication (no watermark, so late copies are
    still recognised); each micro-batch then runs the batch ingest with ids
    above everything stored before it."""
    posts = read_stream(spark, source, SUBMISSIONS_SCHEMA, files_per_batch)
    unique = posts.dropDuplicates(["submission_id"])
    # The store (input tables and batches appended by earlier runs) is scanned
    # once per run for its highest id; each batch then only reads the one-row
    # id marks of the batches before it.
    input_max = batch.stored_rows(tables, store).agg(F.max("id")).first()[0] or 0

    def handle(batch_df: DataFrame, number: int) -> None:
        batch_id = f"stream-ingest-{number}"
        base = batch.highest_id_before(store, batch_id, input_max)
        batch.ingest_submissions(tables, store, submissions=batch_df, batch_id=batch_id,
                                 id_base=base)

    run(unique, _checkpoint(store, "ingest"), handle)
    ingested = store.read_table("ingested")
    if ingested is None:
        return spark.createDataFrame([], batch.ingest_result_schema())
    return ingested.filter(F.col("_batch").startswith("stream-ingest-")).select(*ingest.INGEST_COLUMNS)


def import_stream(spark: SparkSession, source: str, tables: Tables, store: ReportStore,
                  as_of: datetime | str | None = None, files_per_batch: int | None = None
                  ) -> DataFrame:
    """Continuous corpus import: files are judged against the store as it was
    when the stream started and get ids above everything stored before their
    micro-batch. Running counts per batch are kept beside the statuses."""
    when = as_utc(as_of, DEFAULT_AS_OF)
    initial = batch.stored_rows(tables, store, but="stream-import-")
    # Stored (source, name) pairs and the highest id of the store as it was when
    # the stream started: computed once per run, not once per micro-batch.
    names = checkpointed(ingest.stored_names(initial))
    input_max = batch.stored_rows(tables, store).agg(F.max("id")).first()[0] or 0
    files = read_stream(spark, source, FILES_SCHEMA, files_per_batch)

    def handle(batch_df: DataFrame, number: int) -> None:
        batch_id = f"stream-import-{number}"
        base = batch.highest_id_before(store, batch_id, input_max)
        status = batch.import_dataset(tables, store, when, files=batch_df, batch_id=batch_id,
                                      prior=initial, id_base=base, names=names)
        store.write_batch("import_counts", batch.import_counts(status), batch_id)

    run(files, _checkpoint(store, "import"), handle)
    status = store.read_table("import_status")
    if status is None:
        return spark.createDataFrame(
            [], "path string, source string, original_filename string, status string")
    return status.filter(F.col("_batch").startswith("stream-import-")).select(
        "path", "source", "original_filename", "status")
