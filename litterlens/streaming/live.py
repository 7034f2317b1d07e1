"""The dashboard kept current while uploads and corrections arrive.

A micro-batch of one stream may hold uploads, label edits and location edits. Uploads
are ingested as in a batch run. Of the reports that are edited, only the few columns that
figures depend on are looked up, in a narrow table cut into blocks of ids. Every batch then
adds its changes to the partial counts (``operators.figures``), so that reading the figures
never touches the reports. Counts are written last: a batch that stops half-way runs again
as a new attempt, and readers see all of it or nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litterlens.functions.text import normalize_address, parse_number
from litterlens.operators import figures
from litterlens.operators.classify import automatic_label
from litterlens.operators.edits import valid_label_edit
from litterlens.plans import batch
from litterlens.sources.store import ReportStore
from litterlens.sources.tables import (ANNOTATION_EDITS_SCHEMA, LOCATION_EDITS_SCHEMA, SUBMISSIONS_SCHEMA,
                                       Tables)
from litterlens.streaming.runner import read_stream, run

BLOCK_IDS = 1_000_000
START = "start"
UPLOAD, LABEL, PLACE = "upload", "label", "place"
_SCHEMAS = {UPLOAD: (SUBMISSIONS_SCHEMA, "submission_id"), LABEL: (ANNOTATION_EDITS_SCHEMA, "seq"),
            PLACE: (LOCATION_EDITS_SCHEMA, "seq")}
_FIELDS = {f.name: f.dataType for schema, _ in _SCHEMAS.values() for f in schema}


def _blocked(states: DataFrame) -> DataFrame:
    return states.withColumn("block", F.expr(f"id div {BLOCK_IDS}"))


def _count_reports(store: ReportStore, reports: DataFrame, batch_id: str) -> DataFrame:
    """Keep the states of new reports, and return their counts."""
    states = _blocked(figures.report_states(reports))
    path = store.write_batch("states", states.repartitionByRange("id"), batch_id, ["block"])
    return figures.partial_counts(store.spark.read.parquet(path))


def start(tables: Tables, store: ReportStore) -> None:
    """Count the reports stored so far, once per store."""
    if not store.has_batch("figures", START):
        reports = batch.stored_rows(tables, store).withColumn("automatic_label", automatic_label())
        store.write_batch("figures", _count_reports(store, reports, START), START)


def _latest(edits: DataFrame) -> DataFrame:
    """Per report the label and the place set last; either may be missing."""
    return edits.groupBy("id").agg(F.max_by("label", "label_seq").alias("label"),
                                   F.max("label_seq").alias("label_seq"),
                                   F.max_by("place", "place_seq").alias("place"),
                                   F.max("place_seq").alias("place_seq"))


def _as_edited(states: DataFrame, edits: DataFrame) -> DataFrame:
    """``states`` with the labels and places of ``edits`` (one row per id)."""
    return states.join(edits, "id", "left").select(
        "id", "upload_date",
        F.when(F.col("label").isNotNull(), F.col("label.value")).otherwise(F.col("manual_label"))
        .alias("manual_label"), "automatic_label",
        F.when(F.col("place").isNotNull(), F.col("place.latitude").isNotNull()
               & F.col("place.longitude").isNotNull()).otherwise(F.col("located")).alias("located"))


def _apply_edits(store: ReportStore, arrived: DataFrame, batch_id: str, newest: int) -> DataFrame:
    """Keep the valid edits of a batch, quarantine the others, and return the changes of
    the counts. An edit counts if none with a higher ``seq`` came before it."""
    spark = store.spark
    bad = (F.col("kind") == LABEL) & ~valid_label_edit()
    edited = arrived.filter(F.col("kind") != UPLOAD)
    blocks = [r.block for r in _blocked(edited.select("id").distinct()).select("block").distinct().collect()]
    states = store.read_table("states").filter(F.col("block").isin(blocks) & (F.col("id") <= newest))
    judged = edited.join(states.select("id", F.lit(True).alias("_known")), "id", "left").withColumn(
        "reason", F.when(F.col("_known").isNull(), F.lit("unknown_id")).when(bad, F.lit("bad_label")))
    judged = spark.read.parquet(store.write_batch("judged_edits", judged, batch_id))
    store.write_batch("rejected_edits", judged.filter(F.col("reason").isNotNull()).select(
        "kind", "seq", "id", "reason"), batch_id)
    label = F.struct(F.when(F.col("manual_label") != "unknown", F.col("manual_label")).alias("value"))
    place = F.struct(parse_number("latitude").alias("latitude"), parse_number("longitude").alias("longitude"),
                     normalize_address("location_address").alias("location_address"))

    def of(kind: str, value):
        return F.when(F.col("kind") == kind, value)

    valid = judged.filter(F.col("reason").isNull()).select(
        "id", of(LABEL, label).alias("label"), of(LABEL, F.col("seq")).alias("label_seq"),
        of(PLACE, place).alias("place"), of(PLACE, F.col("seq")).alias("place_seq"))
    now = spark.read.parquet(store.write_batch("applied_edits", _latest(valid), batch_id))
    touched = now.select("id")
    earlier = store.read_table("applied_edits").filter(F.col("_batch") != batch_id).drop("_batch").join(
        touched, "id", "left_semi")
    states = states.join(touched, "id", "left_semi")
    before = _as_edited(states, _latest(earlier))
    after = _as_edited(states, _latest(earlier.unionByName(now)))
    return figures.partial_counts(before, -1).union(figures.partial_counts(after))


def take_in(tables: Tables, store: ReportStore, rows: DataFrame, batch_id: str, newest: int) -> None:
    """One batch of uploads and edits. Edits of reports with ids above ``newest`` are
    rejected. A batch that runs again replaces what it did before."""
    arrived = store.spark.read.parquet(store.write_batch("arrived", rows, batch_id))
    kinds = {r.kind for r in arrived.select("kind").distinct().collect()}
    changes = []
    if UPLOAD in kinds:
        posts = arrived.filter(F.col("kind") == UPLOAD).select(*SUBMISSIONS_SCHEMA.names)
        new = batch.ingest_submissions(tables, store, posts, batch_id,
                                       id_base=batch.highest_id_before(store, batch_id, newest))
        changes.append(_count_reports(store, new, batch_id))
    if kinds - {UPLOAD}:
        changes.append(_apply_edits(store, arrived, batch_id, newest))
    if changes:
        merged = reduce(DataFrame.union, changes).groupBy(*figures.KEYS).agg(F.sum("n").alias("n"))
        store.write_batch("figures", merged.filter(F.col("n") != 0), batch_id)
    for table in ("figures", "applied_edits", "id_max"):
        store.merge(table)
    store.merge("states", partition_by=["block"])


def follow(tables: Tables, store: ReportStore, uploads: str | None = None, label_edits: str | None = None,
           place_edits: str | None = None, name: str = "live", files_per_batch: int | None = None) -> None:
    """Take in all files that have landed in the given folders since the last call, and keep
    the figures current after each micro-batch.

    An edit names a report by its id, so it can only mean one that was stored when the
    stream called ``name`` first started; edits of later reports go to a stream of another
    name. One stream runs at a time. Repeated uploads and edits count once, and the order in
    which they arrive makes no difference."""
    start(tables, store)
    spark = store.spark
    if not store.has_batch("streams", name):
        newest = store.read_table("states").agg(F.coalesce(F.max("id"), F.lit(0)).alias("newest"))
        store.write_batch("streams", newest, name)
    newest = store.read_table("streams").filter(F.col("_batch") == name).first()["newest"]
    parts = []
    for kind, source in ((UPLOAD, uploads), (LABEL, label_edits), (PLACE, place_edits)):
        if source is not None:
            schema, key = _SCHEMAS[kind]
            parts.append(read_stream(spark, source, schema, files_per_batch).select(
                F.lit(kind).alias("kind"), F.col(key).alias("key"),
                *[(F.col(n) if n in schema.names else F.lit(None).cast(t)).alias(n)
                  for n, t in _FIELDS.items()]))
    stream = reduce(DataFrame.union, parts)

    def handle(rows: DataFrame, number: int) -> None:
        take_in(tables, store, rows, f"{name}-{number}", newest)

    run(stream.dropDuplicates(["kind", "key"]), f"{store.root}/checkpoints/{name}", handle)


def counts(store: ReportStore) -> DataFrame:
    """The partial counts of everything taken in so far."""
    return store.read_table("figures").drop("_batch")
