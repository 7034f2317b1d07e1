"""Streams end equal to their batch counterparts, across stops and restarts."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from litterlens.operators import dashboard, edits, ingest
from litterlens.plans import batch
from litterlens.sources.store import ReportStore
from litterlens.sources.tables import Tables, scan_store
from litterlens.streaming import jobs as streaming


def land(source_path, landing, parts, start=0, stop=None, shuffle_key=None):
    """Write slices of a Parquet table as separate files, oldest first."""
    table = pq.read_table(source_path)
    if shuffle_key:
        import pyarrow.compute as pc
        table = table.take(pc.sort_indices(table, sort_keys=[(shuffle_key, "descending")]))
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    os.makedirs(landing, exist_ok=True)
    for i in range(start, parts if stop is None else stop):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]),
                       os.path.join(landing, f"part-{i:04d}.parquet"))


def test_daily_and_label_counts_survive_restart(spark, small_dir, scratch):
    landing = os.path.join(scratch, "landing")
    store = ReportStore(spark, os.path.join(scratch, "store"))
    src = os.path.join(small_dir, "images.parquet")
    land(src, landing, 6, 0, 3)
    streaming.daily_counts(spark, landing, store, files_per_batch=1)
    streaming.label_counts(spark, landing, store, files_per_batch=2)
    land(src, landing, 6, 3)
    daily = streaming.daily_counts(spark, landing, store, files_per_batch=1)
    labels = streaming.label_counts(spark, landing, store, files_per_batch=2)
    images = Tables(spark, small_dir).images()
    want = {r.date: r["count"] for r in dashboard.daily_label_trend(images).select(
        "date", F.col("total").alias("count")).collect()}
    assert {r.date: r["count"] for r in daily.collect()} == want
    summary = dashboard.stats_summary(images).collect()[0]
    got = {(r.kind, r.label): r["count"] for r in labels.collect()}
    assert got == {**{("manual", k): v for k, v in summary.manual.items()},
                   **{("automatic", k): v for k, v in summary.automatic.items()}}


def test_label_upserts_ignore_arrival_order(spark, small_dir, scratch):
    landing = os.path.join(scratch, "edits")
    store = ReportStore(spark, os.path.join(scratch, "store"))
    src = os.path.join(small_dir, "annotation_edits.parquet")
    tables = Tables(spark, small_dir)
    land(src, landing, 4, 0, 2, shuffle_key="seq")  # newest edits arrive first
    streaming.apply_annotations_stream(spark, landing, tables, store, files_per_batch=1)
    land(src, landing, 4, 2, shuffle_key="seq")
    got = streaming.apply_annotations_stream(spark, landing, tables, store, files_per_batch=1)
    want = edits.apply_annotations(scan_store(tables), tables.read("annotation_edits"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_stream_ingest_equals_batch(spark, tiny_dir, scratch):
    landing = os.path.join(scratch, "posts")
    tables = Tables(spark, tiny_dir)
    src = os.path.join(tiny_dir, "submissions.parquet")
    stream_store = ReportStore(spark, os.path.join(scratch, "stream_store"))
    land(src, landing, 3, 0, 1)
    streaming.ingest_stream(spark, landing, tables, stream_store, files_per_batch=1)
    land(src, landing, 3, 1)
    streamed = streaming.ingest_stream(spark, landing, tables, stream_store, files_per_batch=1)
    batch_rows = batch.ingest_submissions(tables, ReportStore(spark, os.path.join(scratch, "b")))
    cols = [c for c in ingest.INGEST_COLUMNS if c != "id"]
    assert sorted(map(tuple, streamed.select(cols).collect())) == sorted(
        map(tuple, batch_rows.select(cols).collect()))
    ids = [r.id for r in streamed.collect()]
    assert len(ids) == len(set(ids))
    assert min(ids) > tables.images().agg(F.max("id")).collect()[0][0]


def test_stream_import_equals_batch(spark, tiny_dir, scratch):
    landing = os.path.join(scratch, "files")
    tables = Tables(spark, tiny_dir)
    src = os.path.join(tiny_dir, "photo_files.parquet")
    store = ReportStore(spark, os.path.join(scratch, "stream_store"))
    land(src, landing, 3, 0, 2)
    streaming.import_stream(spark, landing, tables, store, files_per_batch=1)
    land(src, landing, 3, 2)
    streamed = streaming.import_stream(spark, landing, tables, store, files_per_batch=1)
    from litterlens.functions.time import as_utc
    want = batch.import_dataset(tables, ReportStore(spark, os.path.join(scratch, "b")),
                                as_utc(None, "2025-09-28 12:00:00"))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, want.collect()))
    appended = store.read_table("images")
    n_imported = want.filter(F.col("status") == "imported").count()
    assert appended.count() == n_imported
    assert appended.select("id").distinct().count() == n_imported


def test_daily_heat_cells_sum_to_heat_grid(spark, small_dir, scratch):
    from datetime import datetime, timezone

    from litterlens.operators import maps
    landing = os.path.join(scratch, "landing")
    store = ReportStore(spark, os.path.join(scratch, "store"))
    src = os.path.join(small_dir, "images.parquet")
    land(src, landing, 4, 0, 2, shuffle_key="upload_date")  # newest rows first
    streaming.daily_heat_cells(spark, landing, store, files_per_batch=1)
    land(src, landing, 4, 2, shuffle_key="upload_date")
    cells = streaming.daily_heat_cells(spark, landing, store, files_per_batch=1)
    summed = {(r.cx, r.cy): r.w for r in cells.groupBy("cx", "cy").agg(
        F.sum("weight").alias("w")).collect()}
    as_of = datetime(2025, 9, 28, 12, tzinfo=timezone.utc)
    grid = {(r.cx, r.cy): r.weight
            for r in maps.heat_grid(Tables(spark, small_dir).images(), as_of).collect()}
    assert summed == grid
