"""Report store: replayed batches, unfinished writes and snapshots."""

import os

import pytest

from litterlens.plans import batch, jobs
from litterlens.sources.store import ReportStore


def test_replayed_batch_keeps_newest_attempt(spark, scratch):
    store = ReportStore(spark, os.path.join(scratch, "store"))
    store.write_batch("t", spark.createDataFrame([(1,), (2,)], "x long"), 0)
    store.write_batch("t", spark.createDataFrame([(3,)], "x long"), 1)
    store.write_batch("t", spark.createDataFrame([(4,), (5,)], "x long"), 1)  # replay of batch 1
    rows = sorted((r.x, r._batch) for r in store.read_table("t").collect())
    assert rows == [(1, "0"), (2, "0"), (4, "1"), (5, "1")]


def test_unfinished_attempt_is_ignored(spark, scratch):
    store = ReportStore(spark, os.path.join(scratch, "store"))
    store.write_batch("t", spark.createDataFrame([(1,)], "x long"), 0)
    # A folder without a success marker stands for a write that was cut off.
    broken = os.path.join(store.root, "t", "batch=0", "attempt=999999999999999-zzzz")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "wb") as fh:
        fh.write(b"partial")
    assert [r.x for r in store.read_table("t").collect()] == [1]
    assert store.read_table("missing") is None


def test_snapshots_are_new_folders(spark, scratch):
    store = ReportStore(spark, os.path.join(scratch, "store"))
    first = store.write_snapshot("s", spark.createDataFrame([(1,)], "x long"))
    second = store.write_snapshot("s", spark.createDataFrame([(2,)], "x long"))
    latest = store.latest_snapshot("s")
    assert first != second and latest.rstrip("/").endswith(os.path.basename(second))
    assert spark.read.parquet(first).collect()[0].x == 1


def test_store_without_legacy_files(spark, scratch):
    from helpers import image_row, images_df
    from litterlens.sources.tables import Tables, scan_store
    folder = os.path.join(scratch, "tables")
    images_df(spark, [image_row(1), image_row(2)]).write.parquet(
        os.path.join(folder, "images.parquet"))
    assert sorted(r.id for r in scan_store(Tables(spark, folder)).collect()) == [1, 2]


def test_runs_without_a_batch_id_keep_each_other(spark, tiny_dir, scratch):
    from litterlens.plans import jobs, streams

    root = f"{scratch}/shared-store"
    store = ReportStore(spark, root)
    first = jobs.import_dataset(spark, tiny_dir, store_root=root)
    imported = first.filter("status = 'imported'").count()
    assert store.read_table("images").count() == imported > 0
    again = jobs.import_dataset(spark, tiny_dir, store_root=root)
    assert again.filter("status = 'imported'").count() == 0
    assert store.read_table("images").count() == imported
    posted = jobs.ingest_submissions(spark, tiny_dir, store_root=root).count()
    streamed = streams.stream_ingest(spark, tiny_dir, store_root=root).count()
    rows = store.read_table("images")
    assert rows.count() == imported + posted + streamed
    assert rows.select("id").distinct().count() == rows.count()
    assert store.read_table("media").count() == rows.count()


def test_nightly_runs_keep_every_report_and_apply_later_edits(spark, tiny_dir, scratch):
    root = os.path.join(scratch, "store")
    first = {r.source: r for r in jobs.nightly_run(spark, tiny_dir, root).collect()}
    stored = {r["source"]: r["count"] for r in
              jobs.scan_images(spark, tiny_dir).groupBy("source").count().collect()}
    ingested = jobs.ingest_submissions(spark, tiny_dir).count()
    imported = jobs.import_dataset(spark, tiny_dir).filter("status = 'imported'").count()
    assert {s: r.before for s, r in first.items() if r.before} == stored
    assert first["upload"].added == ingested > 0
    assert sum(r.added for r in first.values()) == ingested + imported
    assert all(r.total == r.n_clean + r.n_dirty + r.n_unlabelled for r in first.values())

    store = batch.ReportStore(spark, root)
    new = store.read_table("images").agg({"id": "max"}).first()[0]
    label = batch.read_current(store).filter(f"id = {new}").first().manual_label
    tables = batch.Tables(spark, tiny_dir)
    old = tables.read("annotation_edits")
    last = old.agg({"seq": "max"}).first()[0]
    edits = spark.createDataFrame([(last, new, "dirty", None), (last + 1, new, "clean", None)],
                                  old.schema)
    kept = batch._edits_in_time(edits, store, "label_seq").collect()
    assert [r.seq for r in kept] == [last + 1]
    assert label in (None, "clean", "dirty")

    second = {r.source: r for r in jobs.nightly_run(spark, tiny_dir, root).collect()}
    assert {s: r.before for s, r in second.items()} == {s: r.total for s, r in first.items()}
    assert all(r.added == 0 for s, r in second.items() if s != "upload")


def test_media_of_an_archive_run_are_its_own(spark, tiny_dir, scratch):
    """Photos that earlier runs kept in the same store stay out of the result."""
    first = jobs.archive_media(spark, tiny_dir, scratch)
    jobs.import_dataset(spark, tiny_dir, scratch)
    ingested = ReportStore(spark, scratch).read_table("ingested").select("filepath").distinct()
    again = jobs.archive_media(spark, tiny_dir, scratch)
    assert again.count() == first.count() == ingested.count()


def test_refreshes_and_exports_show_once_complete(spark, tiny_dir, scratch, monkeypatch):
    """A refresh that fails while it writes leaves the last complete one in place."""
    store = ReportStore(spark, scratch)
    jobs.dashboard_refresh(spark, tiny_dir, scratch)
    complete = store.latest_snapshot("dashboard_marker")

    def fail(*args):
        raise OSError("made up for the test")

    monkeypatch.setattr(batch, "write_all", fail)
    for job, name in ((jobs.dashboard_refresh, "dashboard_marker"), (jobs.map_refresh, "map_marker")):
        before = store.latest_snapshot(name)
        with pytest.raises(OSError):
            job(spark, tiny_dir, scratch)
        assert store.latest_snapshot(name) == before
    assert spark.read.parquet(f"{complete}_tables/dashboard_kpis").count() == 1


def test_exports_follow_the_filters_of_the_map(spark, tiny_dir, scratch):
    docs = jobs.export_payloads(spark, tiny_dir, scratch, label="dirty", period="month")
    want = jobs.map_markers(spark, tiny_dir, label="dirty", period="month").count()
    markers = docs.filter("kind = 'marker'")
    assert 0 < want == markers.count() == markers.filter("doc like '%\"label\":\"dirty\"%'").count()


def test_long_histories_are_merged(spark, scratch):
    """Merging changes no row, also when a merged batch runs again or merging goes on."""
    store, want = ReportStore(spark, os.path.join(scratch, "store")), {}

    def check():
        assert {(r._batch, r.x) for r in store.read_table("t").collect()} == set(want.items())

    for i in range(14):
        store.write_batch("t", spark.range(1).selectExpr(f"{i} as x"), f"b-{i}")
        want[f"b-{i}"] = i
        assert store.merge("t", keep=3) == (i in (5, 8, 11))
        check()
    assert len(store.batch_paths("t")) == 5 and store.has_batch("t", "b-0") and not store.has_batch("t", "b")
    store.write_batch("t", spark.range(1).selectExpr("77L as x"), "b-0")
    want["b-0"] = 77
    check()
    store.merge("t", keep=2)
    check()


def test_tables_written_without_a_list_of_batches_are_found(spark, scratch):
    path = os.path.join(scratch, "store", "t", "batch=old", "attempt=000000000000001-a")
    spark.range(3).write.parquet(path)
    store = ReportStore(spark, os.path.join(scratch, "store"))
    store.write_batch("t", spark.range(2), "new")
    assert store.read_table("t").groupBy("_batch").count().collect() and store.read_table("t").count() == 5


def test_nightly_run_publishes_from_its_one_snapshot(spark, tiny_dir, scratch):
    jobs.nightly_run(spark, tiny_dir, store_root=scratch)
    store = ReportStore(spark, scratch)
    assert store.latest_snapshot("dashboard_marker") and store.latest_snapshot("map_marker")
    assert not {"dashboard_input", "map_input"} & set(store.names(f"{scratch}/snapshots"))
