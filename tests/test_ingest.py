"""Upload ingest and corpus import against the small table set."""

import os

import numpy as np
from pyspark.sql import functions as F

from litterlens.operators import ingest
from litterlens.plans import batch
from litterlens.sources.store import ReportStore
from litterlens.sources.tables import Tables
from pngs import png_bytes


def test_validate_submission_reasons(spark):
    rows = [(1, None, "a.jpg", None), (2, "p", "", None), (3, "p", "a.heic", None),
            (4, "p", "a.JPG", "Clean"), (5, "p", "a.png", ""), (6, "p", "a.png", "unknown"),
            (7, "p", "png", None), (8, "p", "a.png.exe", None), (9, "p", "a.b.png", "dirty"),
            (9, "p", "a.b.png", "dirty")]
    df = spark.createDataFrame(rows, "submission_id long, path string, filename string, "
                                     "manual_label string")
    got = {r.submission_id: (r.reject_reason, r.manual_label)
           for r in ingest.validate_submissions(df).collect()}
    assert got == {1: ("no_file", None), 2: ("no_file", None), 3: ("bad_extension", None),
                   4: ("bad_label", None), 5: (None, None), 6: ("bad_label", None),
                   7: ("bad_extension", None), 8: ("bad_extension", None), 9: (None, "dirty")}


def test_resolve_coordinates_per_axis(spark):
    subs = spark.createDataFrame([(1, "f", "0.0", None), (2, "g", "", "5")],
                                 "submission_id long, path string, latitude string, "
                                 "longitude string")
    tags = spark.createDataFrame([("f", [48.0, 0.0, 0.0], "N", [2.0, 0.0, 0.0], "E")],
                                 "path string, lat_dms array<double>, lat_ref string, "
                                 "lng_dms array<double>, lng_ref string")
    got = {r.submission_id: (r.latitude, r.longitude)
           for r in ingest.resolve_coordinates(subs, tags).collect()}
    assert got == {1: (0.0, 2.0), 2: (None, 5.0)}


def test_ingest_is_consistent_and_replay_safe(spark, small_dir, scratch):
    tables = Tables(spark, small_dir)
    store = ReportStore(spark, os.path.join(scratch, "store"))
    first = batch.ingest_submissions(tables, store, batch_id="posts")
    rows = first.collect()
    stored_max = tables.images().agg(F.max("id")).collect()[0][0]
    ids = [r.id for r in rows]
    assert len(ids) == len(set(ids)) and min(ids) == stored_max + 1
    assert len({r.filepath for r in rows}) == len(rows)
    outcomes = ingest.assess_submissions(tables.read("submissions"), tables.read("photo_files"))
    accepted = outcomes.filter(F.col("outcome") == "accepted").count()
    assert accepted == len(rows)
    # A replay of the same batch replaces its attempt: still one row per post.
    batch.ingest_submissions(tables, store, batch_id="posts", prior=tables.images())
    appended = store.read_table("images")
    assert appended.count() == len(rows)
    media = store.read_table("media")
    assert media.count() == len(rows)
    quarantined = store.read_table("quarantine").count()
    assert quarantined + len(rows) == tables.read("submissions").select(
        "submission_id").distinct().count()


def test_import_twice_adds_nothing(spark, scratch):
    folders = os.path.join(scratch, "tables")
    os.makedirs(folders)
    good = png_bytes(np.full((4, 4, 3), 200, np.uint8))
    # The corpus, including the truncated c.jpg and the note, is made up for the test.
    files = [("train/with_label/clean/a.png", good), ("train/with_label/clean/b.jpg", good),
             ("train/with_label/clean/c.jpg", good[:30]), ("train/with_label/clean/n.txt", b"x"),
             ("train/with_label/clean/sub/d.png", good), ("test/_e.png", good)]
    spark.createDataFrame([(p, None, len(c), bytearray(c)) for p, c in files],
                          "path string, modificationTime timestamp, length long, content binary"
                          ).write.parquet(os.path.join(folders, "photo_files.parquet"))
    spark.createDataFrame([("train/with_label/clean", "clean", "dataset_clean"),
                           ("test", None, "dataset_test")],
                          "folder string, manual_label string, source string").write.parquet(
        os.path.join(folders, "folders.parquet"))
    from helpers import image_row, images_df
    images_df(spark, [image_row(7)]).write.parquet(os.path.join(folders, "images.parquet"))
    images_df(spark, []).drop("location_address", "latitude", "longitude", "location_accuracy",
                              "dark_ratio", "bright_ratio").write.parquet(
        os.path.join(folders, "images_legacy.parquet"))
    spark.createDataFrame([], "path string, lat_dms array<double>, lat_ref string, "
                              "lng_dms array<double>, lng_ref string").write.parquet(
        os.path.join(folders, "exif_tags.parquet"))
    tables = Tables(spark, folders)
    store = ReportStore(spark, os.path.join(scratch, "store"))
    from datetime import datetime, timezone
    as_of = datetime(2025, 9, 28, 12, tzinfo=timezone.utc)
    first = {r.path: r.status for r in batch.import_dataset(tables, store, as_of, batch_id=1)
             .collect()}
    assert first == {"train/with_label/clean/a.png": "imported",
                     "train/with_label/clean/b.jpg": "imported",
                     "train/with_label/clean/c.jpg": "error", "test/_e.png": "imported"}
    second = {r.path: r.status for r in batch.import_dataset(tables, store, as_of, batch_id=2)
              .collect()}
    assert second == {"train/with_label/clean/a.png": "skipped",
                      "train/with_label/clean/b.jpg": "skipped",
                      "train/with_label/clean/c.jpg": "error", "test/_e.png": "skipped"}
    appended = store.read_table("images").collect()
    assert sorted(r.id for r in appended) == [8, 9, 10]
    assert {r.manual_label for r in appended if r.source == "dataset_clean"} == {"clean"}
    assert all(r.filepath.startswith("uploads/dataset/") for r in appended)


def test_storage_paths_are_stable_and_unique(spark, small_dir):
    import re
    tables = Tables(spark, small_dir)
    first = {r.submission_id: r for r in ingest.storage_paths(tables.read("submissions")).collect()}
    second = {r.submission_id: tuple(r)
              for r in ingest.storage_paths(tables.read("submissions")).collect()}
    assert {k: tuple(v) for k, v in first.items()} == second
    assert len({r.filename for r in first.values()}) == len(first)
    for r in first.values():
        assert re.fullmatch(r"[0-9a-f]{32}(\.[a-z0-9_-]+)?", r.filename), r.filename
        assert r.filename.endswith(r.suffix) and r.suffix == r.suffix.lower()
        assert r.filepath == "uploads/" + r.filename and r.thumbnail == "/" + r.filepath
