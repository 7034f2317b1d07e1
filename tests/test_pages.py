"""Pages equal slices of the whole result, and corrections rewrite only their days."""

import pytest
from pyspark.sql import functions as F

from litterlens.operators import edits
from litterlens.plans import batch, jobs
from litterlens.sources import pages
from litterlens.sources.store import ReportStore
from litterlens.sources.tables import Tables, scan_store


@pytest.mark.parametrize("whole, page", [(jobs.gallery, jobs.gallery_page), (jobs.map_markers, jobs.markers_page)])
def test_pages_are_slices_of_the_ranking(spark, tiny_dir, scratch, whole, page):
    want = sorted(whole(spark, tiny_dir).collect(), key=lambda r: r.rank)
    for number, rows in ((1, 50), (4, 37), (len(want) // 50 + 1, 50), (1, 10_000)):
        got = page(spark, tiny_dir, scratch, page=number, rows=rows)
        assert got.collect() == want[(number - 1) * rows:number * rows]
        assert got.columns == whole(spark, tiny_dir).columns
    assert page(spark, tiny_dir, scratch, page=1000).count() == 0


def test_a_page_reads_one_or_two_files(spark, scratch):
    store = ReportStore(spark, scratch)
    pages.write_ranked(spark.range(1000).repartition(7), [F.col("id").desc()], store, "numbers")
    for number in range(1, 21):
        page = pages.read_page(store, "numbers", number)
        assert len(page.inputFiles()) <= 2
        assert [tuple(r) for r in page.collect()] == [(1000 - rank, rank) for rank in
                                                      range(number * 50 - 49, number * 50 + 1)]
    pages.write_ranked(spark.range(0), [F.col("id").desc()], store, "numbers")
    assert pages.read_page(store, "numbers").count() == 0


def test_an_edit_rewrites_one_day(spark, tiny_dir, scratch):
    tables, store = Tables(spark, tiny_dir), ReportStore(spark, scratch)
    labels, places = tables.read("annotation_edits"), tables.read("location_edits")
    before = batch.current_images(tables, store)
    old = sorted(map(tuple, before.collect()), key=str)
    assert batch.correct_days(store, labels, places, labels.limit(0)) == set()
    one = before.filter("manual_label = 'dirty'").select("id").first().id
    for seq, label in ((10 ** 9, "clean"), (10 ** 9 + 1, "unknown")):
        new = spark.createDataFrame([(seq, one, label, None)], labels.schema)
        labels = labels.union(new)
        assert len(batch.correct_days(store, labels, places, new)) == 1
        want = edits.current_state(scan_store(tables), labels, places).select("id", "manual_label", "latitude")
        got = batch.read_days(store).select("id", "manual_label", "latitude")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    folders = batch._day_folders(store).values()
    assert sum("/current_images/" not in f for f in folders) == 1 < len(folders)
    assert sorted(map(tuple, before.collect()), key=str) == old
