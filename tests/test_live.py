"""The figures kept by a running dashboard equal a full recount of the store."""

import os

from pyspark.sql import functions as F

from litterlens.functions.time import as_utc
from litterlens.operators import dashboard, edits, figures, maps
from litterlens.plans import batch
from litterlens.sources.store import ReportStore
from litterlens.sources.tables import Tables, scan_store
from litterlens.streaming import live
from test_streaming import land

AS_OF = as_utc(None, "2025-09-28 12:00:00")


def recount(tables, store):
    new = store.read_table("images").select(*batch.IMAGE_FIELDS)
    return edits.current_state(scan_store(tables), tables.read("annotation_edits"),
                               tables.read("location_edits")).unionByName(new)


def check(store, want):
    counts = live.counts(store)
    assert figures.dashboard_kpis(counts, AS_OF).collect() == dashboard.dashboard_kpis(want, AS_OF).collect()
    assert figures.stats_summary(counts).collect() == dashboard.stats_summary(want).collect()
    assert figures.live_figures(counts, AS_OF).first().heat_points == maps.heatmap_points(want, AS_OF).count()


def test_figures_follow_uploads_and_edits(spark, tiny_dir, scratch):
    tables, store = Tables(spark, tiny_dir), ReportStore(spark, os.path.join(scratch, "store"))
    landing = {k: os.path.join(scratch, k) for k in ("submissions", "annotation_edits", "location_edits")}

    def follow():
        live.follow(tables, store, *landing.values(), files_per_batch=1)

    # Newest edits arrive first, uploads in between, and the stream stops once.
    for name, parts, until in (("submissions", 2, 1), ("annotation_edits", 5, 3), ("location_edits", 4, 2)):
        land(os.path.join(tiny_dir, f"{name}.parquet"), landing[name], parts, 0, until,
             shuffle_key="submission_id" if name == "submissions" else "seq")
    follow()
    for name, parts, until in (("submissions", 2, 1), ("annotation_edits", 5, 3), ("location_edits", 4, 2)):
        land(os.path.join(tiny_dir, f"{name}.parquet"), landing[name], parts, until,
             shuffle_key="submission_id" if name == "submissions" else "seq")
    follow()
    want = recount(tables, store)
    check(store, want)
    rejected = store.read_table("rejected_edits")
    bad = edits.invalid_edits(scan_store(tables), tables.read("annotation_edits"), tables.read("location_edits"))
    assert {(r.seq, r.id, r.reason) for r in rejected.collect()} == {(r.seq, r.id, r.reason) for r in bad.collect()}

    # A correction of new reports, taken in twice as after a failure.
    new = store.read_table("images").agg(F.max("id")).first()[0]
    rows = spark.createDataFrame([(live.LABEL, 1, new, "dirty"), (live.LABEL, 2, new, "unknown"),
                                  (live.LABEL, 3, new, "clean"), (live.LABEL, 4, new, "odd")],
                                 "kind string, seq long, id long, manual_label string")
    fields = [F.lit(None).cast(t).alias(n) for n, t in live._FIELDS.items() if n not in rows.columns]
    for _ in range(2):
        live.take_in(tables, store, rows.select("*", *fields), "late-0", new)
    check(store, want.withColumn("manual_label", F.when(F.col("id") == new, "clean")
                                 .otherwise(F.col("manual_label"))))
