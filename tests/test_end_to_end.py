"""The everyday workflow in one pass: import the corpus, take uploads, relabel a
report, and read the dashboard of the resulting store."""

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from litterlens.operators import dashboard, edits
from litterlens.plans import batch
from litterlens.sources.store import ReportStore
from litterlens.sources.tables import Tables, scan_store

AS_OF = datetime(2025, 9, 28, 12, tzinfo=timezone.utc)


def test_import_upload_relabel_dashboard(spark, tiny_dir, scratch):
    tables = Tables(spark, tiny_dir)
    store = ReportStore(spark, os.path.join(scratch, "store"))
    before = scan_store(tables).count()

    status = batch.import_dataset(tables, store, AS_OF, batch_id="import-1")
    imported = status.filter(F.col("status") == "imported").count()
    assert imported > 0
    again = batch.import_dataset(tables, store, AS_OF, batch_id="import-2")
    assert again.filter(F.col("status") == "imported").count() == 0

    uploads = batch.ingest_submissions(tables, store, batch_id="upload-1")
    uploaded = uploads.count()
    assert uploaded > 0

    everything = batch.stored_rows(tables, store)
    assert everything.count() == before + imported + uploaded
    assert everything.select("id").distinct().count() == everything.count()

    target = (uploads.filter(F.col("manual_label").isNull() | (F.col("manual_label") == "clean"))
              .orderBy("id").first())
    relabel = spark.createDataFrame([(1, target.id, "dirty", AS_OF)],
                                    "seq long, id long, manual_label string, edited_at timestamp")
    no_moves = spark.createDataFrame([], "seq long, id long, latitude string, longitude string, "
                                         "location_address string, edited_at timestamp")
    current = edits.current_state(everything, relabel, no_moves)
    kpis_before = dashboard.dashboard_kpis(everything, AS_OF).collect()[0]
    kpis_after = dashboard.dashboard_kpis(current, AS_OF).collect()[0]
    assert kpis_after.total == kpis_before.total == before + imported + uploaded
    assert kpis_after.n_dirty == kpis_before.n_dirty + 1
    labels = {r.label: r["count"] for r in dashboard.manual_label_counts(current).collect()}
    assert sum(labels.values()) == kpis_after.total
