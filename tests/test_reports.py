"""Reports without a SQL statement: brute-force, round-trip and distribution checks."""

import json
import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from litterlens.operators import dashboard, evaluation, maps, resample
from litterlens.plans import batch
from litterlens.sources.store import ReportStore
from litterlens.sources.tables import Tables

AS_OF = datetime(2025, 9, 28, 12, 0, 0, tzinfo=timezone.utc)


def python_label(b, c, e, s, bt=105.0, ct=55.0):
    score = (b < bt) + (c > ct) + (e > 18) + (s > 750000)
    if score >= 3:
        return "dirty"
    if score <= 1 and b >= 95:
        return "clean"
    return "unknown"


def test_threshold_sweep_equals_brute_force(spark, small_dir):
    images = Tables(spark, small_dir).images()
    rows = images.select("manual_label", "brightness", "contrast", "edge_score",
                         "file_size").filter(F.col("manual_label").isNotNull()).collect()
    sweep = {(r.b, r.c): r for r in evaluation.threshold_sweep(images, rounded=False).collect()}
    assert len(sweep) == 12
    for b in (80.0, 100.0, 120.0, 150.0):
        for c in (30.0, 50.0, 70.0):
            preds = [(r.manual_label, python_label(r.brightness, r.contrast, r.edge_score,
                                                   r.file_size, b, c)) for r in rows]
            acc = sum(m == p for m, p in preds) / len(preds) * 100
            assert abs(sweep[(b, c)].accuracy - acc) < 1e-9
            for cls in ("clean", "dirty"):
                tp = sum(m == cls and p == cls for m, p in preds)
                fp = sum(m != cls and p == cls for m, p in preds)
                fn = sum(m == cls and p != cls for m, p in preds)
                prec = tp / (tp + fp) if tp + fp else 0
                rec = tp / (tp + fn) if tp + fn else 0
                assert abs(sweep[(b, c)][f"{cls}_precision"] - prec * 100) < 1e-9
                assert abs(sweep[(b, c)][f"{cls}_recall"] - rec * 100) < 1e-9
    best = evaluation.tune_thresholds(images).collect()[0]
    ranked = sorted(sweep.values(), key=lambda r: (-r.accuracy, -(r.clean_f1 + r.dirty_f1) / 2,
                                                   r.b, r.c))
    assert (best.b, best.c) == (ranked[0].b, ranked[0].c)
    assert best.accuracy == round(ranked[0].accuracy, 1)


def test_resampled_times_follow_the_weights(spark):
    df = spark.range(1, 30001).select(F.col("id"))
    out = resample.resample_timestamps(df, AS_OF, seed=7).select(
        "id", F.datediff(F.lit(AS_OF.date()), F.to_date("upload_date")).alias("k"),
        F.hour("upload_date").alias("h"), "upload_date").collect()
    n = len(out)
    shares = [sum(lo <= r.k <= hi for r in out) / n for lo, hi in ((0, 9), (10, 19), (20, 29))]
    for got, want in zip(shares, (1 / 2, 1 / 3, 1 / 6)):
        assert abs(got - want) < 0.02
    hours = {h: sum(r.h == h for r in out) / n for h in range(24)}
    assert all(abs(hours[h] - 1 / 17) < 0.01 for h in range(6, 23))
    assert all(hours[h] == 0 for h in list(range(0, 6)) + [23])
    again = resample.resample_timestamps(df, AS_OF, seed=7).collect()
    assert sorted(map(tuple, again)) == sorted((r.id, r.upload_date) for r in out)


def test_export_payloads_round_trip(spark, small_dir, scratch):
    images = Tables(spark, small_dir).images()
    docs = batch.export_payloads(images, ReportStore(spark, os.path.join(scratch, "s")), AS_OF)
    by_kind = {}
    for r in docs.collect():
        by_kind.setdefault(r.kind, []).append(json.loads(r.doc))
    stats = dashboard.stats_summary(images).collect()[0]
    assert by_kind["stats"] == [{"total": stats.total, "manual": stats.manual,
                                 "automatic": stats.automatic}]
    markers = {r.id: r for r in maps.map_markers(images, AS_OF, ranked=False).collect()}
    assert len(by_kind["marker"]) == len(markers)
    for m in by_kind["marker"]:
        row = markers[m["id"]]
        assert set(m) == {"id", "lat", "lng", "label", "auto_label", "address", "date",
                          "thumbnail"}
        assert (m["lat"], m["lng"], m["label"], m["auto_label"], m["address"], m["date"],
                m["thumbnail"]) == (row.lat, row.lng, row.label, row.auto_label, row.address,
                                    row.date, row.thumbnail)
    heat = sorted((r.lat, r.lng, r.weight) for r in maps.heatmap_points(images, AS_OF).collect())
    assert sorted(tuple(h) for h in by_kind["heat"]) == heat


def test_refreshes_equal_their_queries(spark, small_dir, scratch):
    images = Tables(spark, small_dir).images()
    store = ReportStore(spark, os.path.join(scratch, "s"))
    manifest = {r.output: r.rows for r in batch.dashboard_refresh(images, store, AS_OF).collect()}
    assert manifest["dashboard_kpis"] == 1 and manifest["manual_label_counts"] == 3
    assert manifest["daily_timeline"] == dashboard.daily_timeline(images).count()
    assert manifest["file_size_histogram"] == 15
    layers = batch.map_refresh(images, store, AS_OF).collect()
    assert len(layers) == 16 + 16 + 4
    rows = {(r.output, r.period, r.label): r.rows for r in layers}
    for period in ("24h", "week", "month", "all"):
        for label in ("all", "clean", "dirty", "non_annotee"):
            want = maps.marker_clusters(images, AS_OF, label, period).count()
            assert rows[("marker_clusters", period, label)] == want
        assert rows[("heat_grid", period, "all")] == maps.heat_grid(images, AS_OF, period).count()
    written = spark.read.parquet(store.latest_snapshot("map_marker") + "_tables/heat_grid")
    week = written.filter(F.col("period") == "week").drop("period", "label")
    want = maps.heat_grid(images, AS_OF, "week")
    key = ["cx", "cy"]
    got = {tuple(r[k] for k in key): (r.weight, r["rank"]) for r in week.collect()}
    assert got == {tuple(r[k] for k in key): (r.weight, r["rank"]) for r in want.collect()}


def test_current_images_is_a_new_snapshot(spark, small_dir, scratch):
    tables = Tables(spark, small_dir)
    store = ReportStore(spark, os.path.join(scratch, "s"))
    first = batch.current_images(tables, store)
    second = batch.current_images(tables, store)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    assert first.count() == tables.images().count() + tables.read("images_legacy").count()
    assert len(store._finished_children(f"{store.root}/snapshots/current_images")) == 2


def test_period_filter_prunes_day_partitions(spark, small_dir, scratch):
    tables = Tables(spark, small_dir)
    store = ReportStore(spark, os.path.join(scratch, "s"))
    batch.current_images(tables, store)
    current = batch.read_current(store)
    week = maps.map_markers(current, AS_OF, "all", "week", ranked=False)
    plan = week._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(upload_day" in plan
    from litterlens.operators import edits
    from litterlens.sources.tables import scan_store
    state = edits.current_state(scan_store(tables), tables.read("annotation_edits"),
                                tables.read("location_edits"))
    want = maps.map_markers(state, AS_OF, "all", "week", ranked=False)
    assert sorted(map(tuple, week.collect())) == sorted(map(tuple, want.collect()))


def test_default_rule_set_equals_fixed_rules(spark, small_dir):
    from litterlens.operators import classify
    tables = Tables(spark, small_dir)
    images = tables.images()
    got = classify.classify_configurable(images, tables.read("rules"), "default")
    want = classify.classify_rules(images)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_each_audit_check_fires(spark):
    from helpers import image_row, images_df
    from litterlens.operators import audit
    rows = [image_row(1),
            image_row(2, source="web"), image_row(3, manual_label="unknown"),
            image_row(4, latitude=1.0), image_row(5, latitude=95.0, longitude=1.0),
            image_row(6, latitude=1.0, longitude=-190.0), image_row(7, latitude=0.0, longitude=0.0),
            image_row(8, avg_red=260.0), image_row(9, contrast=128.0),
            image_row(10, dark_ratio=60.0, bright_ratio=50.0),
            image_row(11, dark_ratio=None), image_row(12, width=0),
            image_row(13, upload_date=AS_OF.replace(year=2026)),
            image_row(14, filepath="uploads/same.jpg"), image_row(15, filepath="uploads/same.jpg")]
    got = {r.check: (r.failing, r.total) for r in audit.audit_records(images_df(spark, rows), AS_OF)
           .collect()}
    expected = {"source_domain": 1, "label_domain": 1, "half_location": 1, "lat_range": 1,
                "lng_range": 1, "zero_point": 1, "colour_range": 1, "contrast_range": 1,
                "ratio_range": 1, "missing_ratios": 1, "bad_size": 1, "future_date": 1,
                "dup_filepath": 2}
    assert got == {k: (v, len(rows)) for k, v in expected.items()}
