"""Dashboard indicators: expected values, empty input and ordering rules."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from helpers import BASE, image_row, images_df
from litterlens.functions.ordering import with_global_rank
from litterlens.operators import dashboard, evaluation

AS_OF = datetime(2025, 9, 28, 12, 0, 0, tzinfo=timezone.utc)


def test_empty_input(spark):
    empty = images_df(spark, [])
    assert dashboard.total_count(empty).collect()[0].total == 0
    assert {r.label: r["count"] for r in dashboard.manual_label_counts(empty).collect()} == {
        "clean": 0, "dirty": 0, "non_annotee": 0}
    assert dashboard.geolocation_rate(empty).collect()[0].rate == 0.0
    assert dashboard.file_size_histogram(empty).count() == 0
    s = dashboard.stats_summary(empty).collect()[0]
    assert (s.total, s.manual, s.automatic) == (0, {}, {})
    cm = {r["class"]: tuple(r[1:]) for r in evaluation.confusion_counts(empty).collect()}
    assert cm == {"clean": (0, 0, 0, 0), "dirty": (0, 0, 0, 0)}
    k = dashboard.dashboard_kpis(empty, AS_OF).collect()[0]
    assert k.total == 0 and k.accuracy == 0.0 and k.clean_f1 == 0.0


def test_rate_rounds_like_python(spark):
    rows = [image_row(i, latitude=1.0 if i == 0 else None, longitude=2.0) for i in range(16)]
    assert dashboard.geolocation_rate(images_df(spark, rows)).collect()[0].rate == 6.2


def test_shares_divide_first_and_percentages_last(spark):
    """23 of 80 is 28.75 %, which a rounded quotient misses."""
    seen = dict(brightness=150.0, contrast=20.0, edge_score=5.0)
    rows = [image_row(i, manual_label="clean" if i < 23 else "dirty", location_address="here",
                      latitude=1.0, longitude=None if i < 57 else 1.0, **seen) for i in range(80)]
    df = images_df(spark, rows)
    assert dashboard.geolocation_rate(df).first().rate == 28.7
    assert dashboard.accuracy(df).first().accuracy == 28.8
    kpis = dashboard.dashboard_kpis(df, AS_OF).first()
    assert (kpis.accuracy, kpis.geolocation_rate) == (28.8, 28.8)
    assert {r.accuracy for r in evaluation.threshold_sweep(df).filter("c = 30 and b = 80").collect()} == {28.8}
    swapped = df.withColumn("manual_label", F.when(F.col("manual_label") == "clean", "dirty").otherwise("clean"))
    assert dashboard.risk_zones(swapped).first().dirty_pct == 28.8


def test_published_confusion_example(spark):
    # 165 clean right, 35 clean called dirty, 134 dirty right, 42 dirty called clean.
    clean = dict(brightness=150.0, contrast=20.0, edge_score=5.0, file_size=1000)
    dirty = dict(brightness=50.0, contrast=80.0, edge_score=30.0, file_size=1000)
    rows, i = [], 0
    for n, manual, feats in ((165, "clean", clean), (35, "clean", dirty), (134, "dirty", dirty),
                             (42, "dirty", clean)):
        for _ in range(n):
            rows.append(image_row(i, manual_label=manual, **feats))
            i += 1
    df = images_df(spark, rows)
    assert dashboard.accuracy(df).collect()[0].accuracy == 79.5
    got = {r["class"]: (r.precision, r.recall, r.f1)
           for r in evaluation.class_metrics(df).collect()}
    assert got == {"clean": (79.7, 82.5, 81.1), "dirty": (79.3, 76.1, 77.7)}
    counts = evaluation.confusion_counts(df).collect()
    assert all(r.tp + r.fp + r.fn + r.tn == len(rows) for r in counts)


def test_histogram_all_equal_and_edges(spark):
    rows = [image_row(i, file_size=2 * 1024 * 1024) for i in range(5)]
    bins = dashboard.file_size_histogram(images_df(spark, rows)).orderBy("bin").collect()
    assert len(bins) == 15 and bins[7]["count"] == 5 and sum(b["count"] for b in bins) == 5
    assert bins[0].lo_mb == 1.5 and abs(bins[14].hi_mb - 2.5) < 1e-12
    assert bins[7].label == "2.0-2.0"
    rows = [image_row(i, file_size=s) for i, s in enumerate([0, 1048576, 2097152, 3145728])]
    bins = dashboard.file_size_histogram(images_df(spark, rows), n=3).orderBy("bin").collect()
    assert [b["count"] for b in bins] == [1, 1, 2]


def test_timeline_keeps_latest_dates_without_filling(spark):
    rows = [image_row(i, upload_date=BASE + timedelta(days=2 * i)) for i in range(35)]
    out = dashboard.daily_timeline(images_df(spark, rows)).orderBy("pos").collect()
    assert len(out) == 30 and out[0].pos == 1
    assert out[0].date == (BASE + timedelta(days=10)).date()
    assert out[-1].date == (BASE + timedelta(days=68)).date()


def test_top_locations_ties_and_unlocated(spark):
    addrs = ["b", "a", "a", "b", None, None, None, "Valbrune", "valbrune"]
    rows = [image_row(i, location_address=a, latitude=1.0, longitude=1.0)
            for i, a in enumerate(addrs)]
    out = dashboard.top_locations(images_df(spark, rows)).orderBy("rank").collect()
    assert [(r.address, r["count"], r.rank) for r in out] == [
        ("Non localisé", 3, 1), ("a", 2, 2), ("b", 2, 3), ("Valbrune", 1, 4), ("valbrune", 1, 5)]


def test_week_today_and_future_rows(spark):
    times = [AS_OF - timedelta(days=7), AS_OF - timedelta(days=7, seconds=1),
             AS_OF + timedelta(days=3), AS_OF.replace(hour=0), AS_OF.replace(hour=23, minute=59)]
    df = images_df(spark, [image_row(i, upload_date=t) for i, t in enumerate(times)])
    w = dashboard.week_activity(df, AS_OF).collect()[0]
    assert (w.week_count, w.per_day) == (4, 0.6)
    assert dashboard.today_count(df, AS_OF).collect()[0].today == 2


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        F.col("id"), (F.col("id") * 7919 % 1000).alias("k"))
    ranked = with_global_rank(df, [F.col("k").desc(), F.col("id").asc()]).collect()
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in by_rank] == list(range(1, 5001))
    assert [(r.k, r.id) for r in by_rank] == sorted(((r.k, r.id) for r in ranked),
                                                    key=lambda t: (-t[0], t[1]))


def test_gallery_filters(spark):
    labels = ["clean", None, "dirty", "clean"]
    df = images_df(spark, [image_row(i, manual_label=m) for i, m in enumerate(labels)])
    assert dashboard.gallery(df, "all").count() == 0
    assert dashboard.gallery(df, "Clean").count() == 0
    assert [r.id for r in dashboard.gallery(df, "clean").orderBy("rank").collect()] == [3, 0]
    assert [r.id for r in dashboard.gallery(df, "non_annotee").collect()] == [1]
    assert dashboard.gallery(df, None).count() == 4
