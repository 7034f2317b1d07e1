"""Collection rounds: full bins, forecast, one cluster's markers, learned labels."""

import random
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from helpers import BASE, image_row, images_df
from litterlens.operators import classify, evaluation, learned, maps, rounds
from litterlens.plans import jobs

AS_OF = datetime(2025, 9, 28, 12, tzinfo=timezone.utc)


def test_places_whose_last_report_is_dirty(spark):
    rng = random.Random(5)
    rows = [image_row(i, location_address=rng.choice(["A", "a", "B ", "C", "D", None]),
                      manual_label=rng.choice(["clean", "dirty", None]),
                      upload_date=BASE + timedelta(days=rng.randrange(6)),
                      brightness=rng.choice([90.0, 150.0]), contrast=rng.choice([20.0, 60.0]),
                      edge_score=rng.choice([5.0, 30.0])) for i in range(60)]
    current = images_df(spark, rows).withColumn("automatic_label", classify.automatic_label())
    places = defaultdict(list)
    for r in current.orderBy("upload_date", "id").collect():
        state = r.manual_label or r.automatic_label
        if r.location_address is not None and state in ("clean", "dirty"):
            places[r.location_address].append((state, r.upload_date, r.id))
    want = set()
    for place, seen in places.items():
        series = []
        for state, when, i in seen:
            series = series + [(when, i)] if state == "dirty" else []
        if series:
            want.add((place, series[0][0], len(series), *series[-1]))
    assert {tuple(r) for r in rounds.bins_to_empty(current).collect()} == want
    assert want


def test_forecast_follows_the_trend_and_ignores_later_rows(spark):
    start = date(2025, 9, 1)
    midnight = datetime(2025, 9, 1, tzinfo=timezone.utc)
    rows, i = [], 0
    for age in range(1, 31):
        for _ in range(31 - age):
            i += 1
            rows.append(image_row(i, latitude=48.0, longitude=2.0, manual_label="dirty",
                                  upload_date=midnight - timedelta(days=age) + timedelta(hours=1)))
    later = rows + [image_row(9999, latitude=10.0, longitude=2.0, manual_label="dirty",
                              upload_date=midnight)]
    got = rounds.overflow_forecast(images_df(spark, later), start).orderBy("day").collect()
    assert [r.day for r in got] == [start + timedelta(days=d) for d in range(7)]
    assert all(abs(r.expected - (31 + d)) < 1e-6 for d, r in enumerate(got))
    assert rounds.overflow_forecast(images_df(spark, []), start).count() == 0


def test_drilldown_shows_every_marker_of_the_fullest_cluster(spark, small_dir):
    images = jobs._images(spark, small_dir)
    top = maps.marker_clusters(images, AS_OF).orderBy(F.col("size").desc(), "cx", "cy").first()
    default = jobs.cluster_drilldown(spark, small_dir)
    assert default.count() == top["size"]
    assert default.select("cx", "cy").distinct().collect() == [(top.cx, top.cy)]
    assert jobs.cluster_drilldown(spark, small_dir, top.cx, top.cy).exceptAll(default).count() == 0
    assert jobs.cluster_drilldown(spark, small_dir, -5, -5).count() == 0


def test_learned_labels_beat_the_rules(spark, small_dir):
    images = jobs._images(spark, small_dir)
    labels = jobs.learned_labels(spark, small_dir)
    assert labels.count() == images.count() == labels.select("id").distinct().count()
    assert labels.filter("p_dirty is null or p_dirty < 0 or p_dirty > 1").count() == 0
    row = learned.agreement(images, labels).first()
    assert row.learned >= row.rules + 10


def test_learned_labels_without_both_classes(spark):
    odd = [image_row(1, manual_label="dirty"), image_row(2, dark_ratio=None, brightness=None)]
    assert {r.label for r in learned.learned_labels(images_df(spark, odd))[0].collect()} == {"dirty"}
    assert learned.learned_labels(images_df(spark, []))[0].count() == 0


def test_sweep_without_labels_has_every_setting(spark):
    images = images_df(spark, [image_row(1), image_row(2)])
    assert evaluation.threshold_sweep(images).filter("accuracy = 0").count() == 12
    assert tuple(evaluation.tune_thresholds(images).first()) == (80.0, 30.0, 0.0)


def test_rule_sets_may_be_long(spark):
    rules = [("brightness", ">", float(i), 1) for i in range(1500)]
    table = spark.createDataFrame([("long", *r) for r in rules],
                                  "rule_set string, feature string, op string, threshold double, weight int")
    got = classify.classify_configurable(images_df(spark, [image_row(1)]), table, "long").first()
    assert got.score == 150


def test_cleanup_times_equal_a_walk_through_each_place(spark):
    rng = random.Random(8)
    rows = [image_row(i, location_address=rng.choice("AAAAB") if i % 9 else None,
                      manual_label=rng.choice(["clean", "dirty", "dirty"]),
                      upload_date=BASE + timedelta(hours=rng.randrange(24 * 30), seconds=rng.randrange(99)))
            for i in range(400)]
    current = images_df(spark, rows).withColumn("automatic_label", classify.automatic_label())
    since, weeks = {}, defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["upload_date"], r["id"])):
        place, when = r["location_address"], r["upload_date"]
        if place and r["manual_label"] == "dirty":
            since.setdefault(place, when)
        elif place and place in since:
            weeks[when.date() - timedelta(days=when.weekday())].append((when - since.pop(place)).total_seconds())
    got = {r.week: (r.spells, r.median_hours)
           for r in rounds.cleanup_times(rounds.dirty_spells(current)).collect()}
    assert got.keys() == weeks.keys() and len(got) > 3
    for week, seconds in weeks.items():
        assert got[week][0] == len(seconds)
        assert abs(got[week][1] - statistics.median(seconds) / 3600) < 1e-9
