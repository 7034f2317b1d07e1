"""The dashboard of past days against a recount for every day."""

import random
from datetime import date, timedelta

from helpers import BASE, image_row, images_df
from litterlens.operators import classify, edits, history
from litterlens.plans import jobs

LABEL_LOG = "seq long, id long, manual_label string, edited_at timestamp"
PLACE_LOG = "seq long, id long, latitude string, longitude string, location_address string, edited_at timestamp"


def test_every_day_equals_a_recount(spark):
    rng = random.Random(3)

    def moment():
        return BASE + timedelta(hours=rng.randrange(24 * 9))

    store = images_df(spark, [image_row(
        i, upload_date=moment(), manual_label=rng.choice(["clean", "dirty", None]),
        latitude=rng.choice([1.0, None]), longitude=2.0, brightness=rng.choice([90.0, 150.0]),
        contrast=60.0, edge_score=30.0) for i in range(40)])
    labels = [(s, rng.randrange(44), rng.choice(["clean", "dirty", "unknown", "other", None]), moment())
              for s in range(120)]
    places = [(s, rng.randrange(44), rng.choice(["1.5", "x", None]), "2", None, moment()) for s in range(80)]
    label_log = spark.createDataFrame(labels + labels[:20], LABEL_LOG)
    place_log = spark.createDataFrame(places + places[:20], PLACE_LOG)
    got = history.dashboard_history(store, label_log, place_log, date(2025, 9, 11)).orderBy("date").collect()

    rows = store.withColumn("auto", classify.automatic_label()).collect()
    first = min(r.upload_date for r in rows).date()
    assert [r.date for r in got] == [first + timedelta(days=d) for d in range((date(2025, 9, 11) - first).days + 1)]
    for day in got:
        want = [0] * 6
        for r in rows:
            if r.upload_date.date() > day.date:
                continue
            label, located = r.manual_label, r.latitude is not None
            for _, i, new, when in labels:
                if i == r.id and when.date() <= day.date and new in ("clean", "dirty", "unknown"):
                    label = None if new == "unknown" else new
            for _, i, lat, _, _, when in places:
                if i == r.id and when.date() <= day.date:
                    located = lat == "1.5"
            for k, holds in enumerate([True, label == "clean", label == "dirty", label is None,
                                       label == r.auto, located]):
                want[k] += holds
        assert list(day)[1:] == want
    assert len({tuple(r)[1:] for r in got}) > 5


def test_the_last_day_is_the_current_state(spark, small_dir):
    last = jobs.dashboard_history(spark, small_dir, as_of="2035-01-01").orderBy("date").tail(1)[0]
    now = edits.current_state(*jobs._edit_inputs(spark, small_dir))
    assert last.total == now.count()
    assert last.n_dirty == now.filter("manual_label = 'dirty'").count()
    assert last.geolocated == now.filter("latitude is not null and longitude is not null").count()


def test_no_reports_no_days(spark):
    empty = (images_df(spark, []), spark.createDataFrame([], LABEL_LOG), spark.createDataFrame([], PLACE_LOG))
    assert history.dashboard_history(*empty, date(2025, 9, 11)).count() == 0
    later = images_df(spark, [image_row(1)])
    assert history.dashboard_history(later, *empty[1:], date(2025, 8, 1)).count() == 0
